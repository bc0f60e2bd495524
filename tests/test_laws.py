"""Laws the reports obey on the real-shaped tables, and brute-force checks of the non-SQL jobs."""

from datetime import datetime

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from mercato.operators import approx, categories, cohorts, customers, graph, revenue, segments, sellers
from mercato.operators.running import descending_running_total
from mercato.sources.tables import Marketplace
from tests import fixture


@pytest.fixture(scope="module")
def t(spark, data_root):
    return Marketplace.from_folder(spark, f"{data_root}/odd")


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def test_frequency_histogram_sums_to_people(t):
    hist = customers.frequency_distribution(t).agg(F.sum("customers_count")).first()[0]
    assert hist == customers.customer_frequency(t).count() > 0


def test_running_total_ends_at_the_grand_total(t):
    perf = sellers.seller_performance(t).collect()
    assert perf and perf[-1]["cumulative_revenue"] == sum(r["total_sells"] for r in perf)


def test_results_do_not_depend_on_partitioning(spark, t):
    before = sorted(sellers.seller_performance(t).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        shuffled = Marketplace(*(df.repartition(5) for df in (t.purchases, t.buyers, t.purchase_units, t.catalog, t.merchants)))
        after = sorted(sellers.seller_performance(shuffled).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-2000, max_value=10**9), min_size=1, max_size=60))
def test_banded_running_total_equals_plain_window(spark, values):
    df = spark.createDataFrame([(f"k{i:03d}", v) for i, v in enumerate(values)], "k string, v long")
    df = df.withColumn("v", F.col("v").cast("decimal(20,2)") / 100)
    plain = df.withColumn(
        "cum", F.sum("v").over(Window.orderBy(F.col("v").desc(), "k").rowsBetween(Window.unboundedPreceding, 0))
    )
    banded = descending_running_total(df, "v", "k", "cum", bands_per_decade=2)
    assert sorted(plain.collect()) == sorted(banded.collect())


def test_revenue_adds_up_across_reports(t):
    monthly = revenue.gap_filled_revenue(t).agg(F.sum("revenue")).first()[0]
    split = revenue.new_vs_returning_revenue(t).agg(
        F.sum(F.col("new_revenue") + F.col("returning_revenue") + F.col("unattributed_revenue"))
    ).first()[0]
    assert monthly == split


def test_cohort_revenue_sums_to_attributed_revenue(t):
    matrix = cohorts.cohort_revenue_matrix(t).agg(F.sum("revenue")).first()[0]
    split = revenue.new_vs_returning_revenue(t).agg(F.sum(F.col("new_revenue") + F.col("returning_revenue"))).first()[0]
    assert matrix == split


def test_approx_distinct_counts_within_two_percent(folder, t):
    con = duckdb.connect()
    ids, people = con.execute(
        f"SELECT count(DISTINCT customer_id), count(DISTINCT customer_unique_id) FROM '{folder}/buyers.parquet'"
    ).fetchone()
    est = approx.approx_identity_cardinality(t).first()
    assert abs(est[0] - ids) <= 0.02 * ids and abs(est[1] - people) <= 0.02 * people
    exact = {r[0]: r[1] for r in customers.monthly_active_buyers(t).select("month", "buyers").collect()}
    for month, buyers in approx.approx_monthly_buyers(t).collect():
        assert abs(buyers - exact[month]) <= (1 if exact[month] < 50 else 0.02 * exact[month])
    assert len(exact) == approx.approx_monthly_buyers(t).count()


def test_approx_quantiles_rank_within_bound(folder, t):
    con = duckdb.connect()
    values = con.execute(f"""
        WITH o AS (SELECT DISTINCT order_id, order_purchase_timestamp ts, order_delivered_customer_date a
                   FROM '{folder}/purchases.parquet' WHERE lower(order_status) = 'delivered' AND a IS NOT NULL)
        SELECT c.product_category_name, date_diff('day', CAST(ts AS DATE), CAST(a AS DATE))
        FROM o JOIN '{folder}/purchase_units.parquet' u USING (order_id) JOIN '{folder}/catalog.parquet' c USING (product_id)
    """).fetchall()
    groups: dict = {}
    for cat, d in values:
        groups.setdefault(cat, []).append(d)
    got = approx.approx_delivery_days_quantiles(t).collect()
    assert len(got) == len(groups)
    for row in got:
        vals = np.sort(np.array(groups[row[0]]))
        n = len(vals)
        assert row[1] == n
        for q, v in ((0.5, row[2]), (0.9, row[3]), (0.99, row[4])):
            lo, hi = np.searchsorted(vals, v, "left") + 1, np.searchsorted(vals, v, "right")
            tol = max(1, 0.01 * n)
            assert v in vals and lo - tol <= q * n <= hi + tol


def test_components_match_union_find(t):
    edges = graph.purchase_edges(t).collect()
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for person, seller in ((r["customer_unique_id"], r["seller_id"]) for r in edges):
        parent[find(("person", person))] = find(("seller", seller))
    members: dict = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    expected = {}
    for nodes in members.values():
        label = min(n[1] for n in nodes if n[0] == "seller")
        expected.update({n: label for n in nodes})
    got = {(r[0], r[1]): r[2] for r in graph.buyer_seller_components(t).collect()}
    assert got == expected


def test_kmeans_fixed_point(t):
    res = segments.rfm_kmeans_segments(t, k=4).toPandas()
    z = segments.standardised_rfm(t).toPandas().merge(res, on="customer_unique_id")
    x = z[["z0", "z1", "z2"]].to_numpy()
    labels = z["cluster"].to_numpy()
    centres = np.array([x[labels == c].mean(axis=0) for c in sorted(set(labels))])
    index = {c: i for i, c in enumerate(sorted(set(labels)))}
    own = np.array([index[c] for c in labels])
    d = np.sqrt(((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1))
    assert len(set(labels)) == min(4, len(np.unique(x, axis=0)))
    assert np.all(d[np.arange(len(x)), own] <= d.min(axis=1) + 1e-6)
    assert np.allclose(d[np.arange(len(x)), own], z["distance"], atol=1e-6)


@pytest.mark.parametrize("prices, clusters", [([10, 20, 30, 400], 4), ([10, 20, 400], 3), ([10], 1)])
def test_kmeans_finds_rare_kinds_of_people(spark, prices, clusters):
    """Nearly everyone spends the same, and one person each spends something else."""
    at = datetime(2020, 1, 1)
    spent = [prices[0]] * 300 + prices[1:]
    market = fixture.build(
        spark,
        orders=[(f"o{i}", f"c{i}", f"p{i}", "SP", "delivered", at, at) for i in range(len(spent))],
        units=[(f"o{i}", "p1", "s1", str(price), "0") for i, price in enumerate(spent)],
    )
    found = segments.rfm_kmeans_segments(market, k=4).collect()
    assert {r["cluster"] for r in found} == set(range(clusters)) and all(r["distance"] < 1e-6 for r in found)


def test_category_join_of_two_reports(t):
    both = categories.category_freight_and_delivery(t).count()
    econ = {r[0] for r in categories.category_economics(t).collect()}
    sla = {r[0] for r in categories.delivery_sla(t).collect()}
    assert both == len(econ & sla) > 0
