"""Places and neighbours within a group, and the tables built on them."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal as D

from pyspark.sql import functions as F

from mercato.functions.sequence import in_sequence
from mercato.operators import logistics, marts, outreach
from mercato.plans import reports
from mercato.sources.schemas import BUYERS, CATALOG
from tests import fixture


def test_sequence_against_sorted_lists(spark):
    rng = random.Random(5)
    start = datetime(2020, 1, 1)
    rows = [
        (rng.choice(["busy"] * 8 + ["a", "b", None]), start + timedelta(hours=rng.randrange(200)), i, f"v{i}") for i in range(600)
    ]
    df = spark.createDataFrame(rows, "who string, at timestamp_ntz, id int, value string")
    found = {r["id"]: r for r in in_sequence(df, "who", "at", "id", "value").collect()}
    assert len(found) == len(rows)
    for who in {r[0] for r in rows}:
        group = sorted((r[1:] for r in rows if r[0] == who))
        for i, row in enumerate(group):
            r = found[row[1]]
            assert (r["position"], r["total"]) == (i + 1, len(group))
            assert (tuple(r["previous"]) if r["previous"] else None) == (group[i - 1] if i else None)
            assert (tuple(r["following"]) if r["following"] else None) == (group[i + 1] if i + 1 < len(group) else None)


def test_region_periods_by_hand(spark):
    found = {(r[0], r[1]): tuple(r)[2:] for r in marts.customer_region_history(fixture.build(spark)).collect()}
    assert found["A", 1] == ("SP", datetime(2020, 1, 31, 23), datetime(2020, 6, 10, 12), 2)
    assert found["A", 2] == ("RJ", datetime(2020, 6, 10, 12), None, 1)
    assert found["B", 1][3] == 2 and ("B", 2) not in found


def test_cube_keeps_unknown_apart_from_all(spark):
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in marts.sales_cube(fixture.build(spark)).collect()}
    assert rows["all", None, None, None] == (7, 4, D("688.00"))
    assert rows["category", None, None, None] == (1, 1, D("22.00"))  # p3 has no category
    assert rows["category", None, None, "furniture"] == (3, 2, D("157.00"))
    assert rows["month", date(2020, 6, 1), None, None] == (1, 1, D("168.00"))  # one order, two categories


def test_cube_totals_each_grain_by_itself(spark):
    t = fixture.build(spark)
    cube = marts.sales_cube(t)
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()
    assert marts.sales_cube(t.with_purchases(t.purchases.limit(0))).collect() == []


def test_order_table_is_divided_by_month(spark, data_root):
    mart = reports.order_mart(spark, f"{data_root}/odd")
    assert all("purchase_month=" in f for f in mart.inputFiles())
    sales = mart.where("order_status = 'delivered' AND units > 0").groupBy("purchase_month").agg(F.sum("revenue").alias("revenue"))
    monthly = reports.monthly_revenue(spark, f"{data_root}/odd").select("month", F.coalesce("revenue", F.lit(0).cast("decimal(38,2)")))
    assert sorted(map(tuple, sales.collect())) == sorted(map(tuple, monthly.collect()))


def test_city_spellings_meet(spark):
    cities = ["São  Paulo", " sao paulo", "SÃO PAULO, Rua A 5", "Santos"]
    t = fixture.build(spark)
    buyers = spark.createDataFrame([(f"c{i + 1}", f"P{i % 2}", "01234", c, "sp") for i, c in enumerate(cities)], BUYERS)
    found = {r["city"]: (r["customer_state"], r["customers"], r["orders"], r["spellings"])
             for r in outreach.city_sales(marts.Marketplace(t.purchases, buyers, t.purchase_units, t.catalog, t.merchants)).collect()}
    assert found == {"sao paulo": ("SP", 2, 3, 3), "santos": ("SP", 1, 1, 1)}


def test_tariff_where_sizes_say_nothing(spark):
    t = fixture.build(spark)  # all products are of one size, so everyone pays the mean
    rows = logistics.freight_rebalancing(t).collect()
    charged = sum(float(r["charged"]) for r in rows)
    mean = charged / sum(r["units"] for r in rows)
    assert all(abs(r["expected"] - mean * r["units"]) < 1e-9 for r in rows)
    empty = marts.Marketplace(t.purchases, t.buyers, t.purchase_units, spark.createDataFrame([], CATALOG), t.merchants)
    assert logistics.freight_rebalancing(empty).collect() == []
