"""Plan shape: no Python in the hot path, no cartesian products, filters and pruning at the scan."""

import pytest

from mercato.plans import reports
from mercato.sources.tables import Marketplace

PLAIN = [
    "weighted_retention", "revenue_growth", "category_economics", "seller_performance", "delivery_sla",
    "rfm_segments", "customer_share_by_state", "freight_audit_by_grain", "input_profile",
    "referential_integrity_audit", "mature_cohort_retention", "second_purchase_gap",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN)
def test_no_python_and_no_cartesian(spark, data_root, name):
    text = plan(getattr(reports, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    t = Marketplace.from_folder(spark, f"{data_root}/sf0.001")
    from mercato.operators.quality import identity_cardinality

    text = plan(identity_cardinality(t))
    assert "ReadSchema: struct<customer_id:string,customer_unique_id:string>" in text


def test_seller_running_total_has_no_single_partition_window_over_sellers(spark, data_root):
    text = plan(reports.seller_performance(spark, f"{data_root}/sf0.001"))
    # Seller rows are windowed inside value bands; the single-partition
    # exchanges serve the one-row grand total and the small band table.
    assert "windowspecdefinition(_band" in text
    assert text.count("SinglePartition") <= 2


def test_analysis_window_reaches_the_scan(spark, data_root):
    text = plan(reports.cap_analysis_window(spark, f"{data_root}/sf0.001"))
    pushed = [x for x in text.split("PushedFilters: [")[1:]]
    assert pushed and all("LessThan(order_purchase_timestamp" in x.split("]")[0] for x in pushed)


def test_profile_of_an_empty_table(spark, data_root):
    from dataclasses import replace

    from mercato.operators.audits import input_profile

    t = Marketplace.from_folder(spark, f"{data_root}/sf0.001")
    rows = input_profile(replace(t, merchants=t.merchants.limit(0))).where("table_name = 'merchants'").collect()
    assert sorted(tuple(r)[1:] for r in rows) == sorted((c, 0, 0, 0, 0) for c in t.merchants.columns)
