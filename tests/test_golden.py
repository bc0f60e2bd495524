"""Every report on the hand-made marketplace, against values worked out by hand."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from mercato.operators import categories, cohorts, customers, quality, revenue, sellers
from mercato.sources import tables
from tests import fixture


@pytest.fixture(scope="module")
def t(spark):
    return fixture.build(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_identity_cardinality(t):
    assert rows(quality.identity_cardinality(t)) == [(10, 6)]


def test_monthly_completeness_newest_first(t):
    assert rows(quality.monthly_completeness(t, last_n=5)) == [
        (date(2020, 7, 1), 1, 0, 0.0),
        (date(2020, 6, 1), 2, 2, 100.0),
        (date(2020, 4, 1), 2, 2, 100.0),
        (date(2020, 3, 1), 1, 0, 0.0),
        (date(2020, 2, 1), 1, 1, 100.0),
    ]


def test_analysis_cutoff_month(t):
    assert rows(quality.analysis_cutoff_month(t)) == [(date(2020, 6, 1), 100.0)]


def test_freight_consistency(t):
    assert rows(quality.freight_consistency(t)) == [("o8", "s2", "p2", 3, 1), ("o1", "s1", "p1", 2, 1)]


def test_freight_audit_by_grain(t):
    got = {r[0]: r[1:] for r in rows(quality.freight_audit_by_grain(t))}
    # o1 (2 units), o3 (2 units, freights 10 and 8), o8 (3 units) at order grain.
    assert got == {"order": (3, 2, 66.67), "order_seller": (2, 2, 100.0), "order_product": (2, 2, 100.0)}


def test_frequency_distribution(t):
    assert rows(customers.frequency_distribution(t)) == [(1, 3), (2, 1), (3, 1)]


def test_repeat_rate_by_state_counts_every_state_of_a_person(t):
    assert rows(customers.repeat_rate_by_state(t, min_customers=2)) == [
        ("RJ", 3, 1, 33.33),
        ("RO", 2, 0, 0.0),
        ("SP", 2, 2, 100.0),
    ]


def test_repeat_buyer_summary(t):
    assert rows(customers.repeat_buyer_summary(t)) == [(5, 3, 2, 40.0, 3)]


def test_weighted_retention_keeps_young_cohorts_in_the_base(t):
    assert rows(cohorts.weighted_retention(t, min_cohort=2)) == [(1, 2, 4, 1, 25.0), (5, 2, 4, 1, 25.0)]


def test_observed_offsets_come_from_the_data(t):
    assert sorted(r[0] for r in rows(cohorts.observed_offsets(t))) == [1, 5]


def test_mature_retention_drops_cohorts_too_young(t):
    # Last month June: January reaches 1..5, April reaches 1..2.
    got = rows(cohorts.mature_cohort_retention(t, min_cohort=2))
    assert got[0] == (1, 2, 4, 1, 25.0)
    assert got[-1] == (5, 1, 2, 1, 50.0)


def test_retention_matrix_offset_zero_is_cohort_size(t):
    matrix = {(r[0], r[1]): r[2] for r in rows(cohorts.retention_matrix(t))}
    sizes = {r[0]: r[1] for r in rows(cohorts.cohort_sizes(t, min_cohort=1))}
    assert {c: matrix[(c, 0)] for c in sizes} == sizes


def test_revenue_growth_fills_gaps(t):
    assert rows(revenue.revenue_growth(t)) == [
        (date(2020, 1, 1), 3, D("286.00"), None, None),
        (date(2020, 2, 1), 1, D("55.00"), D("286.00"), -80.8),
        (date(2020, 3, 1), 0, D("0.00"), D("55.00"), -100.0),
        (date(2020, 4, 1), 2, D("179.00"), D("0.00"), None),
        (date(2020, 5, 1), 0, D("0.00"), D("179.00"), -100.0),
        (date(2020, 6, 1), 1, D("168.00"), D("0.00"), None),
    ]


def test_category_economics(t):
    assert rows(categories.category_economics(t, min_orders=1)) == [
        ("computers", 4, D("550.00"), D("55.00"), 10.0, 137.5),
        ("furniture", 4, D("230.00"), D("26.00"), 11.3, 57.5),
        (None, 1, D("20.00"), D("2.00"), 10.0, 20.0),
        ("samples", 1, D("0.00"), D("3.00"), None, 0.0),
    ]


def test_seller_performance_filters_before_ranking(t):
    got = rows(sellers.seller_performance(t, min_orders=3))
    assert [r[:7] for r in got] == [
        ("s1", 0, 3, 0.0, D("390.00"), D("390.00"), 50.0),
        ("s2", 1, 4, 20.0, D("390.00"), D("780.00"), 50.0),
    ]
    assert got[0][7] == pytest.approx(97.5) and got[1][7] == pytest.approx(390 / 7)


def test_delivery_sla_weights_units_and_rounds_half_up(t):
    assert rows(categories.delivery_sla(t, min_orders=1)) == [
        ("furniture", 4, 6.3, 25.0),
        ("computers", 3, 5.3, 0.0),
        ("samples", 1, 3.0, 0.0),
        (None, 1, None, 0.0),
    ]


def test_rfm_segments_recency_in_whole_days(t):
    got = {r[0]: r[1:] for r in rows(customers.rfm_segments(t))}
    assert got == {
        "A": (20, 3, D("443.00"), "Champion"),
        "C": (90, 1, D("176.00"), "Lost"),
        "B": (162, 2, D("66.00"), "Returning, inactive"),
        "D": (89, 1, D("3.00"), "New / recent one-timer"),
    }


def test_recency_anchor_counts_orders_without_units(t):
    assert rows(customers.recency_anchor(t)) == [(datetime(2020, 6, 30, 12),)]


def test_second_purchase_gap(t):
    # A: 01-31 23:00 -> 02-01 01:00 is 2 hours; B: 01-05 -> 01-20 is 360 hours.
    assert rows(customers.second_purchase_gap(t)) == [
        ("0-72h", 1, 50.0), ("3-30d", 1, 50.0), ("30-180d", 0, 0.0), ("180d+", 0, 0.0)
    ]


def test_new_vs_returning_adds_up(t):
    split = rows(revenue.new_vs_returning_revenue(t))
    total = {r[0]: r[2] for r in rows(revenue.gap_filled_revenue(t))}
    assert all(n + r + u == total[m] for m, n, r, u in split)
    assert split[1] == (date(2020, 2, 1), D("0.00"), D("55.00"), D("0.00"))


def test_cap_analysis_window_keeps_through_month(t):
    capped = tables.cap_analysis_window(t, date(2020, 4, 1))
    assert sorted(r[0] for r in capped.select("order_id").collect()) == ["o1", "o2", "o4", "o5", "o6", "o7", "o8"]


# ---- variations ------------------------------------------------------------


def test_null_freight_drops_the_unit_from_revenue(spark):
    units = fixture.UNITS + [("o4", "p2", "s2", "999.00", None)]
    t = fixture.build(spark, units=units)
    jan = rows(revenue.monthly_revenue(t).where("month = date'2020-01-01'"))
    assert jan == [(date(2020, 1, 1), 3, D("286.00"))]


def test_null_and_mixed_case_status(spark):
    orders = list(fixture.ORDERS)
    orders[3] = ("o4", "c4", "B", "SP", "DELIVERED", orders[3][5], orders[3][6])
    orders[9] = ("o10", "c10", "C", "RO", None, orders[9][5], None)
    t = fixture.build(spark, orders=orders)
    assert rows(customers.frequency_distribution(t)) == [(1, 3), (2, 1), (3, 1)]
    base = {r[0]: r[1:4] for r in rows(sellers.seller_base(t))}
    # o10 has no status: neither canceled nor active, but its price counts.
    assert base["s1"] == (0, 2, D("390.00"))


def test_no_delivered_orders_gives_empty_series(spark):
    orders = [o[:4] + ("canceled",) + o[5:] for o in fixture.ORDERS]
    t = fixture.build(spark, orders=orders)
    assert rows(revenue.month_spine(t)) == []
    assert rows(revenue.revenue_growth(t)) == []
    assert rows(cohorts.weighted_retention(t, min_cohort=1)) == []


def test_unknown_seller_and_product_are_left_out(spark):
    units = fixture.UNITS + [("o4", "p9", "s2", "5.00", "1.00"), ("o4", "p2", "s9", "7.00", "1.00")]
    t = fixture.build(spark, units=units)
    econ = {r[0]: r[1:3] for r in rows(categories.category_economics(t, min_orders=1))}
    assert econ["furniture"] == (4, D("237.00"))
    assert "s9" not in {r[0] for r in rows(sellers.seller_base(t))}


def test_offset_seen_only_in_a_small_cohort_still_counts(spark):
    # F (June cohort, size 1) returns in August: offset 2 appears for no eligible cohort.
    orders = fixture.ORDERS + [("o11", "c11", "F", "RJ", "delivered", datetime(2020, 8, 3), datetime(2020, 8, 9))]
    t = fixture.build(spark, orders=orders)
    got = rows(cohorts.weighted_retention(t, min_cohort=2))
    assert (2, 2, 4, 0, 0.0) in got
