"""Cancellation risk: which orders are scored, and that a seller's failures raise its open orders' risk."""

from dataclasses import replace
from datetime import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from mercato.operators import risk
from mercato.sources.tables import Marketplace
from tests import fixture

DAY = dt(2020, 5, 1, 12)


def _bundle(spark) -> Marketplace:
    """Made-up orders: seller s-bad fails 15 of 20 closed orders, seller s-good 1 of 40."""
    orders, units = [], []
    for seller, total, failed in (("s-bad", 20, 15), ("s-good", 40, 1)):
        for i in range(total):
            order = f"{seller}-{i}"
            status = "canceled" if i < failed else "delivered"
            orders.append((order, f"c-{order}", f"person-{order}", "SP", status, DAY, None))
            units.append((order, "p1", seller, "50.00", "5.00"))
    orders += [
        ("open-bad", "c-ob", "A", "SP", "Shipped", DAY, None),  # status in any letter case
        ("open-good", "c-og", "B", "SP", "processing", DAY, None),
        ("open-no-units", "c-on", "C", "SP", "created", DAY, None),
        ("open-no-buyer", "c-nb", "D", "RJ", "approved", DAY, None),
        ("no-status", "c-ns", "E", "SP", None, DAY, None),
        ("lost", "c-un", "F", "SP", "unavailable", DAY, None),
    ]
    units += [
        ("open-bad", "p1", "s-bad", "50.00", "5.00"),
        ("open-good", "p1", "s-good", "50.00", "5.00"),
        ("open-no-buyer", "p1", "s-good", "50.00", "5.00"),
        ("no-status", "p1", "s-bad", "50.00", "5.00"),
    ]
    t = fixture.build(spark, orders=orders, units=units, sellers=["s-bad", "s-good"])
    # a repeated open order and a missing customer record
    return replace(
        t,
        purchases=t.purchases.unionByName(t.purchases.where(F.col("order_id") == "open-bad")),
        buyers=t.buyers.where(F.col("customer_id") != "c-nb"),
    )


def test_open_orders_scored_once_and_seller_failures_raise_risk(spark):
    rows = {r["order_id"]: r for r in risk.cancellation_risk_model(_bundle(spark)).collect()}
    assert set(rows) == {"open-bad", "open-good", "open-no-units", "open-no-buyer"}
    assert rows["open-bad"]["order_status"] == "shipped"
    assert all(0.0 < r["cancellation_risk"] < 1.0 for r in rows.values())
    assert rows["open-bad"]["cancellation_risk"] > rows["open-good"]["cancellation_risk"]
    assert rows["open-bad"]["seller_risk"] > rows["open-good"]["seller_risk"]


def test_without_both_outcomes_risk_is_the_failed_share(spark):
    t = _bundle(spark)
    delivered_only = t.with_purchases(t.purchases.where(~F.lower("order_status").isin("canceled", "unavailable")))
    rows = risk.cancellation_risk_model(delivered_only).collect()
    assert rows and all(r["cancellation_risk"] == 0.0 for r in rows)


OPEN_SQL = """
SELECT DISTINCT order_id FROM purchases
WHERE lower(order_status) IN ('created', 'approved', 'invoiced', 'processing', 'shipped')
"""


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_every_open_order_scored_with_a_probability(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW purchases AS SELECT * FROM read_parquet('{folder}/purchases.parquet')")
    want = {r[0] for r in con.execute(OPEN_SQL).fetchall()}
    got = risk.cancellation_risk_model(Marketplace.from_folder(spark, folder)).toPandas()
    assert got.order_id.is_unique and set(got.order_id) == want and want
    assert got.cancellation_risk.between(0, 1).all()
