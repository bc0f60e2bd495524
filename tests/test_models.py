"""The delivery-time model: holdout selection, no use of held-out arrivals, and held-out accuracy."""

from dataclasses import replace
from datetime import datetime as dt
from datetime import timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from mercato.operators import models
from mercato.sources.tables import Marketplace
from tests import fixture

DAYS = {"SP": 5, "RJ": 20}


def _orders(arrival_shift: int = 0):
    """Made-up orders: SP takes 5 days and RJ 20, twelve orders per region and month, January to September 2020.

    The last delivered purchase falls in October, so July to September is held
    out. ``arrival_shift`` moves every held-out arrival, which must not change
    any prediction.
    """
    rows = []
    for month in range(1, 10):
        for state, days in DAYS.items():
            for i in range(12):
                order = f"{state}-{month}-{i}"
                bought = dt(2020, month, 1 + i, 10)
                late = arrival_shift if month >= 7 else 0
                rows.append((order, f"c-{order}", f"person-{order}", state, "delivered", bought, bought + timedelta(days=days + late)))
    rows += [
        ("anchor", "c-anchor", "Z", "SP", "DELIVERED", dt(2020, 10, 2), dt(2020, 10, 4)),  # any letter case; anchor month is not held out
        ("no-arrival", "c-na", "Y", "SP", "delivered", dt(2020, 8, 3), None),
        ("no-units", "c-nu", "X", "RJ", "delivered", dt(2020, 8, 4), dt(2020, 8, 9)),
        ("canceled", "c-ca", "W", "RJ", "canceled", dt(2020, 8, 5), None),
        ("no-buyer", "c-nb", "V", "RJ", "delivered", dt(2020, 8, 6), dt(2020, 8, 8)),
    ]
    return rows


def _bundle(spark, arrival_shift: int = 0) -> Marketplace:
    orders = _orders(arrival_shift)
    units = [(o[0], "p1" if o[3] == "SP" else "p2", "s1", "10.00", "1.00") for o in orders if o[0] != "no-units"]
    t = fixture.build(spark, orders=orders, units=units)
    # a repeated purchase row and a missing customer record
    return replace(
        t,
        purchases=t.purchases.unionByName(t.purchases.where(F.col("order_id") == "SP-8-0")),
        buyers=t.buyers.where(F.col("customer_id") != "c-nb"),
    )


def test_holdout_rows_and_region_medians(spark):
    rows = {r["order_id"]: r for r in models.delivery_days_model(_bundle(spark)).collect()}
    expected = {f"{s}-{m}-{i}" for s in DAYS for m in (7, 8, 9) for i in range(12)}
    assert set(rows) == expected
    for order, r in rows.items():
        state = order.split("-")[0]
        assert r["actual_days"] == DAYS[state]
        assert r["predicted_days"] == pytest.approx(DAYS[state])


def test_held_out_arrivals_are_never_used(spark):
    plain = {r["order_id"]: r["predicted_days"] for r in models.delivery_days_model(_bundle(spark)).collect()}
    shifted = models.delivery_days_model(_bundle(spark, arrival_shift=40)).collect()
    assert {r["order_id"]: r["predicted_days"] for r in shifted} == plain
    assert {r["actual_days"] for r in shifted} == {DAYS["SP"] + 40, DAYS["RJ"] + 40}


BASELINE_SQL = """
WITH anchor AS (
  SELECT date_trunc('month', max(order_purchase_timestamp)) AS m FROM purchases WHERE lower(order_status) = 'delivered'
), orders AS (
  SELECT DISTINCT p.order_id, b.customer_state AS state,
         date_diff('day', CAST(p.order_purchase_timestamp AS DATE), CAST(p.order_delivered_customer_date AS DATE)) AS days,
         CAST(p.order_purchase_timestamp AS DATE) AS d
  FROM purchases p JOIN (SELECT DISTINCT customer_id, customer_state FROM buyers) b USING (customer_id)
  WHERE lower(p.order_status) = 'delivered' AND p.order_delivered_customer_date IS NOT NULL
    AND p.order_id IN (SELECT order_id FROM purchase_units)
), split AS (
  SELECT o.*, o.d >= a.m - INTERVAL 3 MONTH AND o.d < a.m AS holdout, o.d < a.m - INTERVAL 3 MONTH AS train
  FROM orders o, anchor a
), means AS (
  SELECT state, avg(days) AS m FROM split WHERE train GROUP BY state
)
SELECT s.order_id, s.days, coalesce(means.m, (SELECT avg(days) FROM split WHERE train)) AS baseline
FROM split s LEFT JOIN means USING (state) WHERE s.holdout
"""


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_beats_region_mean_on_held_out_orders(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    con = duckdb.connect()
    for name in ("purchases", "buyers", "purchase_units"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    base = con.execute(BASELINE_SQL).df()
    got = models.delivery_days_model(Marketplace.from_folder(spark, folder)).toPandas()
    assert len(base) > 0 and got.order_id.is_unique
    merged = base.merge(got, on="order_id", how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged.days == merged.actual_days).all()
    model_error = (merged.actual_days - merged.predicted_days).abs().mean()
    baseline_error = (merged.actual_days - merged.baseline).abs().mean()
    assert model_error <= baseline_error
