"""Repeat-purchase model: who is scored, and that a region's repeat habit raises its buyers' scores."""

from datetime import datetime as dt
from datetime import timedelta

import duckdb
import pytest

from mercato.operators import repeat
from mercato.sources.tables import Marketplace
from tests import fixture


def _bundle(spark) -> Marketplace:
    """Made-up people: in RJ half of the early buyers come back within 30 days, in SP nobody does."""
    orders, units = [], []
    start = dt(2020, 1, 1, 10)
    for state in ("RJ", "SP"):
        for i in range(40):
            person = f"{state}-{i}"
            bought = start + timedelta(days=i)
            orders.append((f"{person}-a", f"c-{person}-a", person, state, "delivered", bought, bought + timedelta(days=5)))
            units.append((f"{person}-a", "p1", "s1", "50.00", "5.00"))
            if state == "RJ" and i % 2 == 0:
                later = bought + timedelta(days=30)
                orders.append((f"{person}-b", f"c-{person}-b", person, state, "delivered", later, later + timedelta(days=5)))
                units.append((f"{person}-b", "p1", "s1", "50.00", "5.00"))
    recent = dt(2020, 12, 1, 10)
    for state in ("RJ", "SP"):
        orders.append((f"new-{state}", f"c-new-{state}", f"new-{state}", state, "DELIVERED", recent, recent + timedelta(days=5)))
        units.append((f"new-{state}", "p1", "s1", "50.00", "5.00"))
    orders.append(("open", "c-open", "new-RJ", "RJ", "shipped", recent, None))  # not delivered: still one-time
    return fixture.build(spark, orders=orders, units=units, sellers=["s1"])


def test_one_time_buyers_scored_and_region_habit_counts(spark):
    rows = {r["customer_unique_id"]: r for r in repeat.repeat_purchase_model(_bundle(spark)).collect()}
    expected = {f"SP-{i}" for i in range(40)} | {f"RJ-{i}" for i in range(1, 40, 2)} | {"new-RJ", "new-SP"}
    assert set(rows) == expected
    assert rows["new-RJ"]["first_order_id"] == "new-RJ"
    assert all(0.0 < r["repeat_probability"] < 1.0 for r in rows.values())
    assert rows["new-RJ"]["repeat_probability"] > rows["new-SP"]["repeat_probability"]


ONE_TIME_SQL = """
SELECT b.customer_unique_id
FROM (SELECT DISTINCT order_id, customer_id FROM purchases WHERE lower(order_status) = 'delivered') p
JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM buyers) b USING (customer_id)
GROUP BY 1 HAVING count(*) = 1
"""


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_every_one_time_buyer_scored_once(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    con = duckdb.connect()
    for name in ("purchases", "buyers"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    want = {r[0] for r in con.execute(ONE_TIME_SQL).fetchall()}
    got = repeat.repeat_purchase_model(Marketplace.from_folder(spark, folder)).toPandas()
    assert got.customer_unique_id.is_unique and set(got.customer_unique_id) == want and want
    assert got.repeat_probability.between(0, 1).all()
