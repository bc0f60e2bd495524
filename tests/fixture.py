"""A hand-made marketplace small enough to check every report by hand.

All ids, people and values are made up for the tests. Six people (A-F) place
ten orders; each row exists to pin down one rule, noted beside it.
"""

from __future__ import annotations

from datetime import datetime as dt
from decimal import Decimal as D

from mercato.sources.schemas import BUYERS, CATALOG, MERCHANTS, PURCHASE_UNITS, PURCHASES
from mercato.sources.tables import Marketplace

PROMISED = dt(2020, 12, 31)

# order, customer record, person, state, status, purchased, delivered
ORDERS = [
    ("o1", "c1", "A", "SP", "delivered", dt(2020, 1, 31, 23), dt(2020, 2, 2, 1)),  # 2 calendar days, 1 elapsed
    ("o2", "c2", "A", "SP", "delivered", dt(2020, 2, 1, 1), dt(2020, 2, 5, 12)),  # two hours later, yet offset 1
    ("o3", "c3", "A", "RJ", "delivered", dt(2020, 6, 10, 12), dt(2020, 6, 20, 12)),  # second state; two categories
    ("o4", "c4", "B", "SP", "delivered", dt(2020, 1, 5, 10), dt(2020, 1, 10, 10)),
    ("o5", "c5", "B", "SP", "delivered", dt(2020, 1, 20, 10), None),  # repeat at offset 0; no arrival
    ("o6", "c6", "C", "RJ", "delivered", dt(2020, 4, 1, 12), dt(2020, 4, 8, 12)),  # recency exactly 90 days
    ("o7", "c7", "D", "RO", "delivered", dt(2020, 4, 1, 12, 0, 1), dt(2020, 4, 4, 12)),  # one second short of 90
    ("o8", "c8", "E", "SP", "canceled", dt(2020, 3, 15, 9), None),  # three units, one cancellation
    ("o9", "c9", "F", "RJ", "delivered", dt(2020, 6, 30, 12), dt(2020, 7, 3, 12)),  # no units, yet the anchor
    ("o10", "c10", "C", "RO", "shipped", dt(2020, 7, 2, 8), None),  # third status; puts C in RO
]

# order, product, seller, price, freight
UNITS = [
    ("o1", "p1", "s1", "100.00", "10.00"),
    ("o1", "p1", "s1", "100.00", "10.00"),
    ("o2", "p2", "s2", "50.00", "5.00"),
    ("o3", "p1", "s1", "100.00", "10.00"),
    ("o3", "p2", "s2", "50.00", "8.00"),
    ("o4", "p2", "s2", "40.00", "4.00"),
    ("o5", "p3", "s3", "20.00", "2.00"),
    ("o6", "p1", "s2", "160.00", "16.00"),
    ("o7", "p4", "s3", "0.00", "3.00"),
    ("o8", "p2", "s2", "30.00", "3.00"),
    ("o8", "p2", "s2", "30.00", "3.00"),
    ("o8", "p2", "s2", "30.00", "3.00"),
    ("o10", "p1", "s1", "90.00", "9.00"),
]

PRODUCTS = [("p1", "computers"), ("p2", "furniture"), ("p3", None), ("p4", "samples"), ("p5", "toys")]
SELLERS = ["s1", "s2", "s3", "s4"]


def build(spark, orders=ORDERS, units=UNITS, products=PRODUCTS, sellers=SELLERS, extra_buyers=()) -> Marketplace:
    purchases = spark.createDataFrame(
        [(o, c, s, p, p, None, d, PROMISED) for o, c, _, _, s, p, d in orders], PURCHASES
    )
    buyers = spark.createDataFrame(
        [(c, person, "01234", "city", state) for _, c, person, state, *_ in orders] + list(extra_buyers), BUYERS
    )
    unit_rows = []
    position: dict[str, int] = {}
    for o, p, s, price, freight in units:
        position[o] = position.get(o, 0) + 1
        unit_rows.append((o, position[o], p, s, PROMISED, D(price), None if freight is None else D(freight)))
    return Marketplace(
        purchases=purchases,
        buyers=buyers,
        purchase_units=spark.createDataFrame(unit_rows, PURCHASE_UNITS),
        catalog=spark.createDataFrame([(p, c, 1, 1, 1, 1, 1, 1, 1) for p, c in products], CATALOG),
        merchants=spark.createDataFrame([(s, "01234", "city", "SP") for s in sellers], MERCHANTS),
    )
