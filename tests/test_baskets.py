"""Product pairs and follow-up purchases against counts that compare everything with everything."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from mercato.operators import baskets
from tests import fixture

START = datetime(2020, 1, 1)


def _market(spark, orders, units, categories=()):
    """A made-up market: (order, person, time) rows, (order, product) units and (product, category) labels."""
    return fixture.build(
        spark,
        orders=[(o, f"c{o}", person, "SP", "delivered", at, at) for o, person, at in orders],
        units=[(o, p, "s1", "1.00", "1.00") for o, p in units],
        products=list(categories) or [("p0", "x")],
    )


@pytest.mark.parametrize("least", [1, 2, 3])
@pytest.mark.parametrize("large", [1, 3, 1000])
def test_pairs_do_not_depend_on_what_counts_as_large(spark, least, large):
    rng = random.Random(least)
    units = [(f"o{o}", f"p{rng.randrange(9)}") for o in range(12) for _ in range(rng.randrange(1, 5))]
    # three orders hold nearly everything, one of them products that no other order has
    units += [(o, f"p{p}") for o, n in (("big1", 30), ("big2", 8), ("big3", 7)) for p in range(n)]
    t = _market(spark, [(o, "A", START) for o in {o for o, _ in units}], units)
    together = defaultdict(int)
    products = defaultdict(set)
    for o, p in units:
        products[o].add(p)
    for basket in products.values():
        for pair in combinations(sorted(basket), 2):
            together[pair] += 1
    expected = sorted((a, b, n) for (a, b), n in together.items() if n >= least)
    found = baskets.product_pair_counts(t, min_orders=least, large_basket=large).collect()
    assert sorted(map(tuple, found)) == expected


def test_follow_ups_of_a_person_with_very_many_orders(spark):
    rng = random.Random(3)
    categories = [(f"p{i}", f"k{i % 4}" if i else None) for i in range(8)]
    orders, units = [], []
    for i in range(400):
        person = "hot" if i % 2 else f"person{rng.randrange(40)}"
        # whole hours, so that follow-ups of exactly 0 and 72 hours occur; neither counts
        orders.append((f"o{i}", person, START + timedelta(hours=rng.randrange(24 * 40))))
        units += [(f"o{i}", f"p{rng.randrange(8)}") for _ in range(rng.randrange(3))]
    orders += [("e1", "edge", START), ("e2", "edge", START + timedelta(hours=72)), ("e3", "edge", START)]
    units += [("e1", "p1"), ("e2", "p2"), ("e3", "p3")]
    kind, kinds = dict(categories), defaultdict(set)
    for o, p in units:
        if kind[p]:
            kinds[o].add(kind[p])
    buyers, owners = defaultdict(set), defaultdict(set)
    for o, person, at in orders:
        for a in kinds[o]:
            owners[a].add(person)
            for o2, person2, at2 in orders:
                if person2 == person and timedelta(0) < at2 - at < timedelta(hours=72):
                    for b in kinds[o2]:
                        buyers[a, b].add(person)
    expected = sorted((a, b, len(people), len(owners[a])) for (a, b), people in buyers.items())
    found = baskets.cross_sell_within(_market(spark, orders, units, categories)).collect()
    assert sorted(tuple(r)[:4] for r in found) == expected
