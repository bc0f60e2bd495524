"""The integer rounding formula against Python's decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mercato.functions.exact import cents, pct, rounded_ratio


def expected(n: int, d: int, places: int, factor: int):
    if d == 0:
        return None
    q = (Decimal(factor) * Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return float(q)


pairs = st.lists(
    st.tuples(st.integers(-10**12, 10**12), st.integers(-10**9, 10**9), st.integers(0, 6), st.sampled_from([1, 100])),
    min_size=1,
    max_size=40,
)


@settings(max_examples=10, deadline=None)
@given(pairs)
def test_rounded_ratio_matches_decimal(spark, rows):
    # One query per (places, factor) keeps the test fast.
    for k in {r[2] for r in rows}:
        for f in {r[3] for r in rows}:
            subset = [r for r in rows if r[2] == k and r[3] == f]
            if not subset:
                continue
            sdf = spark.createDataFrame([(n, d) for n, d, _, _ in subset], "n long, d long")
            out = sdf.select("n", "d", rounded_ratio(F.col("n"), F.col("d"), k, f).alias("r")).collect()
            for row in out:
                assert row["r"] == expected(row["n"], row["d"], k, f)


def test_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 4000), (123499997, 100000000)], "n long, d long")
    got = [r[0] for r in df.select(pct(F.col("n"), F.col("d"), 1)).collect()]
    assert got == [12.5, -12.5, 0.1, 123.5]
    assert [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 2, 1)).collect()] == [0.13, -0.13, 0.0, 1.23]


def test_money_in_cents(spark):
    df = spark.createDataFrame([("12.35",)], "m string").select(F.col("m").cast("decimal(18,2)").alias("m"))
    assert df.select(cents(F.col("m"))).first()[0] == 1235
