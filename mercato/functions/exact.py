"""Exact ratios rounded half away from zero.

``round(100 * n / d, k)`` on doubles or wide decimals rounds twice (Spark
first rounds a decimal quotient to six places), so a stored 1.2349999 can
become 1.24. Every rounded ratio here is computed on integers instead:

    q = (2 * |n| * m + |d|) div (2 * |d|),  m = factor * 10^k
    result = sign(n * d) * q / 10^k

with ``n`` and ``d`` integer-valued (counts, or money in cents). The quotient
is exact, so the result is the double nearest the correctly rounded decimal.
A zero or NULL divisor gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def cents(money: Column) -> Column:
    """Money with two decimal places as an exact integer number of cents."""
    return (money * 100).cast(_INT)


def _floor_div(x: Column, y: Column) -> Column:
    # x >= 0, y > 0, both integral decimals: x - pmod(x, y) is a multiple of y,
    # so the decimal quotient is an exact integer.
    return ((x - F.pmod(x, y)) / y).cast("long")


def rounded_units(num: Column, den: Column, places: int, factor: int = 100) -> Column:
    """``factor * num / den`` rounded half away from zero, in units of 10^-places (a LONG)."""
    n = num.cast(_INT)
    d = den.cast(_INT)
    m = F.lit(factor * 10**places).cast(_INT)
    two = F.lit(2).cast(_INT)
    q = _floor_div(two * F.abs(n) * m + F.abs(d), two * F.abs(d))
    negative = (n < 0) != (d < 0)
    return F.when((d == 0) | d.isNull() | n.isNull(), F.lit(None).cast("long")).otherwise(
        F.when(negative & (n != 0), -q).otherwise(q)
    )


def rounded_ratio(num: Column, den: Column, places: int, factor: int = 100) -> Column:
    """``factor * num / den`` rounded half away from zero to ``places``, as DOUBLE.

    ``factor`` defaults to 100 (a percentage); use 1 for a plain mean.
    """
    return rounded_units(num, den, places, factor) / F.lit(float(10**places))


def pct(num: Column, den: Column, places: int) -> Column:
    """Percentage ``100 * num / den`` rounded half away from zero."""
    return rounded_ratio(num, den, places, 100)
