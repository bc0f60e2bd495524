"""Scoring fitted linear models as column expressions.

A fitted Spark ML logistic regression scores rows through a UDF that carries
the whole model object, training summary included, into every task. Its
coefficients are a handful of numbers on the original feature scale, so the
probability is written here as an ordinary expression instead: it stays inside
whole-stage code generation and ships nothing but literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def logistic_probability(model, columns: Sequence[str]) -> Column:
    """P(label = 1) of a fitted binary logistic regression over ``columns``, in the order it was fitted on."""
    weights = [float(w) for w in model.coefficients.toArray()]
    if len(weights) != len(columns):
        raise ValueError(f"model has {len(weights)} coefficients for {len(columns)} columns")
    margin = F.lit(float(model.intercept))
    for w, c in zip(weights, columns):
        margin = margin + F.lit(w) * F.col(c)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
