"""Numeric expressions for monetary amounts and features."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, expr, lit, nanvl, rint, try_divide

from squadworth.functions.sql_text import double, quoted

MILLION = 1_000_000


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. The sources use NaN for missing values, but Spark sorts it above every number."""
    return nanvl(value, lit(None))


def is_finite(value: Column | str) -> Column:
    """Return whether ``value`` is finite: false for NaN and infinities, null for null."""
    return F.abs(value) < math.inf


def to_millions(euros: Column | str) -> Column:
    """Convert euros to millions of euros without rounding."""
    return try_divide(euros, lit(float(MILLION)))


def round_half_even(value: Column | str, decimals: int = 0) -> Column:
    """Round half to even (banker's rounding), never returning -0.0."""
    # rint is one machine instruction; bround goes through decimal arithmetic.
    return rint(value) + 0.0 if decimals == 0 else bround(value, decimals)


def weighted_sum(
    columns: Sequence[str], weights: Sequence[float], intercept: float = 0.0
) -> Column:
    """Return ``intercept`` plus the weighted sum of ``columns``; null if any column is null, regardless of weight."""
    terms = (
        f"{quoted(name)} * {double(weight)}"
        for name, weight in zip(columns, weights, strict=True)
    )
    return expr(" + ".join([double(intercept), *terms]))
