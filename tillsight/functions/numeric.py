"""Numeric helpers that keep ANSI mode from raising on empty or constant input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def round_half_away(value: str | Column, decimals: int) -> Column:
    """Round to ``decimals`` places, halves away from zero, as a double."""
    return F.round(_c(value).cast("double"), decimals)


def pct_change_down(baseline: str | Column, model: str | Column) -> Column:
    """100 x (baseline - model) / baseline: how much lower the model error is."""
    b = _c(baseline)
    return F.try_divide((b - _c(model)) * F.lit(100.0), b)


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation that is null (never an error) for constant sides."""
    xs, ys = _c(x), _c(y)
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
