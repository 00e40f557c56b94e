"""Rounding and ratios as the report prints them.

The report rounds like R 4: take ``lo = floor(v * 10^d) / 10^d`` and ``hi = ceil(v * 10^d) / 10^d`` in
double arithmetic and return the nearer; on an exact tie return the one whose last digit is even.
Spark's ``round`` (half up) and ``bround`` (half even on the decimal value) both differ from it on
values such as 1/16 or 1/80, so the rule is written out with built-in expressions and stays inside
whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_nearest(value: Column, digits: int) -> Column:
    """Round ``value`` to ``digits`` places by the nearer-of-floor-and-ceil rule; NULL stays NULL."""
    return round_to_scale(value, F.lit(float(10 ** digits)))


def round_to_scale(value: Column, scale: Column) -> Column:
    """The same rule with the power of ten as a column (``1000.0`` for three places), so rows of one table can
    round to different places with one expression."""
    scaled = value * scale
    low_units = F.floor(scaled)
    low = low_units / scale
    high = F.ceil(scaled) / scale
    below = value - low
    above = high - value
    return (
        F.when(below < above, low)
        .when(above < below, high)
        .when(low_units % 2 == 0, low)
        .otherwise(high)
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is zero or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def pct(numerator: Column, denominator: Column, digits: int = 1, on_zero: float | None = None) -> Column:
    """A percentage: divide first, multiply by 100, then round. ``on_zero`` replaces a zero denominator."""
    value = round_nearest(ratio(numerator, denominator) * F.lit(100.0), digits)
    if on_zero is None:
        return value
    return F.when(denominator == 0, F.lit(float(on_zero))).otherwise(value)


def rate(numerator: Column, denominator: Column, digits: int = 3, on_zero: float | None = None) -> Column:
    """A rounded rate such as a batting average; ``on_zero`` replaces a zero denominator."""
    value = round_nearest(ratio(numerator, denominator), digits)
    if on_zero is None:
        return value
    return F.when(denominator == 0, F.lit(float(on_zero))).otherwise(value)


def round_sql(expr: str, digits: int) -> str:
    """The same rounding rule as SQL text, for checking queries against another engine."""
    scale = f"{float(10 ** digits)!r}"
    v = f"({expr})"
    lo = f"(floor({v} * {scale}) / {scale})"
    hi = f"(ceil({v} * {scale}) / {scale})"
    return (
        f"(CASE WHEN {v} - {lo} < {hi} - {v} THEN {lo} "
        f"WHEN {hi} - {v} < {v} - {lo} THEN {hi} "
        f"WHEN CAST(floor({v} * {scale}) AS BIGINT) % 2 = 0 THEN {lo} ELSE {hi} END)"
    )
