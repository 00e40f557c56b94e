"""Text conventions of the pitch feed and the report's labels.

Operators type text by hand: a stored ``'NA'`` means missing, ``''`` is a value, and nothing is trimmed or
case-folded, so comparisons are exact.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from batterbox.functions.rounding import round_nearest


def present(c: Column) -> Column:
    """Text that is neither NULL nor the literal ``'NA'``."""
    return c.isNotNull() & (c != F.lit("NA"))


def na_to_null(c: Column) -> Column:
    """Map the stored ``'NA'`` to NULL; every other value, ``''`` included, is kept."""
    return F.when(c != F.lit("NA"), c)


def is_in(c: Column, values: Iterable[str]) -> Column:
    """``c in values`` that is false, never NULL, for a missing value."""
    return F.coalesce(c.isin(list(values)), F.lit(False))


def not_in(c: Column, values: Iterable[str]) -> Column:
    """``c not in values`` that is true for a missing value."""
    return ~is_in(c, values)


def is_eq(c: Column, value: str) -> Column:
    """``c == value`` that is false, never NULL, for a missing value."""
    return F.coalesce(c == F.lit(value), F.lit(False))


def lookup(c: Column, mapping: dict[str, str]) -> Column:
    """Look ``c`` up in a literal map; NULL when the key is missing or unmapped."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.when(c.isNotNull(), F.try_element_at(F.create_map(*pairs), c))


def display_name(batter: Column) -> Column:
    """``'Last, First'`` shown as ``'First Last'``; later parts are dropped; a name without ``', '`` stays."""
    parts = F.split(batter, ", ", -1)
    return F.when(
        F.instr(batter, ", ") > 0,
        F.concat(F.get(parts, 1), F.lit(" "), F.get(parts, 0)),
    ).otherwise(batter)


def trim_zero_decimal(text: Column) -> Column:
    """Drop a trailing ``'.0'``: ``'95.0'`` becomes ``'95'``."""
    return F.regexp_replace(text, r"\.0$", "")


def one_place_label(value: Column, missing: str = "NA") -> Column:
    """A value rounded to one place as text without a trailing ``.0``; ``missing`` when NULL."""
    rounded = round_nearest(value, 1)
    return F.coalesce(trim_zero_decimal(rounded.cast("string")), F.lit(missing))


def average_label(value: Column) -> Column:
    """An average printed with three decimals, e.g. ``'0.500'``."""
    return F.format_string("%.3f", value)


def percent_label(value: Column) -> Column:
    """A percentage printed without a trailing ``.0``: ``'50%'``, ``'33.3%'``."""
    return F.concat(trim_zero_decimal(value.cast("string")), F.lit("%"))
