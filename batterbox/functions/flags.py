"""Per-pitch flags the report counts.

Each function returns a Column over a cleaned pitch row (``'NA'`` already NULL). ``in_zone`` and the flags
built on it are three-valued like SQL; every other flag is true or false, never NULL, because
set membership is false for a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from batterbox import config as C
from batterbox.config import DEFAULT, ReportConfig
from batterbox.functions.text import is_eq, is_in, not_in


def in_zone(cfg: ReportConfig = DEFAULT) -> Column:
    """Inside the rule-book zone; NULL when a coordinate is missing and the other does not rule it out."""
    z = cfg.zone
    return F.col("plate_side").between(z.side_lo, z.side_hi) & F.col("plate_height").between(
        z.height_lo, z.height_hi
    )


def swing(cfg: ReportConfig = DEFAULT) -> Column:
    return is_in(F.col("pitch_call"), cfg.swing_calls)


def chase(cfg: ReportConfig = DEFAULT) -> Column:
    return ~in_zone(cfg) & swing(cfg)


def zone_swing(cfg: ReportConfig = DEFAULT) -> Column:
    return in_zone(cfg) & swing(cfg)


def whiff() -> Column:
    return is_eq(F.col("pitch_call"), "StrikeSwinging")


def in_play() -> Column:
    return is_eq(F.col("pitch_call"), "InPlay")


def hard_hit(cfg: ReportConfig = DEFAULT) -> Column:
    """A ball in play hit between the hard-hit limits, bounds included; false when unmeasured."""
    ev = F.col("exit_speed")
    return F.coalesce(
        in_play() & ev.isNotNull() & ev.between(cfg.hard_hit_lo, cfg.hard_hit_hi), F.lit(False)
    )


def is_pa() -> Column:
    return is_in(F.col("pitch_call"), ("InPlay", "HitByPitch")) | is_in(F.col("kor_bb"), ("Strikeout", "Walk"))


def is_ab() -> Column:
    call, kor_bb, result = F.col("pitch_call"), F.col("kor_bb"), F.col("play_result")
    return (
        (is_eq(call, "InPlay") | is_eq(kor_bb, "Strikeout"))
        & not_in(call, ("HitByPitch",))
        & not_in(kor_bb, ("Walk",))
        & not_in(result, ("Sacrifice",))
    )


def is_result(name: str) -> Column:
    return is_eq(F.col("play_result"), name)


def is_hit() -> Column:
    return is_in(F.col("play_result"), C.HIT_RESULTS)


def is_so() -> Column:
    return is_eq(F.col("kor_bb"), "Strikeout")


def is_bb() -> Column:
    return is_eq(F.col("kor_bb"), "Walk")


def is_hbp() -> Column:
    return is_eq(F.col("pitch_call"), "HitByPitch")


def outcome_pitch() -> Column:
    """A pitch that ends in a ball in play or a strikeout: the rows of the average grid."""
    return is_eq(F.col("pitch_call"), "InPlay") | is_eq(F.col("kor_bb"), "Strikeout")


def grid_swing() -> Column:
    """A swing as the whiff grid counts it, fieldable fouls included."""
    return is_in(F.col("pitch_call"), C.GRID_SWING_CALLS)


def seen_pitch() -> Column:
    """A pitch counted in the pitch-share grids."""
    return is_in(F.col("pitch_call"), C.SEEN_CALLS)


def batted() -> Column:
    return is_in(F.col("hit_type"), C.BATTED_TYPES)


def hit_type_is(name: str) -> Column:
    return is_eq(F.col("hit_type"), name)


def first_pitch_strike() -> Column:
    return is_in(F.col("pitch_call"), C.STRIKE_CALLS)
