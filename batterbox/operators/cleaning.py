"""Cleaning, the team roster and the roster's pitches: the input of every report panel.

* ``clean_pitches`` drops untagged pitches and folds pitch types into families.
* ``team_roster`` lists the batter names that have a cleaned pitch for the team.
* ``roster_pitches`` keeps every cleaned pitch of those names, whatever team the row names, because the
  report follows the batter, not the team column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batterbox.config import DEFAULT, PITCH_TYPE_RECODES, ReportConfig
from batterbox.functions.text import na_to_null, present


def normalize_pitch_type(c, mapping: dict[str, str] = PITCH_TYPE_RECODES):
    """Recode tagged pitch types to their family; other values pass through unchanged."""
    expr = None
    for family in dict.fromkeys(mapping.values()):
        sources = [k for k, v in mapping.items() if v == family]
        cond = c.isin(sources)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return expr.otherwise(c) if expr is not None else c


def drop_untagged(df: DataFrame) -> DataFrame:
    """Keep pitches whose type is present and not 'Undefined'; an empty type is kept."""
    pt = F.col("pitch_type")
    return df.filter(present(pt) & (pt != F.lit("Undefined")))


def nulls_for_na(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Return the stored text 'NA' as NULL in every string column except ``keep``."""
    cols = [
        na_to_null(F.col(f.name)).alias(f.name)
        if f.dataType.typeName() == "string" and f.name not in keep
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def clean_pitches(pitches: DataFrame) -> DataFrame:
    """Untagged pitches dropped, pitch types folded into families, 'NA' text returned as NULL.

    Row-level and narrow: the filter reaches the Parquet scan and nothing shuffles.
    """
    kept = drop_untagged(pitches)
    cleaned = nulls_for_na(kept)
    return cleaned.withColumn("pitch_type", normalize_pitch_type(F.col("pitch_type")))


def team_roster(clean: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Distinct batter names with at least one cleaned pitch for the team; a missing name is left out."""
    return (
        clean.filter((F.col("batter_team") == F.lit(cfg.team)) & F.col("batter").isNotNull())
        .select("batter")
        .distinct()
    )


def feed_team_roster(pitches: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The same names as ``team_roster(clean_pitches(pitches))``, read from the stored feed.

    The team test runs on the stored column, where ``batter_team = <team>`` is a plain predicate that reaches
    the Parquet scan (row groups without the team are skipped by their statistics and dictionaries); on the
    cleaned column it sits behind the 'NA' mapping and cannot. Both agree because the team is never 'NA'.
    """
    if cfg.team == "NA":
        raise ValueError("the team code 'NA' means missing")
    team_rows = drop_untagged(pitches).filter((F.col("batter_team") == F.lit(cfg.team)) & present(F.col("batter")))
    return team_rows.select("batter").distinct()


def roster_size(roster: DataFrame) -> tuple[int, int]:
    """Rows and bytes of names in a roster; one small aggregate job."""
    row = roster.agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.octet_length("batter")), F.lit(0)).alias("b")
    ).first()
    return int(row["n"]), int(row["b"])


def restrict_to_roster(df: DataFrame, roster: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Semi join of any pitch-level frame to a roster on the exact batter text.

    The roster is broadcast only after its measured size is under ``cfg.roster_broadcast_bytes``; a larger
    one goes through a shuffled semi join, where adaptive execution splits a hot batter's partition.
    """
    _, nbytes = roster_size(roster)
    side = F.broadcast(roster) if nbytes <= cfg.roster_broadcast_bytes else roster
    return df.join(side, on="batter", how="left_semi").select(*df.columns)


def feed_roster_pitches(pitches: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """``roster_pitches(clean_pitches(pitches))`` with the roster taken by :func:`feed_team_roster`."""
    return restrict_to_roster(clean_pitches(pitches), feed_team_roster(pitches, cfg), cfg)


def roster_pitches(clean: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Every cleaned pitch of a rostered batter name, other teams' rows and repeats included."""
    return restrict_to_roster(clean, team_roster(clean, cfg), cfg)
