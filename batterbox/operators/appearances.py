"""Plate appearances rebuilt from single pitches.

A running count of first pitches splits a game's ordered pitches into appearances. The count runs within a game, whose
pitches are few whatever the size of the feed, and the grouping by appearance reuses the game's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batterbox.functions import flags
from batterbox.operators.cleaning import normalize_pitch_type, nulls_for_na


def plate_appearances(current: DataFrame) -> DataFrame:
    """One row per appearance from a table with one row per pitch; nothing is dropped, untagged pitches included.

    An appearance starts at a game's first pitch and at every pitch numbered 1, and runs to the next start, so every pitch
    falls in exactly one. Who batted and how it ended come from its last pitch. ``complete`` tells that its pitches are
    numbered 1, 2, ... without a gap or repeat.
    """
    in_game = Window.partitionBy("game_uid").orderBy("pitch_no", "pitch_uid")
    starts = (F.row_number().over(in_game) == 1) | F.coalesce(F.col("pitch_of_pa") == 1, F.lit(False))
    numbered = nulls_for_na(current).select("*", starts.cast("int").alias("_start")).select(
        "*", F.sum("_start").over(in_game).cast("int").alias("pa_no"))
    ended = (
        F.when(flags.is_hbp(), F.lit("HitByPitch"))
        .when(flags.is_so() | flags.is_bb(), F.col("kor_bb"))
        .when(flags.in_play(), F.col("play_result"))
    )
    pitch = F.struct("pitch_no", "pitch_uid", "pitch_of_pa", normalize_pitch_type(F.col("pitch_type")).alias("pitch_type"),
                     "inning", "top_bottom", "batter", "batter_id", "pitcher_id", ended.alias("outcome"))
    each = numbered.groupBy("game_uid", "pa_no").agg(F.sort_array(F.collect_list(pitch)).alias("p")).select(
        "*", F.element_at("p", -1).alias("last"))
    return each.select(
        "game_uid", "pa_no", "last.inning", "last.top_bottom", "last.batter", "last.batter_id", "last.pitcher_id",
        F.size("p").cast("bigint").alias("pitches"), F.col("p.pitch_type").alias("pitch_types"), "last.outcome",
        F.coalesce(F.col("p.pitch_of_pa") == F.sequence(F.lit(1), F.size("p")), F.lit(False)).alias("complete"),
    )
