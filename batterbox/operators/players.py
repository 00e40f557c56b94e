"""Batting lines per player rather than per typed name.

A row without a player id belongs to the only id that its name is used with. Names are compared by a key, so that case and
spaces don't matter. Pitches are first reduced to counts per id and name, so identities are settled on a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batterbox.config import DEFAULT, ReportConfig
from batterbox.operators.batting import COUNT_COLUMNS, LINE_COLUMNS, add_rates, counting_aggs


def name_key(name: Column) -> Column:
    return F.lower(F.replace(name, F.lit(" "), F.lit("")))


def name_owners(clean: DataFrame) -> DataFrame:
    """(name_key, owner, ids): how many ids are used with a name, and the id if it is only one."""
    named = clean.filter(F.col("batter").isNotNull() & F.col("batter_id").isNotNull())
    seen = named.select(name_key(F.col("batter")).alias("name_key"), "batter_id").distinct()
    ids = seen.groupBy("name_key").agg(F.count("*").alias("ids"), F.min("batter_id").alias("owner"))
    return ids.select("name_key", F.when(F.col("ids") == 1, F.col("owner")).alias("owner"), "ids")


def player_lines(clean: DataFrame, players: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The batting line of every player with a pitch for the team, over all their rows, under their latest listed name."""
    for_team = F.count_if(F.col("batter_team") == F.lit(cfg.team)).alias("_team")
    counts = clean.groupBy("batter_id", "batter").agg(*counting_aggs(), for_team).withColumn("name_key", name_key(F.col("batter")))
    owned = counts.join(name_owners(clean), "name_key", "left").withColumn("player_id", F.coalesce("batter_id", "owner"))
    lines = (
        owned.filter(F.col("player_id").isNotNull()).groupBy("player_id")
        .agg(F.sort_array(F.collect_set("batter")).alias("names"), F.sum("_team").alias("_team"), *[F.sum(c).alias(c) for c in COUNT_COLUMNS])
        .filter(F.col("_team") > 0)
    )
    listed = players.groupBy("player_id").agg(F.max_by("player_name", "stint_start").alias("player_name"))
    return add_rates(lines).join(listed, "player_id", "left").select("player_id", "player_name", "names", *LINE_COLUMNS)


def unowned_pitches(clean: DataFrame) -> DataFrame:
    """Pitches that belong to no player, with the reason: the name is missing, shared by several ids, or used with none."""
    nameless = clean.filter(F.col("batter_id").isNull()).withColumn("name_key", name_key(F.col("batter")))
    reason = F.when(F.col("batter").isNull(), "no name").when(F.col("ids") > 1, "name of several players").otherwise("unknown name")
    return nameless.join(name_owners(clean), "name_key", "left").filter(F.col("owner").isNull()).select(
        "pitch_uid", "game_uid", "pitch_time", "batter_team", "batter", reason.alias("reason"))
