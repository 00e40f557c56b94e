"""Where a batter stands among all hitters of the feed, as a percentile on each main rate of the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batterbox.config import DEFAULT, ReportConfig
from batterbox.functions.rounding import pct, round_nearest
from batterbox.operators.batting import add_rates, counting_aggs
from batterbox.operators.discipline import profile_aggs, profile_rates

HIGH_IS_GOOD = ("batting_avg", "obp", "slg", "ops", "walk_pct", "avg_ev", "max_ev", "hard_hit_pct")
LOW_IS_GOOD = ("strikeout_pct", "whiff_pct", "chase_pct")


def percentile_ranks(clean: DataFrame, min_pa: int = 50, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One row per stat of each of the team's batters with ``min_pa`` appearances: value, batters compared and percentile.

    A batter is compared with every qualifying hitter; equal values count half. Rates are rounded, so a stat has few
    different values however many hitters there are. Ranks are taken over those values and joined back.
    """
    for_team = F.count_if(F.col("batter_team") == F.lit(cfg.team)).alias("_team")
    counts = clean.filter(F.col("batter").isNotNull()).groupBy("batter").agg(*counting_aggs(), *profile_aggs(cfg), for_team)
    rates = add_rates(counts.filter(F.col("pa") >= min_pa)).select(
        "batter", "_team", "batting_avg", "obp", "slg", "ops", pct(F.col("so"), F.col("ab")).alias("strikeout_pct"),
        pct(F.col("bb"), F.col("ab")).alias("walk_pct"), *profile_rates())
    stats = [F.struct(F.lit(s).alias("stat"), F.col(s).alias("value")) for s in HIGH_IS_GOOD + LOW_IS_GOOD]
    long = rates.select("batter", "_team", F.inline(F.array(*stats))).filter(F.col("value").isNotNull())
    goodness = F.when(F.col("stat").isin(*LOW_IS_GOOD), -F.col("value")).otherwise(F.col("value"))
    of_stat = Window.partitionBy("stat")
    ranked = long.groupBy("stat", "value").agg(F.count(F.lit(1)).alias("_equal")).select(
        "stat", "value", "_equal", F.sum("_equal").over(of_stat).alias("compared"),
        F.sum("_equal").over(of_stat.orderBy(goodness)).alias("_up_to"))
    share = (F.col("_up_to") - F.col("_equal") / 2) / F.col("compared")
    return long.filter(F.col("_team") > 0).join(ranked, ["stat", "value"]).select(
        "batter", "stat", "value", "compared", round_nearest(share * 100.0, 1).alias("percentile"))
