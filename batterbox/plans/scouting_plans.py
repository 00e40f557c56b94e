"""Jobs that judge hitters and pitches against the whole feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batterbox.config import DEFAULT, PITCH_COLUMNS, ReportConfig
from batterbox.operators import feed, run_values, standings
from batterbox.plans import sql_text as S
from batterbox.plans.common import current_pitches, fresh_output_dir, load_clean, merged_feed
from batterbox.sources.tables import read_pitches


def percentile_ranks_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Where the team's batters stand among all hitters on each main rate."""
    return standings.percentile_ranks(load_clean(spark, folder), cfg=cfg)


_LOW = ", ".join(f"'{s}'" for s in standings.LOW_IS_GOOD)

PERCENTILE_RANKS_SQL = f"""WITH {S.clean_cte()},
c AS (SELECT batter, {S.counts_sql()}, {S.cnt(S.SWING)} AS sw, {S.cnt(S.eq('pitch_call', 'StrikeSwinging'))} AS wh,
  {S.cnt('NOT ' + S.IN_ZONE + ' AND ' + S.SWING)} AS ch, avg(exit_speed) AS aev, max(exit_speed) AS mev,
  {S.cnt(S.HARD_HIT)} AS hh, {S.cnt(S.eq('pitch_call', 'InPlay'))} AS ip
  FROM clean WHERE batter IS NOT NULL GROUP BY batter),
r AS (SELECT batter, {S.rates_sql()}, {S.pct_sql('bb', 'ab')} AS walk_pct, {S.rnd('aev', 1)} AS avg_ev, {S.rnd('mev', 1)} AS max_ev,
  {S.pct_sql('hh', 'ip')} AS hard_hit_pct, {S.pct_sql('so', 'ab')} AS strikeout_pct, {S.pct_sql('wh', 'sw')} AS whiff_pct,
  {S.pct_sql('ch', 'sw', '0.0e0')} AS chase_pct FROM c WHERE pa >= 50),
u AS (UNPIVOT r ON COLUMNS(* EXCLUDE batter) INTO NAME stat VALUE value),
k AS (SELECT a.batter, a.stat, a.value, CAST(count(*) AS BIGINT) AS compared, count(*) FILTER (WHERE b.value = a.value) AS same,
  count(*) FILTER (WHERE CASE WHEN a.stat IN ({_LOW}) THEN b.value > a.value ELSE b.value < a.value END) AS worse
  FROM u a JOIN u b ON a.stat = b.stat WHERE a.batter IN (SELECT batter FROM roster) GROUP BY 1, 2, 3)
SELECT batter, stat, value, compared, {S.rnd('100.0e0 * ((worse + same / 2.0e0) / compared)', 1)} AS percentile FROM k"""


def pitch_run_values_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Run value of what each batter of the team sees, by pitch type."""
    current, target = current_pitches(spark, folder), fresh_output_dir(spark, "state_moves")
    moves = run_values.state_moves(current)
    moves.write.parquet(target)
    return run_values.pitch_run_values(current, cfg, spark.read.schema(moves.schema).parquet(target))


PITCH_RUN_VALUES_SQL = f"""WITH {S.clean_cte(source='current_pitches')},
p AS (SELECT pitch_uid, outs, balls, strikes, COALESCE(runs_scored, 0) AS runs,
  sum(COALESCE(runs_scored, 0)) OVER (h ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rest,
  lead({{'o': outs, 'b': balls, 's': strikes}}) OVER h AS after
  FROM current_pitches WINDOW h AS (PARTITION BY game_uid, inning, top_bottom ORDER BY pitch_no, pitch_uid)),
e AS (SELECT {{'o': outs, 'b': balls, 's': strikes}} AS state, avg(rest) AS ahead FROM p GROUP BY outs, balls, strikes),
v AS (SELECT p.pitch_uid, p.runs + COALESCE(n.ahead, 0) - o.ahead AS value FROM p
  JOIN e o ON o.state = {{'o': p.outs, 'b': p.balls, 's': p.strikes}} LEFT JOIN e n ON n.state = p.after)
SELECT rp.batter, rp.pitch_type, CAST(count(*) AS BIGINT) AS pitches, round(sum(v.value), 6) AS run_value
FROM rp JOIN v ON v.pitch_uid IS NOT DISTINCT FROM rp.pitch_uid GROUP BY 1, 2"""


def pitch_version_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every pitch with the time it was current, after new files of the feed were merged."""
    return feed.version_history(merged_feed(spark, read_pitches(spark, folder), "pitch_versions", feed.pitch_versions))


_OTHERS = ", ".join(f"{c} DESC NULLS LAST" for c in PITCH_COLUMNS if c not in ("pitch_uid", "received_at"))

PITCH_VERSION_HISTORY_SQL = f"""WITH d AS (SELECT * FROM pitches
  QUALIFY row_number() OVER (PARTITION BY pitch_uid, received_at ORDER BY {_OTHERS}) = 1)
SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(received_at) OVER w AS valid_to
FROM d WINDOW w AS (PARTITION BY pitch_uid ORDER BY received_at NULLS FIRST)"""
