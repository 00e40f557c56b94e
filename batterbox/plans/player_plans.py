"""Jobs about players and appearances rather than typed names and single pitches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batterbox.config import DEFAULT, ReportConfig
from batterbox.operators import appearances, discipline, players, reissue
from batterbox.operators.batting import COUNT_COLUMNS
from batterbox.plans import sql_text as S
from batterbox.plans.common import current_pitches, fresh_output_dir, load_clean
from batterbox.sources.tables import read_pitches, read_players


def plate_appearances_job(spark: SparkSession, folder: str) -> DataFrame:
    """Who faced whom in every plate appearance, the pitch types in order, and how it ended."""
    return appearances.plate_appearances(current_pitches(spark, folder))


PLATE_APPEARANCES_SQL = f"""WITH {S.CURRENT_PITCHES_CTE},
p AS (
  SELECT game_uid, pitch_uid, pitch_no, pitch_of_pa, inning, NULLIF(top_bottom, 'NA') AS top_bottom, NULLIF(batter, 'NA') AS batter,
    batter_id, pitcher_id, pitch_call, kor_bb, NULLIF(play_result, 'NA') AS play_result,
    CASE WHEN pitch_type IN ('Sinker', 'FourSeamFastBall') THEN 'Fastball' WHEN pitch_type = 'Splitter' THEN 'ChangeUp'
      ELSE NULLIF(pitch_type, 'NA') END AS pitch_type,
    row_number() OVER g AS place
  FROM current_pitches WINDOW g AS (PARTITION BY game_uid ORDER BY pitch_no, pitch_uid)
),
n AS (SELECT *, CAST(count(*) FILTER (WHERE place = 1 OR pitch_of_pa = 1) OVER
  (PARTITION BY game_uid ORDER BY pitch_no, pitch_uid ROWS UNBOUNDED PRECEDING) AS INTEGER) AS pa_no FROM p),
k AS (SELECT *, row_number() OVER (PARTITION BY game_uid, pa_no ORDER BY place) AS k,
  row_number() OVER (PARTITION BY game_uid, pa_no ORDER BY place DESC) AS back FROM n),
t AS (SELECT game_uid, pa_no, CAST(count(*) AS BIGINT) AS pitches, list(pitch_type ORDER BY place) AS pitch_types,
  bool_and(COALESCE(pitch_of_pa = k, FALSE)) AS complete FROM k GROUP BY 1, 2)
SELECT t.game_uid, t.pa_no, l.inning, l.top_bottom, l.batter, l.batter_id, l.pitcher_id, t.pitches, t.pitch_types,
  CASE WHEN l.pitch_call = 'HitByPitch' THEN 'HitByPitch' WHEN l.kor_bb IN ('Walk', 'Strikeout') THEN l.kor_bb
    WHEN l.pitch_call = 'InPlay' THEN l.play_result END AS outcome, t.complete
FROM t JOIN k l ON l.game_uid = t.game_uid AND l.pa_no = t.pa_no AND l.back = 1"""


def reports_to_reissue_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Monthly batting lines that late or re-tagged pitches have changed since the month ended."""
    return reissue.reports_to_reissue(read_pitches(spark, folder), cfg)


def _state_sql(state: str, known: str) -> str:
    order = "received_at DESC, batter DESC NULLS LAST, pitch_type DESC NULLS LAST, pitch_call DESC NULLS LAST, kor_bb DESC NULLS LAST, play_result DESC NULLS LAST, pitch_time DESC"
    return f"""SELECT '{state}' AS state, p.*, m.month FROM pitches p CROSS JOIN m WHERE {known}
  QUALIFY row_number() OVER (PARTITION BY m.month, pitch_uid ORDER BY {order}) = 1"""


def _both_sql(columns: tuple[str, ...], zero: str = "NULL") -> str:
    return ", ".join(f"COALESCE(max({c}) FILTER (WHERE state = '{s}'), {zero}) AS {c}_{s}" for c in columns for s in ("then", "now"))


REPORTS_TO_REISSUE_SQL = f"""WITH {S.clean_cte()},
m AS (SELECT DISTINCT CAST(date_trunc('month', timezone('UTC', pitch_time)) AS DATE) AS month FROM pitches),
s AS ({_state_sql("then", "timezone('UTC', received_at) < m.month + INTERVAL 1 MONTH")} UNION ALL {_state_sql("now", "TRUE")}),
c AS (SELECT * REPLACE (NULLIF(batter, 'NA') AS batter, NULLIF(pitch_call, 'NA') AS pitch_call, NULLIF(kor_bb, 'NA') AS kor_bb, NULLIF(play_result, 'NA') AS play_result)
  FROM s WHERE pitch_type NOT IN ('NA', 'Undefined') AND CAST(date_trunc('month', timezone('UTC', pitch_time)) AS DATE) = month),
counts AS (SELECT batter, month, state, {S.counts_sql()} FROM c WHERE batter IN (SELECT batter FROM roster) GROUP BY 1, 2, 3),
l AS (SELECT *, {S.rates_sql()} FROM counts),
b AS (SELECT batter, month, {_both_sql(COUNT_COLUMNS, "0")}, {_both_sql(("batting_avg", "ops"))} FROM l GROUP BY 1, 2)
SELECT batter, month, pa_then, pa_now, ab_then, ab_now, h_then, h_now, batting_avg_then, batting_avg_now, ops_then, ops_now
FROM b WHERE {" OR ".join(f"{c}_then <> {c}_now" for c in COUNT_COLUMNS)}"""


def player_reports_merged_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One batting line per player; stored beside a list of the pitches that belong to nobody, for review."""
    target, clean = fresh_output_dir(spark, "player_reports"), load_clean(spark, folder)
    players.unowned_pitches(clean).write.parquet(f"{target}/unowned")
    players.player_lines(clean, read_players(spark, folder), cfg).write.parquet(f"{target}/lines")
    return spark.read.parquet(f"{target}/lines")


PLAYER_REPORTS_MERGED_SQL = f"""WITH {S.clean_cte()},
k AS (SELECT *, lower(replace(batter, ' ', '')) AS name_key FROM clean),
o AS (SELECT name_key, min(batter_id) AS owner FROM k WHERE batter_id IS NOT NULL AND name_key IS NOT NULL
  GROUP BY name_key HAVING count(DISTINCT batter_id) = 1),
r AS (SELECT k.*, COALESCE(k.batter_id, o.owner) AS player_id FROM k LEFT JOIN o ON k.name_key = o.name_key),
counts AS (
  SELECT player_id, list_sort(list_distinct(list(batter) FILTER (WHERE batter IS NOT NULL))) AS names,
  {S.counts_sql()}
  FROM r WHERE player_id IS NOT NULL GROUP BY player_id HAVING count(*) FILTER (WHERE batter_team = 'HLC_FOX') > 0
),
n AS (SELECT player_id, arg_max(player_name, stint_start) AS player_name FROM players GROUP BY player_id)
SELECT c.player_id, n.player_name, COALESCE(c.names, []) AS names, {S.LINE_COLS},
  {S.rates_sql()}
FROM counts c LEFT JOIN n ON n.player_id = c.player_id"""


def pitching_staff_report_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """What every pitcher throws, how hard, and how batters fare against it."""
    return discipline.pitching_staff(load_clean(spark, folder), cfg)


PITCHING_STAFF_REPORT_SQL = f"""WITH {S.clean_cte()},
p AS (SELECT pitcher_id, pitch_type, min(pitcher) AS pitcher, CAST(count(*) AS BIGINT) AS pitches, avg(rel_speed) AS speed, avg(spin_rate) AS spin,
  {S.cnt(S.IN_ZONE)} AS inside, {S.cnt(f'{S.IN_ZONE} IS NOT NULL')} AS located, {S.cnt(S.eq('pitch_call', 'StrikeSwinging'))} AS whiffs,
  {S.cnt(S.SWING)} AS swings, {S.cnt(S.HIT)} AS h, {S.cnt(S.AB)} AS ab
  FROM clean GROUP BY pitcher_id, pitch_type)
SELECT pitcher_id, pitch_type, pitcher, pitches, {S.pct_sql('pitches', 'sum(pitches) OVER (PARTITION BY pitcher_id)')} AS pitch_pct,
  {S.rnd('speed', 1)} AS avg_speed, {S.rnd('spin', 1)} AS avg_spin, {S.pct_sql('inside', 'located')} AS zone_pct,
  {S.pct_sql('whiffs', 'swings')} AS whiff_pct, {S.rnd(S.div('h', 'ab'), 3)} AS batting_avg
FROM p"""
