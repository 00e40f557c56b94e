"""Jobs that audit and merge the raw pitch feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batterbox.config import DEFAULT, PITCH_COLUMNS, PITCH_TEXT_COLUMNS, ReportConfig
from batterbox.operators import feed, quality
from batterbox.plans import sql_text as S
from batterbox.plans.common import current_pitches, load_clean, load_roster_pitches
from batterbox.sources.tables import read_games, read_pitches, read_players


def duplicate_pitches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the feed delivered more than once unchanged."""
    return feed.duplicate_pitches(read_pitches(spark, folder))


DUPLICATE_PITCHES_SQL = f"""SELECT pitch_uid, received_at, CAST(count(*) AS BIGINT) AS copies
FROM pitches GROUP BY ALL_COLUMNS HAVING count(*) > 1""".replace("ALL_COLUMNS", ", ".join(PITCH_COLUMNS))


def pitch_corrections_job(spark: SparkSession, folder: str) -> DataFrame:
    """Re-sent pitches with two or more versions and the columns that changed."""
    return feed.pitch_corrections(read_pitches(spark, folder))


def _changed_sql(c: str) -> str:
    return f"CASE WHEN min({c}) <> max({c}) OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END"


_COMPARED = sorted(c for c in PITCH_COLUMNS if c not in ("pitch_uid", "received_at"))

PITCH_CORRECTIONS_SQL = f"""WITH d AS (
  SELECT {", ".join(PITCH_COLUMNS)}, count(*) AS copies FROM pitches GROUP BY {", ".join(PITCH_COLUMNS)}
)
SELECT pitch_uid, CAST(count(*) AS BIGINT) AS versions, CAST(sum(copies) AS BIGINT) AS copies,
  min(received_at) AS first_received, max(received_at) AS last_received,
  list_filter([{", ".join(_changed_sql(c) for c in _COMPARED)}], lambda x: x IS NOT NULL) AS changed_columns
FROM d GROUP BY pitch_uid HAVING count(*) >= 2"""


def upsert_pitches_job(spark: SparkSession, folder: str) -> DataFrame:
    """The current pitch table, after those files of the feed were merged that it didn't hold yet."""
    return current_pitches(spark, folder)


UPSERT_PITCHES_SQL = f"WITH {S.CURRENT_PITCHES_CTE} SELECT * FROM current_pitches"


def late_pitches_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_pitches(read_pitches(spark, folder))


LATE_PITCHES_SQL = """SELECT game_uid, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(pitch_time) > 86400000000) AS BIGINT) AS late_rows,
  CAST(floor(max(epoch_us(received_at) - epoch_us(pitch_time)) / 1000000) AS BIGINT) AS max_delay_s
FROM pitches GROUP BY game_uid"""


def orphan_pitches_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_pitches(read_pitches(spark, folder), read_games(spark, folder), read_players(spark, folder))


ORPHAN_PITCHES_SQL = """WITH f AS (
  SELECT pitch_uid,
    game_uid NOT IN (SELECT game_uid FROM games WHERE game_uid IS NOT NULL) AS missing_game,
    batter_id IS NOT NULL AND batter_id NOT IN (SELECT player_id FROM players WHERE player_id IS NOT NULL) AS missing_batter,
    pitcher_id IS NOT NULL AND pitcher_id NOT IN (SELECT player_id FROM players WHERE player_id IS NOT NULL) AS missing_pitcher
  FROM pitches
)
SELECT * FROM f WHERE missing_game OR missing_batter OR missing_pitcher"""


def batter_name_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.batter_name_variants(read_pitches(spark, folder))


BATTER_NAME_VARIANTS_SQL = """SELECT batter_id, list_sort(list_distinct(list(batter))) AS names, CAST(count(*) AS BIGINT) AS rows
FROM pitches WHERE batter_id IS NOT NULL AND batter IS NOT NULL AND batter <> 'NA'
GROUP BY batter_id HAVING count(DISTINCT batter) >= 2"""


def transfer_pitches_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return quality.transfer_pitches(load_roster_pitches(spark, folder, cfg), cfg)


TRANSFER_PITCHES_SQL = f"""WITH {S.clean_cte()}
SELECT pitch_uid, batter, batter_team, pitch_time FROM rp WHERE batter_team IS NULL OR batter_team <> 'HLC_FOX'"""


def stint_team_mismatch_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.stint_team_mismatch(read_pitches(spark, folder), read_players(spark, folder))


def pitch_null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile(read_pitches(spark, folder))


def _profile_row(c: str) -> str:
    text = c in PITCH_TEXT_COLUMNS
    z = "CAST(0 AS BIGINT)"
    na = f"CAST(count(*) FILTER (WHERE {c} = 'NA') AS BIGINT)" if text else z
    bl = f"CAST(count(*) FILTER (WHERE {c} = '') AS BIGINT)" if text else z
    un = f"CAST(count(*) FILTER (WHERE {c} = 'Undefined') AS BIGINT)" if text else z
    return (
        f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, {na} AS na_text, {bl} AS blank, "
        f"{un} AS undefined FROM pitches"
    )


PITCH_NULL_PROFILE_SQL = "\nUNION ALL\n".join(_profile_row(c) for c in PITCH_COLUMNS)


def out_of_range_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.out_of_range_readings(read_pitches(spark, folder))


OUT_OF_RANGE_READINGS_SQL = """SELECT pitch_uid, 'exit_speed' AS "check", exit_speed AS value FROM pitches WHERE exit_speed > 120 OR exit_speed < 40
UNION ALL SELECT pitch_uid, 'plate_side', plate_side FROM pitches WHERE plate_side < -3 OR plate_side > 3
UNION ALL SELECT pitch_uid, 'plate_height', plate_height FROM pitches WHERE plate_height < -1 OR plate_height > 6
UNION ALL SELECT pitch_uid, 'distance', distance FROM pitches WHERE distance > 500
UNION ALL SELECT pitch_uid, 'bearing', bearing FROM pitches WHERE bearing < -90 OR bearing > 90"""


def pitch_sequence_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.pitch_sequence_gaps(read_pitches(spark, folder))


PITCH_SEQUENCE_GAPS_SQL = """WITH g AS (
  SELECT game_uid, CAST(count(DISTINCT pitch_no) AS BIGINT) AS distinct_numbers, max(pitch_no) AS max_number,
    CAST(count(*) - count(DISTINCT pitch_no) AS BIGINT) AS repeated
  FROM pitches WHERE pitch_no IS NOT NULL GROUP BY game_uid
)
SELECT game_uid, distinct_numbers, max_number, CAST(max_number - distinct_numbers AS BIGINT) AS missing, repeated
FROM g WHERE max_number - distinct_numbers > 0 OR repeated > 0"""


def game_pitch_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.game_pitch_counts(load_clean(spark, folder), read_games(spark, folder))


GAME_PITCH_COUNTS_SQL = f"""WITH {S.clean_cte()},
c AS (SELECT game_uid, batter_team, CAST(count(*) AS BIGINT) AS pitches, {S.cnt(S.PA)} AS pa, {S.cnt(S.AB)} AS ab,
  {S.cnt(S.eq('pitch_call', 'InPlay'))} AS in_play FROM clean WHERE batter_team IS NOT NULL GROUP BY 1, 2)
SELECT c.game_uid, c.batter_team, g.game_date, c.pitches, c.pa, c.ab, c.in_play
FROM c LEFT JOIN games g ON c.game_uid = g.game_uid"""


def roster_stint_report_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return quality.roster_stint_report(load_roster_pitches(spark, folder, cfg), read_players(spark, folder))


ROSTER_STINT_REPORT_SQL = f"""WITH {S.clean_cte()},
c AS (SELECT batter, batter_id, CAST(count(*) AS BIGINT) AS rows FROM rp WHERE batter_id IS NOT NULL GROUP BY 1, 2),
t AS (SELECT player_id, list_sort(list_distinct(list(team_code))) AS teams FROM players GROUP BY player_id)
SELECT c.batter, c.batter_id, c.rows, COALESCE(t.teams, []::VARCHAR[]) AS teams
FROM c LEFT JOIN t ON c.batter_id = t.player_id"""


def distinct_pitchers_faced_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.distinct_pitchers_faced(read_pitches(spark, folder))


DISTINCT_PITCHERS_FACED_SQL = """SELECT batter, CAST(count(DISTINCT pitcher_id) AS BIGINT) AS pitchers FROM pitches
WHERE batter IS NOT NULL AND batter <> 'NA' AND pitcher_id IS NOT NULL GROUP BY batter"""


def exit_speed_quantiles_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return quality.exit_speed_quantiles(load_roster_pitches(spark, folder, cfg))


STINT_TEAM_MISMATCH_SQL = """WITH s AS (
  SELECT DISTINCT ON (player_id, stint_start) player_id, team_code, stint_start, stint_end FROM players
),
s2 AS (
  SELECT player_id, team_code, stint_start,
    least(COALESCE(stint_end, DATE '9999-12-31'),
          COALESCE(CAST(lead(stint_start) OVER (PARTITION BY player_id ORDER BY stint_start) - INTERVAL 1 DAY AS DATE), DATE '9999-12-31')) AS last_day
  FROM s
),
p AS (SELECT pitch_uid, batter_id, batter_team, CAST(timezone('UTC', pitch_time) AS DATE) AS d FROM pitches WHERE batter_id IS NOT NULL)
SELECT p.pitch_uid, p.batter_id, p.batter_team, s2.team_code AS stint_team
FROM p LEFT JOIN s2 ON p.batter_id = s2.player_id AND p.d BETWEEN s2.stint_start AND s2.last_day
WHERE s2.player_id IS NULL OR p.batter_team IS DISTINCT FROM s2.team_code"""
