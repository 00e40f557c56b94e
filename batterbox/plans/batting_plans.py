"""Jobs that produce batting lines and the report's statistics tables from a warehouse folder.

Each job takes ``(spark, folder)`` and returns a DataFrame; the ``*_SQL`` constants state the same result in
plain SQL over the warehouse tables and serve as an independent check in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batterbox.config import DEFAULT, ReportConfig
from batterbox.functions import flags
from batterbox.functions.rounding import pct
from batterbox.operators import batting, discipline, splits
from batterbox.operators.cleaning import clean_pitches, feed_roster_pitches, feed_team_roster
from batterbox.plans import sql_text as S
from batterbox.plans.common import current_pitches, fresh_output_dir, load_clean, load_roster_pitches
from batterbox.sources.tables import read_games, read_pitches

# ---------------------------------------------------------------- roster


def team_roster_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Distinct batter names with a cleaned pitch for the team."""
    return feed_team_roster(read_pitches(spark, folder), cfg)


TEAM_ROSTER_SQL = f"WITH {S.clean_cte()} SELECT batter FROM roster"


def clean_pitches_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned pitch feed (untagged pitches dropped, types folded into families, 'NA' as NULL), written as a
    table under the shared checkpoint folder and read back from there."""
    target = fresh_output_dir(spark, "clean_pitches")
    load_clean(spark, folder).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


CLEAN_PITCHES_SQL = f"WITH {S.clean_cte()} SELECT * FROM clean"


def pitch_flags_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each cleaned pitch with the discipline, contact and outcome flags the report counts."""
    return discipline.pitch_flags(load_clean(spark, folder), cfg)


PITCH_FLAGS_SQL = f"""WITH {S.clean_cte()}
SELECT pitch_uid, batter, pitch_type,
  {S.IN_ZONE} AS in_zone,
  {S.SWING} AS swing,
  (NOT {S.IN_ZONE}) AND {S.SWING} AS chase,
  {S.IN_ZONE} AND {S.SWING} AS zone_swing,
  {S.HARD_HIT} AS hard_hit,
  {S.PA} AS is_pa,
  {S.AB} AS is_ab,
  {S.HIT} AS is_hit,
  {S.eq('kor_bb', 'Strikeout')} AS is_so,
  {S.eq('kor_bb', 'Walk')} AS is_bb,
  {S.eq('pitch_call', 'HitByPitch')} AS is_hbp
FROM clean"""


def roster_pitches_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """All cleaned pitches of rostered batter names, whatever team each row names."""
    return load_roster_pitches(spark, folder, cfg)


ROSTER_PITCHES_SQL = f"WITH {S.clean_cte()} SELECT * FROM rp"

# ---------------------------------------------------------------- batting lines


def batting_line_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The report's batting line per rostered batter."""
    return batting.batting_line(load_roster_pitches(spark, folder, cfg))


BATTING_LINE_SQL = S.line_sql("rp", "batter")


def batting_line_current_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The batting line after re-sent pitches are merged: each pitch counts once, in its latest version.

    The line reads the current pitch table, which other jobs share; only files that it doesn't hold yet are merged first.
    """
    return batting.batting_line(feed_roster_pitches(current_pitches(spark, folder), cfg))


BATTING_LINE_CURRENT_SQL = S.line_sql("rp", "batter", feed="current_pitches")


def batting_line_by_hand_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return splits.by_hand(load_roster_pitches(spark, folder, cfg), cfg)


BATTING_LINE_BY_HAND_SQL = S.line_sql("rp", "batter, pitcher_throws", where="pitcher_throws IN ('Left', 'Right')")


def game_log_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return splits.game_log(load_roster_pitches(spark, folder, cfg), read_games(spark, folder))


GAME_LOG_SQL = f"""SELECT l.batter, l.game_uid, g.game_date, l.pa, l.ab, l.h, l.singles, l.doubles, l.triples, l.hr,
  l.so, l.bb, l.hbp, l.batting_avg, l.obp, l.slg, l.ops
FROM ({S.line_sql("rp", "batter, game_uid")}) l LEFT JOIN games g USING (game_uid)"""


def monthly_splits_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return splits.monthly(load_roster_pitches(spark, folder, cfg))


MONTHLY_SPLITS_SQL = S.line_sql(
    "rpm", "batter, month",
    extra_ctes="rpm AS (SELECT *, CAST(date_trunc('month', CAST(timezone('UTC', pitch_time) AS DATE)) AS DATE) AS month FROM rp)",
)


def home_away_splits_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return splits.home_away(load_roster_pitches(spark, folder, cfg), read_games(spark, folder))


HOME_AWAY_SPLITS_SQL = S.line_sql(
    "rps", "batter, site",
    extra_ctes="""rps AS (
  SELECT rp.*, CASE WHEN rp.batter_team = g.home_team THEN 'home' WHEN rp.batter_team = g.away_team THEN 'away' END AS site
  FROM rp JOIN games g ON rp.game_uid = g.game_uid
)""",
    where="site IS NOT NULL",
)


def opponent_splits_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return splits.opponents(load_roster_pitches(spark, folder, cfg))


OPPONENT_SPLITS_SQL = S.line_sql(
    "rpo", "batter, opponent",
    extra_ctes="rpo AS (SELECT *, pitcher_team AS opponent FROM rp WHERE pitcher_team IS NOT NULL)",
)


def batter_vs_pitcher_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return splits.versus_pitcher(load_roster_pitches(spark, folder, cfg))


BATTER_VS_PITCHER_SQL = f"""WITH {S.clean_cte()},
counts AS (
  SELECT batter, pitcher_id, min(pitcher) AS pitcher,
  {S.counts_sql()}
  FROM rp WHERE pitcher_id IS NOT NULL
  GROUP BY batter, pitcher_id
)
SELECT batter, pitcher_id, pitcher, {S.LINE_COLS},
  {S.rates_sql()}
FROM counts"""


def team_batting_line_job(spark: SparkSession, folder: str) -> DataFrame:
    return splits.team_line(load_clean(spark, folder))


TEAM_BATTING_LINE_SQL = S.line_sql("clean", "batter_team", where="batter_team IS NOT NULL")


def pitch_type_line_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Full batting line per batter and pitch type, credited to the pitch that ends the appearance."""
    line = batting.batting_line(load_roster_pitches(spark, folder, cfg), ["batter", "pitch_type"])
    return line.select("pitch_type", "batter", *batting.LINE_COLUMNS)


PITCH_TYPE_LINE_SQL = S.line_sql("rp", "pitch_type, batter")


def season_to_date_line_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return splits.season_to_date(load_roster_pitches(spark, folder, cfg))


SEASON_TO_DATE_LINE_SQL = f"""WITH {S.clean_cte()},
daily AS (
  SELECT batter, CAST(timezone('UTC', pitch_time) AS DATE) AS as_of,
  {S.counts_sql()}
  FROM rp GROUP BY 1, 2
),
counts AS (
  SELECT batter, as_of,
    {", ".join(f"CAST(sum({c}) OVER (PARTITION BY batter ORDER BY as_of) AS BIGINT) AS {c}" for c in batting.COUNT_COLUMNS)}
  FROM daily
)
SELECT batter, as_of, {S.LINE_COLS},
  {S.rates_sql()}
FROM counts"""


def rolling_form_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return splits.rolling_form(load_roster_pitches(spark, folder, cfg))


ROLLING_FORM_SQL = f"""WITH {S.clean_cte()},
per_game AS (
  SELECT batter, game_uid, min(pitch_time) AS first_pitch, {S.cnt(S.HIT)} AS h, {S.cnt(S.AB)} AS ab
  FROM rp GROUP BY 1, 2
),
rolled AS (
  SELECT batter, game_uid,
    CAST(count(*) OVER w AS INTEGER) AS games_in_window,
    CAST(sum(h) OVER w AS BIGINT) AS h,
    CAST(sum(ab) OVER w AS BIGINT) AS ab
  FROM per_game
  WINDOW w AS (PARTITION BY batter ORDER BY first_pitch, game_uid ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT batter, game_uid, games_in_window, h, ab, {S.rnd(S.div('h', 'ab'), 3)} AS avg_last10 FROM rolled"""


def league_leaders_job(spark: SparkSession, folder: str, top: int = 20, min_pa: int = 50) -> DataFrame:
    """Top batters of the whole feed by OPS among those with enough plate appearances."""
    clean = load_clean(spark, folder).filter(F.col("batter").isNotNull())
    # OPS is present exactly when both denominators are non-zero; filtering on the counts keeps the rounding
    # expressions out of the pushed-down predicate.
    lines = batting.batting_line(clean).filter((F.col("pa") >= min_pa) & (F.col("ab") > 0))
    order = [F.col("ops").desc(), F.col("batter").asc()]
    best = lines.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "batter", "pa", "ops"
    )


LEAGUE_LEADERS_SQL = f"""WITH lines AS ({S.line_sql("clean", "batter", where="batter IS NOT NULL")})
SELECT CAST(row_number() OVER (ORDER BY ops DESC, batter ASC) AS INTEGER) AS rank, batter, pa, ops
FROM lines WHERE pa >= 50 AND ops IS NOT NULL
ORDER BY rank LIMIT 20"""

# ---------------------------------------------------------------- single statistics


def strikeout_walk_rates_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return batting.strikeout_walk_rates(load_roster_pitches(spark, folder, cfg))


STRIKEOUT_WALK_RATES_SQL = f"""WITH {S.clean_cte()},
c AS (SELECT batter, {S.cnt(S.AB)} AS ab, {S.cnt(S.eq('kor_bb', 'Strikeout'))} AS so,
  {S.cnt(S.eq('kor_bb', 'Walk'))} AS bb FROM rp GROUP BY batter)
SELECT batter, ab, so, bb, {S.pct_sql('so', 'ab')} AS strikeout_pct, {S.pct_sql('bb', 'ab')} AS walk_pct FROM c"""


def first_pitch_strike_rate_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return batting.first_pitch_strike_rate(load_roster_pitches(spark, folder, cfg))


FIRST_PITCH_STRIKE_RATE_SQL = f"""WITH {S.clean_cte()},
c AS (SELECT batter, {S.cnt('pitch_of_pa = 1')} AS first_pitches,
  {S.cnt("pitch_of_pa = 1 AND " + S.isin('pitch_call', 'FoulBallNotFieldable', 'FoulBallFieldable', 'InPlay', 'StrikeCalled', 'StrikeSwinging'))} AS first_pitch_strikes
  FROM rp GROUP BY batter)
SELECT batter, first_pitches, first_pitch_strikes,
  {S.pct_sql('first_pitch_strikes', 'first_pitches')} AS first_pitch_strike_pct FROM c"""


def runs_non_error_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return batting.runs_non_error(load_roster_pitches(spark, folder, cfg))


RUNS_NON_ERROR_SQL = f"""WITH {S.clean_cte()}
SELECT batter, CAST(COALESCE(sum(CASE WHEN play_result IS NOT NULL AND play_result <> 'Error'
  THEN COALESCE(runs_scored, 0) END), 0) AS BIGINT) AS runs_non_error
FROM rp GROUP BY batter"""

# ---------------------------------------------------------------- swing and contact tables


def _profile_sql(keys: str, source: str = "rp", where: str = "TRUE") -> str:
    return f"""SELECT {keys}, CAST(count(*) AS BIGINT) AS pitches,
    {S.cnt(S.SWING)} AS sw, {S.cnt(S.IN_ZONE)} AS iz, {S.cnt(S.IN_ZONE + ' AND ' + S.SWING)} AS zsw,
    {S.cnt('NOT ' + S.IN_ZONE + ' AND ' + S.SWING)} AS ch, {S.cnt(S.eq('pitch_call', 'StrikeSwinging'))} AS wh,
    {S.cnt(S.BATTED)} AS bt, {S.cnt(S.eq('hit_type', 'GroundBall'))} AS gb, {S.cnt(S.eq('hit_type', 'FlyBall'))} AS fb,
    {S.cnt(S.eq('hit_type', 'LineDrive'))} AS ld, avg(exit_speed) AS aev, max(exit_speed) AS mev,
    {S.cnt(S.HARD_HIT)} AS hh, {S.cnt(S.eq('pitch_call', 'InPlay'))} AS ip,
    {S.cnt(S.HIT)} AS hits, {S.cnt(S.AB)} AS abs
  FROM {source} WHERE {where} GROUP BY {keys}"""


_PROFILE_RATES_SQL = f"""pitches, {S.pct_sql('sw', 'pitches')} AS swing_pct,
  {S.pct_sql('zsw', 'iz', '0.0e0')} AS zone_swing_pct, {S.pct_sql('wh', 'sw')} AS whiff_pct,
  {S.pct_sql('ch', 'sw', '0.0e0')} AS chase_pct, {S.pct_sql('gb', 'bt')} AS ground_ball_pct,
  {S.pct_sql('fb', 'bt')} AS fly_ball_pct, {S.pct_sql('ld', 'bt')} AS line_drive_pct,
  {S.rnd('aev', 1)} AS avg_ev, {S.rnd('mev', 1)} AS max_ev, {S.pct_sql('hh', 'ip')} AS hard_hit_pct"""


def overall_stats_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return discipline.overall_stats(load_roster_pitches(spark, folder, cfg), cfg)


OVERALL_STATS_SQL = f"""WITH {S.clean_cte()}, p AS ({_profile_sql('batter')})
SELECT batter, {_PROFILE_RATES_SQL} FROM p"""


def pitch_type_stats_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return discipline.pitch_type_stats(load_roster_pitches(spark, folder, cfg), cfg)


PITCH_TYPE_STATS_SQL = f"""WITH {S.clean_cte()}, p AS ({_profile_sql('batter, pitch_type')}),
u AS (SELECT *, {S.pct_sql('pitches', 'sum(pitches) OVER (PARTITION BY batter)')} AS pitch_pct FROM p),
k AS (SELECT * FROM u WHERE pitches >= 2)
SELECT batter, pitch_type, pitch_pct, {S.rnd(S.div('hits', 'abs'), 3)} AS batting_avg,
  CAST(row_number() OVER (PARTITION BY batter ORDER BY pitches DESC, pitch_type ASC) AS INTEGER) AS row_order,
  {_PROFILE_RATES_SQL}
FROM k"""


def pitch_family_line_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Batting line per batter and pitch family, beside what the report's pitch-type table shows."""
    return batting.pitch_family_line(load_roster_pitches(spark, folder, cfg), cfg.min_pitches)


PITCH_FAMILY_LINE_SQL = f"""WITH l AS ({S.line_sql("rp", "batter, pitch_type")}),
t AS ({PITCH_TYPE_STATS_SQL}),
n AS (WITH {S.clean_cte()} SELECT batter, pitch_type, CAST(count(*) AS BIGINT) AS pitches FROM rp GROUP BY 1, 2)
SELECT l.batter, l.pitch_type AS pitch_family, n.pitches, t.batter IS NOT NULL AS in_report, t.batting_avg AS report_avg,
  l.pa, l.ab, l.h, l.singles, l.doubles, l.triples, l.hr, l.so, l.bb, l.hbp, l.batting_avg, l.obp, l.slg, l.ops
FROM l JOIN n USING (batter, pitch_type) LEFT JOIN t ON t.batter = l.batter AND t.pitch_type = l.pitch_type"""


def swing_definition_effect_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """How each batter's swing, whiff and chase rates move when fieldable fouls count as swings too."""
    return discipline.swing_definition_effect(load_roster_pitches(spark, folder, cfg), cfg=cfg)


def _swing_rows_sql(name: str, swing: str) -> str:
    return f"""SELECT batter, '{name}' AS swing_set, {S.cnt(swing)} AS swings, {S.cnt('TRUE')} AS n, {S.cnt(S.IN_ZONE)} AS iz,
  {S.cnt(f'{S.IN_ZONE} AND {swing}')} AS zsw, {S.cnt(f'(NOT {S.IN_ZONE}) AND {swing}')} AS ch,
  {S.cnt(S.eq('pitch_call', 'StrikeSwinging'))} AS wh FROM rp GROUP BY batter"""


SWING_DEFINITION_EFFECT_SQL = f"""WITH {S.clean_cte()},
p AS ({_swing_rows_sql('report', S.SWING)} UNION ALL {_swing_rows_sql('wide', S.GRID_SWING)})
SELECT batter, swing_set, swings, {S.pct_sql('swings', 'n')} AS swing_pct, {S.pct_sql('zsw', 'iz', '0.0e0')} AS zone_swing_pct,
  {S.pct_sql('wh', 'swings')} AS whiff_pct, {S.pct_sql('ch', 'swings', '0.0e0')} AS chase_pct
FROM p"""


def count_state_discipline_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return discipline.count_state_discipline(load_roster_pitches(spark, folder, cfg), cfg)


COUNT_STATE_DISCIPLINE_SQL = f"""WITH {S.clean_cte()},
p AS ({_profile_sql('batter, balls, strikes', where='balls IS NOT NULL AND strikes IS NOT NULL')})
SELECT batter, balls, strikes, pitches, {S.pct_sql('sw', 'pitches')} AS swing_pct,
  {S.pct_sql('zsw', 'iz', '0.0e0')} AS zone_swing_pct, {S.pct_sql('wh', 'sw')} AS whiff_pct,
  {S.pct_sql('ch', 'sw', '0.0e0')} AS chase_pct
FROM p"""


def pitch_counts_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return discipline.pitch_counts(load_roster_pitches(spark, folder, cfg), min_pitches=cfg.min_pitches)


PITCH_COUNTS_SQL = f"""WITH {S.clean_cte()}
SELECT batter, pitch_type, CAST(count(*) AS BIGINT) AS pitches FROM rp GROUP BY 1, 2 HAVING count(*) >= 2"""


def pitch_mix_by_hand_job(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return discipline.pitch_mix_by_hand(load_roster_pitches(spark, folder, cfg), cfg)


PITCH_MIX_BY_HAND_SQL = f"""WITH {S.clean_cte()},
c AS (SELECT batter, pitcher_throws, pitch_type, CAST(count(*) AS BIGINT) AS pitches FROM rp
  WHERE pitcher_throws IN ('Left', 'Right') GROUP BY 1, 2, 3)
SELECT batter, pitcher_throws, pitch_type, pitches,
  {S.pct_sql('pitches', 'sum(pitches) OVER (PARTITION BY batter, pitcher_throws)')} AS share_pct FROM c"""


def hard_hit_leaders_job(
    spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT, top: int = 10, min_in_play: int = 20
) -> DataFrame:
    """Top rostered batters by hard-hit rate among those with enough balls in play."""
    counts = load_roster_pitches(spark, folder, cfg).groupBy("batter").agg(
        F.count_if(flags.in_play()).alias("in_play"), F.count_if(flags.hard_hit(cfg)).alias("_hard_hits")
    )
    qualified = counts.filter(F.col("in_play") >= min_in_play).select(
        "batter", "in_play", pct(F.col("_hard_hits"), F.col("in_play")).alias("hard_hit_pct")
    )
    order = [F.col("hard_hit_pct").desc_nulls_last(), F.col("batter").asc()]
    best = qualified.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "batter", "in_play", "hard_hit_pct"
    )


HARD_HIT_LEADERS_SQL = f"""WITH {S.clean_cte()}, p AS ({_profile_sql('batter')}),
q AS (SELECT batter, ip AS in_play, {S.pct_sql('hh', 'ip')} AS hard_hit_pct FROM p WHERE ip >= 20)
SELECT CAST(row_number() OVER (ORDER BY hard_hit_pct DESC NULLS LAST, batter ASC) AS INTEGER) AS rank,
  batter, in_play, hard_hit_pct
FROM q ORDER BY rank LIMIT 10"""
