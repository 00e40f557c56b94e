"""SQL text of the report's definitions, used to check the DataFrame plans against an independent engine.

The fragments follow the same definitions as :mod:`batterbox.functions`: stored ``'NA'`` is missing, set
membership is false for a missing value, rounding takes the nearer of floor and ceil with ties to even.
Views are expected under the warehouse table names (``pitches``, ``games``, ``players``, ``export_lines``).
"""

from __future__ import annotations

from batterbox.config import PITCH_COLUMNS, PITCH_TEXT_COLUMNS
from batterbox.functions.rounding import round_sql


def _clean_select() -> str:
    cols = []
    for c in PITCH_COLUMNS:
        if c == "pitch_type":
            cols.append(
                "CASE WHEN pitch_type IN ('Sinker', 'FourSeamFastBall') THEN 'Fastball' "
                "WHEN pitch_type = 'Splitter' THEN 'ChangeUp' ELSE pitch_type END AS pitch_type"
            )
        elif c in PITCH_TEXT_COLUMNS:
            cols.append(f"NULLIF({c}, 'NA') AS {c}")
        else:
            cols.append(c)
    return ",\n    ".join(cols)


_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in PITCH_COLUMNS if c not in ("pitch_uid", "received_at"))

CURRENT_PITCHES_CTE = f"""current_pitches AS (
  SELECT * FROM pitches
  QUALIFY row_number() OVER (PARTITION BY pitch_uid ORDER BY received_at DESC NULLS LAST, {_TIE_ORDER}) = 1
)"""


def clean_cte(team: str = "HLC_FOX", source: str = "pitches") -> str:
    """CTEs ``clean`` (cleaned pitches), ``roster`` (team's batter names) and ``rp`` (roster pitches)."""
    prefix = CURRENT_PITCHES_CTE + ",\n" if source == "current_pitches" else ""
    return f"""{prefix}clean AS (
  SELECT
    {_clean_select()}
  FROM {source}
  WHERE pitch_type IS NOT NULL AND pitch_type <> 'NA' AND pitch_type <> 'Undefined'
),
roster AS (
  SELECT DISTINCT batter FROM clean WHERE batter_team = '{team}' AND batter IS NOT NULL
),
rp AS (
  SELECT * FROM clean WHERE batter IN (SELECT batter FROM roster)
)"""


def quoted(text: str | None) -> str:
    return "NULL" if text is None else "'" + text.replace("'", "''") + "'"


def isin(col: str, *values: str) -> str:
    vals = ", ".join(f"'{v}'" for v in values)
    return f"COALESCE({col} IN ({vals}), FALSE)"


def eq(col: str, value: str) -> str:
    return f"COALESCE({col} = '{value}', FALSE)"


PA = f"({isin('pitch_call', 'InPlay', 'HitByPitch')} OR {isin('kor_bb', 'Strikeout', 'Walk')})"
AB = (
    f"(({eq('pitch_call', 'InPlay')} OR {eq('kor_bb', 'Strikeout')}) AND NOT {isin('pitch_call', 'HitByPitch')}"
    f" AND NOT {isin('kor_bb', 'Walk')} AND NOT {isin('play_result', 'Sacrifice')})"
)
HIT = isin("play_result", "Single", "Double", "Triple", "HomeRun")
SWING = isin("pitch_call", "StrikeSwinging", "InPlay", "FoulBallNotFieldable")
GRID_SWING = isin("pitch_call", "StrikeSwinging", "InPlay", "FoulBallNotFieldable", "FoulBallFieldable")
SEEN = isin("pitch_call", "StrikeSwinging", "InPlay", "FoulBallNotFieldable", "StrikeCalled", "BallCalled", "HitByPitch")
IN_ZONE = "(plate_side BETWEEN -1.0e0 AND 1.0e0 AND plate_height BETWEEN 1.4e0 AND 3.6e0)"
HARD_HIT = f"COALESCE({eq('pitch_call', 'InPlay')} AND exit_speed IS NOT NULL AND exit_speed BETWEEN 95.0e0 AND 120.0e0, FALSE)"
BATTED = isin("hit_type", "GroundBall", "FlyBall", "Popup", "LineDrive")
OUTCOME = f"({eq('pitch_call', 'InPlay')} OR {eq('kor_bb', 'Strikeout')})"


def cnt(cond: str) -> str:
    return f"CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT)"


def counts_sql() -> str:
    """The ten counting columns as aggregate SQL."""
    return ",\n  ".join(
        [
            f"{cnt(PA)} AS pa",
            f"{cnt(AB)} AS ab",
            f"{cnt(HIT)} AS h",
            f"{cnt(eq('play_result', 'Single'))} AS singles",
            f"{cnt(eq('play_result', 'Double'))} AS doubles",
            f"{cnt(eq('play_result', 'Triple'))} AS triples",
            f"{cnt(eq('play_result', 'HomeRun'))} AS hr",
            f"{cnt(eq('kor_bb', 'Strikeout'))} AS so",
            f"{cnt(eq('kor_bb', 'Walk'))} AS bb",
            f"{cnt(eq('pitch_call', 'HitByPitch'))} AS hbp",
        ]
    )


def div(n: str, d: str) -> str:
    return f"(CAST({n} AS DOUBLE) / NULLIF(CAST({d} AS DOUBLE), 0))"


def rnd(expr: str, digits: int) -> str:
    return round_sql(expr, digits)


def pct_sql(n: str, d: str, on_zero: str | None = None) -> str:
    v = rnd(f"{div(n, d)} * 100.0e0", 1)
    if on_zero is None:
        return v
    return f"(CASE WHEN {d} = 0 THEN {on_zero} ELSE {v} END)"


def rates_sql() -> str:
    """The four rate columns over a relation holding the counting columns."""
    obp = rnd(div("h + bb + hbp", "pa"), 3)
    slg = rnd(div("singles + 2 * doubles + 3 * triples + 4 * hr", "ab"), 3)
    return ",\n  ".join(
        [
            f"{rnd(div('h', 'ab'), 3)} AS batting_avg",
            f"{obp} AS obp",
            f"{slg} AS slg",
            f"{rnd(f'{obp} + {slg}', 3)} AS ops",
        ]
    )


LINE_COLS = "pa, ab, h, singles, doubles, triples, hr, so, bb, hbp"


def line_sql(
    source: str, keys: str, extra_ctes: str = "", team: str = "HLC_FOX", where: str = "TRUE", feed: str = "pitches"
) -> str:
    """A full batting line per ``keys`` over relation ``source`` (a CTE name)."""
    ctes = clean_cte(team, feed) + (",\n" + extra_ctes if extra_ctes else "")
    return f"""WITH {ctes},
counts AS (
  SELECT {keys},
  {counts_sql()}
  FROM {source}
  WHERE {where}
  GROUP BY {keys}
)
SELECT {keys}, {LINE_COLS},
  {rates_sql()}
FROM counts"""
