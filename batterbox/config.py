"""Report settings: the team, the call and result sets, the zone geometry and thresholds.

Every operator takes a :class:`ReportConfig`; the defaults are the hitting report's own definitions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Pitch-type recodes applied before any statistic: family name for each tagged type.
PITCH_TYPE_RECODES = {
    "Sinker": "Fastball",
    "FourSeamFastBall": "Fastball",
    "Splitter": "ChangeUp",
}

# Text columns of the pitch feed; a stored 'NA' in any of them means missing.
PITCH_TEXT_COLUMNS = (
    "pitch_uid", "game_uid", "top_bottom", "pitcher", "pitcher_throws", "pitcher_team", "batter",
    "batter_side", "batter_team", "pitch_type", "auto_pitch_type", "pitch_call", "kor_bb", "hit_type",
    "play_result", "notes",
)

# Column order of the pitch feed.
PITCH_COLUMNS = (
    "pitch_uid", "game_uid", "pitch_no", "pitch_time", "received_at", "inning", "top_bottom", "outs",
    "balls", "strikes", "pitch_of_pa", "pitcher", "pitcher_id", "pitcher_throws", "pitcher_team",
    "batter", "batter_id", "batter_side", "batter_team", "pitch_type", "auto_pitch_type", "pitch_call",
    "kor_bb", "hit_type", "play_result", "outs_on_play", "runs_scored", "rel_speed", "spin_rate",
    "plate_height", "plate_side", "exit_speed", "angle", "bearing", "distance", "notes",
)

# Pitch calls that are swings in the statistics tables.
SWING_CALLS = ("StrikeSwinging", "InPlay", "FoulBallNotFieldable")
# Pitch calls that are swings in the whiff grid (a fieldable foul counts there).
GRID_SWING_CALLS = ("StrikeSwinging", "InPlay", "FoulBallNotFieldable", "FoulBallFieldable")
# Pitch calls counted in the pitch-share grids.
SEEN_CALLS = ("StrikeSwinging", "InPlay", "FoulBallNotFieldable", "StrikeCalled", "BallCalled", "HitByPitch")
# Pitch calls that are strikes on the first pitch of an appearance.
STRIKE_CALLS = ("FoulBallNotFieldable", "FoulBallFieldable", "InPlay", "StrikeCalled", "StrikeSwinging")
# Results that are hits, and the batted-ball types that form the batted-ball denominator.
HIT_RESULTS = ("Single", "Double", "Triple", "HomeRun")
BATTED_TYPES = ("GroundBall", "FlyBall", "Popup", "LineDrive")
# Results left out of the ball-in-play chart, and the ones that still pass on a whiff or unfieldable foul.
BIP_EXCLUDED_RESULTS = ("CaughtStealing", "StolenBase", "Undefined")
BIP_SWING_CALLS = ("StrikeSwinging", "FoulBallNotFieldable")
# Results left out of the spray chart.
SPRAY_EXCLUDED_RESULTS = ("Undefined", "FieldersChoice", "StolenBase", "CaughtStealing", "Sacrifice", "Error")

# Chart colours by play result: the ball-in-play chart and the spray chart.
BIP_COLORS = {
    "Single": "blue",
    "Double": "red",
    "Triple": "yellow",
    "HomeRun": "green",
    "Out": "black",
    "Strikeout": "purple",
    "FieldersChoice": "orange",
    "Error": "cyan",
    "Sacrifice": "magenta",
}
SPRAY_COLORS = {
    "Single": "blue",
    "Double": "red",
    "Triple": "yellow",
    "HomeRun": "green",
    "Out": "black",
}


# Titles of the zone charts, by panel, and of the report's tables.
PANEL_TITLES = {
    "avg": "AVG By Zone",
    "whiff": "Whiff% By Zone",
    "left": "Pitch Percentage per Zone Vs Left Handed Pitcher",
    "right": "Pitch Percentage per Zone Vs Right Handed Pitcher",
}
LINE_TITLE = "Game Statistics"
PITCH_TYPE_TITLE = "Stats By Pitch Type"

# Column headers of the report's three tables, in display order: (our column, header as printed).
LINE_HEADERS = (
    ("pa", "PA"), ("ab", "AB"), ("h", "H"), ("singles", "1B"), ("doubles", "2B"), ("triples", "3B"), ("hr", "HR"),
    ("so", "SO"), ("bb", "BB"), ("hbp", "HBP"), ("batting_avg", "AVG"), ("obp", "OBP"), ("slg", "SLG"),
    ("ops", "OPS"),
)
PITCH_TYPE_HEADERS = (
    ("pitch_type", "Pitch Type"), ("pitches", "Pitches"), ("pitch_pct", "Pitch%"), ("swing_pct", "Swing%"),
    ("zone_swing_pct", "Zone Swing%"), ("whiff_pct", "Whiff%"), ("chase_pct", "Chase%"),
    ("ground_ball_pct", "GroundBall%"), ("fly_ball_pct", "FlyBall%"), ("line_drive_pct", "LineDrive%"),
    ("avg_ev", "Avg EV"), ("max_ev", "Max EV"), ("hard_hit_pct", "HardHit%"), ("batting_avg", "AVG"),
)
OVERALL_HEADERS = tuple(h for h in PITCH_TYPE_HEADERS if h[0] not in ("pitch_type", "pitch_pct", "batting_avg"))

def _edges(lo: float, hi: float, bins: int) -> tuple[float, ...]:
    """Equal-width bin edges computed in double arithmetic as lo + i * ((hi - lo) / bins)."""
    step = (hi - lo) / bins
    return tuple([lo] + [lo + i * step for i in range(1, bins)] + [hi])


@dataclass(frozen=True)
class ZoneGrid:
    """The report's 3 by 3 grid, in the catcher's view (x is minus the plate side).

    Bins are closed on the left for the first one only: [e0, e1], (e1, e2], (e2, e3].
    """

    x_lo: float = -1.05
    x_hi: float = 1.05
    y_lo: float = 1.6
    y_hi: float = 3.3
    bins: int = 3

    @property
    def x_edges(self) -> tuple[float, ...]:
        return _edges(self.x_lo, self.x_hi, self.bins)

    @property
    def y_edges(self) -> tuple[float, ...]:
        return _edges(self.y_lo, self.y_hi, self.bins)


@dataclass(frozen=True)
class StrikeZone:
    """The rule-book zone used for swing decisions: side in [-1, 1], height in [1.4, 3.6]."""

    side_lo: float = -1.0
    side_hi: float = 1.0
    height_lo: float = 1.4
    height_hi: float = 3.6


@dataclass(frozen=True)
class View:
    """Axis limits of a chart, bounds included."""

    x_lo: float
    x_hi: float
    y_lo: float
    y_hi: float


ZONE_VIEW = View(-2.0, 2.0, 0.75, 3.75)
BIP_VIEW = View(-1.8, 1.8, 1.0, 4.0)


@dataclass(frozen=True)
class ReportConfig:
    """All knobs of the hitting report. Only the team has no meaningful default."""

    team: str = "HLC_FOX"
    grid: ZoneGrid = field(default_factory=ZoneGrid)
    zone: StrikeZone = field(default_factory=StrikeZone)
    hard_hit_lo: float = 95.0
    hard_hit_hi: float = 120.0
    min_pitches: int = 2
    # Pitch calls that count as swings in the statistics tables.
    swing_calls: tuple[str, ...] = SWING_CALLS
    hands: tuple[str, ...] = ("Left", "Right")
    # Largest roster that is broadcast to the pitch scan; beyond it the roster join shuffles.
    roster_broadcast_bytes: int = 32 * 1024 * 1024


DEFAULT = ReportConfig()
