"""The tracking device's CSV exports, stored as one row per raw line (``file_name``, ``line_no``, ``line``).

Parsing stays in built-in expressions: a line is split into fields by one regular expression (a field opened
with a double quote runs to the next lone quote and may hold commas; ``""`` inside it is one quote), each file's
header is joined to its data lines by file name, and columns bind by header name in any order. Every data line
is either returned typed or rejected with the first reason it fails:

``missing_column``
    the file's header lacks a required column, so none of its lines load;
``bad_quote``
    a quoted field is unclosed at the end of the line, or its closing quote is followed by something other
    than a comma or the line end;
``field_count``
    the line has a different number of fields than the header;
``bad_number``
    a numeric column holds text other than ``''``, ``NA`` or a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns every export must carry, in the device's CamelCase.
REQUIRED_COLUMNS = (
    "Batter", "BatterTeam", "PitcherThrows", "TaggedPitchType", "PitchCall", "KorBB", "PlayResult",
    "TaggedHitType", "PlateLocSide", "PlateLocHeight", "ExitSpeed", "Bearing", "Distance", "PitchofPA",
    "RunsScored",
)
# Columns that may appear besides the required ones.
OPTIONAL_COLUMNS = ("PitchUID", "GameUID", "PitchNo", "Date", "Time", "BatterId", "RelSpeed", "SpinRate")
KNOWN_COLUMNS = REQUIRED_COLUMNS + OPTIONAL_COLUMNS

# Output columns: (device name, our name, type); integers must be whole numbers, doubles any decimal number.
TEXT, INT, BIGINT, DOUBLE = "string", "int", "bigint", "double"
FIELD_TYPES = (
    ("PitchUID", "pitch_uid", TEXT),
    ("GameUID", "game_uid", TEXT),
    ("PitchNo", "pitch_no", INT),
    ("Batter", "batter", TEXT),
    ("BatterId", "batter_id", BIGINT),
    ("BatterTeam", "batter_team", TEXT),
    ("PitcherThrows", "pitcher_throws", TEXT),
    ("TaggedPitchType", "pitch_type", TEXT),
    ("PitchCall", "pitch_call", TEXT),
    ("KorBB", "kor_bb", TEXT),
    ("PlayResult", "play_result", TEXT),
    ("TaggedHitType", "hit_type", TEXT),
    ("PlateLocSide", "plate_side", DOUBLE),
    ("PlateLocHeight", "plate_height", DOUBLE),
    ("ExitSpeed", "exit_speed", DOUBLE),
    ("Bearing", "bearing", DOUBLE),
    ("Distance", "distance", DOUBLE),
    ("PitchofPA", "pitch_of_pa", INT),
    ("RunsScored", "runs_scored", INT),
    ("RelSpeed", "rel_speed", DOUBLE),
    ("SpinRate", "spin_rate", DOUBLE),
)

_QUOTED = '"(?:[^"]|"")*+"'
_UNQUOTED = '[^",][^,]*+'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED}|)"
# A whole line of well-formed fields; anything else has a broken quote.
WELL_QUOTED = f"^{_FIELD}(?:,{_FIELD})*+$"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def line_text(line: Column, line_no: Column) -> Column:
    """The line without a trailing carriage return, and without a byte-order mark on line 1."""
    text = F.regexp_replace(line, "\r$", "")
    return F.when(line_no == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)


def split_fields(text: Column) -> Column:
    """Raw fields of a well-quoted line, quotes still on. A leading comma makes every match consume one."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",({_FIELD})"), F.lit(1))


def unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line with its cleaned text, unquoted fields and the per-line facts the checks need."""
    text = line_text(F.col("line"), F.col("line_no"))
    return lines.select(
        "file_name", "line_no",
        ((F.col("line_no") == 1) & F.col("line").startswith("\ufeff")).alias("has_bom"),
        F.col("line").endswith("\r").alias("crlf"),
        text.alias("text"),
    ).select(
        "*",
        (F.trim(F.col("text")) == F.lit("")).alias("blank"),
        F.col("text").rlike(WELL_QUOTED).alias("well_quoted"),
        F.transform(split_fields(F.col("text")), unquote).alias("fields"),
    )


def _sorted_missing(header: Column, names: tuple[str, ...]) -> Column:
    return F.array_sort(F.array_compact(F.array(*[
        F.when(~F.array_contains(header, F.lit(n)), F.lit(n)) for n in names
    ])))


def file_checks(parsed: DataFrame) -> DataFrame:
    """One row per file: required names missing from its header, unknown names, BOM, CRLF, data lines, ok."""
    headers = parsed.filter(F.col("line_no") == 1).select(
        "file_name", F.col("fields").alias("header"), F.col("has_bom")
    )
    per_file = parsed.groupBy("file_name").agg(
        F.max(F.col("crlf").cast("int")).cast("boolean").alias("crlf"),
        F.count_if((F.col("line_no") > 1) & ~F.col("blank")).alias("data_lines"),
    )
    known = F.array(*[F.lit(n) for n in KNOWN_COLUMNS])
    checked = per_file.join(headers, "file_name", "left").select(
        "file_name",
        _sorted_missing(F.coalesce(F.col("header"), F.array().cast("array<string>")), REQUIRED_COLUMNS).alias("missing"),
        F.array_sort(F.array_distinct(F.array_except(
            F.coalesce(F.col("header"), F.array().cast("array<string>")), known
        ))).alias("extra"),
        F.coalesce(F.col("has_bom"), F.lit(False)).alias("has_bom"),
        "crlf", "data_lines", "header",
    )
    return checked.select("*", (F.size("missing") == 0).alias("ok"))


def _value(name: str) -> Column:
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.element_at(F.col("fields"), pos.cast("int")))


def _bad_number() -> Column:
    checks = []
    for name, _, kind in FIELD_TYPES:
        if kind == TEXT:
            continue
        v = _value(name)
        pattern = _INTEGER if kind in (INT, BIGINT) else _DECIMAL
        checks.append(F.coalesce(~v.isin("", "NA") & (~v.rlike(pattern) | v.try_cast(kind).isNull()), F.lit(False)))
    expr = checks[0]
    for c in checks[1:]:
        expr = expr | c
    return expr


def classified_lines(lines: DataFrame) -> DataFrame:
    """Data lines (not the header, not blank) with their file's header and the first failing reason, if any."""
    parsed = parsed_lines(lines)
    return classify_parsed(parsed, file_checks(parsed))


def classify_parsed(parsed: DataFrame, checks: DataFrame) -> DataFrame:
    """:func:`classified_lines` over lines already parsed and their files' checks, so a caller that also
    reports on the files parses each line once."""
    checks = checks.select("file_name", "header", "ok")
    data = parsed.filter((F.col("line_no") > 1) & ~F.col("blank"))
    joined = data.join(checks, "file_name", "left")
    reason = (
        F.when(~F.coalesce(F.col("ok"), F.lit(False)), F.lit("missing_column"))
        .when(~F.col("well_quoted"), F.lit("bad_quote"))
        .when(F.size("fields") != F.size("header"), F.lit("field_count"))
        .when(_bad_number(), F.lit("bad_number"))
    )
    return joined.withColumn("reason", reason)


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected data lines with the first reason each fails."""
    return classified.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def _typed(name: str, kind: str) -> Column:
    v = _value(name)
    if kind == TEXT:
        return F.when(v != F.lit("NA"), v)
    missing = v.isNull() | v.isin("", "NA")
    return F.when(~missing, v.try_cast(kind))


def typed_pitches(classified: DataFrame) -> DataFrame:
    """Accepted data lines as typed pitch rows; ``pitch_time`` combines Date and Time as UTC."""
    ok = classified.filter(F.col("reason").isNull())
    stamp = F.concat(_value("Date"), F.lit("T"), _value("Time"), F.lit("Z"))
    cols = [F.col("file_name"), F.col("line_no")]
    for name, ours, kind in FIELD_TYPES:
        cols.append(_typed(name, kind).alias(ours))
        if ours == "pitch_no":
            cols.append(F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")).alias("pitch_time"))
    return ok.select(*cols)


def schema_report(lines: DataFrame) -> DataFrame:
    """Per-file header validation, for deciding which files load."""
    return report_columns(file_checks(parsed_lines(lines)))


def report_columns(checks: DataFrame) -> DataFrame:
    return checks.select("file_name", "missing", "extra", "has_bom", "crlf", "data_lines", "ok")
