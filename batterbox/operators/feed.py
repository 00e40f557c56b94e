"""The re-sending pitch feed: current versions, exact repeats and corrections.

The tracking feed delivers some rows twice unchanged and re-sends some pitches later with a changed result,
hit type or exit speed. All three operators key on ``pitch_uid`` and combine map-side before each shuffle, so
a pitch re-sent very many times (a hot key) reaches the exchange as one partial row per task, not as its copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Size of the map of pitches that have versions. With very many more such pitches it lets most rows through.
MAP_BITS = 1 << 25


def upsert_pitches(rows: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One row per ``pitch_uid``: its version with the greatest ``received_at``.

    The winner is the maximum of ``struct(received_at, <every other column>)``, a total order, so ties on
    ``received_at`` resolve the same way whatever the batch split or arrival order, and merging a batch
    twice changes nothing. The aggregate combines map-side: each task keeps one row per pitch.
    """
    data = rows if current is None else current.unionByName(rows)
    others = [c for c in data.columns if c not in ("pitch_uid", "received_at")]
    latest = data.groupBy("pitch_uid").agg(F.max(F.struct("received_at", *others)).alias("_v"))
    return latest.select(
        *[F.col("pitch_uid") if c == "pitch_uid" else F.col(f"_v.{c}").alias(c) for c in data.columns]
    )


def pitch_versions(rows: DataFrame) -> DataFrame:
    """One row per ``pitch_uid`` and ``received_at``: exact repeats collapse, and of differing rows the greatest stays.

    The result doesn't depend on how the rows are split into batches, so it can be merged batch by batch.
    """
    others = [c for c in rows.columns if c not in ("pitch_uid", "received_at")]
    kept = rows.groupBy("pitch_uid", "received_at").agg(F.max(F.struct(*others)).alias("_v"))
    return kept.select(*[F.col(f"_v.{c}").alias(c) if c in others else F.col(c) for c in rows.columns])


def version_history(versions: DataFrame) -> DataFrame:
    """Number each pitch's versions and tell until when each was current (``valid_to``, null for the latest).

    Both follow from the stored versions, so one that arrives late falls into its place.
    """
    of_pitch = Window.partitionBy("pitch_uid").orderBy("received_at")
    return versions.select("*", F.row_number().over(of_pitch).cast("int").alias("version"), F.lead("received_at").over(of_pitch).alias("valid_to"))


def _digest(columns: list[str]) -> Column:
    """128 bits that stand for a row's content. Spark's hash passes over NULLs, so it is told where they are."""
    content = [*columns, *[F.isnull(c) for c in columns]]
    return F.struct(F.xxhash64(F.lit(1), *content).alias("a"), F.xxhash64(F.lit(2), *content).alias("b"))


def _maybe_corrected(rows: DataFrame) -> DataFrame:
    """All rows of pitches that have more than one version, and few others.

    Digests tell which pitches have versions. They are marked in a map of ``MAP_BITS`` bits, which is sent to every task
    whatever the size of the feed, so that the rows of all other pitches are dropped where they are read.
    """
    uid = F.xxhash64("pitch_uid")
    versions = rows.select(uid.alias("_uid"), _digest(rows.columns).alias("_digest")).groupBy("_uid").agg(
        F.min("_digest.a").alias("_low_a"), F.max("_digest.a").alias("_high_a"), F.min("_digest.b").alias("_low_b"), F.max("_digest.b").alias("_high_b"))
    corrected = versions.filter("_low_a <> _high_a or _low_b <> _high_b").select(F.pmod("_uid", F.lit(MAP_BITS)).alias("_place"))
    marked = corrected.groupBy(F.shiftright("_place", 6).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_place & 63 as int))")).alias("_bits"))
    placed = rows.withColumn("_place", F.pmod(uid, F.lit(MAP_BITS))).withColumn("_word", F.shiftright("_place", 6))
    found = placed.join(F.broadcast(marked), "_word").filter("getbit(_bits, cast(_place & 63 as int)) = 1")
    return found.select(*rows.columns)


def duplicate_pitches(rows: DataFrame) -> DataFrame:
    """Rows delivered more than once unchanged (all columns equal, NULL equal to NULL), with their copies.

    Rows are compared by a digest of their columns, so the exchange carries three narrow columns instead of whole rows.
    """
    counted = rows.groupBy("pitch_uid", "received_at", _digest(rows.columns).alias("_digest")).agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") > 1).select("pitch_uid", "received_at", "copies")


def pitch_corrections(rows: DataFrame) -> DataFrame:
    """Pitches with two or more distinct versions, and the columns whose values changed between them.

    Only rows of pitches that seem to have versions are compared (see :func:`_maybe_corrected`). Two groupings do
    that: whole rows (exact repeats collapse map-side, and the exchange spreads a pitch's versions by their content),
    then versions per ``pitch_uid`` (again combined map-side, so each task ships one partial row per pitch).
    A column counts as changed when its versions differ, a NULL differing from a value.
    """
    columns = rows.columns
    distinct_rows = _maybe_corrected(rows).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    compared = sorted(c for c in columns if c not in ("pitch_uid", "received_at"))
    aggs = [
        F.count(F.lit(1)).alias("versions"),
        F.sum("_copies").cast("bigint").alias("copies"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    ]
    for c in compared:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    per_pitch = distinct_rows.groupBy("pitch_uid").agg(*aggs).filter(F.col("versions") >= 2)
    changed = [
        F.when(
            (F.col(f"_min_{c}") != F.col(f"_max_{c}"))
            | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("versions"))),
            F.lit(c),
        )
        for c in compared
    ]
    return per_pitch.select(
        "pitch_uid", "versions", "copies", "first_received", "last_received",
        F.array_compact(F.array(*changed)).alias("changed_columns"),
    )
