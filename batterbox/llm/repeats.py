"""Removal of passages that occur more than once in a collection, byte for byte.

A byte goes if it lies in a string of 200 bytes that also starts anywhere else. The strings are compared in a suffix order
that is built column by column for many texts at once: each round puts one more byte in front of every text, re-sorts
by that byte and carries the lengths of common prefixes along.

To spread the work, every string of 200 bytes is filed under its anchor, the 32 bytes in it with the smallest hash. Equal
strings have equal anchors at equal places, so only texts around a repeated anchor meet, already aligned. Strings in a
row that share an anchor travel as one segment. Equal segments are counted and only one of them is gathered, so a passage
costs a task as much as there are different surroundings of it. Where even those are too many for one task, they are
filed again under longer and longer strings that must be equal too.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batterbox.llm.tables import small_batches, stored
from batterbox.sources.tables import read_table

REPEAT_BYTES = 200
ANCHOR_BYTES = 32
#: Different segments up to which a group is ordered in one task; a larger one is split first.
CROWDED = 50_000
_BLOCK = 1 << 19
_BYTE_HASH = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_STEPS = np.random.default_rng(8).integers(0, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def segments(data: np.ndarray, valid: np.ndarray, length: int = REPEAT_BYTES) -> tuple[np.ndarray, ...]:
    """First start, last start, anchor place and anchor hash of each run of strings with a common anchor.

    ``valid`` tells at which bytes a string of ``length`` bytes may start.
    """
    sums, k, i = _BYTE_HASH[data], 1, 0
    while k < ANCHOR_BYTES:
        sums = sums[:-k] * _STEPS[i] + sums[k:]
        sums ^= sums >> np.uint64(31)
        k, i = 2 * k, i + 1
    span, least, k = length - ANCHOR_BYTES + 1, (sums >> np.uint64(32) << np.uint64(32)) + np.arange(len(sums), dtype=np.uint64), 1
    while 2 * k <= span:
        least = np.minimum(least[:-k], least[k:])
        k *= 2
    if span > k:
        least = np.minimum(least[: k - span], least[span - k :])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    valid = valid[: len(place)]
    turns = np.flatnonzero((place[1:] != place[:-1]) | (valid[1:] != valid[:-1])) + 1
    first, last = np.concatenate(([0], turns)), np.concatenate((turns, [len(place)])) - 1
    first, last = first[valid[first]], last[valid[first]]
    return first, last, place[first], sums[place[first]].view(np.int64)


def _blocks(texts: Iterator[tuple[int, bytes]], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts (row, offset, bytes) in blocks of bounded size; parts of a long one overlap so that no string is cut."""
    block, size = [], 0
    for row, text in texts:
        for at in range(0, max(1, len(text) - length + 1), _BLOCK):
            part = text[at : at + _BLOCK + length - 1]
            if len(part) >= length:
                block.append((row, at, part))
                size += len(part)
            if size >= _BLOCK:
                yield block
                block, size = [], 0
    if block:
        yield block


def filed_segments(texts: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Each segment of each text: key_a, key_b, anchor, content (its hash), start, starts (how many), place (of the anchor)."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            column = batch.column(2)
            for block in _blocks(((i, column[i].as_py() or b"") for i in range(batch.num_rows)), length):
                joined = b"".join(part for _, _, part in block)
                begins = np.cumsum([0, *(len(part) for _, _, part in block)])
                valid = np.zeros(len(joined), dtype=bool)
                for begin, end in zip(begins.tolist(), begins[1:].tolist()):
                    valid[begin : end - length + 1] = True
                first, last, place, anchor = segments(np.frombuffer(joined, dtype=np.uint8), valid, length)
                owner = np.searchsorted(begins, first, side="right") - 1
                row = np.array([r for r, _, _ in block])[owner]
                shift = (np.array([at for _, at, _ in block]) - begins[:-1])[owner]
                content = np.array([xxhash.xxh64_intdigest(joined[a:b]) for a, b in
                                    zip(first.tolist(), (last + length).tolist())], dtype=np.uint64).view(np.int64)
                row = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), pa.array(anchor), pa.array(content),
                     pa.array(first + shift), pa.array((last - first + 1).astype(np.int32)),
                     pa.array((place - first).astype(np.int32))],
                    names=["key_a", "key_b", "anchor", "content", "start", "starts", "place"])

    return small_batches(texts).mapInArrow(
        batches, "key_a long, key_b long, anchor long, content long, start long, starts int, place int")


def _range_least(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The smallest of values[low..high] for each pair of bounds."""
    out = np.minimum(values[low], values[high])
    width, level, step = high - low + 1, values, 1
    while len(width) and 2 * step <= len(values):
        at = np.flatnonzero((width >= step) & (width < 2 * step))
        out[at] = np.minimum(level[low[at]], level[high[at] - step + 1])
        if not (width >= 2 * step).any():
            return out
        level, step = np.minimum(level[:-step], level[step:]), 2 * step
    at = np.flatnonzero(width >= step)
    out[at] = np.minimum(level[low[at]], level[high[at] - step + 1])
    return out


def repeated_starts(texts: list[bytes], places: list[int], length: int = REPEAT_BYTES) -> np.ndarray:
    """For texts aligned at ``places``: at which columns does a string start that another text has there too.

    Returns a table (text, column), column 0 being the leftmost byte of any text. From the last column to the first, one
    byte is put in front of each text's suffix. The texts in order of their suffixes are stably re-sorted by that byte.
    Neighbours with the same byte share one byte more than all that stood between them before.
    """
    left = max(places)
    width = max(len(t) - p for t, p in zip(texts, places)) + left
    columns = np.full((len(texts), width), -1, dtype=np.int16)
    for i, (text, place) in enumerate(zip(texts, places)):
        columns[i, left - place : left - place + len(text)] = np.frombuffer(text, dtype=np.uint8)
    columns = np.ascontiguousarray(columns.T)
    order, common = np.arange(len(texts)), np.zeros(len(texts), dtype=np.int32)
    found = np.zeros((width, len(texts)), dtype=bool)
    for column in range(width - 1, -1, -1):
        front = columns[column][order]
        turn = np.argsort(front, kind="stable")
        front = front[turn]
        same = np.flatnonzero((front[1:] == front[:-1]) & (front[1:] >= 0))
        now = np.zeros_like(common)
        now[same + 1] = 1 + _range_least(common, turn[same] + 1, turn[same + 1])
        order, common = order[turn], now
        long = np.flatnonzero(common >= length)
        found[column, order[long]] = True
        found[column, order[long - 1]] = True
    return found.T


_PIECES = ("group long, anchor long, content long, segment binary, place int, shift int, n long, least int, most int")
_RANGES = "anchor long, content long, low int, high int"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[k]) for i, (_, k) in enumerate(fields)],
                                      names=[name for name, _ in fields])


def _ordered(rows: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated starts of the pieces in a partition, which holds all pieces of its groups, sorted by them."""

    def flush(held: list[tuple]) -> pa.RecordBatch:
        found = repeated_starts([h[3] for h in held], [h[4] for h in held], length)
        left, out = max(h[4] for h in held), []
        for (_, anchor, content, segment, place, shift, n), row in zip(held, found):
            starts = len(segment) - length + 1
            row = np.ones(starts, dtype=bool) if n > 1 else row[left - place : left - place + starts]
            edges = np.flatnonzero(np.diff(np.concatenate(([0], row.astype(np.int8), [0])))).tolist()
            out += [(anchor, content, shift + a, shift + b - 1) for a, b in zip(edges[::2], edges[1::2])]
        return _batch(out, _RANGES)

    held: list[tuple] = []
    for batch in rows:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if len(held) >= CROWDED // 5 and held[-1][0] != row[0]:
                yield flush(held)
                held = []
            held.append(row)
    if held:
        yield flush(held)


def _halves(rows: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every piece in two, each filed under all the bytes that its strings have in common.

    A piece holds the strings that start ``least`` to ``most`` bytes before the anchor. Half as many starts leave more
    common bytes, and with a single start these are the whole string. Equal strings always get the same group.
    """
    for batch in rows:
        out = []
        for _, anchor, content, segment, place, shift, n, least, most in zip(*(c.to_pylist() for c in batch.columns)):
            middle = (least + most) // 2
            for near, far in ((least, middle), (middle + 1, most)):
                first, last = max(0, place - far), min(len(segment) - length, place - near)
                if first <= last:
                    common = segment[place - near : place - far + length]
                    group = xxhash.xxh64_intdigest(common, near << 16 | far) - 2**63
                    out.append((group, anchor, content, segment[first : last + length], place - first, shift + first, n, near, far))
        yield _batch(out, _PIECES)


def _piece_ranges(spark: SparkSession, pieces: DataFrame, length: int) -> DataFrame:
    """Ranges of repeated starts in stored ``pieces``, counted from the first start of the segment they come from."""
    found = []
    while True:
        crowded = stored(
            spark,
            pieces.groupBy("group")
            .agg(F.count("*").alias("size"), F.min(F.xxhash64("segment", "place")).alias("one"), F.max(F.xxhash64("segment", "place")).alias("other"))
            .filter(F.col("size") > CROWDED).selectExpr("group", "one = other as alike"),
            "repeats/crowded")
        small = pieces.join(crowded, "group", "left_anti").drop("least", "most")
        found.append(small.repartition("group").sortWithinPartitions("group").mapInArrow(lambda rows: _ordered(rows, length), _RANGES))
        if crowded.isEmpty():
            return functools.reduce(DataFrame.union, found)
        known = pieces.join(crowded, "group")
        found.append(known.filter("alike").selectExpr(
            "anchor", "content", "shift as low", f"shift + cast(octet_length(segment) as int) - {length} as high"))
        pieces = stored(spark, known.filter("not alike").select(pieces.columns).mapInArrow(lambda rows: _halves(rows, length), _PIECES),
                        "repeats/halves")


def _span(low: str, high: str) -> str:
    """A range of starts as one number; ranges are shorter than 1024."""
    return f"({low}) * 1024L + ({high}) - ({low})"


def repeated_spans(spark: SparkSession, texts: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Ranges of starts of repeated strings: key_a, key_b, spans (see :func:`_span`). ``texts`` has key_a, key_b and text as bytes.

    Every occurrence of a segment meets one row that holds all ranges of it, so the work grows with the occurrences.
    """
    filed = stored(spark, filed_segments(texts, length), "repeats/filed")
    anchors = stored(
        spark,
        filed.groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("content").alias("one"), F.max("content").alias("other"))
        .filter("n > 1").selectExpr("anchor", "one <> other as mixed"),
        "repeats/anchors")
    met = stored(spark, filed.join(anchors, "anchor"), "repeats/segments")
    kinds = (
        met.filter("mixed").groupBy("anchor", "content")
        .agg(F.count("*").alias("n"), F.min(F.struct("key_a", "key_b", "start", "starts", "place")).alias("at"))
    )
    wanted = kinds.groupBy("at.key_a", "at.key_b").agg(
        F.collect_list(F.struct("anchor", "content", "n", "at.start", "at.starts", "at.place")).alias("wanted"))
    cut = stored(
        spark,
        texts.groupBy("key_a", "key_b").agg(F.first("text").alias("text")).join(wanted, ["key_a", "key_b"])
        .select("text", F.explode("wanted").alias("w"))
        .selectExpr("w.anchor as group", "w.anchor", "w.content",
                    f"substring(text, cast(w.start as int) + 1, w.starts + {length - 1}) as segment",
                    "w.place", "0 as shift", "w.n", "0 as least", f"{length - ANCHOR_BYTES} as most"),
        "repeats/cut")
    ranges = stored(
        spark,
        _piece_ranges(spark, cut, length).groupBy("anchor", "content").agg(F.collect_list(F.struct("low", "high")).alias("ranges")),
        "repeats/ranges")
    parts = met.filter("mixed").join(ranges, ["anchor", "content"]).select(
        "key_a", "key_b", F.expr(f"transform(ranges, r -> {_span('start + r.low', 'start + r.high')})").alias("spans"))
    whole = met.filter("not mixed").select("key_a", "key_b", F.expr(f"array({_span('start', 'start + starts - 1')})").alias("spans"))
    return parts.union(whole).groupBy("key_a", "key_b").agg(F.flatten(F.collect_set("spans")).alias("spans"))


_KEPT = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()),
                      T.StructField("n_spans", T.LongType())])


def _cut(text: pd.Series, spans: pd.Series, length: pd.Series) -> Iterator[tuple[bytes, int, int]]:
    """What is left of each text, the bytes removed and the runs that they formed."""
    for whole, span, more in zip(text, spans, length):
        if span is None:
            yield whole, 0, 0
            continue
        span = np.sort(span)
        low = span >> 10
        end = np.maximum.accumulate(low + (span & 1023) + more)
        new = np.concatenate(([True], low[1:] > end[:-1]))
        begins, ends = low[new], end[np.concatenate((new[1:], [True]))]
        kept = b"".join(whole[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(whole)]))
        yield kept, int((ends - begins).sum()), len(begins)


@F.pandas_udf(_KEPT)
def _without(text: pd.Series, spans: pd.Series, length: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(list(_cut(text, spans, length)), columns=_KEPT.names)


@F.pandas_udf(T.StringType())
def _readable(text: pd.Series, spans: pd.Series, length: pd.Series) -> pd.Series:
    """The text that is left, or null where nothing was removed."""
    return pd.Series([kept.decode("utf-8", "ignore") if removed else None for kept, removed, _ in _cut(text, spans, length)], dtype=object)


def _with_spans(spark: SparkSession, docs: DataFrame, length: int) -> tuple[DataFrame, Column, Column]:
    """``docs`` as (row, spans), and the arguments that tell a function what to cut from each text."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    keys = {"key_a": F.xxhash64("doc_id"), "key_b": F.xxhash64("text")}
    spans = repeated_spans(spark, docs.select(*[c.alias(k) for k, c in keys.items()], text.alias("text")), length)
    given = docs.select(*[c.alias(k) for k, c in keys.items()], F.struct(*docs.columns).alias("row"))
    return given.join(spans, ["key_a", "key_b"], "left"), F.coalesce(F.col("row.text"), F.lit("")).cast("binary"), F.col("spans")


def without_repeats(spark: SparkSession, docs: DataFrame, length: int = REPEAT_BYTES, into: str = "repeats") -> DataFrame:
    """``docs`` with a column ``into`` (kept binary, n_removed, n_spans): its text without repeated passages.

    Every column stays. A null text counts as empty; texts below ``length`` bytes never change. Repeated rows repeat each
    other's text and lose it.
    """
    found, text, spans = _with_spans(spark, docs, length)
    return found.select("row.*", _without(text, spans, F.lit(length)).alias(into))


def shortened(spark: SparkSession, docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """``docs`` with its texts and their n_chars as they are without repeated passages; characters cut in two go too.

    Rows stay even if nothing of their text does. Null texts stay null.
    """
    found, text, spans = _with_spans(spark, docs, length)
    left = F.coalesce("left", "row.text")
    changed = {"text": left, "n_chars": F.length(left).cast("long")}
    return found.select("row", _readable(text, spans, F.lit(length)).alias("left")).select(
        *[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses and the digest of what it keeps."""
    found = without_repeats(spark, read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.selectExpr(
        "doc_id", "cast(coalesce(octet_length(text), 0) as long) as n_bytes", "repeats.n_removed", "repeats.n_spans",
        "sha2(repeats.kept, 256) as kept_sha256")
