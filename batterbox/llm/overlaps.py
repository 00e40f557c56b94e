"""Documents that share most of their word sequences: an exact join on the Jaccard similarity of shingle sets.

Two sets that are similar enough share many of their prefix, the tokens (hashed shingles) that come first in a fixed
order. Prefixes are longer than the least that would do, so a similar pair shares not one but many of their tokens.
That allows a strict index: a rare token is a key by itself; frequent tokens are dealt into classes, and only two of
them from the same class make a key. Sets with a common key may be similar, all others are not.

Keys never pair sets out. They only tie them into clusters, whose members are then compared in blocks: inside a block, sets
are held as differences from what most of them have, and common differences are counted through an inverted index.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.llm.components import connected_components
from batterbox.llm.tables import small_batches, stored
from batterbox.sources.tables import read_table

SHINGLE_WORDS = 3
#: Two sets are similar if 100 * intersection >= SIMILAR * union.
SIMILAR = 90
#: In how many prefixes a token is still rare.
RARE = 50
#: Tokens and sets of a cluster that are compared in one go.
BLOCK_TOKENS = 2_000_000
BLOCK_SETS = 20_000
#: Size of the map of texts that are read again. With very many more such texts it lets most others through to the join.
MAP_BITS = 1 << 26
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)


class WordHashes(dict):
    """Hashes of words; forgets all at a million, so that memory stays bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        found = xxhash.xxh64_intdigest(word)
        if len(word) <= 64:
            self[word] = found
        return found


def shingles(text: bytes, hashes: WordHashes) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes. A-Z count as a-z; fewer words than a shingle are one shingle."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(len(words), SHINGLE_WORDS)
    sums = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        sums = (sums ^ each[i : i + len(sums)]) * np.uint64(_MIX[i])
        sums ^= sums >> np.uint64(32)
    return np.unique(sums * np.uint64(_MIX[3]))


def _missing(n: int) -> int:
    """How many tokens of a set of ``n`` a similar one can lack."""
    return n * (100 - SIMILAR) // 100


def _prefixes(docs: DataFrame) -> DataFrame:
    """text_a, text_b (a digest of the text), set_a, set_b (one of its set), n and the prefix of every row."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in rows:
            sets = [shingles(text.as_py(), hashes) for text in batch.column(0)]
            prefixes = [s[: 2 * _missing(len(s)) + 1].view(np.int64) for s in sets]
            digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets), dtype=np.int64).reshape(-1, 2)
            starts = pa.array(np.cumsum([0, *map(len, prefixes)]), pa.int32())
            prefix = pa.ListArray.from_arrays(starts, pa.array(np.concatenate(prefixes), pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(digests[:, 0]), pa.array(digests[:, 1]), pa.array(list(map(len, sets)), pa.int64()), prefix],
                names=["key", "text_a", "text_b", "set_a", "set_b", "n", "prefix"])

    schema = docs.select("key", "text_a", "text_b", *[F.lit(None).cast("long").alias(c) for c in ("set_a", "set_b", "n")],
                         F.lit(None).cast("array<long>").alias("prefix")).schema
    for field in schema:
        field.nullable = True
    return small_batches(docs.select("text", "key", "text_a", "text_b")).mapInArrow(batches, schema)


def classes(n: int) -> set[int]:
    """Into how many classes the frequent tokens of a set of ``n`` are dealt; 0: none, each token is a key.

    The number follows the size, in powers of two, so similar sets may differ in it. A set therefore takes part with every
    number that a set similar to it could have.
    """
    sizes = (-(-n * SIMILAR // 100), n, n * 100 // SIMILAR)
    return {1 << (m // 20).bit_length() - 1 if m >= 20 else 0 for m in sizes}


def least_common(n: int) -> int:
    """How many prefix tokens a set of ``n`` has in common with any similar one, at least."""
    return _missing(-(-n * SIMILAR // 100)) + 1


def keys(n: int, tokens: np.ndarray, times: np.ndarray) -> set[int]:
    """Keys of a set of ``n`` from its prefix ``tokens`` that ``times`` prefixes hold: rare ones, then pairs of frequent ones.

    The rarest come first, and only as many as needed: at most ``lacking`` of the tokens are not shared with a similar set.
    So one of any lacking + 1 rare tokens is shared. A class counts for one less than it has tokens, as a pair must be shared.
    """
    order = np.lexsort((tokens, times))
    tokens, lacking = tokens[order], len(tokens) - least_common(n)
    rare = int(np.count_nonzero(times <= RARE))
    found = set(tokens[: min(rare, lacking + 1)].tolist())
    for dealt in classes(n) if rare <= lacking else ():
        if not dealt:
            found.update(tokens[rare : lacking + 1].tolist())
            continue
        counted, held = rare, {}
        for token in tokens[rare:].tolist():
            members = held.setdefault(token & (dealt - 1), [])
            found.update(hash((dealt, other, token)) for other in members)
            counted += bool(members)
            members.append(token)
            if counted > lacking:
                break
    return found


def _keyed(tokens: DataFrame) -> DataFrame:
    """(set, key) from rows of set, n, tokens and times."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [(name, key) for name, n, held, times in zip(*(c.to_pylist() for c in batch.columns))
                     for key in keys(n, np.array(held), np.array(times))]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["set", "key"])

    return tokens.select("set", "n", "tokens", "times").mapInArrow(batches, "set long, key long")


def similar_groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the number of the first one that it reaches over links between similar sets."""
    sizes = np.array([len(s) for s in sets])
    owner, tokens = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    _, token, times = np.unique(tokens, return_inverse=True, return_counts=True)
    # A token that most sets have is stored for those that lack it.
    usual = np.flatnonzero(2 * times > len(sets))
    has = np.zeros((len(sets), len(usual)), dtype=bool)
    column = np.full(len(times), -1)
    column[usual] = np.arange(len(usual))
    common = column[token] >= 0
    has[owner[common], column[token[common]]] = True
    lacks, lacked = np.nonzero(~has)
    shared = ~common & (times[token] > 1)
    owner, token = np.concatenate((owner[shared], lacks)), np.concatenate((token[shared], usual[lacked]))
    with_usual = has.sum(axis=1)
    by_token, by_owner = np.argsort(token, kind="stable"), np.argsort(owner, kind="stable")
    holders, ends = owner[by_token], np.searchsorted(token[by_token], np.arange(len(times) + 1))
    held, bounds = token[by_owner], np.searchsorted(owner[by_owner], np.arange(len(sets) + 1))
    group = np.arange(len(sets))
    for i in range(len(sets)):
        differences = [holders[ends[t] : ends[t + 1]] for t in held[bounds[i] : bounds[i + 1]]]
        both = np.bincount(np.concatenate(differences), minlength=len(sets)) if differences else 0
        both = both + with_usual[i] + with_usual - len(usual)
        links = np.unique(group[(100 + SIMILAR) * both >= SIMILAR * (sizes[i] + sizes)])
        if len(links) > 1:
            group[np.isin(group, links)] = links[0]
    return group


def _linked(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that join the similar sets of each cell; a partition holds whole cells, sorted by them."""

    def links(names: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        name = np.array(names, dtype=np.int64)
        first = name[similar_groups(sets)]
        moved = first != name
        return pa.RecordBatch.from_arrays([pa.array(name[moved]), pa.array(first[moved])], names=["a", "b"])

    cell, names, sets = None, [], []
    for batch in rows:
        for *at, name, tokens in zip(*(c.to_pylist() for c in batch.columns)):
            if at != cell and names:
                yield links(names, sets)
                names, sets = [], []
            cell = at
            names.append(name)
            sets.append(np.frombuffer(tokens, dtype=np.int64))
    if names:
        yield links(names, sets)


def _among(spark: SparkSession, texts: DataFrame, column: str) -> Column:
    """A test on ``column``, a hash, that all of ``texts`` pass and few others do, so that these are not shuffled."""
    at = F.pmod(column, F.lit(MAP_BITS))
    words = texts.select(at.alias("at")).groupBy(F.shiftright("at", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toPandas()
    bits = np.zeros(MAP_BITS >> 6, dtype=np.int64)
    bits[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    shared = spark.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def among(hashes: pd.Series) -> pd.Series:
        place = hashes.to_numpy() % MAP_BITS
        return pd.Series(shared.value[place >> 6] >> (place & 63) & 1 == 1)

    return among(column)


def _clusters(spark: SparkSession, sets: DataFrame) -> DataFrame:
    """(set, cluster, blocks): sets tied by common keys. Similar ones always share a cluster."""
    prefix = sets.filter("n > 0").select("set", "n", F.explode("prefix").alias("token"))
    often = stored(spark, prefix.groupBy("token").agg(F.count("*").alias("times")).filter("times > 1"), "overlaps/tokens")
    least = F.floor(F.ceil(F.col("n") * SIMILAR / 100) * (100 - SIMILAR) / 100) + 1
    repeated = (prefix.join(often, "token").groupBy("set", "n")
                .agg(F.collect_list(F.struct("token", "times")).alias("found")).filter(F.size("found") >= least)
                .selectExpr("set", "n", "found.token as tokens", "found.times as times"))
    keyed = stored(spark, _keyed(repeated), "overlaps/keys")
    first = keyed.groupBy("key").agg(F.min("set").alias("first"), F.count("*").alias("size")).filter("size > 1")
    ties = keyed.join(first, "key").filter("set <> first").select(F.col("set").alias("a"), F.col("first").alias("b")).distinct()
    found = connected_components(spark, ties).selectExpr("node as set", "component as cluster").join(sets.select("set", "n"), "set")
    sizes = found.groupBy("cluster").agg(F.ceil(F.greatest(F.sum("n") / BLOCK_TOKENS, F.count("*") / BLOCK_SETS)).cast("int").alias("blocks"))
    return found.join(sizes, "cluster").select("set", "cluster", "blocks")


def overlapping(spark: SparkSession, docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, n_shingles, component): every document with the smallest key of its group of similar documents.

    Null and empty texts have no shingles and are linked with nothing. Rows with a null key take part and get the smallest
    key of their group (null if it has none). Repeated rows are returned as often as they come.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    given = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b"),
                        text.cast("binary").alias("text"))
    rows = stored(spark, _prefixes(given), "overlaps/rows")
    sets = stored(
        spark,
        rows.filter("n > 0").groupBy("set_a", "set_b")
        .agg(F.min("key").alias("first"), F.count("*").alias("copies"), F.min(F.struct("text_a", "text_b")).alias("at"), F.first("n").alias("n"),
             F.first("prefix").alias("prefix"))
        .withColumn("set", F.monotonically_increasing_id()),
        "overlaps/sets")
    clusters = _clusters(spark, sets)
    wanted = stored(spark, clusters.join(sets, "set").select("at.*", "set", "cluster", "blocks"), "overlaps/clusters")
    again = given.select("text_a", "text_b", "text").filter(_among(spark, wanted, "text_a"))
    texts = again.join(wanted, ["text_a", "text_b"]).select("set", "cluster", "blocks", "text")

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = pa.array([shingles(t.as_py(), hashes).tobytes() for t in batch.column(3)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], found], names=["set", "cluster", "blocks", "tokens"])

    members = (texts.mapInArrow(tokens, "set long, cluster long, blocks int, tokens binary")
               .groupBy("set", "cluster", "blocks").agg(F.first("tokens").alias("tokens")))
    # Each two blocks of a large cluster meet in one cell; a small cluster is one block and one cell.
    own = F.expr("cast(pmod(xxhash64(set), blocks) as int)")
    others = F.expr("if(blocks = 1, array(0), array_except(sequence(0, blocks - 1), array(block)))")
    cells = members.withColumn("block", own).withColumn("other", F.explode(others)).select(
        "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "set", "tokens")
    # Sorted by set too, so that a task that runs again names the same links.
    sorted_cells = cells.repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high", "set")
    links = sorted_cells.mapInArrow(_linked, "a long, b long")
    groups = connected_components(spark, links).withColumnRenamed("node", "set")
    named = sets.join(groups, "set", "left").withColumn("group", F.coalesce("component", "set"))
    firsts = named.groupBy("group").agg(F.min("first").alias("least"), F.sum("copies").alias("members")).filter("members > 1")
    known = stored(spark, named.join(firsts, "group").select("set_a", "set_b", "least"), "overlaps/groups")
    return rows.join(known, ["set_a", "set_b"], "left").select(
        "key", F.col("n").alias("n_shingles"), F.coalesce("least", "key").alias("component"))


def overlap_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and the smallest doc_id of its group."""
    found = overlapping(spark, read_table(spark, folder, "documents"))
    return found.select(F.col("key").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
