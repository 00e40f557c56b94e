"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits. Two documents are linked if their fingerprints differ in few bits, and a group is
everything reachable over links. Candidates come from tables that each look at a structured subset of the bits,
chosen so that any two fingerprints within the distance agree on all bits of at least one table: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.llm.components import connected_components
from batterbox.llm.tables import small_batches, stored
from batterbox.sources.tables import read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2
_BLOCK = 1 << 16


def simhash(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text, as an unsigned number.

    A-Z count as a-z; words are what white space separates; each run of ``words`` words is hashed as often as it
    occurs. Shorter texts are hashed whole, and a text without words has fingerprint 0.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined, digest = b" ".join(parts), xxhash.xxh64_intdigest
    if len(parts) <= words:
        return digest(joined, HASH_SEED)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts, ends = np.concatenate(([0], ends[: len(parts) - words])), ends[words - 1 :] - 1
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), _BLOCK):  # a long text would take 64 times its shingles at once
        some = slice(at, at + _BLOCK)
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[some].tolist(), ends[some].tolist())]
        ones += np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    most = 2 * ones > len(starts)
    return int.from_bytes(np.packbits(most).tobytes(), "big")


def with_fingerprints(docs: DataFrame, key: str = "doc_id", words: int = SHINGLE_WORDS) -> DataFrame:
    """(key, fingerprint) for every row of ``docs``; the fingerprint is a signed long with the same bits."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            prints = np.array([simhash(t.as_py(), words) for t in batch.column(1)], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], names=["key", "fingerprint"])

    given = docs.select(F.col(key).alias("key"), F.col("text").cast("binary").alias("text"))
    schema = given.select("key", F.lit(0).cast("long").alias("fingerprint")).schema
    for field in schema:
        field.nullable = True
    return small_batches(given).mapInArrow(batches, schema)


def covering_masks(radius: int = MAX_BITS) -> list[int]:
    """Bit masks such that any ``radius`` positions lie outside at least one of them.

    Each position gets a vector of radius + 1 bits, and there is a mask for each other such vector, holding the
    positions whose vectors have an odd product with it. ``radius`` vectors never span the whole space, so some
    mask has an even product with all of them.
    """
    kinds = 2 ** (radius + 1) - 1
    odd = lambda v, i: (v & (i % kinds + 1)).bit_count() % 2
    return [sum(odd(v, i) << i for i in range(64)) for v in range(1, kinds + 1)]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def fingerprint_links(spark: SparkSession, prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints in ``prints`` at two or fewer differing bits.

    Fingerprints that share a table's bits are candidates. Two of them differ in at most two bits exactly if both lie
    within one bit of a common value, so each candidate is sent to itself and its 64 neighbours and linked to the
    smallest that arrives there. At most 65 fingerprints can meet at a value, however large a group of near
    copies is, and no bucket is ever paired out.
    """
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bits"))
                       for i, m in enumerate(covering_masks())])
    filed = prints.select("fingerprint", F.explode(tables).alias("at")).select("fingerprint", "at.*")
    shared = stored(spark, filed.groupBy("table", "bits").count().filter("count > 1").drop("count"), "simhash/buckets")
    candidates = filed.join(shared, ["table", "bits"], "left_semi").select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(64)])
    near = candidates.select("fingerprint", F.explode(flips).alias("flip"))
    meeting = (
        near.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
        .agg(F.min("fingerprint").alias("b"), F.collect_set("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )
    return meeting.select(F.explode("members").alias("a"), "b").filter("a <> b").distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, key: str = "doc_id",
                    words: int = SHINGLE_WORDS) -> DataFrame:
    """(key, fingerprint, component): every document with the smallest key of its group of near copies.

    Null and empty texts share fingerprint 0 and are linked like any other. Rows with a null key take part and get their
    group's smallest key (null if it has none). Repeated rows are returned as often as they come.
    """
    rows = stored(spark, with_fingerprints(docs, key, words), "simhash/fingerprints")
    prints = stored(spark, rows.groupBy("fingerprint").agg(F.min("key").alias("first"), F.count("*").alias("n")),
                    "simhash/distinct")
    groups = connected_components(spark, fingerprint_links(spark, prints)).withColumnRenamed("node", "fingerprint")
    firsts = (
        prints.join(groups, "fingerprint").groupBy("component").agg(F.min("first").alias("first"))
    )
    linked = groups.join(firsts, "component").select("fingerprint", "first")
    copied = prints.filter("n > 1").join(groups, "fingerprint", "left_anti").select("fingerprint", "first")
    known = stored(spark, linked.union(copied), "simhash/groups")
    return rows.join(known, "fingerprint", "left").select(
        "key", "fingerprint", F.when(F.col("first").isNull(), F.col("key")).otherwise(F.col("first")).alias("component")
    )


def without_near_duplicates(spark: SparkSession, docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each group of near copies, that with the smallest doc_id; null ids come first."""
    named = docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("text")))
    groups = near_duplicates(spark, named, "_key", words)
    first = stored(spark, groups.filter("key = component").select(F.col("key").alias("_key")).distinct(), "simhash/kept")
    return named.join(first, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the smallest doc_id of its group."""
    found = near_duplicates(spark, read_table(spark, folder, "documents"))
    return found.select(
        F.col("key").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
