"""How document filters act on each other when they are applied one after the other, in every possible order.

Two of the filters need word counts. These come from a sparse document-term matrix: words are encoded by a dictionary over
the whole collection, and every Arrow batch of documents becomes one shard in compressed sparse rows (an Arrow list
column is exactly that: offsets of rows, and the column numbers and counts behind them). A row's sum is the number of
words of its document, its number of entries that of different words.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batterbox.llm.tables import small_batches, stored
from batterbox.sources.tables import read_table

#: Most words in the dictionary and their longest length: together they bound what every task holds.
DICTIONARY_WORDS = 1 << 18
DICTIONARY_BYTES = 24

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in itertools.permutations(FILTERS)]


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def dictionary(docs: DataFrame, words: int = DICTIONARY_WORDS) -> dict[bytes, int]:
    """Codes of the frequent words of all of ``docs``, 0 being the most frequent; ties go by the word.

    A word is frequent if it is at least one in ``words`` of all words that the texts have room for, so no more than ``words`` are.
    """

    def counted(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                                   names=["word", "n"])
        for batch in rows:
            for text in batch.column(0):
                counts.update(text.as_py().split())
                if len(counts) > DICTIONARY_WORDS:
                    yield flush()
                    counts.clear()
        yield flush()

    seen = small_batches(docs.select(_text().cast("binary").alias("text"))).mapInArrow(counted, "word binary, n long")
    room = docs.agg(F.sum(F.octet_length(_text()) + 1)).first()[0] or 0
    often = seen.filter(F.octet_length("word") <= DICTIONARY_BYTES).groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") * 2 * words >= room)
    ranked = sorted((-r.n, bytes(r.word)) for r in often.collect())
    return {word: code for code, (_, word) in enumerate(ranked)}


class Codes(dict):
    """Codes of words. One that is not in the dictionary gets a hash with the sign bit set, so it never meets a dictionary code."""

    def __missing__(self, word: bytes) -> int:
        return xxhash.xxh64_intdigest(word) % 2**63 - 2**63


def term_matrix(spark: SparkSession, docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` as rows of a document-term matrix: key, terms (codes in ascending order) and counts of the same length.

    Words are what white space separates, upper and lower case apart. Null and empty texts give empty rows, equal rows
    equal ones. Words beyond the dictionary are encoded by 63 bits of a hash.
    """
    shared = spark.sparkContext.broadcast(dictionary(docs))

    def shards(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes(shared.value)
        for batch in rows:
            terms, counts = [], []
            for text in batch.column(1):
                words = text.as_py().split()
                found, n = np.unique(np.fromiter(map(codes.__getitem__, words), np.int64, len(words)), return_counts=True)
                terms.append(found)
                counts.append(n)
            starts = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
            values = [pa.array(np.concatenate(v), kind) for v, kind in ((terms, pa.int64()), (counts, pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.ListArray.from_arrays(starts, v) for v in values)],
                                             names=["key", "terms", "counts"])

    given = docs.select(F.col(key).alias("key"), _text().cast("binary").alias("text"))
    schema = given.select("key", F.lit(None).cast("array<long>").alias("terms"), F.lit(None).cast("array<int>").alias("counts")).schema
    for field in schema:
        field.nullable = True
    return small_batches(given).mapInArrow(shards, schema)


def failures(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, failed (bits 1, 2, 4, 8 and 16 for filters A to E), quality, toxic and documents: how many are alike in these.

    ``docs`` has doc_id, text and lang, ``labels`` has doc_id, quality and toxic (of several for a doc_id, the highest count). A: under 100 words. B: under 80 % of the words differ. C: over 10 %
    of the characters are capitals A-Z. D: holds one of ``#$%&*|``. E: a smaller doc_id has the same text. Documents
    without a doc_id never fail E.
    """
    text = _text()
    features = F.struct(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"),
        F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b"),
        (10 * (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))) > F.length(text)).alias("c"),
        text.rlike("[#$%&*|]").alias("d"))
    matrix = term_matrix(spark, docs.select(features.alias("row"), "text"), "row")
    words, different = F.expr("aggregate(counts, 0L, (sum, n) -> sum + n)"), F.size("terms")
    told = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = matrix.select("key.*", words.alias("words"), different.alias("different")).join(told, "doc_id", "left")
    bit = lambda failed, value: F.when(failed, value).otherwise(0)
    failed = (bit(F.col("words") < 100, 1) + bit(100 * F.col("different") < 80 * F.col("words"), 2)
              + bit(F.col("c"), 4) + bit(F.col("d"), 8))
    alike = ["text_a", "text_b", "part", "failed", "quality", "toxic"]
    # Rows collapse before the copies of a text meet, so a text with very many copies is a few rows by then.
    each = rows.withColumn("failed", failed).groupBy(*alike, "doc_id").agg(F.count("*").alias("n"))
    kinds = each.groupBy(*alike).agg(F.sum("n").alias("n"), F.min("doc_id").alias("least"), F.min_by("n", "doc_id").alias("at_least"),
                                     F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"))
    first = F.min("least").over(Window.partitionBy("text_a", "text_b"))
    kinds = kinds.withColumn("original", F.when(F.col("least") == first, F.col("at_least")).otherwise(0) + F.col("unnamed"))
    split = F.inline(F.array(F.struct(F.col("failed").alias("bits"), F.col("original").alias("documents")),
                             F.struct((F.col("failed") + 16).alias("bits"), (F.col("n") - F.col("original")).alias("documents"))))
    return (kinds.select("part", "quality", "toxic", split).groupBy("part", F.col("bits").alias("failed"), "quality", "toxic")
            .agg(F.sum("documents").alias("documents")))


def interactions(failed: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, per part, from the counts of :func:`failures`.

    kept: left after the step. removed: by the step. redundant: fails the filter but was gone. unique_fails: fails no other.
    good_lost, toxic_lost: removed with quality or toxic 1. shapley: removed by the filter, over all orders.
    """
    steps = F.array(*[
        F.struct(F.lit(order).alias("filter_order"), F.lit(step).alias("step"),
                 F.lit(1 << FILTERS.index(order[step - 1])).alias("own"),
                 F.lit(sum(1 << FILTERS.index(f) for f in order[: step - 1])).alias("before"))
        for order in ORDERS for step in range(1, len(FILTERS) + 1)])
    each = failed.select("*", F.inline(steps))
    fails, gone = F.expr("failed & own <> 0"), F.expr("failed & before <> 0")
    total = lambda when: F.sum(F.when(when, F.col("documents")).otherwise(0))
    counts = each.groupBy("part", "filter_order", "step", "own").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone & F.expr("quality <=> 1")).alias("good_lost"), total(fails & ~gone & F.expr("toxic <=> 1")).alias("toxic_lost"))
    return counts.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """All orders of the five filters over the documents of each language; those without a language form the part ''."""
    found = failures(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return interactions(stored(spark, found, "filters/failures"))
