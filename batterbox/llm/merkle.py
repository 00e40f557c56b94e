"""Document fingerprints from a Merkle tree over sections, paragraphs and passages.

Sections stand between blank lines, paragraphs between line ends, and passages are up to 32 characters of a paragraph.
Every node's hash covers its children's hashes, so equal roots mean equal texts, and following differing hashes down
from the root leads to the edited paragraphs. Only built-in functions run over the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batterbox.sources.tables import read_table

PASSAGE_CHARS = 32


def merkle_tree(text: Column, passage_chars: int = PASSAGE_CHARS) -> Column:
    """Sections (hash, paragraphs (hash, passages)) of ``text``; null counts as empty."""
    passages = lambda p: F.transform(F.regexp_extract_all(p, F.lit(f"(?s).{{1,{passage_chars}}}"), F.lit(0)), lambda x: F.xxhash64(x))
    hashed = lambda children, name: F.struct(
        F.xxhash64(children if name == "passages" else children["hash"]).alias("hash"), children.alias(name))
    leaves = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), lambda s: F.transform(F.split(s, "\n"), passages))
    paragraphs = F.transform(leaves, lambda s: F.transform(s, lambda p: hashed(p, "passages")))
    return F.transform(paragraphs, lambda s: hashed(s, "paragraphs"))


def root(tree: Column) -> Column:
    """The fingerprint: a digest of the sections' hashes in hexadecimal."""
    return F.sha2(F.array_join(tree["hash"].cast("array<string>"), " "), 256)


def nodes(tree: Column) -> Column:
    """The distinct hashes of all nodes with text, the root included."""
    paragraphs = F.filter(F.flatten(tree["paragraphs"]), lambda p: F.size(p["passages"]) > 0)
    return F.array_distinct(F.concat(
        F.array(F.xxhash64(root(tree))), F.filter(tree, lambda s: F.size(F.flatten(s["paragraphs"]["passages"])) > 0)["hash"],
        paragraphs["hash"], F.flatten(paragraphs["passages"])))


def likeness(left: Column, right: Column) -> Column:
    """How much of two trees' ``nodes`` is common, from 0 to 1; 1 only for equal texts."""
    return 2 * F.size(F.array_intersect(left, right)) / (F.size(left) + F.size(right))


def edited_paragraphs(left: Column, right: Column) -> Column:
    """Places (section, paragraph), from 0, at which two trees differ; equal branches are not entered."""
    both = F.sequence(F.lit(0), F.greatest(F.size(left), F.size(right)) - 1)
    differs = lambda a, b: ~a.eqNullSafe(b)
    sections = F.filter(both, lambda i: differs(F.get(left, i)["hash"], F.get(right, i)["hash"]))

    def within(i: Column) -> Column:
        a, b = F.get(left, i)["paragraphs"], F.get(right, i)["paragraphs"]
        most = F.greatest(F.size(F.coalesce(a, F.array())), F.size(F.coalesce(b, F.array())))
        places = F.filter(F.sequence(F.lit(0), most - 1), lambda j: differs(F.get(a, j)["hash"], F.get(b, j)["hash"]))
        return F.transform(places, lambda j: F.struct(i.alias("section"), j.alias("paragraph")))

    return F.flatten(F.transform(sections, within))


def with_next(spark: SparkSession, docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add next_<column>: the value in the row with the next smaller doc_id; the largest follows the smallest.

    Rows are dealt to ranges of doc_id whose upper ends are ids that occur. Such a row also ends the range above, so
    each range is ordered on its own. Null ids count as smallest; rows with equal ids are in order of their text's hash.
    """
    docs = docs.withColumn("_key", F.coalesce("doc_id", F.lit(-(2**63))))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.percentile_approx("_key", [i / ranges for i in range(1, ranges)] or [1.0]), F.max("_key")).first()
    ends = sorted({*(found[0] or []), found[1]} - {None})
    every = F.array(*map(F.lit, ends)).cast("array<bigint>")
    at = F.size(F.filter(every, lambda end: end < F.col("_key")))
    last = F.when(F.array_contains(every, F.col("_key")), F.array(F.struct(((at + 1) % max(1, len(ends))).alias("range"), F.lit(1).alias("tail"))))
    own = F.array(F.struct(at.alias("range"), F.lit(0).alias("tail")))
    dealt = docs.withColumn("_at", F.explode(F.concat(own, F.coalesce(last, F.array().cast("array<struct<range:int,tail:int>>")))))
    order = Window.partitionBy("_at.range").orderBy("_at.tail", F.desc("_key"), F.xxhash64("text"))
    following = dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return following.filter("_at.tail = 0").drop("_at", "_key")


def edit_fingerprints(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited text, whose second half is the start of the next document.

    Null texts are empty. The likeness of a text to its edited text and to the next document comes from their trees.
    """
    text = F.coalesce("text", F.lit(""))
    given = docs.select("doc_id", text.alias("text"), merkle_tree(text).alias("tree")).select(
        "doc_id", "text", root(F.col("tree")).alias("fingerprint"), nodes(F.col("tree")).alias("nodes"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    return (
        with_next(spark, given, ["text", "nodes"])
        .withColumn("edited", edited)
        .withColumn("edited_tree", merkle_tree(F.col("edited")))
        .select(
            "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
            "fingerprint", root(F.col("edited_tree")).alias("edited_fingerprint"),
            likeness(F.col("nodes"), nodes(F.col("edited_tree"))).alias("near_edited"),
            likeness(F.col("nodes"), F.col("next_nodes")).alias("near_next"))
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they notice a half-rewritten text."""
    return edit_fingerprints(spark, read_table(spark, folder, "documents"))
