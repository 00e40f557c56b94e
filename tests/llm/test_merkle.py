import hashlib

import pytest
from pyspark.sql import functions as F

from batterbox.llm.merkle import edit_fingerprints, edited_paragraphs, merkle_tree, root

LONG = "\n\n".join("\n".join(f"section {s} paragraph {p} says something of its own, at length" for p in range(4)) for s in range(3))
ROWS = [(5, LONG), (9, LONG.replace("2 paragraph 1", "2 paragraph x")), (7, None), (3, ""), (2, "é😀ab\n"), (8, LONG), (None, "x" * 5000), (3, "b")]


def _edited(rows):
    order = sorted(rows, key=lambda r: -(2**70) if r[0] is None else r[0], reverse=True)
    for (key, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, half = text or "", len(text or "") // 2
        yield key, len(text), hashlib.sha256((text[: len(text) - half] + (following or "")[:half]).encode()).hexdigest()


@pytest.mark.parametrize("rows", [ROWS[:-1], ROWS[:1], []])
def test_edited_text_takes_its_second_half_from_the_next_document(spark, rows):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, nodes int")
    found = edit_fingerprints(spark, docs).collect()
    assert sorted(map(str, _edited(rows))) == sorted(str((r.doc_id, r.n_chars, r.edited_sha256)) for r in found)


def test_equal_texts_have_equal_fingerprints_and_copies_are_near(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    found = {(r.doc_id, r.n_chars): r for r in edit_fingerprints(spark, docs).collect()}
    first, copy, changed = found[5, len(LONG)], found[8, len(LONG)], found[9, len(LONG)]
    assert first.fingerprint == copy.fingerprint != changed.fingerprint
    assert 0.7 < changed.near_next < 1 and copy.near_next == 0
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found.values())
    assert 0.3 < first.near_edited < 0.7


def test_differing_branches_lead_to_the_edited_paragraph(spark):
    pairs = [(LONG, LONG), (LONG, ROWS[1][1]), ("a\nb", "a\nb\n\nc"), (None, "")]
    trees = spark.createDataFrame(pairs, "a string, b string").select(merkle_tree(F.col("a")).alias("a"), merkle_tree(F.col("b")).alias("b"))
    rows = trees.select(edited_paragraphs(F.col("a"), F.col("b")).alias("places"), (root(F.col("a")) == root(F.col("b"))).alias("same")).collect()
    assert [[tuple(p) for p in r.places] for r in rows] == [[], [(2, 1)], [(1, 0)], []]
    assert [r.same for r in rows] == [True, False, False, True]
