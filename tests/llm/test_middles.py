from __future__ import annotations

import hashlib
import re

from batterbox.llm.middles import cut, rearranged, restored


def brute(key: int, text: str) -> tuple:
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(tokens)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_joining_the_parts(spark):
    # Made up for the test: odd white space, broken and whole markers, several scripts, one long text.
    kinds = ["one two three", " lead and trail \n\n", "\t \r\n", "x", "<P", "P> <<S> a", "a <M> b", "<<P", "é ß 日本 語 x  y",
             "< P > <S", "word " * 30_000, "", None]
    rows = [(i, kinds[i % len(kinds)], "kept") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = rearranged(docs).withColumn("back", restored("rearranged.output", "rearranged.form")).collect()
    assert len(found) == 400 and {r.rearranged.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        *told, output = brute(r.doc_id, r.text or "")
        got = r.rearranged
        assert [got.n, got.form, got.prefix_chars, got.middle_chars] == told
        assert got.output.decode() == output and bytes(r.back).decode() == (r.text or "")
        assert got.output_sha256 == hashlib.sha256(output.encode()).hexdigest() and r.form == "kept"


def test_empty_table_null_ids_and_repeated_rows(spark):
    schema = "doc_id long, text string, rearranged int"
    assert rearranged(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c", 1), (None, None, 2), (2**53 + 1, "a b c", 3), (2**53 + 1, "a b c", 3)]
    found = rearranged(spark.createDataFrame(rows, schema)).orderBy("doc_id").collect()
    assert found[2] == found[3]
    assert (found[2].rearranged.n, found[2].rearranged.form) == brute(2**53 + 1, "a b c")[:2]


def test_cutting_keeps_the_joined_text():
    text = b"abcdefgh"
    pieces = [(0, 0, 3), (0, 3, 8)]
    for at in range(9):
        split = cut(pieces, at)
        assert len(split) == 3 and b"".join(text[a:b] for _, a, b in split) == text
