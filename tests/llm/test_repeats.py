from __future__ import annotations

import random
from collections import Counter

from batterbox.llm import repeats
from batterbox.llm.repeats import without_repeats


def brute(texts: list[str | None], length: int = 200) -> list[tuple[bytes, int, int]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(g and not b for g, b in zip(gone, b"\0" + gone))
        out.append((bytes(c for c, g in zip(t, gone) if not g), sum(gone), spans))
    return out


def texts() -> list[str | None]:
    # Made up for the test: random text with passages that several texts share, periodic texts, exact copies.
    pick = random.Random(5)
    word = lambda n: "".join(pick.choice("abcdefghij é\n") for _ in range(n))
    shared = [word(n) for n in (150, 199, 200, 201, 420, 1500)]
    out: list[str | None] = [None, "", "short", "x" * 5000, "ab" * 300, "ab" * 90, word(900)]
    out += [out[-1], word(200), out[3]]
    for i in range(60):
        part = pick.choice(shared)
        cut = pick.randrange(0, 60)
        out.append(word(pick.randrange(300)) + part[cut:] + word(pick.randrange(300)) + pick.choice(shared) * (i % 7 == 0))
    near = word(3000)
    return out + [near[:k] + "#" + near[k:] for k in (10, 700, 705, 1500, 2990)] + ["q" + near]


def check(spark, given):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(given)], "doc_id long, text string, anchor string")
    got = {r.doc_id: (bytes(r.repeats.kept), r.repeats.n_removed, r.repeats.n_spans) for r in without_repeats(spark, docs).collect()}
    want = dict(enumerate(brute(given)))
    assert {i: (got[i], want[i]) for i in want if got.get(i) != want[i]} == {}


def test_equals_counting_all_strings(spark):
    check(spark, texts())


def test_crowded_anchors_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", 3)
    monkeypatch.setattr(repeats, "_BLOCK", 700)
    check(spark, texts())


def joined_rows(spark, monkeypatch, docs) -> int:
    kept = {}
    store = repeats.stored
    monkeypatch.setattr(repeats, "stored", lambda s, df, name: kept.setdefault(name, store(s, df, name)))
    without_repeats(spark, docs).count()
    monkeypatch.undo()
    return kept["repeats/segments"].join(kept["repeats/ranges"], ["anchor", "content"]).count() + kept["repeats/cut"].count()


def test_work_grows_with_the_copies(spark, monkeypatch):
    # Made up for the test: one passage amid different words, in one case in equal rows.
    pick = random.Random(9)
    word = lambda n: "".join(pick.choice("abcdefghij ") for _ in range(n))
    passage, other = word(900), word(900)
    rows = [(i, word(300) + passage + word(300)) for i in range(80)]
    docs = lambda given: spark.createDataFrame(given, "doc_id long, text string")
    few, many = (joined_rows(spark, monkeypatch, docs(rows[:n])) for n in (40, 80))
    assert 0 < many <= 2.1 * few
    equal, near = (7, other), (8, other[:500] + "#" + other[500:])
    few, many = (joined_rows(spark, monkeypatch, docs([equal] * n + [near])) for n in (40, 80))
    assert 0 < many <= 2.1 * few


def test_empty_table_null_ids_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert without_repeats(spark, spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "abcdefg" * 40), (1, "z" + "".join(map(chr, range(100, 400)))), (1, "z" + "".join(map(chr, range(100, 400)))), (None, None)]
    got = without_repeats(spark, spark.createDataFrame(rows, schema)).collect()
    assert sorted(len(r.repeats.kept) for r in got) == [0, 0, 0, 0]
