from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from batterbox.llm import overlaps


def brute_set(text: str | None) -> frozenset:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 3]) for i in range(len(words) - 2)) or frozenset([tuple(words)] if words else [])


def brute(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    sets, group = [brute_set(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 90 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def made_up(seed: int) -> list[str | None]:
    # Made up for the test: random words, copies with changed words around the limit, common passages, odd texts.
    pick = random.Random(seed)
    word = lambda: pick.choice("abcdefghijklm") + str(pick.randrange(60))
    passage = [word() for _ in range(60)]
    texts: list[str | None] = [None, "", " \n", "One", "one", "one two", "One\ttwo", "a b c", "A B C", "É É É É", "é é é é"]
    for size in (5, 12, 21, 24, 40, 100, 110, 400, 900):
        for _ in range(3):
            words = [word() for _ in range(size)] + passage * pick.randrange(2)
            for _ in range(pick.choice([2, 9])):
                changed = list(words)
                for _ in range(pick.choice([0, 1, 1, 2, 2, 3, size // 40])):
                    at = pick.randrange(len(changed))
                    changed[at : at + pick.randrange(2)] = [word()] * pick.randrange(1, 3)
                texts.append(" ".join(changed))
    pick.shuffle(texts)
    return texts


@pytest.mark.parametrize("rare,block", [(50, 2_000_000), (1, 700)])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, rare, block):
    monkeypatch.setattr(overlaps, "RARE", rare)
    monkeypatch.setattr(overlaps, "BLOCK_TOKENS", block)
    texts = made_up(rare)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    got = {r.key: (r.n_shingles, r.component) for r in overlaps.overlapping(spark, docs).collect()}
    want = brute(texts)
    assert {i: (got[i], want[i]) for i in want if got.get(i) != want[i]} == {}


def test_groups_do_not_depend_on_the_order_in_which_sets_arrive(spark, monkeypatch):
    linked = overlaps._linked

    def in_any_order(batches):
        # On a cluster, rows of a cell come from several machines, in another order each time they are read.
        rows = [row for batch in batches for row in batch.to_pylist()]
        random.SystemRandom().shuffle(rows)
        rows.sort(key=lambda r: (r["cluster"], r["low"], r["high"]))
        yield from linked(iter([pa.RecordBatch.from_pylist(rows)] if rows else []))

    monkeypatch.setattr(overlaps, "_linked", in_any_order)
    # Made up for the test: 40 groups of near copies, of two to five texts.
    texts = [" ".join(f"w{group}x{i}" for i in range(60)) + f" end{copy}" for group in range(40) for copy in range(2 + group % 4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.key: (r.n_shingles, r.component) for r in overlaps.overlapping(spark, docs).collect()}
    assert got == brute(texts)


def test_similar_sets_share_a_key():
    pick = random.Random(2)
    for _ in range(3000):
        n = pick.choice([1, 5, 9, 10, 11, 18, 19, 20, 22, 39, 40, 45, 200])
        a = set(pick.sample(range(10**6), n))
        b = set(a)
        while True:
            other = set(b)
            other.discard(pick.choice(sorted(a))) if pick.random() < 0.5 else other.add(pick.randrange(10**6))
            if 100 * len(a & other) < 90 * len(a | other):
                break
            b = other
        prefixes = [sorted(s)[: 2 * (len(s) // 10) + 1] for s in (a, b)]
        both = sorted(set(prefixes[0]) & set(prefixes[1]))
        extra = [pick.sample(sorted(set(p) - set(both)), pick.randrange(len(set(p) - set(both)) + 1)) for p in prefixes]
        found = []
        for s, more in zip((a, b), extra):
            tokens = np.array(both + more)
            assert len(both) >= overlaps.least_common(len(s))
            found.append(overlaps.keys(len(s), tokens, np.where(tokens % 7 > 0, 60 + tokens % 3, 2 + tokens % 5)))
        assert found[0] & found[1], (a, b)


def test_empty_table_null_keys_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert overlaps.overlapping(spark, spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "other words stand here"), (7, None)]
    got = overlaps.overlapping(spark, spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.key or 0, r.n_shingles, r.component or 0) for r in got) == [(0, 2, 0), (0, 2, 5), (5, 2, 5), (5, 2, 5), (7, 0, 7)]
