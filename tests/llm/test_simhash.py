from __future__ import annotations

import random
import re

import pyarrow as pa
import xxhash

from batterbox.llm.components import connected_components
from batterbox.llm.simhash import covering_masks, near_duplicates, simhash


def brute_print(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints: list[int]) -> list[int]:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_long_texts_are_summed_in_blocks(monkeypatch):
    text = " ".join(str(i * i) for i in range(1000))
    whole = simhash(text.encode())
    monkeypatch.setattr("batterbox.llm.simhash._BLOCK", 7)
    assert simhash(text.encode()) == whole == brute_print(text)


def test_masks_cover_every_pair_of_bits():
    masks = covering_masks(2)
    assert len(masks) == 7
    assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i in range(64) for j in range(64))


def test_groups_equal_comparing_all_pairs(spark):
    # Made up for the test: random words, copies with one changed word, short and empty texts.
    pick = random.Random(3)
    texts: list[str | None] = [None, "", " \n", "One", "one", "one two", "É É É É", "one two three four"]
    for _ in range(40):
        words = [pick.choice("abcdefgh") + str(pick.randrange(50)) for _ in range(pick.choice([5, 60, 400]))]
        for _ in range(pick.choice([1, 4])):
            texts.append(" ".join(words))
            words[pick.randrange(len(words))] = "Changed" + str(pick.randrange(9))
    prints = [brute_print(t) for t in texts]
    assert [simhash((t or "").encode()) for t in texts] == prints
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.key: (r.fingerprint % 2**64, r.component) for r in near_duplicates(spark, docs).collect()}
    groups = brute_groups(prints)
    assert len(set(groups)) < len(set(prints))
    assert got == {i: (prints[i], groups[i]) for i in range(len(texts))}


def test_empty_table_null_keys_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark, spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "other words stand here")]
    got = near_duplicates(spark, spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.key or 0, r.component or 0) for r in got) == [(0, 0), (0, 5), (5, 5), (5, 5)]


def test_components_of_a_long_path(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(900, 901), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(spark, links).collect()}
    assert got == {**{i: 0 for i in range(200)}, 900: 900, 901: 900}


def test_components_of_large_groups_whose_links_change(spark):
    def stars(batches):
        # Each reading links the members of a group to another one of them.
        for batch in batches:
            for first in batch.column(0).to_pylist():
                centre = first + random.SystemRandom().randrange(300)
                yield pa.RecordBatch.from_pydict({"a": list(range(first, first + 300)), "b": [centre] * 300})

    groups = spark.range(0, 3000, 300)
    got = {r.node: r.component for r in connected_components(spark, groups.mapInArrow(stars, "a long, b long")).collect()}
    assert got == {i: i // 300 * 300 for i in range(3000)}
