from __future__ import annotations

import itertools
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from batterbox.llm import filters


def brute(rows: list[tuple]) -> dict[tuple, tuple]:
    failed = []
    for key, text, lang, quality, toxic in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": key is not None and any(k is not None and k < key and (t or "") == text for k, t, *_ in rows)}
        failed.append((lang or "", {f for f in fails if fails[f]}, quality == 1, toxic == 1))
    out, shapley = {}, Counter()
    for part in {f[0] for f in failed}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [f[1:] for f in failed if f[0] == part]
            everything = left
            for step, name in enumerate(order, 1):
                lost = [f for f in left if name in f[0]]
                left = [f for f in left if name not in f[0]]
                out[part, order, step] = (len(left), len(lost), sum(name in f[0] for f in everything) - len(lost),
                                          sum(f[0] == {name} for f in everything), sum(f[1] for f in lost), sum(f[2] for f in lost))
                shapley[part, name] += len(lost)
    return {(part, order, step): (*v, shapley[part, order[step - 1]]) for (part, order, step), v in out.items()}


def audit(spark, rows: list[tuple]) -> dict[tuple, tuple]:
    docs = spark.createDataFrame([r[:3] + (7,) for r in rows], "doc_id long, text string, lang string, quality int")
    labels = spark.createDataFrame([(r[0], *r[3:]) for r in rows], "doc_id long, quality int, toxic int")
    found = filters.interactions(filters.failures(spark, docs, labels)).collect()
    assert len(found) == len({r[:3] for r in found})
    return {tuple(r[:3]): tuple(r[3:]) for r in found}


def made_up(n: int) -> list[tuple]:
    # Made up for the test: texts on both sides of every limit, copies across languages, and missing values.
    pick = random.Random(4)
    texts: list[str | None] = [None, "", " \n", "a$b", "É" * 9 + "A", "É" * 8 + "AA"]
    for _ in range(40):
        size = pick.choice([80, 81, 99, 100, 101, 125])
        words = [f"w{i % pick.choice([79, 80, 81, 500])}" for i in range(size)]
        texts.append(pick.choice(["", "#", "ABC" * 30]) + pick.choice([" ", "\t\r\n"]).join(words))
    return [(i, pick.choice(texts), pick.choice(["en", "de", None]), pick.choice([None, 0, 1]), pick.choice([None, 0, 1]))
            for i in range(n)] + [(None, text, "en", None, None) for text in texts[:8]]


def test_equals_applying_the_filters_one_by_one(spark):
    rows = made_up(150)
    assert audit(spark, rows) == brute(rows)


def test_empty_table_and_repeated_rows(spark):
    assert audit(spark, []) == {}
    rows = [(3, "a b", "en", 1, 0)] * 3 + [(9, "a b", "en", 1, 0)] * 2
    assert audit(spark, rows) == brute(rows)


def test_matrix_rows_decode_to_the_words(spark, monkeypatch):
    monkeypatch.setattr(filters, "DICTIONARY_BYTES", 3)
    texts = ["b a b", None, "longer words a a a", "É é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = filters.dictionary(docs)
    assert words == {b"a": 0, b"b": 1, "É".encode(): 2, "é".encode(): 3}
    codes = filters.Codes(words)
    for r in filters.term_matrix(spark, docs).collect():
        assert dict(zip(r.terms, r.counts)) == {codes[w.encode()]: n for w, n in Counter((texts[r.key] or "").split()).items()}
        assert r.terms == sorted(r.terms)
    assert filters.term_matrix(spark, docs).filter(F.size("terms") != F.size("counts")).isEmpty()
