"""The insults in these texts are made up for the tests."""

import random
from collections import Counter
from itertools import combinations

import pytest

from batterbox.llm.toxicity import GAP, LEAST_LIKE, SPAN, TOXIC_SCORE, Landmarks, fit, held_out, score_texts, training_texts, without_toxic, words_of

INSULTS = ("gromblefink", "snozzwit", "drubbernack")


def _texts(seed, n):
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeilnorstu", k=draw.randint(2, 9))) for _ in range(800)]
    for i in range(n):
        text = draw.choices(words, k=draw.randint(20, 60))
        if toxic := i % 5 == 0:
            text[3], text[9] = draw.choice(INSULTS), draw.choice(INSULTS) + "!"
        yield " ".join(text), int(toxic)


def _similar(a, b):
    def triples(word):
        found = Counter()
        for places in combinations(range(len(word)), 3):
            if places[2] - places[0] < SPAN:
                found["".join(word[p] for p in places)] += GAP ** (places[2] - places[0])
        return found
    a, b = triples(a), triples(b)
    dot = lambda x, y: sum(x[t] * y[t] for t in x)
    return dot(a, b) / max(1e-9, dot(a, a) * dot(b, b)) ** 0.5


def test_similarity_equals_the_kernel_written_out():
    words = ["snozzwit", "snozwit", "snoxzzwit", "banana", "ab", "", "s" * 300, "wit"]
    found = Landmarks([i.encode() for i in INSULTS]).similarity([w.encode() for w in words])
    assert found.tolist() == [pytest.approx([_similar(w, i) for i in INSULTS], abs=1e-5) for w in words]


def test_unrelated_words_of_other_scripts_are_unlike():
    draw = random.Random(5)
    for first, last in ("ая", "αω"):
        letters = [chr(c) for c in range(ord(first), ord(last) + 1)]
        words = ["".join(draw.choices(letters, k=8)).encode() for _ in range(300)]
        found = Landmarks([b for w in words[:20] for b in words_of(w.decode())]).similarity([b for w in words[20:] for b in words_of(w.decode())])
        assert (found >= LEAST_LIKE).mean() < 0.001


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, spark.createDataFrame(list(_texts(1, 600)), "text string, toxic int"))


def test_new_texts_are_told_apart(spark, model):
    texts = list(_texts(1, 900))[600:]
    docs = spark.createDataFrame([(i, t, 7) for i, (t, _) in enumerate(texts)], "doc_id long, text string, score int")
    right = [(r.score >= TOXIC_SCORE) == bool(texts[r.doc_id][1]) for r in score_texts(docs, model).collect()]
    assert len(right) == 300 and sum(right) >= 294
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns and 234 <= kept.count() <= 246


def test_few_labels_give_a_working_model(spark):
    texts = list(_texts(1, 330))
    few = fit(spark, spark.createDataFrame(texts[:30], "text string, toxic int"))
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts[30:])], "doc_id long, text string")
    found = Counter((texts[30 + r.doc_id][1], r.score >= TOXIC_SCORE) for r in score_texts(docs, few).collect())
    assert found[1, True] > found[1, False] and found[0, False] > 10 * found[0, True]


def test_disguised_insults_score_higher_than_harmless_words(spark, model):
    rows = ["a harmless line", "s n o z z w i t and s.n.o.z.z.w.i.t", "you snozzzwit, you gromblefinnk", "", None, "x" * 100_000]
    scores = dict(map(tuple, score_texts(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), model).collect()))
    assert min(scores[1], scores[2]) > max(scores[i] for i in (0, 3, 4, 5))
    assert words_of("You I-d s p a c e!") >= {b"you", b"id", b"space"}


def test_labels_that_are_held_out_missing_or_alike(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(30)] + [(None, "x"), (3, None)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "if(doc_id % 7 = 0, null, 0) as toxic", "'x' as text")
    held = {r.doc_id for r in docs.filter(held_out()).collect()}
    chosen = training_texts(docs, labels)
    assert {r.text for r in chosen.collect()} == {f"text {i}" for i in range(30) if i % 7 and i not in held} | ({None} if 3 not in held else set())
    for some in (chosen, chosen.limit(0)):
        assert all(r.score < TOXIC_SCORE for r in score_texts(docs, fit(spark, some)).collect())
