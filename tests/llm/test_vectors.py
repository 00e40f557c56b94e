import numpy as np
import pytest

from batterbox.llm import vectors
from batterbox.llm.vectors import build_tree, search_tree, top_products


def _best(rows, query, k):
    own = dict(rows)[query]
    width = max(len(v) for _, v in rows)
    pad = lambda v: np.floor(np.array(list(v) + [0] * (width - len(v)), dtype=np.float32).astype(float) * 1024)
    scored = sorted((-int(pad(v) @ pad(own)), i) for i, v in rows if i != query)
    return [(query, n, i, -s) for n, (s, i) in enumerate(scored[:k], 1)]


@pytest.mark.parametrize("shape", ["scattered", "clustered", "equal"])
def test_tree_search_equals_brute_force(shape):
    draw = np.random.default_rng(3)
    rows = draw.integers(-900, 900, (3000, 8)).astype(float)
    if shape == "clustered":
        rows = rows[draw.integers(0, 20, 3000)] + draw.integers(-9, 9, (3000, 8))
    if shape == "equal":
        rows[:2500] = rows[0]
    tree = build_tree(np.arange(3000), rows)
    for q in range(0, 3000, 150):
        products = rows @ rows[q]
        products[q] = -np.inf
        best = np.lexsort((np.arange(3000), -products))[:10]
        assert search_tree(tree, rows[q], q, 10) == [(products[i], i) for i in best]


def test_best_partners_over_several_trees(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TREE_ROWS", 90)
    draw = np.random.default_rng(4)
    rows = [(i, draw.normal(size=6).astype(np.float32).tolist()) for i in range(400)]
    rows += [(900, rows[3][1]), (901, rows[3][1]), (902, [1.0, 2.0]), (903, [0.0] * 6)]
    odd = [(904, None), (905, [None] * 6), (906, [float("nan")] * 6), (907, [float("inf")] * 6), (None, rows[0][1]), rows[5]]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<float>, numbers int")
    found = sorted(map(tuple, top_products(spark, table).collect()))
    assert found == sorted(r for q in (0, 100, 200, 300, 900) for r in _best(rows, q, 10))
    assert top_products(spark, table.limit(0)).count() == 0
    assert [tuple(r) for r in top_products(spark, table.filter("vec_id in (0, 1)")).collect()] == _best(rows[:2], 0, 10)


def test_new_rows_of_a_query_hardly_grow_with_the_trees(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TREE_ROWS", 40)
    found = []
    search = vectors._search_wave

    def counted(*args):
        wave = search(*args).cache()
        found.append(wave.count())
        return wave

    monkeypatch.setattr(vectors, "_search_wave", counted)
    draw = np.random.default_rng(6)
    rows = [(i, draw.normal(size=4).astype(np.float32).tolist()) for i in range(2400)]
    top_products(spark, spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert len(found) == 3 and sum(found) < 24 * 10 * 20  # 24 queries; 60 trees without a bound would give 600 rows each
