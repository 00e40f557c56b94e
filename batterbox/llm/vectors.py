"""Exact search for the vectors with the largest inner products, in M-trees.

Rows are dealt evenly to trees. With one more coordinate every vector of a tree has the same length, so the largest
inner product is the smallest distance, and distances obey the triangle inequality. A page of a tree holds its entries'
distances to the page's pivot and the radii that cover what lies below. Pages are visited by their least possible
distance; an entry whose stored distances already rule it out is never compared.

Trees are searched in waves, each ``WAVE_GROWTH`` times as large as the one before. A query takes the last score of its
ranking so far along as a bound, so it gets about as many new rows from each wave, however many trees there are.
"""

from __future__ import annotations

import heapq
import io
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batterbox.llm.files import reader
from batterbox.llm.tables import stored
from batterbox.sources.tables import read_table

TREE_ROWS = 8192
PAGE_ENTRIES = 64
WAVE_GROWTH = 8
_SLACK = 1e-6


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """An M-tree of all rows as arrays: rows in page order, and for each page its pivot, radius and range of entries.

    A page with more than ``PAGE_ENTRIES`` rows below is divided among pivots chosen from its rows, each row going to the
    nearest; equal rows are dealt evenly.
    """
    norms = (vectors**2).sum(axis=1)
    lifted = np.column_stack([vectors, np.sqrt(norms.max() - norms)])
    squares = (lifted**2).sum(axis=1)
    away = lambda rows, pivot: np.sqrt(np.maximum(0, squares[rows] + squares[pivot] - 2 * (lifted[rows] @ lifted[pivot])))
    pick = np.random.default_rng(len(ids))
    order, to_pivot, pages = [], [], []
    waiting = deque([(np.arange(len(ids)), 0, 0.0)])
    done, opened = 0, 1
    while waiting:
        rows, pivot, from_parent = waiting.popleft()
        distances = away(rows, pivot)
        if leaf := len(rows) <= PAGE_ENTRIES:
            order.append(rows)
            to_pivot.append(distances)
            entries = (done, done + len(rows))
            done += len(rows)
        else:
            pivots = pick.choice(rows, min(PAGE_ENTRIES, -(-len(rows) // (PAGE_ENTRIES // 2))), replace=False)
            nearest = np.argmax(lifted[rows] @ lifted[pivots].T - squares[pivots] / 2, axis=1)
            if (nearest == nearest[0]).all():
                nearest = np.arange(len(rows)) % len(pivots)
            groups = [(rows[nearest == g], int(p), float(away(np.array([p]), pivot)[0])) for g, p in enumerate(pivots) if (nearest == g).any()]
            waiting.extend(groups)
            entries = (opened, opened + len(groups))
            opened += len(groups)
        pages.append((pivot, distances.max(), from_parent, leaf, *entries))
    order = np.concatenate(order)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    pivot, radius, from_parent, leaf, first, last = map(np.array, zip(*pages))
    return {"ids": ids[order], "vectors": vectors[order], "to_pivot": np.concatenate(to_pivot), "pivot": place[pivot], "radius": radius,
            "from_parent": from_parent, "leaf": leaf, "first": first, "last": last, "longest": np.sqrt(norms.max())}


def search_tree(
    tree: dict[str, np.ndarray], query: np.ndarray, own: int | None, k: int, bound: float = -np.inf
) -> list[tuple[float, int]]:
    """The ``k`` largest inner products (score, id) with ``query`` of at least ``bound``, ties to the smaller id.

    ``own`` is not a candidate.
    """
    vectors, longest = tree["vectors"], float(tree["longest"])
    square = float(query @ query) + longest**2
    slack = _SLACK * (longest + float(query @ query) ** 0.5 + 1)
    within = lambda score: max(0.0, square - 2 * score) ** 0.5 + slack
    scores, ids, reach = np.empty(0), np.empty(0, dtype=np.int64), within(bound)
    away = lambda rows: np.sqrt(np.maximum(0, square - 2 * (vectors[rows] @ query)))
    heap = [(0.0, 0, float(away(tree["pivot"][:1])[0]))]
    while heap:
        least, page, distance = heapq.heappop(heap)
        if least > reach:
            break
        entries = slice(tree["first"][page], tree["last"][page])
        if tree["leaf"][page]:
            near = np.flatnonzero(np.abs(distance - tree["to_pivot"][entries]) <= reach) + entries.start
            near = near[tree["ids"][near] != own]
            found = vectors[near] @ query
            scores = np.concatenate([scores, found[found >= bound]])
            ids = np.concatenate([ids, tree["ids"][near[found >= bound]]])
            best = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[best], ids[best]
            if len(scores) == k:
                reach = within(scores[-1])
        else:
            near = np.flatnonzero(np.abs(distance - tree["from_parent"][entries]) - tree["radius"][entries] <= reach) + entries.start
            distances = away(tree["pivot"][near])
            least = np.maximum(0, distances - tree["radius"][near] - slack)
            for bound, child, to_child in zip(least.tolist(), near.tolist(), distances.tolist()):
                if bound <= reach:
                    heapq.heappush(heap, (bound, child, to_child))
    return list(zip(scores.tolist(), ids.tolist()))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of numbers; shorter ones are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(width, int(lengths.max(initial=0)))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def build_trees(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """One M-tree, as an array file, for every ``TREE_ROWS`` rows or fewer of (vec_id, numbers)."""

    def build(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches([b for b in rows if b.num_rows] or [pa.RecordBatch.from_pylist([])])
        for at in range(0, table.num_rows, 2 * TREE_ROWS):
            some = table.slice(at, 2 * TREE_ROWS).combine_chunks()
            file = io.BytesIO()
            np.savez(file, **build_tree(some["vec_id"].to_numpy(), _matrix(some["numbers"].combine_chunks(), 1)))
            yield pa.RecordBatch.from_arrays([pa.array([file.getvalue()])], names=["tree"])

    trees = max(1, -(-vectors.count() // TREE_ROWS))
    return stored(spark, vectors.select("vec_id", "numbers").repartition(trees).mapInArrow(build, "tree binary"), "vectors/trees")


def _search_wave(spark: SparkSession, trees: list[str], queries: list[str], k: int) -> DataFrame:
    """(query_id, vec_id, score): for each query (vec_id, numbers, bound) the ``k`` best rows of each tree that reach its bound.

    A task searches one tree and reads its queries in blocks. If there are fewer trees than files of queries, several tasks
    share a tree and divide the files.
    """
    shares = max(1, -(-len(queries) // len(trees)))

    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (n for batch in rows for n in batch.column(0).to_pylist()):
            share, at = divmod(number, len(trees))
            with reader(trees[at]) as file:
                found = pq.read_table(file, columns=["tree"]).column(0).to_pylist()
            for tree in (dict(np.load(io.BytesIO(data))) for data in found):
                for name in queries[share::shares]:
                    with reader(name) as file:
                        for block in pq.ParquetFile(file).iter_batches(4096, columns=["vec_id", "numbers", "bound"]):
                            yield answers(tree, *block.columns)

    def answers(tree: dict[str, np.ndarray], ids: pa.Array, numbers: pa.Array, bounds: pa.Array) -> pa.RecordBatch:
        width = tree["vectors"].shape[1]
        found = [(query, i, score) for query, vector, bound in zip(ids.to_pylist(), _matrix(numbers, width)[:, :width], bounds.to_pylist())
                 for score, i in search_tree(tree, vector, query, k, -np.inf if bound is None else bound)]
        return pa.RecordBatch.from_arrays(
            [pa.array([int(f[i]) for f in found], pa.int64()) for i in range(3)], names=["query_id", "vec_id", "score"])

    tasks = len(trees) * shares
    return spark.range(0, tasks, 1, tasks).mapInArrow(search, "query_id long, vec_id long, score long")


def nearest(spark: SparkSession, trees: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): for each of ``queries`` (vec_id, numbers) the ``k`` best rows of all trees."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    waiting, wave = trees.inputFiles(), 1
    while waiting:
        bounds = best.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
        queries = stored(spark, queries.select("vec_id", "numbers").join(bounds, "vec_id", "left"), "vectors/queries")
        found = _search_wave(spark, waiting[:wave], queries.inputFiles(), k).unionByName(best.drop("rank"))
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        best = stored(spark, ranked.select("query_id", "rank", "vec_id", "score"), "vectors/best")
        waiting, wave = waiting[wave:], wave * WAVE_GROWTH
    return best


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """Components as floor(scale * x); null if the vector is null or holds a null or non-finite component."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def top_products(spark: SparkSession, embeddings: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` best partners of each row whose vec_id is divisible by ``every``, among all other rows.

    Exact repeats of a row count once, and rows without an id or a finite vector take no part. Rows with one vec_id but
    different vectors share a ranking, in which a partner may stand more than once. Scores are exact while they are below 2**53.
    """
    rows = embeddings.select("vec_id", whole_numbers(F.col("embedding")).alias("numbers")).filter(
        "vec_id is not null and numbers is not null").distinct()
    return nearest(spark, build_trees(spark, rows), rows.filter(F.col("vec_id") % every == 0), k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    return top_products(spark, read_table(spark, folder, "embeddings"))
