"""Packing of documents into training sequences of a fixed number of tokens.

Documents are encoded and cut into pieces where Spark reads them. Only lengths and keys are then dealt out evenly to
packing tasks, each of which packs a bounded number of pieces: best fit first, then a local search that
exchanges pieces between sequences until the emptiest ones are gone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.llm.chunks import PATTERN, PieceIds, read_ranks
from batterbox.llm.tables import small_batches, stored
from batterbox.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: Pieces that one task packs. A task wastes less than one sequence, so this bounds the loss to about 1 in 10,000.
PIECES_PER_TASK = 20_000


def _piece_ids(ranks: bytes) -> PieceIds:
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    return PieceIds(lambda text: np.array(encoding.encode_ordinary(text), dtype="<u4").tobytes())


def token_pieces(docs: DataFrame, ranks: bytes, size: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Pieces of at most ``size`` tokens: doc_id, piece, start, length, ids_crc32.

    A document is its ids followed by ``end``; a null text is empty. Only longer ones are cut, and then all pieces but the
    first are full.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _piece_ids(ranks)
        last = np.array([end], dtype="<u4").tobytes()
        for batch in rows:
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = known.of(text.as_py() or "") + last
                n = len(ids) // 4
                cuts = [0, *range(n % size or size, n + 1, size)] if n > size else [0, n]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    row.append(i), piece.append(k), start.append(a), length.append(b - a)
                    crc.append(zlib.crc32(ids[4 * a : 4 * b]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return small_batches(docs.select("doc_id", "text")).mapInArrow(
        batches, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length, longest first into the fullest bin that still holds it, and the bins' gaps."""
    where, gaps = np.zeros(len(lengths), dtype=np.int64), []
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]
    present = 0  # bit g is set while a bin has a gap of g
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        if fits := present >> need:
            gap = need + (fits & -fits).bit_length() - 1
            at = open_bins[gap].pop()
            if not open_bins[gap]:
                present ^= 1 << gap
        else:
            gap, at = size, len(gaps)
            gaps.append(size)
        where[i], gaps[at] = at, gap - need
        if gap > need:
            open_bins[gap - need].append(at)
            present |= 1 << (gap - need)
    return where, np.array(gaps, dtype=np.int64)


def exchange(lengths: np.ndarray, where: np.ndarray, gaps: np.ndarray, size: int) -> np.ndarray:
    """Improve a packing by moves and exchanges until none is left; returns the bins.

    From the emptiest on, each underfull bin gives one or two of its pieces to a fuller one, either into the gap there or
    for one shorter piece in return. Every step moves tokens from an emptier to a fuller bin, so the sum of squared
    fills rises, free space gathers in few bins, and the search ends.
    """
    where, gaps = where.copy(), gaps.copy()
    loose = np.flatnonzero(gaps[where] > 0)
    sizes, held = lengths[loose], {}
    for i in loose.tolist():
        held.setdefault(int(where[i]), []).append(i)
    moved = True
    while moved:
        moved = False
        for giver in sorted(held, key=lambda b: -gaps[b]):
            while held[giver] and (step := _best_step(lengths, where, gaps, size, loose, sizes, held[giver], giver)):
                given, back, to = step
                held[giver] = [i for i in held[giver] if i not in given] + back
                held[to] = [i for i in held[to] if i not in back] + given
                tokens = int(lengths[given].sum() - lengths[back].sum())
                where[given], where[back] = to, giver
                gaps[to] -= tokens
                gaps[giver] += tokens
                moved = True
        held = {b: items for b, items in held.items() if items and gaps[b]}
    return where


def _best_step(lengths: np.ndarray, where: np.ndarray, gaps: np.ndarray, size: int, loose: np.ndarray,
               sizes: np.ndarray, items: list[int], giver: int) -> tuple[list[int], list[int], int] | None:
    """The step that moves most tokens out of ``giver``: pieces given, pieces taken back and the other bin."""
    free = np.where((gaps <= gaps[giver]) & (gaps < size), gaps, 0)
    free[giver] = 0
    by_size: dict[int, list[int]] = {}
    for i in items:
        by_size.setdefault(int(lengths[i]), []).append(i)
    spare = {n: same[:1] for n, same in by_size.items()}
    for a, b in combinations_with_replacement(by_size, 2):
        if a + b <= size and a + b not in spare and (a != b or len(by_size[a]) > 1):
            spare[a + b] = [by_size[a][0], by_size[b][-1]]
    most = np.zeros(size + 1, dtype=np.int64)
    most[list(spare)] = list(spare)
    most = np.maximum.accumulate(most)
    into_gap, room = most[free], free[where[loose]]
    for_one = np.where(room > 0, most[sizes + room] - sizes, 0)
    to, one = int(np.argmax(into_gap)), int(np.argmax(for_one))
    if max(into_gap[to], for_one[one]) <= 0:
        return None
    if into_gap[to] >= for_one[one]:
        return spare[int(into_gap[to])], [], to
    back = int(loose[one])
    return spare[int(for_one[one] + sizes[one])], [back], int(where[back])


def pack_pieces(spark: SparkSession, pieces: DataFrame, size: int = SEQUENCE_TOKENS,
                per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, whose ``length`` is at most ``size``.

    Pieces in a sequence stand one after the other without gaps. Ties and repeated rows are packed like any other rows.
    """
    pieces = stored(spark, pieces, "packing/pieces")
    tasks = max(1, -(-pieces.count() // per_task))

    def pack(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [b for b in rows if b.num_rows]
        if not got:
            return
        table = pa.Table.from_batches(got)
        lengths = table.column("length").to_numpy()
        where = exchange(lengths, *best_fit(lengths, size), size)
        order = np.argsort(where, kind="stable")
        ends = np.cumsum(lengths[order])
        begins = ends - lengths[order]
        first = np.concatenate(([True], where[order][1:] != where[order][:-1]))
        offset = np.empty_like(lengths)
        offset[order] = begins - np.maximum.accumulate(np.where(first, begins, 0))
        ids = where + (TaskContext.get().partitionId() << 32)
        yield from (table.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset))
                    .combine_chunks().to_batches())

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    for field in schema:
        field.nullable = True
    return pieces.repartition(tasks).mapInArrow(pack, schema)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document stands in the packed sequences."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return pack_pieces(spark, token_pieces(docs, file.read()))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(spark, read_table(spark, folder, "documents"))
