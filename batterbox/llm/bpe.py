"""Byte-level BPE in two tiers, and its inverse.

A pre-token that is itself in the vocabulary is found by a minimal perfect hash: two hash computations and one
comparison. Any other is merged from its bytes, which form a linked list while a heap holds the pairs that can merge.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession

from batterbox.llm.chunks import PATTERN, PieceIds, read_ranks
from batterbox.llm.tables import small_batches
from batterbox.sources.tables import read_table


class PerfectHash:
    """A minimal perfect hash from ``ranks``' keys to their values: one slot per key and none empty.

    Keys are dealt to buckets. From the largest bucket on, each gets the first seed that sends its keys to free slots;
    buckets of one key take the slots that are left and store them as negative numbers.
    """

    def __init__(self, ranks: dict[bytes, int]):
        n = self.n = max(1, len(ranks))
        self.seeds = [0] * n
        self.keys: list[bytes | None] = [None] * n
        self.values = [0] * n
        buckets: dict[int, list[bytes]] = {}
        for key in ranks:
            buckets.setdefault(xxhash.xxh64_intdigest(key) % n, []).append(key)
        ordered = sorted(buckets.items(), key=lambda b: -len(b[1]))
        free = None
        for at, keys in ordered:
            if len(keys) > 1:
                seed, slots = 0, []
                while len(set(slots)) < len(keys) or any(self.keys[s] is not None for s in slots):
                    seed += 1
                    slots = [xxhash.xxh64_intdigest(k, seed) % n for k in keys]
                self.seeds[at] = seed
            else:
                free = free or (s for s, k in enumerate(list(self.keys)) if k is None)
                slots = [next(free)]
                self.seeds[at] = -slots[0] - 1
            for key, slot in zip(keys, slots):
                self.keys[slot], self.values[slot] = key, ranks[key]

    def get(self, key: bytes) -> int | None:
        seed = self.seeds[xxhash.xxh64_intdigest(key) % self.n]
        slot = -seed - 1 if seed < 0 else xxhash.xxh64_intdigest(key, seed) % self.n
        return self.values[slot] if self.keys[slot] == key else None


def merge_bytes(token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of ``token``, merging the pair with the lowest rank first and, among equals, the leftmost."""
    n = len(token)
    end = list(range(1, n + 1))  # where the part that starts here ends; 0 once it is merged away
    before = list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(token[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (r := ranks.get(token[i : end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        if (left := before[i]) >= 0 and (r := ranks.get(token[left:stop])) is not None:
            heapq.heappush(heap, (r, left, stop))
    parts, i = [], 0
    while i < n:
        parts.append(ranks[token[i : end[i]]])
        i = end[i]
    return parts


class TwoTierBpe:
    """Encoder and decoder of whole texts for the content of a .tiktoken file."""

    def __init__(self, ranks: bytes):
        self.ranks = read_ranks(ranks)
        self.whole = PerfectHash(self.ranks)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(PATTERN).findall
        self.pieces = PieceIds(self._encode)

    def _encode(self, text: str) -> bytes:
        ids: list[int] = []
        for part in self.split(text):
            token = part.encode()
            found = self.whole.get(token)
            ids.extend(merge_bytes(token, self.ranks) if found is None else (found,))
        return np.array(ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return self.pieces.of(text)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def _coder(ranks: bytes) -> TwoTierBpe:
    return TwoTierBpe(ranks)


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids): the token ids of every text as little-endian unsigned 32-bit integers; null texts are empty."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _coder(ranks).encode
        for batch in rows:
            ids = pa.array([encode(t.as_py() or "") for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return small_batches(docs.select("doc_id", "text")).mapInArrow(batches, f"doc_id {kind}, ids binary")


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; null ids are none."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _coder(ranks).decode
        for batch in rows:
            text = pa.array([decode(i.as_py() or b"") for i in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], names=["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(batches, f"doc_id {kind}, ids binary, decoded binary")


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text that they decode to."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    decoded = decode_documents(encode_documents(read_table(spark, folder, "documents"), ranks), ranks)
    return decoded.selectExpr("doc_id", "cast(length(ids) / 4 as long) as n_tokens", "sha2(ids, 256) as ids_sha256",
                              "sha2(decoded, 256) as decoded_sha256")
