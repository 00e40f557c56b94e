"""Documents rearranged so that a language model learns to fill in a missing middle.

A document is a piece table: descriptors (buffer, start, end) over its own text, which is never changed, and three
marker texts. Cutting splits a descriptor, arranging permutes descriptors, and the inverse permutation restores
the document. Text is only copied when a result is asked for; digests read the descriptors one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batterbox.llm.tables import small_batches
from batterbox.sources.tables import read_table

SEED = 42
#: Of 100 documents, how many are rearranged, and how many of those put the suffix first.
REARRANGED = 50
SUFFIX_FIRST = 80

TEXT, PREFIX, SUFFIX, MIDDLE = range(4)
MARKERS = (b"<P>", b"<S>", b"<M>")
#: Where each part of a document (0 prefix, 1 middle, 2 suffix) goes, after which marker.
ORDERS = {"psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)), "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1))}

Piece = tuple[int, int, int]


def token_ends(text: bytes) -> np.ndarray:
    """Where each token ends: a word with the white space before it, or white space that ends the text."""
    data = np.frombuffer(text, dtype=np.uint8)
    word = (data != 32) & ((data < 9) | (data > 13))
    ends = np.flatnonzero(word[:-1] & ~word[1:]) + 1
    return np.append(ends, len(text)) if len(text) else ends


def cut(pieces: Sequence[Piece], at: int) -> list[Piece]:
    """The pieces with the one that holds byte ``at`` of their joined text split there."""
    out: list[Piece] = []
    for buffer, start, end in pieces:
        if 0 <= at <= end - start:
            out += [(buffer, start, start + at), (buffer, start + at, end)]
            at = -1
        else:
            out.append((buffer, start, end))
            at -= end - start
    return out


def arrange(parts: Sequence[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each behind its marker."""
    return [piece for marker, part in ORDERS[form] for piece in ((marker, 0, len(MARKERS[marker - 1])), parts[part])]


def restore(output: bytes, form: str) -> list[Piece]:
    """The original document as pieces of ``output``; rearranged documents hold every marker exactly once."""
    if form == "plain":
        return [(TEXT, 0, len(output))]
    starts = [output.index(MARKERS[marker - 1]) for marker, _ in ORDERS[form]] + [len(output)]
    found = {part: (TEXT, start + len(MARKERS[marker - 1]), end)
             for (marker, part), start, end in zip(ORDERS[form], starts, starts[1:])}
    return [found[part] for part in range(3)]


def views(text: bytes, pieces: Iterable[Piece]) -> Iterable[memoryview]:
    buffers = [memoryview(b) for b in (text, *MARKERS)]
    return (buffers[buffer][start:end] for buffer, start, end in pieces)


def _letters(text: bytes, end: int) -> int:
    """Code points in the first ``end`` bytes."""
    return int(np.count_nonzero(np.frombuffer(text, dtype=np.uint8, count=end) & 0xC0 != 0x80))


def plan(key: int | None, text: bytes, seed: int = SEED) -> tuple[int, str, int | None, int | None, list[Piece]]:
    """Tokens, form, code points of prefix and middle, and pieces of one document; its key alone decides the choices."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    one, two, three, four = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    ends = np.concatenate(([0], token_ends(text)))
    n, whole = len(ends) - 1, [(TEXT, 0, len(text))]
    if not text or three % 100 >= REARRANGED or any(marker in text for marker in MARKERS):
        return n, "plain", None, None, whole
    first, second = (int(ends[i]) for i in sorted((one % (n + 1), two % (n + 1))))
    before = cut(whole, first)
    parts = [before[0], *cut(before[1:], second - first)]
    form = "spm" if four % 100 < SUFFIX_FIRST else "psm"
    prefix = _letters(text, first)
    return n, form, prefix, _letters(text, second) - prefix, arrange(parts, form)


_PLANNED = T.StructType([
    T.StructField("n", T.LongType()), T.StructField("form", T.StringType()), T.StructField("prefix_chars", T.LongType()),
    T.StructField("middle_chars", T.LongType()), T.StructField("output", T.BinaryType()), T.StructField("output_sha256", T.StringType())])


def rearranged(docs: DataFrame, into: str = "rearranged", seed: int = SEED) -> DataFrame:
    """``docs`` with a column ``into`` (n, form, prefix_chars, middle_chars, output as bytes, output_sha256).

    Null and empty texts stay plain, as do texts that hold a marker. A null doc_id chooses like an empty one. Equal rows
    get equal results. Other columns stay, except for one named like ``into``, which is replaced.
    """

    @F.pandas_udf(_PLANNED)
    def planned(keys: pd.Series, texts: pd.Series) -> pd.DataFrame:
        out = []
        for key, text in zip(keys, texts):
            *told, pieces = plan(None if key is None else int(key), text, seed)
            digest = hashlib.sha256()
            for view in views(text, pieces):
                digest.update(view)
            out.append((*told, b"".join(views(text, pieces)), digest.hexdigest()))
        frame = pd.DataFrame(out, columns=_PLANNED.names, dtype=object)
        return frame

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return small_batches(docs).withColumn(into, planned(F.col("doc_id").cast("string"), text))


@F.pandas_udf(T.BinaryType())
def restored(outputs: pd.Series, forms: pd.Series) -> pd.Series:
    """The original texts, as bytes, from rearranged ones and their forms."""
    return pd.Series([b"".join(views(output, restore(output, form))) for output, form in zip(outputs, forms)], dtype=object)


def middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was rearranged, with digests of the result and of the text restored from it."""
    found = rearranged(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "rearranged.*")
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                        F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
