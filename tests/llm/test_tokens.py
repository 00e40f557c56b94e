from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from batterbox.llm.bpe import PerfectHash, TwoTierBpe, decode_documents, encode_documents
from batterbox.llm.chunks import PATTERN, read_ranks
from batterbox.llm.packing import best_fit, exchange, pack_documents

# Made up for the test.
TEXTS = [None, "", " ", "a", "it's  two   spaces \n and\n \nlines ", "x" * 5000, "the end " * 2500, "<|endoftext|>",
         "éß 漢字 ½ ٣     tab\t x", "the end " * 2500, "word. Next, 12 3!"]


def folder() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(os.path.join(folder(), "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def coders(ranks):
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    return TwoTierBpe(ranks), plain


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from(" \n\t'abstheréñ1½. "), st.characters(exclude_categories=["Cs"]))))
def test_encoding_equals_tiktoken(coders, text):
    ours, plain = coders
    ids = ours.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text)
    assert ours.decode(ids) == text.encode()


def test_perfect_hash_is_minimal_and_rejects_strangers(ranks):
    known = read_ranks(ranks)
    table = PerfectHash(known)
    assert table.n == len(known) and None not in table.keys
    assert all(table.get(k) == v for k, v in known.items())
    assert table.get(b"not a token of it") is None
    assert PerfectHash({}).get(b"a") is None


def test_documents_round_trip(spark, ranks, coders):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = decode_documents(encode_documents(docs, ranks), ranks).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert bytes(r.decoded) == (TEXTS[r.doc_id] or "").encode()
    assert encode_documents(docs.limit(0), ranks).count() == 0


def test_packing_is_gapless_and_whole(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    library = Tokenizer.from_file(os.path.join(folder(), "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for r in pack_documents(spark, docs, folder()).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(pieces) == list(range(len(TEXTS)))
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        at = 0
        for k, p in enumerate(sorted(pieces[i], key=lambda p: p.piece)):
            assert (p.piece, p.start) == (k, at)
            assert p.length <= 1024 and (k == 0 or p.length == 1024)
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids) and (len(ids) > 1024 or len(pieces[i]) == 1)
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 1024
    assert pack_documents(spark, docs.limit(0), folder()).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 100), max_size=120))
def test_exchange_never_needs_more_bins(lengths):
    lengths = np.array(lengths, dtype=np.int64)
    first, gaps = best_fit(lengths, 100)
    better = exchange(lengths, first, gaps, 100)
    assert len(set(better.tolist())) <= len(set(first.tolist()))
    assert np.bincount(better, lengths).max(initial=0) <= 100


def test_exchange_empties_a_bin_that_best_fit_leaves():
    lengths = np.array([22, 25, 45, 41, 36, 30], dtype=np.int64)
    first, gaps = best_fit(lengths, 100)
    assert len(set(first.tolist())) == 3
    assert len(set(exchange(lengths, first, gaps, 100).tolist())) == 2
