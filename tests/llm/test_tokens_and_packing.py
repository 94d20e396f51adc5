"""Token ids, prefix counts and packing against the tokenizer library."""
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wellhouse.llm.packing import best_fit, pack, plan_sequences
from wellhouse.llm.tokens import byte_bpe_path, count_tokens, prefix_counts, word_ids

PARTS = [" ", "  ", "\n", "\t", "a", " the", "ing", "'re", "'s", "'", "!", "<|endoftext|>", "<|end", "é", "日本", "12",
         "\x1c", "\x85", "\u3000", "😀", ".", "###", " \n ", "b c"]
SCHEMA = "doc_id long, text string, lang string, length string, share string"
ODD = [(1, "The cat sat. It's fine", "en", "x", "y"), (1, "The cat sat. It's fine", "en", "x", "y"), (None, "no id", None, None, None),
       (2, None, None, None, None), (3, "", None, None, None), (4, "word " * 700, None, None, None), (5, "zq" * 1500, None, None, None)]


@lru_cache
def tokenizer():
    return Tokenizer.from_file(byte_bpe_path())


@pytest.fixture
def library():
    return tokenizer()


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=12).map("".join) | st.text(max_size=20))
def test_every_prefix_has_the_library_count(text):
    text = text.encode("utf-8", "ignore").decode()
    encoded = lambda part: tokenizer().encode(part, add_special_tokens=False).ids
    assert prefix_counts(text, byte_bpe_path()).tolist() == [len(encoded(text[:k])) for k in range(1, len(text) + 1)]
    assert np.frombuffer(word_ids(byte_bpe_path()).whole(text), "<u4").tolist() == encoded(text)


def test_counts_and_budget_of_odd_rows(spark, library):
    rows = count_tokens(spark.createDataFrame(ODD, SCHEMA), byte_bpe_path(), budget=5).collect()
    assert len(rows) == len(ODD)
    texts = {(i, len((t or "").encode())): t or "" for i, t, *_ in ODD}
    for row in rows:
        text = texts[row.doc_id, row.n_bytes]
        size = lambda part: len(library.encode(part, add_special_tokens=False).ids)
        assert row.n_tokens == size(text) and row.over_limit == (size(text) > 5)
        assert size(text[:row.fit_chars]) <= 5 and all(size(text[:k]) > 5 for k in range(row.fit_chars + 1, min(len(text), 200)))


def test_packing_is_gapless_and_keeps_every_token(spark, library):
    capacity = 64
    rows = pack(spark.createDataFrame(ODD, SCHEMA), byte_bpe_path(), capacity).collect()
    wanted = defaultdict(int)
    for doc, text, *_ in ODD:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            wanted[doc, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    for row in rows:
        wanted[row.doc_id, row.piece, row.start, row.length, row.ids_crc32] -= 1
    assert not any(wanted.values())
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= -(-sum(r.length for r in rows) // capacity) + 1


def test_no_documents_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert pack(empty, byte_bpe_path()).count() == 0
    assert count_tokens(empty, byte_bpe_path()).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=80))
def test_plans_hold_each_length_as_often_as_it_occurs(lengths):
    counts = np.bincount(lengths, minlength=51).astype(np.int64)
    for groups in (plan_sequences(counts, 50), best_fit(counts, 50)):
        made = np.zeros(51, np.int64)
        for pattern, repeats in groups:
            assert sum(pattern) <= 50 and repeats > 0
            np.add.at(made, list(pattern), repeats)
        assert (made == counts).all()
