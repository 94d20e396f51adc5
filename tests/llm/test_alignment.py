"""Aligned tokens of two tokenizers against a walk through both, token by token.
All texts are made up for the tests."""
import hashlib
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wellhouse.llm import alignment
from wellhouse.llm.alignment import align_tokenizers, piece_bpe_path
from wellhouse.llm.common import most_frequent
from wellhouse.llm.tokens import byte_bpe_path, bytes_of_symbols

TEXTS = ["Plain words, and plain words.", " two  spaces\n then a line ", "", None, "<|endoftext|> and <s>", "naïve 你好 \U0001f600!", "▁ is no space",
         "tab\tand\r\n;\r end", " ", "\n\n", "a\x1c b\x1d", "x" * 3000, "same text twice", "same text twice", "it's 12,345.67", "a　b \x85 c"]


def walked(texts):
    """Token ids with their bytes, then groups and links in one walk."""
    a_side, b_side = Tokenizer.from_file(byte_bpe_path()), SentencePieceProcessor(model_file=piece_bpe_path())
    a_side.encode_special_tokens = True
    letters, counts, found = bytes_of_symbols(), Counter(), []
    for text in texts:
        a = [(i, bytes(letters[c] for c in a_side.id_to_token(i))) for i in a_side.encode(f" {text}", add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode())
             for i in b_side.encode(text or "") for p in [b_side.id_to_piece(i)]]
        spelled = [b"".join(x for _, x in side) for side in (a, b)]
        if not text or spelled != [f" {text}".encode()] * 2:
            found.append(None)
            continue
        tokens = [[], []]
        for side, own in enumerate((a, b)):
            at = 0
            for i, x in own:
                tokens[side].append((i, at, at + len(x)))
                at += len(x)
        links = [(i, j) for i, s, e in tokens[0] for j, t, f in tokens[1] if s < f and t < e]
        cuts = sorted({e for _, _, e in tokens[0]} & {f for _, _, f in tokens[1]})
        groups = [[[str(i) for i, s, e in side if low <= s < high] for side in tokens] for low, high in zip([0, *cuts], cuts)]
        counts.update(links)
        found.append((len(a), len(b), len(groups), links, ";".join("|".join(map(",".join, g)) for g in groups)))
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    return [(0, 0, 0, 0, 0, 0, "", "") if own is None else (
        *own[:3], len(own[3]), sum(counts[x] == highest[x[1]] for x in own[3]), sum(counts[x] for x in own[3]),
        hashlib.sha256(own[4].encode()).hexdigest(), own[4]) for own in found]


@pytest.mark.parametrize("known, kept", [(500_000, 200_000), (20, 5), (0, 200_000)])
def test_alignment_equals_a_walk_through_the_tokens(spark, monkeypatch, known, kept):
    monkeypatch.setattr(alignment, "KNOWN_PAIRS", known)  # the rest takes the way of rare pairs
    monkeypatch.setattr(alignment, "KEPT_PIECES", kept)
    rng = random.Random(2)
    letters = "abcdeé \n\t .,-'1😀"
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, pair int, row int")
    got = align_tokenizers(docs, byte_bpe_path(), piece_bpe_path(), keep_groups=True).collect()
    assert [tuple(r)[1:] for r in sorted(got, key=lambda r: r.doc_id)] == walked(texts)


def test_no_documents_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "one row"), (None, None)], "doc_id long, text string")
    paths = byte_bpe_path(), piece_bpe_path()
    assert sorted(r.n_a for r in align_tokenizers(docs, *paths).collect()) == [0, 2]
    assert align_tokenizers(docs.limit(0), *paths).count() == 0


def test_most_frequent_rows_are_all_above_a_level(spark):
    rng = random.Random(3)
    counts = [int(10 ** rng.uniform(0, 9)) for _ in range(500)]
    counted = spark.createDataFrame([(i, n) for i, n in enumerate(counts)], "code long, n long")
    for rows in (0, 1, 100, 500, 900):
        kept = {r.n for r in most_frequent(counted, rows).collect()}
        others = set(counts) - kept
        assert len(kept) <= rows and (not kept or not others or min(kept) > max(others))
        assert len(kept) > 0.9 * min(rows, len(set(counts))) or rows < 2
