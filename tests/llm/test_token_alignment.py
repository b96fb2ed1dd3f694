"""Aligned tokens against a comparison of all byte ranges with the tokenisers' own libraries."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from emberlens.llm import token_alignment
from tests.llm.conftest import ODD

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def tokenisers():
    a = Tokenizer.from_file(PATHS[0])
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=PATHS[1])


def spans(tokens):
    """(id, start, end) of tokens given as (id, bytes)."""
    out, at = [], 0
    for i, piece in tokens:
        out.append((i, at, at + len(piece)))
        at += len(piece)
    return out


def by_hand(texts, tokenisers):
    a_model, b_model = tokenisers
    letters = token_alignment.byte_letters()
    docs, count = [], Counter()
    for text in texts:
        a = [(i, bytes(letters[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = []
        for i in b_model.encode(text or ""):
            piece = b_model.id_to_piece(i)
            b.append((i, bytes([int(piece[3:-1], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or any(b"".join(p for _, p in t) != (" " + text).encode() for t in (a, b)):
            a, b = [], []
        a, b = spans(a), spans(b)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        count.update(links)
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        inside = lambda tokens, low, high: ",".join(str(i) for i, _, e in tokens if low < e <= high)
        groups = ";".join(f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *ends], ends, strict=False))
        docs.append((len(a), len(b), len(ends), len(links), groups, links))
    best = Counter()
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    return [(*doc, sum(count[link] == best[link[1]] for link in links), sum(count[link] for link in links)) for *doc, links in docs]


@pytest.mark.parametrize("pairs", [1_000_000, 40])
def test_alignment_matches_all_byte_ranges(documents, tokenisers, monkeypatch, pairs):
    monkeypatch.setattr(token_alignment, "PAIRS", pairs)
    draw = random.Random(9)
    parts = ["The ", "unbelievable", " 2024", "  ", "\n\n", "don't", " naïve", "日本語", "\U0001f600", " \t", "x" * 9, ".", "…", " <|endoftext|>", "<s>", "▁", "ﬁ", "\0", " preprocessing"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 25))) for _ in range(60)]
    texts += [t for t in ODD if len(t or "") < 1_000] + [" lead", "trail ", " ", "same text", "same text"]
    found = token_alignment.align_tokens(documents(enumerate(texts)).repartition(3), *PATHS)
    got = [tuple(r)[1:] for r in found.orderBy("doc_id").collect()]
    assert got == by_hand(texts, tokenisers)


def test_long_and_empty_tables(spark, documents, odd_documents):
    found = {r.doc_id: r for r in token_alignment.align_tokens(odd_documents, *PATHS, digest=True).where("doc_id is not null").collect()}
    assert found[0].n_a == found[1].n_b == 0 and found[0].groups == "" and len(found[6].groups) == 64
    assert found[6].n_groups >= 9_000 and token_alignment.align_tokens(odd_documents, *PATHS).count() == 3 * len(ODD)
    assert token_alignment.align_tokens(documents([]), *PATHS).collect() == []


def test_both_encoders_agree_on_long_texts():
    aligner = token_alignment.Aligner(*PATHS)
    aligner.prepare()
    for text in (" a b" * 30_000, "x1." * 40_000, " " * 120_000 + "a", "word\n" * 30_000):
        assert aligner.encode_a(text).tolist() == aligner.a_fast.encode_ordinary(text)
