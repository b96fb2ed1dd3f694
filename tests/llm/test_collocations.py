"""Collocations against counts of all phrases in plain Python."""

import random
import re
from collections import Counter

import pytest

from emberlens.llm import collocations

WORDS = "the of new york city hall a fire é\0x don't stop".split(" ")


def by_hand(rows, least, longest, most):
    """All results from the counts of every phrase, whether it can be frequent or not."""
    counts, total = {}, Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            own = counts.setdefault(lang or "und", Counter())
            own.update(tuple(words[i : i + size]) for size in range(1, longest + 1) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if not any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in candidates.items()):
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("shards", [1, 3])
def test_collocations_match_counts_of_all_phrases(spark, shards):
    draw = random.Random(5)
    chain = lambda n: "".join(draw.choices(WORDS, weights=range(12, 12 - len(WORDS), -1))[0] + draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n"]) for _ in range(n))
    rows = [(chain(draw.randint(0, 60)), draw.choice(["en", "de", None])) for _ in range(150)]
    rows += [("New York City Hall. " * 40, "en"), ("a a a a a a", "de"), (None, "en"), ("", "en"), ("?!", None)] + [("rare words here", "fr")] * 9
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, Phrase int").repartition(5)
    found = collocations.find_collocations(docs, least=10, most=60, shards=shards)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 10, 4, 60)


def test_a_tiny_filter_changes_nothing(spark):
    draw = random.Random(6)
    docs = spark.createDataFrame([(" ".join(draw.choices(WORDS, k=50)), "en") for _ in range(40)], "text string, lang string")
    one, many = (sorted(map(tuple, collocations.phrase_counts(docs, least=12, filter_words=words).collect())) for words in (1, 1 << 12))
    assert one == many and len(one) > 20


def test_odd_documents(spark, odd_documents):
    found = collocations.find_collocations(odd_documents).collect()
    assert [(r.phrase, r.a, r.n) for r in found] == [("one line", 9_000, found[0].n)]
    assert collocations.find_collocations(odd_documents.where("false")).collect() == []
