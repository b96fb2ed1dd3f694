"""Benchmark passages, byte BPE, SimHash groups and languages against brute force, round trips and held-out texts."""

import base64
import random
import re
from itertools import combinations

import pytest
import tiktoken
import xxhash

from emberlens.llm import byte_bpe, decontamination, language_id, simhash

WORDS = [a + b for a in ("th", "en", "or", "ba", "ki", "su") for b in ("a", "ing", "on", "er", "ly", "est")]


def sentence(draw, n):
    return " ".join(draw.choice(WORDS) for _ in range(n))


def test_passages_match_a_search_by_sets(spark, documents):
    draw = random.Random(1)
    items = [("b", sentence(draw, 30)), ("a", sentence(draw, 12)), ("short", "only four words here"), ("none", "?"), (None, "x"), ("null", None)]
    rows = [(i, sentence(draw, 50)) for i in range(20)]
    rows += [(20, f"{sentence(draw, 9)} {items[0][1].upper()}! {items[1][1]}"), (21, items[0][1][5:]), (22, "it has only, FOUR words; here"), (23, "only four words")]
    rows += [(24, "only four words here " * 30), (25, None), (26, "")]
    found = decontamination.find_passages(documents(rows), spark.createDataFrame(items, "item_id string, text string"), window=10)
    words = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())
    got = {r.doc_id: r for r in found.collect()}
    for i, text in rows:
        own, hit, names = words(text), set(), set()
        for name, item in items:
            pattern, n = words(item), min(10, len(words(item)))
            for a in range(len(own) - n + 1 if n and name else 0):
                if any(own[a : a + n] == pattern[b : b + n] for b in range(len(pattern) - n + 1)):
                    hit |= set(range(a, a + n))
                    names.add(name)
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(own), len(hit), sorted(names)), i


def test_passages_do_not_depend_on_blocks(spark, documents):
    draw = random.Random(2)
    items = spark.createDataFrame([(i, sentence(draw, 15)) for i in range(6)], "item_id int, text string")
    text = " and ".join(r.text for r in items.collect())
    one, many = (decontamination.find_passages(documents([(1, text), (2, "no")]), items, block_bytes=b).orderBy("doc_id").collect() for b in (10**6, 200))
    assert one == many and one[0].n_hit == 90


@pytest.fixture(scope="module")
def ranks(tmp_path_factory):
    """A small rank file: all bytes, then merges of common pairs."""
    tokens = [bytes([b]) for b in range(256)]
    for token in (b"th", b" th", b"ing", b"in", b" a", b"aa", b"aaa", b"aaaa", b"on", b"er", b"es", b"est", b"  "):
        tokens.append(token)
    path = tmp_path_factory.mktemp("ranks") / "small.tiktoken"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens)))
    return str(path)


def test_tokens_equal_those_of_the_common_encoder(documents, odd_documents, ranks):
    tokens, ids = byte_bpe.load_vocabulary(ranks)
    encoder = tiktoken.Encoding("small", pat_str=byte_bpe.SPLIT, mergeable_ranks=dict(zip(tokens, ids, strict=True)), special_tokens={})
    draw = random.Random(3)
    docs = documents([(i, sentence(draw, 40) + "  aaaaaaaaa  'll 12") for i in range(20)]).union(odd_documents)
    for row in byte_bpe.encode_texts(docs, ranks).collect():
        text = row.text or ""
        assert bytes(row.decoded) == text.encode()
        assert row.ids == encoder.encode_ordinary(text)


def test_perfect_hash_is_minimal(ranks):
    tokens, ids = byte_bpe.load_vocabulary(ranks)
    vocabulary = byte_bpe.Vocabulary(tokens, ids)
    assert sorted(vocabulary.slot_of(vocabulary.keys)) == list(range(len(tokens)))


def fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components_match_all_pairs(documents, odd_documents):
    draw = random.Random(4)
    texts = [sentence(draw, 300) for _ in range(8)]
    rows = [(100 + 10 * i + k, " ".join(t.split()[: 300 - k])) for i, t in enumerate(texts) for k in range(6)]
    got = simhash.near_duplicates(documents(rows).union(odd_documents.select("*"))).collect()
    ids = {}
    prints = {r.fingerprint for r in got}
    root = {p: p for p in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                root[a] = root[b] = min(root[a], root[b])
    for r in got:
        if r.doc_id is not None:
            ids[root[r.fingerprint]] = min(r.doc_id, ids.get(root[r.fingerprint], r.doc_id))
    assert all(r.component_id == ids[root[r.fingerprint]] for r in got)
    own = dict(rows)
    assert all(r.fingerprint & (2**64 - 1) == fingerprint(own[r.doc_id]) for r in got if r.doc_id in own)


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_links_join_exactly_the_close_fingerprints(spark, bits):
    draw = random.Random(bits)
    seeds = [draw.getrandbits(64) for _ in range(15)]
    prints = {s ^ sum(1 << b for b in draw.sample(range(64), k)) for s in seeds for k in (0, 1, 2, 3, 4)}
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    df = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint bigint")
    got = {r.node: r.root for r in simhash.components(simhash.linked_fingerprints(df, bits)).collect()}
    root = {p: signed(p) for p in prints}
    for _ in range(6):
        for a, b in combinations(prints, 2):
            if (a ^ b).bit_count() <= bits:
                root[a] = root[b] = min(root[a], root[b])
    assert {p: got.get(signed(p), signed(p)) for p in prints} == root


def test_one_of_each_group_stays(documents, odd_documents):
    text = sentence(random.Random(5), 200)
    kept = simhash.keep_one_of_each(documents([(3, text), (2, text), (2, text), (9, "something else entirely")]))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 9]
    assert simhash.keep_one_of_each(odd_documents).where("text is null or trim(text) = ''").count() == 1
    assert simhash.keep_one_of_each(documents([])).count() == 0


def test_languages_of_texts_that_were_not_learned(spark, documents, odd_documents):
    draw = random.Random(6)
    parts = {"x": ["ka", "ru", "mi", "to", "ne"], "y": ["sch", "ung", "ein", "ver", "ab"]}
    text = lambda lang: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(30))
    learned = spark.createDataFrame([(text(lang), lang) for lang in parts for _ in range(60)] + [(None, "x"), ("abc", None)], "text string, lang string")
    models = language_id.fit_language_models(learned)
    asked = [(i, text("xy"[i % 2])) for i in range(40)]
    found = language_id.identify_language(documents(asked), models).collect()
    assert all(r.lang_pred == "xy"[r.doc_id % 2] and r.lang_score > 0.9 for r in found)
    assert not language_id.identify_language(documents([(1, "qqq www zzz jjj " * 30)]), models).first().lang_accepted
    for row in language_id.identify_language(odd_documents, models).collect():
        known = any(c.isalpha() for c in row.text or "")
        assert (row.lang_pred in parts) == known and 0 <= row.lang_score <= 1
    assert language_id.fit_language_models(learned.limit(0)) is None
    assert {r.lang_pred for r in language_id.identify_language(odd_documents, None).collect()} == {"und"}


def test_rare_languages_and_repeated_texts(spark):
    common = [(sentence(random.Random(i), 30), "en") for i in range(200)]
    rare = [("слово и дело " * 5, "ru")] * 50 + [("mot et chose " * 5, "fr"), ("12 34", "no letters")]
    models = language_id.fit_language_models(spark.createDataFrame(common + rare, "text string, lang string"))
    assert "no letters" not in models.langs and {"en", "fr"} <= set(models.langs)
    assert all(len(level.grams) for level in models.levels)
    asked = spark.createDataFrame([("ordinary thing on thest baing",), ("mot et chose",)], "text string")
    assert [r.lang_pred for r in language_id.identify_language(asked, models).collect()] == ["en", "fr"]
