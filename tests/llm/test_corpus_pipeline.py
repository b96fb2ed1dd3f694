"""Each stage of the corpus pipeline, and all of them, on a small corpus with known results."""

import random

import pytest

import corpus_pipeline
from emberlens.llm import byte_bpe

COLUMNS = "doc_id bigint, text string, lang string, source string, n_removed int, n_words string, items string, spans int, n_hit int"


def lines(seed, n=6):
    """Made-up lines of twelve words."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=6))
    return [" ".join(word() for _ in range(12)) for _ in range(n)]


CLEAN, SHARED, NEAR, LEAKED = lines(1), lines(2, 4), lines(3, 30), lines(4)
ALMOST = [line + " changed" if i == 29 else f"{line} " for i, line in enumerate(NEAR)]
ITEM = " ".join(LEAKED[2].split()[1:])
TEXTS = {
    1: "\n".join(CLEAN),
    2: "too short",
    3: None,
    4: "\n".join(lines(5) + SHARED),
    5: "\n".join(lines(6) + SHARED),
    6: "\n".join(NEAR),
    7: " ".join(ALMOST),
    8: "\n".join(LEAKED),
    9: "same words here " * 40,
}


@pytest.fixture
def tables(spark, tmp_path):
    def make(rows):
        full = [(i, text, "en", "host", 1, "own", "mine", 2, 3) for i, text in rows]
        spark.createDataFrame(full, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame([("item", ITEM)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return make


def test_every_stage_takes_out_what_it_should(spark, tables):
    folder = tables(list(TEXTS.items()))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        kept.append({r.doc_id: r for r in docs.collect()})
    rules, deduplicated, distinct, clean = kept
    assert set(rules) == {1, 4, 5, 6, 7, 8}, "texts that are missing, short or repeat themselves go"
    assert {i: r.text for i, r in deduplicated.items() if r.text != TEXTS[i]} == {5: "\n".join(lines(6))}
    assert set(distinct) == {1, 4, 5, 6, 8}
    assert set(clean) == {1, 4, 5, 6}
    assert all(tuple(r)[2:] == ("en", "host", 1, "own", "mine", 2, 3) for r in clean.values()), "columns named like results stay"

    vocabulary = byte_bpe.ranks_file()
    ids = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, folder).collect()}
    want = {r.doc_id: r.ids for r in byte_bpe.encode_texts(docs.select("doc_id", "text"), vocabulary).collect()}
    assert ids == want and set(ids) == {1, 4, 5, 6}


def test_no_documents_give_no_tokens(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).count() == 0
