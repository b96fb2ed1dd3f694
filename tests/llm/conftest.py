import pytest


@pytest.fixture
def documents(spark):
    """Makes a table of documents from (doc_id, text) pairs, with columns that clash with those of results."""

    def make(rows, source="host"):
        full = [(i, text, "en", source, 0, "own") for i, text in rows]
        return spark.createDataFrame(full, "doc_id bigint, text string, lang string, source string, n_words int, Spans string")

    return make


#: Texts that every operator must take: none, nothing, blanks, signs, one letter, a long word and repeated lines.
ODD = [None, "", " \n\t ", "?!", "a", "x1." * 40_000, "one line\n" * 3_000, "é ß 字 \U0001f600"]


@pytest.fixture
def odd_documents(documents):
    """Odd texts, each twice under one id, and once more with a null id."""
    return documents([(i, text) for i, text in enumerate(ODD) for _ in range(2)] + [(None, text) for text in ODD])
