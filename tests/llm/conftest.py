"""Small document tables for the tests of the training-data operators. All texts are made up."""

from __future__ import annotations

import pytest

from itemweave.llm.store import Scratch

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, items string"


@pytest.fixture
def scratch(spark):
    return Scratch(spark, "test")


@pytest.fixture
def docs_of(spark):
    """Build documents from (doc_id, text) pairs or (doc_id, text, lang, source) rows, with two columns of clashing names."""

    def build(rows):
        full = [(*row, *(None,) * (4 - len(row)), len(row[1] or ""), "own", "own") for row in rows]
        return spark.createDataFrame(full, DOCS)

    return build


@pytest.fixture
def odd_docs(docs_of):
    """Nulls in every column, empty and very long texts, and repeated rows."""
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "word " * 60_000), (5, "same text here"), (5, "same text here"), (None, "no id"), (None, None), (9, "9")]
    return docs_of(rows)
