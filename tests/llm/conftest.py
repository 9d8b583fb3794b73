from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """A function that makes a table of documents from texts, with columns that clash with internal names."""

    def make(*texts, lang="en", source="a"):
        rows = [(i, t, lang, source, 7, 7) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, node int, size int")

    return make
