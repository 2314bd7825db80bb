from __future__ import annotations

import pytest

#: Made-up texts with the shapes that corpora hold: null, empty, blank, one word, repeats.
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (4, "one"), (None, "no id here at all"), (5, "1 2 3"),
       (6, "ein sehr " * 3000), (7, "\u00e9\U0001F600 caf\u00e9 \u4e2d\u6587")]


@pytest.fixture()
def odd_docs(spark):
    """Odd rows with extra columns whose names operators use themselves."""
    rows = [(i, t, "x", 1, "y", "z") for i, t in ODD]
    return spark.createDataFrame(
        rows, "doc_id long, text string, node string, bucket int, spans string, sequence_id string")


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")
