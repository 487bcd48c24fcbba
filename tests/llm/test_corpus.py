"""Joining on the document key must return the same rows under every join strategy."""

import pytest
from pyspark.sql.functions import lit

from lakewarden.llm import corpus
from lakewarden.llm.corpus import join_on_document_key, text_hash
from lakewarden.sources.scratch import stored
from tests.llm.corpus import make_documents_df

BASE_ROWS = [
    (1, "a"),
    (1, "a"),
    (2, None),
    (None, "b"),
    *((doc_id, "copy") for doc_id in range(100, 120)),
]
OTHER_ROWS = [
    (1, "not a"),
    (2, ""),
    (None, "c"),
    (None, None),
    *((doc_id, "copy") for doc_id in range(200, 400)),
]


@pytest.fixture(params=["broadcast", "filter", "crowded filter", "shuffle"])
def any_way(request, monkeypatch):
    if request.param != "broadcast":
        request.getfixturevalue("no_broadcasts")
    if request.param == "crowded filter":
        monkeypatch.setattr("lakewarden.functions.rows._FILTER_WORDS", 1)
    if request.param == "shuffle":
        monkeypatch.setattr(corpus, "MOST_FILTER_KEYS", 0)


def test_semi_and_anti_joins_match_exact_document_keys(spark, any_way):
    docs_df = make_documents_df(spark, [*BASE_ROWS, *OTHER_ROWS]).withColumns(
        dict.fromkeys(["_word", "_bits"], lit("extra"))
    )
    keys_df = stored(
        make_documents_df(spark, BASE_ROWS).select("doc_id", text_hash()).distinct(),
        "named",
    )
    for how, expected in [("left_semi", BASE_ROWS), ("left_anti", OTHER_ROWS)]:
        joined_df = join_on_document_key(docs_df, keys_df, how)
        assert joined_df.columns == docs_df.columns
        assert sorted(
            ((row.doc_id, row.text) for row in joined_df.collect()), key=str
        ) == sorted(expected, key=str)
