"""Test that the plans for large corpora, where lookup tables are too big to broadcast, return the same rows."""

import pytest

from newsloom.llm import queries
from newsloom.operators import joins
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    PAGES_SCHEMA,
    generate_edge_case_documents,
)
from tests.support import (
    assert_no_cross_join_or_row_udf,
    create_df,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = generate_edge_case_documents()
    pages = [
        (n, f"https://{row[3]}.example/", f"<div>Daily</div><p>{row[1]}")
        for n, row in enumerate(docs)
    ]
    create_df(spark, DOCUMENTS_SCHEMA, docs).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    create_df(spark, PAGES_SCHEMA, pages).write.parquet(
        str(corpus_dir / "pages.parquet")
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "name", ["warc_round_trip", "page_main_text", "simhash_groups", "source_mixture"]
)
def test_shuffle_joins_match_broadcast_joins(spark, folder, name, monkeypatch):
    expected = collect_sorted_rows(getattr(queries, name)(spark, folder))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)

    result = getattr(queries, name)(session, folder)

    assert_no_cross_join_or_row_udf(result)
    assert expected and collect_sorted_rows(result) == expected
