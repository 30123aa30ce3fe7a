"""Tests for the corpus pipeline and predefined queries on the sample tables and edge-case rows."""

import html
import re
from hashlib import sha1
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from newsloom.llm import mixing, queries
from newsloom.llm.columns import DOCUMENT_COLUMNS
from newsloom.workspace import materialize_as_parquet
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    PAGES_SCHEMA,
    create_df_with_conflicting_columns,
    document,
    generate_edge_case_documents,
)
from tests.support import data_dir, create_df, collect_sorted_rows, side_by_side

EXPECTED_SCHEMAS = {
    "bpe_round_trip": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "unigram_token_counts": "doc_id bigint, n_pre_tokens bigint, n_tokens bigint",
    "bm25_neighbours": "query_id bigint, rank int, doc_id bigint, score double",
    "simhash_groups": "doc_id bigint, fingerprint string, component_id bigint",
    "quality_scores": "doc_id bigint, content_score double, metadata_score double, quality double",
    "embedding_groups": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "language_model_scores": "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint",
    "source_mixture": "doc_id bigint, source string",
}


def read_sample_rows(table_name: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir("sf0.01")) / f"{table_name}.parquet")
    return [tuple(row.values()) for row in table.to_pylist()]


def test_each_stage_processes_the_output_of_the_previous_stage(spark):
    sample = read_sample_rows("documents")
    good_ids = {doc_id for doc_id, is_good, _ in read_sample_rows("labels") if is_good}
    original = max(
        (row for row in sample if row[0] in good_ids), key=lambda row: row[4]
    )
    injected_rows = [
        document(5001, original[1], *original[2:4]),
        document(5002, original[1] + " postscript", *original[2:4]),
        # Deliberately corrupted so that it fails the quality filter.
        document(5003, "!! ".join(original[1].upper().split()), *original[2:4]),
    ]
    edge_case_rows = [
        (None if row[0] is None else row[0] + 10_000, *row[1:])
        for row in generate_edge_case_documents()
    ]
    docs, results = (
        create_df_with_conflicting_columns(
            spark, DOCUMENTS_SCHEMA, sample + injected_rows + edge_case_rows
        ),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        assert not results or docs.columns == list(DOCUMENT_COLUMNS)
        docs = materialize_as_parquet(stage(spark, docs, data_dir("sf0.01")), name)
        results.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))]
        )

    accepted_ids, deduplicated_ids, mixed_ids, encoded_ids = results
    assert 5003 not in accepted_ids and {5001, 5002} <= set(accepted_ids)
    assert len(good_ids & set(accepted_ids)) >= 0.97 * len(good_ids)
    assert set(deduplicated_ids) <= set(accepted_ids) - {5001, 5002} and len(
        deduplicated_ids
    ) > 0.8 * len(accepted_ids)
    assert set(mixed_ids) < set(deduplicated_ids) and len(set(mixed_ids)) < len(
        mixed_ids
    )
    assert encoded_ids == mixed_ids


def test_encoding_preserves_mixture_order(spark):
    docs = create_df(spark, DOCUMENTS_SCHEMA, generate_edge_case_documents())
    mixed = materialize_as_parquet(
        corpus_pipeline.mix_sources(spark, docs, ""), "mixed"
    )
    encoded = corpus_pipeline.encode_and_decode(spark, mixed, "").orderBy(
        "reading_order"
    )
    scheduled = mixing.schedule_documents(docs).orderBy("slot", "position")
    assert encoded.select("doc_id").collect() == scheduled.select("doc_id").collect()


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, LABELS_SCHEMA, []).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_main_text_of_sample_pages_matches_article_element(spark):
    expected = []
    for page_id, url, page in read_sample_rows("pages"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert sorted(
        collect_sorted_rows(queries.page_main_text(spark, data_dir("sf0.01")))
    ) == sorted(expected)


def test_revisit_records_report_full_payload_length_and_digest(spark, tmp_path):
    rows = [
        (1, "https://a.example/", "é" * 500),
        (2, "https://b.example/", "é" * 500),
        (3, None, None),
    ]
    create_df(spark, PAGES_SCHEMA, rows).write.parquet(str(tmp_path / "pages.parquet"))
    digest = sha1("é".encode() * 500).hexdigest()
    assert collect_sorted_rows(queries.warc_round_trip(spark, str(tmp_path))) == [
        (1, 1000, digest, "revisit", 2),
        (2, 1000, digest, "response", None),
        (3, 0, sha1().hexdigest(), "response", None),
    ]


@pytest.fixture(scope="module")
def sample_results(request, spark):
    def run_query(name: str) -> tuple[str, int]:
        result = getattr(queries, name)(spark, data_dir("sf0.001"))
        return ", ".join(map(" ".join, result.dtypes)), len(result.collect())

    with side_by_side(request, run_query) as results:
        yield results


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_query_returns_rows_with_expected_schema(sample_results, name):
    schema, n_rows = sample_results[name].result()
    assert schema.startswith(EXPECTED_SCHEMAS[name]) and n_rows >= 20
