"""Test sharded BM25 search and block-max WAND against brute-force scoring."""

import math
import re
import string
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from newsloom.llm import search
from newsloom.llm.search import SearchIndex
from newsloom.llm.wand import BlockMaxWand
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_df_with_conflicting_columns,
    document,
    generate_edge_case_documents,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

QUERIES_SCHEMA = "query_id bigint, text string"


def extract_terms(text: str | None) -> list[str]:
    words = re.findall(r"[^ \t-\r]+", pc.utf8_lower(text or "").as_py())
    return [term for word in words if (term := word.strip(string.punctuation))]


def brute_force_top_k(rows: list[tuple], query: str, k: int) -> list[tuple]:
    term_freqs = [Counter(extract_terms(row[1])) for row in rows]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    mean_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)
    query_terms = set(extract_terms(query))
    hits = []
    for row, tf in zip(rows, term_freqs):
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        idfs = {
            term: math.log((len(term_freqs) + 1) / (doc_freqs[term] + 0.5))
            for term in query_terms & tf.keys()
        }
        score = math.fsum(
            idf * tf[term] * 2.2 / (tf[term] + length_norm)
            for term, idf in idfs.items()
        )
        hits += [(row[0], score)] if idfs else []
    return sorted(hits, key=lambda hit: (-hit[1], hit[0] is not None, hit[0]))[:k]


@pytest.mark.parametrize("shard_bytes, block_terms", [(2**24, 2**20), (2_000, 3_000)])
def test_hits_match_brute_force_regardless_of_shard_and_block_size(
    spark, shard_bytes, block_terms, monkeypatch
):
    monkeypatch.setattr(search, "_SLICE_BYTES", 10_000)
    rows = generate_edge_case_documents()
    queries = {n: row[1] for n, row in enumerate(rows) if n % 4 == 0}
    queries |= {900: "KA, unheard", 901: None, 902: "?"}
    index = SearchIndex.build(
        create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, rows), shard_bytes
    )
    queries_df = create_df_with_conflicting_columns(
        spark, QUERIES_SCHEMA, [*queries.items(), (900, "ka")]
    )
    hits = (
        index.search(queries_df, k=7, block_terms=block_terms).orderBy("rank").collect()
    )
    for query_id, text in queries.items():
        expected = brute_force_top_k(rows, text, 7)
        query_hits = [hit for hit in hits if hit.query_id == query_id]
        assert [(hit.rank, hit.doc_id) for hit in query_hits] == [
            (n, hit[0]) for n, hit in enumerate(expected, 1)
        ]
        assert [hit.score for hit in query_hits] == pytest.approx(
            [hit[1] for hit in expected], rel=1e-6, abs=1e-6
        )


def test_deduplicates_queries_with_the_same_terms_and_returns_hits_for_each(
    spark, monkeypatch
):
    query_counts = []
    original_best = SearchIndex._best

    def spy_on_best(index, queries_df, *args):
        query_counts.append(queries_df.count())
        return original_best(index, queries_df, *args)

    monkeypatch.setattr(SearchIndex, "_best", spy_on_best)
    rows = [document(n, "ka lo mi") for n in range(300)] + [document(300, "ne su")]
    queries = [(n, "Lo, ka ka unheard" if n % 2 else "ka lo") for n in range(100)] + [
        (None, "lo ka")
    ]
    index = SearchIndex.build(create_df(spark, DOCUMENTS_SCHEMA, rows), shard_bytes=500)

    hits = index.search(
        create_df(spark, QUERIES_SCHEMA, [*queries, (100, "su")]), k=2
    ).drop("score")

    expected = [
        (query_id, rank, rank - 1) for query_id, _ in queries for rank in (1, 2)
    ]
    assert_same_rows(collect_sorted_rows(hits), [*expected, (100, 1, 300)])
    assert query_counts == [2]


@pytest.mark.parametrize("rows", [[], [document(1, None), document(2, "...")]])
def test_index_without_terms_returns_no_hits(spark, rows):
    index = SearchIndex.build(create_df(spark, DOCUMENTS_SCHEMA, rows))
    assert (
        collect_sorted_rows(index.search(create_df(spark, QUERIES_SCHEMA, [(1, "ka")])))
        == []
    )


def test_pruning_is_exact_and_fully_scores_few_documents():
    rng = np.random.default_rng(5)
    n_terms, n_docs, n_queries = 200, 5000, 100
    term_probabilities = 0.9 / np.arange(1, n_terms + 1)[:, None]
    has_term = rng.random((n_terms, n_docs)) < term_probabilities
    score_matrix = has_term * np.ceil(
        -np.log(term_probabilities) * rng.integers(5, 9, (n_terms, n_docs))
    )
    tie_order = rng.permutation(n_docs)
    retriever = BlockMaxWand(
        *np.nonzero(score_matrix), score_matrix[has_term], tie_order
    )
    for _ in range(n_queries):
        terms = np.append(
            [0, 1, 2],
            rng.choice(np.arange(3, n_terms), rng.integers(1, 30), replace=False),
        )
        doc_scores = score_matrix[terms].sum(axis=0)
        expected_docs = np.lexsort([tie_order, -doc_scores])[:10]
        for threshold in (0.0, doc_scores[expected_docs[-1]]):
            docs, scores = retriever.top(terms, 10, threshold)
            assert (
                docs.tolist() == expected_docs.tolist()
                and scores.tolist() == doc_scores[expected_docs].tolist()
            )
    assert retriever.fully_scored < 0.05 * 2 * n_queries * n_docs
