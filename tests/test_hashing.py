"""Test hashed term vectors against a Python reference implementation of MurmurHash3."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.ml.linalg import SparseVector

from newsloom.plans.matching.queries import hashed_similarity_pairs
from newsloom.plans.text.queries import (
    hash_bucket_collisions,
    hashed_term_vectors,
    headline_feature_table,
)
from tests.support import (
    START,
    assert_same_rows,
    cosine_similarity,
    data_dir,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)

_UINT32_MODULUS = 2**32


def bucket_of(term: str) -> int:
    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> 32 - bits) % _UINT32_MODULUS

    data, state = term.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(
                int.from_bytes(block, "little") * 0xCC9E2D51 % _UINT32_MODULUS, 15
            )
            * 0x1B873593
            % _UINT32_MODULUS
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % _UINT32_MODULUS
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % _UINT32_MODULUS
    return state % 2**18


def test_empty_token_hashes_to_known_bucket():
    assert bucket_of("") == 249180


def test_hashed_vectors_are_l2_normalized_bucket_counts(spark):
    vectors = defaultdict(Counter)
    for headline_id, term, tf, _ in fetch_sql_rows(
        data_dir("sf0.01"), "headline_term_weights"
    ):
        if bucket_of(term) != bucket_of(""):
            vectors[headline_id][bucket_of(term)] += tf
    expected = [
        (headline_id, bucket, count / math.hypot(*counts.values()))
        for headline_id, counts in vectors.items()
        for bucket, count in counts.items()
    ]
    assert_same_rows(
        collect_sorted_rows(hashed_term_vectors(spark, data_dir("sf0.01"))), expected
    )


def test_features_are_l2_normalized_tfidf_using_archive_idf(
    spark, awkward_dir, tmp_path
):
    postings = {
        (bucket_of(term), doc_id)
        for doc_id, term, *_ in fetch_sql_rows(awkward_dir, "headline_term_weights")
    }
    doc_freqs = Counter(bucket for bucket, _ in postings)
    num_docs = len(fetch_sql_rows(awkward_dir, "usable_headlines"))
    counts_by_text = defaultdict(Counter)
    for text, term, tf, *_ in fetch_sql_rows(awkward_dir, "text_terms"):
        counts_by_text[text][bucket_of(term)] += tf
    texts_by_offset = {
        row[0]: row[3]
        for row in fetch_sql_rows(awkward_dir, "decode_headline_messages")
    }

    rows = headline_feature_table(spark, awkward_dir, str(tmp_path)).collect()

    assert sorted(row.msg_offset for row in rows) == sorted(texts_by_offset)
    for offset, _, size, buckets, weights in rows:
        bucket_counts = counts_by_text[texts_by_offset[offset]]
        tfidf = [
            bucket_counts[bucket] * math.log((num_docs + 1) / (doc_freqs[bucket] + 1))
            for bucket in buckets
        ]
        assert (size, buckets) == (2**18, sorted(bucket_counts))
        assert weights == pytest.approx(
            [weight / math.hypot(*tfidf) for weight in tfidf]
        )
    assert isinstance(
        spark.read.parquet(str(tmp_path / "features")).first().features, SparseVector
    )


def test_collisions_report_buckets_with_multiple_terms(spark):
    terms_by_bucket = defaultdict(Counter)
    for _, term, tf, _ in fetch_sql_rows(data_dir("sf0.01"), "headline_term_weights"):
        terms_by_bucket[bucket_of(term)][term] += tf
    expected = [
        (bucket, len(terms), terms.total(), max(sorted(terms), key=terms.get))
        for bucket, terms in terms_by_bucket.items()
        if len(terms) > 1
    ]
    assert expected
    assert_same_rows(
        collect_sorted_rows(hash_bucket_collisions(spark, data_dir("sf0.01"))), expected
    )


def test_hashed_similarity_treats_colliding_terms_as_equal(spark, tmp_path):
    terms_by_bucket = defaultdict(list)
    for i in range(3000):
        terms_by_bucket[bucket_of(f"w{i}")].append(f"w{i}")
    term, colliding_term = next(
        terms for terms in terms_by_bucket.values() if len(terms) == 2
    )
    texts = [
        term,
        colliding_term,
        f"{term} {colliding_term} river",
        "river plan",
        "plan plan vote",
        "storm",
    ]
    archive = [
        (i, "k", text, f"source {i}", None, START) for i, text in enumerate(texts)
    ]
    archive += [
        (9, "k", "???", "wire", None, START),
        (10, "k", None, "wire", None, START),
    ]
    vectors = [Counter(map(bucket_of, text.split())) for text in texts]
    pairs = [
        (a, b, cosine_similarity(vectors[a], vectors[b]))
        for a, b in combinations(range(len(texts)), 2)
    ]

    actual = collect_sorted_rows(
        hashed_similarity_pairs(spark, write_tables(tmp_path, headline_archive=archive))
    )

    assert (0, 1, 1.0) in actual
    assert_same_rows(actual, [pair for pair in pairs if pair[2] > 0.3])
