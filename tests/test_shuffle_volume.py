"""Check that matching large inputs does not shuffle unnecessary data. All texts are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, greatest, least, lit

from newsloom.functions.text import TextCleaner
from newsloom.operators import assignment, joins, matches, pruning, similarity
from newsloom.operators.similarity import SimilarityJoin
from newsloom.plans.matching.queries import hashed_similarity_pairs
from tests.support import (
    START,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    write_tables,
)
from tests.test_similarity import brute_force_similar_pairs

_VECTORS_SCHEMA = "id int, source string, batch int, terms map<string, double>"


def record_calls(monkeypatch, target: object, name: str) -> list[tuple]:
    """Spy on `target.name` and return a list that collects `(*args, result)` for each call."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append((*args, original(*args, **kwargs)))
        return calls[-1][-1]

    monkeypatch.setattr(target, name, spy)
    return calls


@pytest.mark.parametrize("common_from", [0, 10**6], ids=["common terms", "rare terms"])
def test_false_positives_are_filtered_during_candidate_generation(
    spark, monkeypatch, common_from
):
    monkeypatch.setattr(pruning, "COMMON_TERM_MEETINGS", common_from)
    search_calls = record_calls(monkeypatch, pruning.CandidateSearch, "candidates")
    rng = random.Random(5)
    terms = [f"t{i}" for i in range(400)]
    rows = [
        (row_id, "x", 0, Counter(rng.choices(terms, k=14))) for row_id in range(500)
    ]
    expected = brute_force_similar_pairs(combinations(rows, 2), "0.3")

    pairs = SimilarityJoin(
        create_df(spark, _VECTORS_SCHEMA, rows), threshold=0.3
    ).pruned_pairs()

    actual = collect_sorted_rows(
        pairs.select(least("a.id", "b.id"), greatest("a.id", "b.id"), "similarity")
    )
    assert_same_rows(actual, expected)
    assert search_calls[0][-1].count() == len(expected) > 0


def test_only_matches_with_duplicates_are_joined_back_to_headlines(
    spark, tmp_path, monkeypatch
):
    tiled_join_calls = record_calls(monkeypatch, matches, "tiled_join")
    texts = [
        ("mayor opens tunnel", "wire"),
        ("mayor opens bridge", "cards"),
        ("storm hits coast", "wire"),
    ]
    texts += [("storm hits harbour", "cards")] * 2
    archive = [
        (row_id, "k", text, source, None, START)
        for row_id, (text, source) in enumerate(texts)
    ]

    pairs = hashed_similarity_pairs(
        spark, write_tables(tmp_path, headline_archive=archive)
    )

    assert_same_rows(
        collect_sorted_rows(pairs), [(0, 1, 2 / 3), (2, 3, 2 / 3), (2, 4, 2 / 3)]
    )
    assert tiled_join_calls[0][0].count() == 1


@pytest.mark.parametrize(
    "long_texts, are_fetched", [(4, False), (30, True)], ids=["a few", "many"]
)
def test_long_texts_are_scored_inline_only_when_few(
    spark, monkeypatch, long_texts, are_fetched
):
    search_calls = record_calls(monkeypatch, pruning.CandidateSearch, "candidates")
    rng = random.Random(7)
    terms = [f"t{i}" for i in range(500)]
    lengths = [150] * long_texts + [8] * 150
    rows = [
        (row_id, "x", 0, Counter(rng.choices(terms, k=k)))
        for row_id, k in enumerate(lengths)
    ]
    rows.append((900, "x", 0, rows[0][3] + rows[-1][3]))

    pairs = SimilarityJoin(
        create_df(spark, _VECTORS_SCHEMA, rows), threshold=0.3
    ).pruned_pairs()

    actual = collect_sorted_rows(
        pairs.select(least("a.id", "b.id"), greatest("a.id", "b.id"), "similarity")
    )
    assert_same_rows(actual, brute_force_similar_pairs(combinations(rows, 2), "0.3"))
    assert (
        search_calls[0][-1].filter(col("dot") == pruning.UNRESOLVED).isEmpty()
        != are_fetched
    )


def test_unshared_terms_are_filtered_before_vocabulary_join_shuffle(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    lookup_calls = record_calls(monkeypatch, similarity, "lookup")
    posts, headlines = (
        [
            (n, side, n % 2, {f"story{n}": 3.0, f"{side}{n}": 1.0, side: 1.0})
            for n in range(100)
        ]
        for side in ("post", "headline")
    )
    input_dfs = [create_df(spark, _VECTORS_SCHEMA, rows) for rows in (posts, headlines)]

    pairs = SimilarityJoin(*input_dfs, threshold=0.25, scope=["batch"]).pairs()

    actual = collect_sorted_rows(pairs.select("a.id", "b.id", "similarity"))
    assert_same_rows(actual, [(n, n, 9 / 11) for n in range(100)])
    assert lookup_calls[0][0].count() == 200


def test_post_backlog_does_not_replicate_stored_headlines(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    stored_vectors_calls = record_calls(monkeypatch, assignment, "stored_vectors")
    texts = [("1", "mayor opens tunnel"), ("2", "storm hits coast")]
    stored = create_df(spark, "_id string, text string", texts)
    posts = stored.withColumn("msg_offset", lit(0))

    post_matches = assignment.PostMatches.of_trigger(
        posts, assignment.vectorize_stored_headlines(stored), TextCleaner()
    )

    assert collect_sorted_rows(
        post_matches.assigned().select("post_id", "headline_key")
    ) == [("1", "1"), ("2", "2")]
    assert stored_vectors_calls[0][0].count() == len(texts)
