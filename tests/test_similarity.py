"""Compare every execution plan of the similarity join with a brute-force reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql.functions import greatest, least

from newsloom.operators import joins, pruning, similarity
from newsloom.operators.similarity import SimilarityJoin
from tests.support import (
    assert_no_cross_join_or_row_udf,
    assert_same_rows,
    cosine_similarity,
    create_df,
    collect_sorted_rows,
)

_SCHEMA = "id int, source string, batch int, terms map<string, double>"


@pytest.fixture(params=["summed", "pruned", "pruned in bands and tiles"])
def every_plan(request, monkeypatch):
    """Lower the size thresholds so that small inputs use the plans intended for large ones."""
    if "pruned" in request.param:
        monkeypatch.setattr(similarity, "MEETINGS_PER_ENTRY", 0)
        monkeypatch.setattr(similarity, "MEETINGS_PER_TASK", 0)
    if "tiles" in request.param:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(pruning, "POSTINGS_PER_TILE", 8)
        monkeypatch.setattr(pruning, "COMMON_TERM_MEETINGS", 50)


def random_vectors(seed: int, count: int) -> list[tuple]:
    """Generate term vectors of widely varying lengths from a Zipf-distributed vocabulary."""
    rng = random.Random(seed)
    terms = [f"t{rank}" for rank in range(300)]
    weights = [1 / rank for rank in range(1, 301)]
    lengths = rng.choices([0, 1, 4, 8, 10, 10, 16, 200], k=count)
    return [
        (
            row_id,
            rng.choice("xyz"),
            row_id % 2,
            Counter(rng.choices(terms, weights, k=length)),
        )
        for row_id, length in enumerate(lengths)
    ]


def brute_force_similar_pairs(pairs, threshold: str) -> list[tuple]:
    def exceeds_threshold(left: Counter, right: Counter) -> bool:
        dot = sum(count * right[term] for term, count in left.items())
        left_norm_sq, right_norm_sq = (
            sum(count**2 for count in vector.values()) for vector in (left, right)
        )
        return dot**2 > Fraction(threshold) ** 2 * left_norm_sq * right_norm_sq

    return [
        (a[0], b[0], cosine_similarity(a[3], b[3]))
        for a, b in pairs
        if exceeds_threshold(a[3], b[3])
    ]


def test_cross_source_self_join_matches_brute_force(spark, every_plan):
    rows = random_vectors(seed=1, count=160)
    rows += [
        (900, "x", 0, Counter("a b c d e f g h i j".split())),
        (901, "y", 0, Counter("a b c k l m n o p q".split())),
        (902, "z", 0, Counter("a b c r s t u v w".split())),
    ]
    expected = brute_force_similar_pairs(
        ((a, b) for a, b in combinations(rows, 2) if a[1] != b[1]), "0.3"
    )

    pairs = SimilarityJoin(
        create_df(spark, _SCHEMA, rows), threshold=0.3, party="source"
    ).pairs()
    actual = collect_sorted_rows(
        pairs.select(least("a.id", "b.id"), greatest("a.id", "b.id"), "similarity")
    )

    assert_no_cross_join_or_row_udf(pairs)
    assert_same_rows(actual, expected)
    assert [pair[:2] for pair in actual if pair[0] >= 900] == [(900, 902), (901, 902)]


def test_scoped_two_table_join_matches_brute_force(spark, every_plan):
    left = random_vectors(seed=2, count=60)
    right = random_vectors(seed=3, count=150)
    expected = brute_force_similar_pairs(
        ((a, b) for a, b in product(left, right) if a[2] == b[2]), "0.25"
    )
    input_dfs = [create_df(spark, _SCHEMA, rows) for rows in (left, right)]
    pairs = SimilarityJoin(*input_dfs, threshold=0.25, scope=["batch"]).pairs()
    assert_same_rows(
        collect_sorted_rows(pairs.select("a.id", "b.id", "similarity")), expected
    )


@pytest.mark.parametrize(
    "term", ["'breaking'", "'by ' || id % 2"], ids=["all sources", "one source each"]
)
def test_prunes_term_present_in_every_row_of_a_source(spark, term):
    words_expr = f"concat(array({term}), transform(sequence(1, 7), n -> concat(id div 2, '-', n)))"
    terms_expr = f"map_from_arrays({words_expr}, array_repeat(1D, 8)) AS terms"
    vectors = spark.range(20_000).selectExpr("id", "id % 2 AS source", terms_expr)
    join = SimilarityJoin(vectors, threshold=0.3, party="source")
    assert not join.is_light() and not join.is_crowded()
    assert join.pairs().count() == 10_000


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        SimilarityJoin(create_df(spark, _SCHEMA, []), threshold=0)
