"""Compare the similarity join for small scopes with brute-force pairwise cosine similarity."""

import random
from collections import Counter
from itertools import permutations

from newsloom.operators.scoped_pairs import ScopedJoin
from tests.support import (
    assert_no_cross_join_or_row_udf,
    assert_same_rows,
    cosine_similarity,
    create_df,
    collect_sorted_rows,
)


def build_scoped_join(spark, rows: list[tuple], threshold: float) -> ScopedJoin:
    schema = "id int, batch int, source int, terms map<string, double>"
    vectors = create_df(
        spark, schema, [(*row[:3], list(row[3].items())) for row in rows]
    )
    return ScopedJoin(vectors, threshold=threshold, party="source", scope="batch")


def test_pairs_match_brute_force_and_are_not_shuffled(spark):
    rng = random.Random(4)
    words = [f"w{n}" for n in range(150)]
    term_counts = [
        Counter(rng.choices(words[: rng.choice([6, 150])], k=rng.choice([1, 4, 90])))
        for _ in range(300)
    ]
    rows = [(n, n % 4, n % 3, counts) for n, counts in enumerate(term_counts)]
    candidate_pairs = [
        (a, b) for a, b in permutations(rows, 2) if a[1] == b[1] and a[2] < b[2]
    ]
    scored_pairs = [
        (a[0], b[0], cosine_similarity(a[3], b[3])) for a, b in candidate_pairs
    ]
    assert any(pair[2] == 0.5 for pair in scored_pairs)

    join = build_scoped_join(spark, rows, 0.5)
    pairs = join.pairs().select("a.id", "b.id", "similarity")

    assert not join.is_crowded()
    assert_no_cross_join_or_row_udf(pairs)
    assert pairs._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert_same_rows(
        collect_sorted_rows(pairs), [pair for pair in scored_pairs if pair[2] > 0.5]
    )


def test_scope_with_many_near_duplicates_is_crowded(spark):
    rows = [
        (n, 0, n % 3, Counter(f"mayor opens tunnel {n}".split())) for n in range(500)
    ]
    assert build_scoped_join(spark, rows, 0.3).is_crowded()
