"""Test that approximate queries stay within their documented error bounds."""

from collections import Counter

import pytest

from newsloom.operators.trends import build_daily_reach_sketches, estimate_total_reach
from newsloom.plans.engagement.queries import approx_post_assignment
from newsloom.plans.matching.queries import approx_similarity_pairs
from newsloom.plans.social.queries import approx_trend_reach
from newsloom.plans.text.queries import approx_frequent_terms
from tests.support import connect_duckdb, data_dir, collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir("sf0.01")


def test_approx_pairs_have_no_false_positives_and_miss_only_low_similarity_pairs(
    spark, folder
):
    exact_pairs = {
        (a, b): cosine
        for a, b, _, _, cosine in fetch_sql_rows(folder, "publisher_similarity_pairs")
    }
    rows = collect_sorted_rows(approx_similarity_pairs(spark, folder))
    approx_pairs = {(a, b): cosine for a, b, cosine in rows}

    assert len(approx_pairs) == len(rows) >= 0.75 * len(exact_pairs)
    assert approx_pairs == pytest.approx(
        {pair: exact_pairs[pair] for pair in approx_pairs}
    )
    assert all(
        pair in approx_pairs for pair, cosine in exact_pairs.items() if cosine >= 0.6
    )


def test_approx_assignment_is_near_optimal_for_most_posts(spark, folder):
    exact_rows = fetch_sql_rows(folder, "headline_post_pairs")
    cosine_by_pair = {
        (post_id, offset, key): cosine for offset, key, post_id, cosine in exact_rows
    }
    best_cosines = {
        post_id: cosine
        for post_id, _, cosine, *_ in fetch_sql_rows(
            folder, "assign_posts_to_headlines"
        )
    }
    rows = collect_sorted_rows(approx_post_assignment(spark, folder))

    assert len({row[0] for row in rows}) == len(rows)
    assert [row[3] for row in rows] == pytest.approx(
        [cosine_by_pair[row[:3]] for row in rows]
    )
    assert sum(
        cosine >= best_cosines[post_id] - 0.05 for post_id, _, _, cosine in rows
    ) >= 0.9 * len(best_cosines)


@pytest.mark.parametrize("query", [approx_similarity_pairs, approx_post_assignment])
def test_approx_matches_are_independent_of_partitioning(spark, query):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "11")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert collect_sorted_rows(
        query(session, data_dir("sf0.01"))
    ) == collect_sorted_rows(query(spark, data_dir("sf0.01")))


def test_reach_depends_only_on_distinct_ids(spark):
    def estimate_reach(num_rows: int, num_partitions: int) -> list[tuple]:
        observations_df = spark.range(0, num_rows, 1, num_partitions).selectExpr(
            "'storm' AS trend",
            "TIMESTAMP_NTZ '2025-03-03' + make_dt_interval(int(id % 3)) AS polled_at",
            "id % 20000 AS id",
            "id % 60000 AS user_id",
        )
        return collect_sorted_rows(
            estimate_total_reach(build_daily_reach_sketches(observations_df))
        )

    ((_, num_days, num_posts, num_users),) = baseline = estimate_reach(60_000, 1)
    assert num_days == 3 and (num_posts, num_users) == pytest.approx(
        (20_000, 60_000), rel=0.03
    )
    assert estimate_reach(170_000, 5) == baseline


def test_approx_terms_include_frequent_and_exclude_rare_terms(spark, folder):
    exact_counts = Counter(
        term
        for row in fetch_sql_rows(folder, "stream_clean_posts")
        for term in row[4].split()
    )
    approx_counts = dict(approx_frequent_terms(spark, folder).collect())
    tolerance = exact_counts.total() * 0.0005

    assert {
        term for term, count in exact_counts.items() if count >= 2 * tolerance
    } <= set(approx_counts)
    assert all(
        exact_counts[term] >= tolerance >= abs(exact_counts[term] - approx_counts[term])
        for term in approx_counts
    )


def test_approx_reach_is_close_to_exact_distinct_counts(spark, folder):
    counts_sql = (
        "count(DISTINCT polled_at::DATE), count(DISTINCT id), count(DISTINCT user_id)"
    )
    exact_rows = (
        connect_duckdb(folder)
        .execute(f"SELECT trend, {counts_sql} FROM post_results GROUP BY trend")
        .fetchall()
    )
    approx_rows = collect_sorted_rows(approx_trend_reach(spark, folder))

    for approx_row, exact_row in zip(
        sorted(approx_rows), sorted(exact_rows), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)
