"""Test matching and clustering on 90,000 near-duplicate headlines, too many to enumerate all pairs."""

import math

import pytest
from newsloom.plans.matching.queries import corroborate_stories, related_headlines
from newsloom.plans.stories.queries import story_clusters
from tests.support import START, assert_same_rows, collect_sorted_rows, write_tables

SOURCES = ("cards", "wire", "search")


@pytest.fixture(
    scope="module", params=[1, 3], ids=["own serials", "serials shared by all sources"]
)
def story(request, tmp_path_factory) -> tuple[str, int]:
    """Write synthetic near-duplicates and return their directory and the number of headlines per numeric suffix."""
    texts = [f"mayor opens tunnel {n // request.param}" for n in range(90_000)]
    archive = [
        (n, "k", text, SOURCES[n % 3], None, START) for n, text in enumerate(texts)
    ]
    return (
        write_tables(tmp_path_factory.mktemp("story"), headline_archive=archive),
        request.param,
    )


def test_related_headlines_are_first_five_excluding_exact_duplicates(spark, story):
    input_dir, rows_per_suffix = story
    related_pdf = (
        related_headlines(spark, input_dir)
        .toPandas()
        .sort_values(["headline_id", "rank"])
    )
    expected = [
        [m for m in range(8) if m // rows_per_suffix != n // rows_per_suffix][:5]
        for n in range(90_000)
    ]
    assert related_pdf["related_id"].to_numpy().reshape(-1, 5).tolist() == expected
    assert all(
        math.isclose(similarity, 0.75)
        for similarity in related_pdf["similarity"].unique()
    )


def test_corroboration_counts_all_matches_and_prefers_exact_duplicates(spark, story):
    input_dir, rows_per_suffix = story
    scored_df = corroborate_stories(spark, input_dir)
    best_match_offset = scored_df.best_match_id - (
        scored_df.headline_id - scored_df.headline_id % 3
    ) * int(rows_per_suffix == 3)
    assert_same_rows(
        collect_sorted_rows(
            scored_df.groupBy("source", "matches", "score", best_match_offset).count()
        ),
        [(source, 60_000, 3000, int(source == "cards"), 30_000) for source in SOURCES],
    )


def test_near_duplicates_form_single_cluster(spark, story):
    clusters_df = (
        story_clusters(spark, story[0]).groupBy("story_id", "story_size").count()
    )
    assert collect_sorted_rows(clusters_df) == [(0, 90_000, 90_000)]
