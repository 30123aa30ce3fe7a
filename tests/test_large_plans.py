"""Test that the plans for large, skewed inputs (pruning and near-duplicate collapsing) preserve query results."""

import pytest

from newsloom.operators import joins, pruning, scoped_pairs, similarity
from newsloom.plans import catalog
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, side_by_side, write_tables

# One query for each operator that collapses near-duplicates or processes them as groups.
_QUERIES = [
    "related_headlines",
    "corroborate_stories",
    "story_clusters",
    "uncorroborated_headlines",
    "update_story_clusters",
    "corroborate_batches",
    "daily_front_page",
    "headline_post_pairs",
    "assign_posts_to_recent_headlines",
    "stream_cross_batch_corroboration",
    "stream_headline_post_join",
]


@pytest.fixture(scope="module")
def comparisons_without_shortcuts(request, spark, tmp_path_factory):
    input_dir = write_tables(
        tmp_path_factory.mktemp("large-plans"), **generate_edge_case_tables(seed=3)
    )

    def check_query(name: str) -> None:
        assert_matches_sql(catalog.queries()[name](spark, input_dir), input_dir, name)

    with pytest.MonkeyPatch.context() as patch:
        for threshold_name in (
            "MEETINGS_PER_ENTRY",
            "MEETINGS_PER_TASK",
            "CROWDED_MEETINGS_PER_ENTRY",
        ):
            patch.setattr(similarity, threshold_name, 0)
        patch.setattr(scoped_pairs, "MEETINGS_PER_HOLDER", 0)
        patch.setattr(pruning, "COMMON_TERM_MEETINGS", 20)
        patch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        with side_by_side(request, check_query) as futures:
            yield futures


@pytest.mark.parametrize("name", _QUERIES)
def test_large_input_plan_matches_reference_sql(comparisons_without_shortcuts, name):
    comparisons_without_shortcuts[name].result()
