"""Compare each batch query with its reference SQL, where available, on edge-case data."""

import pytest

from newsloom.plans import catalog
from newsloom.plans.streams import queries as streams
from tests.support import (
    assert_matches_sql,
    assert_no_cross_join_or_row_udf,
    side_by_side,
    fetch_sql_rows,
)

QUERIES_WITH_SQL = [
    name
    for name in catalog.queries()
    if catalog.has_sql(name) and not hasattr(streams, name)
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    def check_query(name: str) -> None:
        result_df = catalog.queries()[name](spark, awkward_dir)
        assert_no_cross_join_or_row_udf(result_df)
        assert_matches_sql(result_df, awkward_dir, name)
        assert fetch_sql_rows(awkward_dir, name), "agreeing on no rows proves nothing"

    # Checkpointing truncates lineage, so also check the plan before each checkpoint.
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def check_plan_and_checkpoint(df):
        assert_no_cross_join_or_row_udf(df)
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "checkpoint", check_plan_and_checkpoint)
        with side_by_side(request, check_query) as futures:
            yield futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
