"""Top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, rank, row_number

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `rank`.

    For limits up to 1000, Spark applies the group limit both before and after the shuffle, so a
    hot key sends at most `limit` rows per input partition to its task.
    """
    return (
        _filter_by_rank(df, keys, order, row_number(), limit)
        .withColumn("rank", col("_rank"))
        .drop("_rank")
    )


def first_per_group(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return _filter_by_rank(df, keys, order, row_number(), 1).drop("_rank")


def first_per_group_with_ties(
    df: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Return all rows tied for first in each group."""
    return _filter_by_rank(df, keys, order, rank(), 1).drop("_rank")


def top_overall(df: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the first `limit` rows with a 1-based `rank`. Only those rows move to a single partition."""
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*order)))


def _filter_by_rank(
    df: DataFrame, keys: Sequence[str], order: Order, rank_expr: Column, limit: int
) -> DataFrame:
    ranked = df.withColumn(
        "_rank", rank_expr.over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col("_rank") <= limit)
