"""Preserve the row order of a stored mixture across downstream shuffles.

Spark writes sorted rows in file name order, but reads the largest files first.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, struct

from newsloom.llm.columns import row_hash
from newsloom.operators.joins import lookup
from newsloom.operators.ordered import running_sum, with_running_aggregates
from newsloom.operators.ranking import first_per_group

_ROW_KEY = ["doc_id", "row_hash"]


def with_reading_order(results: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the `results` row matching each `docs` row on (doc_id, row_hash), with its `reading_order`.

    The order is a zero-based row number across the Parquet files that `docs` was read from, sorted by
    path. Rows from other sources are numbered in their current order. Duplicate rows get distinct numbers.
    """
    # Running sums need a key. A constant is safe because even a very large key is split across all tasks.
    positions = docs.select(
        "doc_id", row_hash(), lit(0).alias("corpus"), _place(docs).alias("place")
    )
    numbered = with_running_aggregates(
        positions, ["corpus"], ["place"], reading_order=running_sum(lit(1))
    )
    deduplicated = first_per_group(results.drop("reading_order"), _ROW_KEY, _ROW_KEY)
    joined = lookup(
        numbered.select(*_ROW_KEY, "reading_order"),
        deduplicated.hint("merge"),
        _ROW_KEY,
    )
    return joined.select(*deduplicated.columns, "reading_order")


def _place(docs: DataFrame) -> Column:
    try:
        file_metadata = docs.metadataColumn("_metadata")
        position = struct(file_metadata["file_path"], file_metadata["row_index"])
        docs.select(position)
    except AnalysisException:
        return monotonically_increasing_id()
    return position
