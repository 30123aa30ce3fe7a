"""Audit tables for the streaming jobs: quarantined messages and the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsloom.functions.numbers import floor_div
from newsloom.sources.messages import get_rejected_messages
from newsloom.sources.table_set import Table, TableSet
from newsloom.sources.tables import STORED_SCHEMA

QUARANTINE = Table(
    "quarantine",
    "topic string, msg_offset bigint, sent_at timestamp_ntz, reason string, value binary",
    key=("topic", "msg_offset"),
)

_BATCHES_PER_FOLDER = 10_000
_CHANGE_COLUMNS = (
    "batch _id change original_text text score source old_original_text old_score"
)
_CHANGE_SCHEMA = f"""
    batch bigint, change string, {STORED_SCHEMA}, old_original_text string, old_score bigint,
    batch_group bigint"""


def quarantine(tables: TableSet, headlines: DataFrame, posts: DataFrame) -> None:
    """Upsert invalid messages from both topics into `QUARANTINE`, so each is recorded once."""
    tables.commit(
        lambda txn: txn.upsert(QUARANTINE, get_rejected_messages(headlines, posts))
    )


def write_change_feed(changes: DataFrame, path: str) -> None:
    """Write a change feed to a new directory, partitioned and sorted for batch range scans."""
    with_batch_group = changes.withColumn(
        "batch_group", floor_div(col("batch"), _BATCHES_PER_FOLDER)
    )
    sorted_changes = with_batch_group.hint(
        "rebalance", "batch_group"
    ).sortWithinPartitions("batch_group", "batch")
    sorted_changes.write.partitionBy("batch_group").parquet(path)


def read_change_feed(
    spark: SparkSession,
    path: str,
    first_batch: int | None = None,
    last_batch: int | None = None,
) -> DataFrame:
    """Read the change feed for an inclusive batch range (default: all batches)."""
    changes = spark.read.schema(_CHANGE_SCHEMA).parquet(path)
    batch = col("batch")
    batch_group = col("batch_group")
    if first_batch is not None:
        changes = changes.filter(
            (batch >= first_batch) & (batch_group >= first_batch // _BATCHES_PER_FOLDER)
        )
    if last_batch is not None:
        changes = changes.filter(
            (batch <= last_batch) & (batch_group <= last_batch // _BATCHES_PER_FOLDER)
        )
    return changes.select(*_CHANGE_COLUMNS.split())
