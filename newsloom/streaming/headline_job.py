"""Streaming job that corroborates the headline topic by batch and upserts the results into the store.

A batch is a fixed offset range, whereas a micro-batch contains whatever has arrived, including
partial or out-of-order batches. The job therefore persists each batch's messages and writes. When a
batch receives new messages it is corroborated again, and every `_id` in its current or previous
writes is resolved to the row from the highest batch that still writes it. Writes for expired
headlines are retired, so the history that a micro-batch scans is bounded by the store's retention.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions.numbers import MIN_BIGINT, sum_or_zero
from newsloom.operators.corroboration import CorroborationRules, with_batch
from newsloom.operators.joins import lookup
from newsloom.sources.headline_store import HEADLINES, HeadlineStore, with_revision
from newsloom.sources.messages import validate_headlines
from newsloom.sources.table_set import Snapshot, Table, Transaction
from newsloom.streaming.runner import StreamRunConfig
from newsloom.workspace import materialize

DEFAULT_TRIGGER = "10 seconds"

LEDGER = Table(
    "ledger",
    """batch bigint, first_offset bigint, last_offset bigint, messages bigint, valid bigint,
    written bigint, inserted bigint""",
    key=("batch",),
)
_BATCH_PARTITIONING = ("batch", 64)
_MESSAGES = Table(
    "messages",
    "batch bigint, msg_offset bigint, _id string, text string, source string, reason string",
    key=("batch", "msg_offset"),
    slots=_BATCH_PARTITIONING,
)
_WRITES = Table(
    "writes",
    f"batch bigint, {HEADLINES.schema}",
    key=("batch", "_id"),
    slots=_BATCH_PARTITIONING,
)
_RETIRED_WRITES = Table(
    "retired_writes",
    "batch bigint, _id string",
    key=_WRITES.key,
    slots=_BATCH_PARTITIONING,
)

# Rows already in the store are recorded as writes of a sentinel batch that sorts before all others.
_PREEXISTING_BATCH = MIN_BIGINT
_COUNT_COLUMNS = ("messages", "valid", "written", "inserted")


def start_headline_job(
    messages: DataFrame,
    store: HeadlineStore,
    rules: CorroborationRules,
    run_config: StreamRunConfig,
) -> StreamingQuery:
    """Stream headline `messages` into `store`, recording per-batch statistics in `LEDGER`."""
    return run_config.start_commits(
        messages, store.content, partial(apply_messages, rules)
    )


def apply_messages(
    rules: CorroborationRules, change: Transaction, messages: DataFrame
) -> None:
    """Apply `messages` to the store's content idempotently; replayed messages have no effect."""
    incoming, partition_ids = _record_messages(change, messages)
    batches = incoming.select("batch")

    def read_batches(snapshot: Snapshot, table: Table) -> DataFrame:
        return snapshot.within(partition_ids).read(table, among=batches)

    headlines = read_batches(change, _MESSAGES).filter(isnull("reason"))
    active = rules.writes(headlines).join(
        read_batches(change, _RETIRED_WRITES), list(_RETIRED_WRITES.key), "left_anti"
    )
    new_writes = materialize(with_revision(active, "batch"))
    old_writes = read_batches(change.before, _WRITES)
    diff = materialize(_diff_writes(change.before, batches, new_writes, old_writes))

    preexisting = diff.filter(isnotnull("found")).select(
        lit(_PREEXISTING_BATCH).alias("batch"), "found.*"
    )
    change.upsert(_WRITES, new_writes.unionByName(preexisting), delete=old_writes)
    changed = diff.filter(~equal_null("row", "old_row"))
    upserts = changed.filter(isnotnull("row")).select("row.*")
    change.upsert(HEADLINES, upserts, delete=changed.filter(isnull("row")))

    entries = [
        _to_ledger_entries(
            incoming.join(
                read_batches(change.before, _MESSAGES), "msg_offset", "left_anti"
            )
        ),
        new_writes.selectExpr("batch", "1 AS written"),
        old_writes.selectExpr("batch", "-1 AS written"),
        diff.selectExpr("first_batch AS batch", "int(found IS NULL) AS inserted"),
        diff.selectExpr("old_first_batch AS batch", "-1 AS inserted"),
    ]
    _update_ledger(change, entries)


def retire_writes(change: Transaction) -> None:
    """Move writes whose `_id` is no longer in the store to `_RETIRED_WRITES`.

    A late message for one of their batches does not reinsert these headlines; only another batch can.
    """
    if change.has(_WRITES):
        writes = change.read(_WRITES)
        stored_ids = change.read(HEADLINES).select("_id")
        change.upsert(_RETIRED_WRITES, lookup(writes, stored_ids, ["_id"], "anti"))
        change.replace(_WRITES, lookup(writes, stored_ids, ["_id"], "semi"))


def _record_messages(
    change: Transaction, messages: DataFrame
) -> tuple[DataFrame, list[int]]:
    """Validate and upsert `messages`, returning the saved rows and the IDs of their table partitions."""
    validated = with_batch(
        validate_headlines(messages.select("msg_offset", "value").distinct())
    )
    metrics = Observation()
    incoming = change.upsert(
        _MESSAGES,
        validated.observe(metrics, collect_set(_MESSAGES.slot()).alias("groups")),
    )
    return incoming, metrics.get["groups"]


def _diff_writes(
    before: Snapshot, batches: DataFrame, new_writes: DataFrame, old_writes: DataFrame
) -> DataFrame:
    """Compute the change to each `_id` when `new_writes` replace the `old_writes` of `batches`.

    Returns the `first_batch` to write it and its latest `row`, the previous values of both, and
    the preexisting store row (`found`) if the job has never written this `_id`.
    """
    ids = new_writes.select("_id").union(old_writes.select("_id"))
    reprocessed = batches.distinct().withColumn("state", lit("redone"))
    history = lookup(
        before.read(_WRITES, among=ids), reprocessed, ["batch"], "left"
    ).fillna({"state": "kept"})
    stored = before.read(HEADLINES, among=ids).withColumns(
        {"batch": lit(_PREEXISTING_BATCH), "state": lit("stored")}
    )
    versions = history.unionByName(stored).unionByName(
        new_writes.withColumn("state", lit("new"))
    )

    row_struct = f"struct({', '.join(HEADLINES.fields.names)})"
    new_filter = "FILTER (WHERE state IN ('kept', 'new'))"
    old_filter = "FILTER (WHERE state IN ('kept', 'redone'))"
    diff = versions.groupBy("_id").agg(
        expr(f"min(batch) {new_filter} AS first_batch"),
        expr(f"min(batch) {old_filter} AS old_first_batch"),
        expr(f"max_by({row_struct}, batch) {new_filter} AS row"),
        expr(f"max_by({row_struct}, batch) {old_filter} AS old_row"),
        expr(f"max({row_struct}) FILTER (WHERE state = 'stored') AS found"),
    )
    return diff.withColumn("found", when(isnull("old_row"), col("found")))


def _to_ledger_entries(messages: DataFrame) -> DataFrame:
    return messages.select(
        "batch",
        col("msg_offset").alias("first_offset"),
        col("msg_offset").alias("last_offset"),
        lit(1).alias("messages"),
        isnull("reason").cast("int").alias("valid"),
    )


def _update_ledger(change: Transaction, entries: list[DataFrame]) -> None:
    """Aggregate `entries` into the ledger. Each has a `batch` column and a subset of the other ledger columns."""
    deltas = entries[0]
    for entry in entries[1:]:
        deltas = deltas.unionByName(entry, allowMissingColumns=True)
    totals = (
        deltas.filter(col("batch") != _PREEXISTING_BATCH)
        .groupBy("batch")
        .agg(*_ledger_aggregates())
    )
    if change.has(LEDGER):
        totals = materialize(totals)
        previous_totals = change.read(LEDGER, among=totals.select("batch"))
        totals = (
            totals.unionByName(previous_totals)
            .groupBy("batch")
            .agg(*_ledger_aggregates())
        )
    change.upsert(LEDGER, totals)


def _ledger_aggregates() -> list[Column]:
    return [
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        *[sum_or_zero(name).alias(name) for name in _COUNT_COLUMNS],
    ]
