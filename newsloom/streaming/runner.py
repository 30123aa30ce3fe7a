"""Trigger, checkpoint and exactly-once write helpers shared by all streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from newsloom.sources.table_set import Table, TableSet, Transaction

# Trigger that processes all available data and then stops.
AVAILABLE_NOW = "available-now"


@dataclass(frozen=True)
class StreamRunConfig:
    """A stream's checkpoint location and trigger (a processing-time interval or `AVAILABLE_NOW`)."""

    checkpoint: str
    trigger: str = AVAILABLE_NOW

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start `writer`, resuming from the checkpoint if there is one."""
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.trigger == AVAILABLE_NOW:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=self.trigger).start()

    def start_commits(
        self,
        updates: DataFrame,
        tables: TableSet,
        process_batch: Callable[[Transaction, DataFrame], object],
    ) -> StreamingQuery:
        """Commit `process_batch(txn, batch_df)` to `tables` once per micro-batch of `updates`.

        The batch ID is recorded in the commit, so a micro-batch that is replayed after a crash is
        skipped.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with _enable_adaptive_execution(batch_df.sparkSession):
                committed = tables.commit(
                    lambda txn: process_batch(txn, batch_df),
                    writer=query_id,
                    step=batch_id,
                )
            if not committed:
                # Stateful operators only save their state if the micro-batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()

        return self.start(
            updates.writeStream.outputMode("update").foreachBatch(commit_batch)
        )

    def start_upserts(
        self, updates: DataFrame, tables: TableSet, table: Table
    ) -> StreamingQuery:
        """Upsert each micro-batch to keep `table` in sync with the streaming aggregate `updates`."""
        return self.start_commits(
            updates, tables, lambda txn, batch_df: txn.upsert(table, batch_df)
        )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all `queries` to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


def await_first_trigger(query: StreamingQuery) -> None:
    """Wait until `query` completes a trigger or terminates; its starting offsets are then checkpointed."""
    while query.lastProgress is None:
        if query.awaitTermination(timeout=1):
            return


@contextmanager
def stopping(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop `query` when the block exits, even on error."""
    try:
        yield query
    finally:
        query.stop()


@contextmanager
def _enable_adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable AQE to split skewed batch joins; a stateful stream disables it in its own session."""
    config_key = "spark.sql.adaptive.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)
