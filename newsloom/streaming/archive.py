"""Raw archive of a live topic: a stream ingests new messages and a backfill loads the older ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from newsloom.operators.ranking import first_per_group
from newsloom.sources.files import Location, NumberedFolders
from newsloom.sources.tables import MESSAGE_SCHEMA
from newsloom.streaming.runner import StreamRunConfig

_BATCH_COLUMN = "_batch"


class TopicArchive:
    """An archive at `path` of every raw message in a topic, including invalid ones.

    Each micro-batch and the backfill write to separate plain Parquet directories, so they can run
    concurrently. Each directory is committed atomically.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = Location(spark, path)
        if any(
            (self._root / f"{name}/versions").exists()
            for name in ("streamed", "backfilled")
        ):
            raise ValueError(
                f"{path} holds an archive of versioned tables, not of plain Parquet folders"
            )
        self._streamed = NumberedFolders(self._root / "streamed", "trigger")
        self._backfilled = NumberedFolders(self._root / "backfilled", "backfill")

    def start(self, messages: DataFrame, run_config: StreamRunConfig) -> StreamingQuery:
        """Archive the `messages` stream. Non-empty micro-batches are numbered from 1, across restarts."""
        return run_config.start(messages.writeStream.foreachBatch(self._add))

    def backfill(self, skipped_messages: DataFrame) -> bool:
        """Backfill the messages that the stream skipped at startup; return False if already backfilled."""
        if self._backfilled.last():
            return False
        return self._backfilled.claim(
            1, lambda staging_dir: _write(skipped_messages, None, staging_dir)
        )

    def read(self) -> DataFrame:
        """Return all messages with their `trigger_no`, which is null for backfilled messages."""
        # Deduplicate by offset: a stream restarted with a new checkpoint replays its messages.
        streamed = first_per_group(
            self._scan(self._streamed), ["msg_offset"], [desc("trigger_no")]
        )
        return self._scan(self._backfilled).unionByName(streamed)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_key = f"{query_id} {batch_id}"
        last_trigger_no = self._streamed.last()
        is_replay = (
            last_trigger_no
            and (self._streamed[last_trigger_no] / _BATCH_COLUMN).read_text()
            == batch_key
        )
        if is_replay or batch_df.isEmpty():
            return

        def write_batch(staging_dir: Location) -> None:
            _write(batch_df, last_trigger_no + 1, staging_dir)
            (staging_dir / _BATCH_COLUMN).create_text(batch_key)

        if not self._streamed.claim(last_trigger_no + 1, write_batch):
            raise RuntimeError(f"Another stream is writing to {self._root.path}")

    def _scan(self, folders: NumberedFolders) -> DataFrame:
        paths = [folders.pattern_after(0)] if folders.last() else []
        return self._root.spark.read.schema(
            f"{MESSAGE_SCHEMA}, trigger_no bigint"
        ).parquet(*paths)


def _write(messages: DataFrame, trigger_no: int | None, output_dir: Location) -> None:
    typed_cols = [
        col(name).cast(data_type)
        for name, data_type in map(str.split, MESSAGE_SCHEMA.split(","))
    ]
    messages.select(
        *typed_cols, lit(trigger_no).cast("bigint").alias("trigger_no")
    ).write.parquet(output_dir.path)
