"""Message topics with rows of (msg_offset, sent_at, value), backed by a directory or by Kafka."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, unix_micros

from newsloom.functions.numbers import floor_div
from newsloom.functions.times import from_micros
from newsloom.sources.files import Location, NumberedFolders
from newsloom.sources.tables import MESSAGE_SCHEMA, stream_files

# Number of consecutive offsets in each batch of the headline job.
BATCH_OFFSETS = 500
LATEST = "latest"
_MAX_KAFKA_PARTITIONS = 2**16


class FolderTopic:
    """A topic backed by Parquet files. Each write atomically commits a numbered delivery directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._location = Location(spark, path)
        self._deliveries = NumberedFolders(self._location, "delivery")

    def deliveries(self) -> int:
        """Return the number of committed deliveries."""
        return self._deliveries.last()

    def read(
        self, schema: str = MESSAGE_SCHEMA, delivery_ids: range | None = None
    ) -> DataFrame:
        """Read the messages in `delivery_ids` (default: all); `schema` may include publisher-specific columns."""
        reader = self._location.spark.read.schema(schema).option(
            "recursiveFileLookup", "true"
        )
        locations = (
            [self._location]
            if delivery_ids is None
            else [self._deliveries[i] for i in delivery_ids]
        )
        return reader.parquet(*[location.path for location in locations])

    def stream(
        self,
        start_offset: int | str | None = None,
        max_per_trigger: int | None = None,
        checkpoint: str = "",
    ) -> DataFrame:
        """Stream messages from `start_offset` (default: earliest), up to `max_per_trigger` files per trigger.

        `LATEST` skips the deliveries that exist when the stream first starts. That position is saved in
        the stream's `checkpoint`, so a restart also reads messages that arrived while the stream was down.
        """
        options = {"recursiveFileLookup": "true"}
        path = self._location.path
        if max_per_trigger:
            options["maxFilesPerTrigger"] = str(max_per_trigger)
        if start_offset == LATEST:
            path = self._deliveries.pattern_after(self._joined_after(checkpoint))
        messages = stream_files(self._location.spark, MESSAGE_SCHEMA, path, **options)
        if start_offset in (None, "earliest", LATEST):
            return messages
        return messages.filter(col("msg_offset") >= int(start_offset))

    def skipped(self, start_offset: int | str | None, checkpoint: str) -> DataFrame:
        """Return the messages that `stream` skips when called with the same arguments."""
        if start_offset in (None, "earliest"):
            return self.read().limit(0)
        if start_offset != LATEST:
            return self.read().filter(col("msg_offset") < int(start_offset))
        last_skipped_id = self._joined_after(checkpoint)
        delivery_id = regexp_extract(
            "_metadata.file_path", r"/delivery-(\d+)/[^/]+$", 1
        )
        return self.read().filter(delivery_id.try_cast("bigint") <= last_skipped_id)

    def append(self, messages: DataFrame) -> None:
        """Append `messages` as a single delivery."""
        self.deliver(lambda: messages)

    def deliver(self, build_df: Callable[[], DataFrame]) -> None:
        """Append the messages returned by `build_df`, which may depend on the topic's existing messages.

        Fails without appending anything if another writer commits concurrently.
        """
        self._location.make_folder()
        delivery_id = self.deliveries() + 1
        if not self._deliveries.claim(
            delivery_id, lambda staging_dir: build_df().write.parquet(staging_dir.path)
        ):
            raise RuntimeError(f"Another writer is publishing to {self._location.path}")

    def _joined_after(self, checkpoint: str) -> int:
        """Return the delivery count at the stream's first start, saving it in `checkpoint` on first use."""
        if not checkpoint:
            raise ValueError(
                f"A stream that starts at {LATEST} needs a checkpoint to note that place"
            )
        markers = NumberedFolders(Location(self._location.spark, checkpoint), "joined")
        if not markers.last():
            parquet_glob = Location(
                self._location.spark, f"{self._location.path}/*.parquet"
            )
            if self._location.is_file() or parquet_glob.matches_any():
                raise ValueError(
                    f"{self._location.path} is a plain table: start at an offset, not {LATEST}"
                )
            self._location.make_folder()
            markers.claim(
                1,
                lambda staging_dir: (staging_dir / "deliveries").create_text(
                    str(self.deliveries())
                ),
            )
        return int((markers[1] / "deliveries").read_text())


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; `options` specifies brokers and credentials."""

    spark: SparkSession
    name: str
    options: Mapping[str, str] = field(repr=False)

    def stream(
        self,
        start_offset: str | None = None,
        max_per_trigger: int | None = None,
        checkpoint: str = "",
    ) -> DataFrame:
        """Stream messages from "latest", "earliest" or JSON offsets, up to `max_per_trigger` per trigger.

        Spark itself saves the initial offsets in the stream's `checkpoint`.
        """
        reader = self.spark.readStream.format("kafka")
        return from_kafka_records(
            reader.options(**self.stream_options(start_offset, max_per_trigger)).load()
        )

    def skipped(self, start_offset: str | None, checkpoint: str) -> DataFrame:
        """Return the messages before the initial offsets saved in `checkpoint` on the first trigger."""
        initial_offsets = (
            Location(self.spark, f"{checkpoint}/sources/0/0")
            .read_text()
            .splitlines()[-1]
        )
        reader = self.spark.read.format("kafka").options(
            **self.stream_options("earliest")
        )
        return from_kafka_records(
            reader.option("endingOffsets", initial_offsets).load()
        )

    def stream_options(
        self, start_offset: str | None, max_per_trigger: int | None = None
    ) -> dict[str, str]:
        """Build the Kafka source options for `stream`."""
        rate_limit = (
            {"maxOffsetsPerTrigger": str(max_per_trigger)} if max_per_trigger else {}
        )
        return {
            **self.options,
            "subscribe": self.name,
            "startingOffsets": start_offset or LATEST,
            **rate_limit,
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with a topic-wide `msg_offset`.

    Kafka offsets are per partition, so partitions are interleaved batch by batch. Each batch then
    holds consecutive messages from one partition, and ordering within a partition is preserved.
    """
    offset = col("offset")
    batch = floor_div(offset, BATCH_OFFSETS) * _MAX_KAFKA_PARTITIONS + col("partition")
    return records.select(
        (batch * BATCH_OFFSETS + offset % BATCH_OFFSETS).alias("msg_offset"),
        from_micros(unix_micros("timestamp")).alias("sent_at"),
        "value",
    )
