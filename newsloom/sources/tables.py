"""Read the input tables with explicit schemas. All timestamps are timezone-naive UTC."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from newsloom.functions.text import TextCleaner
from newsloom.session import get_connector_options
from newsloom.sources.files import Location

MESSAGE_SCHEMA = "msg_offset bigint, sent_at timestamp_ntz, value binary"
STORED_SCHEMA = (
    "_id string, original_text string, text string, score bigint, source string"
)

SCHEMAS = {
    "category_pages": """
        fetch_id bigint, poll_id bigint, category string, fetched_at timestamp_ntz,
        http_status int, html string""",
    "api_responses": """
        fetch_id bigint, poll_id bigint, feed string, fetched_at timestamp_ntz,
        http_status int, body string""",
    "trend_responses": "fetch_id bigint, place_id bigint, fetched_at timestamp_ntz, body string",
    "post_results": """
        result_id bigint, search_id bigint, trend string, polled_at timestamp_ntz, id bigint,
        user_id bigint, created_at timestamp_ntz, lang string, full_text string,
        retweet_count int, favorite_count int, retweeted_id bigint,
        retweeted_status struct<full_text string, favorite_count int>""",
    "headline_messages": MESSAGE_SCHEMA,
    "post_messages": MESSAGE_SCHEMA,
    "headline_archive": """
        headline_id bigint, _id string, text string, source string, category string,
        seen_at timestamp_ntz""",
    "stored_headlines": STORED_SCHEMA,
    "stop_words": "pos bigint, word string",
}

MAX_STOP_WORDS = 100_000
FILES_PER_TRIGGER = 1000
# Below this input size per core, Spark would read a table with fewer tasks than there are cores.
_SMALL_INPUT_BYTES_PER_CORE = 128 * 2**20
_MIN_BYTES_PER_TASK = 128 * 2**10


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet file or directory at `path` using the schema of table `name`."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` for parallelism if the input at `path` is too small for Spark to use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = Location(df.sparkSession, path).file_sizes(limit=num_cores)
    num_partitions = min(num_cores, sum(file_sizes) // _MIN_BYTES_PER_TASK)
    is_small = (
        len(file_sizes) < num_cores
        and sum(file_sizes) < num_cores * _SMALL_INPUT_BYTES_PER_CORE
    )
    return df.repartition(num_partitions) if is_small and num_partitions > 1 else df


def stream_files(
    spark: SparkSession, schema: str, path: str, **options: str
) -> DataFrame:
    """Read a Parquet file, or the files that arrive in a directory, as a stream.

    A backlog is processed `FILES_PER_TRIGGER` files at a time, unless overridden by `options` or
    the `spark.newsloom.files.maxFilesPerTrigger` setting.
    """
    options = {
        "maxFilesPerTrigger": str(FILES_PER_TRIGGER),
        **get_connector_options(spark, "files"),
        **options,
    }
    if Location(spark, path).is_file():
        # The file source only accepts directories and glob patterns.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def read_cleaner(spark: SparkSession, path: str) -> TextCleaner:
    """Build a cleaner from the stop words at `path`, which are inlined as a literal in its expression."""
    rows = read_table(spark, "stop_words", path).take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(
            f"{path} is no stop list: it has more than {MAX_STOP_WORDS} words"
        )
    return TextCleaner(tuple(word for _, word in sorted(rows)))


@dataclass(frozen=True)
class Tables:
    """A directory that stores each input table as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.path(name))

    def spread(self, name: str) -> DataFrame:
        """Like `read`, but repartition small inputs. Use when per-row processing costs far more than the scan."""
        return repartition_if_small(self.read(name), self.path(name))

    def stream(self, name: str) -> DataFrame:
        return stream_files(self.spark, SCHEMAS[name], self.path(name))

    def spread_stream(self, name: str) -> DataFrame:
        return repartition_if_small(self.stream(name), self.path(name))

    @cached_property
    def cleaner(self) -> TextCleaner:
        return read_cleaner(self.spark, self.path("stop_words"))
