"""Streams that clean, route or forward rows without aggregating them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions.text import TextCleaner
from newsloom.functions.times import DAY, SECOND, seconds_between
from newsloom.operators.terms import clean_pieces
from newsloom.sources.messages import decode_posts
from newsloom.sources.tables import SCHEMAS
from newsloom.sources.topics import KafkaTopic
from newsloom.streaming.repeats import deduplicate_stream
from newsloom.streaming.runner import StreamRunConfig

_CLEAN_POSTS_SCHEMA = """
    msg_offset bigint, segment int, _id string, original_text string, text string, score bigint,
    source string"""
_ROUTED_SCHEMA = f"{SCHEMAS['post_results']}, age_seconds bigint, route string"


def start_post_cleaning(
    messages: DataFrame, cleaner: TextCleaner, path: str, run_config: StreamRunConfig
) -> StreamingQuery:
    """Append the cleaned text segments of valid post `messages` to the Parquet table at `path`."""
    segments = clean_pieces(decode_posts(messages), cleaner)
    return run_config.start(segments.writeStream.format("parquet").option("path", path))


def read_clean_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by `start_post_cleaning`."""
    return spark.read.schema(_CLEAN_POSTS_SCHEMA).parquet(path)


def start_post_routing(
    results: DataFrame, path: str, run_config: StreamRunConfig, max_age: int = DAY
) -> StreamingQuery:
    """Write deduplicated search results in full to `path`, partitioned by `route` (fresh, stale or undated)."""
    age = col("age_seconds")
    route = (
        when(age > max_age // SECOND, "stale")
        .when(age >= 0, "fresh")
        .otherwise("undated")
    )
    routed = (
        deduplicate_stream(results, "result_id")
        .withColumn("age_seconds", seconds_between("created_at", "polled_at"))
        .withColumn("route", route)
    )
    return run_config.start(
        routed.writeStream.format("parquet").partitionBy("route").option("path", path)
    )


def read_routed_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by `start_post_routing`; filtering on `route` prunes the other partitions."""
    return spark.read.schema(_ROUTED_SCHEMA).parquet(path)


def start_kafka_relay(
    messages: DataFrame, topic: KafkaTopic, run_config: StreamRunConfig
) -> StreamingQuery:
    """Forward published `messages` to Kafka with at-least-once delivery."""
    writer = (
        messages.select("value").writeStream.format("kafka").options(**topic.options)
    )
    return run_config.start(writer.option("topic", topic.name))
