"""Queries that convert captured pages and responses to messages, and decode messages into rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, from_json, when

from newsloom.functions.numbers import sum_or_zero
from newsloom.functions.times import parse_publication_time, seconds_between
from newsloom.jobs import audit, publishing
from newsloom.operators.corroboration import PUBLISHERS
from newsloom.sources import captures, messages
from newsloom.sources.table_set import TableSet
from newsloom.sources.tables import Tables
from newsloom.sources.topics import FolderTopic
from newsloom.workspace import new_scratch_path


def extract_page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract news cards from the captured category pages, keyed by card time and date."""
    cards = captures.extract_cards(Tables(spark, data_dir).spread("category_pages"))
    return cards.select(
        "fetch_id",
        "position",
        "category",
        "_id",
        "title",
        "content",
        "card_time",
        "card_date",
    )


def extract_api_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise items from both news APIs to a common headline schema."""
    items = captures.extract_api_items(Tables(spark, data_dir).spread("api_responses"))
    return items.select("fetch_id", "position", "_id", "text", "source")


def flatten_trend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each captured trend list to one row per trend."""
    return captures.extract_trends(Tables(spark, data_dir).spread("trend_responses"))


def poll_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches, empty fetches and headlines by publisher for each poll."""
    tables = Tables(spark, data_dir)
    fetches = captures.count_items(
        tables.spread("category_pages"), tables.read("api_responses")
    )
    item_count = col("items")
    return fetches.groupBy("poll_id").agg(
        count("*").alias("fetches"),
        count_if(item_count == 0).alias("empty_fetches"),
        *[
            sum_or_zero(when(col("source") == name, item_count)).alias(name)
            for name in PUBLISHERS
        ],
        F.sum(item_count).alias("headlines"),
    )


def publish_headline_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish every captured headline as a JSON message, then read the topic back.

    Also writes the message count per poll to a report table alongside the topic.
    """
    tables = Tables(spark, data_dir)
    output_dir = work_dir or new_scratch_path(spark, "headline-topic")
    topic = FolderTopic(spark, f"{output_dir}/topic")
    publishing.publish_headlines(
        tables.spread("category_pages"), tables.read("api_responses"), topic
    )
    publishing.update_poll_report(topic, TableSet(spark, f"{output_dir}/report"))
    published = messages.validate_headlines(topic.read(publishing.PUBLISHED_HEADLINES))
    return published.select(
        "poll_id", "_id", "text", "source", col("value").cast("string")
    )


def publish_post_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish four scored posts per search for a listed trend, then read the topic back."""
    tables = Tables(spark, data_dir)
    topic = FolderTopic(spark, work_dir or new_scratch_path(spark, "post-topic"))
    publishing.publish_posts(
        tables.read("trend_responses"), tables.read("post_results"), topic
    )
    value = col("value").cast("string")
    post = from_json(value, "_id string, source string, text string, score bigint")
    published = topic.read().withColumn("post", post)
    return published.select(col("msg_offset").alias("result_id"), "post.*", value)


def decode_headline_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid messages from the headline topic, each with its initial score."""
    return messages.decode_headlines(
        Tables(spark, data_dir).spread("headline_messages")
    )


def decode_post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid messages from the post topic."""
    return messages.decode_posts(Tables(spark, data_dir).spread("post_messages"))


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine messages that the streams reject, with the rejection reason and raw payload."""
    tables = Tables(spark, data_dir)
    output_tables = TableSet(spark, work_dir or new_scratch_path(spark, "quarantine"))
    audit.quarantine(
        output_tables,
        tables.spread("headline_messages"),
        tables.spread("post_messages"),
    )
    return output_tables.read(audit.QUARANTINE)


def parse_publication_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived headline's publication time from its key and compute the delay until `seen_at`."""
    archive = Tables(spark, data_dir).read("headline_archive")
    parsed = archive.withColumn(
        "published_at", parse_publication_time(col("_id"), col("source"))
    )
    delay = seconds_between("published_at", "seen_at")
    return parsed.select(
        "headline_id", "source", "published_at", delay.alias("delay_seconds")
    )
