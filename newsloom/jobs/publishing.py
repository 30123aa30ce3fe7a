"""Publish raw captures as topic messages.

Each run appends one delivery (a batch of messages) to a folder topic. Messages include their capture
ids, so the topic itself tracks what has been published and reruns are idempotent.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from newsloom.operators.joins import lookup, apply_join_hint
from newsloom.operators.ordered import running_sum, with_running_aggregates
from newsloom.operators.posts import followed_posts
from newsloom.sources.captures import extract_headlines, extract_trends
from newsloom.sources.messages import encode_headline_value, encode_post_value
from newsloom.sources.table_set import Table, TableSet, Transaction
from newsloom.sources.tables import MESSAGE_SCHEMA
from newsloom.sources.topics import FolderTopic
from newsloom.workspace import materialize_with_metrics

PUBLISHED_HEADLINES = (
    f"{MESSAGE_SCHEMA}, poll_id bigint, fetch_id bigint, publisher string"
)
POLL_REPORT = Table(
    "polls", "poll_id bigint, messages bigint, from_search bigint", key=("poll_id",)
)

_FETCH_KEY = ["poll_id", "source", "fetch_id"]
_log = logging.getLogger(__name__)


def publish_headlines(
    pages: DataFrame, responses: DataFrame, topic: FolderTopic
) -> None:
    """Publish one message per news card and API item, skipping fetches already in `topic`."""

    def build_messages() -> DataFrame:
        published = topic.read(PUBLISHED_HEADLINES)
        is_from_page = col("publisher") == "cards"
        headlines, metrics = materialize_with_metrics(
            extract_headlines(
                _exclude_published_fetches(pages, published.filter(is_from_page)),
                _exclude_published_fetches(responses, published.filter(~is_from_page)),
            ),
            messages=count("*"),
            from_search=count_if(col("source") == "search"),
            fetches=count_if(col("position") == 1),
        )
        _log.info(
            "Publishing %(messages)s headlines, %(from_search)s of them from search",
            metrics,
        )

        first_offset = published.agg(zeroifnull(F.max("msg_offset") + 1)).first()[0]
        # Headlines are already numbered within each fetch, so only the per-fetch counts need sorting.
        fetch_counts = with_running_aggregates(
            headlines.groupBy(*_FETCH_KEY).count(),
            [],
            _FETCH_KEY,
            earlier=running_sum("count"),
        )
        return lookup(
            headlines, apply_join_hint(fetch_counts, metrics["fetches"]), _FETCH_KEY
        ).select(
            (col("earlier") + col("position") + (first_offset - 1)).alias("msg_offset"),
            col("fetched_at").alias("sent_at"),
            encode_headline_value().alias("value"),
            "poll_id",
            "fetch_id",
            col("source").alias("publisher"),
        )

    topic.deliver(build_messages)


def update_poll_report(topic: FolderTopic, tables: TableSet) -> None:
    """Update `POLL_REPORT` with each poll's total (`messages`) and search (`from_search`) headline counts.

    The update is incremental: only unprocessed deliveries are read, and each is counted exactly once.
    """
    latest_delivery = topic.deliveries()

    def merge_new_deliveries(txn: Transaction) -> None:
        last_processed = tables.last_step(POLL_REPORT.name) or 0
        counts = topic.read(
            PUBLISHED_HEADLINES, range(last_processed + 1, latest_delivery + 1)
        ).selectExpr(
            "poll_id", "1L AS messages", "bigint(publisher = 'search') AS from_search"
        )
        agg_exprs = [F.sum(name).alias(name) for name in ("messages", "from_search")]
        if last_processed:
            counts = counts.unionByName(
                txn.read(POLL_REPORT, among=counts.select("poll_id"))
            )
        write = txn.upsert if last_processed else txn.replace
        write(POLL_REPORT, counts.groupBy("poll_id").agg(*agg_exprs))

    if latest_delivery:
        tables.commit(
            merge_new_deliveries, writer=POLL_REPORT.name, step=latest_delivery
        )


def publish_posts(
    trend_responses: DataFrame, post_results: DataFrame, topic: FolderTopic
) -> None:
    """Publish posts for followed trends, using result_id as the offset and skipping those already in `topic`."""

    def build_messages() -> DataFrame:
        posts = followed_posts(
            post_results, extract_trends(trend_responses)
        ).withColumns({"_id": col("id").cast("string"), "source": lit("social")})
        messages = posts.select(
            col("result_id").alias("msg_offset"),
            col("polled_at").alias("sent_at"),
            encode_post_value().alias("value"),
        )
        return messages.join(topic.read(), "msg_offset", "left_anti")

    topic.deliver(build_messages)


def _exclude_published_fetches(captures: DataFrame, published: DataFrame) -> DataFrame:
    return captures.join(
        published.select("fetch_id").distinct(), "fetch_id", "left_anti"
    )
