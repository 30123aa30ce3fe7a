"""Rebuild the scored headline store from raw captures, end to end."""

from newsloom.jobs.publishing import (
    PUBLISHED_HEADLINES,
    publish_headlines,
    publish_posts,
)
from newsloom.jobs.store_upkeep import add_backlog
from newsloom.operators.corroboration import CorroborationRules
from newsloom.sources.headline_store import HEADLINES, HeadlineStore, with_revision
from newsloom.sources.messages import decode_headlines
from newsloom.sources.table_set import Transaction
from newsloom.sources.tables import Tables
from newsloom.sources.topics import FolderTopic


def rebuild_store(captures: Tables, output_dir: str) -> HeadlineStore:
    """Publish both topics, corroborate headlines per poll, then score all posts as one backlog.

    The topics and the store are written under `output_dir`. Publishing is idempotent and both
    store stages do a full refresh, so rerunning after a failure at any stage, or after new
    captures arrive, produces the same store as a single uninterrupted run.
    """
    spark = captures.spark
    headline_topic = FolderTopic(spark, f"{output_dir}/headline_topic")
    post_topic = FolderTopic(spark, f"{output_dir}/post_topic")
    store = HeadlineStore(spark, f"{output_dir}/store")

    def write_headlines(txn: Transaction) -> None:
        messages = headline_topic.read(PUBLISHED_HEADLINES).withColumnRenamed(
            "poll_id", "batch"
        )
        latest_headlines = CorroborationRules(captures.cleaner).last_writes(
            decode_headlines(messages)
        )
        txn.clear()
        txn.upsert(HEADLINES, with_revision(latest_headlines, "batch"))

    def score_posts(txn: Transaction) -> None:
        txn.clear()
        add_backlog(txn, store, post_topic.read(), captures.cleaner, job="rebuild")

    pages = captures.spread("category_pages")
    responses = captures.read("api_responses")
    publish_headlines(pages, responses, headline_topic)
    publish_posts(
        captures.read("trend_responses"), captures.read("post_results"), post_topic
    )
    store.content.commit(write_headlines)
    store.engagement.commit(score_posts)
    return store
