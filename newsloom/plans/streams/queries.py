"""Queries that run streaming jobs until all available input has been processed.

Each job writes its tables and checkpoint to `work_dir`, a new directory by default. When rerun with
the same directory, it resumes from the checkpoint and reads only new input files.
"""

from contextlib import AbstractContextManager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from newsloom.operators.corroboration import CorroborationRules
from newsloom.plans.inputs import open_seeded_store
from newsloom.sources.headline_store import STORED_COLUMNS, HeadlineStore
from newsloom.sources.table_set import TableSet
from newsloom.sources.tables import Tables
from newsloom.sources.topics import LATEST, FolderTopic
from newsloom.streaming import live_matching, monitors, relays
from newsloom.streaming.archive import TopicArchive
from newsloom.streaming.headline_job import LEDGER, start_headline_job
from newsloom.streaming.post_job import (
    COUNT_ONCE,
    HOURLY_TOP,
    start_hourly_top,
    start_post_job,
)
from newsloom.streaming.runner import (
    AVAILABLE_NOW,
    StreamRunConfig,
    await_all,
    stopping,
)
from newsloom.workspace import new_scratch_path

# Short processing-time trigger for queries that publish their own input and need not wait for data.
_FAST_TRIGGER = "200 milliseconds"
# An archive stream subscribes this many deliveries before the end of its topic, each the size of a poll.
_LIVE_DELIVERIES, _DELIVERY_MESSAGES = 4, 300


class _JobContext:
    """Input tables, output locations and checkpoint paths for a streaming job."""

    def __init__(
        self, spark: SparkSession, data_dir: str, work_dir: str | None
    ) -> None:
        self.inputs = Tables(spark, data_dir)
        self.folder = work_dir or new_scratch_path(spark, "stream")
        self.output = f"{self.folder}/output"
        self.tables = TableSet(spark, self.output)

    def run(self, name: str = "job", trigger: str = AVAILABLE_NOW) -> StreamRunConfig:
        return StreamRunConfig(f"{self.folder}/checkpoints/{name}", trigger)

    def store(self) -> HeadlineStore:
        return open_seeded_store(self.inputs, f"{self.folder}/store")

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(self.inputs.spark, f"{self.folder}/topics/{name}")

    def halves(self, name: str) -> list[DataFrame]:
        """Split a message table at its midpoint offset, which is included in the first half."""
        messages = self.inputs.spread(name)
        min_offset, max_offset = (
            self.inputs.read(name).agg(F.min("msg_offset"), F.max("msg_offset")).first()
        )
        in_first_half = col("msg_offset") <= (
            0 if min_offset is None else (min_offset + max_offset) // 2
        )
        return [messages.filter(in_first_half), messages.filter(~in_first_half)]

    def backlog_and_deliveries(self, name: str) -> list[DataFrame]:
        """Split a message table by offset into a backlog followed by live deliveries of one file each."""
        messages = self.inputs.read(name)
        num_splits = _LIVE_DELIVERIES + 1
        latest_rows = (
            messages.select("msg_offset")
            .orderBy(desc("msg_offset"))
            .take(num_splits * _DELIVERY_MESSAGES)
        )
        offsets = sorted(offset for (offset,) in latest_rows) or [0]
        boundaries = [
            offsets[len(offsets) * i // num_splits] for i in range(1, num_splits)
        ] + [offsets[-1] + 1]
        range_filters = [
            col("msg_offset").between(start, end - 1)
            for start, end in pairwise(boundaries)
        ]
        backlog = messages.filter(col("msg_offset") < boundaries[0])
        return [
            backlog,
            *[messages.filter(in_range).repartition(1) for in_range in range_filters],
        ]


def _append_pending_deliveries(topic: FolderTopic, deliveries: list[DataFrame]) -> None:
    """Append `deliveries` to the topic, skipping those already appended by an earlier run."""
    for messages in deliveries[topic.deliveries() :]:
        topic.append(messages)


def headline_stream_to_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the headline job to corroborate the headline topic, and return the updated store."""
    job = _JobContext(spark, data_dir, work_dir)
    store = job.store()
    messages = job.inputs.stream("headline_messages")
    await_all(
        start_headline_job(
            messages, store, CorroborationRules(job.inputs.cleaner), job.run()
        )
    )
    return store.read()


def post_stream_to_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the post job over the post topic and return the store with its compounded scores."""
    job = _JobContext(spark, data_dir, work_dir)
    store = job.store()
    messages = job.inputs.spread_stream("post_messages")
    await_all(start_post_job(messages, store, job.inputs.cleaner, job.run()))
    return store.read()


def headline_stream_resume(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resume the headline job after the topic's second half arrives during downtime, and return its ledger."""
    job = _JobContext(spark, data_dir, work_dir)
    store = job.store()
    topic = job.topic("headlines")
    rules = CorroborationRules(job.inputs.cleaner)
    for half in job.halves("headline_messages"):
        topic.append(half)
        await_all(start_headline_job(topic.stream(), store, rules, job.run()))
    return store.content.read(LEDGER)


def post_stream_count_once(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the post job with post deduplication and a restart halfway through, and return the scores."""
    job = _JobContext(spark, data_dir, work_dir)
    store, topic = job.store(), job.topic("posts")
    for half in job.halves("post_messages"):
        topic.append(half)
        await_all(
            start_post_job(
                topic.stream(), store, job.inputs.cleaner, job.run(), COUNT_ONCE
            )
        )
    return store.read_detailed().select("_id", "posts", "score")


def concurrent_streams_one_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the headline and post jobs concurrently and return their shared store.

    Both use processing-time triggers and receive their topics in two halves. Each is restarted once
    while the other keeps running. Texts and publisher scores always match a standalone headline job
    run, but post assignments depend on that job's progress. Every assigned post is counted in its
    row's `posts`, or in `replaced_posts` if a later batch replaced the headline.
    """
    job = _JobContext(spark, data_dir, work_dir)
    store, cleaner = job.store(), job.inputs.cleaner
    headlines = job.topic("headlines")
    headline_halves = job.halves("headline_messages")
    posts = job.topic("posts")
    post_halves = job.halves("post_messages")

    def run_headline_job() -> AbstractContextManager[StreamingQuery]:
        config = job.run("headlines", _FAST_TRIGGER)
        return stopping(
            start_headline_job(
                headlines.stream(), store, CorroborationRules(cleaner), config
            )
        )

    def run_post_job() -> AbstractContextManager[StreamingQuery]:
        return stopping(
            start_post_job(
                posts.stream(), store, cleaner, job.run("posts", _FAST_TRIGGER)
            )
        )

    _append_pending_deliveries(headlines, headline_halves[:1])
    _append_pending_deliveries(posts, post_halves[:1])
    with run_headline_job() as headline_query:
        headline_query.processAllAvailable()
        with run_post_job() as post_query:
            headline_query.stop()
            _append_pending_deliveries(headlines, headline_halves)
            with run_headline_job() as restarted_headline_query:
                post_query.processAllAvailable()
                post_query.stop()
                _append_pending_deliveries(posts, post_halves)
                restarted_headline_query.processAllAvailable()
                with run_post_job() as restarted_post_query:
                    restarted_post_query.processAllAvailable()
    replaced_posts = (zeroifnull("posts_ever") - col("posts")).alias("replaced_posts")
    detailed = store.read_detailed().join(store.posts_ever(), "_id", "left")
    return detailed.select(*STORED_COLUMNS, "publisher_score", "posts", replaced_posts)


def archive_live_topics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive all raw messages from both topics using streams that start at the latest offsets.

    The last messages of each table arrive while its stream is running or during one restart. Earlier
    messages are backfilled and have no `trigger_no`. Each headline trigger reads at most one delivery.
    """
    job = _JobContext(spark, data_dir, work_dir)
    headlines = _archive_topic(
        job, "headlines", "headline_messages", files_per_trigger=1
    )
    return headlines.unionByName(_archive_topic(job, "posts", "post_messages"))


def _archive_topic(
    job: _JobContext, name: str, table: str, files_per_trigger: int | None = None
) -> DataFrame:
    topic = job.topic(name)
    archive = TopicArchive(job.inputs.spark, f"{job.output}/{name}")
    deliveries = job.backlog_and_deliveries(table)
    config = job.run(name, _FAST_TRIGGER)
    for count_at_start, count_at_stop in (
        (1, 2),
        (len(deliveries) - 1, len(deliveries)),
    ):
        _append_pending_deliveries(topic, deliveries[:count_at_start])
        with stopping(
            archive.start(
                topic.stream(LATEST, files_per_trigger, config.checkpoint), config
            )
        ) as query:
            _append_pending_deliveries(topic, deliveries[:count_at_stop])
            archive.backfill(topic.skipped(LATEST, config.checkpoint))
            query.processAllAvailable()
    return archive.read().select(lit(name).alias("topic"), "*")


def stream_clean_posts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode and clean the post topic into a table for downstream jobs."""
    job = _JobContext(spark, data_dir, work_dir)
    messages = job.inputs.spread_stream("post_messages")
    await_all(
        relays.start_post_cleaning(messages, job.inputs.cleaner, job.output, job.run())
    )
    return relays.read_clean_posts(spark, job.output)


def stream_late_post_routing(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Route each search result by post age to keep old posts out of the live feed."""
    job = _JobContext(spark, data_dir, work_dir)
    await_all(
        relays.start_post_routing(
            job.inputs.stream("post_results"), job.output, job.run()
        )
    )
    routed = relays.read_routed_posts(spark, job.output)
    return routed.select("result_id", "id", "age_seconds", "route")


def stream_new_headlines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the headline topic across polls, emitting each distinct headline once."""
    job = _JobContext(spark, data_dir, work_dir)
    messages = job.inputs.stream("headline_messages")
    await_all(monitors.start_new_headlines(messages, job.tables, job.run()))
    return job.tables.read(monitors.NEW_HEADLINES)


def stream_source_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count headlines per publisher in each 30-minute polling interval."""
    job = _JobContext(spark, data_dir, work_dir)
    messages = job.inputs.stream("headline_messages")
    await_all(monitors.start_source_counts(messages, job.tables, job.run()))
    return job.tables.read(monitors.SOURCE_COUNTS)


def stream_feed_silences(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect gaps of more than an hour in each publisher's feed."""
    job = _JobContext(spark, data_dir, work_dir)
    messages = job.inputs.stream("headline_messages")
    await_all(monitors.start_feed_silences(messages, job.tables, job.run()))
    return job.tables.read(monitors.SILENCES)


def stream_trend_activity(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each trend's observation count and maximum score over a one-hour sliding window."""
    job = _JobContext(spark, data_dir, work_dir)
    await_all(
        monitors.start_trend_activity(
            job.inputs.stream("post_results"), job.tables, job.run()
        )
    )
    return job.tables.read(monitors.TREND_ACTIVITY)


def stream_trend_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Group each trend's activity into sessions with a 30-minute inactivity gap."""
    job = _JobContext(spark, data_dir, work_dir)
    await_all(
        monitors.start_trend_sessions(
            job.inputs.stream("post_results"), job.tables, job.run()
        )
    )
    return job.tables.read(monitors.TREND_SESSIONS).drop("slot")


def stream_hourly_top_headlines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the top ten stored headlines per hour by post engagement."""
    job = _JobContext(spark, data_dir, work_dir)
    messages = job.inputs.spread_stream("post_messages")
    stored = job.inputs.read("stored_headlines")
    await_all(
        start_hourly_top(messages, stored, job.inputs.cleaner, job.tables, job.run())
    )
    return job.tables.read(HOURLY_TOP)


def stream_cross_batch_corroboration(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Corroborate each distinct headline against all headlines that arrive within 24 hours of it."""
    job = _JobContext(spark, data_dir, work_dir)
    messages = job.inputs.stream("headline_messages")
    cleaner = job.inputs.cleaner
    await_all(
        live_matching.start_cross_batch_corroboration(
            messages, cleaner, job.tables, job.run()
        )
    )
    return job.tables.read(live_matching.CORROBORATED).drop("key")


def stream_headline_post_join(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join each distinct headline to matching posts within twelve hours before or after it."""
    job = _JobContext(spark, data_dir, work_dir)
    topics = job.inputs.stream("headline_messages"), job.inputs.spread_stream(
        "post_messages"
    )
    await_all(
        live_matching.start_headline_post_join(
            *topics, job.inputs.cleaner, job.tables, job.run()
        )
    )
    return job.tables.read(live_matching.POSTS_AROUND).drop("key")
