"""Streaming aggregations that monitor feeds and trends.

Rows can arrive days late and must still be counted, so these streams set no watermark. They
aggregate in Spark's state store and upsert only the groups that changed in each micro-batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lead,
    lit,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions.engagement import post_score
from newsloom.functions.times import HOUR, MINUTE, period_start, to_micros
from newsloom.operators.corroboration import PUBLISHERS
from newsloom.operators.joins import lookup
from newsloom.sources.messages import decode_headlines
from newsloom.sources.table_set import Table, TableSet, Transaction
from newsloom.streaming.repeats import deduplicate_stream
from newsloom.streaming.runner import StreamRunConfig
from newsloom.workspace import materialize

NEW_HEADLINES = Table(
    "new_headlines",
    "_id string, source string, text string, first_sent_at timestamp_ntz",
    key=("_id", "source", "text"),
)
SOURCE_COUNTS = Table(
    "source_counts",
    "window_start timestamp_ntz, source string, headlines bigint, last_sent_at timestamp_ntz",
    key=("window_start", "source"),
)
SILENCES = Table(
    "silences",
    "source string, silent_from timestamp_ntz, silent_until timestamp_ntz",
    key=("source", "silent_from"),
)
TREND_ACTIVITY = Table(
    "trend_activity",
    "window_start timestamp_ntz, trend string, sightings bigint, max_score bigint",
    key=("window_start", "trend"),
)
TREND_SESSIONS = Table(
    "trend_sessions",
    """trend string, slot timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz,
    sightings bigint, posts bigint""",
    key=("trend", "slot"),
)

_SLOT_SCHEMA = "slot timestamp_ntz, first_at timestamp_ntz, last_at timestamp_ntz"
_SOURCE_SLOTS = Table(
    "source_slots", f"source string, {_SLOT_SCHEMA}", key=("source", "slot")
)
_TREND_SLOTS = Table(
    "trend_slots", f"trend string, {_SLOT_SCHEMA}", key=("trend", "slot")
)
_POST_SLOTS = Table(
    "post_slots",
    f"trend string, id bigint, sightings bigint, {_SLOT_SCHEMA}",
    key=("trend", "slot", "id"),
)


def start_new_headlines(
    messages: DataFrame, tables: TableSet, run_config: StreamRunConfig
) -> StreamingQuery:
    """Maintain `NEW_HEADLINES`: one row per distinct headline, with the time it was first sent."""
    grouped = decode_headlines(messages).groupBy(*NEW_HEADLINES.key)
    earliest = grouped.agg(F.min("sent_at").alias("first_sent_at"))
    return run_config.start_upserts(earliest, tables, NEW_HEADLINES)


def start_source_counts(
    messages: DataFrame, tables: TableSet, run_config: StreamRunConfig
) -> StreamingQuery:
    """Maintain `SOURCE_COUNTS`: headline counts per source and 30-minute tumbling window."""
    windows = decode_headlines(messages).groupBy(
        window("sent_at", "30 minutes"), "source"
    )
    counts = windows.agg(
        count("*").alias("headlines"), F.max("sent_at").alias("last_sent_at")
    )
    return run_config.start_upserts(_with_window_start(counts), tables, SOURCE_COUNTS)


def start_trend_activity(
    results: DataFrame, tables: TableSet, run_config: StreamRunConfig
) -> StreamingQuery:
    """Maintain `TREND_ACTIVITY`: sightings per trend in one-hour windows sliding every 15 minutes."""
    sightings = results.select(
        "result_id", "trend", "polled_at", post_score().alias("score")
    )
    activity = (
        deduplicate_stream(sightings, "result_id")
        .groupBy(window("polled_at", "1 hour", "15 minutes"), "trend")
        .agg(count("*").alias("sightings"), F.max("score").alias("max_score"))
    )
    return run_config.start_upserts(
        _with_window_start(activity), tables, TREND_ACTIVITY
    )


def start_feed_silences(
    messages: DataFrame,
    tables: TableSet,
    run_config: StreamRunConfig,
    publishers: Sequence[str] = PUBLISHERS,
    max_gap: int = HOUR,
) -> StreamingQuery:
    """Maintain `SILENCES`: gaps longer than `max_gap` between a publisher's messages.

    No such gap fits inside a time slot of length `max_gap`, so only each slot's first and last
    timestamps are stored and sorted: by default 24 rows per publisher per day, regardless of volume.
    """
    headlines = decode_headlines(messages).filter(col("source").isin(*publishers))
    slots = headlines.groupBy(
        "source", period_start("sent_at", max_gap).alias("slot")
    ).agg(F.min("sent_at").alias("first_at"), F.max("sent_at").alias("last_at"))

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.upsert(_SOURCE_SLOTS, batch_df)
        slot_bounds = txn.read(_SOURCE_SLOTS)
        resumed_at = lead("first_at").over(Window.partitionBy("source").orderBy("slot"))
        gaps = slot_bounds.select("source", "last_at", resumed_at).toDF(
            *SILENCES.fields.names
        )
        gap_end = coalesce("silent_until", slot_bounds.agg(F.max("last_at")).scalar())
        txn.replace(
            SILENCES,
            gaps.filter(to_micros(gap_end) - to_micros("silent_from") > max_gap),
        )

    return run_config.start_commits(slots, tables, process_batch)


def start_trend_sessions(
    results: DataFrame,
    tables: TableSet,
    run_config: StreamRunConfig,
    gap: int = 30 * MINUTE,
) -> StreamingQuery:
    """Maintain `TREND_SESSIONS`: each trend's sessions, separated by more than `gap` of inactivity.

    Spark's session windows would hold a session's distinct posts in one state row and one task.
    Instead, sightings are aggregated per post and time slot of length `gap`. Sessions consist of
    whole slots, and only those affected by a micro-batch are recomputed.
    """
    post_slots = (
        deduplicate_stream(
            results.select("result_id", "trend", "id", "polled_at"), "result_id"
        )
        .groupBy("trend", period_start("polled_at", gap).alias("slot"), "id")
        .agg(
            count("*").alias("sightings"),
            F.min("polled_at").alias("first_at"),
            F.max("polled_at").alias("last_at"),
        )
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        updated_slots = _extend_trend_slots(txn, txn.upsert(_POST_SLOTS, batch_df))
        slots = materialize(_find_affected_session_slots(txn, updated_slots, gap))
        posts = txn.read(_POST_SLOTS, among=slots.select(*_TREND_SLOTS.key))
        sessions = lookup(posts, slots, _TREND_SLOTS.key).groupBy(
            "trend", col("burst").alias("slot")
        )
        sessions = sessions.agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("sightings").alias("sightings"),
            count_distinct("id").alias("posts"),
        )
        # A session is keyed by its first slot; sessions that began at its other slots were merged into it.
        txn.upsert(TREND_SESSIONS, sessions, delete=slots)

    return run_config.start_commits(post_slots, tables, process_batch)


def _extend_trend_slots(txn: Transaction, post_slots: DataFrame) -> DataFrame:
    """Extend the time bounds of the trend slots to cover `post_slots`, and return the updated slots."""
    existing = txn.read(_TREND_SLOTS, among=post_slots.select(*_TREND_SLOTS.key))
    slot_bounds = (
        post_slots.select(*existing.columns).union(existing).groupBy(*_TREND_SLOTS.key)
    )
    slot_bounds = slot_bounds.agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    return txn.upsert(_TREND_SLOTS, slot_bounds)


def _find_affected_session_slots(
    txn: Transaction, updated_slots: DataFrame, gap: int
) -> DataFrame:
    """Return all slots of the sessions containing `updated_slots`; `burst` is the session's first slot.

    The window functions sort only slots: by default at most 48 per trend per day, regardless of volume.
    """
    slots = txn.read(_TREND_SLOTS, among=updated_slots.select("trend")).join(
        updated_slots.select(*_TREND_SLOTS.key, lit(True).alias("touched")),
        list(_TREND_SLOTS.key),
        "left",
    )
    trend_window = Window.partitionBy("trend").orderBy("slot")
    idle_micros = to_micros("first_at") - to_micros(lag("last_at").over(trend_window))
    with_starts = slots.withColumn(
        "opens", when(coalesce(idle_micros > gap, lit(True)), col("slot"))
    )
    sessionized = with_starts.withColumn(
        "burst", F.max("opens").over(trend_window)
    ).withColumn("touched", F.max("touched").over(Window.partitionBy("trend", "burst")))
    return sessionized.filter("touched").select(*_TREND_SLOTS.key, "burst")


def _with_window_start(df: DataFrame) -> DataFrame:
    return df.withColumn("window_start", col("window.start"))
