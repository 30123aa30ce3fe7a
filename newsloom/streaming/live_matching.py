"""Streams that match headlines against headlines or posts in a time window, across micro-batches.

A stream-stream join cannot do this: it requires equality join keys, and cannot retract a result
when a late message changes a headline's earliest timestamp. The rows seen so far are persisted in
tables instead. Each micro-batch identifies the headlines it may have affected and recomputes only
their counts, using the nearby daily partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    isnull,
    lit,
    sequence,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions.json_text import serialize_document
from newsloom.functions.numbers import floor_div
from newsloom.functions.text import TextCleaner
from newsloom.functions.times import DAY, HOUR, from_micros, to_micros
from newsloom.functions.vectors import digest
from newsloom.operators.assignment import POST_THRESHOLD
from newsloom.operators.corroboration import HEADLINE_THRESHOLD
from newsloom.operators.terms import with_bag
from newsloom.operators.timed_matches import (
    count_cross_source_matches,
    count_posts_around,
    filter_match_candidates,
)
from newsloom.sources.messages import PUBLISHER_SCORE, decode_headlines, decode_posts
from newsloom.sources.table_set import Table, TableSet, Transaction
from newsloom.streaming.runner import StreamRunConfig
from newsloom.workspace import materialize

_HEADLINE_SCHEMA = "key binary, _id string, source string, text string"
_TIMED_BAG_SCHEMA = "at bigint, bag string, vector binary"

CORROBORATED = Table(
    "corroborated", f"{_HEADLINE_SCHEMA}, matches bigint, score bigint", key=("key",)
)
POSTS_AROUND = Table(
    "posts_around",
    f"{_HEADLINE_SCHEMA}, first_sent_at timestamp_ntz, posts_before bigint, posts_after bigint",
    key=("key",),
)
_DAILY_PARTITIONING = ("at", DAY)
_HEADLINES = Table(
    "headlines",
    f"{_HEADLINE_SCHEMA}, {_TIMED_BAG_SCHEMA}",
    ("at", "key"),
    _DAILY_PARTITIONING,
)
_POSTS = Table(
    "posts",
    f"msg_offset bigint, post_id string, {_TIMED_BAG_SCHEMA}",
    ("at", "msg_offset"),
    _DAILY_PARTITIONING,
)


def start_cross_batch_corroboration(
    messages: DataFrame,
    cleaner: TextCleaner,
    tables: TableSet,
    run_config: StreamRunConfig,
    span: int = DAY,
) -> StreamingQuery:
    """Maintain `CORROBORATED`: each distinct headline, scored by its cross-source matches within `span`."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        upserted, superseded = _upsert_headlines(txn, batch_df, cleaner)
        affected = _find_affected_headlines(
            txn, upserted, upserted.union(superseded), HEADLINE_THRESHOLD, span
        )
        candidates = _read_nearby_partitions(txn, _HEADLINES, affected, span)
        counts = count_cross_source_matches(
            affected, candidates, HEADLINE_THRESHOLD, span
        )
        score_columns = {
            "matches": zeroifnull("matches"),
            "score": (zeroifnull("sources") + 1) * PUBLISHER_SCORE,
        }
        txn.upsert(
            CORROBORATED,
            affected.join(counts, "key", "left").withColumns(score_columns),
        )

    return run_config.start_commits(messages, tables, process_batch)


def start_headline_post_join(
    headline_messages: DataFrame,
    post_messages: DataFrame,
    cleaner: TextCleaner,
    tables: TableSet,
    run_config: StreamRunConfig,
    span: int = 12 * HOUR,
) -> StreamingQuery:
    """Maintain `POSTS_AROUND`: counts of matching posts within `span` of each distinct headline."""
    messages = headline_messages.withColumn("is_post", lit(False)).unionByName(
        post_messages.withColumn("is_post", lit(True))
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        upserted, _ = _upsert_headlines(txn, batch_df.filter(~col("is_post")), cleaner)
        posts = with_bag(
            decode_posts(batch_df.filter("is_post")), cleaner.tokens("text")
        )
        posts = posts.withColumns({"post_id": col("_id"), "at": to_micros("sent_at")})
        affected = _find_affected_headlines(
            txn, upserted, txn.upsert(_POSTS, posts), POST_THRESHOLD, span
        )
        nearby_posts = _read_nearby_partitions(txn, _POSTS, affected, span)
        counts = count_posts_around(affected, nearby_posts, POST_THRESHOLD, span)
        txn.upsert(
            POSTS_AROUND, counts.withColumn("first_sent_at", from_micros(col("at")))
        )

    return run_config.start_commits(messages, tables, process_batch)


def _upsert_headlines(
    txn: Transaction, messages: DataFrame, cleaner: TextCleaner
) -> tuple[DataFrame, DataFrame]:
    """Upsert headlines that are new or predate their stored row; return the upserted and superseded rows."""
    key_columns = ["_id", "source", "text"]
    earliest = decode_headlines(messages).groupBy(*key_columns)
    key = digest(serialize_document(*key_columns))
    earliest = earliest.agg(key.alias("key"), F.min(to_micros("sent_at")).alias("at"))
    existing = txn.read(_HEADLINES, among=earliest.select("key"))
    joined = earliest.join(
        existing.select("key", col("at").alias("known_at")), "key", "left"
    )
    updates = joined.filter(isnull("known_at") | (col("at") < col("known_at")))
    updates = materialize(with_bag(updates, cleaner.tokens("text")))
    superseded = updates.filter("known_at IS NOT NULL").withColumn(
        "at", col("known_at")
    )
    return txn.upsert(_HEADLINES, updates, delete=superseded), superseded.select(
        *_HEADLINES.fields.names
    )


def _find_affected_headlines(
    txn: Transaction,
    upserted: DataFrame,
    changed_rows: DataFrame,
    threshold: float,
    span: int,
) -> DataFrame:
    """Return the `upserted` headlines plus stored headlines whose counts `changed_rows` may affect."""
    if not txn.before.has(_HEADLINES):
        return upserted
    existing = _read_nearby_partitions(txn, _HEADLINES, changed_rows, span).join(
        upserted, "key", "left_anti"
    )
    candidates = filter_match_candidates(
        materialize(existing), changed_rows, threshold, span
    )
    return materialize(upserted.unionByName(candidates))


def _read_nearby_partitions(
    txn: Transaction, table: Table, df: DataFrame, span: int
) -> DataFrame:
    """Read the rows of `table` that may be within `span` of `df`, pruning all other daily partitions."""
    days = sequence(floor_div(col("at") - span, DAY), floor_div(col("at") + span, DAY))
    nearby_days = df.select("at", explode(days).alias("day"))
    days, start, end = nearby_days.agg(
        collect_set("day"), F.min("at") - span, F.max("at") + span
    ).first()
    return txn.within(days).read(table).filter(col("at").between(lit(start), lit(end)))
