"""Bulk maintenance and backup jobs for the headline store."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from newsloom.functions.text import TextCleaner
from newsloom.functions.times import DAY, parse_publication_time, to_micros
from newsloom.jobs.tally import (
    TOTALS,
    AffectedTotals,
    rescore,
    prune_removed_headlines,
    with_headline_revision,
)
from newsloom.operators.assignment import PostMatches
from newsloom.operators.ranking import first_per_group
from newsloom.operators.scoring import aggregate_engagement
from newsloom.operators.terms import filter_usable_rows
from newsloom.sources.headline_store import (
    HEADLINES,
    STORED_COLUMNS,
    HeadlineStore,
    with_revision,
)
from newsloom.sources.messages import decode_headlines, decode_posts
from newsloom.sources.table_set import Table, Transaction
from newsloom.sources.tables import STORED_SCHEMA
from newsloom.streaming.headline_job import retire_writes

EXPIRED = Table("expired", f"{STORED_SCHEMA}, revision bigint", key=("_id", "revision"))


def bulk_load(store: HeadlineStore, messages: DataFrame, cleaner: TextCleaner) -> None:
    """Upsert the latest usable headline message for each `_id`, skipping corroboration."""
    latest = first_per_group(
        filter_usable_rows(decode_headlines(messages)), ["_id"], [desc("msg_offset")]
    )
    cleaned = latest.withColumns(
        {"original_text": col("text"), "text": cleaner.last_piece("text")}
    )
    store.content.commit(
        lambda txn: txn.upsert(HEADLINES, with_revision(cleaned, "msg_offset"))
    )


def apply_backlog(
    store: HeadlineStore, messages: DataFrame, cleaner: TextCleaner, name: str
) -> bool:
    """Score post `messages` as one compounding step. Return False if backlog `name` was already applied."""
    job = f"backlog {name}"
    return store.engagement.commit(
        lambda txn: add_backlog(txn, store, messages, cleaner, job), writer=job
    )


def add_backlog(
    txn: Transaction,
    store: HeadlineStore,
    messages: DataFrame,
    cleaner: TextCleaner,
    job: str,
) -> None:
    """Record `messages` as one scoring step of `job`, timestamped with the latest message."""
    headlines = store.content.read(HEADLINES)
    assignments = PostMatches.find(
        decode_posts(messages), headlines, cleaner
    ).assigned()
    step_columns = {
        "period": messages.agg(to_micros(F.max("sent_at"))).scalar(),
        "job": lit(job),
        "compounding": lit(True),
    }
    totals = with_headline_revision(
        aggregate_engagement(assignments), headlines
    ).withColumns(step_columns)
    rescore(txn, AffectedTotals(txn.upsert(TOTALS, totals)))


def expire(store: HeadlineStore, retention_days: int = 30) -> None:
    """Move headlines published more than `retention_days` before the latest one to `EXPIRED`.

    Expired rows keep their final score. Their write history and engagement state are cleaned up.
    """
    published_at = to_micros(parse_publication_time(col("_id"), col("source")))

    def archive_expired(txn: Transaction) -> None:
        headlines = txn.read(HEADLINES)
        max_published_at = headlines.agg(F.max(published_at)).first()[0]
        if max_published_at is None:
            return
        is_expired = coalesce(
            published_at < max_published_at - retention_days * DAY, lit(False)
        )
        txn.upsert(EXPIRED, store.with_engagement(headlines.filter(is_expired)))
        txn.replace(HEADLINES, headlines.filter(~is_expired))
        retire_writes(txn)

    store.content.commit(archive_expired)
    store.engagement.commit(
        lambda txn: prune_removed_headlines(txn, store.content.read(HEADLINES))
    )


def read_documents(
    spark: SparkSession,
    path: str | None,
    connector: str = "json",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read stored headlines from any Spark data source, failing on malformed documents."""
    reader = (
        spark.read.format(connector).schema(STORED_SCHEMA).option("mode", "FAILFAST")
    )
    return reader.options(**(options or {})).load(path)


def export_documents(headlines: DataFrame, output_dir: str) -> DataFrame:
    """Export JSON Lines to a new `output_dir`, then read the export back, verify its ids and return it."""
    headlines.select(*STORED_COLUMNS).write.json(output_dir, ignoreNullFields=False)
    restored = read_documents(headlines.sparkSession, output_dir)
    ids = headlines.select("_id", lit(1).alias("balance")).union(
        restored.select("_id", lit(-1))
    )
    mismatched_ids = (
        ids.groupBy("_id").agg(F.sum("balance").alias("balance")).filter("balance != 0")
    )
    if not mismatched_ids.isEmpty():
        raise RuntimeError(f"The export in {output_dir} loses or repeats headlines")
    return restored
