"""Batch queries on the headline store. New stores are seeded from the `stored_headlines` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, isnull, lit, when

from newsloom.functions.times import parse_publication_time
from newsloom.jobs import audit, store_upkeep
from newsloom.jobs.rebuild import rebuild_store
from newsloom.jobs.replay import replay_topics
from newsloom.operators import headline_history
from newsloom.operators.corroboration import CorroborationRules, with_batch
from newsloom.plans.inputs import open_seeded_store
from newsloom.sources.headline_store import STORED_COLUMNS, HeadlineStore
from newsloom.sources.messages import decode_headlines
from newsloom.sources.tables import Tables
from newsloom.workspace import materialize, new_scratch_path


def captures_to_scored_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the store from raw captures: publish messages, corroborate headlines, then score posts."""
    return rebuild_store(
        Tables(spark, data_dir), work_dir or new_scratch_path(spark, "rebuild")
    ).read()


def replay_topics_in_time_order(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recover the store by replaying both topics, with point-in-time matching of posts to stored headlines.

    The new store in `work_dir` is written atomically, so a failed run is safe to retry.
    """
    tables = Tables(spark, data_dir)
    topics = tables.spread("headline_messages"), tables.spread("post_messages")
    replayed = materialize(
        replay_topics(
            tables.read("stored_headlines"), *topics, CorroborationRules(tables.cleaner)
        )
    )
    store = HeadlineStore(spark, work_dir or new_scratch_path(spark, "store"))
    store.seed(replayed)
    return store.read().join(
        replayed.select("_id", "posts", "overwritten_posts"), "_id"
    )


def rescore_store_once(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the entire post topic as a single backlog and return the rescored store."""
    tables = Tables(spark, data_dir)
    store = _open_seeded_store(tables, work_dir)
    store_upkeep.apply_backlog(
        store, tables.spread("post_messages"), tables.cleaner, "post_messages"
    )
    return store.read_detailed().select(*STORED_COLUMNS, "posts")


def upsert_headline_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Bulk upsert the headline topic into the store and label each row as inserted, kept or replaced."""
    tables = Tables(spark, data_dir)
    store = _open_seeded_store(tables, work_dir)
    store_upkeep.bulk_load(store, tables.spread("headline_messages"), tables.cleaner)
    seeded = store.seeded().select("_id", col("revision").alias("old_revision"))
    action = (
        when(isnull("old_revision"), "inserted")
        .when(col("old_revision") == col("revision"), "kept")
        .otherwise("replaced")
    )
    loaded = store.read_detailed().join(seeded, "_id", "left")
    return loaded.select(*STORED_COLUMNS, action.alias("action"))


def store_change_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return the store's change feed, a table that can be read by headline batch."""
    tables = Tables(spark, data_dir)
    output_dir = work_dir or new_scratch_path(spark, "changes")
    headlines = with_batch(decode_headlines(tables.spread("headline_messages")))
    writes = CorroborationRules(tables.cleaner).writes(headlines)
    changes = headline_history.build_change_feed(
        tables.read("stored_headlines"), writes
    )
    audit.write_change_feed(changes, output_dir)
    return audit.read_change_feed(spark, output_dir)


def store_document_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the store as JSON documents and read them back, flagging incomplete documents."""
    stored = Tables(spark, data_dir).read("stored_headlines")
    restored = store_upkeep.export_documents(
        stored, work_dir or new_scratch_path(spark, "export")
    )
    null_flags = array(*[isnull(name) for name in STORED_COLUMNS])
    return restored.withColumn("complete", ~array_contains(null_flags, True))


def expire_stored_headlines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Move headlines older than 30 days out of the store and return both expired and retained rows."""
    store = _open_seeded_store(Tables(spark, data_dir), work_dir)
    store_upkeep.expire(store)
    expired = store.content.read(store_upkeep.EXPIRED).select(
        "_id", "source", lit(True)
    )
    headlines = (
        store.read().select("_id", "source", lit(False).alias("expired")).union(expired)
    )
    published_at = parse_publication_time(col("_id"), col("source"))
    return headlines.select("_id", published_at.alias("published_at"), "expired")


def headline_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key collisions that would cause distinct headlines to overwrite each other."""
    headlines = decode_headlines(Tables(spark, data_dir).spread("headline_messages"))
    return headline_history.find_key_collisions(headlines)


def headline_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct headline as stored, overwritten or never written by the headline job."""
    tables = Tables(spark, data_dir)
    headlines = with_batch(decode_headlines(tables.spread("headline_messages")))
    return headline_history.classify_write_outcomes(
        headlines, CorroborationRules(tables.cleaner).writes(headlines)
    )


def headline_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline revision history of search API articles, the only ones with their own IDs."""
    headlines = decode_headlines(Tables(spark, data_dir).spread("headline_messages"))
    return headline_history.build_revision_history(
        headlines.filter(col("source") == "search")
    )


def _open_seeded_store(tables: Tables, store_dir: str | None) -> HeadlineStore:
    return open_seeded_store(
        tables, store_dir or new_scratch_path(tables.spark, "store")
    )
