"""Track changes to each headline key over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from newsloom.functions.numbers import MIN_BIGINT
from newsloom.operators.joins import lookup
from newsloom.operators.ordered import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from newsloom.operators.ranking import first_per_group
from newsloom.workspace import materialize

_VALUE_COLUMNS = ["original_text", "text", "score", "source"]


def find_key_collisions(headlines: DataFrame) -> DataFrame:
    """Return the keys shared by different headlines in the decoded messages."""
    variants = headlines.groupBy("_id", "source", "text").agg(
        count("*").alias("messages"), F.max("msg_offset").alias("last_offset")
    )
    key_stats = variants.groupBy("_id").agg(
        F.sum("messages").alias("messages"),
        count("*").alias("variants"),
        count_distinct("source").alias("sources"),
        max_by("text", "last_offset").alias("last_text"),
    )
    return key_stats.filter(col("variants") > 1)


def build_revision_history(headlines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per key and run of identical texts, with its validity period."""
    order = ["sent_at", "msg_offset"]
    messages = headlines.select("_id", *order, "text")
    messages = with_running_aggregates(
        messages, ["_id"], order, last=running_max(struct(*order, "text"))
    )
    text_changed = (~col("text").eqNullSafe(col("last.text"))).cast("int")
    messages = messages.withColumn("reworded", text_changed).drop("last")
    messages = with_running_aggregates(
        messages, ["_id"], order, rewordings=running_sum("reworded")
    )

    version = (col("rewordings") + col("reworded")).cast("int").alias("version")
    revisions = messages.groupBy("_id", version, "text").agg(
        count("*").alias("messages"), F.min("sent_at").alias("valid_from")
    )
    revisions = revisions.withColumn("backwards", -col("version"))
    history = with_running_aggregates(
        revisions, ["_id"], ["backwards"], valid_to=running_min("valid_from")
    )
    return history.drop("backwards")


def classify_write_outcomes(headlines: DataFrame, writes: DataFrame) -> DataFrame:
    """Count each distinct headline's `messages` and the `batches` that wrote it, and classify its outcome.

    `fate` is "stored", "overwritten" by another headline with the same _id, or "unwritten": merged into
    another publisher's headline, dropped by an _id collision, beyond the cap or from an unknown source.
    """
    key_columns = ["_id", "source", "text"]
    written = writes.selectExpr("_id", "source", "original_text AS text", "batch")
    events = headlines.select(*key_columns).unionByName(
        written, allowMissingColumns=True
    )
    counts = events.groupBy(*key_columns).agg(
        count_if(isnull("batch")).alias("messages"),
        count("batch").alias("batches"),
        F.max("batch").alias("last_batch"),
    )
    counts = materialize(counts)
    latest_batches = counts.groupBy("_id").agg(
        F.max("last_batch").alias("winning_batch")
    )
    outcome = (
        when(col("batches") == 0, "unwritten")
        .when(col("last_batch") < col("winning_batch"), "overwritten")
        .otherwise("stored")
    )
    return lookup(counts, latest_batches, ["_id"]).select(
        *key_columns, "messages", "batches", outcome.alias("fate")
    )


def build_change_feed(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the `writes` of successive batches that changed the store, with the previous values."""
    df = writes.unionByName(stored.withColumn("batch", lit(MIN_BIGINT)))
    df = with_running_aggregates(
        df, ["_id"], ["batch"], old=running_max(struct("batch", *_VALUE_COLUMNS))
    )
    old = col("old")
    is_changed = ~struct(*_VALUE_COLUMNS).eqNullSafe(old.dropFields("batch"))
    return df.filter((col("batch") != MIN_BIGINT) & is_changed).select(
        "batch",
        "_id",
        when(old.isNull(), "insert").otherwise("update").alias("change"),
        *_VALUE_COLUMNS,
        old["original_text"].alias("old_original_text"),
        old["score"].alias("old_score"),
    )


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return `stored` with a change feed upserted. Filter `changes` by batch to get an earlier snapshot."""
    latest = first_per_group(changes, ["_id"], [desc("batch")]).select(
        "_id", *_VALUE_COLUMNS
    )
    return stored.join(latest, "_id", "left_anti").unionByName(latest)
