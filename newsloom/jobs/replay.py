"""Rebuild the store from both topics, as if their batches and scoring intervals had run in time order.

No sequential replay is needed: a batch's writes do not depend on the store, and post assignment does
not depend on scores. Each text version of an `_id` gets a validity interval, all posts are matched in
one pass, and each post is assigned to the best-matching version that was valid for its scoring period.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from newsloom.functions.effects import apply_effects
from newsloom.functions.numbers import MAX_BIGINT, MIN_BIGINT, sum_or_zero
from newsloom.functions.times import period_start, to_micros
from newsloom.operators.assignment import PostMatches, match_sort_order
from newsloom.operators.corroboration import CorroborationRules, with_batch
from newsloom.operators.joins import lookup
from newsloom.operators.ordered import running_max, running_min, with_running_aggregates
from newsloom.operators.ranking import first_per_group
from newsloom.operators.scoring import (
    SCORING_INTERVAL,
    compute_daily_effects,
    aggregate_engagement,
)
from newsloom.sources.headline_store import STORED_COLUMNS
from newsloom.sources.messages import decode_headlines, decode_posts
from newsloom.workspace import materialize


def replay_topics(
    snapshot: DataFrame,
    headline_messages: DataFrame,
    post_messages: DataFrame,
    rules: CorroborationRules,
) -> DataFrame:
    """Replay both topics over `snapshot` and return the final rows with `posts` and `overwritten_posts`.

    A batch is applied at the time of its last message, before any scoring interval that starts at the
    same time. Each write replaces the whole row, so earlier posts count as overwritten.
    """
    versions = materialize(_versions(snapshot, headline_messages, rules))
    totals = aggregate_engagement(
        _assign_posts(versions, post_messages, rules), within=["period"]
    )

    latest = first_per_group(versions, ["_id"], [desc("written_at")])
    totals = lookup(
        totals.withColumnRenamed("headline_key", "_id"),
        latest.select("_id", "written_at"),
        ["_id"],
    )
    totals = materialize(totals.withColumn("lasts", col("period") >= col("written_at")))
    post_counts = totals.groupBy("_id").agg(
        sum_or_zero(when(col("lasts"), col("posts"))).alias("posts"),
        sum_or_zero(when(~col("lasts"), col("posts"))).alias("overwritten_posts"),
    )
    daily_effects = compute_daily_effects(
        totals.filter("lasts").withColumn("compounding", lit(True)), ["_id"]
    )
    effects = daily_effects.groupBy("_id").agg(
        sort_array(collect_list("day")).alias("days")
    )
    scored = latest.join(post_counts, "_id", "left").join(effects, "_id", "left")
    return scored.withColumn("score", apply_effects("score", "days.effect")).select(
        *STORED_COLUMNS,
        *[zeroifnull(name).alias(name) for name in ("posts", "overwritten_posts")]
    )


def _versions(
    snapshot: DataFrame, messages: DataFrame, rules: CorroborationRules
) -> DataFrame:
    """Return every row version in the store's history, with its `written_at` timestamp."""
    batch_times = (
        with_batch(messages)
        .groupBy("batch")
        .agg(to_micros(F.max("sent_at")).alias("written_at"))
    )
    writes = lookup(
        rules.writes(with_batch(decode_headlines(messages))), batch_times, ["batch"]
    )
    deduplicated = first_per_group(writes, ["_id", "written_at"], [desc("batch")]).drop(
        "batch"
    )
    return deduplicated.unionByName(
        snapshot.select(*STORED_COLUMNS, lit(MIN_BIGINT).alias("written_at"))
    )


def _assign_posts(
    versions: DataFrame, messages: DataFrame, rules: CorroborationRules
) -> DataFrame:
    """Return the top-ranked message and `headline_key` for each post and scoring `period`."""
    posts = decode_posts(messages).withColumn(
        "period", to_micros(period_start("sent_at", SCORING_INTERVAL))
    )
    intervals = _build_validity_intervals(versions).select(
        struct("_id", "written_at", "replaced_at").alias("_id"), "text"
    )
    matches = PostMatches.find(
        posts.drop("sent_at"), materialize(intervals), rules.cleaner
    )
    pairs = replace(
        matches, headlines=_drop_shadowed_versions(matches.headlines)
    ).pairs("period", "post_id", "msg_offset", "score")
    valid_pairs = pairs.filter(
        "period >= headline_key.written_at AND period < headline_key.replaced_at"
    )
    candidates = valid_pairs.withColumn("headline_key", col("headline_key._id"))
    return first_per_group(candidates, ["period", "post_id"], match_sort_order())


def _build_validity_intervals(versions: DataFrame) -> DataFrame:
    """Return each text version of an `_id` with its validity interval [`written_at`, `replaced_at`)."""
    texts = versions.select("_id", "written_at", "text")
    previous = running_max(struct("written_at", "text"))
    changes = with_running_aggregates(
        texts, ["_id"], ["written_at"], previous=previous
    ).filter("previous IS NULL OR NOT previous.text <=> text")
    with_sort_key = changes.drop("previous").withColumn(
        "backwards", bitwise_not("written_at")
    )
    intervals = with_running_aggregates(
        with_sort_key, ["_id"], ["backwards"], replaced_at=running_min("written_at")
    )
    return intervals.withColumn("replaced_at", coalesce("replaced_at", lit(MAX_BIGINT)))


def _drop_shadowed_versions(headlines: DataFrame) -> DataFrame:
    """Drop versions always outranked by an earlier, still-current one with the same vector and a smaller key."""
    versions = headlines.select("vector", "headline_key", "headline_key.*")
    min_current_id = running_min(when(col("replaced_at") == MAX_BIGINT, col("_id")))
    ranked = with_running_aggregates(
        versions, ["vector"], ["written_at", "_id"], keeper=min_current_id
    )
    return ranked.filter("keeper IS NULL OR _id < keeper").select(
        "vector", "headline_key"
    )
