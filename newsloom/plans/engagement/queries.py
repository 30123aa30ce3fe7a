"""Queries that attribute posts and their engagement to headlines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from newsloom.functions.numbers import floor_div
from newsloom.functions.times import SECOND, period_start
from newsloom.operators import engagement_reports
from newsloom.operators.approximate import find_approximate_post_matches
from newsloom.operators.assignment import PostMatches, make_lowercase_tokenizer
from newsloom.operators.joins import lookup
from newsloom.operators.scoring import (
    SCORING_INTERVAL,
    aggregate_engagement,
    replay_steps,
)
from newsloom.plans.inputs import (
    load_archive_bags,
    assign_posts_to_preceding_headlines,
    match_topic_posts,
    load_topic_posts,
)
from newsloom.sources.tables import Tables
from newsloom.workspace import materialize

_INTERVAL_COLUMN = "round_start"


def headline_post_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matching pairs of post messages and stored headlines."""
    pairs = match_topic_posts(Tables(spark, data_dir)).pairs("msg_offset", "post_id")
    return pairs.select("msg_offset", "headline_key", "post_id", "similarity")


def assign_posts_to_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct post to its most similar stored headline."""
    assigned = match_topic_posts(Tables(spark, data_dir)).assigned()
    return assigned.select(
        "post_id", "headline_key", "similarity", "msg_offset", "sent_at", "score"
    )


def assign_posts_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign posts as in `assign_posts_to_headlines`, using case-insensitive matching."""
    tables = Tables(spark, data_dir)
    matches = PostMatches.find(
        load_topic_posts(tables),
        tables.read("stored_headlines"),
        tables.cleaner,
        tokenizer=make_lowercase_tokenizer(tables.cleaner),
    )
    return matches.assigned().select("post_id", "headline_key", "similarity", "score")


def approx_post_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign posts to headlines by cheaper approximate matching, which may miss a post or its best match."""
    tables = Tables(spark, data_dir)
    matches = find_approximate_post_matches(
        load_topic_posts(tables), tables.read("stored_headlines"), tables.cleaner
    )
    return matches.assigned().select(
        "post_id", "msg_offset", "headline_key", "similarity"
    )


def assign_posts_to_recent_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collected post's most similar archived headline from the prior 24 hours, and the delay."""
    tables = Tables(spark, data_dir)
    assigned = assign_posts_to_preceding_headlines(
        tables, load_archive_bags(tables, "seen_at")
    )
    delay = floor_div(col("delay"), SECOND).alias("delay_seconds")
    return assigned.select("id", "headline_id", "similarity", delay, "score")


def headlines_without_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored headlines with no assigned posts, counting matching posts assigned to other headlines."""
    tables = Tables(spark, data_dir)
    unassigned = engagement_reports.find_headlines_without_posts(
        tables.read("stored_headlines"), match_topic_posts(tables)
    )
    return unassigned.select("_id", "original_text", "score", "source", "lost_posts")


def headline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 headlines by publisher score plus post engagement."""
    tables = Tables(spark, data_dir)
    assigned = match_topic_posts(tables).assigned()
    return engagement_reports.build_leaderboard(
        tables.read("stored_headlines"), assigned
    )


def decayed_headline_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 headlines as of the latest message, decaying engagement with a six-hour half-life."""
    tables = Tables(spark, data_dir)
    as_of = tables.read("post_messages").agg(F.max("sent_at")).scalar()
    assigned = match_topic_posts(tables).assigned()
    return engagement_reports.rank_by_decayed_engagement(
        tables.read("stored_headlines"), assigned, as_of
    )


def category_engagement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement by publisher and category, with subtotals."""
    tables = Tables(spark, data_dir)
    assigned = assign_posts_to_preceding_headlines(
        tables, load_archive_bags(tables, "seen_at")
    )
    return engagement_reports.rollup_category_totals(
        tables.read("headline_archive"), assigned
    )


def score_feedback_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the post job and return each headline's score after every two-second interval in which it had posts."""
    tables = Tables(spark, data_dir)
    assigned = _match_posts_per_interval(tables).assigned(within=[_INTERVAL_COLUMN])
    initial_scores = (
        tables.read("stored_headlines")
        .select("_id", "score")
        .toDF("headline_key", "opening_score")
    )
    steps = lookup(
        aggregate_engagement(assigned, within=[_INTERVAL_COLUMN]),
        initial_scores,
        ["headline_key"],
    )
    history = replay_steps(
        steps.withColumn("compounding", lit(True)), order=[_INTERVAL_COLUMN]
    )
    return history.select(
        "headline_key", _INTERVAL_COLUMN, "posts", "engagement", "score", "clamped"
    )


def resent_post_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each headline's deduplicated posts and engagement with the post job's totals including resends."""
    return engagement_reports.compute_resend_inflation(
        _match_posts_per_interval(Tables(spark, data_dir)), _INTERVAL_COLUMN
    )


def _match_posts_per_interval(tables: Tables) -> PostMatches:
    """Match posts as in `match_topic_posts`, adding the start of each post's scoring interval."""
    posts = load_topic_posts(tables).withColumn(
        _INTERVAL_COLUMN, period_start("sent_at", SCORING_INTERVAL)
    )
    return PostMatches.find(posts, tables.read("stored_headlines"), tables.cleaner)
