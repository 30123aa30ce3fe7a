"""Corroboration of headlines across publishers."""

from pyspark.sql import DataFrame, SparkSession
from newsloom.operators import match_reports
from newsloom.operators.approximate import find_approximate_matches
from newsloom.operators.corroboration import CorroborationRules, with_batch
from newsloom.operators.matches import Matches
from newsloom.operators.terms import hash_bag_tokens
from newsloom.plans.inputs import load_archive_bags
from newsloom.sources.messages import decode_headlines
from newsloom.sources.tables import Tables
from newsloom.workspace import materialize

SWEEP_PERCENTS = (25, 30, 40, 50, 60, 70, 80, 90)


def corroborate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the headline job, returning the top 350 corroborated rows per 500-message batch."""
    tables = Tables(spark, data_dir)
    headlines = with_batch(decode_headlines(tables.spread("headline_messages")))
    return CorroborationRules(tables.cleaner).rows(headlines)


def publisher_similarity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of archived headlines from different sources with cosine similarity above 0.3."""
    return Matches.find(load_archive_bags(Tables(spark, data_dir))).pairs()


def corroborate_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each archived headline once by the number of publishers covering its story."""
    support = Matches.find(load_archive_bags(Tables(spark, data_dir))).support()
    return support.select(
        "headline_id", "source", "matches", "publishers", "score", "best_match_id"
    )


def uncorroborated_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headlines that no other publisher corroborates, flagging those masked by matching on `_id`."""
    uncorroborated = match_reports.find_uncorroborated_headlines(
        load_archive_bags(Tables(spark, data_dir), "_id", "text")
    )
    return uncorroborated.select("headline_id", "_id", "source", "text", "hidden_by_id")


def hashed_similarity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `publisher_similarity_pairs` on hashed vectors, where distinct terms may collide."""
    hashed = hash_bag_tokens(load_archive_bags(Tables(spark, data_dir)))
    return Matches.find(hashed).pairs().select("id_a", "id_b", "similarity")


def approx_similarity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `publisher_similarity_pairs` at lower cost, with full recall for cosine similarity >= 0.6."""
    pairs = find_approximate_matches(load_archive_bags(Tables(spark, data_dir))).pairs()
    return pairs.select("id_a", "id_b", "similarity")


def related_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each headline's five most similar, differently worded headlines from any publisher."""
    return match_reports.find_related_headlines(
        load_archive_bags(Tables(spark, data_dir), "text")
    )


def publisher_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coverage overlap for each pair of publishers, and which of the two is seen first."""
    return match_reports.compute_source_overlap(
        load_archive_bags(Tables(spark, data_dir), "seen_at")
    )


def similarity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and corroborated headlines at each similarity threshold."""
    return match_reports.sweep_thresholds(
        load_archive_bags(Tables(spark, data_dir)), SWEEP_PERCENTS
    )


def daily_front_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most widely covered headlines per day, excluding near-duplicates."""
    return match_reports.select_daily_top_headlines(
        load_archive_bags(Tables(spark, data_dir), "text", "seen_at")
    )
