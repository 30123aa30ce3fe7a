"""Text cleaning, term vectors and term statistics."""

from pyspark.sql import DataFrame, SparkSession
from newsloom.models.vectoriser import Vectoriser, unpack_sparse_vector
from newsloom.operators import terms
from newsloom.operators.trends import search_headlines
from newsloom.plans.inputs import load_archive_bags, load_topic_posts
from newsloom.sources.captures import extract_trends
from newsloom.sources.messages import decode_headlines
from newsloom.sources.tables import Tables
from newsloom.workspace import materialize, new_scratch_path


def clean_headline_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment and clean archived headlines the same way the streams do before matching."""
    tables = Tables(spark, data_dir)
    segments = terms.clean_pieces(tables.spread("headline_archive"), tables.cleaner)
    return segments.select(
        "headline_id", "segment", "_id", "original_text", "text", "source"
    )


def headline_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each headline's L2-normalised term frequencies, one row per term."""
    weights = terms.compute_term_weights(load_archive_bags(Tables(spark, data_dir)))
    return weights.select("headline_id", "term", "tf", "weight")


def hashed_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an L2-normalised vector per headline using feature hashing, which needs no vocabulary."""
    weights = terms.compute_hashed_weights(load_archive_bags(Tables(spark, data_dir)))
    return weights.select("headline_id", "bucket", "weight")


def hash_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hash buckets where distinct terms from the archive collide."""
    return terms.find_bucket_collisions(load_archive_bags(Tables(spark, data_dir)))


def headline_feature_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build a hashed, L2-normalised TF-IDF vector per headline message, fitting the vectoriser on the archive.

    Saves the vectoriser and a `features` table with an MLlib-compatible vector column to `work_dir`.
    Reads that table back and returns it with the sparse vectors unpacked.
    """
    tables = Tables(spark, data_dir)
    output_dir = work_dir or new_scratch_path(spark, "features")
    tokens = tables.cleaner.tokens("text")
    Vectoriser.fit(
        terms.filter_usable_rows(tables.spread("headline_archive")), tokens
    ).save(f"{output_dir}/vectoriser")
    vectoriser = Vectoriser.load(spark, f"{output_dir}/vectoriser")
    features = vectoriser.with_features(
        decode_headlines(tables.spread("headline_messages")), tokens
    )
    features.select("msg_offset", "_id", "features").write.parquet(
        f"{output_dir}/features"
    )
    return spark.read.parquet(f"{output_dir}/features").select(
        "msg_offset", "_id", *unpack_sparse_vector("features")
    )


def bursting_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty headline terms with the largest frequency increase for each day."""
    tables = Tables(spark, data_dir)
    return terms.find_daily_term_bursts(
        load_archive_bags(tables, "seen_at"), tables.cleaner
    )


def search_headlines_by_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived headlines containing every term of a listed trend, and report which appeared first."""
    tables = Tables(spark, data_dir)
    trends = extract_trends(tables.spread("trend_responses"))
    return search_headlines(
        trends, load_archive_bags(tables, "seen_at"), tables.cleaner
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that account for at least 0.1% of the tokens in the post topic, using bounded memory."""
    tables = Tables(spark, data_dir)
    return terms.find_frequent_terms(
        terms.clean_pieces(load_topic_posts(tables), tables.cleaner)
    )
