"""Queries on post engagement and trend lifetimes."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import trends
from newsloom.plans.inputs import load_topic_posts
from newsloom.sources.captures import extract_trends
from newsloom.sources.tables import Tables
from newsloom.workspace import new_scratch_path


def trend_list_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and peak rank of each trend's runs on each location's trend list."""
    return trends.find_trend_runs(
        extract_trends(Tables(spark, data_dir).spread("trend_responses"))
    )


def approx_trend_reach(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct post and user counts per trend from persisted daily sketches."""
    sketch_dir = work_dir or new_scratch_path(spark, "reach")
    sketches = trends.build_daily_reach_sketches(
        Tables(spark, data_dir).read("post_results")
    )
    sketches.write.parquet(sketch_dir)
    return trends.estimate_total_reach(
        spark.read.schema(sketches.schema).parquet(sketch_dir)
    )
