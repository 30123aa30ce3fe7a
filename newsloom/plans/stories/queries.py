"""Queries on story clusters, their scores and their graph structure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from newsloom.jobs.story_index import add_to_stories
from newsloom.operators import stories
from newsloom.plans.inputs import load_archive_bags, assign_posts_to_preceding_headlines
from newsloom.sources.table_set import TableSet
from newsloom.sources.tables import Tables
from newsloom.workspace import materialize, materialize_with_metrics, new_scratch_path


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster archived headlines into stories, the connected components of the corroboration graph."""
    members = stories.with_story_id(load_archive_bags(Tables(spark, data_dir)))
    return stories.with_story_size(members.select("headline_id", "story_id"))


def story_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each story by its publisher coverage and total post engagement."""
    tables = Tables(spark, data_dir)
    bags = materialize(load_archive_bags(tables, "text", "seen_at"))
    return stories.score_stories(
        stories.with_story_id(bags), assign_posts_to_preceding_headlines(tables, bags)
    )


def update_story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist stories for all but the latest day, add that day incrementally, and report the changes."""
    day = col("seen_at").cast("date")
    bags, metrics = materialize_with_metrics(
        load_archive_bags(Tables(spark, data_dir), "seen_at"), newest=F.max(day)
    )
    is_latest_day = day == lit(metrics["newest"])
    story_tables = TableSet(spark, new_scratch_path(spark, "stories"))
    add_to_stories(story_tables, bags.filter(~is_latest_day))
    return add_to_stories(story_tables, bags.filter(is_latest_day))


def story_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each headline through earlier similar headlines to its original report."""
    return stories.build_lineage(load_archive_bags(Tables(spark, data_dir), "seen_at"))


def headline_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each headline's centrality in the match graph, to identify a story's most representative one."""
    return stories.centrality(load_archive_bags(Tables(spark, data_dir)))
