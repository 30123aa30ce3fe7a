"""Model training on headlines and posts. Models are saved in `work_dir`, a new directory by default."""

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from newsloom.models import categories, growth
from newsloom.models.topics import TopicModel
from newsloom.operators.assignment import PostMatches
from newsloom.operators.ranking import first_per_group
from newsloom.plans.inputs import load_archive_bags, load_topic_posts
from newsloom.sources.files import Location
from newsloom.sources.tables import Tables
from newsloom.workspace import materialize, new_scratch_path

_log = logging.getLogger(__name__)


def classify_headline_category(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict each headline's category with a classifier trained on headlines from category pages."""
    model_dir = work_dir or new_scratch_path(spark, "categories")
    bags = materialize(
        categories.with_split_role(
            load_archive_bags(Tables(spark, data_dir), "category")
        )
    )
    categories.CategoryModel.fit(bags.filter(col("role") == "train")).save(model_dir)
    predictions = categories.CategoryModel.load(spark, model_dir).predict(bags)
    predictions = materialize(
        predictions.select("headline_id", "role", "category", "predicted")
    )
    _report_test_metrics(predictions, model_dir, accuracy=categories.accuracy())
    return predictions.drop("category")


def cluster_headline_topics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster headlines into twelve topics with an unsupervised model."""
    model_dir = work_dir or new_scratch_path(spark, "topics")
    bags = materialize(load_archive_bags(Tables(spark, data_dir)))
    TopicModel.fit(bags).save(model_dir)
    return TopicModel.load(spark, model_dir).assign(bags).select("headline_id", "topic")


def predict_post_engagement(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict each post's last observed score from its first observation and the elapsed time."""
    output_dir = work_dir or new_scratch_path(spark, "growth")
    posts = materialize(
        growth.build_growth_examples(Tables(spark, data_dir).read("post_results"))
    )
    growth.GrowthModel.fit(posts.filter(col("role") == "train")).save(
        spark, f"{output_dir}/model"
    )
    predictions = growth.GrowthModel.load(spark, f"{output_dir}/model").predict(posts)
    _report_test_metrics(
        predictions,
        output_dir,
        error=avg(growth.log_error("predicted")),
        error_without_growth=avg(growth.log_error("first_score")),
    )
    return predictions.select("id", "role", "first_score", "last_score", "predicted")


def _report_test_metrics(
    predictions: DataFrame, output_dir: str, **metrics: Column
) -> None:
    """Compute `metrics` on the test split, save them as JSON alongside the model, and log them."""
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    report = predictions.filter(col("role") == "test").agg(
        count("*").alias("test_rows"), *metric_columns
    )
    report_json = json.dumps(report.first().asDict())
    Location(predictions.sparkSession, f"{output_dir}/evaluation.json").create_text(
        report_json
    )
    _log.info("Evaluation of the model in %s: %s", output_dir, report_json)
