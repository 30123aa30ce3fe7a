"""Predict a post's future engagement from its first observation.

The model is a linear regression that predicts the change in ln(1 + score). Engagement saturates as
a post ages, so the main features measure how much several saturation curves rise over the horizon.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expm1,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    struct,
    when,
)

from newsloom.functions.times import MINUTE, to_micros
from newsloom.operators.posts import polled_sightings

TEST_SPLIT_MODULUS = 5

_SATURATION_MINUTES = (30, 120, 600)
_BLEND_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)
_MAX_LOG_SCORE = 44.0


def build_growth_examples(results: DataFrame) -> DataFrame:
    """Return the first observation, last score and `role` of each post observed at two or more distinct times."""
    is_repost = isnotnull("retweeted_status").alias("is_repost")
    posts = polled_sightings(results).groupBy("id")
    posts = posts.agg(
        F.min(struct("polled_at", "score", "created_at", is_repost)).alias("first"),
        F.max(struct("polled_at", "score")).alias("last"),
    )
    return posts.filter(col("last.polled_at") > col("first.polled_at")).select(
        "id",
        when(col("id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
        .alias("role"),
        col("first.score").alias("first_score"),
        col("last.score").alias("last_score"),
        "first.is_repost",
        _minutes_between("first.created_at", "first.polled_at").alias("age_minutes"),
        _minutes_between("first.polled_at", "last.polled_at").alias("horizon_minutes"),
    )


def log_error(prediction_col: str) -> Column:
    """Return the absolute error between `prediction_col` and `last_score` on the ln(1 + score) scale."""
    return F.abs(_log_score(prediction_col) - _log_score("last_score"))


@dataclass(frozen=True)
class GrowthModel:
    """A linear model of engagement growth. With no coefficients, it predicts no growth."""

    coefficients: tuple[float, ...] = ()

    @classmethod
    def fit(cls, posts: DataFrame) -> "GrowthModel":
        """Fit the model on the output of `build_growth_examples`.

        Least squares is sensitive to outliers, so the coefficients are then shrunk by the blend weight
        with the lowest mean absolute error. The model is thus never worse on `posts` than a
        no-growth baseline.
        """
        growth = _log_score("last_score") - _log_score("first_score")
        if posts.filter(growth != 0).isEmpty():
            return cls()
        examples = posts.select(
            array_to_vector(array(*_feature_columns())).alias("features"),
            growth.alias("label"),
        )
        fitted = LinearRegression(regParam=0.001, solver="normal").fit(examples)
        # Round to six decimal places to remove floating-point noise caused by summation order.
        unscaled_model = cls(
            tuple(
                float(f"{value:.6f}")
                for value in (fitted.intercept, *fitted.coefficients)
            )
        )
        predictions = posts.select(
            growth.alias("growth"), unscaled_model._growth().alias("guess")
        )
        errors = predictions.agg(
            *[
                avg(F.abs(col("guess") * weight - col("growth")))
                for weight in _BLEND_WEIGHTS
            ]
        )
        _, weight = min(zip(errors.first(), _BLEND_WEIGHTS))
        return cls(tuple(weight * value for value in unscaled_model.coefficients))

    def save(self, spark: SparkSession, folder: str) -> None:
        coefficients = (
            lit(list(self.coefficients)).cast("array<double>").alias("coefficients")
        )
        spark.range(1, numPartitions=1).select(coefficients).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "GrowthModel":
        return cls(
            tuple(
                spark.read.schema("coefficients array<double>")
                .parquet(folder)
                .first()[0]
            )
        )

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add the `predicted` score, based on first_score, is_repost, age_minutes and horizon_minutes."""
        log_score = least(
            _log_score("first_score") + self._growth(), lit(_MAX_LOG_SCORE)
        )
        return posts.withColumn("predicted", expm1(greatest(log_score, lit(0.0))))

    def _growth(self) -> Column:
        terms = zip(self.coefficients, [lit(1.0), *_feature_columns()])
        return sum((feature * coefficient for coefficient, feature in terms), lit(0.0))


def _feature_columns() -> list[Column]:
    start = greatest("age_minutes", lit(0.0)) + 1
    end = start + col("horizon_minutes")
    saturations = [
        log(expm1(-end / t) / expm1(-start / t)) for t in _SATURATION_MINUTES
    ]
    mid_saturation = saturations[1]
    log_first_score = _log_score("first_score")
    is_repost = col("is_repost").cast("double")
    return [
        *saturations,
        log(end / start),
        mid_saturation * log_first_score,
        mid_saturation / (log_first_score + 1),
        mid_saturation * is_repost,
        mid_saturation * isnull("age_minutes").cast("double"),
        log1p("horizon_minutes") * is_repost,
    ]


def _log_score(score_col: str) -> Column:
    return log1p(greatest(score_col, lit(0)))


def _minutes_between(start_col: str, end_col: str) -> Column:
    return (to_micros(end_col) - to_micros(start_col)) / MINUTE
