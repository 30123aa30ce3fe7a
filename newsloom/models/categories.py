"""Multinomial naive Bayes for headline categories.

MLlib's implementation keeps a dense category-by-feature matrix in memory, so the vocabulary, which
grows with the archive, would need hashing or truncating. This model is a sparse table of term counts.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    log,
    map_from_entries,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from newsloom.functions.text import tokens
from newsloom.operators.joins import lookup
from newsloom.operators.terms import compute_term_weights

MAX_CATEGORIES = 10_000
TEST_SPLIT_MODULUS = 5

# Log-likelihoods are summed as integer multiples of this unit, so results do not depend on summation order.
_FIXED_POINT_UNIT = 1e-9
_TERMS_SCHEMA = "term string, counts map<string, bigint>"
_CATEGORIES_SCHEMA = "category string, headlines bigint, tokens bigint"


def with_split_role(headlines: DataFrame) -> DataFrame:
    """Add `role`: "unlabelled" if category is null, "test" for every fifth headline_id, else "train"."""
    role = (
        when(isnull("category"), "unlabelled")
        .when(col("headline_id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return headlines.withColumn("role", role)


def accuracy() -> Column:
    """Return an aggregate expression for the fraction of test rows whose `predicted` category is correct."""
    is_correct = col("predicted").eqNullSafe(col("category")).cast("int")
    return avg(when(col("role") == "test", is_correct))


@dataclass(frozen=True)
class CategoryModel:
    """A naive Bayes model stored as term counts by category, plus headline and token totals per category."""

    terms: DataFrame
    categories: DataFrame

    @classmethod
    def fit(cls, bags: DataFrame) -> "CategoryModel":
        """Fit the model on rows with `bag` and `category` columns."""
        occurrences = bags.select("category", explode(tokens("bag")).alias("term"))
        counts = map_from_entries(collect_list(struct("category", "count")))
        terms = (
            occurrences.groupBy("term", "category")
            .count()
            .groupBy("term")
            .agg(counts.alias("counts"))
        )
        categories = bags.groupBy("category").agg(
            F.count("*").alias("headlines"), F.sum(size(tokens("bag"))).alias("tokens")
        )
        return cls(terms, categories)

    def save(self, folder: str) -> None:
        self.terms.write.parquet(f"{folder}/terms")
        self.categories.write.parquet(f"{folder}/categories")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CategoryModel":
        return cls(
            spark.read.schema(_TERMS_SCHEMA).parquet(f"{folder}/terms"),
            spark.read.schema(_CATEGORIES_SCHEMA).parquet(f"{folder}/categories"),
        )

    def predict(self, bags: DataFrame) -> DataFrame:
        """Add the `predicted` category, using add-one smoothing and ignoring out-of-vocabulary terms."""
        categories = sorted(self.categories.take(MAX_CATEGORIES + 1))
        if len(categories) > MAX_CATEGORIES:
            raise ValueError(f"Cannot tell more than {MAX_CATEGORIES} categories apart")
        if not categories:
            return bags.withColumn("predicted", lit(None).cast("string"))

        vocab_size = max(self.terms.count(), 1)
        costs = [
            struct(
                zeroifnull("known").cast("decimal(20,0)")
                * _fixed_point_log(n_tokens + vocab_size)
                - zeroifnull(col("evidence")[category])
                - _fixed_point_log(n_headlines),
                lit(category).alias("category"),
            )
            for category, n_headlines, n_tokens in categories
        ]
        joined = lookup(bags, self._evidence(bags), ["vector"], "left")
        return joined.select(
            *bags.columns, array_min(array(*costs))["category"].alias("predicted")
        )

    def _evidence(self, bags: DataFrame) -> DataFrame:
        """For each vector, count the in-vocabulary (`known`) tokens and sum their log counts by category."""
        terms = lookup(
            compute_term_weights(bags.select("vector", "bag").distinct()),
            self.terms,
            ["term"],
        )
        term_counts = terms.select(
            "vector", "tf", posexplode("counts").alias("index", "category", "count")
        )
        per_category = term_counts.groupBy("vector", "category").agg(
            F.sum(when(col("index") == 0, col("tf"))).alias("known"),
            F.sum(
                col("tf") * (log(col("count") + 1) / _FIXED_POINT_UNIT).cast("bigint")
            ).alias("weight"),
        )
        return per_category.groupBy("vector").agg(
            F.sum("known").alias("known"),
            map_from_entries(collect_list(struct("category", "weight"))).alias(
                "evidence"
            ),
        )


def _fixed_point_log(count: int) -> int:
    return int(math.log(count) / _FIXED_POINT_UNIT)
