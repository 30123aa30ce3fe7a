"""k-means topics over unit term vectors.

MLlib's k-means keeps dense centroids in memory and initializes them from single points. Headlines
are nearly orthogonal to each other, so almost all of them end up in one topic. Here the centroids
are a table keyed by term, and the initial topics group the headlines by a frequent term of each.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct, when

from newsloom.operators.joins import lookup
from newsloom.operators.ordered import running_sum, with_running_aggregates
from newsloom.operators.terms import compute_term_weights
from newsloom.workspace import materialize, materialize_with_metrics

# Weights are fixed-point integers in units of 1 / _SCALE, so sums do not depend on row order.
_SCALE = 2**20
_NEAREST_TOPIC_SQL = "int(array_position(distances, array_min(distances)) - 1) AS topic"


@dataclass(frozen=True)
class TopicModel:
    """Topic centroids, stored as per-topic `means` for each `term`, and their squared norms (`lengths`)."""

    centres: DataFrame
    lengths: tuple[int | None, ...]

    @classmethod
    def fit(
        cls,
        bags: DataFrame,
        num_topics: int = 12,
        max_reassigned_fraction: float = 0.01,
        tolerance: float = 2e-4,
        max_iterations: int = 300,
    ) -> "TopicModel":
        """Run k-means until at most `max_reassigned_fraction` of the headlines have a nearer topic.

        A topic is nearer if it lowers the squared distance by more than `tolerance`. Raises
        RuntimeError if the model does not converge within `max_iterations`.
        """
        sizes = _per_topic_array(num_topics, "sum(if(topic = {topic}, copies, NULL))")
        reassigned_count = expr(
            f"zeroifnull(sum(if(gain > {tolerance * _SCALE**2}D, copies, 0)))"
        )
        entries = materialize(_entries(bags))
        assignments, stats = materialize_with_metrics(
            _initialize_topics(entries, num_topics), sizes=sizes
        )
        for _ in range(max_iterations):
            labelled = entries.join(assignments.select("vector", "topic"), "vector")
            model = cls._of_members(labelled, stats["sizes"])
            new_assignments = model._distances(labelled, "copies", "topic").selectExpr(
                "vector",
                "copies",
                _NEAREST_TOPIC_SQL,
                "get(distances, topic) - array_min(distances) AS gain",
            )
            assignments, stats = materialize_with_metrics(
                new_assignments, sizes=sizes, restless=reassigned_count
            )
            if stats["restless"] <= max_reassigned_fraction * sum(
                filter(None, stats["sizes"])
            ):
                return model
        raise RuntimeError(
            f"The topics have not settled after {max_iterations} iterations"
        )

    def save(self, path: str) -> None:
        self.centres.write.parquet(f"{path}/centres")
        summary = self.centres.sparkSession.sql(
            f"SELECT {_array_literal(self.lengths)} AS lengths"
        )
        summary.write.parquet(f"{path}/lengths")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        centroids = spark.read.schema("term string, means array<bigint>").parquet(
            f"{path}/centres"
        )
        summary = spark.read.schema("lengths array<bigint>").parquet(f"{path}/lengths")
        return cls(centroids, tuple(summary.first().lengths))

    def assign(self, bags: DataFrame) -> DataFrame:
        """Return the rows of `bags` that have at least one term, with their nearest `topic`."""
        nearest = self._distances(_entries(bags)).selectExpr(
            "vector", _NEAREST_TOPIC_SQL
        )
        return lookup(bags, nearest, ["vector"])

    @classmethod
    def _of_members(cls, entries: DataFrame, sizes: list[int | None]) -> "TopicModel":
        """Compute the centroids of the labelled entries. An empty topic has a null size and no centroid."""
        mean_sql = f"sum(if(topic = {{topic}}, weight * copies, 0)) div {_array_literal(sizes)}[{{topic}}]"
        centroids, stats = materialize_with_metrics(
            entries.groupBy("term").agg(
                _per_topic_array(len(sizes), mean_sql).alias("means")
            ),
            lengths=_per_topic_array(
                len(sizes), "sum(means[{topic}] * means[{topic}])"
            ),
        )
        return cls(centroids, tuple(stats["lengths"]))

    def _distances(self, entries: DataFrame, *extra_columns: str) -> DataFrame:
        """Compute each vector's squared `distances` to the centroids, minus its own squared norm."""
        dot_sql = "sum(coalesce(weight * means[{topic}], 0))"
        distances = _per_topic_array(
            len(self.lengths),
            f"{_array_literal(self.lengths)}[{{topic}}] - 2 * {dot_sql}",
        )
        vectors = lookup(entries, self.centres, ["term"], "left").groupBy(
            "vector", *extra_columns
        )
        return vectors.agg(distances.alias("distances"))


def _entries(bags: DataFrame) -> DataFrame:
    """Return one row per distinct vector and term, with the vector's `copies` and the term's `weight`."""
    distinct = bags.groupBy("vector", "bag").agg(count("*").alias("copies"))
    weight = (col("weight") * _SCALE).cast("bigint").alias("weight")
    return compute_term_weights(distinct).select("vector", "copies", "term", weight)


def _initialize_topics(entries: DataFrame, num_topics: int) -> DataFrame:
    """Group the vectors by their most frequent term that is not too frequent for a single topic.

    The groups are sorted by size and split into equally sized topics. A term that is much rarer than
    the others in its topic would lose all of its headlines to the least specific topic.
    """
    capacity = entries.agg(count_distinct("vector") / num_topics).scalar()
    doc_freq = col("count")
    priority = when(doc_freq <= capacity, doc_freq).otherwise(-doc_freq)
    terms = (
        entries.groupBy("term")
        .count()
        .select("term", struct(priority, "term").alias("fit"))
    )
    vectors = lookup(entries, terms, ["term"]).groupBy("vector", "copies")
    vectors, stats = materialize_with_metrics(
        vectors.agg(F.max("fit")["term"].alias("term")), rows=count("*")
    )
    sizes = vectors.groupBy("term").count()
    groups = with_running_aggregates(
        sizes, [], ["count", "term"], smaller=running_sum("count")
    )
    topic = expr(
        f"int((smaller + count div 2) * {num_topics} div {max(stats['rows'], 1)}) AS topic"
    )
    return lookup(vectors, groups.select("term", topic), ["term"]).drop("term")


def _per_topic_array(num_topics: int, expression: str) -> Column:
    """Build an array with one SQL `expression` per topic, substituting the topic index for `{topic}`."""
    return expr(
        f"array({', '.join(expression.format(topic=topic) for topic in range(num_topics))})"
    )


def _array_literal(numbers: tuple[int | None, ...] | list[int | None]) -> str:
    items = ", ".join("NULL" if number is None else str(number) for number in numbers)
    return f"CAST(array({items}) AS array<bigint>)"
