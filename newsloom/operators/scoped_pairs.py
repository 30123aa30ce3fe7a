"""An exact cosine similarity join within scopes of bounded size, such as the batches of a topic.

Each scope fits in one task, where its posting lists are built and its pairs are aggregated. The join
therefore needs no global vocabulary, broadcast or shuffle of pairs, regardless of the number of scopes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, size, sqrt, struct

from newsloom.functions.evaluation import evaluate_once
from newsloom.functions.numbers import sum_or_zero
from newsloom.functions.vectors import (
    cosine_similarity,
    exceeds_threshold,
    explode_terms,
    squared_norm,
)
from newsloom.workspace import materialize_with_metrics, get_shuffle_partitions

# Above this average number of pairs per posting, collapsing duplicates and pruning are cheaper.
MEETINGS_PER_HOLDER = 128

_SIGNATURE = "aggregate(map_keys(terms), 0L, (bits, term) -> bits | shiftleft(1L, int(xxhash64(term) & 63)))"


class ScopedJoin:
    """A join of `vectors` with the same `scope`, different `party` and cosine similarity above `threshold`.

    The `terms` column maps terms to their counts. Creating the join checkpoints the posting lists.
    """

    def __init__(
        self, vectors: DataFrame, *, threshold: float, party: str, scope: str
    ) -> None:
        self._threshold = threshold
        self._party = party
        self._scope = scope
        row_struct = struct(*vectors.drop("terms", scope).columns).alias("row")
        df = vectors.select(
            scope, row_struct, evaluate_once(col("terms")).alias("terms")
        )
        df = df.withColumns(
            {"norm": squared_norm("terms"), "signature": expr(_SIGNATURE)}
        )
        posting_lists = (
            df.select("*", explode_terms("terms"))
            .groupBy(scope, "term")
            .agg(
                collect_list(struct("row", "norm", "signature", "weight")).alias(
                    "holders"
                ),
                expr(f"min(row.{party}) != max(row.{party}) AS is_mixed"),
            )
        )
        self._lists, self._usage = materialize_with_metrics(
            posting_lists.filter("is_mixed").select(scope, "holders"),
            holders=sum_or_zero(size("holders")),
            meetings=sum_or_zero(F.pow(size("holders"), 2)),
        )

    def is_crowded(self) -> bool:
        """Return whether the posting lists are so long that `operators.similarity` should be used instead."""
        return self._usage["meetings"] > MEETINGS_PER_HOLDER * self._usage["holders"]

    def pairs(self) -> DataFrame:
        """Return each unordered matching pair once: scope, a, b, similarity."""
        posting_lists = self._lists.repartition(
            get_shuffle_partitions(self._lists.sparkSession), self._scope
        )
        candidates = posting_lists.withColumn("a", explode("holders")).withColumn(
            "b", explode("holders")
        )
        # Each bit missing from the other signature implies an unshared term with a count of at least 1.
        squared_bound = expr("""(a.norm - bit_count(a.signature & ~b.signature))
            * (b.norm - bit_count(b.signature & ~a.signature)) / (a.norm * b.norm)""")
        candidates = candidates.filter(f"a.row.{self._party} < b.row.{self._party}")
        products = candidates.filter(
            exceeds_threshold(sqrt(squared_bound), self._threshold)
        ).selectExpr(
            self._scope,
            *("a.row AS a", "b.row AS b", "a.norm AS a_norm", "b.norm AS b_norm"),
            "a.weight * b.weight AS product",
        )
        similarity = cosine_similarity(
            F.sum("product"), col("a_norm"), col("b_norm")
        ).alias("similarity")
        scored = products.groupBy(self._scope, "a", "b", "a_norm", "b_norm").agg(
            similarity
        )
        return scored.filter(
            exceeds_threshold(col("similarity"), self._threshold)
        ).drop("a_norm", "b_norm")
