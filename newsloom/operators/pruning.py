"""Candidate pruning for cosine similarity joins in which common terms would generate too many pairs.

Candidates come from an equi-join of *postings*, one row per vector and term. Four filters, none of
which produces false negatives, keep the cost close to the size of the result.

1. Terms are ordered from rare to common. A posting's *suffix* is its term and all later ones, and its
   `reach` is the suffix's fraction of the vector's squared norm. The squared cosine of two vectors is
   at most the product of their `reach` values at the first shared term (Anastasiu and Karypis, "L2AP",
   ICDE 2014). Common terms come last, where `reach` is small, so most of their pairs fail this bound.
2. For common terms, `reach` is bucketed into bands that are part of the join key, so those failing
   pairs are never generated. Remaining hot keys are tiled across all tasks.
3. Each posting stores a 64-bit signature of its suffix. Each bit missing from the other signature
   implies an unshared term and tightens the bound (Sandes et al., "Bitmap Filter", 2017).
4. Each posting also stores its suffix's term IDs and weights as a payload. The dot product is thus
   computed in the join task, and false positives, which grow quadratically with the input, are never
   shuffled. If a suffix is longer than `payload_term_limit` allows, the dot product is marked
   `UNRESOLVED` and computed later from the full vectors.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from newsloom.functions.evaluation import evaluate_once
from newsloom.functions.numbers import sum_or_zero
from newsloom.operators.joins import tiled_join
from newsloom.workspace import materialize_with_metrics, get_shuffle_partitions

COMMON_TERM_MEETINGS = 16_384
POSTINGS_PER_TILE = 4_096
# Payload budget across all postings, in terms per vector entry.
PAYLOAD_TERMS_PER_ENTRY = 33
_PAYLOAD_LIMITS = [2**power for power in range(6, 13)]
UNRESOLVED = math.inf
_BANDS = 4
# Bounds are loosened by this factor, so that floating-point error cannot prune a true match.
_TOLERANCE_FACTOR = 1 - 1e-9
_SUFFIX_AGGREGATES = {
    "reach": "sum(weight * weight)",
    "signature": "bit_or(shiftleft(1L, int(term & 63)))",
    "lightest": "min(weight * weight)",
    "heaviest": "max(weight)",
    "total": "sum(weight)",
}
_FIELDS = ["uid", "party", "norm", "previous", "terms", "weights", *_SUFFIX_AGGREGATES]


def rank_terms(vocabulary: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each term's `key`, `is_common` flag and unique `rank` by descending pair count (`meetings`)."""
    sorted_terms = vocabulary.orderBy(desc("meetings"), xxhash64(*key)).select(
        *key,
        (col("meetings") > COMMON_TERM_MEETINGS).alias("is_common"),
        spark_partition_id().cast("bigint").alias("part"),
        (monotonically_increasing_id() % 2**33).alias("place"),
    )
    terms, metrics = materialize_with_metrics(
        sorted_terms,
        parts=zeroifnull(F.max("part")) + 1,
        places=zeroifnull(F.max("place")) + 1,
    )
    rank_type = "int" if metrics["parts"] * metrics["places"] < 2**31 else "bigint"
    rank = (col("part") * metrics["places"] + col("place")).cast(rank_type)
    return terms.select(*key, "is_common", rank.alias("rank"))


def summarize_vectors(
    entries: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return each vector's `terms` and `weights` by rank, with stats for each suffix that could match.

    `entries` has one row per vector and term: uid, `term` (the term's rank), is_common and weight.
    `vectors` has one row per uid, with its party, squared norm `norm`, is_left and is_right.
    """
    suffix_window = (
        Window.partitionBy("uid")
        .orderBy("term")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    suffix_stats = {
        name: F.expr(expr).over(suffix_window)
        for name, expr in _SUFFIX_AGGREGATES.items()
    }
    suffixes = entries.withColumns(
        {"remaining": row_number().over(suffix_window), **suffix_stats}
    )
    suffixes = suffixes.join(vectors.hint("merge"), "uid").withColumn(
        "reach", F.expr("reach / norm")
    )
    eligible_suffix = when(
        col("reach") > threshold**2 * _TOLERANCE_FACTOR,
        struct("remaining", "is_common", *_SUFFIX_AGGREGATES),
    )
    by_rank = sort_array(collect_list(struct("term", "weight")))
    per_vector = suffixes.groupBy(*vectors.columns)
    per_vector = per_vector.agg(
        by_rank.alias("by_rank"), collect_list(eligible_suffix).alias("starts")
    )
    return per_vector.selectExpr(
        *vectors.columns, "starts", "by_rank.term AS terms", "by_rank.weight AS weights"
    )


def payload_term_limit() -> Column:
    """Return an aggregate over `summarize_vectors` output giving the maximum payload terms per posting."""
    budget = PAYLOAD_TERMS_PER_ENTRY * F.sum(size("terms"))

    def is_within_budget(limit: int) -> Column:
        payload_count = least(size("terms"), lit(limit))
        return F.sum(payload_count * (payload_count + 1) / 2) <= budget

    min_limit, *larger_limits = _PAYLOAD_LIMITS
    return greatest(
        lit(min_limit),
        *[when(is_within_budget(limit), limit) for limit in larger_limits],
    )


def postings(summaries: DataFrame, limit: int) -> DataFrame:
    """Explode the output of `summarize_vectors` into postings.

    Each posting has its vector's `previous` term, and a payload if its suffix has at most `limit` terms.
    """
    exploded = summaries.select("*", inline("starts"))
    return exploded.selectExpr(
        *exploded.drop("starts", "remaining", "terms", "weights").columns,
        "terms[remaining - 1] AS term",
        "get(terms, remaining) AS previous",
        f"if(remaining <= {limit}, slice(terms, 1, remaining), NULL) AS terms",
        f"if(remaining <= {limit}, slice(weights, 1, remaining), NULL) AS weights",
    )


def prefixed(side: str, fields: Sequence[str]) -> list[str]:
    """Return SQL expressions that alias each of `fields` as `<side>_<field>`."""
    return [f"{field} AS {side}_{field}" for field in fields]


@dataclass(frozen=True)
class CandidateSearch:
    """A search for pairs with cosine similarity above `threshold` and a suffix bound above `min_bound`.

    Unless `two_sided` is set, this is a self-join that returns each pair once. `busiest` is an upper
    bound on the number of postings per term on either side.
    """

    threshold: float
    min_bound: float
    two_sided: bool
    busiest: int

    def candidates(self, postings: DataFrame) -> DataFrame:
        """Return the cross-party pairs that pass all filters: a_uid, b_uid, dot, bound."""
        cutoff = max(self.threshold, self.min_bound) ** 2 * _TOLERANCE_FACTOR
        min_dot_squared = f"{self.threshold**2 * _TOLERANCE_FACTOR}D * a_norm * b_norm"

        def build_bound_filter(a_unshared: str, b_unshared: str) -> str:
            return f"""(a_reach * a_norm - a_lightest * ({a_unshared}))
                * (b_reach * b_norm - b_lightest * ({b_unshared})) > {min_dot_squared}"""

        joined = self._meetings(postings.filter(col("reach") > cutoff), cutoff)
        filtered = joined.filter(
            f"a_party != b_party AND a_reach * b_reach > {cutoff}D"
        ).filter(
            build_bound_filter(
                "bit_count(a_signature & ~b_signature)",
                "bit_count(b_signature & ~a_signature)",
            )
        )
        # Hoelder's inequality prunes most pairs involving a long text, whose signature is all ones.
        filtered = filtered.filter(
            f"pow(least(a_heaviest * b_total, b_heaviest * a_total), 2) > {min_dot_squared}"
        )
        # Vectors that also share the previous term were already paired on that term.
        filtered = filtered.filter("(a_previous = b_previous) IS NOT TRUE")
        with_overlap = filtered.withColumn(
            "shared", evaluate_once(array_intersect("a_terms", "b_terms"))
        )
        overlap_filter = build_bound_filter(
            "size(a_terms) - size(shared)", "size(b_terms) - size(shared)"
        )
        product = " * ".join(
            f"{side}_weights[int(array_position({side}_terms, t)) - 1]" for side in "ab"
        )
        dot = coalesce(
            F.expr(f"aggregate(shared, 0D, (dot, t) -> dot + {product})"),
            lit(UNRESOLVED),
        )
        scored = with_overlap.filter(f"shared IS NULL OR {overlap_filter}").withColumn(
            "dot", evaluate_once(dot)
        )
        pairs = scored.filter(f"dot * dot > {min_dot_squared}")

        pair_keys = ["a_uid", "b_uid"]
        if not self.two_sided:
            pairs = pairs.withColumns(
                {"a_uid": least(*pair_keys), "b_uid": greatest(*pair_keys)}
            )
        # Pair rows are small but expensive to verify, so Spark must not coalesce these partitions.
        repartitioned = pairs.repartition(
            get_shuffle_partitions(pairs.sparkSession), *pair_keys
        )
        # A pair may join on several terms. The first covers all shared terms and has the maximum values.
        return repartitioned.groupBy(*pair_keys).agg(
            F.max("dot").alias("dot"), F.expr("sqrt(max(a_reach * b_reach)) AS bound")
        )

    def _meetings(self, postings: DataFrame, cutoff: float) -> DataFrame:
        """Join postings on term, generating the pairs whose `reach` product could exceed `cutoff`."""
        # In a self-join this leaves both sides identical, so Spark can reuse the shuffle.
        left, right = self._sides(postings.filter("NOT is_common"))
        left = left.selectExpr("term", *prefixed("a", _FIELDS))
        right = right.selectExpr("term", *prefixed("b", _FIELDS))
        joined = left.join(right.hint("merge"), "term")
        joined = joined.unionByName(
            self._meetings_in_bands(postings.filter("is_common"), cutoff)
        )
        if self.two_sided:
            return joined
        # Keep the posting with the greater `reach` on side `a`, so that each pair appears once.
        return joined.filter(
            "a_reach > b_reach OR (a_reach = b_reach AND a_party < b_party)"
        )

    def _meetings_in_bands(self, postings: DataFrame, cutoff: float) -> DataFrame:
        """Join the postings of common terms on term and band.

        Bands are equal-width buckets of ln(reach), so two `reach` values whose product exceeds
        `cutoff` fall in bands whose indices sum to less than `_BANDS`.
        """
        band = F.expr(f"int(ln(reach) * {_BANDS / math.log(cutoff)}D)")
        left, right = self._sides(postings.withColumn("band", band))
        first_band = "0"
        if not self.two_sided:
            left = left.filter(col("reach") > math.sqrt(cutoff))
            first_band = "band"
        probe_bands = (
            f"sequence({first_band}, greatest({first_band}, {_BANDS - 1} - band))"
        )
        left = left.selectExpr(
            "term", f"explode({probe_bands}) AS band", *prefixed("a", _FIELDS)
        )
        right = right.selectExpr("term", "band", *prefixed("b", _FIELDS))
        return tiled_join(
            left, right, ["term", "band"], self.busiest, POSTINGS_PER_TILE
        ).drop("band")

    def _sides(self, postings: DataFrame) -> tuple[DataFrame, DataFrame]:
        if self.two_sided:
            return postings.filter("is_left"), postings.filter("is_right")
        return postings, postings
