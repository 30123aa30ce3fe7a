"""Exact cosine similarity joins over sparse term vectors with positive weights.

Two vectors can only be similar if they share a term, so the join is an equi-join of their *entries*,
one row per vector and term. The entries and the estimated output rows of that join (`meetings`) are
counted first. These statistics select one of two equivalent plans:

- If one side is small, such as a micro-batch, and no term is too frequent, that side is broadcast
  and the products of the weights are summed per pair.
- Otherwise `operators.pruning` eliminates most pairs before they are generated. The rest are scored
  within the join, and only pairs with a very long vector need a lookup of the full vectors.

Inputs have a `terms` column, a map from term to weight, and optional `scope` columns; rows in
different scopes are never compared. All other columns are returned in the structs `a` and `b`.
Deduplicate the inputs first (see `operators.terms.deduplicate_vectors` and `operators.near_copies`).
"""

import math
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from newsloom.functions.evaluation import evaluate_once
from newsloom.functions.numbers import sum_or_zero
from newsloom.functions.vectors import (
    cosine_similarity,
    dot_product,
    exceeds_threshold,
    explode_terms,
    squared_norm,
)
from newsloom.operators import pruning
from newsloom.operators.joins import (
    fits_broadcast,
    lookup,
    apply_bloom_filter,
    apply_join_hint,
)
from newsloom.workspace import materialize_with_metrics, get_shuffle_partitions

# Direct summation is cheaper than pruning up to this many joined rows per vector entry, or per task.
MEETINGS_PER_ENTRY = 8
MEETINGS_PER_TASK = 250_000
# A join is dense (see `is_crowded`) if more than this many joined rows per entry survive pruning.
CROWDED_MEETINGS_PER_ENTRY = 32
_MIN_ROWS_PER_TASK = 50_000


class _SideSize(NamedTuple):
    """Row count and text size in bytes of one join side, exploded to one row per entry."""

    entries: int
    text_bytes: int


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions, (a, b) and (b, a)."""
    other_cols = [name for name in pairs.columns if name not in ("a", "b")]
    return pairs.selectExpr(
        *other_cols, "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )


class SimilarityJoin:
    """Find pairs with cosine similarity above `threshold`, with `a` from `left` and `b` from `right`.

    Without `right`, this is a self-join that returns each unordered pair once. If `party` names a
    column, only rows with different values in it are paired. The constructor checkpoints the vectors
    and computes term statistics.

    A `min_bound` above the threshold makes the join approximate regardless of input size: pairs whose
    pruning bound is below `min_bound` are skipped. This saves work and only misses pairs with a
    similarity of at most `min_bound`.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame | None = None,
        *,
        threshold: float,
        party: str | None = None,
        scope: Sequence[str] = (),
        min_bound: float = 0.0,
    ) -> None:
        if not 0 < threshold < 1:
            raise ValueError(f"threshold must lie between 0 and 1, not {threshold}")
        self.party = party
        self.threshold = threshold
        self._min_bound = min_bound
        self._scope = scope
        self._term_key = [*scope, "term"]
        self._two_sided = right is not None
        self._tasks = get_shuffle_partitions(left.sparkSession)
        self._vectors, sizes = materialize_with_metrics(
            _union_with_uid_and_norm(left, right, party, scope),
            a=_side_size_aggregate("a"),
            b=_side_size_aggregate("b" if self._two_sided else "a"),
        )
        self._sizes = {side: _SideSize(*size) for side, size in sizes.items()}
        self._entries = sum(size.entries for size in self._sizes.values())
        self._vocabulary, self._usage = materialize_with_metrics(
            _find_shared_terms(
                self._vectors.select("*", explode_terms("terms")), self._term_key
            ),
            meetings=sum_or_zero("meetings"),
            mixed_terms=count_if("is_mixed"),
            mixed_bytes=sum_or_zero(when(col("is_mixed"), octet_length("term"))),
            busiest=zeroifnull(F.max(when(col("is_mixed"), col("holders")))),
        )

    def is_light(self) -> bool:
        """Return whether the join is exact, has a broadcastable side and is too small to benefit from pruning."""
        max_joined_rows = max(
            MEETINGS_PER_ENTRY * self._entries, MEETINGS_PER_TASK * self._tasks
        )
        is_small = self._usage["meetings"] <= max_joined_rows and fits_broadcast(
            *min(self._sizes.values())
        )
        return is_small and self._min_bound <= self.threshold

    def is_crowded(self) -> bool:
        """Return whether large groups of vectors share so many terms that pruning is ineffective."""
        limit = CROWDED_MEETINGS_PER_ENTRY * self._entries
        return (
            not self.is_light()
            and self._usage["meetings"] > limit
            and self._unavoidable_meetings > limit
        )

    def pairs(self) -> DataFrame:
        """Return the pairs above the threshold: scope columns, a, b, similarity."""
        return (
            self._summed_pairs()
            if self.is_light()
            else self.pruned_pairs().drop("bound")
        )

    def pruned_pairs(self) -> DataFrame:
        """Return `pairs` using the pruning plan, including the upper `bound` on each similarity."""
        return self._pairs_among(self._postings)

    def rare_term_pairs(self) -> DataFrame:
        """Return the `pairs` that share a rare term. Their count scales with the number of vectors."""
        return self._pairs_among(self._postings.filter("NOT is_common")).drop("bound")

    def split_vectors(self) -> DataFrame:
        """Return the rows of `left` with their `norm`, sorted `common` entries and `rare` weights."""
        is_common = col("is_mixed") & (col("meetings") > pruning.COMMON_TERM_MEETINGS)
        common_terms = self._vocabulary.filter(is_common).selectExpr(
            *self._term_key, "true AS is_common"
        )
        entries = (
            self._vectors.filter("is_left")
            .select("*", explode_terms("terms"))
            .drop("terms")
        )
        flagged = self._with_term_facts(entries, common_terms, "left")
        split = flagged.groupBy("uid", "a", "norm").agg(
            expr(
                "sort_array(collect_list(if(is_common, struct(term, weight), NULL))) AS common"
            ),
            expr("collect_list(if(is_common, NULL, weight)) AS rare"),
        )
        return split.select("a.*", "norm", "common", "rare")

    @cached_property
    def _unavoidable_meetings(self) -> float:
        shared_terms = _find_shared_terms(
            self._postings.filter(col("reach") > self.threshold), ["term"]
        )
        return shared_terms.filter("is_mixed").agg(sum_or_zero("meetings")).first()[0]

    def _pairs_among(self, postings: DataFrame) -> DataFrame:
        search = pruning.CandidateSearch(
            self.threshold, self._min_bound, self._two_sided, self._usage["busiest"]
        )
        pairs = self._settled(search.candidates(postings))
        a, b = (self._vectors_as(side).drop(f"{side}_terms") for side in ("a", "b"))
        pairs = lookup(
            pairs, apply_join_hint(a.drop(*self._scope), *self._sizes["a"]), ["a_uid"]
        )
        pairs = lookup(pairs, apply_join_hint(b, *self._sizes["b"]), ["b_uid"])
        return self._above_threshold(pairs, "bound")

    def _settled(self, candidates: DataFrame) -> DataFrame:
        """Return `candidates` with unresolved dot products computed from the full vectors."""
        if self._unsettled_vectors is None:
            return candidates
        is_unresolved = col("dot") == pruning.UNRESOLVED
        pairs = candidates.filter(is_unresolved)
        for side in ("a", "b"):
            pairs = lookup(
                pairs,
                self._unsettled_vectors.toDF(f"{side}_uid", f"{side}_terms"),
                [f"{side}_uid"],
            )
        scored = pairs.withColumn("dot", dot_product("a_terms", "b_terms"))
        scored = scored.withColumn("dot", evaluate_once(col("dot"))).select(
            *candidates.columns
        )
        return candidates.filter(~is_unresolved).union(scored)

    def _summed_pairs(self) -> DataFrame:
        def explode_entries(vectors: DataFrame, side: str) -> DataFrame:
            entry = explode(f"{side}_terms").alias("term", f"{side}_weight")
            return vectors.select("*", entry).drop(f"{side}_terms")

        small_side, large_side = sorted(self._sizes, key=self._sizes.get)
        small_entries = broadcast(
            explode_entries(self._vectors_as(small_side), small_side)
        )
        estimated_rows = self._sizes[large_side].entries + self._usage["meetings"]
        num_partitions = min(
            math.floor(estimated_rows / _MIN_ROWS_PER_TASK) + 1, self._tasks
        )
        # Partition by uid so each vector's pairs are joined and summed in one task, without a shuffle.
        large_entries = explode_entries(
            self._vectors_as(large_side).repartition(
                num_partitions, f"{large_side}_uid"
            ),
            large_side,
        )
        joined = large_entries.join(small_entries, [*self._scope, "term"])
        joined = joined.filter(
            "a_party != b_party" if self._two_sided else "a_party < b_party"
        )
        pairs = joined.groupBy(
            "a_uid", "b_uid", *self._scope, "a", "b", "a_norm", "b_norm"
        )
        return self._above_threshold(pairs.agg(expr("sum(a_weight * b_weight) AS dot")))

    def _above_threshold(self, pairs: DataFrame, *extra_cols: str) -> DataFrame:
        similarity = cosine_similarity(col("dot"), col("a_norm"), col("b_norm")).alias(
            "similarity"
        )
        scored = pairs.select(*self._scope, "a", "b", similarity, *extra_cols)
        return scored.filter(exceeds_threshold(col("similarity"), self.threshold))

    def _vectors_as(self, side: str) -> DataFrame:
        """Return the vectors for one `side` of the join, with columns prefixed by that side."""
        payload_col = side if self._two_sided else "a"
        columns = pruning.prefixed(side, ["uid", "party", "terms", "norm"])
        return self._vectors.filter(isnotnull(payload_col)).selectExpr(
            *self._scope, f"{payload_col} AS {side}", *columns
        )

    def _with_term_facts(
        self, entries: DataFrame, term_stats: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join `entries` to `term_stats`, which describes terms shared by different parties."""
        size = self._usage["mixed_terms"], self._usage["mixed_bytes"]
        if how == "inner" and not fits_broadcast(*size):
            entries = apply_bloom_filter(entries, term_stats, self._term_key)
        return lookup(entries, apply_join_hint(term_stats, *size), self._term_key, how)

    @property
    def _postings(self) -> DataFrame:
        summaries, lengths = self._summaries
        return pruning.postings(summaries, lengths["carried"])

    @cached_property
    def _summaries(self) -> tuple[DataFrame, dict]:
        """Vector summaries, with the maximum term count per vector (`longest`) and posting payload (`carried`)."""
        ranks = pruning.rank_terms(self._vocabulary.filter("is_mixed"), self._term_key)
        entries = self._vectors.select("uid", *self._scope, explode_terms("terms"))
        entries = self._with_term_facts(entries, ranks)
        entries = entries.selectExpr("uid", "rank AS term", "is_common", "weight")
        vectors = self._vectors.select("uid", "party", "norm", "is_left", "is_right")
        summaries = pruning.summarize_vectors(entries, vectors, self.threshold)
        max_terms = zeroifnull(F.max(F.size("terms")))
        return materialize_with_metrics(
            summaries, longest=max_terms, carried=pruning.payload_term_limit()
        )

    @cached_property
    def _unsettled_vectors(self) -> DataFrame | None:
        """The uid and terms of vectors that exceed the payload limit or join to one that does, if any."""
        postings = self._postings
        lengths = self._summaries[1]
        if lengths["longest"] <= lengths["carried"]:
            return None
        terms = apply_join_hint(
            postings.filter(isnull("terms")).select("term").distinct(),
            self._usage["mixed_terms"],
        )
        uids = lookup(postings, terms, ["term"], "semi").select("uid").distinct()
        uids, uid_metrics = materialize_with_metrics(uids, rows=count("*"))
        vectors, vector_metrics = materialize_with_metrics(
            self._vectors.join(
                apply_join_hint(uids, **uid_metrics), "uid", "semi"
            ).select("uid", "terms"),
            rows=sum_or_zero(F.size("terms")),
            text_bytes=sum_or_zero(octet_length(concat_ws("", map_keys("terms")))),
        )
        return apply_join_hint(vectors, **vector_metrics)


def _union_with_uid_and_norm(
    left: DataFrame, right: DataFrame | None, party: str | None, scope: Sequence[str]
) -> DataFrame:
    """Union both sides, adding the squared `norm` and a `uid` that is only stable once checkpointed."""

    def tag_side(df: DataFrame, side: str) -> DataFrame:
        payload_cols = [name for name in df.columns if name not in ("terms", *scope)]
        return df.select(
            *scope,
            struct(*payload_cols).alias(side),
            (xxhash64(party) if party else lit(None).cast("bigint")).alias("party"),
            lit(side == "a").alias("is_left"),
            lit(side == "b" or right is None).alias("is_right"),
            "terms",
        )

    vectors = tag_side(left, "a")
    if right is not None:
        vectors = vectors.unionByName(tag_side(right, "b"), allowMissingColumns=True)
    vectors = vectors.withColumn("uid", monotonically_increasing_id())
    return vectors.withColumns(
        {"party": coalesce("party", "uid"), "norm": squared_norm("terms")}
    )


def _side_size_aggregate(side: str) -> Column:
    """Build the aggregate expression that computes the `_SideSize` of one side."""
    side_terms = f"if({side} IS NULL, array(), map_keys(terms))"
    payload_bytes = f"bigint(size(terms)) * octet_length(to_json({side}))"
    text_bytes = f"octet_length(concat_ws('', {side_terms})) + {payload_bytes}"
    return array(
        sum_or_zero(expr(f"size({side_terms})")), sum_or_zero(expr(text_bytes))
    )


def _find_shared_terms(entries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the terms shared across sides, their join cardinality, and whether they span multiple parties."""
    term_stats = entries.groupBy(*key).agg(
        count("*").alias("vectors"),
        count_if("is_left").alias("lefts"),
        count_if("is_right").alias("rights"),
        expr("min(party) != max(party) AS is_mixed"),
    )
    return term_stats.filter("vectors > 1 AND lefts > 0 AND rights > 0").selectExpr(
        *key,
        "is_mixed",
        "double(lefts) * rights AS meetings",
        "greatest(lefts, rights) AS holders",
    )
