"""Similarity joins constrained to a time window.

Time is bucketed into slots of length `span`, the maximum time difference. Only vectors in the same
or adjacent slots are compared, so the work per row does not grow with the length of the history.
Duplicates with different timestamps are still collapsed into one vector per slot. Exact time bounds
are then applied with running aggregates, which avoids joining duplicates to duplicates.

Inputs have `bag` and `vector` (see `operators.terms`) and `at`, a timestamp in microseconds.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    stack,
    struct,
    when,
)

from newsloom.functions.numbers import MIN_BIGINT, floor_div
from newsloom.functions.vectors import digest
from newsloom.operators.joins import lookup, tiled_join
from newsloom.operators.near_copies import build_join_collapsing_near_duplicates
from newsloom.operators.ordered import aggregate_as_of, running_min, running_sum
from newsloom.operators.ranking import first_per_group, first_per_group_with_ties
from newsloom.operators.similarity import SimilarityJoin
from newsloom.operators.terms import deduplicate_vectors
from newsloom.workspace import materialize

_NEIGHBOUR_SLOT_OFFSETS = (-1, 0, 1)


def match_preceding_headlines(
    posts: DataFrame, headlines: DataFrame, threshold: float, span: int
) -> DataFrame:
    """Match each post `id` to the most similar headline in the preceding `span`, breaking ties by recency.

    Adds headline_id, similarity and the `delay` in microseconds. Unmatched posts are dropped.

    Two timestamps determine whether a headline vector occurred in that window: its last in the
    previous slot and its first in the post's slot. The as-of lookup then runs only for the vectors
    tied for a post's highest similarity.
    """
    at = col("at")
    in_previous_slot = floor_div(at, span) < col("slot")

    def build_join(posts: DataFrame, headlines: DataFrame) -> SimilarityJoin:
        headline_vectors = deduplicate_vectors(
            _assign_time_slots(headlines, span, (0, 1)),
            ["slot"],
            last_earlier=F.max(when(in_previous_slot, at)),
            first_inside=F.min(when(~in_previous_slot, at)),
        )
        return SimilarityJoin(
            deduplicate_vectors(posts, ["slot"]),
            headline_vectors,
            threshold=threshold,
            scope=["slot"],
        )

    posts = materialize(_assign_time_slots(posts, span))
    headlines = materialize(headlines.select("headline_id", "at", "vector", "bag"))
    join, (posts, headlines) = build_join_collapsing_near_duplicates(
        build_join, posts, headlines
    )
    pairs = materialize(join.pairs().select("slot", "a.vector", "b", "similarity"))

    probes = tiled_join(posts.drop("bag"), pairs, ["slot", "vector"])
    probes = probes.filter(
        (at <= col("b.last_earlier") + span) | (at >= col("b.first_inside"))
    )
    probes = probes.withColumn("vector", col("b.vector")).drop("slot", "b")
    probes = first_per_group_with_ties(probes, ["id"], [desc("similarity")])
    recency_key = struct((-at).alias("negated_at"), "headline_id").alias("sighting")
    events = headlines.select("vector", "at", recency_key)
    candidates = aggregate_as_of(
        probes, events, ["vector"], ["at"], latest=running_min("sighting")
    ).select(
        *probes.drop("vector").columns,
        "latest.headline_id",
        (at + col("latest.negated_at")).alias("delay"),
    )
    order_by = [desc("similarity"), "delay", "headline_id"]
    return first_per_group(candidates.filter(col("delay") <= span), ["id"], order_by)


def count_cross_source_matches(
    targets: DataFrame, others: DataFrame, threshold: float, span: int
) -> DataFrame:
    """For each target `key`, count `matches` from other sources within `span` and their distinct `sources`.

    Unmatched targets are dropped. Both inputs are read several times.
    """
    variant_keys = ["slot", "source", "vector"]
    build_join = partial(
        _join_neighbouring_slots, threshold=threshold, span=span, party="source"
    )
    join, (targets, others) = build_join_collapsing_near_duplicates(
        build_join, _assign_time_slots(targets, span), others
    )
    pairs = materialize(join.pairs().select("slot", "a.source", "a.vector", "b"))

    # The count in a window is the running count at its end minus the running count before its start.
    window_bounds = stack(
        lit(2), col("at") + span, lit(1), col("at") - span - 1, lit(-1)
    )
    probes = tiled_join(targets.select("key", "at", *variant_keys), pairs, variant_keys)
    probes = probes.select(
        "key", "b.source", "b.vector", window_bounds.alias("at", "sign")
    )
    events = others.groupBy("source", "vector", "at").count()
    running_counts = aggregate_as_of(
        probes, events, ["source", "vector"], ["at"], so_far=running_sum("count")
    )
    per_source = running_counts.groupBy("key", "source").agg(
        F.sum(col("sign") * col("so_far")).alias("matches")
    )
    matches_by_key = per_source.filter(col("matches") > 0).groupBy("key")
    return matches_by_key.agg(
        F.sum("matches").alias("matches"), count("*").alias("sources")
    )


def count_posts_around(
    headlines: DataFrame, messages: DataFrame, threshold: float, span: int
) -> DataFrame:
    """Add the counts of distinct matching `post_id`s in the `span` before and after each headline.

    A post may have many messages. For each headline vector and slot, four of the post's timestamps
    determine when it is counted. These become deltas to two running counts, `posts_before` and
    `posts_after`, which are evaluated as of each headline's timestamp. Both inputs are read twice.
    """
    variant_keys = ["slot", "vector"]
    build_join = partial(_join_neighbouring_slots, threshold=threshold, span=span)
    join, (headlines, messages) = build_join_collapsing_near_duplicates(
        build_join, _assign_time_slots(headlines, span), messages
    )
    pairs = materialize(join.pairs().select("slot", "b.vector", "a"))

    at = col("at")
    slot_offset = floor_div(at, span) - col("slot")
    matched = tiled_join(
        _assign_time_slots(messages, span, _NEIGHBOUR_SLOT_OFFSETS).select(
            "post_id", "at", *variant_keys
        ),
        pairs,
        variant_keys,
    )
    posts = matched.groupBy("slot", "a.vector", "post_id").agg(
        F.max(when(slot_offset < 0, at)).alias("last_earlier"),
        F.min(when(slot_offset == 0, at)).alias("first_inside"),
        F.max(when(slot_offset == 0, at)).alias("last_inside"),
        F.min(when(slot_offset > 0, at)).alias("first_later"),
    )
    before_deltas = _build_count_deltas(
        "before", col("last_earlier") + span, col("first_inside") + 1
    )
    after_deltas = _build_count_deltas(
        "after", col("last_inside"), col("first_later") - span
    )
    deltas = posts.select(
        *variant_keys, inline(array(*before_deltas, *after_deltas))
    ).filter(at.isNotNull())
    events = deltas.groupBy(*variant_keys, "at").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after")
    )
    running_counts = {
        "posts_before": running_sum("before"),
        "posts_after": running_sum("after"),
    }
    return aggregate_as_of(
        headlines.drop("bag"), events, variant_keys, ["at"], **running_counts
    ).drop("slot")


def filter_match_candidates(
    df: DataFrame, others: DataFrame, threshold: float, span: int
) -> DataFrame:
    """Keep the rows of `df` that are similar to a row of `others` in the same or an adjacent slot."""
    build_join = partial(_join_neighbouring_slots, threshold=threshold, span=span)
    join, (df, _) = build_join_collapsing_near_duplicates(
        build_join, _assign_time_slots(df, span), others
    )
    matched_keys = join.pairs().select("slot", "a.vector").distinct()
    return (
        lookup(df, matched_keys, ["slot", "vector"])
        .withColumn("vector", digest("bag"))
        .drop("slot")
    )


def _join_neighbouring_slots(
    slotted: DataFrame,
    others: DataFrame,
    threshold: float,
    span: int,
    party: str | None = None,
) -> SimilarityJoin:
    """Build the similarity join of `slotted` rows with `others` in the same or an adjacent slot."""
    keys = ["slot", party] if party else ["slot"]
    sides = [
        deduplicate_vectors(df, keys)
        for df in (slotted, _assign_time_slots(others, span, _NEIGHBOUR_SLOT_OFFSETS))
    ]
    return SimilarityJoin(*sides, threshold=threshold, party=party, scope=["slot"])


def _assign_time_slots(
    df: DataFrame, span: int, offsets: Sequence[int] = (0,)
) -> DataFrame:
    """Emit each row once per offset, with `slot` set to its time bucket plus that offset."""
    base_slot = floor_div(col("at"), span)
    return df.withColumn(
        "slot", explode(array(*[base_slot + offset for offset in offsets]))
    )


def _build_count_deltas(
    count_col: str, active_until: Column, resumes_at: Column
) -> list[Column]:
    """Build the deltas to `count_col` for a post counted through `active_until` and again from `resumes_at`.

    Either timestamp may be null. Deltas that do not apply have a null timestamp.
    """
    deltas = [
        (when(active_until.isNotNull(), MIN_BIGINT), 1),
        (active_until + 1, -1),
        (when(resumes_at.isNotNull(), greatest(resumes_at, active_until + 1)), 1),
    ]
    return [
        struct(
            timestamp.alias("at"),
            *[
                lit(delta if name == count_col else 0).alias(name)
                for name in ("before", "after")
            ],
        )
        for timestamp, delta in deltas
    ]
