"""Reports on the matches in the headline archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from newsloom.functions.numbers import floor_div, sum_or_zero
from newsloom.functions.times import SECOND, to_micros
from newsloom.functions.vectors import digest, exceeds_threshold
from newsloom.operators.corroboration import HEADLINE_THRESHOLD
from newsloom.operators.crowds import (
    assign_vector_groups,
    match_vector_groups,
    aggregate_vector_groups,
)
from newsloom.operators.joins import lookup, tiled_join
from newsloom.operators.matches import VARIANT_KEYS, Matches
from newsloom.operators.ordered import running_sum, with_running_aggregates
from newsloom.operators.ranking import first_per_group, top_per_group
from newsloom.operators.similarity import SimilarityJoin, symmetrize_pairs
from newsloom.operators.terms import deduplicate_vectors
from newsloom.workspace import materialize


def find_uncorroborated_headlines(bags: DataFrame) -> DataFrame:
    """Return unmatched headlines, setting `hidden_by_id` if a matched one has the same _id and source."""
    matches = Matches.find(bags).spanning()
    matched = (
        matches.partners().select(*VARIANT_KEYS, lit(True).alias("matched")).distinct()
    )
    flagged = materialize(matches.attach(matched))
    matched_keys = flagged.filter("matched").select(
        "_id", "source", lit(True).alias("hidden_by_id")
    )
    unmatched = flagged.filter(col("matched").isNull()).drop("matched", "vector")
    return lookup(unmatched, matched_keys.distinct(), ["_id", "source"], "left").fillna(
        {"hidden_by_id": False}
    )


def find_related_headlines(
    bags: DataFrame, limit: int = 5, threshold: float = HEADLINE_THRESHOLD
) -> DataFrame:
    """Return each headline's nearest neighbors with different text: rank, related_id, similarity.

    Headlines with the same vector share a candidate list. It holds at most `limit` headlines per
    text, so `2 * limit` candidates are enough for each headline to exclude its own duplicates.
    """
    headlines = bags.select(
        "headline_id", "vector", "bag", digest("text").alias("text_key")
    )
    headlines = materialize(headlines)
    eligible = top_per_group(headlines, ["vector", "text_key"], ["headline_id"], limit)
    eligible = top_per_group(eligible, ["vector"], ["headline_id"], 2 * limit)
    candidate = struct(col("headline_id").alias("related_id"), "text_key")
    vectors = materialize(
        deduplicate_vectors(eligible, offers=sort_array(collect_list(candidate)))
    )

    join = SimilarityJoin(vectors, threshold=threshold)
    pairs = join.rare_term_pairs() if join.is_crowded() else join.pairs()
    links = symmetrize_pairs(pairs).select("a.vector", "b.offers", "similarity")
    links = links.unionByName(
        vectors.select("vector", "offers", lit(1.0).alias("similarity"))
    )
    candidates = links.select("vector", "similarity", inline("offers"))
    if join.is_crowded():
        candidates = candidates.unionByName(_get_top_group_candidates(join, 2 * limit))
        candidates = first_per_group(
            candidates, ["vector", "related_id"], [desc("similarity")]
        )
    ranked = top_per_group(
        candidates, ["vector"], [desc("similarity"), "related_id"], 2 * limit
    )
    entry = struct("rank", "related_id", "text_key", "similarity")
    candidate_lists = ranked.groupBy("vector").agg(
        sort_array(collect_list(entry)).alias("entries")
    )

    non_duplicates = F.filter("entries", lambda x: x["text_key"] != col("text_key"))
    related = lookup(headlines.drop("bag"), candidate_lists, ["vector"]).select(
        "headline_id",
        posexplode(F.slice(non_duplicates, 1, limit)).alias("index", "pick"),
    )
    return related.select(
        "headline_id",
        (col("index") + 1).alias("rank"),
        "pick.related_id",
        "pick.similarity",
    )


def _get_top_group_candidates(join: SimilarityJoin, limit: int) -> DataFrame:
    """Return the top `limit` candidates of each vector's group.

    Group similarity is a lower bound: a shared rare term can only increase a pair's similarity.
    """
    members = assign_vector_groups(join)
    top_members = top_per_group(
        members.select("crowd", inline("offers")), ["crowd"], ["related_id"], limit
    )
    candidate_lists = top_members.groupBy("crowd").agg(
        collect_list(struct("related_id", "text_key")).alias("offers")
    )
    groups = materialize(
        aggregate_vector_groups(members).join(candidate_lists, "crowd")
    )
    self_links = groups.selectExpr("crowd", "offers", "inner_similarity AS similarity")
    links = match_vector_groups(groups, join).select(
        "a.crowd", "b.offers", "similarity"
    )
    links = links.unionByName(
        self_links.filter(exceeds_threshold(col("similarity"), join.threshold))
    )
    candidates = links.select("crowd", "similarity", inline("offers"))
    top_candidates = top_per_group(
        candidates, ["crowd"], [desc("similarity"), "related_id"], limit
    )
    return lookup(members.select("vector", "crowd"), top_candidates, ["crowd"]).drop(
        "crowd", "rank"
    )


def compute_source_overlap(bags: DataFrame) -> DataFrame:
    """Compute headline overlap and median lead time for each ordered pair of sources."""
    matches = Matches.find(bags, first_seen_at=F.min("seen_at"))
    coverage = matches.partners().groupBy(
        *VARIANT_KEYS, col("b.source").alias("other_source")
    )
    coverage = materialize(coverage.agg(F.min("b.first_seen_at").alias("covered_at")))
    lead_time = (to_micros("covered_at") - to_micros("seen_at")).alias("lead")
    pair_keys = ["source", "other_source"]
    lead_counts = (
        tiled_join(coverage, matches.headlines, VARIANT_KEYS)
        .groupBy(*pair_keys, lead_time)
        .count()
    )
    lead_counts = materialize(lead_counts)

    totals = lead_counts.groupBy(*pair_keys).agg(F.sum("count").alias("covered"))
    cumulative = with_running_aggregates(
        lead_counts, pair_keys, ["lead"], below=running_sum("count")
    )
    midpoint = col("covered") / 2
    is_median = (col("below") <= midpoint) & (col("below") + col("count") >= midpoint)
    summary = (
        lookup(cumulative, totals, pair_keys)
        .groupBy(*pair_keys, "covered")
        .agg(
            F.sum(when(col("lead") > 0, col("count"))).alias("ahead"),
            (avg(when(is_median, col("lead"))) / SECOND).alias("median_lead_seconds"),
        )
    )
    report = _build_source_matrix(matches.headlines).join(summary, pair_keys, "left")
    return report.fillna(0, ["covered", "ahead"]).select(
        *pair_keys,
        "headlines",
        "covered",
        (col("covered") / col("headlines")).alias("share"),
        "ahead",
        "median_lead_seconds",
    )


def _build_source_matrix(headlines: DataFrame) -> DataFrame:
    """Cross join the per-source totals, producing one row per source pair in the overlap report.

    The constant join key is only there so that `tiled_join` can distribute the work across tasks.
    """
    sources = headlines.groupBy("source").agg(count("*").alias("headlines"))
    sources = materialize(sources.withColumn("report", lit(0)))
    other_sources = sources.select("report", col("source").alias("other_source"))
    source_pairs = tiled_join(sources, other_sources, ["report"]).drop("report")
    return source_pairs.filter(col("source") != col("other_source"))


def sweep_thresholds(bags: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Count pairs and matched headlines per threshold, using a single join at the lowest threshold."""
    matches = Matches.find(bags, min(percents) / 100)
    per_variant = matches.partners().groupBy(*VARIANT_KEYS, "a.copies")
    per_variant = per_variant.agg(
        *[
            F.sum(
                when(
                    exceeds_threshold(col("similarity"), percent / 100), col("b.copies")
                )
            ).alias(f"partners_{percent}")
            for percent in percents
        ]
    )
    # Each pair is counted in both directions, so halve the total.
    threshold_stats = [
        struct(
            lit(percent).alias("threshold_percent"),
            floor_div(sum_or_zero(col("copies") * col(f"partners_{percent}")), 2).alias(
                "pairs"
            ),
            sum_or_zero(when(col(f"partners_{percent}") > 0, col("copies"))).alias(
                "matched"
            ),
        )
        for percent in percents
    ]
    sweep = per_variant.agg(array(*threshold_stats).alias("lines")).select(
        inline("lines")
    )
    headline_count = matches.headlines.agg(count("*")).scalar()
    return sweep.withColumn("unmatched", headline_count - col("matched"))


def select_daily_top_headlines(bags: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's most corroborated headlines, excluding any outranked by a match or duplicate."""
    matches = Matches.find(bags).materialized()
    sort_key = struct(-col("score"), -col("matches"), "headline_id").alias("standing")
    day = col("seen_at").cast("date").alias("day")
    headlines = materialize(matches.support().select("*", day, sort_key))

    min_sort_key = F.min("standing")
    daily_best = headlines.groupBy(*VARIANT_KEYS, "day").agg(
        min_sort_key.alias("standing")
    )
    # There is one row per variant and day, so this join scales with days rather than duplicates.
    best_matches = tiled_join(
        matches.partners().select(*VARIANT_KEYS, "b"),
        materialize(daily_best),
        VARIANT_KEYS,
    )
    best_matches = best_matches.groupBy("b.source", "b.vector", "day").agg(
        min_sort_key.alias("rival")
    )

    deduplicated = first_per_group(headlines, ["day", "text"], ["standing"])
    eligible = lookup(
        deduplicated, best_matches, [*VARIANT_KEYS, "day"], "left"
    ).filter(col("rival").isNull() | (col("standing") < col("rival")))
    top_headlines = top_per_group(eligible, ["day"], ["standing"], limit)
    return top_headlines.select(
        "day", "rank", "headline_id", "text", "score", "matches"
    )
