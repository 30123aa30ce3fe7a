"""Cluster headlines into stories, the connected components of the match graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    struct,
    when,
    zeroifnull,
)

from newsloom.functions.numbers import sum_or_zero
from newsloom.functions.vectors import digest
from newsloom.operators.corroboration import HEADLINE_THRESHOLD
from newsloom.operators.graph import connected_components, find_roots, page_rank
from newsloom.operators.joins import lookup
from newsloom.operators.matches import VARIANT_KEYS, Matches
from newsloom.operators.near_copies import build_join_collapsing_near_duplicates
from newsloom.operators.ordered import aggregate_as_of, running_min
from newsloom.operators.similarity import SimilarityJoin, symmetrize_pairs
from newsloom.operators.terms import deduplicate_vectors
from newsloom.sources.messages import PUBLISHER_SCORE
from newsloom.workspace import materialize, materialize_with_metrics


def with_story_id(bags: DataFrame) -> DataFrame:
    """Add `story_id`, the smallest headline_id in each headline's connected component.

    Duplicates within a source do not match each other, so they only share a story through a match
    from another source.
    """
    matches = Matches.find(bags).spanning().materialized()
    edges = matches.links.select(
        col("a.first_id").alias("a"), col("b.first_id").alias("b")
    )
    nodes = (
        matches.partners()
        .select(*VARIANT_KEYS, col("a.first_id").alias("node"))
        .distinct()
    )
    stories = nodes.join(connected_components(edges), "node").drop("node")
    labelled = matches.attach(stories).withColumn(
        "story_id", coalesce("component", "headline_id")
    )
    return labelled.drop("component")


def with_story_size(headlines: DataFrame) -> DataFrame:
    """Add `story_size`, the number of headlines in each headline's story."""
    headlines = materialize(headlines)
    sizes = headlines.groupBy("story_id").agg(count("*").alias("story_size"))
    return lookup(headlines, sizes, ["story_id"])


def extend_stories(
    existing: DataFrame, incoming: DataFrame, threshold: float = HEADLINE_THRESHOLD
) -> DataFrame:
    """Incrementally add `incoming` headlines to stories, without comparing `existing` ones to each other.

    Both inputs have headline_id, source and bag; `existing` also has story_id. Returns all
    headlines with their new `story_id` and their `old_story_id`, which is null for incoming rows.
    """

    def build_join(headlines: DataFrame) -> SimilarityJoin:
        has_incoming = bool_or(isnull("old_story_id"))
        variants = materialize(
            deduplicate_vectors(
                headlines, ["source"], node=F.min("node"), arrived=has_incoming
            )
        )
        return SimilarityJoin(
            variants.filter("arrived"), variants, threshold=threshold, party="source"
        )

    existing = existing.withColumnRenamed("story_id", "old_story_id")
    headlines = existing.unionByName(incoming, allowMissingColumns=True).withColumns(
        {"vector": digest("bag"), "node": coalesce("old_story_id", "headline_id")}
    )
    join, (headlines,) = build_join_collapsing_near_duplicates(build_join, headlines)
    pairs = materialize(join.pairs())

    # A pair connects two variants and, transitively, all of their duplicates.
    matched_variants = (
        symmetrize_pairs(pairs)
        .select("a.source", "a.vector", col("a.node").alias("hub"))
        .distinct()
    )
    duplicate_edges = lookup(headlines, matched_variants, VARIANT_KEYS).select(
        "node", "hub"
    )
    edges = pairs.select("a.node", "b.node").union(duplicate_edges).toDF("a", "b")
    merged = lookup(headlines, connected_components(edges), ["node"], "left")
    return merged.withColumn("story_id", coalesce("component", "node")).drop(
        "component", "node"
    )


def classify_story_changes(extended: DataFrame) -> DataFrame:
    """Classify each changed story in the output of `extend_stories` as new, grown or merged."""
    headline_counts = extended.groupBy("story_id", "old_story_id").count()
    is_new = isnull("old_story_id")
    stories = headline_counts.groupBy("story_id").agg(
        sum_or_zero(when(is_new, col("count"))).alias("new_headlines"),
        sum_or_zero(when(~is_new, col("count"))).alias("old_headlines"),
        count("old_story_id").alias("old_stories"),
    )
    old_story_count = col("old_stories")
    change_type = (
        when(old_story_count == 0, "new")
        .when(old_story_count == 1, "grown")
        .otherwise("merged")
    )
    return stories.filter(col("new_headlines") > 0).withColumn("change", change_type)


def score_stories(headlines: DataFrame, assigned_posts: DataFrame) -> DataFrame:
    """Return one row per story, scored by publisher count and the engagement of its assigned posts."""
    engagement = assigned_posts.groupBy("headline_id").agg(
        count("*").alias("posts"), F.sum("score").alias("engagement")
    )
    per_source = headlines.join(engagement, "headline_id", "left").groupBy(
        "story_id", "source"
    )
    per_source = per_source.agg(
        F.min(struct("seen_at", "headline_id", "source", "text")).alias("first"),
        count("*").alias("headlines"),
        F.sum("posts").alias("posts"),
        F.sum("engagement").alias("engagement"),
    )
    earliest = F.min("first")
    return per_source.groupBy("story_id").agg(
        earliest["text"].alias("title"),
        earliest["source"].alias("first_source"),
        earliest["seen_at"].alias("first_seen_at"),
        F.sum("headlines").alias("headlines"),
        count("*").alias("publishers"),
        sum_or_zero("posts").alias("posts"),
        (count("*") * PUBLISHER_SCORE + sum_or_zero("engagement")).alias("score"),
    )


def build_lineage(bags: DataFrame) -> DataFrame:
    """Return each headline's `parent_id` (its most similar earlier match), `root_id` and `depth`.

    Only the earliest headline of a matching variant can be a parent. Each matching variant therefore
    contributes one candidate, and an as-of aggregation picks the best one preceding each headline.
    """
    keyed_bags = bags.withColumn("place", struct("seen_at", "headline_id")).drop(
        "seen_at"
    )
    matches = Matches.find(keyed_bags, place=F.min("place"))
    candidates = matches.materialized().partners()
    candidates = candidates.select(
        *VARIANT_KEYS,
        "b.place",
        struct(-col("similarity"), "b.place").alias("candidate")
    )
    best_matches = aggregate_as_of(
        matches.headlines,
        candidates,
        VARIANT_KEYS,
        ["place"],
        best=running_min("candidate"),
    )
    parents = materialize(
        best_matches.select("headline_id", "best.place.headline_id").toDF(
            "node", "parent"
        )
    )
    roots = find_roots(parents.filter(col("parent").isNotNull()))
    return parents.join(roots, "node", "left").select(
        col("node").alias("headline_id"),
        col("parent").alias("parent_id"),
        coalesce("root", "node").alias("root_id"),
        zeroifnull("depth").alias("depth"),
    )


def centrality(
    bags: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank of matched headlines: headline_id, partners, centrality.

    Duplicates have the same neighbours and therefore the same rank, so PageRank runs on variants.
    """
    matches = Matches.find(bags).materialized()
    weight = col("similarity") * col("b.copies")
    nodes = matches.partners().groupBy(*VARIANT_KEYS, col("a.first_id").alias("node"))
    nodes = nodes.agg(F.sum("b.copies").alias("partners"), F.sum(weight).alias("total"))
    nodes, metrics = materialize_with_metrics(nodes, nodes=count("*"))
    edges = matches.partners().select("a.first_id", "b.first_id", weight)
    total_weights = nodes.select(col("node").alias("origin"), "total")
    edges = lookup(
        edges.toDF("node", "origin", "weight"), total_weights, ["origin"]
    ).select("node", "origin", (col("weight") / col("total")).alias("share"))
    ranked = nodes.join(page_rank(edges, metrics["nodes"], iterations, damping), "node")
    return matches.attach(ranked, "inner").select(
        "headline_id", "partners", col("value").alias("centrality")
    )
