"""Find archived headlines that corroborate each other.

Duplicate headlines would make the number of matching pairs quadratic. Matching therefore runs on
*variants* (headlines grouped by source and term vector), and reports are computed from the variants
and their row counts. Only `pairs` expands the matches into individual headline pairs.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, struct, zeroifnull

from newsloom.functions.numbers import sum_or_zero
from newsloom.operators.corroboration import HEADLINE_THRESHOLD
from newsloom.operators.crowds import (
    assign_vector_groups,
    match_vector_groups,
    aggregate_vector_groups,
)
from newsloom.operators.joins import lookup, tiled_join
from newsloom.operators.near_copies import build_join_collapsing_near_duplicates
from newsloom.operators.similarity import SimilarityJoin, symmetrize_pairs
from newsloom.operators.terms import deduplicate_vectors
from newsloom.sources.messages import PUBLISHER_SCORE
from newsloom.workspace import materialize, materialize_with_metrics

VARIANT_KEYS = ["source", "vector"]


def aggregate_variants(headlines: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per variant: its terms, `copies`, minimum headline_id `first_id` and `aggregates`."""
    return deduplicate_vectors(
        headlines,
        ["source"],
        copies=count("*"),
        first_id=F.min("headline_id"),
        **aggregates,
    )


@dataclass(frozen=True)
class Matches:
    """Headlines with their `vector`, and the `links` (a, b, similarity) between their variants.

    If the underlying `join` is provided and is dense (`is_crowded`), `support` and `spanning` avoid
    enumerating the links.
    """

    headlines: DataFrame
    links: DataFrame
    join: SimilarityJoin | None = None

    @classmethod
    def find(
        cls,
        bags: DataFrame,
        threshold: float = HEADLINE_THRESHOLD,
        min_bound: float = 0.0,
        **aggregates: Column,
    ) -> "Matches":
        """Match the output of `build_headline_bags` across sources, computing `aggregates` per variant."""

        def build_join(headlines: DataFrame) -> SimilarityJoin:
            vectors = aggregate_variants(headlines, **aggregates)
            return SimilarityJoin(
                vectors, threshold=threshold, party="source", min_bound=min_bound
            )

        join, (headlines,) = build_join_collapsing_near_duplicates(
            build_join, materialize(bags)
        )
        return cls(headlines, join.pairs(), join)

    def materialized(self) -> "Matches":
        """Return a copy with the links materialized, for plans that read them more than once."""
        return replace(self, links=materialize(self.links))

    def spanning(self) -> "Matches":
        """Return matches whose links form a spanning subgraph with the same connected components.

        Link endpoints have at least first_id, source and vector.
        """
        if not self._is_crowded():
            return self
        members, group_pairs = self._crowds()
        representatives = group_pairs.groupBy("a.crowd").agg(
            F.min("b.first").alias("b")
        )
        links = (
            lookup(members, representatives, ["crowd"])
            .select(_variant_id_struct().alias("a"), "b")
            .union(group_pairs.select("a.first", "b.first"))
            .union(
                self.join.rare_term_pairs().select(
                    _variant_id_struct("a."), _variant_id_struct("b.")
                )
            )
        )
        return Matches(self.headlines, links)

    def partners(self) -> DataFrame:
        """Return one row per variant `a` and match `b`, with the source and vector of `a` as columns."""
        return symmetrize_pairs(self.links).select("a.source", "a.vector", "*")

    def attach(self, per_variant: DataFrame, how: str = "left") -> DataFrame:
        """Join the headlines to `per_variant` on the variant keys."""
        return lookup(self.headlines, per_variant, VARIANT_KEYS, how)

    def pairs(self) -> DataFrame:
        """Return all matching headline pairs: id_a < id_b, source_a, source_b, similarity."""
        max_copies = greatest("a.copies", "b.copies")
        links, metrics = materialize_with_metrics(self.links, copies=F.max(max_copies))
        # For a variant without duplicates, first_id is its only headline, so most links need no join.
        endpoint_exprs = [
            f"struct({side}.first_id AS headline_id, {side}.source) AS {side}"
            for side in ("a", "b")
        ]
        singleton_pairs = links.filter(max_copies == 1).selectExpr(
            *endpoint_exprs, "similarity"
        )
        pairs = links.filter(max_copies > 1)
        for side in ("a", "b"):
            members = self.headlines.select(
                *VARIANT_KEYS, struct("headline_id", "source").alias(side)
            )
            keyed_pairs = pairs.select(f"{side}.source", f"{side}.vector", "*").drop(
                side
            )
            pairs = tiled_join(
                keyed_pairs, members, VARIANT_KEYS, largest_group=metrics["copies"] or 0
            )
        low = least("a", "b")
        high = greatest("a", "b")
        return singleton_pairs.union(pairs.select(*singleton_pairs.columns)).select(
            low["headline_id"].alias("id_a"),
            high["headline_id"].alias("id_b"),
            low["source"].alias("source_a"),
            high["source"].alias("source_b"),
            "similarity",
        )

    def support(self) -> DataFrame:
        """Return the headlines with matches, publishers, score and best_match_id columns added."""
        if self._is_crowded():
            match_stats = self._crowded_tallies()
        else:
            match_stats = self.partners().select(*VARIANT_KEYS, *_match_stat_columns())
        per_source = _aggregate_match_stats(match_stats, *VARIANT_KEYS)
        per_variant = per_source.groupBy(*VARIANT_KEYS).agg(
            sum_or_zero("matches").alias("matches"),
            count("*").alias("others"),
            F.min("best")["first_id"].alias("best_match_id"),
        )
        publisher_count = zeroifnull("others") + 1
        support_columns = {
            "matches": zeroifnull("matches"),
            "publishers": publisher_count,
            "score": publisher_count * PUBLISHER_SCORE,
        }
        return self.attach(per_variant).withColumns(support_columns).drop("others")

    def _is_crowded(self) -> bool:
        return self.join is not None and self.join.is_crowded()

    def _crowds(self) -> tuple[DataFrame, DataFrame]:
        """Return the variants with their vector group (`crowd`), and the matching pairs of groups."""
        members = assign_vector_groups(self.join)
        aggregates = {
            "copies": F.sum("copies"),
            "first_id": F.min("first_id"),
            "first": F.min(_variant_id_struct()),
        }
        return members, materialize(
            match_vector_groups(
                aggregate_vector_groups(members, "source", **aggregates), self.join
            )
        )

    def _crowded_tallies(self) -> DataFrame:
        """Return each variant's group-level match stats, plus additional or closer rare-term matches."""
        members, group_pairs = self._crowds()
        per_group = _aggregate_match_stats(
            group_pairs.select("a.crowd", *_match_stat_columns()), "crowd"
        )
        group_stats = lookup(
            members.select(*VARIANT_KEYS, "crowd"), per_group, ["crowd"]
        ).drop("crowd")

        rare_pairs = self.join.rare_term_pairs()
        for side in ("a", "b"):
            group_ids = members.select("first_id", col("crowd").alias(f"{side}_crowd"))
            rare_pairs = lookup(
                rare_pairs.withColumn("first_id", col(side).first_id),
                group_ids,
                ["first_id"],
            )
        counted = group_pairs.selectExpr(
            "a.crowd AS a_crowd", "b.crowd AS b_crowd", "true AS is_counted"
        )
        rare_pairs = symmetrize_pairs(
            lookup(rare_pairs, counted, ["a_crowd", "b_crowd"], "left")
        )
        rare_stats = rare_pairs.select(
            "a.source", "a.vector", "is_counted", *_match_stat_columns()
        )
        rare_stats = rare_stats.withColumn(
            "matches", expr("if(is_counted, 0, matches)")
        ).drop("is_counted")
        return group_stats.unionByName(rare_stats)


def _variant_id_struct(prefix: str = "") -> Column:
    return struct(*[f"{prefix}{name}" for name in ("first_id", *VARIANT_KEYS)])


def _match_stat_columns() -> list[Column]:
    """Return the stat columns for match `b`: `other_source`, the `matches` count and the `best` sort key."""
    sort_key = struct((-col("similarity")).alias("distance"), "b.first_id").alias(
        "best"
    )
    return [
        col("b.source").alias("other_source"),
        col("b.copies").alias("matches"),
        sort_key,
    ]


def _aggregate_match_stats(match_stats: DataFrame, *keys: str) -> DataFrame:
    grouped = match_stats.groupBy(*keys, "other_source")
    return grouped.agg(F.sum("matches").alias("matches"), F.min("best").alias("best"))
