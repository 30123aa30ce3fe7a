"""Exact results for stories with many near-duplicates, without enumerating every pair.

A vector group (the `crowd` column) holds the vectors of one party that have the same common terms
and norm. Two vectors that share no rare term have the cosine similarity of their groups, and two
that share one have a higher similarity. Counts, nearest neighbours and connected components can
therefore be computed between groups, then corrected for the pairs that share a rare term. There are
few such pairs, because each rare term occurs in few vectors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import any_value, col, expr, struct, to_json

from newsloom.functions.vectors import cosine_similarity, digest
from newsloom.operators.similarity import SimilarityJoin, symmetrize_pairs
from newsloom.workspace import materialize


def assign_vector_groups(join: SimilarityJoin) -> DataFrame:
    """Return the rows of a self-join with their group's ID (`crowd`), `terms` and `inner_similarity`.

    In a group's terms, rare terms are replaced by placeholders that match nothing.
    """
    party_columns = [join.party] if join.party else []
    vectors = join.split_vectors().withColumn(
        "crowd", digest(to_json(struct(*party_columns, "norm", "common")))
    )
    placeholders = "transform(rare, (weight, n) -> struct(concat_ws(' ', hex(crowd), n) AS term, weight AS weight))"
    common_squared_norm = expr(
        "aggregate(common.weight, 0D, (total, x) -> total + x * x)"
    )
    group_columns = {
        "terms": expr(f"map_from_entries(concat(common, {placeholders}))"),
        "inner_similarity": cosine_similarity(
            common_squared_norm, col("norm"), col("norm")
        ),
    }
    return materialize(
        vectors.withColumns(group_columns).drop("norm", "common", "rare")
    )


def aggregate_vector_groups(
    members: DataFrame, *keys: str, **aggregates: Column
) -> DataFrame:
    """Compute `aggregates` for each group that has a common term, keeping the `keys` its members share."""
    agg_columns = [expression.alias(name) for name, expression in aggregates.items()]
    groups = members.filter("inner_similarity > 0").groupBy(
        "crowd", "inner_similarity", *keys
    )
    return groups.agg(any_value("terms").alias("terms"), *agg_columns)


def match_vector_groups(groups: DataFrame, join: SimilarityJoin) -> DataFrame:
    """Pair each group `a` with every other group `b` whose members all match its own, using `join`'s settings."""
    return symmetrize_pairs(
        SimilarityJoin(groups, threshold=join.threshold, party=join.party).pairs()
    )
