"""Collapse near-duplicates, such as one text sent a million times with different serial numbers.

Rows are only compared across *parties*: between sources, or between posts and headlines. A term
used by only one party can never be shared by a pair and contributes only to its vector's norm. Such
terms can therefore be replaced by numbered placeholders without changing any cosine similarity. The
resulting bag is a *template* (the `outline` column), and rows with the same template are compared
once, like exact duplicates.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    row_number,
    xxhash64,
)

from newsloom.functions.vectors import to_bag_of_words, digest
from newsloom.operators.joins import lookup
from newsloom.operators.similarity import SimilarityJoin
from newsloom.operators.terms import compute_term_weights
from newsloom.workspace import materialize


def build_join_collapsing_near_duplicates(
    build_join: Callable[..., SimilarityJoin], *sides: DataFrame
) -> tuple[SimilarityJoin, Sequence[DataFrame]]:
    """Return `build_join(*sides)`, and the `sides` with the `vector` key that the join uses for each row.

    Collapsing takes two extra passes over the terms, so it only runs if the join is dense (`is_crowded`).
    """
    join = build_join(*sides)
    if not join.is_crowded():
        return join, sides

    tagged = [
        side.withColumn("party", xxhash64(join.party or lit(index)))
        for index, side in enumerate(sides)
    ]
    bags = reduce(
        DataFrame.union, [side.select("party", "vector", "bag") for side in tagged]
    )
    templates = materialize(_compute_bag_templates(bags.distinct()))
    collapsed = [
        materialize(
            lookup(side, templates, ["party", "vector"], "left")
            .fillna({"outline": ""})
            .withColumn("vector", digest("outline"))
            .drop("party")
        )
        for side in tagged
    ]
    join = build_join(
        *[side.drop("bag").withColumnRenamed("outline", "bag") for side in collapsed]
    )
    return join, [side.drop("outline") for side in collapsed]


def _compute_bag_templates(bags: DataFrame) -> DataFrame:
    """Compute each bag's template (`outline`) per party. Placeholders never match across parties."""
    postings = compute_term_weights(bags).select("party", "vector", "term", "tf")
    terms = postings.groupBy("term").agg(expr("min(party) != max(party) AS is_shared"))
    term_index = row_number().over(
        Window.partitionBy("party", "vector").orderBy("is_shared", "tf")
    )
    indexed = lookup(postings, terms, ["term"]).withColumn("number", term_index)
    token = expr("if(is_shared, '=' || term, concat_ws('_', '', party, number))")
    tokens = flatten(collect_list(array_repeat(token, col("tf").cast("int"))))
    return indexed.groupBy("party", "vector").agg(
        to_bag_of_words(tokens).alias("outline")
    )
