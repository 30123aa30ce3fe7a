"""Sparse term vectors, represented as maps from term to weight.

A *bag of words* is a text's tokens, sorted and joined by spaces. Texts with the same term counts
have the same bag, so grouping by bag deduplicates them before comparison.
"""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    concat_ws,
    explode,
    expr,
    map_from_entries,
    sha2,
    sort_array,
    sqrt,
    struct,
    substring,
    unhex,
)


def to_bag_of_words(words: Column) -> Column:
    """Convert a token array to a sorted, space-separated bag of words."""
    return concat_ws(" ", sort_array(words))


def digest(text: Column | str) -> Column:
    """Hash a string to a 128-bit join key, using truncated SHA-256 because MD5 collisions can be forged."""
    return unhex(substring(sha2(text, 256), 1, 32))


def term_counts(bag: str) -> Column:
    """Build a term-frequency vector from a bag of words, using each term's run length as its count."""
    words = f"array_remove(split({bag}, ' '), '')"
    return expr(rf"""CASE WHEN size(array_distinct({words})) = size({words})
            THEN map_from_arrays({words}, array_repeat(1D, size({words})))
            ELSE map_from_entries(transform(
                regexp_extract_all({bag} || ' ', r'([^ ]+ )\1*+', 0),
                run -> struct(substring_index(run, ' ', 1), length(run) / instr(run, ' '))
            ))
        END""")


def collect_terms(term: Column | str, weight: Column | str) -> Column:
    """Aggregate a text's (term, weight) rows into a term vector. Terms must be distinct."""
    return map_from_entries(sort_array(collect_list(struct(term, weight))))


def explode_terms(vector: str) -> Column:
    """Explode a term vector into one (term, weight) row per entry."""
    return explode(vector).alias("term", "weight")


def squared_norm(vector: str) -> Column:
    """Compute the squared L2 norm of a term vector."""
    return expr(f"aggregate(map_values({vector}), 0D, (total, x) -> total + x * x)")


def dot_product(left: str, right: str) -> Column:
    """Compute the dot product of two term vectors.

    Most short texts have no repeated words, so a fast path counts shared terms when all weights are 1.
    """
    all_ones = [
        f"size(array_remove(map_values({vector}), 1D)) = 0" for vector in (left, right)
    ]
    products = f"map_zip_with({left}, {right}, (term, x, y) -> coalesce(x * y, 0D))"
    return expr(f"""CASE WHEN {" AND ".join(all_ones)}
            THEN size(array_intersect(map_keys({left}), map_keys({right})))
            ELSE aggregate(map_values({products}), 0D, (total, product) -> total + product)
        END""")


def cosine_similarity(
    dot: Column, left_squared_norm: Column, right_squared_norm: Column
) -> Column:
    """Compute the cosine similarity of two non-empty vectors as the square root of a single quotient.

    For term counts, the numerator and denominator are both integers, so mathematically equal
    similarities produce identical doubles.
    """
    return sqrt(F.pow(dot, 2) / (left_squared_norm * right_squared_norm))


def exceeds_threshold(similarity: Column, threshold: float) -> Column:
    """Check whether a `cosine_similarity` result exceeds the exact decimal value of `threshold`."""
    return similarity > math.sqrt(Fraction(str(threshold)) ** 2)
