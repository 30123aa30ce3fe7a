"""Approximate similarity joins that are cheaper but miss some weak matches.

The exact join spends most of its time on pairs that share only common terms, and few of those
match. Pruning puts an upper bound on each pair's cosine similarity, and these joins skip pairs whose
bound is below a fixed `min_bound`. They behave the same at any input size and do not sample. Every
row is considered, every match with a similarity above `min_bound` is found, and every result is a
true match with its exact similarity. The bound depends only on the rows, so results are deterministic.
"""

from pyspark.sql import DataFrame

from newsloom.functions.text import TextCleaner
from newsloom.operators.assignment import PostMatches
from newsloom.operators.matches import Matches

HEADLINE_MIN_BOUND = 0.5
POST_MIN_BOUND = 0.3


def find_approximate_matches(
    bags: DataFrame, min_bound: float = HEADLINE_MIN_BOUND
) -> Matches:
    """Approximate `Matches.find`, keeping every match with a cosine similarity above `min_bound`."""
    return Matches.find(bags, min_bound=min_bound)


def find_approximate_post_matches(
    posts: DataFrame,
    stored: DataFrame,
    cleaner: TextCleaner,
    min_bound: float = POST_MIN_BOUND,
) -> PostMatches:
    """Approximate `PostMatches.find`, keeping every match with a cosine similarity above `min_bound`."""
    return PostMatches.find(posts, stored, cleaner, min_bound=min_bound)
