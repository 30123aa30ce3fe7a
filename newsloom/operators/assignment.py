"""Assign each post to its best-matching stored headline.

Posts are compared segment by segment. Both sides are deduplicated before the join and the best
headline is chosen per distinct post vector, so a viral text costs no more than any other.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    explode,
    octet_length,
    size,
    translate,
)

from newsloom.functions.numbers import sum_or_zero
from newsloom.functions.text import TextCleaner, tokens
from newsloom.operators.joins import fits_broadcast, lookup, tiled_join
from newsloom.operators.near_copies import build_join_collapsing_near_duplicates
from newsloom.operators.ranking import first_per_group
from newsloom.operators.similarity import SimilarityJoin
from newsloom.operators.terms import deduplicate_vectors, with_bag
from newsloom.workspace import materialize, materialize_with_metrics

POST_THRESHOLD = 0.25

Tokenizer = Callable[[Column], Column]


def make_lowercase_tokenizer(cleaner: TextCleaner) -> Tokenizer:
    """Return a tokenizer that lowercases ASCII letters and removes stop words."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return lambda text: cleaner.content_words(
        tokens(translate(text, letters.upper(), letters))
    )


def match_sort_order() -> list[Column]:
    """Return the sort order that ranks a post's matches, best first."""
    return [desc("similarity"), asc("headline_key"), desc("msg_offset")]


def vectorize_post_segments(
    posts: DataFrame, cleaner: TextCleaner, tokenizer: Tokenizer = tokens
) -> DataFrame:
    """Return one row per post segment, with its bag of words and vector. Renames `_id` to `post_id`."""
    segments = posts.withColumn("text", explode(cleaner.pieces("text")["text"]))
    segments = with_bag(segments, tokenizer(col("text")))
    return segments.withColumnRenamed("_id", "post_id").drop("text", "source")


def vectorize_stored_headlines(
    stored: DataFrame, tokenizer: Tokenizer = tokens
) -> DataFrame:
    """Return the `headline_key`, bag of words and vector of stored headlines, whose text is already cleaned."""
    headlines = stored.select(col("_id").alias("headline_key"), "text")
    return with_bag(headlines, tokenizer(col("text"))).drop("text")


def stored_vectors(headlines: DataFrame) -> DataFrame:
    """Deduplicate `vectorize_stored_headlines` output by vector, keeping the smallest key as the tie-breaker."""
    return deduplicate_vectors(headlines, headline_key=F.min("headline_key"))


@dataclass(frozen=True)
class PostMatches:
    """Post segments (`pieces`), stored headlines, and the `links` (a, b, similarity) between their vectors."""

    pieces: DataFrame
    headlines: DataFrame
    links: DataFrame

    @classmethod
    def find(
        cls,
        posts: DataFrame,
        stored: DataFrame,
        cleaner: TextCleaner,
        threshold: float = POST_THRESHOLD,
        tokenizer: Tokenizer = tokens,
        min_bound: float = 0.0,
    ) -> "PostMatches":
        """Match `posts` (_id, msg_offset, text and any other columns) against the stored headlines."""
        segments = materialize(vectorize_post_segments(posts, cleaner, tokenizer))
        return cls._between(
            segments,
            vectorize_stored_headlines(stored, tokenizer),
            threshold=threshold,
            min_bound=min_bound,
        )

    @classmethod
    def of_trigger(
        cls, posts: DataFrame, headlines: DataFrame, cleaner: TextCleaner
    ) -> "PostMatches":
        """Match a micro-batch of posts against the output of `vectorize_stored_headlines`.

        Unlike with `find`, the result is only valid for `assigned`. For a small batch, headlines that
        share no term with the posts are dropped before any shuffle. For a backlog that pre-filter would
        shuffle each headline once per term, so filtering is left to the join.
        """
        segments, stats = materialize_with_metrics(
            vectorize_post_segments(posts, cleaner),
            rows=sum_or_zero(size(tokens("bag"))),
            text_bytes=sum_or_zero(octet_length("bag")),
        )
        if fits_broadcast(**stats):
            term = explode(tokens("bag")).alias("term")
            post_terms = broadcast(segments.select(term).distinct())
            headlines = (
                headlines.select("*", term)
                .join(post_terms, "term", "semi")
                .drop("term")
            )
        return cls._between(segments, headlines, threshold=POST_THRESHOLD)

    @classmethod
    def _between(
        cls, segments: DataFrame, headlines: DataFrame, **join_options: float
    ) -> "PostMatches":
        def build_join(segments: DataFrame, headlines: DataFrame) -> SimilarityJoin:
            return SimilarityJoin(
                deduplicate_vectors(segments), stored_vectors(headlines), **join_options
            )

        join, (segments, headlines) = build_join_collapsing_near_duplicates(
            build_join, segments, headlines
        )
        return cls(segments, headlines, join.pairs())

    def materialized(self) -> "PostMatches":
        """Return a copy with `links` materialized, for plans that read them more than once."""
        return replace(self, links=materialize(self.links))

    def assigned(self, within: Sequence[str] = ()) -> DataFrame:
        """Return each post's best-matching message, with its `headline_key` and `similarity`.

        Posts are deduplicated globally, or per value of the `within` columns.
        """
        links = self.links.select("a.vector", "b.headline_key", "similarity")
        best_matches = first_per_group(links, ["vector"], match_sort_order()[:2])
        matched = lookup(self.pieces.drop("bag"), best_matches, ["vector"]).drop(
            "vector"
        )
        return first_per_group(matched, [*within, "post_id"], match_sort_order())

    def pairs(self, *post_columns: str) -> DataFrame:
        """Return all matches, with the highest `similarity` per `post_columns` and `headline_key`."""
        headlines = materialize(self.headlines.drop("bag"))
        per_vector = materialize(self.per_headline_vector(*post_columns))
        return tiled_join(per_vector, headlines, ["vector"]).drop("vector")

    def per_headline_vector(self, *post_columns: str) -> DataFrame:
        """Like `pairs`, but grouped by headline `vector` instead of `headline_key`."""
        links = self.links.select(
            "a.vector", col("b.vector").alias("matched"), "similarity"
        )
        posts = self.pieces.select(*post_columns, "vector")
        matched = tiled_join(posts, materialize(links), ["vector"])
        return matched.groupBy(*post_columns, col("matched").alias("vector")).agg(
            F.max("similarity").alias("similarity")
        )
