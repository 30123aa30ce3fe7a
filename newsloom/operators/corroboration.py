"""Cross-publisher corroboration of a batch of headlines, as computed by the headline job.

Publishers are merged sequentially. A row that matches rows of the next publisher is repeated once
per match, with the scores added, and the rows it matched are dropped. Unmatched rows are kept,
unless a matched row on their side has the same `_id`. The duplicates multiply with each merge, so
they are tracked as a count, `copies`, and only the rows within the cap are ever expanded.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from newsloom.functions.numbers import floor_div
from newsloom.functions.text import TextCleaner, tokens
from newsloom.operators.joins import lookup
from newsloom.operators.near_copies import build_join_collapsing_near_duplicates
from newsloom.operators.ranking import first_per_group, top_per_group
from newsloom.operators.scoped_pairs import ScopedJoin
from newsloom.operators.similarity import SimilarityJoin, symmetrize_pairs
from newsloom.operators.terms import clean_pieces, deduplicate_vectors, with_bag
from newsloom.sources.messages import PUBLISHER_SCORE
from newsloom.sources.topics import BATCH_OFFSETS
from newsloom.workspace import materialize, get_shuffle_partitions

HEADLINE_THRESHOLD = 0.3
PUBLISHERS = ("cards", "wire", "search")

_ROW_COLUMNS = ["batch", "_id", "original_text", "source"]
_VARIANT_KEY = ["batch", "source", "vector"]


def with_batch(messages: DataFrame) -> DataFrame:
    """Add a `batch` column derived from the message offset, regardless of arrival time."""
    return messages.withColumn("batch", floor_div(col("msg_offset"), BATCH_OFFSETS))


@dataclass(frozen=True)
class CorroborationRules:
    """Corroboration settings and logic. Methods take headlines with batch, _id, text and source."""

    cleaner: TextCleaner
    publishers: tuple[str, ...] = PUBLISHERS
    threshold: float = HEADLINE_THRESHOLD
    cap: int = 350

    def rows(self, headlines: DataFrame) -> DataFrame:
        """Return each batch's first `cap` rows: batch, position, _id, original_text, source, score."""
        last_position = least(col("position") + col("copies") - 1, lit(self.cap))
        positions = sequence(col("position").cast("int"), last_position.cast("int"))
        return self._leaders(headlines).select(
            "batch", explode(positions).alias("position"), *_ROW_COLUMNS[1:], "score"
        )

    def writes(self, headlines: DataFrame) -> DataFrame:
        """Return the rows each batch upserts into the store: its first row for each `_id`."""
        first_rows = first_per_group(
            self._leaders(headlines), ["batch", "_id"], ["position"]
        )
        text = self.cleaner.last_piece("original_text").alias("text")
        return first_rows.select(
            "batch", "_id", "original_text", text, "score", "source"
        )

    def last_writes(self, headlines: DataFrame) -> DataFrame:
        """Return the row of `writes` from the latest batch for each `_id`."""
        return first_per_group(self.writes(headlines), ["_id"], [desc("batch")])

    def merged(self, headlines: DataFrame) -> DataFrame:
        """Return the distinct rows before capping, with their score and `copies`, counted up to `cap`."""
        segments = clean_pieces(
            headlines.filter(col("source").isin(*self.publishers)), self.cleaner
        )
        segments = with_bag(segments, tokens("text")).groupBy(
            *_ROW_COLUMNS, "vector", "bag"
        )
        segments = materialize(segments.agg(count("*").alias("copies")))
        variants = _group_text_variants(
            segments.repartition(get_shuffle_partitions(segments.sparkSession), "batch")
        )
        join = ScopedJoin(
            variants, threshold=self.threshold, party="source", scope="batch"
        )
        if join.is_crowded():
            join, (segments,) = build_join_collapsing_near_duplicates(
                self._join_of, segments
            )
        links = symmetrize_pairs(materialize(join.pairs()))
        links = links.select("batch", "a.source", "a.vector", col("b").alias("partner"))

        merged = segments.drop("bag").withColumn(
            "score", lit(PUBLISHER_SCORE).cast("bigint")
        )
        for index, publisher in enumerate(self.publishers[1:], start=1):
            is_earlier = col("source").isin(*self.publishers[:index])
            active_links = links.filter(
                is_earlier & (col("partner.source") == publisher)
            )
            if index > 1:
                # Rows dropped by an earlier merge no longer match anything.
                merged = materialize(merged)
                active_links = lookup(
                    active_links, merged.select(*_VARIANT_KEY).distinct(), _VARIANT_KEY
                )
            merged = self._merge(merged, publisher, active_links)
        return merged.groupBy(*_ROW_COLUMNS, "score").agg(
            F.sum("copies").alias("copies")
        )

    def _join_of(self, segments: DataFrame) -> SimilarityJoin:
        """Build the similarity join for batches with many near-duplicates."""
        return SimilarityJoin(
            _group_text_variants(segments),
            threshold=self.threshold,
            party="source",
            scope=["batch"],
        )

    def _merge(self, df: DataFrame, publisher: str, links: DataFrame) -> DataFrame:
        """Merge the rows of `publisher` into those of earlier publishers, using the matches in `links`."""
        is_new = col("source") == publisher
        is_pending = ~col("source").isin(
            *self.publishers[: self.publishers.index(publisher)]
        )
        side = when(is_new, "new").when(is_pending, "waiting").otherwise("merged")
        endpoints = array(struct("source", "vector", "partner.copies"), col("partner"))
        grouped_matches = links.select("batch", inline(endpoints)).groupBy(
            *_VARIANT_KEY
        )
        df = lookup(
            df,
            grouped_matches.agg(F.sum("copies").alias("matches")),
            _VARIANT_KEY,
            "left",
        )

        is_matched = col("matches").isNotNull()
        # A batch has a fixed number of offsets, so window partitions stay small even for a hot `_id`.
        id_has_match = bool_or(is_matched).over(
            Window.partitionBy("batch", "_id", side)
        )
        retained_df = df.withColumn("taken", id_has_match).filter(
            ~col("taken") | (is_matched & ~is_new)
        )
        multiplier = least(coalesce("matches", lit(1)), lit(self.cap))
        return retained_df.select(
            *_ROW_COLUMNS,
            "vector",
            least(col("copies") * multiplier, lit(self.cap)).alias("copies"),
            (col("score") + when(is_matched, PUBLISHER_SCORE).otherwise(0)).alias(
                "score"
            ),
        )

    def _leaders(self, headlines: DataFrame) -> DataFrame:
        """Return the distinct rows ranked within the cap, with the `position` of their first copy."""
        order = [desc("score"), *_ROW_COLUMNS[1:]]
        top_rows = top_per_group(self.merged(headlines), ["batch"], order, self.cap)
        cumulative_copies = F.sum("copies").over(
            Window.partitionBy("batch").orderBy("rank")
        )
        positioned = top_rows.withColumn(
            "position", cumulative_copies - col("copies") + 1
        )
        return positioned.filter(col("position") <= self.cap)


def _group_text_variants(segments: DataFrame) -> DataFrame:
    """Deduplicate vectors per batch and publisher, summing their `copies`."""
    return deduplicate_vectors(segments, ["batch", "source"], copies=F.sum("copies"))
