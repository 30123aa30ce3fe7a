"""The headline store: one scored headline per `_id`.

Two jobs write to the store, each to its own table set. Headline jobs write `content`, the
headlines with their publisher score. Post jobs write `engagement`, the effect that posts have on the
score of one *revision* of a headline. That effect is applied to the current publisher score at read
time, so neither job can overwrite or block the other. A headline retains its engagement when other
headlines in its batch raise its score, and resets to its publisher score when it is replaced.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64, zeroifnull

from newsloom.functions.effects import EFFECT_TYPE, apply_effects
from newsloom.functions.text import tokens
from newsloom.operators.terms import with_bag
from newsloom.sources.table_set import Table, TableSet, Transaction
from newsloom.sources.tables import STORED_SCHEMA

STORED_COLUMNS = ("_id", "original_text", "text", "score", "source")

HEADLINES = Table(
    "headlines",
    f"{STORED_SCHEMA}, revision bigint, bag string, vector binary",
    key=("_id",),
)
SCORES = Table(
    "scores",
    f"_id string, revision bigint, days array<struct<number bigint, posts bigint, effect {EFFECT_TYPE}>>",
    key=("_id", "revision"),
)


def with_revision(headlines: DataFrame, origin: Column | str) -> DataFrame:
    """Add the revision hash and the bag of words used to match posts.

    The revision depends on `origin`, `_id` and the original text, but not on the score.
    """
    versioned = headlines.withColumn(
        "revision", xxhash64(origin, "_id", "original_text")
    )
    return with_bag(versioned, tokens("text"))


def _total_post_count() -> Column:
    return zeroifnull(
        expr("aggregate(days.posts, 0L, (total, posts) -> total + posts)")
    )


class HeadlineStore:
    """A headline store rooted at `path`; empty until the first write."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.content = TableSet(spark, f"{path}/content")
        self.engagement = TableSet(spark, f"{path}/engagement")

    def seed(self, headlines: DataFrame) -> bool:
        """Seed a new store with `headlines`; do nothing and return False if it was already written to."""

        def write_seed(txn: Transaction) -> None:
            if txn.has(HEADLINES):
                raise RuntimeError(
                    "Another job wrote to the store while it was being filled"
                )
            txn.upsert(HEADLINES, with_revision(headlines, lit("seed")))

        return self.content.version() == 0 and self.content.commit(
            write_seed, writer="seed"
        )

    def seeded(self) -> DataFrame:
        """Return the `HEADLINES` rows as of the store's first version."""
        return self.content.snapshot(version=1).read(HEADLINES)

    def read(self) -> DataFrame:
        """Return the headlines with their current score."""
        return self.read_detailed().select(*STORED_COLUMNS)

    def read_detailed(self) -> DataFrame:
        """Like `read`, but include `revision`, `publisher_score` and the assigned post count (`posts`)."""
        return self.with_engagement(self.content.read(HEADLINES))

    def posts_ever(self) -> DataFrame:
        """Return the total post count (`posts_ever`) per `_id`, including superseded revisions."""
        return (
            self.engagement.read(SCORES)
            .groupBy("_id")
            .agg(F.sum(_total_post_count()).alias("posts_ever"))
        )

    def with_engagement(self, headlines: DataFrame) -> DataFrame:
        """Join `HEADLINES` rows with engagement to compute their current score, as in `read_detailed`."""
        published = headlines.withColumnRenamed("score", "publisher_score")
        joined = published.join(
            self.engagement.read(SCORES), list(SCORES.key), "left"
        ).withColumns(
            {
                "score": apply_effects("publisher_score", "days.effect"),
                "posts": _total_post_count(),
            }
        )
        return joined.select(*STORED_COLUMNS, "revision", "publisher_score", "posts")
