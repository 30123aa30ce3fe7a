"""Streaming jobs that attribute engagement from the post topic to stored headlines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions.text import TextCleaner
from newsloom.functions.times import HOUR, from_micros, period_start, to_micros
from newsloom.jobs.tally import (
    TOTALS,
    upsert_post_assignments,
    rescore,
    with_headline_revision,
)
from newsloom.operators.assignment import PostMatches, vectorize_stored_headlines
from newsloom.operators.ranking import top_per_group
from newsloom.operators.scoring import SCORING_INTERVAL
from newsloom.sources.headline_store import HEADLINES, HeadlineStore
from newsloom.sources.messages import decode_posts
from newsloom.sources.table_set import Table, TableSet, Transaction
from newsloom.streaming.runner import StreamRunConfig
from newsloom.workspace import materialize

DEFAULT_TRIGGER = "2 seconds"

HOURLY_TOP = Table(
    "hourly_top",
    "hour_start timestamp_ntz, rank int, headline_key string, posts bigint, engagement bigint",
    key=("hour_start", "rank"),
)


@dataclass(frozen=True)
class CountingPolicy:
    """Policy that counts a post once per `period` of its `sent_at`, or once overall if `period` is None."""

    job: str
    period: int | None
    compounding: bool

    def assigned(
        self, messages: DataFrame, bags: DataFrame, cleaner: TextCleaner
    ) -> DataFrame:
        """Assign one message per post and `period` to a headline in `bags`, labelled with `job`."""
        period = (
            lit(0)
            if self.period is None
            else to_micros(period_start("sent_at", self.period))
        )
        posts = decode_posts(messages).withColumn("period", period)
        assignments = PostMatches.of_trigger(posts, bags, cleaner).assigned(
            within=["period"]
        )
        return assignments.withColumn("job", lit(self.job))


# Each two-second interval with posts multiplies a headline's score, and resent posts count again.
COMPOUNDING = CountingPolicy("compounding", SCORING_INTERVAL, compounding=True)
# Every post adds its engagement once, however often it is sent.
COUNT_ONCE = CountingPolicy("count once", None, compounding=False)
_HOURLY_POLICY = CountingPolicy("hourly", HOUR, compounding=False)


def start_post_job(
    messages: DataFrame,
    store: HeadlineStore,
    cleaner: TextCleaner,
    run_config: StreamRunConfig,
    policy: CountingPolicy = COMPOUNDING,
) -> StreamingQuery:
    """Match each micro-batch of post `messages` against the current stored headlines and update their scores."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        headlines = store.content.read(HEADLINES)
        bags = headlines.selectExpr("_id AS headline_key", "bag", "vector")
        assignments = with_headline_revision(
            policy.assigned(batch_df, bags, cleaner), headlines
        )
        rescore(txn, upsert_post_assignments(txn, assignments, policy.compounding))

    return run_config.start_commits(messages, store.engagement, process_batch)


def start_hourly_top(
    messages: DataFrame,
    stored_headlines: DataFrame,
    cleaner: TextCleaner,
    tables: TableSet,
    run_config: StreamRunConfig,
    limit: int = 10,
) -> StreamingQuery:
    """Maintain `HOURLY_TOP`: the top `limit` headlines by engagement for each hour."""
    bags = materialize(vectorize_stored_headlines(stored_headlines))

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        assignments = _HOURLY_POLICY.assigned(batch_df, bags, cleaner).withColumn(
            "revision", lit(0)
        )
        affected = upsert_post_assignments(txn, assignments, _HOURLY_POLICY.compounding)
        hours = affected.totals.select("period")
        totals = (
            txn.within(affected.days).read(TOTALS, among=hours).filter(col("posts") > 0)
        )
        ranking = top_per_group(
            totals, ["period"], [desc("engagement"), "headline_key"], limit
        )
        hour_start = from_micros(col("period")).alias("hour_start")
        outdated = txn.read(HOURLY_TOP, among=hours.select(hour_start))
        txn.upsert(HOURLY_TOP, ranking.select("*", hour_start), delete=outdated)

    return run_config.start_commits(messages, tables, process_batch)
