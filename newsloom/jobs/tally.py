"""Incrementally maintain post-to-headline assignments and the scores derived from them.

Multiple jobs may write to one store. Each keeps its own periods in `TOTALS`, and a headline's score
is its publisher score with the periods of all jobs applied in time order. A late or redelivered
message updates its period, and that day's effect is recomputed. Other days are not read.
A period is identified by its start time in microseconds.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    sort_array,
)

from newsloom.functions.times import DAY
from newsloom.operators.assignment import match_sort_order
from newsloom.operators.joins import lookup
from newsloom.operators.ranking import first_per_group
from newsloom.operators.scoring import compute_daily_effects
from newsloom.sources.headline_store import SCORES
from newsloom.sources.table_set import Table, Transaction
from newsloom.workspace import materialize, materialize_with_metrics

ASSIGNED = Table(
    "assigned",
    """job string, period bigint, post_id string, headline_key string, revision bigint,
    similarity double, msg_offset bigint, score bigint""",
    key=("job", "period", "post_id"),
    slots=("period", DAY),
)
TOTALS = Table(
    "totals",
    """headline_key string, revision bigint, period bigint, job string, posts bigint,
    engagement bigint, compounding boolean""",
    key=("headline_key", "revision", "period", "job"),
    slots=("period", DAY),
)

_HEADLINE = ["headline_key", "revision"]


class AffectedTotals(NamedTuple):
    """Changed `TOTALS` rows and their day numbers. If `days` is None, all days are affected."""

    totals: DataFrame
    days: list[int] | None = None


def with_headline_revision(df: DataFrame, headlines: DataFrame) -> DataFrame:
    """Add the current `revision` from `headlines`, joining on `headline_key`."""
    revisions = headlines.select(col("_id").alias("headline_key"), "revision")
    return lookup(df, revisions, ["headline_key"])


def upsert_post_assignments(
    txn: Transaction, candidates: DataFrame, compounding: bool
) -> AffectedTotals:
    """Merge `candidates` into `ASSIGNED`, keeping the best match per key, and update `TOTALS`.

    Idempotent: previously seen candidates have no effect.
    """
    matches = candidates.select(*ASSIGNED.fields.names)
    old_assignments = txn.read(ASSIGNED)
    old_totals = txn.read(TOTALS).limit(0)
    days = None
    if txn.has(ASSIGNED):
        matches, metrics = materialize_with_metrics(
            matches, days=collect_set(ASSIGNED.slot())
        )
        days = metrics["days"]
        old_assignments = materialize(
            txn.within(days).read(ASSIGNED, among=matches.select(*ASSIGNED.key))
        )
        matches = matches.unionByName(old_assignments)
        old_totals = txn.within(days).read(TOTALS, among=matches.select(*TOTALS.key))
        matches = first_per_group(matches, ASSIGNED.key, match_sort_order())
    new_assignments = txn.upsert(ASSIGNED, matches)

    additions = new_assignments.selectExpr(
        *TOTALS.key, "1 AS posts", "score AS engagement"
    )
    retractions = old_assignments.selectExpr(
        *TOTALS.key, "-1 AS posts", "-score AS engagement"
    )
    totals = (
        additions.union(retractions)
        .unionByName(old_totals.drop("compounding"))
        .groupBy(*TOTALS.key)
    )
    totals = totals.agg(
        F.sum("posts").alias("posts"), F.sum("engagement").alias("engagement")
    )
    return AffectedTotals(
        txn.upsert(TOTALS, totals.withColumn("compounding", lit(compounding))), days
    )


def rescore(txn: Transaction, affected: AffectedTotals) -> None:
    """Recompute daily effects for the `affected` headlines and days, leaving other days unchanged."""
    headlines = affected.totals.select(*_HEADLINE)
    totals = txn.within(affected.days).read(TOTALS, among=headlines)
    effects = compute_daily_effects(
        totals.withColumnRenamed("headline_key", "_id"), SCORES.key, ties=["job"]
    )
    if affected.days is not None:
        existing = txn.read(SCORES, among=headlines.toDF(*SCORES.key))
        existing = existing.select(*SCORES.key, explode("days").alias("day"))
        effects = effects.unionByName(
            existing.filter(~col("day.number").isin(affected.days))
        )
    txn.upsert(
        SCORES,
        effects.groupBy(*SCORES.key).agg(sort_array(collect_list("day")).alias("days")),
    )


def prune_removed_headlines(txn: Transaction, headlines: DataFrame) -> None:
    """Delete scores, totals and assignments for any `_id` that is no longer in `headlines`."""
    for table, join_key in (
        (SCORES, "_id"),
        (TOTALS, "headline_key"),
        (ASSIGNED, "headline_key"),
    ):
        if txn.has(table):
            active_ids = headlines.select(col("_id").alias(join_key))
            txn.replace(table, lookup(txn.read(table), active_ids, [join_key], "semi"))
