"""Compute headline scores from post engagement.

A headline's score is updated in *steps*. A compounding step with n posts multiplies the score by n
and adds the posts' engagement, because each post contributes both the headline's score and its own.
Any other step only adds the engagement. After each step the score is clamped to the 64-bit range.
"""

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, sort_array, struct
from pyspark.sql.types import StructType

from newsloom.functions.effects import compose_effect
from newsloom.functions.numbers import MAX_BIGINT, MIN_BIGINT, floor_div
from newsloom.functions.times import DAY, SECOND

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The post job applies one compounding step per interval of this length.
SCORING_INTERVAL = 2 * SECOND


def aggregate_engagement(
    assigned_posts: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Count `posts` and sum their `engagement`, grouped by headline_key and the `within` columns."""
    return assigned_posts.groupBy("headline_key", *within).agg(
        count("*").alias("posts"), F.sum("score").alias("engagement")
    )


def compute_daily_effects(
    steps: DataFrame, keys: Sequence[str], ties: Sequence[str] = ()
) -> DataFrame:
    """Aggregate steps per `keys` and day into a `day` struct of `number`, `posts` and composed `effect`.

    `steps` has period (in microseconds), posts, engagement and compounding. Steps are applied in period
    order, with `ties` as tiebreakers. A day has at most one step per interval and job, regardless of
    post volume.
    """
    factor = expr("if(compounding AND posts > 0, posts, 1)").alias("factor")
    step = struct("period", *ties, factor, col("engagement").alias("gain"))
    daily_steps = steps.groupBy(
        *keys, floor_div(col("period"), DAY).alias("number")
    ).agg(F.sum("posts").alias("posts"), sort_array(collect_list(step)).alias("steps"))
    return daily_steps.select(
        *keys,
        struct("number", "posts", compose_effect("steps").alias("effect")).alias("day")
    )


def replay_steps(steps: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add the `score` after each step, and whether it was `clamped`.

    `steps` has headline_key, the headline's `opening_score`, posts, engagement and compounding.
    Clamping makes each step depend on the previous one, so a headline's steps stream through one
    task in `order`, in constant memory. Pre-aggregate the steps per interval so that their count is
    bounded by the time range, regardless of post volume.
    """
    ordered = steps.repartition("headline_key").sortWithinPartitions(
        "headline_key", *order
    )
    schema = StructType(
        [*steps.schema, *StructType.fromDDL("score bigint, clamped boolean")]
    )
    return ordered.mapInArrow(_replay_batches, schema)


def _replay_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    input_columns = (
        "headline_key",
        "opening_score",
        "posts",
        "engagement",
        "compounding",
    )
    current_key, score = None, None
    for batch in batches:
        scores, clamped_flags = [], []
        for key, opening_score, posts, engagement, compounding in zip(
            *(batch[c].to_pylist() for c in input_columns)
        ):
            if key != current_key:
                current_key, score = key, opening_score
            unclamped = score
            if score is not None:
                unclamped = score * (posts if compounding and posts else 1) + engagement
                score = max(MIN_BIGINT, min(unclamped, MAX_BIGINT))
            scores.append(score)
            clamped_flags.append(score != unclamped)
        batch = batch.append_column("score", pa.array(scores, pa.int64()))
        yield batch.append_column("clamped", pa.array(clamped_flags, pa.bool_()))
