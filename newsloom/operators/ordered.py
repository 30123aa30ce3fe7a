"""Skew-resistant running aggregates over the ordered rows of each key.

A window partitioned by key sorts each key in a single task. This module range-partitions by the key
and order columns instead, which splits a hot key into slices. Each slice is scanned independently
and then combined with the aggregate of the key's preceding slices.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from newsloom.operators.joins import lookup
from newsloom.workspace import materialize_with_metrics


class RunningAggregate(NamedTuple):
    """An input value, its aggregate function, and a function that merges two nullable partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum of `value`, initially 0."""
    return RunningAggregate(
        value, F.sum, lambda partial, prefix: zeroifnull(partial) + zeroifnull(prefix)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum of `value` that ignores nulls and is initially null."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum of `value` that ignores nulls and is initially null."""
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add `aggregates` over the preceding rows of the same key in `order`, excluding the current row."""
    partitioned, metrics = materialize_with_metrics(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        ),
        last_slice=F.max("_slice"),
    )
    slice_window = _preceding_window(["_slice", *keys], order)
    scanned = partitioned.withColumns(
        {
            name: spec.aggregate(spec.value).over(slice_window)
            for name, spec in aggregates.items()
        }
    )
    prefix_columns = dict.fromkeys(aggregates, lit(None))
    if metrics["last_slice"]:
        # Safe to broadcast: each boundary splits at most one key, so there are fewer rows than partitions.
        prefixes = broadcast(_compute_slice_prefixes(partitioned, keys, aggregates))
        scanned = lookup(scanned, prefixes, ["_slice", *keys], "left")
        prefix_columns = {name: col("_carry")[name] for name in aggregates}
    totals = {
        name: spec.combine(col(name), prefix_columns[name])
        for name, spec in aggregates.items()
    }
    return scanned.withColumns(totals).drop("_slice", "_carry")


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add `aggregates` to each probe row, computed over its key's events at or before it in `order`.

    Both inputs must have the `keys` and `order` columns; the aggregated columns must exist only
    in `events`. The cost is one sort of both inputs, regardless of key skew.
    """
    timeline = events.withColumn("_probe", lit(False)).unionByName(
        probes.withColumn("_probe", lit(True)), allowMissingColumns=True
    )
    # Salt with a row hash so the range partitioner can split rows with equal key and order values.
    timeline = timeline.withColumn("_spread", xxhash64(*timeline.columns))
    scanned = with_running_aggregates(
        timeline, keys, [*order, "_probe", "_spread"], **aggregates
    )
    return scanned.filter("_probe").select(*probes.columns, *aggregates)


def _preceding_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_slice_prefixes(
    partitioned: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Aggregate a key's preceding slices for each of its slices after the first."""
    per_slice = partitioned.groupBy("_slice", *keys).agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()]
    )
    window = _preceding_window(keys, ["_slice"])
    prefix_columns = [
        spec.aggregate(name).over(window).alias(name)
        for name, spec in aggregates.items()
    ]
    has_prefix = count("*").over(window) > 0
    prefixes = per_slice.select(
        "_slice", *keys, when(has_prefix, struct(*prefix_columns)).alias("_carry")
    )
    return prefixes.filter(col("_carry").isNotNull())
