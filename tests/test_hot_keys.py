"""Test joins and running aggregates on skewed data, where most rows share one key."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from newsloom.operators.joins import lookup, tiled_join
from newsloom.operators.ordered import (
    aggregate_as_of,
    running_max,
    running_sum,
    with_running_aggregates,
)
from newsloom.plans.matching.queries import corroborate_stories
from tests.support import (
    START,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def wide(spark):
    """Return a session with partition coalescing and auto-broadcast disabled to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_tiled_join_returns_all_pairs_and_spreads_hot_key_across_partitions(wide):
    left_df = wide.range(300).selectExpr("if(id < 200, 0, id) AS key", "id AS a")
    right_df = wide.range(250).selectExpr("if(id < 200, 0, id) AS key", "id AS b")
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=20).select(
        "a", "b", spark_partition_id()
    )

    rows = joined_df.collect()

    expected = [(a, b) for a in range(200) for b in range(200)] + [
        (n, n) for n in range(200, 250)
    ]
    assert sorted(row[:2] for row in rows) == expected
    assert (
        max(sum(row[2] == partition_id for row in rows) for partition_id in range(8))
        < len(rows) / 3
    )


def test_aqe_skew_join_applies_to_lookup_between_aggregations(wide):
    wide.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    wide.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = wide.range(0, 20_000, 1, 4).selectExpr(
        "if(id % 100 = 0, id, 1) AS key", "id"
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("key").agg(F.sum("id"), F.max("count"))

    assert len(totals_df.collect()) == 201
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_running_aggregates_carry_across_partitions_of_hot_key(wide):
    rng = random.Random(3)
    row_counts = {"a": 5, "hot": 400, None: 120, "z": 1}
    values_by_key = {
        key: [rng.randrange(-50, 50) for _ in range(count)]
        for key, count in row_counts.items()
    }
    expected = [
        (key, position, *row)
        for key, values in values_by_key.items()
        for position, row in enumerate(
            zip(values, [0, *accumulate(values)], [None, *accumulate(values, max)])
        )
    ]
    df = create_df(
        wide, "key string, place int, value int", [row[:3] for row in expected]
    )

    result_df = with_running_aggregates(
        df, ["key"], ["place"], total=running_sum("value"), top=running_max("value")
    )
    actual = collect_sorted_rows(result_df.withColumn("task", spark_partition_id()))

    assert_same_rows([row[:-1] for row in actual], expected)
    assert len({row[-1] for row in actual if row[0] == "hot"}) > 2


def test_as_of_aggregate_includes_events_with_equal_sort_key(wide):
    events_df = create_df(
        wide, "key string, at int, value int", [("a", at, 1) for at in range(0, 300, 3)]
    )
    probes_df = create_df(
        wide,
        "key string, at int",
        [("a", -1), ("a", 0), ("a", 149), ("a", 150), ("b", 150)],
    )
    result_df = aggregate_as_of(
        probes_df, events_df, ["key"], ["at"], seen=running_sum("value")
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [("a", -1, 0), ("a", 0, 1), ("a", 149, 50), ("a", 150, 51), ("b", 150, 0)],
    )


@pytest.mark.parametrize(
    "text", ["mayor opens tunnel", "mayor opens tunnel {}"], ids=["exact", "near"]
)
def test_counts_duplicates_without_enumerating_pairs(spark, tmp_path, text):
    sources = ("cards", "wire", "search")
    archive = [
        (n, "k", text.format(n), sources[n % 3], None, START) for n in range(90_000)
    ]
    scored_df = corroborate_stories(
        spark, write_tables(tmp_path, headline_archive=archive)
    )
    assert collect_sorted_rows(
        scored_df.groupBy("source", "matches", "score", "best_match_id").count()
    ) == [
        ("cards", 60_000, 3000, 1, 30_000),
        ("search", 60_000, 3000, 0, 30_000),
        ("wire", 60_000, 3000, 0, 30_000),
    ]
