"""Test edge cases of the JSON, integer, time and vector expressions."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import array_repeat, col, lit

from newsloom.functions.effects import apply_effects, compose_effect
from newsloom.functions.json_text import parse_document
from newsloom.functions.numbers import MAX_BIGINT, MIN_BIGINT, floor_div, saturating_add
from newsloom.functions.times import HOUR, period_start, parse_publication_time
from newsloom.functions.vectors import dot_product, term_counts
from tests.support import evaluate_expression, create_df


def test_parse_document_requires_single_complete_json_object(spark):
    # The malformed documents are synthetic.
    cases = {
        '{"score": 7, "other": [1]}': (7,),
        " {} ": (None,),
        '{"score": "7"}': (None,),
        '{"score": 2147483648}': (None,),
        '{"score": 7': None,
        '{"score": 7} x': None,
        '{"score": 7}, {"score": 8}': None,
        '[{"score": 7}]': None,
        '{"score": 7}],"x":[1': None,
        '{"score": 7}],"newsloom_end_of_document":true}': None,
        '{"score": 7},"newsloom_end_of_document":true}': None,
        '{"score": 7, "text": "]"}': (7,),
        "null": None,
        "": None,
    }
    parsed = evaluate_expression(
        spark, parse_document(col("text"), "struct<score int>"), "text string", cases
    )
    assert parsed == list(cases.values())


def test_floor_division_is_exact(spark):
    values = [MIN_BIGINT, -501, -500, -1, 0, 499, 2**53 + 1, MAX_BIGINT]
    assert evaluate_expression(spark, floor_div(col("n"), 500), "n bigint", values) == [
        n // 500 for n in values
    ]


def test_saturating_add_clamps_to_bigint_range(spark):
    doubled = saturating_add(col("n"), col("n"))
    values = [MIN_BIGINT, 3, 2**62, None]
    assert evaluate_expression(spark, doubled, "n bigint", values) == [
        MIN_BIGINT,
        6,
        MAX_BIGINT,
        None,
    ]


def test_composed_effect_matches_applying_steps_sequentially(spark):
    rng, cases = random.Random(5), []
    numbers = [
        0,
        1,
        -1,
        2,
        -3,
        1000,
        -1000,
        2**31,
        -(2**40),
        2**62,
        MAX_BIGINT,
        MIN_BIGINT,
    ]
    for _ in range(400):
        candidates, num_steps = numbers[: rng.choice([3, 7, 12])], rng.choice(
            [0, 1, 2, 5, 70]
        )
        steps = [
            (rng.choice([1, 1, 2, 3, 1000, 2**31]), rng.choice(candidates))
            for _ in range(num_steps)
        ]
        # These steps have a fixed point at -7, while adjacent scores diverge toward the BIGINT limits.
        fixed_point_steps = [(factor, 7 * (factor - 1)) for factor, _ in steps]
        cases += [
            (rng.choice(candidates), steps),
            (rng.choice([-8, -7, -6]), fixed_point_steps),
        ]

    def apply_steps(score: int, steps: list[tuple[int, int]]) -> int:
        for factor, gain in steps:
            score = max(MIN_BIGINT, min(score * factor + gain, MAX_BIGINT))
        return score

    df = create_df(
        spark,
        "score bigint, steps array<struct<factor bigint, gain bigint>>",
        [*cases, (None, [])],
    )
    effects_df = df.withColumn("effects", array_repeat(compose_effect("steps"), 2))
    results = [
        score
        for (score,) in effects_df.select(apply_effects("score", "effects")).collect()
    ]
    assert results == [*(apply_steps(score, steps * 2) for score, steps in cases), None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamps_are_independent_of_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    new_york_dst_gap_time = datetime(2025, 3, 9, 2, 30)
    keys = [
        "02:30 am-09 Mar 2025",
        "12:00 am-01 Mar 2025",
        "02:30 AM-09 Mar 2025",
        "02:30 am-30 Feb 2025",
    ]

    publication_times = evaluate_expression(
        session, parse_publication_time(col("key"), lit("cards")), "key string", keys
    )
    hour_starts = evaluate_expression(
        session,
        period_start("time", HOUR),
        "time timestamp_ntz",
        [new_york_dst_gap_time],
    )

    assert publication_times == [
        new_york_dst_gap_time,
        datetime(2025, 3, 1),
        None,
        None,
    ]
    assert hour_starts == [datetime(2025, 3, 9, 2)]


def test_term_counts_distinguish_terms_with_shared_prefix(spark):
    counts = evaluate_expression(
        spark, term_counts("bag"), "bag string", ["", "a b", "a a aa ab b b b"]
    )
    assert counts == [{}, {"a": 1, "b": 1}, {"a": 2, "aa": 1, "ab": 1, "b": 3}]


def test_dot_product_with_and_without_repeated_terms(spark):
    bags_df = create_df(
        spark, "x string, y string", [("a b", "a b c"), ("a b b", "a b c"), ("a", "b")]
    )
    vectors_df = bags_df.select(
        term_counts("x").alias("x"), term_counts("y").alias("y")
    )
    assert [dot for (dot,) in vectors_df.select(dot_product("x", "y")).collect()] == [
        2,
        3,
        0,
    ]
