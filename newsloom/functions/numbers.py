"""Exact integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when, zeroifnull

MIN_BIGINT = -(2**63)
MAX_BIGINT = 2**63 - 1


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide a bigint without converting it to double."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def saturating_add(left: Column, right: Column) -> Column:
    """Add two bigints, clamping to the signed 64-bit range; return null if either is null."""
    exact_sum = left.cast("decimal(20,0)") + right
    clamped = when(exact_sum > MAX_BIGINT, MAX_BIGINT).when(
        exact_sum < MIN_BIGINT, MIN_BIGINT
    )
    return clamped.otherwise(exact_sum).cast("bigint")


def sum_or_zero(values: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return zeroifnull(F.sum(values))
