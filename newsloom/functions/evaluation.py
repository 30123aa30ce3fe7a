"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a single-row generator to block predicate pushdown.

    Pushing a filter through a regular projection inlines the projected expression, so it is
    evaluated twice. Use the result directly in `select` or `withColumn`.
    """
    return explode(array(value))
