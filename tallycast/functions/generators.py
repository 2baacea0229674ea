"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap an expression in a single-row generator to block predicate pushdown.

    Spark inlines a projected expression into every filter pushed below the projection. Filters on a
    generator's output cannot be pushed down, so expensive parsing runs only once per row.
    """
    return F.explode(F.array(expression))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` references it for every array element."""
    return F.transform(F.array(value), body)[0]
