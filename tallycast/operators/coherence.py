"""Two-level hierarchical forecast reconciliation by weighted least squares (Hyndman et al., 2011)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.operators.lookups import Lookup


def with_reconciled_values(
    forecasts: DataFrame,
    group: Sequence[str],
    is_total: Column,
    variance: Column,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add ``adjusted``: ``raw`` reconciled so that each group's components sum to its total.

    Minimizes the sum of squared adjustments, each divided by its row's positive ``variance``.
    A group has at most one total. Groups with no total or no components are left unchanged.

    The single constraint per group has one Lagrange multiplier: the sum of the components minus
    the total, divided by the sum of all variances. Groups of any size are therefore aggregated
    before the shuffle, and no matrix is built. ``forecasts`` is read twice, so materialize it first.
    """
    sign = F.when(is_total, -1).otherwise(1)
    multipliers = (
        forecasts.groupBy(*group)
        .agg(
            (F.sum(sign * F.col("raw")) / F.sum(variance)).alias("multiplier"),
            (F.min(sign) < F.max(sign)).alias("has_both_levels"),
        )
        .filter("has_both_levels")
        .drop("has_both_levels")
    )
    adjustment = sign * variance * F.coalesce("multiplier", F.lit(0.0))
    return (
        Lookup.measure(multipliers, group)
        .join(forecasts, "left", spread_by)
        .select(*forecasts.columns, (F.col("raw") - adjustment).alias("adjusted"))
    )
