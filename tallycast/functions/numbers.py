"""Numeric column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Min-max scaling bounds, fixed so that scaled values are comparable across runs.
SCALE_BOUNDS = (0.0, 200_000.0)

_N_HASH_BUCKETS = 1_000_000


def is_missing(count: Column) -> Column:
    """Return whether a count is null or NaN."""
    return count.isNull() | F.isnan(count)


def zero_if_missing(count: Column) -> Column:
    """Replace null and NaN counts with 0."""
    return F.when(is_missing(count), 0.0).otherwise(count)


def min_max_scale(count: Column, bounds: tuple[float, float] = SCALE_BOUNDS) -> Column:
    """Min-max scale against fixed bounds, without clipping."""
    low, high = bounds
    return (count - low) / (high - low)


def not_all_equal(columns: Sequence[str]) -> Column:
    """Return whether a row has at least two distinct values across the given columns."""
    return F.greatest(*columns) > F.least(*columns)


def random_flag(key_columns: Sequence[str], fraction: float, seed: int) -> Column:
    """Flag a hash-based ``fraction`` of keys, stable across row order, partitioning and retries."""
    return F.pmod(
        F.xxhash64(F.lit(seed), *key_columns), F.lit(_N_HASH_BUCKETS)
    ) < round(fraction * _N_HASH_BUCKETS)
