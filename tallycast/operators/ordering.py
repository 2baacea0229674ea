"""Global row numbering without moving all rows into a single partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.sources.scratch import materialize

# monotonically_increasing_id stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    checkpoint: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Sort the rows and add a consecutive, 1-based ``position``. ``order_by`` must have no ties.

    The sort creates range partitions that are numbered independently, then offset by the row count
    of the preceding partitions. ``checkpoint`` writes the sorted rows, with an ascending
    ``sort_key``, and reads them back. This fixes the partition boundaries, so a retried task cannot
    use different boundaries from those the counts were based on.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("sort_key", F.monotonically_increasing_id())
    )
    partitioned_df = sorted_df.withColumn("range", F.shiftright("sort_key", _ROW_BITS))
    # One row per shuffle partition, regardless of data volume.
    partition_sizes = partitioned_df.groupBy("range").agg(
        F.count("*").alias("n"), F.min("sort_key").alias("first")
    )
    rows_before = F.sum("n").over(Window.orderBy("range")) - F.col("n")
    offsets = partition_sizes.select(
        "range", (rows_before - F.col("first") + 1).alias("shift")
    )
    return partitioned_df.join(F.broadcast(offsets), "range").select(
        (F.col("sort_key") + F.col("shift")).alias("position"), *df.columns
    )
