"""Regional summary statistics for series histories and reporting activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycast.columns import LOCATION_KEYS
from tallycast.functions.dates import iso_year
from tallycast.functions.numbers import SCALE_BOUNDS
from tallycast.operators.evaluation import QUANTILE_ACCURACY
from tallycast.operators.histories import build_lagged_rows

# 2^14 HyperLogLog registers give the distinct count a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_weekly_increase(histories_df: DataFrame) -> DataFrame:
    """Sum day-over-day changes and count contributing series per metric, region and ISO week.

    Each series is counted on its first row of the week, avoiding a shuffle for a distinct count.
    """
    is_first_in_week = F.coalesce(
        F.col("previous_date") < F.trunc("date", "week"), F.lit(True)
    )
    return (
        build_lagged_rows(histories_df, n_lags=1)
        .groupBy("metric", "region", F.trunc("date", "week").alias("monday"))
        .agg(
            F.sum(F.col("value") - F.col("lag_1")).alias("increase"),
            F.count_if(is_first_in_week).alias("n_series"),
        )
        .select(
            "metric",
            "region",
            iso_year("monday").alias("iso_year"),
            F.weekofyear("monday").alias("week"),
            "increase",
            "n_series",
        )
    )


def estimate_value_quantiles(
    values_df: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate ``value`` quantiles per metric and region, and count rows that scale above 1."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("value", probabilities, QUANTILE_ACCURACY)
    return values_df.groupBy("metric", "region").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("value") > SCALE_BOUNDS[1]).alias("n_above_bound"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def estimate_reporting_places(reports_df: DataFrame) -> DataFrame:
    """Count reports and estimate the number of distinct locations per region and week."""
    sketch = F.hll_sketch_agg(F.xxhash64(*LOCATION_KEYS), _SKETCH_BITS)
    return reports_df.groupBy(
        F.trunc("date", "week").alias("week_start"), "region"
    ).agg(
        F.count("*").alias("n_reports"), F.hll_sketch_estimate(sketch).alias("n_places")
    )


def compute_reporting_delay(
    reports_df: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute per-country quantiles of the delay in days from ``date`` to ``last_update``.

    Delays are whole days, so a histogram is both exact and smaller than a quantile sketch.
    """
    delay = F.datediff(F.col("last_update").cast("date"), "date")
    country_window = Window.partitionBy("country")
    histogram_df = (
        reports_df.filter(F.col("last_update").isNotNull())
        .groupBy("country", delay.alias("delay"))
        .agg(F.count("*").alias("n"))
        .withColumn("n_so_far", F.sum("n").over(country_window.orderBy("delay")))
        .withColumn("n_all", F.sum("n").over(country_window))
    )
    quantiles = (
        F.min(
            F.when(
                F.col("n_so_far") * 100 >= F.col("n_all") * percentile, F.col("delay")
            )
        ).alias(f"p{percentile}")
        for percentile in percentiles
    )
    return histogram_df.groupBy("country").agg(
        F.sum("n").alias("n_reports"), F.max("delay").alias("max_delay"), *quantiles
    )
