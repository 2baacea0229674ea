"""Build the country dimension table and match reported country names against it."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.text import strip_whitespace
from tallycast.operators.lookups import Lookup, get_broadcast_limit, measure_size_bytes
from tallycast.sources.scratch import materialize

# Fill values for when the country list provides no name or region.
UNMATCHED_DEFAULTS = {"dim_country": "Undefined", "region": "Others"}


def deduplicate_countries(raw_df: DataFrame) -> DataFrame:
    """Deduplicate countries by trimmed name so that joins never fan out.

    Keeps the first line for each name and records the number of occurrences in ``times_listed``.
    """
    attribute_columns = [
        name for name in raw_df.columns if name not in ("dim_country", "line_no")
    ]
    return (
        raw_df.withColumn("dim_country", strip_whitespace(F.col("dim_country")))
        .filter(F.col("dim_country") != "")
        .groupBy("dim_country")
        .agg(
            F.min_by(F.struct("line_no", *attribute_columns), "line_no").alias(
                "first_line"
            ),
            F.count("*").alias("times_listed"),
        )
        .select("dim_country", "first_line.*", "times_listed")
    )


def select_country_names(countries: DataFrame) -> DataFrame:
    """Select the names from the output of :func:`deduplicate_countries` as ``country``."""
    return countries.select(F.col("dim_country").alias("country"))


def select_country_attributes(countries: DataFrame) -> DataFrame:
    """Select the country attributes, with ``country`` as the join key."""
    return countries.drop("line_no", "times_listed").withColumn(
        "country", F.col("dim_country")
    )


def with_country_attributes(
    df: DataFrame, countries: DataFrame, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Left-join the country attributes on exact name, filling in defaults for unmatched rows."""
    lookup = Lookup.measure(select_country_attributes(countries), ["country"])
    columns = dict.fromkeys([*df.columns, *lookup.rows.columns])
    return (
        lookup.join(df, "left", spread_by).fillna(UNMATCHED_DEFAULTS).select(*columns)
    )


def filter_listed_countries(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Keep the rows whose country is in the country list. Expects few rows per country."""
    return df.join(select_country_names(countries), "country", "left_semi")


def with_closest_country_match(names: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the closest listed name to each ``country`` as ``suggestion``, with its edit ``distance``.

    Each row scans the list as a single array and keeps only its best match, avoiding a cross join.
    A list that is too large to broadcast is split into hash buckets and scanned one at a time.
    """
    listed_names = materialize(select_country_names(countries))
    n_buckets = math.ceil(
        measure_size_bytes(listed_names) / get_broadcast_limit(names.sparkSession)
    )
    matches = F.transform(
        "candidates",
        lambda candidate: F.struct(
            F.levenshtein("country", candidate).alias("distance"),
            candidate.alias("suggestion"),
        ),
    )
    best_matches = names.withColumn(
        "best", F.lit(None).cast("struct<distance:int,suggestion:string>")
    )
    for bucket in range(n_buckets):
        in_bucket = F.pmod(F.xxhash64("country"), F.lit(n_buckets)) == bucket
        candidates = (
            listed_names.filter(in_bucket).agg(F.collect_list("country")).scalar()
        )
        best_matches = materialize(
            best_matches.withColumn("candidates", candidates)
            .withColumn("best", F.least("best", F.array_min(matches)))
            .drop("candidates")
        )
    return best_matches.select(*names.columns, "best.suggestion", "best.distance")
