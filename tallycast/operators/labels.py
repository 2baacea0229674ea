"""Label encoding for outbreaks, countries and regions.

A code is the label's zero-based position among the labels of one metric, sorted in code point
order. The same region can therefore have different codes in different metrics.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycast.columns import LOCATION_KEYS
from tallycast.operators.cleaning import OUTBREAK
from tallycast.operators.countries import UNMATCHED_DEFAULTS, select_country_attributes
from tallycast.operators.lookups import Lookup
from tallycast.operators.ordering import with_global_row_number

CODE_KEY = ("metric", "country")
LABEL_KEY = ("metric", "field", "label")
# Code for labels that were not seen when the dictionaries were built.
UNKNOWN_CODE = -1


def count_value_rows(daily_values: DataFrame) -> DataFrame:
    """Count ``n_rows`` per metric and country, given one row per series and day."""
    return daily_values.groupBy(*CODE_KEY).agg(F.count("*").alias("n_rows"))


def count_history_rows(histories: DataFrame) -> DataFrame:
    """Count ``n_rows`` per metric and country, given one row per series."""
    return histories.groupBy(*CODE_KEY).agg(F.sum(F.size("dates")).alias("n_rows"))


def build_country_codes(
    counts: DataFrame, countries: DataFrame, outbreak: str = OUTBREAK
) -> Lookup:
    """Build a lookup of country attributes and label codes for each metric and country in ``counts``."""
    lookup = Lookup.measure(
        counts.join(select_country_attributes(countries), "country", "left").fillna(
            UNMATCHED_DEFAULTS
        ),
        CODE_KEY,
    )
    encoded_df = lookup.rows.withColumns(
        {"outbreak": F.lit(outbreak), "outbreak_enc": F.lit(0)}
    )
    encode = _encode_in_window if lookup.is_small else _encode_with_range_partitions
    return replace(lookup, rows=encode(encode(encoded_df, "country"), "region"))


def with_codes(df: DataFrame, codes: Lookup) -> DataFrame:
    """Join the attributes and codes from :func:`build_country_codes` onto series rows."""
    return codes.join(df, "inner", spread_by=["province"]).drop("n_rows")


def with_stored_codes(
    df: DataFrame, labels: DataFrame, spread_by: Sequence[str] = LOCATION_KEYS
) -> DataFrame:
    """Add the encoded model inputs to series rows, using previously stored label dictionaries."""
    region_codes = labels.filter(F.col("field") == "region").select(
        "metric", F.col("label").alias("region"), F.col("code").alias("region_enc")
    )
    encoded_df = Lookup.measure(region_codes, ["metric", "region"]).join(
        df, "left", spread_by
    )
    return encoded_df.fillna({"region_enc": UNKNOWN_CODE}).withColumn(
        "outbreak_enc", F.lit(0)
    )


def build_label_dictionaries(encoded_df: DataFrame) -> DataFrame:
    """Return one row per metric, field and label, from encoded rows weighted by ``n_rows``."""
    entries = (
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).alias("label"),
            F.col(f"{field}_enc").alias("code"),
        )
        for field in ("outbreak", "country", "region")
    )
    return (
        encoded_df.select("metric", "n_rows", F.inline(F.array(*entries)))
        .groupBy(*LABEL_KEY, "code")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def extract_history_dictionaries(histories: DataFrame) -> DataFrame:
    """Return the label dictionaries that were used to encode the histories."""
    return build_label_dictionaries(histories.withColumn("n_rows", F.size("dates")))


def extract_feature_dictionaries(features: DataFrame) -> DataFrame:
    """Return the label dictionaries that were used to encode a feature table."""
    label_columns = (
        "outbreak",
        "outbreak_enc",
        "country",
        "country_enc",
        "region",
        "region_enc",
    )
    return build_label_dictionaries(
        features.groupBy("metric", *label_columns).agg(F.count("*").alias("n_rows"))
    )


def diff_label_codes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two sets of dictionaries, marking each label as added, removed, moved or same."""
    status = (
        F.when(F.col("old_code").isNull(), "added")
        .when(F.col("new_code").isNull(), "removed")
        .when(F.col("old_code") != F.col("new_code"), "moved")
        .otherwise("same")
    )
    return (
        old_df.select(*LABEL_KEY, F.col("code").alias("old_code"))
        .join(
            new_df.select(*LABEL_KEY, F.col("code").alias("new_code")),
            list(LABEL_KEY),
            "full",
        )
        .withColumn("status", status)
    )


def _encode_in_window(labels: DataFrame, field: str) -> DataFrame:
    """Encode a small label set with a window function, which ranks each metric in a single task."""
    rank = F.dense_rank().over(Window.partitionBy("metric").orderBy(field))
    return labels.withColumn(f"{field}_enc", rank - 1)


def _encode_with_range_partitions(labels: DataFrame, field: str) -> DataFrame:
    """Encode a label set of any size: number labels globally, then subtract each metric's offset."""
    key = ["metric", field]
    numbered_df = with_global_row_number(labels.select(*key).distinct(), key)
    metric_offsets = numbered_df.groupBy("metric").agg(F.min("position").alias("first"))
    code = (F.col("position") - F.col("first")).cast("int").alias(f"{field}_enc")
    codes = (
        Lookup.measure(metric_offsets, ["metric"])
        .join(numbered_df, "inner")
        .select(*key, code)
    )
    return Lookup.measure(codes, key).join(labels, "inner", spread_by=["country"])
