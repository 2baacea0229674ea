"""Merge late reports and corrections into the stored totals, features and forecasts.

All merges are idempotent, so jobs and batches can be retried safely.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.columns import (
    ENCODED_COLUMNS,
    METRICS,
    LOCATION_DATE_KEYS,
    SERIES_KEYS,
    SERIES_DATE_KEYS,
)
from tallycast.operators.cleaning import get_rejected_reports
from tallycast.operators.concurrency import union_all
from tallycast.operators.features import build_feature_rows
from tallycast.operators.histories import build_series_histories
from tallycast.operators.labels import (
    CODE_KEY,
    count_history_rows,
    build_country_codes,
    with_codes,
)
from tallycast.operators.lookups import Lookup
from tallycast.operators.totals import (
    PROVINCE_GRAIN,
    Grain,
    unpivot_to_series,
    group_metrics_by_level,
    aggregate_to_grain,
)
from tallycast.sources.scratch import materialize, stored
from tallycast.sources.table import Stamp, Table

# Sort order for versions of a location and day: the highest is the latest. Nulls sort lowest.
VERSION_COLUMNS = ("last_update", "update_id")
TOTALS_COLUMNS = (*LOCATION_DATE_KEYS, *METRICS, "update_id")
# Above this fraction of a table, computing and writing a delta costs more than a full rewrite.
MAX_DELTA_SHARE = 0.5


@dataclass(frozen=True)
class FeatureChanges:
    """Changes to a feature table, as both a delta and a full snapshot. Only one is evaluated."""

    # Delta: the rows to insert (``sign`` 1) and delete (-1).
    net: DataFrame
    # Snapshot: the full table after these inserts, updates and deletes.
    outcome: DataFrame
    # Fraction of snapshot rows that belong to a rebuilt or re-encoded series.
    share: float

    def apply(self, table: Table, stamp: Stamp) -> None:
        """Commit the changes as a delta, or rewrite the table if most rows are affected."""
        if self.share > MAX_DELTA_SHARE:
            table.replace(self.outcome, stamp)
        else:
            delta_df = stored(self.net)
            table.merge(delta_df.filter("sign > 0"), SERIES_DATE_KEYS, delta_df, stamp)


def build_initial_totals(reports_df: DataFrame) -> DataFrame:
    """Build totals per province and day, with null version columns so any update supersedes them.

    ``revision`` identifies the merge that last changed a row, so downstream jobs can catch up.
    """
    return aggregate_to_grain(reports_df, PROVINCE_GRAIN).withColumns(
        {
            "last_update": F.lit(None).cast("timestamp_ntz"),
            "update_id": F.lit(None).cast("bigint"),
            "revision": F.lit(0),
        }
    )


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest version for each location and day. Supports streaming."""
    payload_cols = (
        name
        for name in (*METRICS, *VERSION_COLUMNS, "revision")
        if name in versions_df.columns
    )
    # Comparing structs forces a sort-based aggregation; a leading numeric key sorts much faster.
    return (
        versions_df.groupBy(F.xxhash64(*LOCATION_DATE_KEYS), *LOCATION_DATE_KEYS)
        .agg(
            F.max_by(F.struct(*payload_cols), F.struct(*VERSION_COLUMNS)).alias(
                "winner"
            )
        )
        .select(*LOCATION_DATE_KEYS, "winner.*")
    )


def deduplicate_updates(updates_df: DataFrame) -> Lookup:
    """Return the latest cleaned update per location and day, as a lookup to join with the totals."""
    return Lookup.measure(get_latest_versions(updates_df), LOCATION_DATE_KEYS)


def apply_updates(totals_df: DataFrame, latest_updates: Lookup) -> DataFrame:
    """Return the totals with the updates upserted, replacing only older versions."""
    candidates_df = _previously_merged_updates(totals_df, latest_updates).unionByName(
        latest_updates.rows, True
    )
    return latest_updates.join(totals_df, "left_anti").unionByName(
        get_latest_versions(candidates_df)
    )


def merge_updates(totals_table: Table, latest_updates: Lookup) -> None:
    """Commit the updates that are newer than their stored version as the table's next revision."""
    stamp = totals_table.stamp()
    revision = stamp["revision"] + 1
    existing_df = _previously_merged_updates(totals_table.read(), latest_updates)
    stored_versions_df = existing_df.select(
        *LOCATION_DATE_KEYS, F.struct(*VERSION_COLUMNS).alias("stored")
    )
    changes_df = (
        latest_updates.rows.join(stored_versions_df, list(LOCATION_DATE_KEYS), "left")
        .filter(F.isnull("stored") | (F.struct(*VERSION_COLUMNS) > F.col("stored")))
        .withColumn("revision", F.lit(revision))
    )
    totals_table.merge(
        changes_df, LOCATION_DATE_KEYS, stamp=stamp | {"revision": revision}
    )


def quarantine_updates(quarantine_table: Table, raw_updates_df: DataFrame) -> None:
    """Quarantine raw updates with an invalid key, deduplicated and with the rejection reason."""
    quarantine_table.merge(
        get_rejected_reports(raw_updates_df).distinct(), ["update_id"]
    )


def replace_by_key(table: Table, keys: Lookup, df: DataFrame) -> None:
    """Delete the stored rows matching ``keys`` and insert ``df`` in a single commit."""
    table.merge(df, keys.key, keys.rows)


def upsert(table: Table, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Upsert ``df`` into the table by ``key_cols`` and return the materialized rows."""
    df = materialize(df)
    table.merge(df, key_cols)
    return df


def compute_feature_changes(
    features_df: DataFrame,
    totals_df: DataFrame,
    changes_df: DataFrame,
    countries_df: DataFrame,
    grain: Grain,
) -> FeatureChanges:
    """Compute the feature changes caused by ``changes_df`` to the daily province totals.

    Only series with a changed row are rebuilt. Other rows change only if an added or removed label
    shifts their country or region code.
    """
    affected_series = Lookup.of_keys(unpivot_to_series(changes_df, grain), SERIES_KEYS)
    series_df = features_df.groupBy(*SERIES_KEYS, *ENCODED_COLUMNS).agg(
        F.count("*").alias("n_rows")
    )
    unaffected_df = materialize(affected_series.join(series_df, "left_anti"))
    rebuilt_histories_df = materialize(
        _rebuild_affected_histories(totals_df, changes_df, grain)
    )

    counts_df = unaffected_df.select(*CODE_KEY, "n_rows").union(
        count_history_rows(rebuilt_histories_df)
    )
    codes = build_country_codes(
        counts_df.groupBy(*CODE_KEY).agg(F.sum("n_rows").alias("n_rows")), countries_df
    )
    stale_codes_df = materialize(
        unaffected_df.join(codes.rows, [*CODE_KEY, *ENCODED_COLUMNS], "left_anti")
    )
    n_total, n_unaffected, n_stale = (
        df.agg(F.sum("n_rows")).first()[0] or 0
        for df in (codes.rows, unaffected_df, stale_codes_df)
    )

    def reencode(df: DataFrame) -> DataFrame:
        return with_codes(df.drop(*set(codes.rows.columns) - set(CODE_KEY)), codes)

    rebuilt_features_df = build_feature_rows(with_codes(rebuilt_histories_df, codes))
    old_dfs = [affected_series.keep(features_df)]
    new_dfs = [rebuilt_features_df]
    if n_stale:
        old_dfs.append(Lookup.of_keys(stale_codes_df, SERIES_KEYS).keep(features_df))
        new_dfs.append(reencode(old_dfs[-1]))
    signed_dfs = (
        df.select(*features_df.columns, F.lit(sign).alias("sign"))
        for sign, dfs in ((-1, old_dfs), (1, new_dfs))
        for df in dfs
    )
    delta_df = (
        union_all(signed_dfs)
        .groupBy(*features_df.columns)
        .agg(F.sum("sign").alias("sign"))
    )
    retained_df = reencode(Lookup.of_keys(unaffected_df, SERIES_KEYS).keep(features_df))
    snapshot_df = union_all(
        df.select(*features_df.columns) for df in (retained_df, rebuilt_features_df)
    )
    changed_fraction = 1 - (n_unaffected - n_stale) / max(n_total, 1)
    return FeatureChanges(delta_df.filter("sign != 0"), snapshot_df, changed_fraction)


def _previously_merged_updates(
    totals_df: DataFrame, latest_updates: Lookup
) -> DataFrame:
    return latest_updates.join(totals_df.filter(F.col("revision") > 0), "left_semi")


def _rebuild_affected_histories(
    totals_df: DataFrame, changes_df: DataFrame, grain: Grain
) -> DataFrame:
    history_dfs = []
    for level, sub_grain in group_metrics_by_level(grain).items():
        # Salt country-level joins: rows per country are unbounded; a province has at most one a day.
        salt_cols = () if "province" in level else ("province",)
        affected_totals_df = Lookup.of_keys(changes_df, level).join(
            totals_df, "left_semi", salt_cols
        )
        history_dfs.append(
            build_series_histories(affected_totals_df, sub_grain, is_summed=True)
        )
    return union_all(history_dfs)
