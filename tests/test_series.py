"""Tests for detecting and repairing time series anomalies."""

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st

from tallycast.columns import SERIES_KEYS, SERIES_DATE_KEYS
from tallycast.operators.repair import lowest_rising_fit
from tallycast.plans import quality
from tallycast.plans.features_sql import BUILD_FEATURES_BY_PROVINCE_SQL
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.samples import day, reports


def make_january_reports(confirmed_by_day: dict[int, int]) -> list[tuple]:
    return reports(
        *(
            (f"1/{n}/20", "a", "US", value, 0, 0)
            for n, value in confirmed_by_day.items()
        )
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 5), max_size=7))
def test_isotonic_fit_is_lowest_sequence_with_minimal_l1_distance(values):
    def l1_distance(fit: tuple) -> int:
        return sum(abs(a - b) for a, b in zip(fit, values))

    monotonic_sequences = itertools.combinations_with_replacement(
        range(1, 6), len(values)
    )
    assert tuple(lowest_rising_fit(values)) == min(monotonic_sequences, key=l1_distance)


def test_repair_smooths_spikes_and_interpolates_gaps(spark, tables):
    input_dir = tables(
        observations=make_january_reports({1: 5, 2: 60, 3: 7, 4: 0, 7: 9, 8: -1})
    )
    repaired_rows = rows_of(
        quality.repair_series(spark, input_dir), "date", "value", "repaired"
    )
    expected = zip((5, 60, 7, None, None, None, 9), (5, 7, 7, 7.5, 8, 8.5, 9))
    assert repaired_rows == [(day(1, n), *pair) for n, pair in enumerate(expected, 1)]


def test_repaired_series_are_gap_free_and_non_decreasing(spark, data_dir):
    repaired = quality.repair_series(spark, data_dir).toArrow()
    columns = [*SERIES_DATE_KEYS, "value"]
    reported = run_sql(BUILD_FEATURES_BY_PROVINCE_SQL, data_dir)
    assert_same_rows(repaired.select(columns).drop_null(), reported.select(columns))
    for _, series in (
        repaired.to_pandas().sort_values("date").groupby(list(SERIES_KEYS))
    ):
        assert series.repaired.is_monotonic_increasing and series.repaired.min() > 0
        assert len(series) == (series.date.max() - series.date.min()).days + 1


def test_spike_detection_flags_only_single_days_far_above_both_neighbours(
    spark, tables
):
    confirmed_by_day = dict(enumerate([900, 10, 49, 10, 500, 500, 11, 60, 12, 900], 1))
    spikes_df = quality.count_spikes(
        spark, tables(observations=make_january_reports(confirmed_by_day))
    )
    assert rows_of(spikes_df.drop(*SERIES_KEYS)) == [(day(1, 8), 60, 11, 12, 2)]
