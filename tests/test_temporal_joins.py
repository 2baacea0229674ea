"""Tests for as-of and overlap joins against brute-force results, and for scoring live reports."""

import datetime
import random
import re

import pytest
from pyspark.sql import functions as F

from tallycast.operators import lookups
from tallycast.operators.temporal_joins import (
    DateRangeColumns,
    as_of_join,
    overlap_join,
)
from tallycast.plans.evaluation import score_reports_on_arrival
from tallycast.plans.evaluation_sql import ARRIVAL_SCORES_SQL
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.samples import at, day, reports, make_stump

# A model that outputs a bitmask of the lags above 5: lag_1 adds 1, lag_2 adds 2, lag_5 adds 16.
LAG_PROBE_TREES = [
    (metric, lag, *make_stump(9 - lag, 5, 0, 2 ** (lag - 1)))
    for metric in ("confirmed", "deaths", "recovered")
    for lag in range(1, 6)
]


def test_as_of_join_handles_hot_key_across_range_partitions(spark, setting, plan_of):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.shuffle.partitions", 24)
    rng = random.Random(0)

    def make_events(count: int) -> list[tuple]:
        keys = ["hot"] * 8 + [None, *"abxy"]
        times = [None, *range(30), *[12] * 30]
        return [
            (rng.choice(keys), rng.choice(times), row_id) for row_id in range(count)
        ]

    rows = make_events(2_000) + [("alone", 3, -1)]
    versions = make_events(150)
    schema = "key string, time int, row int"
    left_df = spark.createDataFrame(rows, schema)
    right_df = spark.createDataFrame(versions, schema)
    joined_df = as_of_join(left_df, right_df, ["key"], "time", F.col("row"), "value")

    def get_expected_value(key: str | None, time: int | None) -> int | None:
        candidates = (n for k, t, n in versions if k == key and (t is None or t < time))
        return None if time is None else max(candidates, default=None)

    assert rows_of(joined_df, "row", "value") == sorted(
        (n, get_expected_value(key, time)) for key, time, n in rows
    )
    # A third of the rows have the same key and time.
    assert (
        max(n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect())
        < 450
    )
    assert "Join" not in plan_of(joined_df)
    assert as_of_join(
        left_df.limit(0), right_df, ["key"], "time", F.col("row"), "value"
    ).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [1, 1 << 20])
def test_overlap_join_returns_each_pair_once(spark, setting, plan_of, broadcast_bytes):
    setting(lookups.BROADCAST_SETTING, broadcast_bytes)
    rng = random.Random(1)

    def make_date_ranges() -> list[tuple]:
        starts = (
            day(12, 1, 1969) + datetime.timedelta(rng.randrange(90)) for _ in range(80)
        )
        return [("a", -1, day(1, 1, 1970), None)] + [
            (
                rng.choice("aab"),
                n,
                start,
                start + datetime.timedelta(rng.choice([-1, 0, 3, 70])),
            )
            for n, start in enumerate(starts)
        ]

    left_rows = make_date_ranges()
    right_rows = make_date_ranges()
    left_df = spark.createDataFrame(
        left_rows, "key string, a int, a_first date, a_last date"
    )
    right_df = spark.createDataFrame(
        right_rows, "key string, b int, b_first date, b_last date"
    )
    range_columns = DateRangeColumns("a_first", "a_last"), DateRangeColumns(
        "b_first", "b_last"
    )
    joined_df = overlap_join(left_df, right_df, ["key"], *range_columns, bin_days=7)
    overlaps = (
        (a[1], b[1], (min(a[3], b[3]) - max(a[2], b[2])).days + 1)
        for a in left_rows[1:]
        for b in right_rows[1:]
        if a[0] == b[0]
    )
    assert rows_of(joined_df, "a", "b", "n_days") == [
        pair for pair in overlaps if pair[2] > 0
    ]
    assert not re.search("NestedLoop|Cartesian", plan_of(joined_df))


def test_scoring_uses_only_data_received_strictly_before_report(spark, tables):
    history = reports(
        *((f"1/{n}/20", "a", "US", 9 if n == 1 else 1, 0, 0) for n in range(1, 7))
    )
    live_updates = [
        (1, "1/7/20", "a", "US", at(5), 9, 0, 0, at(10)),
        (2, "1/8/20", "a", "US", at(5), 2, 3, 0, at(10)),
        (3, "1/8/20", "a", "US", at(5), 2, 0, 0, at(11)),
        # A stale version has no effect, and setting two days to 0 shifts the lags to earlier days.
        (4, "1/7/20", "a", "US", at(4), 1, 0, 0, at(12)),
        (5, "1/5/20", "a", "US", None, 0, 0, 0, at(12)),
        (6, "1/6/20", "a", "US", None, None, 0, 0, at(12)),
        (7, "1/8/20", "a", "US", at(5), 2, 0, 0, at(13)),
    ]
    input_dir = tables(
        observations=history, live_updates=live_updates, model_trees=LAG_PROBE_TREES
    )
    scored_df = score_reports_on_arrival(spark, input_dir)
    assert rows_of(
        scored_df, "update_id", "metric", "seed_date", "step", "forecast", "error"
    ) == [
        (1, "confirmed", day(1, 6), 1, 0, -9),
        (2, "confirmed", day(1, 6), 2, 0, -2),
        (2, "deaths", None, None, None, None),
        (3, "confirmed", day(1, 7), 1, 1, -1),
        (4, "confirmed", day(1, 6), 1, 0, -1),
        (7, "confirmed", day(1, 7), 1, 17, 15),
    ]


def test_scores_match_reference_sql_for_random_corrections(
    spark, tables, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 5)
    rng = random.Random(2)

    def make_report_key(n_days: int) -> tuple:
        return (
            f"1/{rng.randint(1, n_days)}/20",
            rng.choice("aaab"),
            rng.choice(["US", "?"]),
        )

    def make_counts() -> list:
        return rng.choices([None, -1, 1, 9, 9], k=3)

    history = reports(
        *((*make_report_key(15)[:2], "US", *make_counts()) for _ in range(30))
    )
    live_updates = [
        (
            n,
            *make_report_key(25),
            rng.choice([None, at(1), at(2)]),
            *make_counts(),
            at(rng.randrange(40)),
        )
        for n in range(400)
    ]
    input_dir = tables(
        observations=history, live_updates=live_updates, model_trees=LAG_PROBE_TREES
    )
    assert_same_rows(
        score_reports_on_arrival(spark, input_dir),
        run_sql(ARRIVAL_SCORES_SQL, input_dir),
    )


def test_scores_are_exact_when_bloom_filter_is_saturated(spark, tables, monkeypatch):
    monkeypatch.setattr("tallycast.sources.key_filter.MAX_WORDS", 1)
    history = [
        (f"1/{n}/20", str(province), "US", n, 0, 9)
        for province in range(90)
        for n in range(1, 9)
    ]
    live_updates = [
        (n, f"1/{n % 9 + 3}/20", str(n % 40), "US", at(1), 9, 1, 0, at(n))
        for n in range(60)
    ]
    input_dir = tables(
        observations=reports(*history),
        live_updates=live_updates,
        model_trees=LAG_PROBE_TREES,
    )
    assert_same_rows(
        score_reports_on_arrival(spark, input_dir),
        run_sql(ARRIVAL_SCORES_SQL, input_dir),
    )
