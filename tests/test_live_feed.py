"""Tests for streams with deadlines: microsecond boundaries, restarts and state eviction.

All deliveries are synthetic. The job restarts from its checkpoint for every batch that a test
delivers manually.
"""

import datetime
import functools
import random

import pytest
from pyspark.errors import StreamingQueryException

from tallycast.sources.table import Table
from tallycast.streaming import bulletins, live_feed_sql, silence, triage
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.samples import NAN, at, day

# Daylight saving time started in New York on the following day.
MARCH_7 = datetime.datetime(2020, 3, 7)


@pytest.fixture(autouse=True)
def few_partitions_and_a_time_zone(setting):
    setting("spark.sql.shuffle.partitions", 2)
    setting("spark.sql.session.timeZone", "America/New_York")


@pytest.fixture
def crashing_after(monkeypatch):
    """Return a function that runs a step and fails it after its first call to a Table method."""

    def run(method_name: str, step) -> None:
        original_write = getattr(Table, method_name)

        def write_and_crash(*args, **kwargs):
            original_write(*args, **kwargs)
            raise RuntimeError("crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(Table, method_name, write_and_crash)
            step()

    return run


@pytest.fixture
def delivering_to(outputs, feed):
    """Return a factory for functions that feed a job one batch and return its state row count."""

    def deliver(job, *rows: tuple) -> int:
        progress = feed(lambda stream: job(stream, outputs), "live_updates", rows)
        return progress.stateOperators[0].numRowsTotal

    return lambda job: functools.partial(deliver, job)


def make_delivery(update_id: int, hours: int, micros: int = 0, **overrides) -> tuple:
    """Build a report for 7 March, received at the given offset from the start of that day."""
    report = {"date": "3/7/20", "province": "a", "country": "US", "issued": None}
    report |= {"confirmed": 1, "deaths": 0, "recovered": 0} | overrides
    received_at = MARCH_7 + datetime.timedelta(hours=hours, microseconds=micros)
    return update_id, *report.values(), received_at


def test_bulletin_is_published_once_at_deadline_and_state_is_evicted(
    outputs, delivering_to, crashing_after
):
    deliver = delivering_to(bulletins.maintain_bulletins)
    n_state_rows = deliver(
        make_delivery(5, 1, confirmed=10),
        make_delivery(7, 2, confirmed=20, deaths=-1),
        # A duplicate's higher update_id must not give the original report precedence.
        make_delivery(9, 3, confirmed=10, country="United States"),
        make_delivery(2, 30, date="3/8/20"),
        make_delivery(1, 72, -1, province=None, issued=at(1), deaths=NAN),
    )
    assert n_state_rows == 4 and outputs.table("bulletins").read().isEmpty()

    crashing_after(
        "append_batch",
        lambda: deliver(make_delivery(3, 72, country=None, date="never")),
    )
    assert deliver() == 1
    assert deliver(make_delivery(4, 72, issued=at(9), confirmed=99)) == 1
    expected = [("United States", day(3, 7), 21, -1, 0, 2, 3)]
    assert rows_of(outputs.table("bulletins").read()) == expected


def test_triage_records_each_delivery_exactly_once(
    outputs, delivering_to, crashing_after
):
    deliver = delivering_to(triage.maintain_triage)
    assert (
        deliver(
            make_delivery(1, 0, -1),
            make_delivery(3, 0),
            make_delivery(2, 0),
            make_delivery(4, 1, date=""),
        )
        == 1
    )
    second_batch = (
        make_delivery(5, 72, -1, date="2020-03-07", deaths=None, recovered=-0.0),
        make_delivery(6, 72, -1, issued=at(1)),
        make_delivery(7, 72, deaths=None),
    )
    crashing_after("append_batch", lambda: deliver(*second_batch))
    assert deliver() == 0
    # This delivery is on time by its timestamp, but reaches the job after its day has closed.
    assert deliver(make_delivery(8, 5, confirmed=7)) == 0

    ledger_df = outputs.table("delivery_ledger").read()
    assert rows_of(ledger_df, "update_id", "status", "original_id") == [
        (1, "unusable", None),
        (2, "accepted", None),
        (3, "resent", 2),
        (4, "unusable", None),
        (5, "resent", 2),
        (6, "accepted", None),
        (7, "late", None),
        (8, "late", None),
    ]
    rows_by_status = {
        status: rows_of(
            outputs.table(f"{status}_deliveries").read(),
            "update_id",
            "country",
            "deaths",
        )
        for status in ("accepted", "late", "unusable")
    }
    assert rows_by_status == {
        "accepted": [(2, "United States", 0), (6, "United States", 0)],
        "late": [(7, "US", None), (8, "US", 0)],
        "unusable": [(1, "US", 0), (4, "US", 0)],
    }


def test_silence_alert_fires_once_and_records_next_delivery(
    outputs, delivering_to, crashing_after
):
    deliver = delivering_to(silence.maintain_silence_alerts)

    def read_alerts() -> list[tuple]:
        return rows_of(
            outputs.table("silence_alerts").read(), "update_id", "next_update_id"
        )

    deadline_delivery = make_delivery(3, 96, 500, province="b")
    assert (
        deliver(
            make_delivery(1, 0, 500),
            make_delivery(2, 0, 500, province="b"),
            deadline_delivery,
        )
        == 2
    )
    assert read_alerts() == []
    assert deliver(make_delivery(4, 96, 501, country=None)) == 1
    assert read_alerts() == [(1, None)]

    resumed_deliveries = (
        make_delivery(6, 500),
        make_delivery(5, 500, date="?"),
        make_delivery(7, 501, province="b"),
    )
    crashing_after("merge", lambda: deliver(*resumed_deliveries))
    assert deliver() == 2
    assert read_alerts() == [(1, 5), (3, 7)]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (bulletins.stream_daily_bulletins, live_feed_sql.BULLETINS_SQL),
        (triage.stream_triage_deliveries, live_feed_sql.DELIVERY_LEDGER_SQL),
        (silence.stream_silence_alerts, live_feed_sql.SILENCE_ALERTS_SQL),
    ],
    ids=["bulletins", "triage", "silence"],
)
def test_stream_matches_reference_sql_with_ties_and_handles_empty_input(
    spark, tables, job, sql
):
    rng = random.Random(0)
    rows = [
        make_delivery(
            update_id,
            hours=24 * (day_offset + rng.choice([0, 0, 1, 3])),
            micros=rng.choice([-1, 0, 1]),
            date=f"3/{7 + day_offset}/20",
            province=rng.choice(["a", "a", "a", None, "Others", *"bcdefg"]),
            country=rng.choice(["US", "United States", "US", None]),
            issued=rng.choice([None, at(1)]),
            confirmed=rng.choice([None, 0, 5]),
        )
        for update_id in range(600)
        for day_offset in [rng.choice([0, 1, 4, 8, 12, 13, 21, 22])]
    ]
    input_dir = tables(live_updates=rows)
    expected = run_sql(sql, input_dir)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, input_dir, batches=4), expected)
    assert_same_rows(job(spark, tables(live_updates=[])), expected.slice(0, 0))
