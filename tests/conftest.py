"""Shared fixtures for the Spark session and input tables."""

import itertools
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tallycast.operators.lookups import BROADCAST_SETTING
from tallycast.session import SPARK_SETTINGS
from tallycast.sources.inputs import TABLE_TYPES, to_ddl
from tallycast.sources.outputs import Outputs
from tests import samples

pytest.register_assert_rewrite("tests.compare")

JAVA_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        # Tests run thousands of tiny jobs, so favour fast JIT and class loading over peak speed.
        .config("spark.driver.extraJavaOptions", JAVA_OPTIONS)
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Return a directory with the smallest shared dataset plus edge-case rows."""
    base_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.001")
    return samples.write_tables(
        tmp_path_factory.mktemp("tables"), base_dir, **samples.EDGE_CASE_ROWS
    )


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory) -> str:
    """Return a directory with a worked example small enough to verify by hand."""
    return samples.write_tables(
        tmp_path_factory.mktemp("worked"), **samples.WORKED_EXAMPLE
    )


@pytest.fixture
def tables(tmp_path_factory):
    """Return a function that writes the worked example, with table overrides, to a new directory."""

    def write_with_overrides(**overrides: list[tuple]) -> str:
        tables_dir = tmp_path_factory.mktemp("tables")
        return samples.write_tables(tables_dir, **(samples.WORKED_EXAMPLE | overrides))

    return write_with_overrides


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out put")


@pytest.fixture
def setting(spark):
    """Return a function that sets a Spark config value for the duration of one test."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def no_broadcasts(setting):
    """Treat every lookup as too large to broadcast."""
    setting(BROADCAST_SETTING, 1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def outputs(spark, out_dir):
    return Outputs(spark, out_dir)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that starts a streaming job, processes one micro-batch and stops it."""
    landing_dir = tmp_path / "landing"
    file_counter = itertools.count()
    landing_dir.mkdir()

    def run_batch(job, table_name: str, rows: list[tuple]):
        if rows:
            pq.write_table(
                samples.make_arrow_table(table_name, rows),
                landing_dir / f"{next(file_counter)}.parquet",
            )
        stream_df = spark.readStream.schema(to_ddl(TABLE_TYPES[table_name])).parquet(
            str(landing_dir)
        )
        query = job(stream_df).trigger(availableNow=True).start()
        query.awaitTermination()
        return query.lastProgress

    return run_batch


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as a string."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain
