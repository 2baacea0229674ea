"""Tests that bucketed tables preserve their rows and join without a shuffle."""

from urllib.parse import unquote

from pyspark.sql import functions as F

from tallycast.sources.buckets import BucketedParquet
from tallycast.sources.filesystem import Folder
from tallycast.sources.table import Table
from tests.compare import rows_of

BUCKETED_BY_ID = BucketedParquet(key="id", n_buckets=3)


def test_bucketed_tables_join_without_shuffle_and_read_as_plain_parquet(
    spark, tmp_path, no_broadcasts, plan_of
):
    folder = Folder(spark, tmp_path / "it's 100% odd")
    df = spark.range(100).withColumn("a.b", F.col("id") * 2)
    left = Table(folder / "left", file_format=BUCKETED_BY_ID).replace(
        BUCKETED_BY_ID.dealt(df)
    )
    right = Table(folder / "right", file_format=BUCKETED_BY_ID).replace(
        spark.range(50, 150, 1, 4)
    )
    joined = left.join(right, "id")
    assert "Exchange" not in plan_of(joined) and len(left.inputFiles()) == 3
    assert rows_of(joined) == [(n, 2 * n) for n in range(50, 100)]
    assert rows_of(Table(folder / "left").read()) == rows_of(df)
    assert not [
        name for name, *_ in spark.catalog.listTables() if name.startswith("tallycast")
    ]


def test_bucketed_tables_support_empty_input_null_keys_and_appends(spark, outputs):
    table = outputs.table("numbers", file_format=BUCKETED_BY_ID)
    assert table.replace(spark.range(0)).isEmpty()
    table.append_batch(spark.range(3).select(F.nullif("id", F.lit(0)).alias("id")), 0)
    assert rows_of(table.read()) == [(None,), (1,), (2,)]


def test_folder_uri_is_fully_qualified_and_percent_encoded(spark, tmp_path):
    uri = Folder(spark, tmp_path / "é 5%25 #?").uri()
    assert uri.isascii() and unquote(uri) == f"file://{tmp_path}/é 5%25 #?"
