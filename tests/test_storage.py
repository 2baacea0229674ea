"""Tests for table storage, the model registry and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallycast.sources.filesystem import Folder
from tallycast.sources.formats import JSON_LINES, LOSSLESS_CSV, PARQUET
from tallycast.sources.journal import Journal
from tallycast.sources.key_filter import split_by_bloom_filter
from tallycast.sources.outputs import Outputs
from tallycast.sources.retention import RETENTION_SETTING
from tallycast.sources.scratch import (
    CHECKPOINT_SETTING,
    new_scratch_folder,
    get_shared_root,
)
from tests.compare import rows_of
from tests.samples import EDGE_CASE_NAMES, day


@pytest.fixture
def table(spark, out_dir):
    return Outputs(spark, out_dir).table("numbers", partition_by=F.col("id") % 2)


def read_ids(table) -> list[int]:
    return [row_id for (row_id,) in rows_of(table.read())]


def test_reading_uncommitted_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_table_can_be_replaced_by_query_on_itself(spark, table):
    original_df = table.replace(spark.range(4))
    table.replace(original_df.select((F.col("id") * 10).alias("id")))
    assert read_ids(table) == [0, 10, 20, 30]
    assert original_df.count() == 4
    assert len(table.unused_paths()) == 1


def test_metric_partitions_use_concurrent_writers_and_zstd(spark, outputs, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_save = DataFrameWriter.save
    writer_limits = []

    def save_spy(writer, path):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    df = spark.range(0, 30, 1, 1).withColumn("metric", F.col("id") % 3)
    assert rows_of(outputs.per_metric("numbers").replace(df)) == rows_of(df)
    assert writer_limits[0] > 3 and spark.conf.get(conf_key) == "0"
    footers = map(pq.read_metadata, Path(outputs.folder.path).rglob("part-*"))
    assert [footer.row_group(0).column(0).compression for footer in footers] == [
        "ZSTD"
    ] * 3


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(spark.range(2), stamp="old")
    failing_col = (
        F.when(F.col("id") < 7, F.col("id"))
        .otherwise(F.raise_error("lost"))
        .alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(spark.range(8).select(failing_col), stamp="new")
    assert (read_ids(table), table.stamp()) == ([0, 1], "old")


def test_merge_inserts_and_deletes_rows_without_rewriting_files(spark, table):
    base_files = table.replace(spark.range(4)).inputFiles()
    table.merge(spark.range(7, 8), ["id"], replaced=spark.range(1, 8, 2))
    assert read_ids(table) == [0, 2, 7] and rows_of(table.read(["1"])) == [(7,)]
    assert set(base_files) < set(table.read().inputFiles())
    with pytest.raises(ValueError, match="compact"):
        table.paths()

    table.merge(spark.range(0), ["id"], replaced=spark.range(8))
    table.compact()
    assert (read_ids(table), table.read().dtypes, table.paths()) == (
        [],
        [("id", "bigint")],
        [],
    )


def test_bloom_filter_passes_all_matches_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr("tallycast.sources.key_filter.MAX_WORDS", 16)
    keys_df = spark.range(200).selectExpr("CAST(id AS int) AS id")
    candidates, rejected = map(
        rows_of, split_by_bloom_filter(spark.range(5_000), keys_df, ["id"])
    )
    assert candidates[:200] == rows_of(keys_df) and 200 < len(candidates) < 1_000
    assert sorted(candidates + rejected) == rows_of(spark.range(5_000))


def test_deltas_too_large_to_broadcast_apply_exactly(
    spark, table, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("tallycast.sources.key_filter.MAX_WORDS", 2)
    table.replace(spark.range(500))
    table.merge(spark.range(10), ["id"], replaced=spark.range(50))
    table.merge(spark.range(0), ["id"], replaced=spark.range(5, 60))
    assert read_ids(table) == [*range(5), *range(60, 500)]


@pytest.mark.parametrize(
    "n_stored", [10, 50_000], ids=["into the table", "into one delta"]
)
def test_repeated_merges_trigger_compaction(
    spark, out_dir, monkeypatch, setting, n_stored
):
    monkeypatch.setattr("tallycast.sources.table.MAX_DELTAS", 2)
    setting(RETENTION_SETTING, 0)
    table = Outputs(spark, out_dir).table("numbers")
    base_files = table.replace(
        spark.range(n_stored).withColumn("by", F.lit(0))
    ).inputFiles()
    for n in range(1, 6):
        # Each merge reads from the table, upserts two rows and deletes the preceding row.
        updates_df = (
            table.read()
            .filter(F.col("id").between(n, n + 1))
            .withColumn("by", F.lit(n))
        )
        table.merge(updates_df, ["id"], replaced=spark.range(n - 1, n + 2))
    assert rows_of(table.read().filter("id < 8")) == [(5, 5), (6, 5), (7, 0)]
    assert len(table.folder.names()) <= 5 and table.unused_paths() == []
    assert (base_files[0] in table.read().inputFiles()) == (n_stored > 10)


def test_repeated_appends_keep_part_count_bounded(spark, out_dir, monkeypatch):
    monkeypatch.setattr("tallycast.sources.table.MAX_APPENDS", 3)
    table = Outputs(spark, out_dir).table("numbers")
    for batch_id in range(12):
        table.append_batch(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
        assert len(table.paths()) <= 3
    assert read_ids(table) == list(range(12))


def test_retention_keeps_versions_written_before_it_was_enabled(spark, table, setting):
    table.replace(spark.range(1))
    [untracked_version] = table.folder.names()
    setting(RETENTION_SETTING, 1)
    versions = [table.replace(spark.range(n)) for n in (2, 3, 4)]
    assert untracked_version in table.folder.names() and len(table.folder.names()) == 3
    assert versions[1].count() == 3


def test_latest_journal_entry_is_found_without_directory_listing(
    spark, out_dir, monkeypatch
):
    monkeypatch.delattr(Folder, "names")
    reader = Journal(Folder(spark, out_dir))
    for number in range(20):
        Journal(Folder(spark, out_dir)).add({"number": number})
        assert number % 7 or reader.latest() == {"number": number}
    assert Journal(Folder(spark, out_dir)).latest() == {"number": 19}


def test_append_batch_is_idempotent(spark, table):
    for batch_id in (0, 0, 1, 1):
        table.append_batch(spark.range(batch_id, batch_id + 1), batch_id)
    assert read_ids(table) == [0, 1]


def test_unmanaged_files_in_table_folder_are_preserved(spark, table):
    note_path = Path(table.folder.create().path, "note.txt")
    note_path.write_text("keep")
    table.replace(spark.range(1))
    table.replace(spark.range(2))
    assert note_path.read_text() == "keep"
    assert str(note_path) not in table.unused_paths()


@pytest.mark.parametrize(
    "file_format", [PARQUET, LOSSLESS_CSV, JSON_LINES], ids=lambda f: f.name
)
def test_storage_round_trip_is_lossless(spark, out_dir, file_format):
    names = [
        *EDGE_CASE_NAMES,
        None,
        "name",
        "null",
        "\\N",
        "\t padded  ",
        "\r",
        '""',
        "x" * 100_000,
    ]
    rows = [
        (name, 1 / (n + 3) ** 9, day(1, n + 1), name) for n, name in enumerate(names)
    ]
    df = spark.createDataFrame(
        rows, "name string, share double, date date, last string"
    )
    stored_df = (
        Outputs(spark, out_dir).table("texts", file_format=file_format).replace(df)
    )
    assert rows_of(stored_df) == rows_of(df)


def test_release_applies_only_to_promoted_metrics(spark, out_dir):
    registry = Outputs(spark, out_dir).models()
    trees_df = spark.createDataFrame([("confirmed",), ("deaths",)], "metric string")
    old_release, new_release = (
        registry.save(trees_df.withColumn("tree_no", F.lit(n))) for n in (1, 2)
    )
    with pytest.raises(FileNotFoundError):
        registry.read_current()
    registry.promote(old_release, ["confirmed", "deaths"])
    registry.promote(new_release, ["deaths"])
    assert rows_of(registry.read_current()) == [("confirmed", 1), ("deaths", 2)]


def test_scratch_folder_is_under_shared_root(spark):
    root = spark.conf.get(CHECKPOINT_SETTING, None) or get_shared_root(spark)
    assert new_scratch_folder(spark, "trial").path.startswith(root.rstrip("/"))


def test_cluster_requires_configured_shared_root():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
