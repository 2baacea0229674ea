"""Test exact, shuffle-free bitmap filtering of plain Parquet by keys too large to broadcast."""

import collections

import pytest
from pyspark.sql import functions as F

from tallycast.llm.row_bits import RUN_ROWS, PlacedRows
from tallycast.llm.rows import among, document_key, without
from tallycast.operators.lookups import BROADCAST_SETTING
from tests.compare import rows_of
from tests.llm.corpus import assert_colliding_columns_preserved, documents

LIMIT = 4_000
EDGE_CASE_ROWS = [
    (None, "drop"),
    (None, "keep"),
    (None, None),
    (1, ""),
    (1, "drop"),
    (1, "drop"),
]
# Cover the first and last bits of bitmap words and runs, and leave one run with no bits set.
BOUNDARY_INDICES = {
    0,
    63,
    64,
    127,
    RUN_ROWS - 1,
    2 * RUN_ROWS,
    2 * RUN_ROWS + 99,
    *range(500, 900, 3),
}
ROWS = [
    (10 + n, "drop" if n in BOUNDARY_INDICES else "keep")
    for n in range(2 * RUN_ROWS + 100)
]


@pytest.fixture
def docs(spark, out_dir, setting):
    """Return a scan of two Parquet files; the larger has many row groups and spans several tasks."""
    colliding_columns = ("file", "run", "slot", "words", "index", "_metadata")
    for rows in (ROWS, EDGE_CASE_ROWS):
        writer = documents(spark, rows, *colliding_columns).coalesce(1).write
        writer.option("parquet.block.size", 4096).parquet(out_dir, mode="append")
    setting("spark.sql.files.maxPartitionBytes", 20_000)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting(BROADCAST_SETTING, LIMIT)
    return spark.read.parquet(out_dir)


def select_rows_to_drop(df):
    return df.filter("text = 'drop'").select(document_key())


def count_rows(df) -> collections.Counter:
    return collections.Counter(rows_of(df, "doc_id", "text"))


@pytest.mark.parametrize("pick", [among, without])
def test_bitmap_filters_rows_without_shuffle(docs, plan_of, pick):
    filtered_df = pick(docs, document_key(), select_rows_to_drop(docs))
    assert "hashpartitioning" not in plan_of(filtered_df)
    assert filtered_df.schema == docs.schema
    expected = [
        row for row in ROWS + EDGE_CASE_ROWS if (row[1] == "drop") == (pick is among)
    ]
    assert count_rows(filtered_df) == collections.Counter(expected)
    assert_colliding_columns_preserved(filtered_df.collect())


def test_row_positions_are_preserved_through_projections_and_filters(docs, plan_of):
    even_df = docs.select("doc_id", "text").filter("doc_id % 2 = 0")
    filtered_once_df = without(even_df, document_key(), select_rows_to_drop(docs))
    filtered_twice_df = without(
        filtered_once_df,
        document_key(),
        docs.filter("doc_id > 700").select(document_key()),
    )
    assert "hashpartitioning" not in plan_of(filtered_twice_df)
    assert rows_of(filtered_twice_df) == [
        (n, text) for n, text in ROWS[:691:2] if text == "keep"
    ]


def test_filters_rows_with_duplicate_or_missing_positions(spark, docs):
    text_col = F.explode(F.lit(["keep", "drop"])).alias("text")
    unmatched_df = spark.range(-200, 0).select(F.col("id").alias("doc_id"), text_col)
    for df in (
        docs.select("doc_id", text_col),
        docs.join(unmatched_df, ["doc_id", "text"], "right"),
    ):
        assert PlacedRows.of(df, LIMIT) is None
        filtered_df = without(df, document_key(), select_rows_to_drop(df))
        assert count_rows(filtered_df) == count_rows(df.filter("text = 'keep'"))


def test_row_positions_require_parquet_scan_within_size_limit(spark, docs, tmp_path):
    docs.select("doc_id", "text").write.json(str(tmp_path / "json"))
    for df in (
        spark.read.json(str(tmp_path / "json")),
        docs.union(docs),
        documents(spark, EDGE_CASE_ROWS),
    ):
        assert PlacedRows.of(df, LIMIT) is None
    assert PlacedRows.of(docs, len(ROWS) // 8) is None
    assert without(
        docs.filter("doc_id < 0"), document_key(), select_rows_to_drop(docs)
    ).isEmpty()
