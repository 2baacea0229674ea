"""Helpers for comparing a job's output with a reference SQL query or another result."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallycast.sources.inputs import TABLE_TYPES


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the input tables in ``data_dir`` and any extra named tables."""
    with duckdb.connect() as connection:
        for name in TABLE_TYPES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order; floats use a tolerance of 1e-9."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            mismatch_idx = next(
                i for i, (a, b) in enumerate(zip(actual_col, expected_col)) if a != b
            )
            assert (
                actual.slice(mismatch_idx, 1).to_pylist()
                == expected.slice(mismatch_idx, 1).to_pylist()
            )


def _sort_rows(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def rows_of(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, optionally selecting only ``columns``."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def stored_row_count(folder: object) -> int:
    """Count the rows in all Parquet part files under a directory, including superseded files."""
    files = Path(str(folder)).rglob("part-*.parquet")
    return sum(pq.read_metadata(path).num_rows for path in files)
