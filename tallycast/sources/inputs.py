"""Input tables and their schemas."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.columns import METRICS

REPORT_TYPES = {
    "observation_date": "string",
    "province": "string",
    "country": "string",
    "last_update": "timestamp_ntz",
    **dict.fromkeys(METRICS, "double"),
}

# One array element per node, with the root at index 0. A negative left_child marks a leaf.
NODE_TYPES = {
    "split_feature": "array<int>",
    "threshold": "array<double>",
    "left_child": "array<int>",
    "right_child": "array<int>",
    "leaf_value": "array<double>",
}

TABLE_TYPES = {
    "observations": {"row_id": "bigint", **REPORT_TYPES},
    "observation_updates": {"update_id": "bigint", **REPORT_TYPES},
    "live_updates": {
        "update_id": "bigint",
        **REPORT_TYPES,
        "received_at": "timestamp_ntz",
    },
    "observation_files": {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "countries": {
        "line_no": "bigint",
        "dim_country": "string",
        "region": "string",
        "population": "string",
        "area": "string",
        "density": "string",
        "income": "string",
    },
    "model_trees": {"metric": "string", "tree_no": "int", **NODE_TYPES},
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in column_types.items()
    )


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source: str
) -> None:
    """Raise ``ValueError`` listing any required columns that are missing from ``source``."""
    missing = sorted(set(required_columns) - set(actual_columns))
    if missing:
        raise ValueError(f"{source} lacks the columns: {', '.join(missing)}")


@dataclass(frozen=True)
class Inputs:
    """Reads each input table from ``<data_dir>/<name>.parquet``, a file or a folder of files."""

    spark: SparkSession
    data_dir: str

    def observations(self) -> DataFrame:
        """Read the historical observations, one row per report for a place and date."""
        return self._read("observations")

    def updates(self) -> DataFrame:
        """Read the updates, each a later version of the counts for a place and date."""
        return self._read("observation_updates")

    def live_updates(self) -> DataFrame:
        """Read the live feed, a longer alternative to :meth:`updates` with arrival timestamps."""
        return self._read("live_updates")

    def deliveries(self) -> DataFrame:
        """Read the CSV files delivered by reporting offices, one row per file."""
        return self._read("observation_files")

    def countries(self) -> DataFrame:
        """Read the manually maintained list of countries to forecast."""
        return self._read("countries")

    def model_trees(self) -> DataFrame:
        """Read the saved models, one row per tree."""
        return self._read("model_trees")

    def fingerprint(self, *table_names: str) -> str:
        """Return a hash that changes when any file in the tables is added, removed or rewritten."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return str(
            reader.load([self._path(name) for name in table_names])
            .agg(digest)
            .first()[0]
        )

    def _path(self, table_name: str) -> str:
        return f"{self.data_dir}/{table_name}.parquet"

    def _read(self, table_name: str) -> DataFrame:
        # Passing the schema to the reader would silently fill missing columns with nulls.
        df = self.spark.read.parquet(self._path(table_name))
        column_types = TABLE_TYPES[table_name]
        require_columns(df.columns, column_types, table_name)
        return df.selectExpr(
            *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in column_types.items())
        )
