"""File formats used to store tables."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with the read and write options needed for a lossless round trip."""

    name: str
    read_options: Mapping[str, object] = field(default_factory=dict)
    write_options: Mapping[str, object] = field(default_factory=dict)

    def reader(self, spark: SparkSession) -> DataFrameReader:
        """Return a reader configured for this format."""
        return spark.read.format(self.name).options(**self.read_options)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer configured for this format."""
        return df.write.format(self.name).options(**self.write_options)

    def load(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> DataFrame:
        """Read the files under ``paths`` with the given schema."""
        return self.reader(spark).schema(schema).load(list(paths))

    def save(self, df: DataFrame, path: str) -> None:
        """Write the DataFrame to ``path``, which must not already exist."""
        self.writer(df).save(path)


class _Parquet(FileFormat):
    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer with dictionary encoding disabled for double columns.

        These hold counts, whose cardinality is too high for the encoding to be worth its cost.
        """
        double_columns = (name for name, dtype in df.dtypes if dtype == "double")
        options = {
            f"parquet.enable.dictionary#{name}": False for name in double_columns
        }
        return super().writer(df).options(**options)


_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

PARQUET = _Parquet("parquet")
COMPACT_PARQUET = _Parquet("parquet", write_options={"compression": "zstd"})
JSON_LINES = FileFormat("json", read_options={"mode": "FAILFAST"})
TEXT = FileFormat("text")

# CSV from external tools: empty fields are null. No field spans lines, so files are splittable.
PLAIN_CSV = FileFormat(
    "csv",
    read_options={**_CSV_DIALECT, "mode": "FAILFAST", "enforceSchema": False},
    write_options=_CSV_DIALECT,
)

# CSV exchanged between jobs: preserves embedded newlines and distinguishes "" from null. The reader
# maps an unquoted empty field to nullValue and then to null, so using a sentinel that appears in
# no file keeps "" from being read as null.
LOSSLESS_CSV = FileFormat(
    "csv",
    read_options={
        **PLAIN_CSV.read_options,
        "multiLine": True,
        "lineSep": "\n",
        "nullValue": uuid.uuid4().hex,
    },
    write_options={**_CSV_DIALECT, "lineSep": "\n"},
)

# LOSSLESS_CSV with gzip compression. Gzip is not splittable, but neither is multiline CSV.
GZIPPED_CSV = replace(
    LOSSLESS_CSV,
    write_options={
        **LOSSLESS_CSV.write_options,
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
    },
)
