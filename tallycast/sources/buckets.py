"""Bucketed Parquet storage, which lets joins on the bucket key avoid a shuffle."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallycast.session import changed_setting
from tallycast.sources.formats import FileFormat

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000

_REQUIRE_ALL_CLUSTER_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


@dataclass(frozen=True, kw_only=True)
class BucketedParquet(FileFormat):
    """Parquet files hash-bucketed into ``n_buckets`` buckets by the column ``key``.

    Read them either with the key and bucket count they were written with, or as plain Parquet.
    Files from multiple writes are read together as plain Parquet.
    """

    key: str
    n_buckets: int
    name: str = "parquet"

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition to one bucket per task, to avoid writing a file per task and bucket."""
        return df.repartition(self.n_buckets, self.key)

    def save(self, df: DataFrame, path: str) -> None:
        """Write bucketed files. Upstream joins use bucketing even if they have extra join keys."""
        spark = df.sparkSession
        with _temporary_table_name(spark) as table_name, changed_setting(
            spark, _REQUIRE_ALL_CLUSTER_KEYS_SETTING, False
        ):
            self.writer(df).bucketBy(self.n_buckets, self.key).saveAsTable(
                table_name, path=path
            )

    def load(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> DataFrame:
        """Read a single path with a bucketed scan, or multiple paths as plain Parquet."""
        if len(paths) != 1:
            return super().load(spark, schema, paths)
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING {self.name} "
                f"CLUSTERED BY (`{self.key}`) INTO {self.n_buckets} BUCKETS LOCATION :path",
                {"path": paths[0]},
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit.

    Spark only reads bucketing metadata from the catalog. The table is external, so dropping it
    leaves its files in place.
    """
    table_name = f"spark_catalog.default.tallycast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
