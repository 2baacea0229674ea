"""Directory layout of a job's outputs."""

import logging
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallycast.sources.filesystem import Folder
from tallycast.sources.formats import COMPACT_PARQUET, PARQUET, FileFormat
from tallycast.sources.journal import Journal
from tallycast.sources.registry import ModelRegistry
from tallycast.sources.scratch import new_scratch_folder
from tallycast.sources.table import Table

log = logging.getLogger(__name__)


class Outputs:
    """Job outputs under ``out_dir``, which defaults to a scratch directory deleted on exit."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.folder = (
            new_scratch_folder(spark, "job")
            if out_dir is None
            else Folder(spark, out_dir)
        )
        log.info("output folder: %s", self.folder)

    def table(
        self,
        name: str,
        partition_by: Column | None = None,
        file_format: FileFormat = PARQUET,
    ) -> Table:
        """Return the output table with the given name."""
        return Table(self.folder / name, partition_by, file_format)

    def per_metric(self, name: str, file_format: FileFormat = COMPACT_PARQUET) -> Table:
        """Return a table partitioned by metric, so reads can skip other metrics."""
        return self.table(name, F.col("metric"), file_format)

    def per_month(self, name: str) -> Table:
        """Return a table partitioned by month, so reads can skip other months."""
        return self.table(name, F.trunc("date", "month"), COMPACT_PARQUET)

    def features(self) -> Table:
        """Return the feature table used for training and the country forecast."""
        return self.per_metric("features")

    def daily_totals(self) -> Table:
        """Return the table of daily province totals that updates are merged into."""
        return self.per_month("daily_totals")

    def forecasts(self) -> Table:
        """Return the table of published country forecasts."""
        return self.table("forecasts")

    def models(self, name: str = "models") -> ModelRegistry:
        """Return the model registry with the given name."""
        return ModelRegistry(self.folder / name)

    def status(self) -> Journal:
        """Return the journal that records the outcome of each stage run in this directory."""
        return Journal(self.folder / "status")

    def new_export(self, name: str) -> str:
        """Return a unique path ending in ``name`` for files exported to another job."""
        return str(self.folder / "exports" / uuid.uuid4().hex / name)

    def landing(self, name: str) -> Folder:
        """Return the landing directory that a stream reads from during a table replay."""
        return self.folder / "landing" / name

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint path, kept with its tables as they depend on each other."""
        return str(self.folder / "checkpoints" / name)
