"""Model registry that stores releases and tracks the current one for each metric."""

import functools
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.sources.filesystem import Folder
from tallycast.sources.journal import Journal


class ModelRegistry:
    """Stores releases, each an immutable set of trees and their artifact tables.

    A saved release only becomes current once it is promoted. Promotion is atomic, so a failed or
    rejected training run leaves the previous model in place.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._journal = Journal(folder / "_journal")

    def save(self, trees: DataFrame, **artifacts: DataFrame) -> str:
        """Save trees and artifact tables, such as ``labels``, and return the release name."""
        release = f"release-{uuid.uuid4().hex}"
        for name, df in {"trees": trees, **artifacts}.items():
            df.hint("rebalance").write.parquet(str(self.folder / release / name))
        return release

    def promote(self, release: str, metrics: Iterable[str]) -> None:
        """Make a release current for the given metrics."""
        self._journal.add(self.current() | dict.fromkeys(metrics, release))

    def current(self) -> dict[str, str]:
        """Return the current release for each metric."""
        return self._journal.latest()

    def read_release(self, release: str, name: str = "trees") -> DataFrame:
        """Read the trees or an artifact table from a single release."""
        return self.folder.spark.read.parquet(str(self.folder / release / name))

    def read_current(self, name: str = "trees") -> DataFrame:
        """Read the trees or an artifact table from each metric's current release."""
        return self.read_releases(self.current(), name)

    def read_releases(
        self, releases: Mapping[str, str], name: str = "trees"
    ) -> DataFrame:
        """Read the trees or an artifact table from the release specified for each metric."""
        metrics_by_release: dict[str, list[str]] = {}
        for metric, release in releases.items():
            metrics_by_release.setdefault(release, []).append(metric)
        if not metrics_by_release:
            raise FileNotFoundError(f"no model has been promoted in {self.folder}")
        release_dfs = (
            self.read_release(release, name).filter(F.col("metric").isin(metrics))
            for release, metrics in metrics_by_release.items()
        )
        # Allow missing columns because externally trained trees have no split gains.
        return functools.reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), release_dfs
        )
