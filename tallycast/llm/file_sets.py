"""File sets that tasks write directly to their final paths and commit through a manifest.

Spark's writers choose their own file names and rename every file. Here, each task attempt writes
uniquely named files and reports them as manifest rows. Spark commits the rows of only one attempt
per task, so the manifest covers every record exactly once despite failed or duplicate attempts.
No data file is renamed, overwritten or deleted, and the driver does no per-file work.
"""

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm.archives import list_archives
from tallycast.operators.lookups import Lookup
from tallycast.sources.filesystem import Folder
from tallycast.sources.workers import configure_executors

_MANIFEST, _FINISHED = "_manifest", "_SUCCESS"
_MANIFEST_SCHEMA = "name string, n_bytes bigint, sha256 string"


def write_files(
    rows: DataFrame,
    serialise: Callable[[Iterator[pa.RecordBatch]], Iterator[bytes]],
    path: str,
    suffix: str,
    file_system: FileSystem | None = None,
) -> None:
    """Write the files ``serialise`` yields for each partition to the new directory ``path``.

    Tasks write through Arrow, which does not read Hadoop's object store configuration. If the URI
    alone is not enough to connect, pass a ``file_system`` rooted at the output directory.
    """
    folder = Folder(rows.sparkSession, path)
    if folder.exists():
        raise FileExistsError(path)
    uri = re.sub("^s3[an]:", "s3:", folder.create().uri())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        output_fs = file_system or _subtree_file_system(uri)
        for file_idx, content in enumerate(serialise(batches)):
            name = f"part-{task.partitionId():05d}-{file_idx:05d}-{task.taskAttemptId()}{suffix}"
            with output_fs.open_output_stream(name, compression=None) as stream:
                stream.write(content)
            digest = hashlib.sha256(content).hexdigest()
            yield pa.record_batch(
                {"name": [name], "n_bytes": [len(content)], "sha256": [digest]}
            )

    configure_executors(rows.sparkSession)
    rows.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        (folder / _MANIFEST / "files").path
    )
    folder.write_text(_FINISHED, "")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return ``name``, ``n_bytes`` and ``sha256`` per file. Raises if the set is uncommitted."""
    folder = Folder(spark, path)
    if not (folder / _FINISHED).exists():
        raise FileNotFoundError(f"no finished set of files in {path}")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        (folder / _MANIFEST / "files").path
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``path`` and ``content`` for only the files in the manifest. Raises if any is missing.

    Anti-joins against the few orphan files, so contents are not shuffled regardless of file count.
    """
    files = list_archives(spark, path).withColumn("name", _file_name())
    if missing := read_manifest(spark, path).join(files, "name", "left_anti").first():
        raise FileNotFoundError(f"{missing.name} is missing from {path}")
    orphans = Lookup.of_keys(find_orphan_files(spark, path), ["name"])
    return orphans.join(files, "left_anti").drop("name")


def find_orphan_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``name`` and ``path`` of files left by failed or duplicate attempts, for cleanup."""
    files = list_archives(spark, path).select(_file_name(), "path")
    return files.join(read_manifest(spark, path), "name", "left_anti")


def _file_name() -> Column:
    return F.substring_index("path", "/", -1).alias("name")


def _subtree_file_system(uri: str) -> FileSystem:
    file_system, path = FileSystem.from_uri(uri)
    return SubTreeFileSystem(path, file_system)
