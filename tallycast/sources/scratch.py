"""Intermediate results, written to the cluster's shared storage to survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from tallycast.session import changed_setting
from tallycast.sources.filesystem import Folder
from tallycast.sources.formats import FileFormat

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PLAIN_PARQUET = FileFormat("parquet")

# Maps each shared root to this process's temporary directory under it.
_process_folders: dict[str, str] = {}
_lock = threading.Lock()
# Table directories written by this thread in its innermost ``freeing_tables`` block.
_pending_cleanup: ContextVar[list[Folder]] = ContextVar("to_free")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), required outside local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tallycast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique scratch path under the shared root. Its contents are deleted on exit."""
    root = get_shared_root(spark)
    with _lock:
        if root not in _process_folders:
            _process_folders[root] = (
                Folder(spark, root).create_temporary("tallycast").path
            )
    return Folder(spark, _process_folders[root]) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a reliable checkpoint, truncating its lineage."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, file_format: FileFormat = _PLAIN_PARQUET) -> DataFrame:
    """Materialize the DataFrame as Parquet so later reads get column pruning and size stats."""
    folder = new_scratch_folder(rows.sparkSession, "table")
    _pending_cleanup.get([]).append(folder)
    return _read_back(rows, folder, file_format)


@contextmanager
def freeing_tables() -> Iterator[Callable[[], None]]:
    """On exit, delete the tables this thread wrote with :func:`stored` inside the block.

    Yields a callback that deletes the tables written so far.
    """
    folders: list[Folder] = []

    def delete_tables() -> None:
        while folders:
            folders.pop().remove()

    token = _pending_cleanup.set(folders)
    try:
        yield delete_tables
    finally:
        _pending_cleanup.reset(token)
        delete_tables()


@contextmanager
def rewritable(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of :func:`stored` for iterative computations.

    Each write deletes the previous version, and the last version is deleted on exit.
    """
    version_folders: list[Folder] = []

    def write_version(rows: DataFrame) -> DataFrame:
        version_folders.append(new_scratch_folder(spark, "version"))
        rows = _read_back(rows, version_folders[-1], _PLAIN_PARQUET)
        while len(version_folders) > 1:
            version_folders.pop(0).remove()
        return rows

    try:
        yield write_version
    finally:
        for folder in version_folders:
            folder.remove()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files as soon as each action in the block completes."""
    return changed_setting(spark, _SHUFFLE_CLEANUP_SETTING, True)


@contextmanager
def cached[Rows: (DataFrame, RDD)](rows: Rows) -> Iterator[Rows]:
    """Temporarily cache a DataFrame or RDD for reuse across actions. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _read_back(rows: DataFrame, folder: Folder, file_format: FileFormat) -> DataFrame:
    file_format.save(rows, folder.path)
    return file_format.load(rows.sparkSession, rows.schema, [folder.path])
