"""File-based tables with atomic commits and snapshot reads.

Every write goes to a new subdirectory and is committed by a journal entry listing the
subdirectories that make up the table. Files are never overwritten, so a job can read a table while
replacing it, and an interrupted job leaves the previous version intact.

Upserts are merge-on-read: a merge writes only its own rows and keys as a delta, which readers apply
with an anti join. Deltas and appended parts are compacted periodically to bound their number.
"""

import uuid
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallycast.session import changed_setting
from tallycast.sources import retention
from tallycast.sources.filesystem import Folder
from tallycast.sources.formats import PARQUET, FileFormat
from tallycast.sources.journal import Journal
from tallycast.sources.key_filter import is_auto_broadcast, split_by_bloom_filter

MAX_DELTAS = 6
MAX_APPENDS = 16

Stamp = str | int | dict | None

_DATA_PREFIX = "data-"
_PARTITION_COLUMN = "part"
_UNPARTITIONED = ""
# One concurrent writer per partition lets a task skip the sort, and its spill, before writing.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 24


class Table:
    """A table in a directory. ``partition_by`` must have low-cardinality, path-safe values."""

    def __init__(
        self,
        folder: Folder,
        partition_by: Column | None = None,
        file_format: FileFormat = PARQUET,
    ):
        self.folder = folder
        self._partition = None if partition_by is None else partition_by.cast("string")
        self._format = file_format
        self._journal = Journal(folder / "_journal")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._journal.latest())

    def stamp(self) -> Stamp:
        """Return the latest commit's stamp, a marker used to detect already completed work."""
        return self._journal.latest().get("stamp")

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the stream writing this table has already committed the micro-batch."""
        last_batch_id = self.stamp()
        return last_batch_id is not None and batch_id <= last_batch_id

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot with its stored schema, optionally only some partitions."""
        entry = self._journal.latest()
        if not entry:
            raise FileNotFoundError(f"no finished table in {self.folder}")
        return self._resolved(entry, partitions)

    def replace(self, rows: DataFrame, stamp: Stamp = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new snapshot."""
        self._commit(
            {"schema": rows.schema.jsonValue(), "parts": self._write(rows)}, stamp
        )
        return self.read()

    def merge(
        self,
        rows: DataFrame,
        key: Sequence[str],
        replaced: DataFrame | None = None,
        stamp: Stamp = None,
    ) -> None:
        """Atomically delete the existing rows whose key is in ``replaced`` and insert ``rows``.

        ``replaced`` defaults to ``rows`` (an upsert) and must contain all of their keys. Keys must
        be non-null, and every merge into a table must use the same key columns. The table is
        created if it does not exist.
        """
        if not self.exists():
            self.replace(rows, stamp)
            return
        entry = self._journal.latest()
        delta = self._write_delta(
            rows.select(*_entry_schema(entry).names), key, replaced
        )
        deltas = [*entry.get("deltas", ()), delta]
        self._commit(entry | {"key": key, "deltas": deltas}, stamp)
        if len(deltas) > MAX_DELTAS:
            self._fold_deltas()

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently. The table must not have deltas."""
        if self.has_batch(batch_id):
            return
        entry = (
            {"parts": {}} | self._journal.latest() | {"schema": rows.schema.jsonValue()}
        )
        parts = entry["parts"]
        if len(data_dirs := _data_dirs(parts)) >= MAX_APPENDS:
            to_compact = _select_compaction_candidates(
                {name: self._size([name]) for name in data_dirs}
            )
            parts = {
                path: part
                for path, part in parts.items()
                if _data_dirs([path]) - to_compact
            }
            existing_df = self._load(entry["parts"].keys() - parts.keys(), rows.schema)
            rows = self._clustered(existing_df.unionByName(rows))
        self._commit(entry | {"parts": parts | self._write(rows)}, batch_id)

    def compact(self) -> None:
        """Rewrite the table with its deltas applied, if it has any."""
        if self._journal.latest().get("deltas"):
            self.replace(self._clustered(self.read()), self.stamp())

    def paths(self) -> list[str]:
        """Return the current data directories, for external readers."""
        entry = self._journal.latest()
        if entry.get("deltas"):
            raise ValueError(
                f"{self.folder} has deltas; compact it before reading its files"
            )
        return [str(self.folder / path) for path in entry.get("parts", ())]

    def unused_paths(self) -> list[str]:
        """Return directories of superseded or uncommitted writes for a retention job to delete."""
        referenced_dirs = _referenced_data_dirs(self._journal.latest())
        data_dirs = (
            name for name in self.folder.names() if name.startswith(_DATA_PREFIX)
        )
        return [
            str(self.folder / name) for name in data_dirs if name not in referenced_dirs
        ]

    def _resolved(
        self, entry: dict, partitions: Collection[str] | None = None
    ) -> DataFrame:
        def load_parts(parts: dict[str, str]) -> DataFrame:
            paths = [
                path
                for path in parts
                if partitions is None or parts[path] in partitions
            ]
            return self._load(paths, _entry_schema(entry))

        deltas = entry.get("deltas", [])
        layers = [
            load_parts(entry["parts"]),
            *(load_parts(delta["rows"]) for delta in deltas),
        ]
        result_df = layers.pop()
        key_dirs = _data_dirs(path for delta in deltas for path in delta["keys"])
        if key_dirs and not is_auto_broadcast(self.folder.spark, self._size(key_dirs)):
            layers[0], unchanged_df = split_by_bloom_filter(
                layers[0], self._keys(entry, deltas), entry["key"]
            )
            result_df = result_df.unionByName(unchanged_df)
        for i, layer in enumerate(layers):
            retained_df = layer.join(
                self._keys(entry, deltas[i:]), entry["key"], "left_anti"
            )
            result_df = result_df.unionByName(retained_df)
        return result_df

    def _fold_deltas(self) -> None:
        """Compact the deltas into one, or into the base data once they reach half its size."""
        entry = self._journal.latest()
        deltas_entry = entry | {"parts": {}}
        if 2 * self._size(_referenced_data_dirs(deltas_entry)) >= self._size(
            _data_dirs(entry["parts"])
        ):
            self.compact()
            return
        keys_df = self._keys(entry, entry["deltas"]).distinct()
        delta = self._write_delta(self._resolved(deltas_entry), entry["key"], keys_df)
        self._commit(entry | {"deltas": [delta]}, entry["stamp"])

    def _keys(self, entry: dict, deltas: list[dict]) -> DataFrame:
        schema = StructType([_entry_schema(entry)[name] for name in entry["key"]])
        return self._load([path for delta in deltas for path in delta["keys"]], schema)

    def _load(self, paths: Collection[str], schema: StructType) -> DataFrame:
        if not paths:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.folder.spark.range(0).select(*null_columns)
        full_paths = [str(self.folder / path) for path in paths]
        return self._format.load(self.folder.spark, schema, full_paths)

    def _size(self, names: Iterable[str]) -> int:
        return sum((self.folder / name).size() for name in names)

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows to write as few files per partition as their size allows."""
        if self._partition is None:
            return rows.hint("rebalance")
        with_partition_df = rows.withColumn(_PARTITION_COLUMN, self._partition)
        return with_partition_df.hint("rebalance", _PARTITION_COLUMN).drop(
            _PARTITION_COLUMN
        )

    def _commit(self, entry: dict, stamp: Stamp) -> None:
        self._journal.add(entry | {"stamp": stamp})
        retention.clean_up_after_commit(self.folder, _referenced_data_dirs(entry))

    def _write_delta(
        self, rows: DataFrame, key: Sequence[str], keys_df: DataFrame | None
    ) -> dict:
        parts = self._write(self._clustered(rows))
        if keys_df is None:
            return {"rows": parts, "keys": list(parts)}
        key_parts = self._write(
            keys_df.select(*key).hint("rebalance"), partitioned=False
        )
        return {"rows": parts, "keys": list(key_parts)}

    def _write(self, rows: DataFrame, partitioned: bool = True) -> dict[str, str]:
        """Write to a new subdirectory and return a mapping of each path to its partition value."""
        name = f"{_DATA_PREFIX}{uuid.uuid4().hex}"
        target = self.folder / name
        retention.register_write(self.folder, name)
        if self._partition is None or not partitioned:
            self._format.save(rows, target.path)
            return {name: _UNPARTITIONED}
        writer = self._format.writer(
            rows.withColumn(_PARTITION_COLUMN, self._partition)
        )
        with changed_setting(rows.sparkSession, _OPEN_FILES_SETTING, _MAX_OPEN_FILES):
            writer.partitionBy(_PARTITION_COLUMN).save(target.path)
        return {
            f"{name}/{subdir}": subdir.partition("=")[2] for subdir in target.names()
        }


def _entry_schema(entry: dict) -> StructType:
    return StructType.fromJson(entry["schema"])


def _data_dirs(paths: Iterable[str]) -> set[str]:
    return {path.partition("/")[0] for path in paths}


def _referenced_data_dirs(entry: dict) -> set[str]:
    delta_dirs = (
        _data_dirs([*delta["rows"], *delta["keys"]])
        for delta in entry.get("deltas", ())
    )
    return _data_dirs(entry.get("parts", ())).union(*delta_dirs)


def _select_compaction_candidates(sizes: dict[str, int]) -> set[str]:
    """Select the smallest directories for compaction.

    In ascending size order, take every directory up to the last one that is no larger than all its
    predecessors combined. The two smallest are always included.
    """
    names = sorted(sizes, key=sizes.get)
    cutoffs = (
        i
        for i, name in enumerate(names)
        if sizes[name] <= sum(map(sizes.get, names[:i]))
    )
    return set(names[: max([1, *cutoffs]) + 1])
