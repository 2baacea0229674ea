"""Cleanup of superseded table versions, so long-running streams do not exhaust storage.

Cleanup is opt-in per session and only deletes directories written by this process.
"""

import collections
from collections.abc import Collection

from tallycast.sources.filesystem import Folder

# Number of commits to retain a superseded directory for, so in-flight readers can finish.
RETENTION_SETTING = "spark.tallycast.keepReplacedCommits"

# Table path -> subdirectory written by this process -> number of commits it has been unreferenced.
_own_writes: dict[str, dict[str, int]] = collections.defaultdict(dict)


def register_write(table_dir: Folder, name: str) -> None:
    """Record that this process is writing the subdirectory ``name``, if retention is configured."""
    if table_dir.spark.conf.get(RETENTION_SETTING, None) is not None:
        _own_writes[table_dir.path][name] = 0


def clean_up_after_commit(table_dir: Folder, referenced_dirs: Collection[str]) -> None:
    """Delete this process's unreferenced subdirectories once they exceed the retention limit."""
    retention_commits = table_dir.spark.conf.get(RETENTION_SETTING, None)
    if retention_commits is None:
        return
    age_by_dir = _own_writes[table_dir.path]
    for name in age_by_dir.keys() - referenced_dirs:
        age_by_dir[name] += 1
        if age_by_dir[name] > int(retention_commits):
            (table_dir / name).remove()
            del age_by_dir[name]
