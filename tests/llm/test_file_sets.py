"""Tests that file sets are read completely and without duplicates, despite failed task attempts."""

import hashlib
from pathlib import Path

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from tallycast.llm.file_sets import (
    read_files,
    read_manifest,
    find_orphan_files,
    write_files,
)
from tests.compare import rows_of

EXPECTED_CONTENTS = [(b"%d" % n,) for n in range(6)]


def write_numbers(spark, path: str, failing: int | None = None, **options) -> None:
    def serialize(batches):
        for number in (
            number for batch in batches for number in batch["id"].to_pylist()
        ):
            if number == failing:
                raise RuntimeError("made-up failure")
            yield b"%d" % number

    write_files(
        spark.range(0, len(EXPECTED_CONTENTS), 1, 2), serialize, path, ".gz", **options
    )


def test_manifest_determines_which_files_are_read(spark, out_dir):
    write_numbers(spark, out_dir)
    files = sorted(Path(out_dir).glob("*.gz"))
    expected_manifest = [
        (path.name, 1, hashlib.sha256(path.read_bytes()).hexdigest()) for path in files
    ]
    assert rows_of(read_manifest(spark, out_dir)) == expected_manifest

    # Simulate an orphan file left by a task attempt on a lost executor.
    Path(out_dir, "part-00000-00000-lost.gz").write_bytes(b"0")
    assert rows_of(read_files(spark, out_dir), "content") == EXPECTED_CONTENTS
    assert rows_of(find_orphan_files(spark, out_dir), "name") == [
        ("part-00000-00000-lost.gz",)
    ]

    files[2].unlink()
    with pytest.raises(FileNotFoundError, match=files[2].name):
        read_files(spark, out_dir)


def test_failed_write_cannot_be_read_or_overwritten(spark, out_dir):
    with pytest.raises(Exception, match="made-up failure"):
        write_numbers(spark, out_dir, failing=5)
    assert list(Path(out_dir).glob("*.gz"))
    with pytest.raises(FileNotFoundError, match="no finished set"):
        read_files(spark, out_dir)
    with pytest.raises(FileExistsError):
        write_numbers(spark, out_dir)


def test_tasks_write_through_custom_file_system(spark, tmp_path, out_dir):
    write_numbers(
        spark, out_dir, file_system=SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    )
    assert [
        (path.read_bytes(),) for path in sorted(tmp_path.glob("*.gz"))
    ] == EXPECTED_CONTENTS
