"""Tests that scratch tables are cleaned up only by the scope that created them."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallycast.sources.filesystem import Folder
from tallycast.sources.scratch import freeing_tables, stored


def test_scope_cleans_up_only_its_own_tables_even_on_failure(spark):
    def create_scratch_file() -> Folder:
        return Folder(spark, stored(spark.range(1)).inputFiles()[0])

    unscoped_file = create_scratch_file()
    with pytest.raises(
        RuntimeError
    ), freeing_tables() as cleanup, ThreadPoolExecutor() as pool:
        pre_cleanup_file = create_scratch_file()
        other_thread_file = pool.submit(create_scratch_file).result()
        with freeing_tables():
            inner_scope_file = create_scratch_file()
        assert pre_cleanup_file.exists() and not inner_scope_file.exists()
        cleanup()
        post_cleanup_file = create_scratch_file()
        assert post_cleanup_file.exists() and not pre_cleanup_file.exists()
        raise RuntimeError
    assert (
        unscoped_file.exists()
        and other_thread_file.exists()
        and not post_cleanup_file.exists()
    )
