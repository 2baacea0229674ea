"""Limit Python worker memory usage, which counts toward the executor's memory limit."""

import pyarrow as pa


def release_freed_memory() -> None:
    """Release memory that this worker has freed but not yet returned to the operating system.

    Spark reuses workers across stages. Arrow, NumPy and Python objects each have their own
    allocator, and none can reuse memory freed by another, so their peaks would otherwise add up.
    """
    pa.default_memory_pool().release_unused()
    # This pool is the C library's allocator, which NumPy uses too.
    pa.system_memory_pool().release_unused()
