"""Balanced, stable shard assignment using Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim
their next free slot in round-robin order (Eisenbud et al., 2016). Slot counts therefore differ by
at most one, and adding or removing a shard moves few rows between the other shards.
"""

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.rows import long_array

DEFAULT_TABLE_SIZE = 65_537
# The lookup table is broadcast. Its size is configured and does not grow with the data.
MAX_TABLE_SIZE = 1 << 22


def build_slot_table(
    shards: Iterable[int], size: int = DEFAULT_TABLE_SIZE
) -> list[int]:
    """Return the shard for each slot. Keep ``size`` fixed, at about 100 times the shard count."""
    shards = sorted(set(shards))
    is_prime = size > 1 and all(
        size % divisor for divisor in range(2, math.isqrt(size) + 1)
    )
    if not is_prime or size > MAX_TABLE_SIZE:
        raise ValueError(
            f"the table size must be a prime up to {MAX_TABLE_SIZE}, got {size}"
        )
    if not 0 < len(shards) <= size:
        raise ValueError(f"expected 1 to {size} shards, got {len(shards)}")
    shard_by_slot: dict[int, int] = {}
    round_robin = itertools.cycle(
        [(shard, _slot_permutation(shard, size)) for shard in shards]
    )
    for shard, permutation in itertools.islice(round_robin, size):
        shard_by_slot[
            next(slot for slot in permutation if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(size)]


def assign_shards(
    df: DataFrame,
    key: Column,
    shards: Iterable[int],
    table_size: int = DEFAULT_TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    The assignment depends only on the key. Rows with equal keys, including duplicate rows, share a
    shard, and null is treated as a regular key. Other columns pass through unchanged, including
    nulls and texts of any length. Empty input yields empty output. Existing ``slot`` and ``shard``
    columns are overwritten.
    """
    shard_by_slot = long_array(build_slot_table(shards, table_size)).cast("array<int>")
    lookup_df = df.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(shard_by_slot).alias("slot", "shard")
    )
    slot = F.pmod(F.xxhash64(key), F.lit(table_size)).cast("int")
    slotted_df = df.withColumn("slot", slot).drop("shard")
    return slotted_df.join(
        F.broadcast(lookup_df), slotted_df["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard to a new ``path`` and return the data read back from it.

    Rebalancing coalesces small shards into one task and splits large ones across several, so a hot
    key produces more files for its shard instead of a straggler task.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Return a shard's slot preference order. ``size`` is prime, so any step visits each once."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    step = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + i * step) % size for i in range(size))
