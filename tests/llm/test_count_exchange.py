"""Tests single-hop and multi-hop count exchange totals against an in-memory count."""

import collections

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallycast.llm.arrays import splitmix64
from tallycast.llm.count_exchange import CountExchange, unpack_totals
from tallycast.sources.workers import configure_executors
from tests.compare import rows_of
from tests.llm.corpus import table

N_BLOCKS = 27
# Key 0 is a hot key in every block except the last, which has no keys. Block 5 does not exist.
BLOCK_KEY_PAIRS = [
    (block, key)
    for block in range(N_BLOCKS - 1)
    for key in [0] * 100 + list(range(150 * block, 150 * block + 200))
    if block != 5
]


def run_count_exchange(spark, exchange: CountExchange) -> list[tuple]:
    def hash_keys(block: pa.Table) -> np.ndarray:
        return splitmix64(block["key"].drop_null().to_numpy().astype(np.uint64))

    def add_totals(block: pa.Table, responses: pa.Table) -> pa.Table:
        totals = unpack_totals(responses)[
            np.unique(hash_keys(block), return_inverse=True)[1]
        ]
        return block.drop_null().append_column("total", pa.array(totals))

    configure_executors(spark)
    keys_df = table(
        spark,
        {"block": pa.int64(), "key": pa.int64()},
        [*BLOCK_KEY_PAIRS, (N_BLOCKS - 1, None)],
    )
    blocks = keys_df.groupBy("block")
    responses = exchange.answers(
        blocks, lambda block: np.unique(hash_keys(block), return_counts=True)
    )
    schema = "block bigint, key bigint, total float"
    return rows_of(blocks.cogroup(responses).applyInArrow(add_totals, schema))


@pytest.mark.parametrize(("max_fan_out", "n_hops"), [(27, 1), (26, 2), (3, 3)])
def test_totals_are_independent_of_hop_count(spark, max_fan_out, n_hops):
    exchange = CountExchange.among(N_BLOCKS, max_fan_out)
    totals = collections.Counter(key for _, key in BLOCK_KEY_PAIRS)
    assert exchange.n_hops == n_hops
    assert run_count_exchange(spark, exchange) == sorted(
        (*row, totals[row[1]]) for row in BLOCK_KEY_PAIRS
    )


def test_input_rows_per_reducer_are_bounded_by_fan_out(spark, monkeypatch):
    reducer_loads = []
    original_answered = CountExchange._answered

    def record_loads(exchange, requests_df, hop):
        n_keys = F.sum(F.length("counts") / 4).alias("n_keys")
        loads_df = requests_df.groupBy("station").agg(
            F.count("*").alias("n_rows"), n_keys
        )
        reducer_loads.extend(rows_of(loads_df, "n_rows", "n_keys"))
        return original_answered(exchange, requests_df, hop)

    monkeypatch.setattr(CountExchange, "_answered", record_loads)
    run_count_exchange(spark, CountExchange.among(N_BLOCKS, 3))
    n_rows, n_keys = zip(*reducer_loads)
    assert len(reducer_loads) == 3 * N_BLOCKS and max(n_rows) == 3 and max(n_keys) < 300


def test_selects_smallest_topology_covering_all_blocks():
    assert CountExchange.among(1) == CountExchange(fan_out=1, n_hops=1)
    assert CountExchange.among(25_000_000) == CountExchange(fan_out=5_000, n_hops=2)
    with pytest.raises(ValueError, match="max_fan_out"):
        CountExchange.among(10, 1)
