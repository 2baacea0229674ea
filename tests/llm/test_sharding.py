"""Test that the slot table is balanced and stable, and that shard assignment follows it."""

import collections
import hashlib

import pytest
import xxhash
from pyspark.sql import functions as F

from tallycast.llm import jobs
from tallycast.llm.sharding import assign_shards, build_slot_table, write_shards
from tests.compare import rows_of
from tests.llm.corpus import assert_colliding_columns_preserved, documents


def test_slot_table_is_balanced_and_independent_of_shard_order():
    slot_table = build_slot_table(range(37), 5_003)
    assert set(collections.Counter(slot_table).values()) == {135, 136}
    assert build_slot_table([5, *reversed(range(37))], 5_003) == slot_table


def test_removing_shard_reassigns_few_other_slots():
    before = build_slot_table(range(40))
    after = build_slot_table(set(range(40)) - {7})
    n_reassigned = sum(old != new for old, new in zip(before, after) if old != 7)
    assert n_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(
    ("n_shards", "size"), [(3, 49), (3, 1), (0, 7), (8, 7), (3, 2**31 - 1)]
)
def test_rejects_invalid_slot_table_parameters(n_shards, size):
    with pytest.raises(ValueError):
        build_slot_table(range(n_shards), size)


def test_edge_case_rows_are_sharded_by_key_and_written_intact(spark, tmp_path, plan_of):
    edge_cases = [
        (None, None, None, None),
        (None, ""),
        (1, "same"),
        (1, "same"),
        (2, "x" * 1_000_000),
    ]
    docs_df = documents(
        spark, [*edge_cases, *((n, "text") for n in range(3, 60))], "slot", "shard"
    )
    assigned_df = assign_shards(docs_df, F.col("doc_id"), range(4), 101)
    plan = plan_of(assigned_df)
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )

    written_df = write_shards(assigned_df, str(tmp_path / "shards"))
    rows = written_df.collect()
    slot_table = build_slot_table(range(4), 101)
    assert rows_of(written_df, "doc_id", "text") == rows_of(docs_df, "doc_id", "text")
    assert all(row.shard == slot_table[row.slot] for row in rows)
    assert len({(row.doc_id, row.slot) for row in rows}) == 60
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 4
    assert_colliding_columns_preserved(rows)
    assert write_shards(assigned_df.limit(0), str(tmp_path / "none")).isEmpty()


def test_assignment_matches_reference_maglev_hashing(spark):
    shards = [2, 3, 8]
    size = 101
    preferences = {}
    slot_to_shard = {}
    for shard in shards:
        digest = hashlib.sha256(b"%d" % shard).hexdigest()
        offset, step = int(digest[:16], 16), int(digest[16:32], 16) % (size - 1) + 1
        preferences[shard] = [(offset + n * step) % size for n in range(size)]
    while len(slot_to_shard) < size:
        shard = shards[len(slot_to_shard) % len(shards)]
        slot_to_shard[
            min(set(range(size)) - set(slot_to_shard), key=preferences[shard].index)
        ] = shard
    hashes = (xxhash.xxh64_digest(n.to_bytes(8, "little"), seed=42) for n in range(500))
    expected = [
        slot_to_shard[int.from_bytes(digest, signed=True) % size] for digest in hashes
    ]
    assigned_df = assign_shards(spark.range(500), F.col("id"), shards, size)
    assert rows_of(assigned_df, "id", "shard") == list(enumerate(expected))


def test_job_assigns_each_document_exactly_once(spark, corpus_dir):
    docs_df = jobs.read_table(spark, corpus_dir, "documents")
    assert rows_of(jobs.shard_documents(spark, corpus_dir), "doc_id") == rows_of(
        docs_df, "doc_id"
    )
