"""Test that each pipeline stage applies its filter and preserves clean documents."""

import collections
import hashlib
import re

import pytest

import corpus_pipeline
from tallycast.llm.jobs import DOCUMENT_COLUMNS
from tallycast.sources.buckets import BucketedParquet
from tallycast.sources.outputs import Outputs
from tests.compare import rows_of
from tests.llm.corpus import documents, prose, replace_random_words


@pytest.fixture
def saved_plans(monkeypatch, plan_of):
    """Capture the query plan of each bucketed write, using the Spark config active at write time."""
    plans = []
    original_writer = BucketedParquet.writer

    def recording_writer(layout, rows):
        plans.append(plan_of(rows))
        return original_writer(layout, rows)

    monkeypatch.setattr(BucketedParquet, "writer", recording_writer)
    return plans


@pytest.mark.parametrize("decisions_fit", [True, False])
def test_each_stage_removes_expected_documents(
    spark, tmp_path, out_dir, request, saved_plans, decisions_fit
):
    if not decisions_fit:
        request.getfixturevalue("no_broadcasts")
    benchmark_text = prose(900, 40, 40)
    footer = prose(901, 36)
    one_line = prose(902, 300, 300)
    clean_docs = [(n, prose(n)) for n in range(60)] + [
        (60, f"{prose(60)}\n{footer}"),
        (61, one_line),
    ]
    dirty_docs = [
        (100, prose(100).replace(" ", "### ")),
        (101, None),
        (102, prose(1)),
        (103, f"{prose(103)}\n{footer}"),
        (104, replace_random_words(one_line, 2, 1)),
        (105, f"{prose(105)} {benchmark_text}"),
    ]
    documents(spark, clean_docs + dirty_docs).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    tokens_df = corpus_pipeline.run(spark, str(tmp_path), out_dir)

    remaining_ids = {doc_id for doc_id, _ in clean_docs + dirty_docs}
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [{100, 101}, {102}, {104}, {105}]
    ):
        stage_df = Outputs(spark, out_dir).table(name).read()
        remaining_ids -= removed_ids
        assert tuple(stage_df.columns) == DOCUMENT_COLUMNS
        assert rows_of(stage_df, "doc_id") == [
            (doc_id,) for doc_id in sorted(remaining_ids)
        ], name
    expected = [
        (doc_id, text, len(text)) for doc_id, text in [*clean_docs, (103, prose(103))]
    ]
    assert rows_of(stage_df, "doc_id", "text", "n_chars") == expected
    assert rows_of(tokens_df, "doc_id", "round_trip_ok") == [
        (row[0], True) for row in expected
    ]

    # Document text is shuffled only once. Later stages shuffle at most their filter decisions.
    shuffle_keys = [
        re.findall(r"Exchange hashpartitioning\((\w+)#", plan) for plan in saved_plans
    ]
    expected_stage_keys = (
        [[]] * 4 if decisions_fit else [["key"], ["cuts_key"], ["key"], ["key"]]
    )
    assert shuffle_keys == [["doc_id"], *expected_stage_keys, []]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    edge_cases = [(None, None), (1, ""), (2, prose(2)), (2, prose(2)), (2, prose(3))]
    edge_cases += [(None, prose(4, 30_000))]
    # Quality rules drop both blank texts. Near dedup drops one of them and one duplicate row.
    expected = {
        "quality_rules": edge_cases[2:],
        "near_dedup": [edge_cases[1], *edge_cases[3:]],
    }.get(name, edge_cases)
    docs_df = documents(
        spark,
        ((*row, None, None) for row in edge_cases),
        "n_removed_lines",
        "token_ids",
    )
    result_df = stage(spark, docs_df, corpus_dir)
    if name == "byte_bpe":
        expected = [
            (n, hashlib.sha256((text or "").encode()).hexdigest())
            for n, text in expected
        ]
    else:
        assert tuple(result_df.columns) == DOCUMENT_COLUMNS
    actual = rows_of(
        result_df, "doc_id", "decoded_sha256" if name == "byte_bpe" else "text"
    )
    assert collections.Counter(actual) == collections.Counter(expected)
    assert stage(spark, documents(spark, []), corpus_dir).isEmpty()
