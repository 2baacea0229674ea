"""Test importance resampling against a Python reference and check its bias towards the target."""

import collections
import hashlib
import math
import re
import zlib
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallycast.llm import importance, jobs
from tallycast.llm.importance import (
    ResamplingConfig,
    feature_checksums,
    filter_resampled,
    resample,
)
from tests.compare import rows_of
from tests.llm.corpus import assert_colliding_columns_preserved, documents, prose


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def hash_ngrams(text: str | None, max_words: int) -> list[int]:
    tokens = tokenize(text)
    sizes = range(1, max_words + 1)
    ngrams = (
        tokens[i : i + size] for size in sizes for i in range(len(tokens) - size + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) for ngram in ngrams]


def reference_importance(
    docs: list[tuple], target: list, config: ResamplingConfig
) -> collections.Counter:
    def hash_to_buckets(text: str | None) -> list[int]:
        return [
            checksum % config.n_buckets
            for checksum in hash_ngrams(text, config.max_words)
        ]

    source_counts = collections.Counter(
        bucket for _, text in docs for bucket in hash_to_buckets(text)
    )
    target_counts = collections.Counter(
        bucket for text in target for bucket in hash_to_buckets(text)
    )
    source_total = source_counts.total() + config.n_buckets
    target_total = target_counts.total() + config.n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    rows = []
    for doc_id, text in docs:
        doc_buckets = hash_to_buckets(text)
        weight = sum(map(log_ratios.get, doc_buckets)) // max(len(doc_buckets), 1)
        hash_key = f"{config.seed}:{'' if doc_id is None else doc_id}"
        uniform = (
            int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        rows.append([doc_id, len(doc_buckets), weight, score, None])
    eligible = [
        row
        for row, (_, text) in zip(rows, docs)
        if len(tokenize(text)) >= config.min_words
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] or 0))
    for rank, row in enumerate(eligible[: config.percent * len(eligible) // 100], 1):
        row[4] = rank
    return collections.Counter(map(tuple, rows))


@settings(deadline=None, database=None)
@given(
    st.text("aZ9É中😀\xa0\x85 _\n\0", max_size=60), st.integers(1, 4), st.integers(1, 9)
)
def test_ngrams_span_chunk_boundaries(text, max_words, chunk_bytes):
    with mock.patch.object(importance, "_PIECE_BYTES", chunk_bytes):
        chunks = list(feature_checksums(text.encode(), max_words))
    actual = [
        checksum for chunk in chunks for checksums in chunk for checksum in checksums
    ]
    assert sorted(actual) == sorted(hash_ngrams(text, max_words))


@pytest.mark.parametrize(
    "rules", [ResamplingConfig(), ResamplingConfig(100, 0, 3, 70_000, 1)]
)
def test_edge_cases_and_ties_match_reference(spark, setting, rules):
    setting("spark.sql.adaptive.enabled", "false")
    docs = [(n, prose(n % 3, 19 + n % 3)) for n in range(1_000)] + [(7, prose(1, 20))]
    docs += [
        (None, prose(5)),
        (-1, None),
        (-2, ""),
        (-3, prose(6, 60_000)),
        (-4, "x" * 50_000),
    ]
    target = [prose(1), prose(1), None, ""]
    docs_df = documents(
        spark, ((*row, None, None) for row in docs), "score", "rank", "features"
    )
    actual = rows_of(resample(docs_df, documents(spark, enumerate(target)), rules))
    assert collections.Counter(actual) == reference_importance(docs, target, rules)
    scores = [score for *_, score, rank in actual if rank]
    assert len(set(scores)) < len(scores)


def test_sampling_favours_documents_similar_to_target(spark):
    def make_foreign_text(seed: int) -> str:
        return prose(seed).replace("a", "y").replace("o", "w").replace("i", "q")

    docs_df = documents(
        spark, [(n, make_foreign_text(n) if n < 100 else prose(n)) for n in range(500)]
    )
    target_df = documents(
        spark, [(n, make_foreign_text(n)) for n in range(1_000, 1_400)]
    )
    sampled = filter_resampled(
        docs_df, target_df, ResamplingConfig(percent=10)
    ).collect()
    weights = rows_of(resample(docs_df, target_df), "doc_id", "weight")
    odds = [math.exp(weight / 1000) for _, weight in weights]
    # Uniform sampling would select 10 target-like documents on average.
    # The tolerance is two standard deviations.
    expected = 50 * sum(odds[:100]) / sum(odds)
    assert len(sampled) == 50 and expected > 2 * 10
    assert sum(row.doc_id < 100 for row in sampled) == pytest.approx(expected, abs=7)
    assert_colliding_columns_preserved(sampled)


def test_handles_empty_corpus_and_empty_target(spark):
    docs = [(n, prose(n)) for n in range(4)]
    empty_df = documents(spark, [])
    assert resample(empty_df, documents(spark, docs)).isEmpty()
    actual = rows_of(resample(documents(spark, docs), empty_df))
    assert actual == sorted(reference_importance(docs, [], ResamplingConfig()))


def test_job_matches_reference(spark, corpus_dir):
    docs = rows_of(jobs.read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    target = [
        text
        for [text] in rows_of(jobs.read_table(spark, corpus_dir, "benchmark"), "text")
    ]
    actual = rows_of(jobs.resample_towards_benchmark(spark, corpus_dir))
    assert actual == sorted(reference_importance(docs, target, ResamplingConfig()))
