"""Test near-duplicate clustering against all-pairs weighted Jaccard similarity."""

import collections
import itertools
import math
import re

import numpy as np
import pytest

from tallycast.llm import jobs, near_dedup
from tallycast.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tallycast.llm.weighted_minhash import draw_samples
from tests.compare import rows_of
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    prose,
    replace_random_words,
    words,
)


def reference_near_dedup(docs: list[tuple[int, str]]) -> list[tuple]:
    def count_shingles(text: str) -> collections.Counter:
        tokens = re.findall(r"[^\W_]+", text.lower())
        starts = range(max(len(tokens) - 4, bool(tokens)))
        return collections.Counter(tuple(tokens[i : i + 5]) for i in starts)

    counts = {text: count_shingles(text) for _, text in docs}
    doc_freqs = collections.Counter(itertools.chain.from_iterable(counts.values()))
    doc_fractions = {shingle: n / len(counts) for shingle, n in doc_freqs.items()}
    idf = {
        shingle: 1 + math.log(4 / (3 * fraction + 1))
        for shingle, fraction in doc_fractions.items()
    }
    total_weights = {
        text: sum(idf[x] * n for x, n in counts[text].items()) for text in counts
    }
    clusters = {text: {text} for text in counts}
    for a, b in itertools.combinations(counts, 2):
        common = counts[a].keys() & counts[b].keys()
        overlap = sum(idf[x] * min(counts[a][x], counts[b][x]) for x in common)
        if overlap and overlap >= 0.8 * (total_weights[a] + total_weights[b] - overlap):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    members = {
        n: [m for m, other in docs if other in clusters[text]] for n, text in docs
    }
    return sorted((n, min(ids), len(ids), n == min(ids)) for n, ids in members.items())


@pytest.mark.parametrize("size", [3, 700])
def test_minhash_collision_rate_matches_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    elements = rng.integers(0, 2**63, size).astype(np.uint64)
    a, b = rng.uniform(1, 30, (2, size))
    collisions = draw_samples(elements, a, 4_000) == draw_samples(
        elements[::-1], b[::-1], 4_000
    )
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert collisions.mean() == pytest.approx(expected, abs=0.03)


@pytest.mark.parametrize("max_fan_out", [NearDedupConfig().max_fan_out, 2])
def test_clusters_match_reference_across_blocks_and_tiles(
    spark, no_broadcasts, max_fan_out
):
    original, tokens = prose(1, 150), words(2, 400)
    texts = [replace_random_words(original, 1 + n % 3, n) for n in range(150)]
    texts += [" ".join(tokens[i : i + 200]) for i in range(0, 200, 12)]
    texts += [prose(3)] * 40 + [prose(3).upper(), prose(3) + "\n" + prose(3)]
    texts += [prose(n, 40) + prose(4, 60) for n in range(10, 40)]
    docs = list(enumerate(reversed(texts)))
    config = NearDedupConfig(
        block_bytes=30_000, tile_shingles=5_000, max_fan_out=max_fan_out
    )
    expected = reference_near_dedup(docs)
    assert rows_of(find_near_duplicates(documents(spark, docs), config)) == expected
    assert {1, 17, 41} < {size for _, _, size, _ in expected}


def test_idf_weighting_does_not_split_large_cluster(spark):
    near_duplicates = [replace_random_words(prose(1, 150), 1, n) for n in range(100)]
    docs_df = documents(
        spark, enumerate(near_duplicates + [prose(n) for n in range(2, 202)])
    )
    assignments = rows_of(find_near_duplicates(docs_df), "doc_id", "class_id")
    assert assignments == [
        (n, 0 if n < len(near_duplicates) else n) for n in range(300)
    ]


def test_shared_boilerplate_does_not_create_duplicates(spark):
    # Every pair has an unweighted Jaccard similarity above 0.85.
    texts = [prose(1, 300) + "\n" + prose(n, 25) for n in range(2, 42)]
    clusters_df = find_near_duplicates(documents(spark, enumerate(texts)))
    assert rows_of(clusters_df, "class_size") == [(1,)] * len(texts)


def test_candidate_pairs_are_bounded_for_templated_pages(spark, monkeypatch):
    texts = [prose(1, 300) + "\n" + prose(n, 22) for n in range(2, 302)]
    docs = list(enumerate([*texts, replace_random_words(texts[0], 1, 0)]))
    pair_counts = []
    original_verify = near_dedup._verified_links

    def count_pairs_and_verify(members, *args):
        side_counts = collections.Counter(rows_of(members, "group", "is_probe"))
        pair_counts.extend(
            n * side_counts[group, False]
            for (group, is_probe), n in side_counts.items()
            if is_probe
        )
        return original_verify(members, *args)

    monkeypatch.setattr(near_dedup, "_verified_links", count_pairs_and_verify)
    assert rows_of(
        find_near_duplicates(documents(spark, docs))
    ) == reference_near_dedup(docs)
    assert sum(pair_counts) < 40 * len(docs)


def test_threshold_is_inclusive_and_empty_input_returns_no_rows(spark):
    # The documents contain a single distinct shingle, occurring four, five and three times.
    clusters_df = find_near_duplicates(
        documents(spark, [(1, "ba " * 8), (2, "ba " * 9), (3, "ba " * 7)])
    )
    assert rows_of(clusters_df, "doc_id", "class_id") == [(1, 1), (2, 1), (3, 3)]
    assert find_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "wrong", [{"threshold": 0}, {"threshold": 1.1}, {"idf_smoothing": -1}]
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        NearDedupConfig(**wrong)


def test_keeps_one_row_per_cluster_for_edge_cases(spark):
    long_text = prose(5, 100_000)
    expected = [
        (1, None),
        (3, "?!"),
        (4, "two words"),
        (6, "two words more"),
        (7, long_text),
    ]
    expected += [(9, prose(6)), (9, prose(7)), (None, prose(8))]
    duplicates = [
        (2, ""),
        (5, "Two, words!"),
        (8, replace_random_words(long_text, 50, 1)),
    ]
    duplicates += [(9, prose(6)), (None, prose(7))]
    docs_df = documents(
        spark, ((*row, None, None) for row in duplicates + expected), "class", "kept"
    )
    rows = drop_near_duplicates(docs_df).collect()
    assert collections.Counter(
        (row.doc_id, row.text) for row in rows
    ) == collections.Counter(expected)
    assert_colliding_columns_preserved(rows)


def test_job_matches_reference(spark, corpus_dir):
    docs = rows_of(jobs.read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    assert rows_of(
        jobs.group_near_duplicates(spark, corpus_dir)
    ) == reference_near_dedup(docs)
