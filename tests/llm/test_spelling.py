"""Test trie search against all-pairs comparison, and spelling groups against a Python reference."""

import collections
import itertools
import os
import random
import re

import pyarrow as pa

from tallycast.llm import jobs, rows
from tallycast.llm.edit_trie import find_one_edit_neighbours
from tallycast.llm.spelling import SpellingConfig, group_spellings, extract_words
from tests.compare import rows_of
from tests.llm.corpus import documents, table, add_colliding_columns

WORDS_SCHEMA = {"word": pa.string()}


def is_within_one_edit(a: str, b: str) -> bool:
    if (
        a == b
        or abs(len(a) - len(b)) > 1
        or (a[0] != b[0] and a[-1] != b[-1] and len(a + b) > 2)
    ):
        return False
    prefix_len = len(os.path.commonprefix([a, b]))
    return a[prefix_len + (len(a) >= len(b)) :] == b[prefix_len + (len(b) >= len(a)) :]


def tokenize(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())


def reference_spelling_corrections(
    counts: dict[str, int], settings: SpellingConfig = SpellingConfig()
) -> list[tuple]:
    candidates = (word for word in counts if len(word) >= settings.min_length)
    freqs = {
        word: counts[word] for word in candidates if counts[word] >= settings.min_count
    }
    neighbours = {
        word: [other for other in freqs if is_within_one_edit(word, other)]
        for word in freqs
    }
    top_neighbour = {
        word: min(neighbours[word], key=lambda x: (-freqs[x], x))
        for word in freqs
        if neighbours[word]
    }
    corrections = {
        word: other
        for word, other in top_neighbour.items()
        if freqs[other] >= settings.min_ratio * freqs[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            freqs[w],
            len(neighbours[w]),
            freqs.get(corrections.get(w)),
        )
        for w in sorted(freqs)
    ]


def test_trie_search_finds_exactly_the_pairs_at_edit_distance_one(
    spark, no_broadcasts, monkeypatch
):
    # Treat only the most frequent nodes as hot keys so that both join strategies are exercised.
    monkeypatch.setattr(rows, "MAX_HOT_KEYS", 50)
    rng = random.Random(0)
    words = {"".join(rng.choices("aaabé𠮷", k=rng.randint(1, 8))) for _ in range(1_500)}
    words |= {"stem" + "".join(suffix) for suffix in itertools.product("xyz", repeat=4)}
    pairs_df = find_one_edit_neighbours(
        table(spark, WORDS_SCHEMA, ([word] for word in words))
    )
    assert rows_of(pairs_df) == sorted(
        (a, b) for a in words for b in words if is_within_one_edit(a, b)
    )


def test_corrections_handle_ties_chains_and_edge_cases(spark):
    long_word = "ab" * 10_000
    counts = {"garden": 125, "gardes": 25, "bardes": 5, "barded": 4, "garde": 900}
    counts |= {
        "letter": 25,
        "lettér": 25,
        "lettor": 5,
        "lettir": 6,
        "Éclair": 5,
        "éclair": 24,
    }
    counts |= {
        long_word: 25,
        long_word[:15_000] + long_word[15_001:]: 5,
        "x" + long_word[1:]: 5,
    }
    docs = [
        (1, " 1".join([word] * count))
        for word, count in counts.items()
        if word != "garden"
    ]
    docs += [(None, "GARDEN-Garden_garden\n" * 20)] * 2 + [
        (2, "garden," * 5),
        (3, None),
        (4, ""),
    ]
    words_df = extract_words(
        documents(spark, ((*row, None, None) for row in docs), "word", "n")
    )
    words_df = add_colliding_columns(
        words_df.union(spark.sql("SELECT 1, NULL FROM range(9)")), "n", "form"
    )
    actual = rows_of(group_spellings(words_df))
    assert actual == reference_spelling_corrections(counts)
    assert ("bardes", "gardes", "garden", 5, 1, 25) in actual
    assert ("lettor", "letter", "letter", 5, 3, 25) in actual


def test_handles_empty_input(spark):
    assert group_spellings(extract_words(documents(spark, []))).isEmpty()


def test_job_matches_reference(spark, corpus_dir):
    texts = rows_of(jobs.read_table(spark, corpus_dir, "documents"), "text")
    settings = SpellingConfig(min_count=3, min_ratio=2)
    expected = reference_spelling_corrections(
        collections.Counter(w for [text] in texts for w in tokenize(text)), settings
    )
    assert (
        rows_of(jobs.group_spelling_variants(spark, corpus_dir, settings)) == expected
    )
    assert any(correction not in (None, root) for _, correction, root, *_ in expected)
