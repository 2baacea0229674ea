"""Test line-window deduplication against a sequential Python reference."""

import random

from tallycast.llm import jobs
from tallycast.llm.line_dedup import remove_repeated_lines
from tests.compare import rows_of
from tests.llm.corpus import assert_colliding_columns_preserved, documents


def reference_line_dedup(docs: list[tuple[int, str]]) -> list[tuple[int, str, int]]:
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for indices in zip(
            non_blank_indices, non_blank_indices[1:], non_blank_indices[2:]
        ):
            window = tuple(lines[i].strip() for i in indices)
            if window in seen:
                removed_indices.update(range(indices[0], indices[2] + 1))
            seen.add(window)
        remaining_lines = (
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append((doc_id, "\n".join(remaining_lines), len(removed_indices)))
    return results


def test_duplicate_window_removal_matches_reference(spark, no_broadcasts):
    rng = random.Random(1)
    lines = [*"abcdefgh", "ab", " a\r", "", " "]
    docs = [(n, "\n".join(rng.choices(lines, k=n % 25))) for n in range(150, 0, -1)]
    deduped_df = remove_repeated_lines(documents(spark, docs))
    assert rows_of(
        deduped_df, "doc_id", "text", "n_removed_lines"
    ) == reference_line_dedup(docs)


def test_handles_edge_cases(spark):
    long_text = "\n".join(["again"] * 100_000)
    cases = [
        (None, "a\nb\nc", "a\nb\nc", []),
        (1, "x\na\nb\n\nc\ny", "x\ny", [(1, 5)]),
        (2, "a\nb\nc", "", [(0, 3)]),
        (3, "p\nq\nr", "p\nq\nr", []),
        (3, "p\nq\nr", "p\nq\nr", []),
        (3, "z\nx\na\nb\nc", "z", [(1, 5)]),
        (4, None, None, []),
        (5, "", "", []),
        (6, "a\nb", "a\nb", []),
        (7, long_text, "again", [(1, 100_000)]),
    ]
    docs_df = documents(
        spark, ((*case[:2], None, None) for case in cases), "removed_spans", "first"
    )
    rows = remove_repeated_lines(docs_df).collect()
    actual = [
        (row.doc_id, row.text, [tuple(span) for span in row.removed_spans])
        for row in rows
    ]
    assert sorted(actual, key=repr) == sorted(
        ((n, *rest) for n, _, *rest in cases), key=repr
    )
    assert_colliding_columns_preserved(rows)
    assert remove_repeated_lines(documents(spark, [])).isEmpty()


def test_job_matches_reference(spark, corpus_dir):
    docs = rows_of(jobs.read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    deduped_df = jobs.dedup_lines(spark, corpus_dir)
    assert rows_of(
        deduped_df, "doc_id", "text", "n_removed_lines"
    ) == reference_line_dedup(docs)
