"""Test exact quality metrics and outlier thresholds per language and source."""

import collections
import random
import re

import numpy as np
import pandas as pd

from tallycast.llm import jobs
from tallycast.llm.quality_rules import (
    COUNT_COLUMNS,
    QualityRulesConfig,
    QualitySignal,
    evaluate_quality,
    filter_quality_documents,
    measure,
)
from tests.compare import rows_of
from tests.llm.corpus import assert_colliding_columns_preserved, documents, prose, words


def reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = collections.Counter(ngrams)
    repeated_indices = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(tokens) < 20 or 100 * len(repeated_indices) > 30 * len(tokens),
    )


def test_metrics_match_reference_for_edge_cases(spark, plan_of):
    rng = random.Random(1)
    fragments = ["a ", "b\n", "\x0b", "😀\xa0# ", "\r\n\n", "\x1c|\u2028"]
    texts = [
        "".join(rng.choices(fragments, [30, 20, 1, 1, 2, 1], k=n)) for n in range(90)
    ]
    texts += [None, " \n ", "a " * 8, "a " * 9, prose(1, 50_000) * 2, "x" * 1_000_000]
    docs_df = documents(
        spark, ((*row, None, None) for row in enumerate(texts)), "kept", "words"
    )
    expected = [(n, *reference_quality_metrics(text)) for n, text in enumerate(texts)]
    assert (
        rows_of(evaluate_quality(docs_df), "doc_id", *COUNT_COLUMNS, "base_failed")
        == expected
    )
    plan = plan_of(measure(docs_df.repartition(2)))
    # The word, symbol and uppercase regexes each run once, however many metrics use them.
    assert plan.count("regexp_extract_all") == 3 and "Python" not in plan


def test_outlier_thresholds_depend_on_source(spark, no_broadcasts):
    def make_table_text(seed: int) -> str:
        return " | ".join(words(seed, 60))

    valid_docs = [(n, prose(n)) for n in range(200)]
    valid_docs += [(n, make_table_text(n), "en", "tables") for n in range(200, 260)]
    valid_docs += [
        (None, prose(260), None, None),
        (261, prose(261), "en", "rare"),
        valid_docs[0],
    ]
    low_quality_docs = [
        (300, make_table_text(300)),
        (301, make_table_text(301), "en", "rare"),
        (302, make_table_text(302), None, "tables"),
        (303, prose(303).upper()),
        (304, " ".join(word for word in words(304, 30) for _ in range(3))),
        (None, None),
        (1, "too short"),
    ]
    rows = filter_quality_documents(
        documents(spark, valid_docs + low_quality_docs)
    ).collect()
    assert collections.Counter(
        (row.doc_id, row.text) for row in rows
    ) == collections.Counter(row[:2] for row in valid_docs)
    assert_colliding_columns_preserved(rows)


def make_text_with_symbols(seed: int, n_symbols: int, n_words: int = 128) -> str:
    return " ".join(
        word + "#" * (i < n_symbols) for i, word in enumerate(words(seed, n_words))
    )


def test_thresholds_follow_iqr_for_sources_with_equal_medians(spark):
    symbol_counts = {"calm": [2] * 100, "wild": [0, 2, 2, 10, 10] * 20}
    docs = [
        (n, make_text_with_symbols(n, x), "en", source)
        for source in symbol_counts
        for n, x in enumerate(symbol_counts[source])
    ]
    # The upper Tukey fences are 2 + 3 * 1 and 10 + 3 * 8 symbols. Both bounds are inclusive.
    docs += [
        (-x, make_text_with_symbols(x, x), "en", source)
        for source in symbol_counts
        for x in (5, 6, 34, 35)
    ]
    config = QualityRulesConfig(
        standard_errors=0, signals=[QualitySignal("symbols", "n_symbols", "n_words")]
    )
    filtered_df = filter_quality_documents(documents(spark, docs), config).where(
        "doc_id < 0"
    )
    expected = [("calm", -5), ("wild", -34), ("wild", -6), ("wild", -5)]
    assert rows_of(filtered_df, "source", "doc_id") == expected


def test_decisions_match_exact_quantile_reference_across_group_sizes(spark):
    rng = random.Random(2)
    groups = [
        (lang, str(size)) for size in (1, 9, 49, 50, 120) for lang in ("en", f"l{size}")
    ]
    docs = [group for group in groups for _ in range(int(group[1]))]
    docs = [
        (
            n,
            make_text_with_symbols(
                n, int(rng.paretovariate(1)) * len(lang), 30 + n % 200
            ),
            lang,
            source,
        )
        for n, (lang, source) in enumerate(docs)
    ]
    metrics_pdf = measure(documents(spark, docs)).toPandas()
    config = QualityRulesConfig()
    keep_mask = ~metrics_pdf.base_failed
    for signal in config.signals:
        size = metrics_pdf[signal.denominator]
        ratio = metrics_pdf[signal.numerator] / size
        low = 0
        high = 0
        for group_keys in (
            pd.Series(0, metrics_pdf.index),
            metrics_pdf.lang,
            [metrics_pdf.lang, metrics_pdf.source],
        ):

            def group_quantile(values: pd.Series, q: float) -> pd.Series:
                return values.groupby(group_keys).transform(
                    np.quantile, q, method="inverted_cdf"
                )

            q1 = group_quantile(ratio, 0.25)
            q3 = group_quantile(ratio, 0.75)
            margin = 3 * np.maximum(q3 - q1, 1 / group_quantile(size, 0.5))
            weight = np.minimum(size.groupby(group_keys).transform("size") / 50, 1)
            low = low + weight * (q1 - margin - low)
            high = high + weight * (q3 + margin - high)
        tolerance = 2 * np.sqrt(high / size)
        keep_mask &= (ratio - tolerance <= high) & (
            (ratio + tolerance >= low) | (not signal.may_be_too_low)
        )
    assert 10 < (~keep_mask).sum() < 100
    assert rows_of(evaluate_quality(documents(spark, docs)), "doc_id", "kept") == [
        *enumerate(keep_mask)
    ]


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_job_matches_labels(spark, corpus_dir):
    labels_df = jobs.read_table(spark, corpus_dir, "labels")
    evaluated_df = jobs.apply_quality_rules(spark, corpus_dir).where("NOT base_failed")
    actual = rows_of(evaluated_df.join(labels_df, "doc_id"), "quality", "kept")
    assert set(actual) == {(0, False), (1, True)}
