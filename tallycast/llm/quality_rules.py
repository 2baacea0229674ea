"""Quality rules whose thresholds adapt to each language and source.

Texts are scanned once to compute their quality signals. Quantile sketches of the signals are built
in each task and merged per group, so even a skewed source sends its reducer only one small sketch
per task. Each group's quartiles define its outlier thresholds (Tukey fences), which are joined back
to the signals.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.generators import let
from tallycast.llm.rows import document_key, skewed_lookup_join, text_or_empty, without
from tallycast.sources.scratch import stored

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualitySignal:
    """A quality metric defined as the ratio of two count columns."""

    name: str
    numerator: str
    denominator: str
    may_be_too_low: bool = False

    def value(self) -> Column:
        """Return the ratio, or null if the denominator is zero."""
        return F.try_divide(self.numerator, self.denominator)


@dataclass(frozen=True)
class QualityRulesConfig:
    """Outlier detection settings. All are independent of the units of the signals.

    A fence lies ``max_spreads`` spreads beyond a quartile. The spread is the interquartile range,
    with a minimum of what one extra occurrence adds to the signal in the group's median document;
    otherwise a signal that is mostly zero would reject every nonzero value. Ratios are noisy for
    short texts, so a document is an outlier only if it is beyond a fence by more than
    ``standard_errors`` standard errors, based on its own count.

    A group's fences are weighted in proportion to its row count, reaching full weight at
    ``full_weight_rows``. The remaining weight goes to its language's fences, which are shrunk
    toward the corpus-wide fences in the same way.
    """

    max_spreads: float = 3.0
    standard_errors: float = 2.0
    full_weight_rows: int = 50
    sketch_accuracy: int = 1_000
    signals: Sequence[QualitySignal] = (
        QualitySignal("word_length", "word_chars", "n_words", may_be_too_low=True),
        QualitySignal("symbols_per_word", "n_symbols", "n_words"),
        QualitySignal("capital_share", "n_capitals", "word_chars"),
        QualitySignal("dup_line_share", "n_dup_lines", "n_lines"),
        QualitySignal("stutter_share", "n_stutters", "n_words"),
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRulesConfig = QualityRulesConfig()
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``reasons`` for each row.

    A text fails the base checks if it has fewer than ``MIN_WORDS`` words, or if more than
    ``MAX_REPEAT_PERCENT`` percent of its words are in ``REPEAT_WINDOW``-word windows that repeat
    within it. The remaining texts determine the fences for their ``lang`` and ``source``, and are
    kept unless a signal falls outside them; ``reasons`` lists those signals.

    Null text is treated as empty and fails the base checks. A null language or source forms its own
    group. A value exactly on a fence is kept. Duplicate rows are each counted and get the same
    result, null ids pass through, other columns are ignored, and empty input gives empty output.
    Runtime is O(n log n) for a text of n words.
    """
    return _apply_rules(docs, rules).select(
        "doc.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "reasons"
    )


def filter_quality_documents(
    docs: DataFrame, rules: QualityRulesConfig = QualityRulesConfig()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, with their columns unchanged."""
    rejected_keys = (
        _apply_rules(docs, rules).filter(~F.col("kept")).select("doc").distinct()
    )
    return without(docs, document_key("lang", "source"), rejected_keys)


def measure(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the quality signals, and ``base_failed``, for every row."""
    text = F.col("text")
    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    texts = docs.select(
        document_key("lang", "source").alias("doc"),
        "lang",
        "source",
        text_or_empty().alias("text"),
    )
    is_too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        texts.select(
            "doc",
            "lang",
            "source",
            let(words, _word_counts).alias("words"),
            let(lines, _line_counts).alias("lines"),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN))
            .cast("bigint")
            .alias("n_symbols"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
        )
        .select(
            "doc", "lang", "source", "words.*", "lines.*", "n_symbols", "n_capitals"
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_too_repetitive)
    )


def fit_fences(
    metrics_df: DataFrame, rules: QualityRulesConfig = QualityRulesConfig()
) -> DataFrame:
    """Return ``n_rows`` and each signal's low and high ``fences`` per ``lang`` and ``source``."""
    passes_base_checks = ~F.col("base_failed")

    def approx_quantile(value: Column, probability: float | list[float]) -> Column:
        return F.percentile_approx(
            F.when(passes_base_checks, value), probability, rules.sketch_accuracy
        )

    def compute_group_fence(signal: QualitySignal, side: str) -> Column:
        quartiles = approx_quantile(signal.value(), [0.25, 0.75])
        min_spread = 1 / approx_quantile(F.col(signal.denominator), 0.5)
        margin = rules.max_spreads * F.greatest(quartiles[1] - quartiles[0], min_spread)
        return quartiles[0] - margin if side == "low" else quartiles[1] + margin

    def build_fences(fence_fn: Callable[[QualitySignal, str], Column]) -> Column:
        def build_bounds(signal: QualitySignal) -> Column:
            return F.struct(
                *(fence_fn(signal, side).alias(side) for side in ("low", "high"))
            )

        return F.struct(
            *(build_bounds(signal).alias(signal.name) for signal in rules.signals)
        )

    def compute_blended_fence(signal: QualitySignal, side: str) -> Column:
        fence = F.col("of_corpus")[signal.name][side]
        for level in (F.col("of_language"), F.col("own")):
            fence += F.zeroifnull(level["weight"] * (level[signal.name][side] - fence))
        return fence

    weight = F.least(
        F.count_if(passes_base_checks) / rules.full_weight_rows, F.lit(1.0)
    )
    rollup_df = stored(
        metrics_df.rollup("lang", "source").agg(
            F.grouping_id().alias("level"),
            F.count("*").alias("n_rows"),
            build_fences(compute_group_fence).withField("weight", weight).alias("own"),
        )
    )
    language_key = F.struct("lang").alias("language")
    language_fences = rollup_df.filter("level = 1").select(
        language_key, F.col("own").alias("of_language")
    )
    corpus_fences = rollup_df.filter("level = 3").select("own").scalar()
    return (
        rollup_df.filter("level = 0")
        .select("*", language_key, corpus_fences.alias("of_corpus"))
        .join(language_fences, "language", "left")
        .select(
            "lang",
            "source",
            "n_rows",
            build_fences(compute_blended_fence).alias("fences"),
        )
    )


def _apply_rules(docs: DataFrame, rules: QualityRulesConfig) -> DataFrame:
    metrics_df = stored(measure(docs))
    group_key = F.struct("lang", "source")
    fences = fit_fences(metrics_df, rules).select(
        group_key.alias("key"), F.col("fences").alias("value"), "n_rows"
    )
    violations = []
    for signal in rules.signals:
        value = signal.value()
        fence = F.col("fences")[signal.name]
        variance = F.try_divide(fence["high"], signal.denominator)
        tolerance = rules.standard_errors * F.sqrt(variance)
        is_too_low = (value + tolerance < fence["low"]) & F.lit(signal.may_be_too_low)
        violations.append(
            F.when((value - tolerance > fence["high"]) | is_too_low, signal.name)
        )
    return (
        skewed_lookup_join(
            metrics_df, group_key, stored(fences), "fences", spread_by=F.col("doc")
        )
        .withColumn("reasons", F.array_compact(F.array(*violations)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("reasons") == 0))
    )


def _word_counts(words: Column) -> Column:
    def compute_counts(hashes: Column) -> Column:
        return _counts_struct(
            n_words=F.size(words),
            word_chars=F.length(F.concat_ws("", words)),
            n_repeat_words=_count_repeated_words(hashes),
            n_stutters=F.size(
                F.filter(hashes, lambda word_hash, i: word_hash == F.get(hashes, i - 1))
            ),
        )

    return let(F.transform(words, lambda word: F.xxhash64(word)), compute_counts)


def _line_counts(lines: Column) -> Column:
    n_distinct = F.size(F.array_distinct(lines))
    return _counts_struct(n_lines=F.size(lines), n_dup_lines=F.size(lines) - n_distinct)


def _counts_struct(**counts: Column) -> Column:
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by a window that occurs more than once."""

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: F.get(starts, i + 1) - start)
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                *(F.get(sorted_windows, i + offset)["hash"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_from_windows(windows: Column) -> Column:
        indexed_windows = F.transform(
            windows, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))
        )
        all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        starts = let(F.sort_array(indexed_windows), find_duplicate_starts)
        return F.when(all_distinct, 0).otherwise(let(starts, count_covered_words))

    def hash_window(first_hash: Column, i: Column) -> Column:
        return F.xxhash64(
            first_hash,
            *(F.get(hashes, i + offset) for offset in range(1, REPEAT_WINDOW)),
        )

    first_hashes = F.slice(
        hashes, 1, F.greatest(F.size(hashes) - REPEAT_WINDOW + 1, F.lit(0))
    )
    return let(F.transform(first_hashes, hash_window), count_from_windows)
