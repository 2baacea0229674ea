"""Group rare spelling variants in a corpus under frequent words at edit distance 1."""

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.edit_trie import find_one_edit_neighbours
from tallycast.llm.rows import text_or_empty
from tallycast.operators.concurrency import union_all
from tallycast.sources.scratch import shuffle_cleanup, stored

_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"


@dataclass(frozen=True)
class SpellingConfig:
    """Word length and count thresholds, and the minimum form-to-variant frequency ratio."""

    min_length: int = 6
    min_count: int = 5
    min_ratio: int = 5

    def __post_init__(self):
        if self.min_length < 1 or self.min_ratio <= 1:
            raise ValueError("min_length must be at least 1, and min_ratio above 1")


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of Latin-1 letters, lowercasing only A-Z.

    Null and empty texts yield no rows, and long texts are not truncated.
    """
    tokens = F.regexp_extract_all(
        text_or_empty(), F.lit(f"{_LETTER_PATTERN}{{{min_length},}}+"), 0
    )
    word = F.col("word")
    # lower() is much faster than translate() and gives the same result for ASCII words.
    lowercased = F.when(
        F.octet_length(word) == F.length(word), F.lower(word)
    ).otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase))
    return docs.select("doc_id", F.explode(tokens).alias("word")).withColumn(
        "word", lowercased
    )


def group_spellings(
    occurrences: DataFrame, settings: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Aggregate occurrences into one row per ``word`` that meets the length and count thresholds.

    ``n`` is the word's count and ``n_near`` its number of neighbours at edit distance 1. ``form``
    is the most frequent neighbour and ``form_n`` its count; both are null unless ``form_n`` is at
    least ``min_ratio * n``. ``root`` is the end of the ``form`` chain, or the word itself if it has
    no form.

    Ties between neighbours are broken by code point order. Duplicate rows are each counted; null
    words and other columns are ignored. Words may have any length. Empty input yields empty output.
    """
    with shuffle_cleanup(occurrences.sparkSession):
        counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
        is_eligible = (F.length("word") >= settings.min_length) & (
            F.col("n") >= settings.min_count
        )
        words = stored(counts.filter(is_eligible))
        top_neighbour = F.min(
            F.struct(-F.col("form_n"), F.col("neighbour").alias("form"), "form_n")
        )
        neighbour_stats = (
            find_one_edit_neighbours(words)
            .join(words.toDF("neighbour", "form_n"), "neighbour")
            .groupBy("word")
            .agg(F.count("*").alias("n_near"), top_neighbour.alias("best"))
        )
        dominant_form = F.when(
            F.col("best.form_n") >= settings.min_ratio * F.col("n"), F.col("best")
        )
        word_forms = stored(
            words.join(neighbour_stats, "word", "left")
            .withColumn("best", dominant_form)
            .select(
                "word",
                "best.form",
                "n",
                F.zeroifnull("n_near").alias("n_near"),
                "best.form_n",
            )
        )
        roots = _resolve_roots(word_forms)
    return word_forms.join(roots, "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Return ``word`` and ``root`` for words with a form, traversing breadth-first from the roots.

    Counts drop by at least a factor of ``min_ratio`` per level, so few iterations are needed.
    Top-down traversal avoids skew: a join key has at most as many rows as a word has neighbours,
    regardless of how many words share a root.
    """
    variants = word_forms.filter(F.isnotnull("form")).select("word", "form")
    level = word_forms.filter(F.isnull("form")).select(
        "word", F.col("word").alias("root")
    )
    levels = []
    while not (levels and level.isEmpty()):
        level = stored(
            variants.join(level.toDF("form", "root"), "form").select("word", "root")
        )
        levels.append(level)
    return union_all(levels)
