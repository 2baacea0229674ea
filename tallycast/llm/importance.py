"""Select documents similar to a target dataset by importance resampling (Xie et al., 2023).

Each text is tokenized once and stored as packed, hashed word n-gram features. The bucket histograms
of the target and the corpus give a log ratio per bucket, and a document's weight is the mean over
its features. Adding Gumbel noise and taking the top-k scores then samples without replacement.
"""

import fractions
import functools
import itertools
import math
import operator
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tallycast.llm.arrays import Ragged, lengths_to_offsets
from tallycast.llm.memory import release_freed_memory
from tallycast.llm.rows import document_key, text_or_empty, without
from tallycast.operators.ordering import with_global_row_number
from tallycast.sources.scratch import stored
from tallycast.sources.workers import configure_executors

# Word separators: every ASCII character except digits and lowercase letters.
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_NEXT_SEPARATOR = re.compile(rf"[{_SEPARATORS}]|\Z".encode())
# The splitter uses about 100 bytes of memory per character, so long texts are processed in chunks.
_PIECE_BYTES = 1 << 13
# Log ratios and noise are fixed-point (thousandths), so sums and ties are the same on any cluster.
_SCALE = 1000
_MAX_BUCKETS = 1 << 20


@dataclass(frozen=True)
class ResamplingConfig:
    """Feature hashing and sampling settings.

    Features are n-grams of 1 to ``max_words`` words, hashed into ``n_buckets`` buckets. The sample
    size is ``percent`` percent of the documents with at least ``min_words`` words, rounded down.
    """

    percent: float = 25
    min_words: int = 20
    max_words: int = 2
    n_buckets: int = 10_000
    seed: int = 7

    def __post_init__(self):
        if not 0 <= self.percent <= 100:
            raise ValueError("percent must lie between 0 and 100")
        if self.max_words < 1 or not 1 <= self.n_buckets <= _MAX_BUCKETS:
            raise ValueError(
                f"max_words must be at least 1, and n_buckets 1 to {_MAX_BUCKETS}"
            )

    @property
    def bucket_type(self) -> np.dtype:
        """The smallest dtype that can hold a bucket index."""
        return np.min_scalar_type(self.n_buckets - 1)


def resample(
    docs: DataFrame, target: DataFrame, settings: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for each row of ``docs``.

    ``weight`` is the floored mean, in thousandths, of the log ratio between each feature's smoothed
    probability in ``target`` and in ``docs``. ``score`` adds deterministic noise derived from the
    seed and the id. ``rank`` orders the sampled rows by descending score and is null for the rest.

    Ties are broken by ascending id. A null or empty text has no features and a weight of 0, and
    long texts are not truncated. A null id gets the same noise as an empty string. Duplicate rows
    are counted separately and get consecutive ranks. An empty target is treated as a uniform
    distribution, other columns are ignored, and empty input gives empty output.
    """
    ranked_df = _rank_documents(docs, target, settings)
    return ranked_df.select("doc.doc_id", "n_features", "weight", "score", "rank")


def filter_resampled(
    docs: DataFrame, target: DataFrame, settings: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the rows that ``resample`` selects, unchanged. If any duplicate is sampled, all are kept."""
    min_ranks_df = (
        _rank_documents(docs, target, settings)
        .groupBy("doc")
        .agg(F.min("rank").alias("rank"))
    )
    return without(
        docs, document_key(), min_ranks_df.filter(F.isnull("rank")).select("doc")
    )


def word_offsets(
    lowercase_text: bytes,
) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    """Split lowercased UTF-8 text at word boundaries and yield each chunk with its word offsets.

    Chunks are decoded as Latin-1 so that the splitter returns byte offsets. This yields the same
    words because every separator is ASCII.
    """
    start = 0
    while start < len(lowercase_text):
        end = _NEXT_SEPARATOR.search(lowercase_text, start + _PIECE_BYTES).start()
        chunk, start = lowercase_text[start:end], end
        words = _splitter().pre_tokenize_str(chunk.decode("latin-1"))
        yield chunk, list(map(operator.itemgetter(1), words))


def feature_checksums(text: bytes, max_words: int) -> Iterator[list[list[int]]]:
    """Yield the CRC-32 checksums of each text chunk's unigrams, bigrams, and so on.

    CRC-32 is incremental, so an n-gram's checksum is computed by updating that of the (n-1)-gram
    with a space and the next word. This avoids building the n-gram strings.
    """
    carryover = [[] for _ in range(max_words)]
    for chunk, offsets in word_offsets(text.lower()):
        words = list(map(chunk.__getitem__, itertools.starmap(slice, offsets)))
        ngram_crcs = [list(map(zlib.crc32, words))]
        for previous in carryover[:-1]:
            prefixes = (previous + ngram_crcs[-1])[:-1]
            with_space = map(zlib.crc32, itertools.repeat(b" "), prefixes)
            ngram_crcs.append(
                list(map(zlib.crc32, words[len(words) - len(prefixes) :], with_space))
            )
        carryover = [
            checksums[-1:] or previous
            for checksums, previous in zip(ngram_crcs, carryover)
        ]
        yield ngram_crcs


@functools.cache
def _splitter() -> Split:
    return Split(Regex(f"[{_SEPARATORS}]+"), behavior="removed")


def _rank_documents(
    docs: DataFrame, target: DataFrame, settings: ResamplingConfig
) -> DataFrame:
    configure_executors(docs.sparkSession)
    features_df = stored(
        docs.select(
            document_key().alias("doc"), _hash_features(settings).alias("features")
        )
    )
    corpus_counts = _smoothed_bucket_counts(features_df, settings)
    target_counts = _smoothed_bucket_counts(
        target.select(_hash_features(settings).alias("features")), settings
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    log_ratios = np.array([math.floor(_SCALE * math.log(ratio)) for ratio in ratios])

    @F.arrow_udf("bigint")
    def mean_log_ratio(packed: pa.Array) -> pa.Array:
        buckets = Ragged.unpack(packed, settings.bucket_type)
        sums = np.diff(lengths_to_offsets(log_ratios[buckets.values])[buckets.offsets])
        return pa.array(sums // np.maximum(buckets.lengths, 1))

    n_features = F.octet_length("features.buckets") / settings.bucket_type.itemsize
    scored_df = stored(
        features_df.select(
            "doc",
            n_features.cast("bigint").alias("n_features"),
            mean_log_ratio("features.buckets").alias("weight"),
            (F.col("features.n_words") >= settings.min_words).alias("is_eligible"),
        ).withColumn("score", F.col("weight") + _gumbel_noise(settings.seed))
    )
    eligible_df = scored_df.filter("is_eligible")
    sample_size = fractions.Fraction(str(settings.percent)) * eligible_df.count() // 100
    position = F.col("position")
    return (
        with_global_row_number(eligible_df, [F.desc("score"), "doc"])
        .withColumn("rank", F.when(position <= sample_size, position))
        .unionByName(scored_df.filter("NOT is_eligible"), allowMissingColumns=True)
    )


def _hash_features(settings: ResamplingConfig) -> Column:
    """Return a struct of ``n_words`` and the packed feature ``buckets`` for the ``text`` column."""

    def hash_text(text: bytes) -> tuple[int, bytes]:
        n_words, packed = 0, []
        for ngram_crcs in feature_checksums(text, settings.max_words):
            checksums = np.fromiter(itertools.chain(*ngram_crcs), np.uint32)
            packed.append(
                (checksums % settings.n_buckets).astype(settings.bucket_type).tobytes()
            )
            n_words += len(ngram_crcs[0])
        return n_words, b"".join(packed)

    @F.arrow_udf("struct<n_words: bigint, buckets: binary>")
    def extract_features(texts: pa.Array) -> pa.Array:
        release_freed_memory()
        result_type = pa.struct({"n_words": pa.int64(), "buckets": pa.binary()})
        return pa.array(map(hash_text, texts.to_pylist()), result_type)

    return extract_features(text_or_empty().cast("binary"))


def _smoothed_bucket_counts(
    features_df: DataFrame, settings: ResamplingConfig
) -> np.ndarray:
    """Count features per bucket with add-one smoothing.

    Counts are pre-aggregated per partition, so hot buckets do not skew the shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(settings.n_buckets, np.int64)
        for batch in batches:
            buckets = Ragged.unpack(batch["buckets"], settings.bucket_type).values
            counts += np.bincount(buckets, minlength=settings.n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts_df = features_df.select("features.buckets").mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return 1.0 + np.bincount(totals["bucket"], totals["n"], settings.n_buckets)


def _gumbel_noise(seed: int) -> Column:
    hash_key = F.concat(
        F.lit(f"{seed}:"), F.coalesce(F.col("doc.doc_id").cast("string"), F.lit(""))
    )
    hash_value = F.conv(F.left(F.sha2(hash_key, 256), F.lit(8)), 16, 10).cast("double")
    return F.floor(-_SCALE * F.ln(-F.ln((hash_value + 0.5) / 2**32)))
