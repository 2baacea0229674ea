"""TF-IDF weights of word shingles, using corpus-wide document frequencies.

A corpus has about as many shingles as words, too many to shuffle as individual rows. Instead, texts
are hash-partitioned into blocks of a few megabytes. Each block counts its shingles locally and gets
the global counts through a ``CountExchange``.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.arrays import Ragged, splitmix64, lengths_to_offsets, concat_ranges
from tallycast.llm.count_exchange import MAX_FAN_OUT, CountExchange, unpack_totals
from tallycast.llm.memory import release_freed_memory
from tallycast.llm.words import word_ids

BLOCK_BYTES = 4 << 20

WEIGHTS_SCHEMA = (
    "node binary, shingles binary, weights binary, n_shared bigint, "
    "own_weight double, total_weight double, rarity double"
)

_MAX_SEEN_TEXTS = 1 << 18


def compute_shingle_weights(
    texts: DataFrame,
    n_texts: int,
    n_bytes: int,
    width: int,
    min_shared: float,
    smoothing: float,
    block_bytes: int = BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return one ``WEIGHTS_SCHEMA`` row per distinct ``node`` (the digest of ``text``).

    ``n_texts`` and ``n_bytes`` are the count and total size of the distinct texts. A shingle's
    weight is ``tf * (1 + ln((1 + smoothing) / (doc_freq / n_texts + smoothing)))``, where ``tf`` is
    its count in the text and ``doc_freq`` the number of texts containing it. ``shingles`` and
    ``weights`` list the shingles shared with another text, sorted by hash. Unshared shingles cannot
    contribute to an intersection, so their weights are summed into ``own_weight``. ``rarity`` is
    the mean of ``-ln(doc_freq)`` over the text's shingles, and is lowest for common wording.

    The shared fraction of a text's weight is an upper bound on its weighted Jaccard similarity with
    any other text. Texts where it is below ``min_shared`` are pruned without losing any pair.
    """
    n_blocks = max(math.ceil(n_bytes / block_bytes), 1)
    shingler = _Shingler(width, n_texts, min_shared, smoothing)
    words = texts.select("node", "text").mapInArrow(
        _hash_words, "node binary, words binary"
    )
    blocks = (
        words.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(n_blocks)))
        .repartition("block")
        .dropDuplicates(["block", "node"])
        .groupBy("block")
    )
    global_counts = CountExchange.among(n_blocks, max_fan_out).answers(
        blocks, shingler.count
    )
    return blocks.cogroup(global_counts).applyInArrow(
        lambda block, counts: shingler.weigh(block, counts), WEIGHTS_SCHEMA
    )


def extract_shingles(words: Ragged, width: int) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct shingles as sorted hashes, along with their term frequencies.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    padded_offsets = words.offsets + width * np.arange(words.n_rows + 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.lengths)] = splitmix64(
        words.values.astype(np.uint64)
    )
    rolling_hash = np.zeros(padded_offsets[-1], np.uint64)
    for step in range(width):
        rolling_hash *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hash += padded[step : step + len(rolling_hash)]
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    shingles = Ragged(
        splitmix64(rolling_hash[concat_ranges(padded_offsets[:-1], counts)]),
        lengths_to_offsets(counts),
    )
    for text_index in range(shingles.n_rows):
        shingles.row(text_index).sort()
    is_boundary = np.ones(len(shingles.values) + 1, bool)
    is_boundary[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_boundary[shingles.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    offsets = np.searchsorted(boundaries, shingles.offsets)
    return Ragged(shingles.values[boundaries[:-1]], offsets), np.diff(boundaries)


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize each text into word ids, with best-effort deduplication within the task."""
    release_freed_memory()
    seen: set[bytes] = set()
    for batch in batches:
        if len(seen) > _MAX_SEEN_TEXTS:
            seen.clear()
        index_by_node = {
            node: i
            for i, node in enumerate(batch["node"].to_pylist())
            if node not in seen
        }
        seen.update(index_by_node)
        deduped = batch.take(pa.array(index_by_node.values(), pa.int64()))
        yield pa.record_batch(
            {"node": deduped["node"], "words": word_ids(deduped["text"]).pack()}
        )


@dataclass(frozen=True)
class _Shingler:
    width: int
    n_texts: int
    min_shared: float
    smoothing: float

    def count(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's sorted distinct shingles and their document frequencies in the block."""
        words = Ragged.unpack(block["words"], np.uint32)
        return np.unique(
            extract_shingles(words, self.width)[0].values, return_counts=True
        )

    def weigh(self, texts: pa.Table, global_counts: pa.Table) -> pa.Table:
        """Compute shingle weights for the texts in a block that meet ``min_shared``."""
        shingles, term_freqs = extract_shingles(
            Ragged.unpack(texts["words"], np.uint32), self.width
        )
        _, inverse_index = np.unique(shingles.values, return_inverse=True)
        doc_freqs = unpack_totals(global_counts)[inverse_index]
        weights = (term_freqs * self._idf(doc_freqs)).astype(np.float32)
        is_shared = doc_freqs > 1

        text_index = np.repeat(np.arange(len(texts)), shingles.lengths)
        sum_per_text = functools.partial(np.bincount, text_index, minlength=len(texts))
        total_weight = sum_per_text(weights)
        own_weight = sum_per_text(weights * ~is_shared)
        is_candidate = (own_weight < total_weight) & (
            total_weight - own_weight >= self.min_shared * total_weight
        )
        output_mask = is_shared & is_candidate[text_index]
        n_shared = sum_per_text(output_mask)[is_candidate].astype(np.int64)
        mean_log_freq = (
            sum_per_text(np.log(doc_freqs))[is_candidate]
            / shingles.lengths[is_candidate]
        )
        return pa.table(
            {
                "node": texts["node"].filter(is_candidate),
                "shingles": Ragged(
                    shingles.values[output_mask], lengths_to_offsets(n_shared)
                ).pack(),
                "weights": Ragged(
                    weights[output_mask], lengths_to_offsets(n_shared)
                ).pack(),
                "n_shared": n_shared,
                "own_weight": own_weight[is_candidate].astype(float),
                "total_weight": total_weight[is_candidate].astype(float),
                "rarity": -mean_log_freq,
            }
        )

    def _idf(self, doc_freqs: np.ndarray) -> np.ndarray:
        return 1 + np.log(
            (1 + self.smoothing) / (doc_freqs / self.n_texts + self.smoothing)
        )
