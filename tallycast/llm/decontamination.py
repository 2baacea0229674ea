"""Detect documents that contain verbatim or paraphrased benchmark items.

Every corpus passage is compared with the benchmark passages by cosine similarity in a latent space.
Similar pairs are rescored with the exact cosine. For those that still pass, the surrounding words
are verified against the full item by longest common subsequence (LCS) and presence of the answer.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallycast.llm.arrays import Ragged, splitmix64, lengths_to_offsets, concat_ranges
from tallycast.llm.latent_space import (
    STRIP_WORDS,
    Passages,
    Projection,
    dampen_top_components,
    randomised_svd,
    to_term_ids,
)
from tallycast.llm.memory import release_freed_memory
from tallycast.llm.rows import document_key, lookup_join, text_or_empty, without
from tallycast.llm.words import word_ids
from tallycast.operators.concurrency import union_all
from tallycast.sources.scratch import stored
from tallycast.sources.workers import configure_executors

_EVIDENCE_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "lcs_share": pa.float64(),
        "answer_found": pa.bool_(),
        "cosine": pa.float64(),
    }
)
_EVIDENCE_DDL = "item_id bigint, lcs_share double, answer_found boolean, cosine double"
# Passages and queries per tile of the similarity matrix, sized to fit in the CPU cache.
_TILE_SIZE = 512
_MIN_RANK = 128

# ((text index, item index, estimated word offset of the item in the text), best cosine)
_Candidate = tuple[tuple[int, int, int], float]


@dataclass(frozen=True)
class DecontaminationConfig:
    """Thresholds and tuning parameters for contamination detection.

    A passage is a candidate if its cosine with an item passage is at least ``min_cosine``. If the
    item passage has the smaller norm, the threshold is scaled by the ratio of the norms, since even
    a full copy scores no higher than that ratio.

    A candidate is a match if the surrounding window contains at least ``min_words`` of the item's
    words in order, and covers ``min_share`` of the item by both LCS and TF-IDF weight. If the
    answer is present, ``min_share_with_answer`` applies instead. An item without an answer is
    treated as a completion task whose answer is its last ``answer_words`` words.

    Items shorter than ``min_words`` carry too little signal for cosine similarity, and their
    paraphrases are indistinguishable from chance. They require an exact match with a nearby answer.

    All blocks share one latent space. If ``rank`` is unset, it grows logarithmically with benchmark
    size to keep chance similarities below the threshold. The benchmark is broadcast in blocks of
    about ``block_words`` words, with one corpus scan each. Block size does not affect the result.
    """

    rank: int | None = None
    power_iterations: int = 0
    min_cosine: float = 0.3
    min_share: float = 0.6
    min_share_with_answer: float = 0.4
    min_words: int = 8
    answer_words: int = 5
    block_words: int = 1 << 20

    def rank_for(self, n_words: int) -> int:
        """Return the rank to use. The max of n random cosines is about ``sqrt(2 ln(n) / rank)``."""
        required_rank = 2 * math.log(n_words / STRIP_WORDS) / self.min_cosine**2
        return self.rank or max(math.ceil(required_rank), _MIN_RANK)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` for each row of ``docs``.

    ``benchmark`` has an integer ``item_id``, ``text`` and an optional ``answer``. ``matches`` holds
    each item's best match, sorted by id: ``item_id``, ``lcs_share``, ``answer_found``, ``cosine``.

    Null and empty texts never match, on either side. Thresholds are inclusive. Items that share an
    id, including null, produce one match. Duplicate rows get the same result, and null ids pass
    through. Texts are never truncated, and other columns are ignored. An empty benchmark marks all
    documents as clean, and empty input gives empty output.
    """
    corpus = _hash_corpus(docs)
    evidence = F.struct(*_EVIDENCE_SCHEMA.names)
    matches_by_doc = (
        _find_matches(corpus, benchmark, settings)
        .groupBy("doc", "item_id")
        .agg(F.max(evidence).alias("best"))
        .groupBy(F.col("doc").alias("key"))
        .agg(F.sort_array(F.collect_list("best")).alias("value"))
    )
    return lookup_join(
        corpus.select("doc"), F.col("doc"), matches_by_doc, "matches"
    ).select(
        "doc.doc_id",
        F.isnotnull("matches").alias("contaminated"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the columns unchanged."""
    matches = _find_matches(_hash_corpus(docs), benchmark, settings)
    return without(docs, document_key(), matches.select("doc").distinct())


def lcs_length(position_masks: dict[int, int], length: int, words: list[int]) -> int:
    """Return the LCS length of ``words`` and a ``length``-word text given as per-word bitmasks.

    Uses the bit-parallel algorithm, with one DP table row in an integer (Crochemore et al., 2001).
    """
    row = full_mask = (1 << length) - 1
    for word_mask in filter(None, map(position_masks.get, words)):
        matched = row & word_mask
        row = ((row + matched) | (row - matched)) & full_mask
    return length - row.bit_count()


class _BenchmarkItem:
    """A benchmark item, preprocessed for verifying candidate matches."""

    def __init__(
        self,
        item_id: int | None,
        words: np.ndarray,
        answer: np.ndarray,
        idf: np.ndarray,
    ):
        self.item_id = item_id
        self.length = len(words)
        self.answer = answer.tolist()
        self.weights = dict(zip(words.tolist(), idf[to_term_ids(words)].tolist()))
        self.total_weight = sum(self.weights.values())
        self.words = words

    @functools.cached_property
    def places(self) -> dict[int, int]:
        position_masks = dict.fromkeys(self.weights, 0)
        for position, word in enumerate(self.words.tolist()):
            position_masks[word] |= 1 << position
        return position_masks

    def check(
        self, text: np.ndarray, start: int, settings: DecontaminationConfig
    ) -> tuple | None:
        """Return ``(lcs_share, answer_found)`` if the item matches near ``start``, else None."""
        margin = max(2 * STRIP_WORDS, self.length // 2) + len(self.answer)
        window = text[max(start - margin, 0) : start + self.length + margin].tolist()
        weight_share = (
            sum(map(self.weights.get, self.weights.keys() & window)) / self.total_weight
        )
        if weight_share < settings.min_share_with_answer:
            return None
        lcs_len = lcs_length(self.places, self.length, window)
        answer_len = len(self.answer)
        answer_found = any(
            window[i : i + answer_len] == self.answer for i in range(len(window))
        )
        min_share = (
            settings.min_share_with_answer if answer_found else settings.min_share
        )
        has_enough_words = lcs_len >= settings.min_words or (
            answer_found and lcs_len == self.length
        )
        if not has_enough_words or min(lcs_len / self.length, weight_share) < min_share:
            return None
        return lcs_len / self.length, answer_found


class _BenchmarkIndex:
    """A latent-space search index over one block of the benchmark."""

    def __init__(
        self, block: pa.Table, projection: Projection, settings: DecontaminationConfig
    ):
        self.space = projection
        self.settings = settings
        self.item_ids = block["item_id"].to_pylist()
        self.words, self.answers = (
            Ragged.unpack(block[x], np.uint32) for x in ("words", "answer")
        )
        self._items: dict[int, _BenchmarkItem] = {}

        is_short = self.words.lengths < settings.min_words
        self.short_items = np.flatnonzero(is_short)
        lengths = np.where(is_short, 0, self.words.lengths)
        long_item_words = self.words.values[
            concat_ranges(self.words.offsets[:-1], lengths)
        ]
        self.queries = Passages.of(Ragged(long_item_words, lengths_to_offsets(lengths)))
        self.terms, self.norms = self.queries.terms(), self.queries.norms(
            projection.idf
        )
        # Rescale each query for the norm lost in projection, so that an exact copy scores 1.
        embeddings = projection.apply(self.queries)
        squared_norms = np.maximum(np.square(embeddings).sum(axis=1), 1e-12)
        self.directions = embeddings * (self.norms / squared_norms)[:, None]

    def matches(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return ``doc`` and the evidence columns for every item occurrence in a batch."""
        words = Ragged.unpack(batch["words"], np.uint32)
        text_indices, evidence = [], []
        candidates = map(self.candidates, Passages.of(words).runs())
        for (text_idx, item_idx, start), cosine in itertools.chain(
            *candidates, self._short_copies(words)
        ):
            item = self._item(item_idx)
            if match := item.check(words.row(text_idx), start, self.settings):
                text_indices.append(text_idx)
                evidence.append(
                    dict(
                        zip(
                            _EVIDENCE_SCHEMA.names,
                            (item.item_id, *match, min(cosine, 1)),
                        )
                    )
                )
        docs = batch["doc"].take(pa.array(text_indices, pa.int64()))
        return pa.RecordBatch.from_pylist(evidence, _EVIDENCE_SCHEMA).add_column(
            0, "doc", docs
        )

    def candidates(self, passages: Passages) -> Iterator[_Candidate]:
        """Yield candidates whose latent and exact cosines both meet the threshold."""
        terms = passages.terms()
        norms = passages.norms(self.space.idf)
        for passage_idx, query_idx in self.latent_pairs(passages, norms):
            passage_terms, query_terms = terms[passage_idx], self.terms[query_idx]
            n_equal = sum(
                (passage_terms == term[:, None]).view(np.uint8)
                for term in query_terms.T
            )
            dot_products = (np.square(self.space.idf[passage_terms]) * n_equal).sum(
                axis=1
            )
            cosines = dot_products / (norms[passage_idx] * self.norms[query_idx])
            hits = np.flatnonzero(
                cosines >= self._bars(norms[passage_idx], self.norms[query_idx])
            )
            hits = hits[np.argsort(cosines[hits])]
            passage_idx = passage_idx[hits]
            query_idx = query_idx[hits]
            start = passages.start[passage_idx] - self.queries.start[query_idx]
            key_columns = (
                passages.text[passage_idx],
                self.queries.text[query_idx],
                start,
            )
            keys = zip(*(column.tolist() for column in key_columns))
            yield from dict(zip(keys, cosines[hits].tolist())).items()

    def latent_pairs(self, passages: Passages, norms: np.ndarray) -> Iterator[tuple]:
        """Yield, per tile, passage and query indices whose latent cosine meets the threshold."""
        embeddings = self.space.apply(passages)
        embeddings /= norms[:, None]
        tiles = itertools.product(
            range(0, len(norms), _TILE_SIZE), range(0, len(self.norms), _TILE_SIZE)
        )
        for row, column in tiles:
            rows = slice(row, row + _TILE_SIZE)
            columns = slice(column, column + _TILE_SIZE)
            cosines = embeddings[rows] @ self.directions[columns].T
            hits = np.flatnonzero(
                cosines >= self._bars(norms[rows, None], self.norms[columns])
            )
            passage_idx, query_idx = np.divmod(hits, cosines.shape[1])
            yield row + passage_idx, column + query_idx

    def _bars(self, passage_norms: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
        thresholds = query_norms * (self.settings.min_cosine / passage_norms)
        return thresholds.clip(None, self.settings.min_cosine, thresholds)

    def _short_copies(self, words: Ragged) -> Iterator[_Candidate]:
        lengths = self.words.lengths[self.short_items]
        for length in np.unique(lengths).tolist():
            item_indices = self.short_items[lengths == length]
            items_by_hash = {}
            item_hashes = _ngram_hashes(
                self.words.values, self.words.offsets[item_indices], length
            )
            for item_idx, item_hash in zip(item_indices.tolist(), item_hashes.tolist()):
                items_by_hash.setdefault(item_hash, []).append(item_idx)
            starts = concat_ranges(
                words.offsets[:-1], np.maximum(words.lengths - length + 1, 0)
            )
            text_hashes = _ngram_hashes(words.values, starts, length)
            for i in np.flatnonzero(np.isin(text_hashes, item_hashes)):
                text_idx = int(words.offsets.searchsorted(starts[i], "right")) - 1
                for item_idx in items_by_hash[int(text_hashes[i])]:
                    yield (
                        text_idx,
                        item_idx,
                        int(starts[i] - words.offsets[text_idx]),
                    ), 1.0

    def _item(self, index: int) -> _BenchmarkItem:
        if index not in self._items:
            words = self.words.row(index)
            answer = self.answers.row(index)
            answer = answer if len(answer) else words[-self.settings.answer_words :]
            self._items[index] = _BenchmarkItem(
                self.item_ids[index], words, answer, self.space.idf
            )
        return self._items[index]


def _ngram_hashes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = splitmix64(hashes + words[starts + offset])
    return hashes


def _hash_corpus(docs: DataFrame) -> DataFrame:
    """Return ``doc`` and its packed ``words``, materialised because every later step reads them."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_freed_memory()
        for batch in batches:
            yield pa.record_batch(
                {"doc": batch["doc"], "words": word_ids(batch["text"]).pack()}
            )

    configure_executors(docs.sparkSession)
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    schema = StructType([texts.schema["doc"]]).add("words", "binary")
    return stored(texts.mapInArrow(hash_words, schema))


def _hash_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Return ``item_id`` and packed ``words`` and ``answer`` for each distinct item with words."""

    @F.arrow_udf("binary")
    def hash_words(texts: pa.Array) -> pa.Array:
        return word_ids(texts).pack()

    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None)
    )
    items = benchmark.select(
        F.col("item_id").cast("bigint"),
        hash_words.asNondeterministic()(text_or_empty()).alias("words"),
        hash_words(F.make_valid_utf8(F.coalesce(answer, F.lit("")))).alias("answer"),
    )
    return stored(items.filter(F.length("words") > 0).distinct())


def _find_matches(
    corpus: DataFrame, benchmark: DataFrame, settings: DecontaminationConfig
) -> DataFrame:
    spark = corpus.sparkSession
    items = _hash_benchmark_items(benchmark)
    schema = StructType([corpus.schema["doc"], *StructType.fromDDL(_EVIDENCE_DDL)])
    n_words = (
        items.agg(F.sum(F.length("words"))).first()[0] or 0
    ) // np.uint32().itemsize
    if not n_words:
        return spark.createDataFrame([], schema).limit(0)

    projection, _ = randomised_svd(
        corpus, items, settings.rank_for(n_words), settings.power_iterations
    )
    projection = dampen_top_components(projection, items)
    match_dfs = []
    n_blocks = math.ceil(n_words / settings.block_words)
    blocks = items.withColumn(
        "block", F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks))
    )
    for block_id in range(n_blocks):
        block = blocks.filter(F.col("block") == block_id).toArrow()
        broadcast_index = spark.sparkContext.broadcast(
            _BenchmarkIndex(block, projection, settings)
        )
        match_dfs.append(
            stored(
                corpus.mapInArrow(
                    functools.partial(_search_batches, broadcast_index), schema
                )
            )
        )
        broadcast_index.destroy()
    return union_all(match_dfs)


def _search_batches(
    search: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    release_freed_memory()
    return map(search.value.matches, batches)
