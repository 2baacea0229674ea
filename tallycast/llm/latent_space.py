"""Latent semantic analysis of passages using a distributed randomised SVD.

The passage-term matrix is never materialised. Each task multiplies its passages by a thin test
matrix, and only the summed product (terms by rank) is collected (Halko, Martinsson and Tropp, 2011).
Only query terms get a column, since no other term contributes to the cosine similarity numerator;
all terms count towards a passage's norm. Beyond ``MAX_COLUMNS``, rare terms with similar IDF share
a column, so a single latent space of bounded size serves any number of queries.
"""

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from tallycast.llm.memory import release_freed_memory

# Words per strip. A passage is a sliding window of two strips, with a stride of one strip.
STRIP_WORDS = 16
_TERM_BITS = 20
NO_TERM = 1 << _TERM_BITS
MAX_COLUMNS = 1 << 13

_OVERSAMPLING = 16
_CACHE_BLOCK_ROWS = 256
_FAN_IN = 8
_RUN_PASSAGES = 1 << 13
_SLICE_VALUES = 1 << 14
_TASKS_PER_BRANCH = 1 << 10


def to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    """Map 32-bit word hashes to term ids."""
    return (word_hashes >> (32 - _TERM_BITS)).astype(np.int32)


@dataclass(frozen=True)
class Passages:
    """The passages of a batch of texts. Terms are deduplicated per strip to dampen repetition.

    ``strips`` holds term ids, padded with ``NO_TERM``. Passage ``i`` consists of strips ``first[i]``
    and ``first[i] + 1``, and starts at word ``start[i]`` of text ``text[i]``.
    """

    strips: np.ndarray
    first: np.ndarray
    text: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, words: Ragged) -> "Passages":
        """Split texts into overlapping passages that cover every word."""
        n_passages = np.maximum(-(-words.lengths // STRIP_WORDS) - 1, words.lengths > 0)
        offsets = lengths_to_offsets(n_passages + (n_passages > 0))
        strips = np.full(offsets[-1] * STRIP_WORDS, NO_TERM, np.int32)
        strips[concat_ranges(offsets[:-1] * STRIP_WORDS, words.lengths)] = to_term_ids(
            words.values
        )
        text_index = np.repeat(np.arange(words.n_rows), n_passages)
        first_strip = concat_ranges(offsets[:-1], n_passages)
        start_word = (first_strip - offsets[text_index]) * STRIP_WORDS
        return cls(
            _deduplicate_row_terms(strips.reshape(-1, STRIP_WORDS)),
            first_strip,
            text_index,
            start_word,
        )

    def runs(self) -> Iterator["Passages"]:
        """Yield the passages in chunks to bound embedding memory for any batch or text size."""
        for offset in range(0, len(self.first), _RUN_PASSAGES):
            chunk = slice(offset, offset + _RUN_PASSAGES)
            first_strip = self.first[chunk]
            strips = self.strips[first_strip[0] : first_strip[-1] + 2]
            yield Passages(
                strips,
                first_strip - first_strip[0],
                self.text[chunk],
                self.start[chunk],
            )

    def terms(self) -> np.ndarray:
        """Return the sorted term ids from both strips of each passage."""
        return np.sort(
            np.hstack((self.strips[self.first], self.strips[self.first + 1]))
        )

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector."""
        terms = self.terms()
        squared_idf = np.square(idf[terms])
        cross_terms = np.einsum(
            "ij,ij->i", squared_idf[:, 1:], terms[:, 1:] == terms[:, :-1]
        )
        return np.sqrt(np.einsum("ij->i", squared_idf) + 2 * cross_terms)


@dataclass(frozen=True)
class Projection:
    """A low-dimensional linear projection of TF-IDF vectors. ``basis`` has one row per term column."""

    terms: np.ndarray
    term_columns: np.ndarray
    idf: np.ndarray
    basis: np.ndarray

    def apply(self, passages: Passages) -> np.ndarray:
        """Return the unnormalised embedding of each passage."""
        strip_embeddings = _sum_rows(
            self._weighted_basis, self._columns[passages.strips]
        )
        return (strip_embeddings[:-1] + strip_embeddings[1:])[passages.first]

    def gram_product(self, passages: Passages) -> np.ndarray:
        """Compute ``A.T @ A @ basis``, where the rows of ``A`` are L2-normalised passage vectors."""
        product = np.zeros(self.basis.shape)
        for chunk in passages.runs():
            product += self._images_per_column(chunk)
        product *= self.column_idf[:, None]
        return product

    def _images_per_column(self, passages: Passages) -> np.ndarray:
        embeddings = self.apply(passages)
        embeddings /= np.square(passages.norms(self.idf))[:, None]
        strip_sums = np.zeros(
            (len(passages.strips) + 1, self.basis.shape[1]), np.float32
        )
        strip_sums[passages.first] = embeddings
        strip_sums[passages.first + 1] += embeddings

        columns = self._columns[passages.strips].ravel()
        valid_indices = np.flatnonzero(columns < len(self.basis))
        column_strip_keys = np.sort(
            columns[valid_indices].astype(np.int64) << 32 | valid_indices // STRIP_WORDS
        )
        counts = np.bincount(columns[valid_indices], minlength=len(self.basis))
        return _sum_lists(strip_sums, column_strip_keys & 0xFFFFFFFF, counts)

    @functools.cached_property
    def column_idf(self) -> np.ndarray:
        """The mean IDF of the terms in each column."""
        return np.bincount(self.term_columns, self.idf[self.terms]) / np.bincount(
            self.term_columns
        )

    @functools.cached_property
    def _columns(self) -> np.ndarray:
        columns = np.full(NO_TERM + 1, len(self.basis), np.int16)
        columns[self.terms] = self.term_columns
        return columns

    @functools.cached_property
    def _weighted_basis(self) -> np.ndarray:
        rows = self.basis * self.column_idf[:, None]
        return np.vstack((rows, np.zeros(self.basis.shape[1]))).astype(
            np.float32, order="C"
        )


def count_passage_frequencies(texts: DataFrame) -> np.ndarray:
    """Count the passages of the packed ``words`` column that contain each term.

    The entry at index ``NO_TERM`` holds the total number of passages.
    """

    def count_batch(passages: Passages) -> np.ndarray:
        counts = np.bincount(
            _deduplicate_row_terms(passages.terms()).ravel(), minlength=NO_TERM + 1
        )
        counts[NO_TERM] = len(passages.first)
        return counts

    return sum_over_passages(texts, count_batch, NO_TERM + 1)


def randomised_svd(
    corpus: DataFrame, queries: DataFrame, rank: int, power_iterations: int
) -> tuple[Projection, np.ndarray]:
    """Compute the top right singular vectors and values of the combined corpus and query passages.

    IDF is ``1 + ln((1 + passages) / (1 + passages with the term))``, computed on the corpus. The
    corpus is given the same total weight as the queries, and all columns are scaled to roughly equal
    norm. Otherwise the corpus and its most frequent words would dominate the components that
    distinguish the queries. Both DataFrames are scanned twice, plus once per power iteration.
    """
    corpus_freqs = count_passage_frequencies(corpus)
    query_freqs = count_passage_frequencies(queries)
    idf = (1 + np.log((1 + corpus_freqs[NO_TERM]) / (1 + corpus_freqs))).astype(
        np.float32
    )
    idf[NO_TERM] = 0
    corpus_weight = query_freqs[NO_TERM] / max(corpus_freqs[NO_TERM], 1)

    terms = np.flatnonzero(query_freqs[:NO_TERM])
    terms = terms[np.argsort(idf[terms], kind="stable")]
    columns = _assign_term_columns(len(terms))
    squared_norms = np.square(idf[terms]) * (
        query_freqs[terms] + corpus_weight * corpus_freqs[terms]
    )
    scale = np.bincount(columns, squared_norms)[:, None] ** -0.5

    sketch = np.random.default_rng(0).standard_normal(
        (len(scale), rank + _OVERSAMPLING)
    )
    for _ in range(1 + power_iterations):
        test_matrix = np.linalg.qr(sketch).Q
        projection = Projection(terms, columns, idf, scale * test_matrix)
        projection_bc = corpus.sparkSession.sparkContext.broadcast(projection)
        corpus_sketch, query_sketch = (
            sum_over_passages(
                texts,
                functools.partial(_compute_sketch, projection_bc),
                test_matrix.size,
            )
            for texts in (corpus, queries)
        )
        sketch = scale * (query_sketch + corpus_weight * corpus_sketch).reshape(
            test_matrix.shape
        )
        projection_bc.destroy()
    # The Nyström approximation factors the Gram matrix from the last sketch, avoiding another pass.
    eigvals, eigvecs = np.linalg.eigh(test_matrix.T @ sketch)
    is_significant = eigvals > 1e-5 * eigvals[-1]
    factors = np.linalg.svd(
        sketch @ eigvecs[:, is_significant] / np.sqrt(eigvals[is_significant]), False
    )
    return (
        Projection(terms, columns, idf, factors.U[:, :rank].astype(np.float32)),
        factors.S[:rank],
    )


def dampen_top_components(space: Projection, queries: DataFrame) -> Projection:
    """Return the projection with above-average query variances scaled down to the mean.

    A few top components capture everything that passages have in common, while the rest capture only
    a small sample of what distinguishes them. Without damping, all passages would look similar.
    """
    rank = space.basis.shape[1]
    space_bc = queries.sparkSession.sparkContext.broadcast(space)
    moments = sum_over_passages(
        queries, functools.partial(_second_moments, space_bc), rank * rank
    )
    space_bc.destroy()
    variances, components = np.linalg.eigh(moments.reshape(rank, rank))
    damped_components = components / np.sqrt(
        np.maximum(variances / variances.mean(), 1)
    )
    return replace(space, basis=(space.basis @ damped_components).astype(np.float32))


def sum_over_passages(
    corpus: DataFrame, map_fn: Callable[[Passages], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors ``map_fn`` returns for all corpus batches, using tree aggregation per slice."""
    schema = "start bigint, values binary"
    offsets = np.append(np.arange(0, size, _SLICE_VALUES), size)

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_freed_memory()
        total = np.zeros(size)
        for batch in batches:
            total += map_fn(Passages.of(Ragged.unpack(batch["words"], np.uint32)))
        yield pa.record_batch(
            {"start": offsets[:-1], "values": Ragged(total, offsets).pack()}
        )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += (
                Ragged.unpack(batch["values"], float)
                .values.reshape(len(batch), -1)
                .sum(0)
            )
        yield pa.record_batch(
            {"start": batch["start"][:1], "values": [total.tobytes()]}
        )

    partial_sums_df = (
        corpus.select("words")
        .mapInArrow(sum_batches, schema)
        .withColumn("branch", F.floor(F.spark_partition_id() / _TASKS_PER_BRANCH))
        .groupBy("start", "branch")
        .applyInArrow(sum_slices, schema)
    )
    total = np.zeros(size)
    for start, values in (
        partial_sums_df.groupBy("start").applyInArrow(sum_slices, schema).collect()
    ):
        total[start : start + _SLICE_VALUES] = np.frombuffer(values)
    return total


def _compute_sketch(test: Broadcast, passages: Passages) -> np.ndarray:
    return test.value.gram_product(passages).ravel()


def _second_moments(space: Broadcast, passages: Passages) -> np.ndarray:
    embeddings = space.value.apply(passages) / passages.norms(space.value.idf)[:, None]
    return (embeddings.T @ embeddings).ravel()


def _assign_term_columns(n_terms: int) -> np.ndarray:
    """Assign a column to each term, most frequent first. The first half of the columns is never shared."""
    ranks, half = np.arange(n_terms), MAX_COLUMNS // 2
    return np.minimum(ranks, half + (ranks - half) * half // max(n_terms - half, half))


def _deduplicate_row_terms(terms: np.ndarray) -> np.ndarray:
    terms = np.sort(terms)
    terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = NO_TERM
    return terms


def _sum_lists(
    matrix: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the ``matrix`` rows selected by each of the concatenated index lists (a segment sum).

    The last row of ``matrix`` must be all zeros, as it is used for padding. Each list is
    tree-reduced ``_FAN_IN`` rows at a time, so short lists need little padding.
    """
    while lengths.max() > 1:
        offsets = lengths_to_offsets(-(-lengths // _FAN_IN))
        padded = np.full((offsets[-1] + 1) * _FAN_IN, len(matrix) - 1)
        padded[concat_ranges(offsets[:-1] * _FAN_IN, lengths)] = indices
        matrix = _sum_rows(matrix, padded.reshape(-1, _FAN_IN))
        indices = np.arange(offsets[-1])
        lengths = np.diff(offsets)
    result_indices = np.full(len(lengths), len(matrix) - 1)
    result_indices[lengths > 0] = indices
    return matrix[result_indices]


def _sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the ``matrix`` rows selected by each row of ``indices``."""
    sums = np.empty((len(indices), matrix.shape[1]), matrix.dtype)
    for start in range(0, len(indices), _CACHE_BLOCK_ROWS):
        first, *rest = indices[start : start + _CACHE_BLOCK_ROWS].T
        total = matrix.take(first, axis=0)
        for column in rest:
            total += matrix.take(column, axis=0)
        sums[start : start + _CACHE_BLOCK_ROWS] = total
    return sums
