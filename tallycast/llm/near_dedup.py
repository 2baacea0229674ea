"""Cluster near-duplicate documents using weighted MinHash LSH over TF-IDF shingles.

Texts whose signatures match in a band share an LSH bucket. Two texts in a bucket are joined by an
edge if their exact weighted Jaccard similarity reaches the threshold, and a cluster is a connected
component of that graph. Clusters are found without enumerating all pairs in a bucket:

1. Each text is compared with the pivot of each of its buckets, the member with the most common
   shingles. This takes linear time and connects nearly all of a large group of duplicates.
2. In buckets that still span several clusters, members outside the largest cluster are compared
   with all others, so no edge between clusters is missed. Pairs in which both texts have too much
   unique content cannot match and are pruned, so pages that share a template take linear time.

Both steps run in tiles of bounded size and return only edges that connect two different clusters.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.arrays import Ragged
from tallycast.llm.components import connected_components, merge_components
from tallycast.llm.count_exchange import MAX_FAN_OUT
from tallycast.llm.rows import (
    among,
    document_key,
    skewed_lookup_join,
    text_or_empty,
    unique_column_name,
    without,
)
from tallycast.llm.shingle_weights import BLOCK_BYTES, compute_shingle_weights
from tallycast.llm.weighted_minhash import compute_band_keys, draw_samples
from tallycast.sources.scratch import shuffle_cleanup, stored
from tallycast.sources.workers import configure_executors

# Fixed per-row overhead, measured in bytes of text and in shingles.
_ROW_BYTES, _ROW_SHINGLES = 64, 32
# Weights are single precision; this stops rounding from rejecting a pair exactly at the threshold.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class NearDedupConfig:
    """Near-deduplication settings. By default, LSH misses 1 in 20,000 pairs at the threshold.

    ``idf_smoothing`` is added to the fraction of texts that contain a shingle. Without it, the
    shingles shared by a group of near duplicates would lose weight as the group grows, and their
    few edits would split the group. The default supports a group as large as a third of the
    corpus; weights then range from 1, for shingles found in every text, to 2.4, regardless of
    corpus size.

    ``block_bytes``, ``max_fan_out`` and ``tile_shingles`` bound per-task memory usage and do not
    affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 25
    band_samples: int = 5
    block_bytes: int = BLOCK_BYTES
    tile_shingles: int = 250_000
    idf_smoothing: float = 1 / 3
    max_fan_out: int = MAX_FAN_OUT

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if self.idf_smoothing < 0:
            raise ValueError("idf_smoothing must not be negative")


def find_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each row of ``docs``.

    The document with the lowest id in each cluster is kept, and its id becomes the ``class_id``.
    Ties on id are broken by a hash of the text, and null ids sort last. Word comparison ignores
    case and punctuation. Identical texts count once toward document frequencies, so duplicating a
    text does not lower its shingle weights.

    Null text is treated as empty. Texts with no words cluster only with identical texts, and texts
    shorter than a shingle only with texts that have the same words. Rows with the same id and text
    are treated as one document: all get the same result, and each counts toward ``class_size``.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    return _assign_clusters(docs, settings).select(
        "doc.doc_id",
        F.col("class.first.doc_id").alias("class_id"),
        F.col("class.size").alias("class_size"),
        (F.col("doc") == F.col("class.first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return one row per cluster, that of the kept document, with its columns unchanged."""
    duplicates = _assign_clusters(docs, settings).filter("class.size > 1")
    row_counts = stored(
        duplicates.groupBy("doc", F.expr("doc = class.first").alias("kept")).count()
    )
    unique_docs = without(
        docs, document_key(), row_counts.filter("NOT kept OR count > 1").select("doc")
    )
    repeated_keys = row_counts.filter("kept AND count > 1").select("doc")
    if repeated_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name(docs, "key")
    repeated_docs = among(docs, document_key(), repeated_keys).withColumn(
        key_col, document_key()
    )
    return unique_docs.union(repeated_docs.dropDuplicates([key_col]).drop(key_col))


def _assign_clusters(docs: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Return each ``doc`` with ``class``, a struct of its cluster's ``first`` document and ``size``."""
    configure_executors(docs.sparkSession)
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    texts = texts.withColumn("node", F.unhex(F.md5("text")))
    members = stored(
        texts.select("doc", "node", F.octet_length("text").alias("n_bytes"))
    )
    sort_key = F.struct(F.isnull("doc.doc_id"), "doc")
    nodes = stored(
        members.groupBy("node", "n_bytes").agg(
            F.min(sort_key).alias("rank"), F.count("*").alias("n_rows")
        )
    )
    n_texts, n_bytes = nodes.agg(
        F.count("*"), F.sum(F.col("n_bytes") + _ROW_BYTES)
    ).first()
    with shuffle_cleanup(docs.sparkSession):
        vectors = stored(
            compute_shingle_weights(
                texts,
                n_texts,
                n_bytes or 0,
                width=settings.shingle_words,
                min_shared=settings.threshold - _TOLERANCE,
                smoothing=settings.idf_smoothing,
                block_bytes=settings.block_bytes,
                max_fan_out=settings.max_fan_out,
            )
        )

    component = F.coalesce("component", "node")
    nodes = stored(
        nodes.join(_find_similarity_components(vectors, settings), "node", "left")
    )
    cluster_summary = F.struct(
        F.min("rank")["doc"].alias("first"), F.sum("n_rows").alias("size")
    )
    clusters = nodes.groupBy(component.alias("key")).agg(
        cluster_summary.alias("value"), F.count("*").alias("n_rows")
    )
    node_clusters = skewed_lookup_join(
        nodes, component, stored(clusters), "value", F.col("node")
    )
    node_clusters = stored(node_clusters.selectExpr("node AS key", "value", "n_rows"))
    return skewed_lookup_join(
        members, F.col("node"), node_clusters, "class", F.col("doc")
    )


def _find_similarity_components(
    vectors: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Return the ``node`` and connected ``component`` of every text in ``vectors``."""
    schema = "node binary, n_shared bigint, rarity double, bucket bigint"
    bucketed = stored(
        vectors.mapInArrow(
            functools.partial(_assign_lsh_buckets, settings=settings), schema
        )
    )
    pivot = F.min(F.struct("rarity", "node", "n_shared"))
    pivots = bucketed.groupBy(F.col("bucket").alias("key")).agg(
        pivot.alias("value"), F.count("*").alias("n_rows")
    )
    pivots = stored(pivots.filter("n_rows > 1"))
    non_pivots = skewed_lookup_join(
        bucketed, F.col("bucket"), pivots, "pivot", F.col("node")
    )
    non_pivots = stored(non_pivots.filter("node != pivot.node"))

    pair_sides = (
        non_pivots.selectExpr(
            "pivot.node AS group",
            f"{prefix}node",
            f"{prefix}node AS component",
            f"{prefix}n_shared",
        ).withColumn("is_probe", F.lit(bool(prefix)))
        for prefix in ("pivot.", "")
    )
    edges = _verified_links(DataFrame.union(*pair_sides).distinct(), vectors, settings)
    unique_weight = F.col("own_weight")
    total_weight = F.col("total_weight")
    # In any matching pair, the text with less unique weight would also match a text with the same
    # shared shingles and equal unique weight. At least one side must therefore pass this bound.
    passes_bound = total_weight - unique_weight >= (settings.threshold - _TOLERANCE) * (
        total_weight + unique_weight
    )
    singletons = vectors.select(
        "node", F.col("node").alias("component"), passes_bound.alias("may_lead")
    )
    components = stored(merge_components(singletons, connected_components(edges)))

    bucket_members = non_pivots.select("bucket", "node", "n_shared").join(
        components, "node"
    )
    edges = _verified_links(
        _find_unresolved_buckets(stored(bucket_members)), vectors, settings
    )
    return merge_components(components.drop("may_lead"), connected_components(edges))


def _assign_lsh_buckets(
    batches: Iterator[pa.RecordBatch], settings: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles = Ragged.unpack(batch["shingles"], np.uint64)
        weights = Ragged.unpack(batch["weights"], np.float32)
        digests = Ragged.unpack(batch["node"], np.uint64)
        band_keys = np.empty((len(batch), settings.n_bands), np.int64)
        for i, unique_weight in enumerate(batch["own_weight"].to_pylist()):
            row_shingles = shingles.row(i)
            row_weights = weights.row(i)
            if unique_weight:
                # Represent all shingles unique to this text as a single unique element.
                row_shingles = np.append(row_shingles, digests.row(i)[0])
                row_weights = np.append(row_weights, np.float32(unique_weight))
            signature = draw_samples(
                row_shingles, row_weights, settings.n_bands * settings.band_samples
            )
            band_keys[i] = compute_band_keys(signature, settings.n_bands)
        row_indices = np.repeat(np.arange(len(batch)), settings.n_bands)
        exploded = batch.select(["node", "n_shared", "rarity"]).take(row_indices)
        yield exploded.append_column("bucket", pa.array(band_keys.ravel()))


def _find_unresolved_buckets(bucket_members: DataFrame) -> DataFrame:
    """Return the members of buckets that span several clusters, in two comparison groups per bucket.

    Members outside the largest cluster probe all members if they pass the unique-weight bound
    (``may_lead``). Otherwise they probe only the members of the largest cluster that pass it.
    """
    largest_clusters = (
        bucket_members.groupBy("bucket", "component")
        .count()
        .groupBy(F.col("bucket").alias("key"))
        .agg(
            F.max(F.struct("count", "component")).alias("value"),
            F.sum("count").alias("n_rows"),
        )
        .filter("value.count < n_rows")
    )
    is_outside_largest = F.col("component") != F.col("largest.component")
    passes_bound = F.col("may_lead")

    def assign_group(probes_pass_bound: Column, is_probe: bool) -> Column:
        group = F.xxhash64("bucket", probes_pass_bound)
        return F.struct(group.alias("group"), F.lit(is_probe).alias("is_probe"))

    assignments = F.array(
        assign_group(F.lit(True), False),
        F.when(is_outside_largest, assign_group(passes_bound, True)).when(
            passes_bound, assign_group(F.lit(False), False)
        ),
    )
    return (
        skewed_lookup_join(
            bucket_members,
            F.col("bucket"),
            stored(largest_clusters),
            "largest",
            F.col("node"),
        )
        .filter(F.isnotnull("largest"))
        .select("*", F.inline(F.array_compact(assignments)))
    )


def _verified_links(
    members: DataFrame, vectors: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Compare each group's probes with its non-probes and return edges ``a``, ``b`` between components."""
    members = stored(
        members.select("group", "node", "component", "n_shared", "is_probe")
    )
    is_probe = F.col("is_probe")

    def count_tiles(is_on_side: Column) -> Column:
        size = F.sum(F.when(is_on_side, F.col("n_shared") + _ROW_SHINGLES))
        return F.ceil(size / settings.tile_shingles)

    tiling = F.struct(
        count_tiles(is_probe).alias("probes"), count_tiles(~is_probe).alias("others")
    )
    tilings = members.groupBy(F.col("group").alias("key")).agg(
        tiling.alias("value"), F.count("*").alias("n_rows")
    )

    def assign_tiles(count_col: str, is_on_side: Column) -> Column:
        hashed_tile = F.array(F.pmod(F.xxhash64("node"), count_col) + 1)
        return F.explode(
            F.when(is_on_side, hashed_tile).otherwise(F.sequence(F.lit(1), count_col))
        )

    find_edges = functools.partial(
        _find_edges_in_cell, least=settings.threshold - _TOLERANCE
    )
    return (
        skewed_lookup_join(
            members, F.col("group"), stored(tilings), "tiling", F.col("node")
        )
        .filter("tiling.probes > 0 AND tiling.others > 0")
        .join(vectors.select("node", "shingles", "weights", "total_weight"), "node")
        .withColumn("probe_tile", assign_tiles("tiling.probes", is_probe))
        .withColumn("other_tile", assign_tiles("tiling.others", ~is_probe))
        .drop("node", "n_shared", "tiling")
        .groupBy("group", "probe_tile", "other_tile")
        .applyInArrow(lambda cell: find_edges(cell), "a binary, b binary")
    )


def _find_edges_in_cell(cell: pa.Table, least: float) -> pa.Table:
    """Return a spanning forest of the edges between one tile of probes and one tile of non-probes."""
    shingles = Ragged.unpack(cell["shingles"], np.uint64)
    weights = Ragged.unpack(cell["weights"], np.float32)
    vocabulary, vocab_indices = np.unique(shingles.values, return_inverse=True)
    total_weights = cell["total_weight"].to_numpy()
    encoded_components = cell["component"].combine_chunks().dictionary_encode()
    labels = encoded_components.indices.to_numpy().copy()

    sources, targets = [], []
    for probe in np.flatnonzero(cell["is_probe"].to_numpy()):
        probe_vector = np.zeros(len(vocabulary), np.float32)
        probe_vector[Ragged(vocab_indices, shingles.offsets).row(probe)] = weights.row(
            probe
        )
        min_weights = np.minimum(probe_vector[vocab_indices], weights.values)
        intersections = np.add.reduceat(min_weights, shingles.offsets[:-1], dtype=float)
        is_similar = intersections >= least * (
            total_weights + total_weights[probe] - intersections
        )
        matched_labels = np.unique(labels[is_similar & (labels != labels[probe])])
        sources += [labels[probe]] * len(matched_labels)
        targets += matched_labels.tolist()
        labels[np.isin(labels, matched_labels)] = labels[probe]
    a, b = (
        encoded_components.dictionary.take(pa.array(endpoints, pa.int32()))
        for endpoints in (sources, targets)
    )
    return pa.table({"a": a, "b": b})
