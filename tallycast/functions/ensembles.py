"""Vectorized tree ensemble scoring for a batch of rows.

Instead of traversing trees node by node, each leaf is represented by one interval per feature and
assigned one bit in a word. A lookup table per feature gives the bitset of leaves whose interval
contains the value, and ANDing those bitsets leaves one set bit per tree (based on Lucchese et al.,
"QuickScorer", SIGIR 2015).

This module has no imports from the package, so it can be shipped to executors with the tasks.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np

_WORD_BITS = 32
# Lookup table size is quadratic in a block's leaf count; capping it keeps the total size linear.
_BLOCK_LEAVES = 5_000
# Small enough for the (rows x trees) intermediate arrays to fit in the CPU cache.
_CHUNK_ROWS = 512

Tree = Mapping[str, Sequence]
# One tuple per block of trees: (thresholds, bitsets) per feature, leaf values, each tree's last word
# index, and each node's flat index into the leaf values (out of range for internal nodes).
Ensemble = list[
    tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray, np.ndarray]
]


def index_trees(trees: Sequence[Tree], n_features: int) -> Ensemble:
    """Build the lookup tables for trees given in boosting order."""
    max_leaves = max(len(tree["left_child"]) // 2 + 1 for tree in trees)
    block_size = max(1, _BLOCK_LEAVES // max(max_leaves, _WORD_BITS))
    return [
        _index_block(trees[i : i + block_size], n_features)
        for i in range(0, len(trees), block_size)
    ]


def predict(ensemble: Ensemble, inputs: np.ndarray) -> np.ndarray:
    """Return each row's prediction: the sum of its leaf values, accumulated in tree order."""
    predictions = np.empty(len(inputs))
    for chunk in _chunk_slices(len(inputs)):
        for sums, _ in _running_sums(ensemble, inputs[chunk]):
            predictions[chunk] = sums[:, -1]
    return predictions


def absolute_error_by_tree(
    ensemble: Ensemble, inputs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the total absolute error over all rows after each boosting iteration."""
    return sum(
        np.concatenate(
            [
                np.abs(sums - labels[chunk, None]).sum(axis=0)[last_words]
                for sums, last_words in _running_sums(ensemble, inputs[chunk])
            ]
        )
        for chunk in _chunk_slices(len(inputs))
    )


def leaf_sizes(ensemble: Ensemble, inputs: np.ndarray) -> np.ndarray:
    """Count the rows that end at each node, with nodes numbered consecutively across all trees."""
    sizes = []
    for tables, values, _, node_positions in ensemble:
        leaf_indices = (
            _find_leaf_indices(tables, values, inputs[chunk])
            for chunk in _chunk_slices(len(inputs))
        )
        counts = sum(
            np.bincount(indices.ravel(), minlength=values.size + 1)
            for indices in leaf_indices
        )
        sizes.append(counts[node_positions])
    return np.concatenate(sizes)


def predict_recursive(
    ensemble: Ensemble,
    lags: np.ndarray,
    n_steps: np.ndarray,
    context_fn: Callable[[np.ndarray, int], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Forecast recursively, feeding each prediction back as the next step's most recent lag.

    ``context_fn(row_indices, step)`` returns the features that precede the lags. Each step yields
    the indices of the rows that are still active and their predictions.
    """
    row_indices = np.arange(len(lags))
    for step in range(1, n_steps.max(initial=0) + 1):
        is_active = n_steps[row_indices] >= step
        row_indices = row_indices[is_active]
        lags = lags[is_active]
        predictions = predict(
            ensemble, np.column_stack([context_fn(row_indices, step), lags])
        )
        lags = np.column_stack([lags[:, 1:], predictions])
        yield row_indices, predictions


def _chunk_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _CHUNK_ROWS) for start in range(0, n_rows, _CHUNK_ROWS)
    )


def _running_sums(ensemble: Ensemble, inputs: np.ndarray) -> Iterator[tuple]:
    """Yield, per block, each row's cumulative prediction by word and each tree's last word index."""
    carry = 0.0
    for tables, values, last_words, _ in ensemble:
        sums = values.take(_find_leaf_indices(tables, values, inputs))
        sums[:, 0] += carry
        np.cumsum(sums, axis=1, out=sums)
        carry = sums[:, -1]
        yield sums, last_words


def _find_leaf_indices(
    tables: list[tuple], values: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Return the flat index into ``values`` of the leaf reached, for each row and word."""
    leaf_mask = np.full((len(inputs), len(values)), ~np.uint32(0))
    for column, (thresholds, bitsets) in zip(inputs.T, tables):
        leaf_mask &= bitsets.take(thresholds.searchsorted(column), axis=0)
    # A word with no bits set maps to index 32, a padding entry whose value is 0.
    return (
        np.bitwise_count(leaf_mask - np.uint32(1))
        + np.arange(len(values)) * values.shape[1]
    )


def _leaf_bounds(
    tree: Tree, n_features: int
) -> Iterator[tuple[int, float, list, list]]:
    """Yield each leaf's node id, value and per-feature bounds (``low < feature <= high``)."""
    stack = [(0, [-np.inf] * n_features, [np.inf] * n_features)]
    while stack:
        node, low, high = stack.pop()
        if tree["left_child"][node] < 0:
            yield node, tree["leaf_value"][node], low, high
            continue
        feature = tree["split_feature"][node]
        threshold = tree["threshold"][node]
        left_high, right_low = high.copy(), low.copy()
        left_high[feature] = min(high[feature], threshold)
        right_low[feature] = max(low[feature], threshold)
        stack.append((tree["left_child"][node], low, left_high))
        stack.append((tree["right_child"][node], right_low, high))


def _index_block(trees: Sequence[Tree], n_features: int) -> tuple:
    block_leaves, bit_positions, last_words, n_nodes = [], [], [], 0
    for tree in trees:
        leaves = list(_leaf_bounds(tree, n_features))
        start_bit = (last_words[-1] + 1) * _WORD_BITS if last_words else 0
        block_leaves += ((n_nodes + node, *leaf_info) for node, *leaf_info in leaves)
        n_nodes += len(tree["left_child"])
        bit_positions += range(start_bit, start_bit + len(leaves))
        last_words.append(bit_positions[-1] // _WORD_BITS)

    nodes, leaf_values, lows, highs = (np.array(field) for field in zip(*block_leaves))
    words, bits = np.divmod(bit_positions, _WORD_BITS)
    values = np.zeros((words[-1] + 1, _WORD_BITS + 1))
    values[words, bits] = leaf_values
    tables = [
        _index_input(low, high, words, bits) for low, high in zip(lows.T, highs.T)
    ]
    node_positions = np.full(n_nodes, values.size)
    node_positions[nodes] = np.ravel_multi_index((words, bits), values.shape)
    return tables, values, np.array(last_words), node_positions


def _index_input(
    low: np.ndarray, high: np.ndarray, words: np.ndarray, bits: np.ndarray
) -> tuple:
    """Return one feature's sorted thresholds and the bitset of reachable leaves for each bin."""
    thresholds = np.unique(np.concatenate([low, high]))
    thresholds = thresholds[np.isfinite(thresholds)]
    bitmasks = np.where(low < high, 1 << bits, 0).astype(np.uint32)
    toggles = np.zeros((len(thresholds) + 2, words[-1] + 1), dtype=np.uint32)
    np.bitwise_xor.at(toggles, (thresholds.searchsorted(low, "right"), words), bitmasks)
    np.bitwise_xor.at(toggles, (thresholds.searchsorted(high) + 1, words), bitmasks)
    return thresholds, np.bitwise_xor.accumulate(toggles[:-1], axis=0)
