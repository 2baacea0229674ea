"""Tests that bitset-based ensemble scoring matches node-by-node tree traversal."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallycast.functions import ensembles

N_INPUTS = 4


def make_random_tree(rng: random.Random, n_leaves: int) -> dict:
    """Build a random tree with repeated thresholds, so that some leaves are unreachable."""
    n_nodes = 2 * n_leaves - 1
    tree = {
        "split_feature": [rng.randrange(N_INPUTS) for _ in range(n_nodes)],
        "threshold": [rng.randint(-6, 6) / 2 for _ in range(n_nodes)],
        "left_child": [-1] * n_nodes,
        "right_child": [-1] * n_nodes,
        "leaf_value": [rng.uniform(-1, 1) for _ in range(n_nodes)],
    }
    leaves = [0]
    for child in range(n_nodes - 1, 0, -2):
        parent = leaves.pop(rng.randrange(len(leaves)))
        tree["left_child"][parent], tree["right_child"][parent] = child, child - 1
        leaves += [child, child - 1]
    return tree


def reference_predict(trees: list[dict], row) -> float:
    total = 0.0
    for tree in trees:
        node = 0
        while tree["left_child"][node] >= 0:
            goes_left = row[tree["split_feature"][node]] <= tree["threshold"][node]
            node = tree["left_child" if goes_left else "right_child"][node]
        total += tree["leaf_value"][node]
    return total


def make_random_case(
    seed: int, leaf_counts: list[int], n_rows: int
) -> tuple[list[dict], np.ndarray]:
    rng = random.Random(seed)
    inputs = np.random.default_rng(seed).integers(-8, 9, (n_rows, N_INPUTS)) / 2
    return [make_random_tree(rng, n_leaves) for n_leaves in leaf_counts], inputs


@settings(deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.lists(st.sampled_from([1, 2, 31, 32, 33, 64, 100]), min_size=1),
)
def test_prediction_exactly_matches_sum_in_tree_order(seed, leaf_counts):
    trees, inputs = make_random_case(seed, leaf_counts, 30)
    predictions = ensembles.predict(ensembles.index_trees(trees, N_INPUTS), inputs)
    assert predictions.tolist() == [reference_predict(trees, row) for row in inputs]


def test_sums_accumulate_across_tree_blocks_and_row_chunks():
    trees, inputs = make_random_case(1, [70, 1, 5] * 60, 1100)
    ensemble = ensembles.index_trees(trees, N_INPUTS)
    assert len(ensemble) > 1
    assert ensembles.predict(ensemble, inputs).tolist() == [
        reference_predict(trees, row) for row in inputs
    ]

    targets = inputs.sum(axis=1)
    staged_predictions = np.cumsum(
        [[reference_predict([tree], row) for tree in trees] for row in inputs], axis=1
    )
    np.testing.assert_allclose(
        ensembles.absolute_error_by_tree(ensemble, inputs, targets),
        np.abs(staged_predictions - targets[:, None]).sum(axis=0),
    )


def test_recursive_prediction_respects_per_row_horizon():
    trees, inputs = make_random_case(2, [8] * 5, 4)
    lags = inputs[:, 1:]
    n_steps = np.array([3, 0, 1, 6])
    forecasts = [[] for _ in lags]
    steps = ensembles.predict_recursive(
        ensembles.index_trees(trees, N_INPUTS),
        lags,
        n_steps,
        lambda rows, step: rows - step,
    )
    for rows, predictions in steps:
        for row, prediction in zip(rows, predictions):
            forecasts[row].append(prediction)

    for row, forecast in enumerate(forecasts):
        values = list(lags[row])
        for step in range(1, n_steps[row] + 1):
            values.append(reference_predict(trees, [row - step, *values[-3:]]))
        assert forecast == values[3:]
