"""Exact Shapley values of a tree ensemble for a batch of rows (Lundberg et al., 2020).

Given a subset of known features, a leaf contributes its value times one factor per feature on its
decision path. For a known feature the factor is 1 if the row satisfies the split conditions and 0
if not; for an unknown feature it is the fraction of training rows that satisfy them. The Shapley
values of this product are polynomial integrals, which Gauss-Legendre quadrature evaluates exactly
with a few points. They depend only on which conditions a row satisfies, so they are precomputed for
each leaf and bit pattern and then looked up per row.
"""

import functools
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tallycast.functions.ensembles import Tree


class Leaf(NamedTuple):
    """A leaf value and the split conditions on its decision path.

    For each feature index in ``slots``, the condition is ``low < feature <= high`` and ``share`` is
    the fraction of training rows that satisfy it.
    """

    value: float
    slots: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray


def weighted_leaves(tree: Tree, leaf_sizes: Sequence[int]) -> Iterator[Leaf]:
    """Yield a tree's leaves, weighted using the number of training rows that end at each node.

    If no rows reach a node, its children are weighted equally.
    """
    children = list(zip(tree["left_child"], tree["right_child"]))
    bfs_order, sizes = [0], list(leaf_sizes)
    for node in bfs_order:
        bfs_order += (child for child in children[node] if child >= 0)
    for node in reversed(bfs_order):
        sizes[node] += sum(sizes[child] for child in children[node] if child >= 0)

    paths = {0: {}}
    for node in bfs_order:
        path, (left, right) = paths.pop(node), children[node]
        if left < 0:
            conditions = np.reshape(list(path.values()), (-1, 3)).T
            yield Leaf(tree["leaf_value"][node], np.array(list(path), int), *conditions)
            continue
        feature = tree["split_feature"][node]
        threshold = tree["threshold"][node]
        low, high, fraction = path.get(feature, (-math.inf, math.inf, 1.0))
        left_fraction = sizes[left] / sizes[node] if sizes[node] else 0.5
        paths[left] = path | {
            feature: (low, min(high, threshold), fraction * left_fraction)
        }
        paths[right] = path | {
            feature: (max(low, threshold), high, fraction * (1 - left_fraction))
        }


def expected_output(leaves: Sequence[Leaf]) -> float:
    """Return the SHAP base value: the ensemble's expected output with no features known."""
    return math.fsum(leaf.value * leaf.share.prod() for leaf in leaves)


def contributions(leaves: Sequence[Leaf], inputs: np.ndarray) -> np.ndarray:
    """Compute each feature's Shapley value. Input and output have shape (n_features, n_rows)."""
    shap_values = np.zeros(inputs.shape)
    for leaf in (leaf for leaf in leaves if len(leaf.slots)):
        path_inputs = inputs[leaf.slots]
        in_bounds = (path_inputs > leaf.low[:, None]) & (
            path_inputs <= leaf.high[:, None]
        )
        patterns = sum(mask * np.uint16(1 << bit) for bit, mask in enumerate(in_bounds))
        for feature, shap_by_pattern in zip(leaf.slots, _build_shapley_table(leaf)):
            shap_values[feature] += shap_by_pattern.take(patterns)
    return shap_values


def _build_shapley_table(leaf: Leaf) -> np.ndarray:
    """Compute the leaf's contribution to each path feature's Shapley value, per bit pattern."""
    patterns, points, weights = _patterns_and_quadrature(len(leaf.slots))
    factors = leaf.share + points[:, None, None] * (patterns - leaf.share)
    # A factor is 0 only when the feature's marginal contribution is 0, so any divisor works there.
    leave_one_out = factors.prod(axis=2, keepdims=True) / np.where(
        factors > 0, factors, 1
    )
    return (
        leaf.value
        * (patterns - leaf.share)
        * np.einsum("p,pij->ij", weights, leave_one_out)
    ).T


@functools.cache
def _patterns_and_quadrature(
    n_inputs: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points, weights = np.polynomial.legendre.leggauss(math.ceil(n_inputs / 2))
    patterns = np.arange(1 << n_inputs)[:, None] >> np.arange(n_inputs) & 1
    return patterns, (points + 1) / 2, weights / 2
