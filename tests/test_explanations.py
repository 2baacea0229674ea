"""Tests of SHAP values against brute force and forecast reconciliation against a dense solver."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tallycast.columns import MODEL_INPUTS, SERIES_KEYS
from tallycast.functions import shapley
from tallycast.operators.coherence import with_reconciled_values
from tallycast.plans.features_sql import TRAINING_ROWS_SQL
from tallycast.plans.forecasts import explain_forecasts
from tallycast.plans.forecasts_sql import FORECAST_PROVINCES_SQL
from tests.compare import run_sql

# One boolean membership mask for each of the 512 subsets of the 9 features.
FEATURE_SUBSET_MASKS = (np.arange(512)[:, None] >> np.arange(9) & 1).astype(bool)


def compute_expected_outputs(
    tree: dict, row: np.ndarray, background: np.ndarray, node: int = 0
):
    """Traverse the tree to compute its expected output conditioned on each feature subset."""
    if tree["left_child"][node] < 0:
        return np.full(512, float(tree["leaf_value"][node]))
    feature_index = tree["split_feature"][node]
    threshold = tree["threshold"][node]
    goes_left = background[:, feature_index] <= threshold
    left = compute_expected_outputs(
        tree, row, background[goes_left], tree["left_child"][node]
    )
    right = compute_expected_outputs(
        tree, row, background[~goes_left], tree["right_child"][node]
    )
    left_weight = goes_left.mean() if len(background) else 0.5
    left_weight = np.where(
        FEATURE_SUBSET_MASKS[:, feature_index],
        row[feature_index] <= threshold,
        left_weight,
    )
    return left_weight * left + (1 - left_weight) * right


def reference_shap_values(
    trees: list[dict], row: np.ndarray, background: np.ndarray
) -> tuple:
    outputs = sum(compute_expected_outputs(tree, row, background) for tree in trees)
    shap_values = []
    for feature_index in range(9):
        without_feature = np.flatnonzero(~FEATURE_SUBSET_MASKS[:, feature_index])
        weights = [
            1 / (9 * math.comb(8, size))
            for size in FEATURE_SUBSET_MASKS[without_feature].sum(axis=1)
        ]
        shap_values.append(
            (outputs[without_feature + (1 << feature_index)] - outputs[without_feature])
            @ weights
        )
    return outputs[0], shap_values


def test_shap_handles_paths_with_all_features_and_zero_cover():
    rng = np.random.default_rng(0)
    # A chain of 20 splits, each with a leaf as its left child.
    tree = {
        "split_feature": [n % 9 for n in range(20)] + [-1] * 21,
        "threshold": list(rng.integers(3, size=41)),
        "left_child": [*range(21, 41), *[-1] * 21],
        "right_child": [*range(1, 21), *[-1] * 21],
        "leaf_value": list(rng.normal(size=41)),
    }
    rows = rng.integers(1, 9, size=(20, 9))
    background = rng.integers(5, size=(30, 9))
    leaf_cover = np.zeros(41, int)
    for row in background:
        left_splits = (n for n in range(20) if row[n % 9] <= tree["threshold"][n])
        leaf_cover[21 + next(left_splits, -1)] += 1
    assert leaf_cover[20] == leaf_cover[40] == 0

    leaves = list(shapley.weighted_leaves(tree, leaf_cover))
    base_values, shap_values = zip(
        *(reference_shap_values([tree], row, background) for row in rows)
    )
    np.testing.assert_allclose(shapley.expected_output(leaves), base_values)
    np.testing.assert_allclose(
        shapley.contributions(leaves, rows.T).T, shap_values, atol=1e-12
    )


def test_contributions_sum_to_forecast_and_match_reference_shap(spark, data_dir):
    explanations = explain_forecasts(spark, data_dir).toPandas().sort_values("slot")
    totals = explanations.groupby([*SERIES_KEYS, "raw", "base"]).contribution.agg(
        ["sum", "size"]
    )
    first_steps = (
        run_sql(FORECAST_PROVINCES_SQL, data_dir).to_pandas().query("step == 1")
    )
    joined = totals.reset_index().merge(
        first_steps, "outer", list(SERIES_KEYS), validate="one_to_one"
    )
    assert (joined["size"] == 9).all()
    np.testing.assert_allclose(joined.raw_x, joined.raw_y, equal_nan=False)
    np.testing.assert_allclose(joined.base + joined["sum"], joined.raw_y, atol=1e-6)

    training = run_sql(TRAINING_ROWS_SQL, data_dir).to_pandas().groupby("metric")
    trees = run_sql("FROM model_trees", data_dir).to_pandas().groupby("metric")
    for (metric, *_), rows in list(explanations.groupby(list(SERIES_KEYS)))[
        :: len(joined) // 6
    ]:
        metric_trees = trees.get_group(metric).to_dict("records")
        background = training.get_group(metric)[list(MODEL_INPUTS)].to_numpy()
        base_value, shap_values = reference_shap_values(
            metric_trees, rows.input_value.to_numpy(), background
        )
        np.testing.assert_allclose(rows.base, base_value)
        np.testing.assert_allclose(rows.contribution, shap_values, atol=1e-6)


def test_reconciled_values_match_dense_constrained_least_squares(spark, no_broadcasts):
    rng = np.random.default_rng(0)
    groups = {"large": [True] + [False] * 40, "pair": [True, False], "total": [True]}
    groups["parts"] = [False] * 3
    rows = pd.DataFrame(
        [(g, x) for g in groups for x in groups[g]], columns=["group", "is_total"]
    )
    rows = rows.assign(
        n=rows.index, raw=rng.normal(0, 50, 47), size=rng.uniform(1, 900, 47)
    )
    reconciled_df = with_reconciled_values(
        spark.createDataFrame(rows), ["group"], F.col("is_total"), F.col("size"), ["n"]
    )

    signs = np.where(rows.is_total, -1, 1)
    constraints = np.array([(rows.group == name) * signs for name in ("large", "pair")])
    kkt_matrix = np.block(
        [[np.diag(1 / rows["size"]), constraints.T], [constraints, np.zeros((2, 2))]]
    )
    expected = np.linalg.solve(kkt_matrix, [*(rows.raw / rows["size"]), 0, 0])[:-2]
    np.testing.assert_allclose(
        reconciled_df.toPandas().sort_values("n").adjusted, expected
    )
