"""Attribute predictions to model inputs using Shapley values."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.columns import MODEL_INPUTS
from tallycast.functions import shapley
from tallycast.operators.scoring import Models
from tallycast.sources.workers import configure_executors


def explain_predictions(
    df: DataFrame, models: Models, background: DataFrame
) -> DataFrame:
    """Return ``input_value``, ``raw``, ``base`` and ``contribution`` per input row and ``slot``.

    ``raw`` is the model output, and ``base`` is its mean output over the ``background`` rows.
    The contributions are the inputs' Shapley values, which sum to ``raw - base``.

    The background data is read once and aggregated to a count per leaf, so the broadcast size
    depends only on the models, and ``df`` is not shuffled.
    """
    spark = df.sparkSession
    configure_executors(spark)
    broadcast_leaves = spark.sparkContext.broadcast(
        _weighted_leaves(models, background)
    )

    @F.arrow_udf("struct<base: double, contributions: array<double>>")
    def explain(model_names: pa.Array, *columns: pa.Array) -> pa.Array:
        inputs = np.array(columns, float)
        encoded_names = model_names.dictionary_encode()
        base_values = np.zeros(len(model_names))
        contributions = np.zeros(inputs.shape)
        for model_idx, name in enumerate(encoded_names.dictionary.to_pylist()):
            leaves = broadcast_leaves.value[name]
            mask = encoded_names.indices.to_numpy() == model_idx
            base_values[mask] = shapley.expected_output(leaves)
            contributions[:, mask] = shapley.contributions(
                leaves, inputs.compress(mask, axis=1)
            )
        row_contributions = pa.FixedSizeListArray.from_arrays(
            contributions.T.ravel(), len(columns)
        )
        fields = {
            "base": base_values,
            "contributions": row_contributions.cast(pa.list_(pa.float64())),
        }
        return pa.record_batch(fields).to_struct_array()

    explanation = explain.asNondeterministic()(models.name(), *MODEL_INPUTS)
    input_values = F.array(*(F.col(name).cast("double") for name in MODEL_INPUTS))
    contribution = F.col("explained.contributions")[F.col("slot")]
    return (
        df.withColumns({"raw": models.prediction(), "explained": explanation})
        .select("*", F.posexplode(input_values).alias("slot", "input_value"))
        .withColumns({"base": F.col("explained.base"), "contribution": contribution})
        .drop("explained")
    )


def _weighted_leaves(
    models: Models, background: DataFrame
) -> dict[str, list[shapley.Leaf]]:
    leaf_counts = {
        (row.model, row.node): row.n_rows
        for row in models.leaf_sizes(background).collect()
    }
    leaves = {name: [] for name in models.names}
    for name, trees in models.trees.items():
        node_ids = itertools.count()
        for tree in trees:
            node_counts = [
                leaf_counts.get((name, next(node_ids)), 0) for _ in tree["left_child"]
            ]
            leaves[name] += shapley.weighted_leaves(tree, node_counts)
    return leaves
