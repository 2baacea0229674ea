"""Score DataFrames with tree ensemble models.

Rows are scored in Arrow batches within their existing partitions, so no metric or region is
shuffled to a single task.
"""

import enum
import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.columns import LAG_COLUMNS, MODEL_INPUTS
from tallycast.functions import ensembles
from tallycast.sources.inputs import NODE_TYPES
from tallycast.sources.scratch import materialize

# Pickle the scoring code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(ensembles)

# Model size depends on hyperparameters, not data volume: 300 trees have about 19,000 nodes.
MAX_NODES = 1_000_000


class InputLayout(enum.Enum):
    """The three features that a forecast passes between the outbreak code and the lags."""

    # The feature order used in training.
    ALIGNED = ("region_enc", "month", "week")
    # The feature order of the published country forecast: month and week are one position early.
    SHIFTED = ("month", "week", "seed_week")


class Models:
    """One tree ensemble per value of the ``by`` columns, broadcast to the executors."""

    def __init__(self, trees: DataFrame, by: Sequence[str] = ("metric",)):
        n_nodes = trees.agg(F.sum(F.size("left_child"))).first()[0] or 0
        if n_nodes > MAX_NODES:
            raise ValueError(
                f"models of {n_nodes} nodes exceed the limit of {MAX_NODES}"
            )
        self.by = tuple(by)
        tree_table = trees.select(
            self.name().alias("model"), "tree_no", *NODE_TYPES
        ).toArrow()
        sorted_trees = tree_table.sort_by(
            [("model", "ascending"), ("tree_no", "ascending")]
        ).to_pylist()
        trees_by_model = itertools.groupby(sorted_trees, lambda tree: tree["model"])
        self.trees = {name: list(model_trees) for name, model_trees in trees_by_model}
        indexed_ensembles = {
            name: ensembles.index_trees(model_trees, len(MODEL_INPUTS))
            for name, model_trees in self.trees.items()
        }
        self.names = tuple(indexed_ensembles)
        self._broadcast = trees.sparkSession.sparkContext.broadcast(indexed_ensembles)

    def require(self, names: Iterable[str]) -> "Models":
        """Raise ``LookupError`` on the driver, rather than in a task, if any named model is missing."""
        missing = [name for name in names if name not in self.names]
        if missing:
            raise LookupError(f"no model for {', '.join(missing)}")
        return self

    def covers(self) -> Column:
        """Return a boolean column that is true for rows that have a model."""
        return self.name().isin(*self.names)

    def prediction(self) -> Column:
        """Return each row's prediction from its nine features, or null if it has no model."""
        split_by_model = self._splitter(skip_missing=True)

        @F.arrow_udf("double")
        def predict(model_names: pa.Array, *columns: pa.Array) -> pa.Array:
            features = np.column_stack(columns)
            predictions = np.zeros(len(model_names))
            null_mask = np.ones(len(model_names), dtype=bool)
            for ensemble, indices in split_by_model(model_names):
                predictions[indices], null_mask[indices] = (
                    ensembles.predict(ensemble, features[indices]),
                    False,
                )
            return pa.array(predictions, mask=null_mask)

        return _mark_nondeterministic(predict)(self.name(), *MODEL_INPUTS)

    def path(
        self, n_steps: Column, layout: InputLayout, only_last: bool = False
    ) -> Column:
        """Forecast ``n_steps`` days from a seed, unrounded, feeding each prediction back as a lag."""
        split_by_model = self._splitter()
        feature_names = layout.value

        def make_context_fn(
            seed_dates: np.ndarray, region_codes: np.ndarray
        ) -> Callable:
            seed_weeks = pc.iso_week(seed_dates).to_numpy()

            def build_context(indices: np.ndarray, step: int) -> np.ndarray:
                dates = pa.array(seed_dates[indices] + step)
                features = {
                    "region_enc": region_codes[indices],
                    "seed_week": seed_weeks[indices],
                    "month": pc.month(dates),
                    "week": pc.iso_week(dates),
                }
                return np.column_stack(
                    [
                        np.zeros(len(indices)),
                        *(features[name] for name in feature_names),
                    ]
                )

            return build_context

        @F.arrow_udf("array<double>")
        def forecast(model_names: pa.Array, *columns: pa.Array) -> pa.Array:
            steps, seed_dates, region_codes, *lag_columns = map(np.asarray, columns)
            lags = np.column_stack(lag_columns)
            offsets = np.concatenate(
                [[0], np.cumsum(steps > 0 if only_last else steps)]
            )
            paths = np.empty(offsets[-1])
            for ensemble, indices in split_by_model(model_names):
                context_fn = make_context_fn(seed_dates[indices], region_codes[indices])
                daily_results = ensembles.predict_recursive(
                    ensemble, lags[indices], steps[indices], context_fn
                )
                for day, (active_rows, predictions) in enumerate(daily_results):
                    paths[offsets[indices[active_rows]] + (0 if only_last else day)] = (
                        predictions
                    )
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), paths)

        return _mark_nondeterministic(forecast)(
            self.name(), n_steps, "seed_date", "region_enc", *LAG_COLUMNS
        )

    def error_sums(self, df: DataFrame) -> DataFrame:
        """Return ``n_rows`` and the summed absolute ``errors`` after each tree, per batch and model.

        Aggregating within the task avoids shuffling the rows-by-trees prediction matrix.
        """
        split_by_model, by = self._splitter(), self.by

        def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                features = np.column_stack([batch[name] for name in MODEL_INPUTS])
                actual = batch["value"].to_numpy()
                for ensemble, indices in split_by_model(batch["model"]):
                    errors = ensembles.absolute_error_by_tree(
                        ensemble, features[indices], actual[indices]
                    )
                    key = {name: batch[name].take(indices[:1]) for name in by}
                    yield pa.record_batch(
                        {**key, "n_rows": [len(indices)], "errors": [errors]}
                    )

        schema = f"{df.select(*by).schema.toDDL()}, n_rows bigint, errors array<double>"
        input_df = df.select(*by, self.name().alias("model"), *MODEL_INPUTS, "value")
        return input_df.mapInArrow(sum_errors, schema)

    def leaf_sizes(self, df: DataFrame) -> DataFrame:
        """Count ``n_rows`` per ``model`` and leaf ``node``. Nodes are numbered across a model's trees."""
        split_by_model = self._splitter()

        def count_leaf_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = {}
            for batch in batches:
                features = np.column_stack([batch[name] for name in MODEL_INPUTS])
                for ensemble, indices in split_by_model(batch["model"]):
                    name = batch["model"][indices[0]].as_py()
                    sizes = ensembles.leaf_sizes(ensemble, features[indices])
                    totals[name] = totals.get(name, 0) + sizes
            for name, sizes in totals.items():
                nodes = np.flatnonzero(sizes)
                model_names = pa.repeat(name, len(nodes))
                yield pa.record_batch(
                    {"model": model_names, "node": nodes, "n_rows": sizes[nodes]}
                )

        input_df = df.select(self.name().alias("model"), *MODEL_INPUTS)
        partial_counts = input_df.mapInArrow(
            count_leaf_rows, "model string, node bigint, n_rows bigint"
        )
        return partial_counts.groupBy("model", "node").agg(
            F.sum("n_rows").alias("n_rows")
        )

    def name(self) -> Column:
        """Return the name of each row's model."""
        return _model_name(self.by)

    def _splitter(self, skip_missing: bool = False) -> Callable:
        """Return an executor-side function that yields ``(ensemble, row indices)`` per model in a batch."""
        broadcast = self._broadcast

        def split_by_model(model_names: pa.Array) -> Iterator[tuple]:
            encoded = model_names.dictionary_encode()
            model_ids = encoded.indices.to_numpy()
            for model_id, name in enumerate(encoded.dictionary.to_pylist()):
                if name in broadcast.value:
                    yield broadcast.value[name], np.flatnonzero(model_ids == model_id)
                elif not skip_missing:
                    raise LookupError(f"no model for {name}")

        return split_by_model


def iter_model_batches(trees: DataFrame, by: Sequence[str]) -> Iterator[Models]:
    """Yield the models in batches small enough to broadcast. Always yields at least one batch."""
    model_sizes = trees.groupBy(_model_name(by)).agg(F.sum(F.size("left_child")))
    batch_names, remaining_capacity = [], MAX_NODES
    for name, n_nodes in model_sizes.toLocalIterator():
        if batch_names and n_nodes > remaining_capacity:
            yield Models(trees.filter(_model_name(by).isin(batch_names)), by)
            batch_names, remaining_capacity = [], MAX_NODES
        batch_names.append(name)
        remaining_capacity -= n_nodes
    yield Models(trees.filter(_model_name(by).isin(batch_names)), by)


def with_predictions(df: DataFrame, trees: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``prediction``, applying one batch of models at a time. Rows without a model get null."""
    model_batches = iter_model_batches(trees, by)
    df = df.withColumn("prediction", next(model_batches).prediction())
    for models in model_batches:
        prediction = F.coalesce("prediction", models.prediction())
        df = materialize(df).withColumn("prediction", prediction)
    return df


def _model_name(by: Sequence[str]) -> Column:
    return F.concat_ws("/", *(F.col(name).cast("string") for name in by))


def _mark_nondeterministic(udf: Callable) -> Callable:
    """Prevent Spark from duplicating the UDF in a pushed-down filter, which would score rows twice."""
    return udf.asNondeterministic()
