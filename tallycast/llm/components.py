"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.rows import skewed_lookup_join
from tallycast.sources.scratch import stored

# Star graphs, the usual shape of a duplicate cluster, collapse in two steps under a fixed node
# ordering. Long chains shrink by a constant factor only when the ordering changes.
_STEPS_PER_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node in ``a`` and ``b``, ignoring self-loops.

    A component's id is one of its nodes. Each step maps every node to the minimum of itself and its
    neighbours under a random ordering, which converges in a logarithmic number of steps. Every step
    is materialised to truncate lineage, so losing an executor recomputes at most one step.
    """
    edges = stored(edges.select("a", "b").filter("a != b"))
    assignments = None
    for step in itertools.count():
        symmetric_edges = edges.union(edges.select("b", "a"))
        seed = F.lit(step // _STEPS_PER_ORDER)
        sort_keys = (
            F.struct(F.xxhash64(seed, name), F.col(name).alias("node")) for name in "ab"
        )
        labels = stored(
            symmetric_edges.groupBy(F.col("a").alias("key")).agg(
                F.min(F.least(*sort_keys))["node"].alias("value"),
                F.count("*").alias("n_rows"),
            )
        )
        merges = labels.selectExpr("key AS node", "value AS component")
        assignments = (
            merges
            if assignments is None
            else stored(merge_components(assignments, merges))
        )
        edges = skewed_lookup_join(
            edges, F.col("a"), labels, "new_a", spread_by=F.col("b")
        )
        edges = skewed_lookup_join(
            edges, F.col("b"), labels, "new_b", spread_by=F.col("a")
        )
        contracted = edges.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = stored(contracted.filter("a != b").distinct())
        if edges.isEmpty():
            return assignments


def merge_components(assignments: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel each ``component`` in ``assignments`` that appears as a ``node`` in ``merges``."""
    sizes = assignments.groupBy(F.col("component").alias("key")).agg(
        F.count("*").alias("n_rows")
    )
    mapping = stored(
        sizes.join(merges.selectExpr("node AS key", "component AS value"), "key")
    )
    joined = skewed_lookup_join(
        assignments, F.col("component"), mapping, "merged", F.col("node")
    )
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )
