"""Connected components, each labelled with its smallest node id."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.llm.frames import Materializer
from stopwise.operators.joins import ROWS_PER_TASK, lookup


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Reduce edges from a ``node`` to a smaller ``parent`` to one edge per node, to its root.

    Roots have no output row. In each iteration a node takes its smallest neighbour as its parent,
    its other edges are rewired to their endpoints' parents, and it is then linked to its grandparent
    (pointer jumping). The iteration count is logarithmic in the longest path, and no task has to
    hold an entire component.
    """
    edges = materialize(edges.distinct())
    # The edge count never grows, so skew handling is only needed if a hot key could overload a task.
    join = (
        lookup
        if edges.count() > ROWS_PER_TASK
        else lambda a, b, key: a.join(b, key, "left")
    )

    min_parent = F.col("adopted")
    grandparent = F.coalesce("above", "parent")
    is_tree_edge = F.col("parent") == min_parent
    node = (
        F.when(is_tree_edge, F.col("node"))
        .otherwise(F.greatest(min_parent, grandparent))
        .alias("node")
    )
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("adopted"))
        )
        updated_edges = materialize(
            join(
                join(edges, parents, "node"), parents.toDF("parent", "above"), "parent"
            )
            .groupBy(node, F.least(min_parent, grandparent).alias("parent"))
            .agg(F.max(~is_tree_edge | F.isnotnull("above")).alias("changed"))
        )
        if not updated_edges.filter("changed").count():
            return edges
        edges = updated_edges.filter("node != parent").drop("changed")


def local_connected_components(
    n: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute components in memory within a task, returning the root of nodes 0 to ``n - 1``."""
    roots = np.arange(n)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots
