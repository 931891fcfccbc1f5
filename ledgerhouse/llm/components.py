"""Connected components, computed within a task to prune edges before a shuffle, and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.network.groups import connected_components
from ledgerhouse.operators.skew import prepare_skew_join_lookup
from ledgerhouse.sources.scratch import materialize


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the union-find roots after adding edges (`src[i]`, `dst[i]`). A root is its component's lowest index."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label `nodes` (node, first_id) with their component's `leader` and `component_id`, given `edges` (a, b).

    `component_id` is the minimum `first_id` in the component, and is null only if every `first_id` in it is null.
    """
    with_leaders = nodes.join(connected_components(edges), "node", "left")
    members = materialize(
        with_leaders.selectExpr("node", "first_id", "coalesce(leader, node) AS leader")
    )
    component_ids = members.groupBy("leader").agg(
        F.min("first_id").alias("component_id")
    )
    return members.join(prepare_skew_join_lookup(component_ids), "leader").select(
        "node", "leader", "component_id"
    )
