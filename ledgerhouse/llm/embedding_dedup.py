"""Find near-duplicate embeddings as connected components of an NN-descent graph thresholded on cosine similarity.

A component is *dense* if it has a neighbour list that is saturated even at the maximum size. Its links are counted
exactly by blockwise comparison, without materializing an edge list. Its *core* members, those within half the
threshold angle of its centre, are all linked to each other, so only pairs involving a non-core (*rim*) member need
to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from ledgerhouse.errors import LowRecallError
from ledgerhouse.llm.components import label_components
from ledgerhouse.llm.corpus import read_table
from ledgerhouse.llm.nn_descent import (
    NNDescentConfig,
    NeighbourGraph,
    cosine_similarities,
    dot_product,
    iter_pools,
    partition_by_pool,
    flag_core_members,
)
from ledgerhouse.llm.runtime import map_batches, store
from ledgerhouse.operators.skew import regroupable, prepare_skew_join_lookup


def _count_in_blocks(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for pool in iter_pools(batches):
        pair_mask = (pool["against"][:, None] == pool["block"]) & (
            pool["node"][:, None] != pool["node"]
        )
        is_linked = pair_mask & (
            cosine_similarities(pool["vector"], pool["vector"]) >= threshold
        )
        yield pa.record_batch(
            {"node": pool["node"], "linked": is_linked @ pool["copies"]}
        )


def _count_group_links(dense_nodes: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Return partial counts (node, linked) that sum to each member's exact number of links to other nodes' vectors."""
    members = store(flag_core_members(dense_nodes, ["leader"], config.threshold))
    component_sizes = members.groupBy("leader").agg(
        expr(f"ceil(count_if(NOT in_core) / {config.max_pool}) AS rim_blocks"),
        expr(f"ceil(count_if(in_core) / {config.max_pool}) AS core_blocks"),
        expr("sum(if(in_core, copies, 0)) AS core_copies"),
    )
    members = members.join(prepare_skew_join_lookup(component_sizes), "leader")
    block = "if(in_core, rim_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), rim_blocks))"
    target_blocks = "sequence(0L, rim_blocks + if(in_core, 0, core_blocks) - 1)"
    pools = (
        members.filter("rim_blocks > 0")
        .selectExpr(
            "leader",
            "node",
            "copies",
            "vector",
            f"{block} AS block",
            f"explode({target_blocks}) AS against",
        )
        .selectExpr(
            "*",
            "xxhash64(leader, least(block, against), greatest(block, against)) AS pool",
        )
    )
    count_links = partial(_count_in_blocks, threshold=config.threshold)
    core_counts = members.filter("in_core").selectExpr(
        "node", "core_copies - copies AS linked"
    )
    return map_batches(
        partition_by_pool(pools), count_links, "node long, linked long"
    ).union(core_counts)


def cluster_embeddings(
    embeddings: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Return `n_links`, `component_id`, the `kept` flag and `audited_recall` for each (vec_id, embedding) row.

    Cosine similarity is computed in double precision, and pairs below the threshold are never linked. A component's
    id is its smallest `vec_id`, and that row is marked `kept`. Identical vectors are deduplicated into one node, so
    any number of exact duplicates is supported.

    Vectors that are null, empty or zero, or have a null or non-finite element or norm, have no links. Vectors of
    different dimensions are never linked. Duplicate rows count as ordinary exact duplicates. Rows with a null id are
    linked too, but are kept only if every id in their component is null. Other columns are ignored, and empty input
    produces empty output.

    `audited_recall` is null if no links were audited. Raises `LowRecallError` if it is below `config.min_recall`.
    """
    vectors = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")
    nodes = store(
        vectors.groupBy("vector")
        .agg(expr("count(*) AS copies"), expr("min(vec_id) AS first_id"))
        .selectExpr("*", f"sqrt({dot_product('vector', 'vector')}) AS norm")
        .filter("norm > 0 AND norm < double('infinity')")
        .sortWithinPartitions("first_id")
        .withColumn("node", monotonically_increasing_id())
    )
    graph = NeighbourGraph(nodes, config)
    if graph.recall is not None and graph.recall < config.min_recall:
        raise LowRecallError(
            f"the audited recall is {graph.recall:.3f}, below {config.min_recall}; allow more attempts"
        )
    labelled = store(
        nodes.join(
            label_components(nodes.select("node", "first_id"), graph.spanning_links()),
            "node",
        )
    )

    saturated = graph.lists.filter(col("n_links") >= config.max_neighbours).join(
        labelled, "node"
    )
    dense_nodes = store(
        labelled.join(
            prepare_skew_join_lookup(saturated.select("leader").distinct()),
            "leader",
            "left_semi",
        )
    )
    sparse_counts = (
        graph.listed_links()
        .join(dense_nodes, "node", "left_anti")
        .join(nodes.selectExpr("node AS other", "copies AS linked"), "other")
        .select("node", "linked")
    )
    link_counts = (
        regroupable(
            sparse_counts.union(_count_group_links(dense_nodes, config)), "node"
        )
        .groupBy("node")
        .sum("linked")
    )
    results = labelled.join(
        link_counts.toDF("node", "linked"), "node", "left"
    ).selectExpr(
        "vector", "copies - 1 + coalesce(linked, 0) AS n_links", "component_id"
    )
    return (
        vectors.join(results, "vector", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
        .withColumn("audited_recall", lit(graph.recall).cast("double"))
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count, component and `kept` flag at a cosine similarity threshold of 0.9."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))
