"""Tests for near-duplicate embedding detection, using all-pairs cosine similarity as the reference."""

import math

import numpy as np
import pytest

from ledgerhouse import errors
from ledgerhouse.llm.embedding_dedup import cluster_embeddings
from ledgerhouse.llm.nn_descent import NNDescentConfig, NeighbourGraph
from tests.llm.support import reference_components, table
from tests.support import assert_rows_equal

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def generate_clusters(sizes_and_spreads, dimensions=16):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(len(sizes_and_spreads), dimensions))
    clusters = [
        centre / np.linalg.norm(centre)
        + rng.normal(0, spread / dimensions**0.5, (size, dimensions))
        for centre, (size, spread) in zip(centres, sizes_and_spreads)
    ]
    return (
        rng.permutation(np.concatenate(clusters)).astype(np.float32).astype(np.float64)
    )


def build_adjacency_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def test_finds_all_edges_across_cluster_sizes_and_exact_duplicates(spark):
    vectors = generate_clusters(
        [(1, 0)] * 200
        + [(2, 0.2)] * 30
        + [(12, 0.1), (25, 0.1), (300, 0.05), (150, 0.25)]
    )
    vectors = np.concatenate([vectors, vectors[:40], vectors[[0] * 300]])
    adjacency = build_adjacency_matrix(vectors)
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result_df = cluster_embeddings(
        table(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist())),
        NNDescentConfig(max_pool=64),
    )
    assert_rows_equal(
        result_df,
        [
            (
                vec_id,
                adjacency[vec_id].sum(),
                min(component),
                vec_id == min(component),
                1,
            )
            for vec_id, component in components.items()
        ],
    )


def test_finds_near_threshold_edges_without_recall_audit(spark):
    bases = np.linalg.qr(np.random.default_rng(2).normal(size=(400, 64, 2))).Q
    vectors = np.concatenate([bases @ [1, 0], bases @ [0.905, math.sqrt(1 - 0.905**2)]])
    nodes_df = table(
        spark, "node long, vector array<double>", enumerate(vectors.tolist())
    )
    graph = NeighbourGraph(
        nodes_df,
        NNDescentConfig(partitions=3, max_pool=16, max_rounds=0, audit_queries=0),
    )
    assert graph.listed_links().count() >= 0.9 * build_adjacency_matrix(vectors).sum()


def test_finds_all_pairs_in_dense_region_larger_than_block(spark):
    # 300 vectors with a pairwise cosine similarity of 0.85, of which 100 also get a near-duplicate.
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(401, 401))).Q
    topic_vectors = math.sqrt(0.85) * basis[0] + math.sqrt(0.15) * basis[1:301]
    vectors = np.concatenate([topic_vectors, topic_vectors[:100] + 0.01 * basis[301:]])
    nodes_df = table(
        spark, "node long, vector array<double>", enumerate(vectors.tolist())
    )
    graph = NeighbourGraph(
        nodes_df,
        NNDescentConfig(partitions=3, max_pool=16, max_rounds=0, max_attempts=1),
    )
    edges = set(map(tuple, graph.listed_links().collect()))
    assert len(edges) == 200 and edges == set(
        map(tuple, np.argwhere(build_adjacency_matrix(vectors)).tolist())
    )


def test_low_recall_raises_error(spark):
    embeddings_df = table(
        spark,
        EMBEDDING_SCHEMA,
        enumerate(np.random.default_rng(1).normal(size=(1000, 5)).tolist()),
    )
    with pytest.raises(errors.LowRecallError):
        cluster_embeddings(
            embeddings_df,
            NNDescentConfig(partitions=1, max_pool=32, max_rounds=0, max_attempts=1),
        )


def test_large_cluster_does_not_mask_missed_pairs_in_recall_audit(spark):
    bases = np.linalg.qr(np.random.default_rng(2).normal(size=(60, 64, 2))).Q
    pair_vectors = np.concatenate(
        [bases @ [1, 0], bases @ [0.905, math.sqrt(1 - 0.905**2)]]
    )
    vectors = np.concatenate([pair_vectors, generate_clusters([(400, 0.02)], 64)])
    nodes_df = table(
        spark, "node long, vector array<double>", enumerate(vectors.tolist())
    )
    config = NNDescentConfig(
        neighbours=32,
        partitions=2,
        max_pool=128,
        max_rounds=0,
        meeting_chance=0.5,
        audit_queries=32,
    )
    graph = NeighbourGraph(nodes_df, config)
    n_edges_found = graph.listed_links().filter(f"node < {len(pair_vectors)}").count()
    assert n_edges_found >= 0.98 * build_adjacency_matrix(pair_vectors).sum()
    assert graph.recall == pytest.approx(
        n_edges_found / build_adjacency_matrix(pair_vectors).sum()
    )


def test_recall_is_null_without_edges_to_audit(spark):
    result_df = cluster_embeddings(
        table(spark, EMBEDDING_SCHEMA, enumerate(np.eye(3).tolist())),
        NNDescentConfig(max_rounds=0),
    )
    assert_rows_equal(
        result_df, [(vec_id, 0, vec_id, True, None) for vec_id in range(3)]
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *[
            (10, [1.0, 0.0]),
            (10, [1.0, 0.0]),
            (11, [3e38, -0.0]),
            (None, [0.901, 0.434]),
            (12, [0.899, -0.438]),
        ],
        *[(13, [1.0, 0.0, 0.0]), (None, None)],
    ]
    expected_cluster = [
        (10, 3, 10, True),
        (10, 3, 10, True),
        (11, 3, 10, False),
        (None, 3, 10, False),
    ]
    expected_singletons = [
        (vec_id, 0, vec_id, True)
        for vec_id in (*range(len(invalid_vectors)), 12, 13, None)
    ]
    assert_rows_equal(
        cluster_embeddings(table(spark, EMBEDDING_SCHEMA, rows)).drop("audited_recall"),
        expected_cluster + expected_singletons,
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(table(spark, EMBEDDING_SCHEMA, [])).count() == 0
