"""Tests for embedding deduplication and exact top-k search."""

from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    CLASHING_NAMES,
    VECTORS_SCHEMA,
    make_clustered_vectors,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_frame
from tidymill.llm.embedding_dedup import GraphSettings, dedup_embeddings
from tidymill.llm.kernels.hnsw import Hnsw, RangeSearch
from tidymill.llm.kernels.norm_buckets import NO_SCORE, TopKSearch
from tidymill.llm.top_k import SearchConfig, top_k_inner_products

EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 24,
    [1.0, None],
    [float("nan"), 1.0],
    [float("-inf")],
    [2.0, 1.0],
]


def make_vectors_frame(spark, rows):
    return with_clashing_columns(make_frame(spark, VECTORS_SCHEMA, rows).repartition(3))


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_rows_with_edge_cases(vectors) -> list[tuple]:
    all_vectors = vectors.tolist() + [vectors[0].tolist()] * 12 + EDGE_CASE_VECTORS * 2
    rows = [
        (n, vector, [0, 0, 0, 1, None][n % 5]) for n, vector in enumerate(all_vectors)
    ]
    return rows + [(None, all_vectors[0], 0)]


@pytest.mark.parametrize("shard_size", [10_000, 150])
def test_dedup_has_high_recall_and_no_false_positives(spark, small_batches, shard_size):
    rows = make_rows_with_edge_cases(
        make_clustered_vectors(0, [300, 40] + [3] * 100 + [1] * 300, noise=0.25)
    )
    edges = brute_force.cosine_links(rows)
    degrees = Counter(node for edge in edges for node in edge)
    components = brute_force.connected_components([row[0] for row in rows], edges)
    settings = GraphSettings(shard_size=shard_size)
    actual = dedup_embeddings(
        make_vectors_frame(spark, rows), settings=settings
    ).collect()
    assert len(actual) == len(rows)
    assert all(row[column] == column for row in actual for column in CLASHING_NAMES)
    assert all(row.group.n_links <= degrees[row.vec_id] for row in actual)
    assert sum(row.group.n_links for row in actual) >= 0.99 * 2 * len(edges) > 5_000
    assert sum(row.group.component_id != components[row.vec_id] for row in actual) <= 2
    assert all(
        row.group.kept == (row.vec_id == row.group.component_id) for row in actual
    )


def test_n_links_counts_direct_edges_and_components_are_transitive(spark):
    vecs = [
        [float(np.cos(angle)), float(np.sin(angle))] for angle in (0, 0.37, 0.74, 1.12)
    ]
    rows = [
        (9, vecs[0], 1),
        (9, vecs[0], 1),
        (5, vecs[1], 1),
        (7, vecs[2], 1),
        (1, vecs[3], 1),
    ]
    rows += [
        (2, vecs[0], 2),
        (3, vecs[0], None),
        (4, vecs[0], None),
        (6, [0.0, 0.0], 1),
    ]
    result_df = dedup_embeddings(make_vectors_frame(spark, rows))
    singletons = [(vec_id, 0, vec_id) for vec_id in (1, 2, 3, 4, 6)]
    assert_same_rows(
        result_df.select("vec_id", "group.n_links", "group.component_id"),
        [(9, 2, 5), (9, 2, 5), (5, 3, 5), (7, 1, 5), *singletons],
    )


def test_hnsw_finds_nearest_neighbours():
    vectors = l2_normalize(np.random.default_rng(0).standard_normal((3_100, 16)))
    graph = Hnsw.build(vectors[100:], degree=12, beam=40)
    nodes, _ = graph.search(vectors[:100], beam=40)
    ground_truth = np.argsort(-vectors[:100] @ vectors[100:].T)[:, :10]
    assert [len(layer) for layer in graph.layers] == [3_000, 250, 20, 1]
    assert (
        np.mean(
            [np.isin(exact, approx[:10]) for exact, approx in zip(ground_truth, nodes)]
        )
        > 0.95
    )


def test_low_audited_recall_increases_beam_width():
    vectors = l2_normalize(np.random.default_rng(0).standard_normal((1_500, 48)))
    search = RangeSearch(vectors, Hnsw.build(vectors, degree=4, beam=8).layers, 0.93)
    _, initial_recall = search.audited_beam(
        vectors, beam=1, min_recall=0, audit_size=200
    )
    beam, final_recall = search.audited_beam(
        vectors, beam=1, min_recall=0.95, audit_size=200
    )
    assert initial_recall < 0.5 and final_recall >= 0.95 and 1 < beam < len(vectors)
    assert len(search.links(vectors[:500], beam)[0]) > 0.9 * 500


@pytest.mark.parametrize("layout", [SearchConfig(), SearchConfig(30, 20, 12)])
@pytest.mark.parametrize("exclude_self", [True, False])
def test_top_k_matches_brute_force(spark, small_batches, layout, exclude_self):
    items = make_rows_with_edge_cases(
        make_clustered_vectors(1, [30] * 5 + [1] * 150, noise=0.1)
    )
    queries = items[::7] + [(10**6, [-1.0], 0), (10**7, [], 0)]
    items = items + items[:3]
    input_dfs = make_vectors_frame(spark, queries), make_vectors_frame(spark, items)
    result_df = top_k_inner_products(
        *input_dfs, exclude_self=exclude_self, layout=layout
    )
    assert_same_rows(
        result_df, brute_force.top_k(queries, items, exclude_self=exclude_self)
    )


def test_top_k_handles_few_candidates_ties_and_scores_beyond_double_precision(spark):
    large = 2.0**20 + 2.0**-10
    rows = list(
        zip(
            range(99),
            [[large, large], [large, -large], [large] * 3, *EDGE_CASE_VECTORS],
        )
    )
    df = make_vectors_frame(spark, rows)
    assert_same_rows(
        top_k_inner_products(df, df, exclude_self=True), brute_force.top_k(rows, rows)
    )


def test_bucket_skipping_and_both_pruning_strategies_preserve_exact_results():
    rng = np.random.default_rng(0)
    items = l2_normalize(rng.standard_normal((20_000, 3))) * rng.choice(
        [200, 990, 1000], (20_000, 1)
    )
    items = items.astype(np.int64)
    ids = np.arange(20_000)
    search = TopKSearch(
        ids[:300], items[:300], np.full(300, NO_SCORE), 5, exclude_self=False
    )
    search.scan(ids, items)
    expected_ids = np.argsort(-items[:300] @ items.T, axis=1, kind="stable")[:, :5]
    assert (search.item_ids == expected_ids).all()
    assert (
        min(search.work[strategy] for strategy in ("skipped", "length", "coordinate"))
        > 0
    )
    assert search.work["products"] < 0.1 * 300 * 20_000


def test_empty_input_returns_no_rows(spark):
    empty_df = make_vectors_frame(spark, [])
    df = make_vectors_frame(spark, [(1, [1.0], 1)])
    assert dedup_embeddings(empty_df).collect() == []
    assert (
        top_k_inner_products(empty_df, df).collect()
        == top_k_inner_products(df, empty_df).collect()
        == []
    )
