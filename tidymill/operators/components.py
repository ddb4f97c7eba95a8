"""Connected components for grouping transitively linked records.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020): in each iteration every node merges into the neighbour with the lowest hash. This
removes a constant fraction of the nodes in any graph, so the iteration count is logarithmic in the
graph size. Before each iteration, tasks contract the edges within their own partition, one bounded
chunk at a time, which eliminates most iterations in practice.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.operators.columns import column
from tidymill.operators.joins import lookup_join
from tidymill.sources.storage import ScratchTables

# Number of Arrow batches (10,000 edges each by default) that a task holds in memory at once.
CHUNK_BATCHES = 100
# Target partition size in every iteration; larger partitions contract longer paths locally.
MIN_NODES_PER_TASK = 200_000


def _make_star_mapper(
    chunk_batches: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator]:
    """Build the task function as a closure, so executors do not need this package installed."""

    def find_roots(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
        root = np.arange(n_nodes)
        while (unmerged := root[left] != root[right]).any():
            left = root[left[unmerged]]
            right = root[right[unmerged]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
        return root

    def make_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, chunk_batches)):
            edges = pa.Table.from_batches(chunk)
            endpoints = pa.chunked_array(
                edges["a"].chunks + edges["b"].chunks
            ).combine_chunks()
            ranks = np.concatenate(
                [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
            )
            # Index the nodes in rank order so that the lowest index has the lowest hash.
            by_rank = np.argsort(ranks)
            encoded = endpoints.take(by_rank).dictionary_encode()
            node_indices = np.empty(len(endpoints), dtype=np.int64)
            node_indices[by_rank] = encoded.indices.to_numpy()
            nodes = encoded.dictionary
            root = find_roots(*np.split(node_indices, 2), len(nodes))
            yield pa.record_batch({"node": nodes, "centre": nodes.take(root)})

    return make_stars


def _build_local_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Link every node to the lowest-hash node reachable within its chunk of edges."""
    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.withColumns(
        {f"{end}_rank": F.xxhash64(F.lit(seed), end) for end in "ab"}
    )
    return ranked.mapInArrow(
        _make_star_mapper(CHUNK_BATCHES), f"node {node_type}, centre {node_type}"
    )


def _relabel(df: DataFrame, name: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in one column with their labels, leaving unlabelled nodes unchanged."""
    joined = lookup_join(df, labels.toDF(name, "_label"), [name])
    return joined.withColumn(name, F.coalesce("_label", name)).drop("_label")


def _contract_edges(stars: DataFrame, labels: DataFrame) -> DataFrame:
    """Merge every node into its label and return the distinct edges, excluding self-loops."""
    merged = _relabel(_relabel(stars, "centre", labels), "node", labels)
    endpoints = F.least("node", "centre").alias("a"), F.greatest(
        "node", "centre"
    ).alias("b")
    return merged.filter(F.col("node") != F.col("centre")).select(*endpoints).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node in a two-column DataFrame of non-null edges.

    Each component is identified by one of its nodes. Every iteration is written to shared storage
    to truncate the lineage, so the plan stays small and a lost executor only costs its current tasks.
    """
    label_history = []
    with ScratchTables(edges.sparkSession) as scratch:
        edges = scratch.store(edges.toDF("a", "b"), "edges")
        n_partitions = edges.count() // MIN_NODES_PER_TASK + 1
        for seed in count():
            stars = scratch.store(
                _build_local_stars(edges.coalesce(n_partitions), seed), "stars"
            )
            min_hash_centre = F.min(
                F.struct(F.xxhash64(F.lit(seed), "centre"), "centre")
            ).getField("centre")
            labels = stars.groupBy("node").agg(
                min_hash_centre.alias("component"),
                (F.min("centre") != F.max("centre")).alias("is_torn"),
            )
            labels = scratch.store(labels.coalesce(n_partitions), "labels")
            n_nodes, n_shared_nodes = labels.select(
                F.count("node"), F.count_if("is_torn")
            ).first()
            label_history.append(labels.drop("is_torn"))
            # Converged: if no stars share a node, each star is a complete component.
            if not n_shared_nodes:
                break
            edges, n_partitions = (
                _contract_edges(stars, label_history[-1]),
                n_nodes // MIN_NODES_PER_TASK + 1,
            )
        components = label_history.pop()
        for labels in reversed(label_history):
            components = _relabel(labels, "component", components)
        return scratch.result(components, "components")


def build_shared_key_edges(df: DataFrame, node: str, keys: Sequence[str]) -> DataFrame:
    """Link each node to the smallest node with the same key, avoiding all-pairs edges."""
    min_nodes = (
        df.groupBy(*map(column, keys))
        .agg(F.min(column(node)).alias("_first"), F.max(column(node)).alias("_last"))
        .filter(F.col("_first") != F.col("_last"))
    )
    joined = lookup_join(df, min_nodes.drop("_last"), keys, "inner")
    return joined.filter(column(node) != F.col("_first")).select(column(node), "_first")


def with_component(nodes: DataFrame, node: str, links: DataFrame) -> DataFrame:
    """Add ``component`` to a DataFrame with one row per node; isolated nodes use their own id."""
    components = connected_components(links).withColumnRenamed("node", node)
    labelled = nodes.join(components, node, "left")
    return labelled.withColumn("component", F.coalesce("component", column(node)))
