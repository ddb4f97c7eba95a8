"""Near-duplicate embedding detection using one HNSW index per shard.

Exact duplicates are collapsed first. Each label's distinct vectors are hash-partitioned into shards
of bounded size, so label skew only adds shards, and each shard's index is built once. Every index
is then queried with the vectors from its own shard and all earlier shards of the same label. Each
task increases its beam width until recall audits pass, verifies cosine similarity in double
precision, and emits link counts and a spanning forest instead of all matching pairs. The forests
are merged into connected components.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.llm.kernels.arrays import union_components, lengths_to_offsets
from tidymill.llm.kernels.hnsw import BATCH_SIZE, Hnsw, RangeSearch
from tidymill.llm.support.corpus import PositionalColumns
from tidymill.llm.support.groups import smallest_reachable
from tidymill.llm.support.tasks import Columns, map_groups, numbers
from tidymill.llm.support.vectors import to_padded_matrix, is_finite_vector
from tidymill.operators.joins import lookup_join
from tidymill.sources.storage import ScratchTables

# A ``point`` is a distinct vector. A ``space`` groups the points with the same label and dimension.
_POINT_FIELDS = (
    "space long, shard long, shards long, point long, first_id long, copies long"
)
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


@dataclass(frozen=True)
class GraphSettings:
    """HNSW index and recall audit settings. A task holds two shards of about ``shard_size`` each.

    ``beam`` is the initial search beam width. It doubles until both audits, of ``audit_size``
    queries each, reach ``min_recall``.
    """

    shard_size: int = 10_000
    degree: int = 16
    build_beam: int = 40
    beam: int = 24
    min_recall: float = 0.995
    audit_size: int = 256


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    matrix = to_padded_matrix(vectors).astype(np.float64)
    # Rescale first to avoid overflow or underflow when squaring extreme values.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build_graph(points: pa.RecordBatch, settings: GraphSettings) -> Columns:
    """Build an HNSW graph, adding each point's ``node`` index and ``links``, bottom layer first."""
    points = points.sort_by([(name, "ascending") for name in _DIGEST_COLUMNS])
    graph = Hnsw.build(
        _l2_normalize(points["vector"]), settings.degree, settings.build_beam
    )
    padded_layers = [
        np.pad(layer, ((0, points.num_rows - len(layer)), (0, 0)), constant_values=-2)
        for layer in graph.layers
    ]
    links = np.hstack(padded_layers)
    adjacency = pa.ListArray.from_arrays(
        lengths_to_offsets((links > -2).sum(axis=1)), links[links > -2]
    )
    nodes = pa.array(np.arange(points.num_rows))
    return points.append_column("node", nodes).append_column("links", adjacency)


def _split_layers(links: pa.ListArray, degree: int) -> list[np.ndarray]:
    matrix = to_padded_matrix(links)
    lengths = links.value_lengths().to_numpy()
    ends = range(2 * degree, matrix.shape[1] + 1, degree)
    return [matrix[lengths >= end, start:end] for start, end in zip([0, *ends], ends)]


def _query_shard(
    points: pa.RecordBatch, threshold: float, settings: GraphSettings
) -> Columns:
    """Search the index shard with the query shard's vectors, returning one row per input point."""
    points = points.sort_by([("shard", "descending"), ("node", "ascending")])
    shards, row_counts, first_ids = numbers(points, "shard", "copies", "first_id")
    n_indexed = int((shards == points["index_shard"][0].as_py()).sum())
    query_indices = np.flatnonzero(shards == points["query_shard"][0].as_py())
    n_links = np.zeros(points.num_rows, np.int64)
    roots = np.arange(points.num_rows)
    recall = 1.0
    if n_indexed and len(query_indices):
        vectors = _l2_normalize(points["vector"])
        layers = _split_layers(points["links"][:n_indexed], settings.degree)
        search = RangeSearch(vectors[:n_indexed], layers, threshold)
        beam_width, recall = search.audited_beam(
            vectors[query_indices],
            settings.beam,
            settings.min_recall,
            settings.audit_size,
        )
        for batch in np.split(
            query_indices, range(BATCH_SIZE, len(query_indices), BATCH_SIZE)
        ):
            rows, nodes = search.links(vectors[batch], beam_width)
            # Pairs within a shard are found in both directions; count only from the higher index.
            is_canonical_pair = batch[rows] > nodes
            queries = batch[rows[is_canonical_pair]]
            nodes = nodes[is_canonical_pair]
            np.add.at(n_links, queries, row_counts[nodes])
            np.add.at(n_links, nodes, row_counts[queries])
            roots = union_components(roots, queries, nodes)
    return {
        "point": points["point"],
        "first_id": first_ids,
        "root_id": first_ids[roots],
        "n_links": n_links,
        "recall": np.full(points.num_rows, recall),
    }


def _search_all_shards(
    points: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    spaces = points.groupBy("label", "dimension").agg(
        F.min("point").alias("space"),
        F.ceil(F.count("*") / settings.shard_size).alias("shards"),
    )
    sharded = lookup_join(points, spaces, ["label", "dimension"]).drop(
        "label", "dimension"
    )
    vector_type = points.schema["vector"].dataType.simpleString()
    nodes = map_groups(
        sharded.withColumn("shard", F.pmod("digest_low", "shards")),
        ["space", "shard"],
        partial(_build_graph, settings=settings),
        f"{_POINT_FIELDS}, vector {vector_type}, node int, links array<int>",
    )
    other_shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    shard_pairs = nodes.withColumn("other", other_shard).withColumns(
        {
            "query_shard": F.least("shard", "other"),
            "index_shard": F.greatest("shard", "other"),
            "links": F.when(F.col("shard") >= F.col("other"), F.col("links")),
        }
    )
    return map_groups(
        shard_pairs,
        ["space", "query_shard", "index_shard"],
        partial(_query_shard, threshold=threshold, settings=settings),
        "point long, first_id long, root_id long, n_links long, recall double",
    )


def _aggregate_search_results(points: DataFrame, results: DataFrame) -> DataFrame:
    """Return each point's digest, link count, component ID and minimum recall across searches."""
    forest = results.filter(F.col("first_id") != F.col("root_id")).select(
        "first_id", "root_id"
    )
    components = smallest_reachable(forest).withColumnRenamed("node", "first_id")
    point_stats = results.groupBy("point").agg(
        F.sum("n_links").alias("n_links"), F.min("recall").alias("recall")
    )
    return (
        points.join(point_stats, "point")
        .join(components, "first_id", "left")
        .select(
            *_DIGEST_COLUMNS,
            (F.col("n_links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "first_id").alias("component_id"),
            "recall",
        )
    )


def dedup_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    settings: GraphSettings = GraphSettings(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    output: str = "group",
) -> DataFrame:
    """Link vectors of the same label and dimension with cosine similarity at least ``threshold``.

    The search is approximate: pairs below the threshold are never linked, but matching pairs may
    be missed at the rate the recall audits allow. Without a ``label_column``, labels are ignored.

    Returns every input row with the struct column ``output``, replacing any column of that name.
    Its fields are ``n_links`` (number of links to other rows), ``component_id`` (smallest ID in the
    connected component), ``kept`` (whether that ID is the row's own) and ``audited_recall``
    (minimum recall of the searches involving the row).

    Rows with a null ID or label, or whose vector is null, empty, all zeros or contains a null or
    non-finite element, have no links and are kept. Duplicate rows count as extra copies, and
    different vectors that share an ID can merge their components. Empty input returns no rows.
    """
    if not -1 <= threshold <= 1 or settings.degree < 2 or settings.beam < 1:
        raise ValueError(
            "threshold must lie in [-1, 1], degree be at least 2 and beam at least 1"
        )
    source = PositionalColumns(embeddings)
    row_id = source[id_column].cast("long")
    vector = source[vector_column]
    label = source[label_column] if label_column else F.lit("")
    is_valid = row_id.isNotNull() & label.isNotNull() & is_finite_vector(vector)
    is_valid &= F.exists(vector, lambda value: value != 0)
    hashed_rows = source.rows.withColumns(
        {
            name: F.when(is_valid, F.xxhash64(F.lit(seed), label, vector))
            for seed, name in enumerate(_DIGEST_COLUMNS)
        }
    )
    points = (
        hashed_rows.filter(is_valid)
        .groupBy(
            *_DIGEST_COLUMNS, label.alias("label"), F.size(vector).alias("dimension")
        )
        .agg(
            F.min(row_id).alias("first_id"),
            F.count("*").alias("copies"),
            F.first(vector).alias("vector"),
        )
        .withColumn("point", F.monotonically_increasing_id())
    )
    with ScratchTables(embeddings.sparkSession) as scratch:
        points = scratch.store(points, "points")
        results = scratch.store(
            _search_all_shards(points, threshold, settings), "search-reports"
        )
        assignments = scratch.result(
            _aggregate_search_results(points, results), "embedding-groups"
        )
    component_id = F.coalesce("component_id", row_id)
    group = F.struct(
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(row_id).alias("kept"),
        F.col("recall").alias("audited_recall"),
    )
    return source.restore(
        lookup_join(hashed_rows, assignments, _DIGEST_COLUMNS), {output: group}
    )
