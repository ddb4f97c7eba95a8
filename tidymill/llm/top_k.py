"""Exact maximum inner product search using norm-bucketed retrieval.

Items are grouped into bands by L2 norm, and each band is hash-partitioned into shards of bounded
size, numbered from the highest-norm band down. Each query is first scored against a fixed number
of the highest-norm items, giving a lower bound on its k-th best score. Queries are then routed, in
blocks, only to shards whose norms can reach that bound. Within a shard, buckets are pruned by norm
or by coordinates and the remaining items are scored exactly, leaving at most k rows per query and
shard for the final ranking.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidymill.llm.kernels.norm_buckets import NO_SCORE, SLACK, TopKSearch, l2_norms
from tidymill.llm.support.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    numbers,
)
from tidymill.llm.support.vectors import to_padded_matrix, is_finite_vector
from tidymill.operators.columns import column

# Norms of 64-bit vectors span few enough powers of two to give at most a few hundred bands.
_BANDS_PER_DOUBLING = 4


@dataclass(frozen=True)
class SearchConfig:
    """Search tuning: each task holds about ``shard_size`` items and ``block_size`` queries.

    The ``seed_size`` highest-norm items are broadcast. These settings do not affect the result.
    """

    shard_size: int = 20_000
    block_size: int = 20_000
    seed_size: int = 1_024


def quantize(
    df: DataFrame, scale: int, id_column: str, vector_column: str
) -> DataFrame:
    """Return ``id, vector`` with components ``floor(scale * x)``, dropping invalid rows."""
    row_id = column(id_column)
    vector = column(vector_column)
    return df.filter(row_id.isNotNull() & is_finite_vector(vector)).select(
        row_id.cast("long").alias("id"),
        F.transform(vector, lambda value: F.floor(value.cast("double") * scale)).alias(
            "vector"
        ),
    )


def _run_search(
    queries: pa.RecordBatch, items: pa.RecordBatch, k: int, exclude_self: bool
) -> TopKSearch:
    dims = (
        batch["vector"].value_lengths().to_numpy().max(initial=1)
        for batch in (queries, items)
    )
    dim = max(dims)
    query_ids, lower_bounds = numbers(queries, "id", "floor")
    search = TopKSearch(
        query_ids,
        to_padded_matrix(queries["vector"], dim),
        lower_bounds,
        k,
        exclude_self,
    )
    search.scan(*numbers(items, "id"), to_padded_matrix(items["vector"], dim))
    return search


def _route_queries(
    batches: Batches, seeds: Broadcast, bands: np.ndarray, k: int, exclude_self: bool
) -> Iterator[Columns]:
    """Compute each query's score lower bound and the number of leading shards that can reach it."""
    max_norms = bands[:, 0] * (1 + SLACK)
    shard_offsets = np.append(0, bands[:, 1])
    for queries in batches:
        unbounded = queries.append_column(
            "floor", pa.repeat(NO_SCORE, queries.num_rows)
        )
        lower_bounds = _run_search(unbounded, seeds.value, k, exclude_self).scores[
            :, -1
        ]
        upper_bounds = (
            l2_norms(to_padded_matrix(queries["vector"]))[:, None] * max_norms
        )
        n_shards = shard_offsets[(upper_bounds >= lower_bounds[:, None]).sum(axis=1)]
        yield {
            "id": queries["id"],
            "vector": queries["vector"],
            "floor": lower_bounds,
            "shards": n_shards,
        }


def _search_shard(rows: pa.RecordBatch, k: int, exclude_self: bool) -> Columns:
    queries = rows.filter(rows["floor"].is_valid())
    items = rows.filter(rows["floor"].is_null())
    search = _run_search(queries, items, k, exclude_self)
    has_score = search.scores != NO_SCORE
    return {
        "query_id": queries["id"].take(np.nonzero(has_score)[0]),
        "item_id": search.item_ids[has_score],
        "score": search.scores[has_score],
    }


def top_k_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    scale: int = 1024,
    exclude_self: bool = False,
    layout: SearchConfig = SearchConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id, rank, item_id, score`` for each query's ``k`` highest inner products.

    Components are first quantised to ``floor(scale * x)``, so scores and ties are exact. Ties are
    broken by the smaller id, and a query with fewer than ``k`` candidates returns all of them.
    ``exclude_self`` excludes items with the same id as the query.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate items can occupy several ranks, and queries with the same id
    share one ranking. Other columns are ignored. The result is empty if either input is empty.
    Raises an error if norms are large enough for a score to overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = quantize(queries, scale, id_column, vector_column).distinct()
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    items = (
        quantize(items, scale, id_column, vector_column)
        .withColumn("length", F.sqrt(squared_norm))
        .withColumn("band", F.round(F.log2(F.col("length") + 1) * _BANDS_PER_DOUBLING))
    )
    band_aggs = F.max("length").alias("length"), F.ceil(
        F.count("*") / layout.shard_size
    ).alias("n")
    bands = sorted(items.groupBy("band").agg(*band_aggs).collect(), reverse=True)
    band_ends = list(accumulate(band.n for band in bands))
    seed_df = (
        items.orderBy(F.desc("length"), "id")
        .limit(layout.seed_size)
        .select("id", "vector")
    )
    seeds = seed_df.toArrow()
    seeds = pa.record_batch(
        {name: seeds[name].combine_chunks() for name in seeds.column_names}
    )
    n_blocks = queries.count() // layout.block_size + 1

    route = partial(
        _route_queries,
        seeds=items.sparkSession.sparkContext.broadcast(seeds),
        bands=np.array([[band.length for band in bands], band_ends]).T,
        k=k,
        exclude_self=exclude_self,
    )
    routed_queries = (
        map_batches(
            queries, route, "id long, vector array<long>, floor long, shards long"
        )
        .filter(F.col("shards") > 0)
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        .select(
            "id",
            "vector",
            "floor",
            "shard",
            F.pmod(F.xxhash64("id"), n_blocks).alias("block"),
        )
    )
    shard_in_band = [
        F.when(F.col("band") == band.band, end - 1 - F.pmod(F.xxhash64("id"), band.n))
        for band, end in zip(bands, band_ends)
    ]
    sharded_items = items.select(
        "id",
        "vector",
        F.coalesce(*shard_in_band, F.lit(0)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
    )
    candidates = map_groups(
        routed_queries.unionByName(sharded_items, allowMissingColumns=True),
        ["shard", "block"],
        partial(_search_shard, k=k, exclude_self=exclude_self),
        "query_id long, item_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "item_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "item_id", "score")
    return ranked.filter(F.col("rank") <= k)
