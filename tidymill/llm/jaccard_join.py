"""Near-duplicate document clustering with an exact Jaccard self-join on word shingles.

Similar sets share prefix tokens under any global token ordering, so the join applies prefix filters
for several orderings before verifying a candidate pair:

1. *Hash order* needs no statistics, so it runs first. A document remains a candidate only if enough
   of its slightly extended prefix occurs in other prefixes. Identical sets are then deduplicated.
2. *Frequency order*, rarest first, generates candidates. Each prefix token is assigned to the cell
   of its most typical set (the pivot), so a set is shuffled once per cell, not per token or pair.
3. Within a cell, a pair must share prefix tokens in frequency order and in additional *hash orders*
   before its overlap is computed.

Only edges that span the connected components are written, not all pairs. Large cells are split into
tiles, each first compared with the pivot, which connects most of a near-duplicate cluster in linear
time. Only sets outside the cell's largest component are then compared with all its tiles, so no
connection is missed. Counting links per document compares all tile pairs and emits only counts.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tidymill.llm.kernels import arrays
from tidymill.llm.kernels.hashing import Words, window_hashes
from tidymill.llm.kernels.prefix_filters import (
    PrefixIndex,
    cluster_similar_sets,
    find_similar_sets,
)
from tidymill.llm.support.corpus import DOCUMENT_KEY, DOCUMENT_KEY_FIELDS, Corpus
from tidymill.llm.support.groups import smallest_reachable
from tidymill.llm.support.repeats import find_repeated_records
from tidymill.llm.support.tasks import Columns, map_groups, map_texts, numbers
from tidymill.operators.joins import lookup_join
from tidymill.sources.storage import ScratchTables

# Approximate limits on sets and tokens per tile. A task holds at most two tiles at a time.
TILE_SETS = 512
TILE_TOKENS = 250_000
# Extra length of the hash-order prefix, as a fraction of threshold * set size.
_EXTENSION = Fraction(1, 8)
_MEETING = ["cell", "tile", "other_tile"]


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
    words = Words(pc.ascii_lower(texts))
    # Pad short texts with empty words so that each forms a single shingle.
    padding = np.where(words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    counts = np.maximum(words.counts + padding - shingle_words + 1, 0)
    starts = arrays.expand_ranges(
        arrays.lengths_to_offsets(words.counts + padding)[:-1], counts
    )
    shingles = window_hashes(hashes, shingle_words)[starts].view(np.int64)
    offsets = arrays.lengths_to_offsets(counts)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    distinct = np.flatnonzero(
        arrays.mark_run_starts(shingles, arrays.lengths_to_row_indices(counts))
    )
    return shingles[distinct], np.searchsorted(distinct, offsets)


def _ceil_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    return -(-sizes * fraction.numerator // fraction.denominator)


def _extended_prefixes(
    rows: pa.RecordBatch, shingle_words: int, threshold: Fraction
) -> dict:
    """Return the first ``1 - t + e`` of each set in hash order (threshold ``t``, extension ``e``).

    If two sets share at least ``t * n`` tokens, where ``n`` is the size of the larger set, their
    first ``e * n`` common tokens fall within both prefixes.
    """
    shingles, offsets = shingle_sets(rows["text"], shingle_words)
    lengths = _ceil_fraction(np.diff(offsets), 1 - threshold + threshold * _EXTENSION)
    return {
        "fingerprint": shingles[arrays.expand_ranges(offsets[:-1], lengths)],
        "doc_id": np.repeat(rows["doc_id"].to_numpy(), lengths),
    }


def _summarize_sets(
    rows: pa.RecordBatch, shingle_words: int, threshold: Fraction
) -> Columns:
    """Return each set's size, plus its tokens and digest if it passes the hash-order filter."""
    shingles, offsets = shingle_sets(rows["text"], shingle_words)
    sizes = np.diff(offsets)
    shared_counts = rows["shared"].fill_null(0).to_numpy()
    is_candidate = shared_counts >= np.maximum(
        _ceil_fraction(sizes, threshold * _EXTENSION), 1
    )
    sets = zip(np.split(shingles, offsets[1:-1]), is_candidate)
    return {
        **{name: rows[name] for name in DOCUMENT_KEY},
        "size": sizes,
        "digest": pa.array(
            [xxh3_128_digest(s) if keep else None for s, keep in sets], pa.binary()
        ),
        "tokens": pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(sizes * is_candidate),
            shingles[np.repeat(is_candidate, sizes)],
        ),
    }


def _filter_by_hash_order(
    corpus: Corpus, shingle_words: int, threshold: Fraction
) -> DataFrame:
    settings = {"shingle_words": shingle_words, "threshold": threshold}
    prefix_fn = partial(_extended_prefixes, **settings)
    repeated = find_repeated_records(
        corpus.texts, prefix_fn, "fingerprint long, doc_id long"
    )
    shared_counts = repeated.groupBy("doc_id").agg(F.count("*").alias("shared"))
    return map_texts(
        corpus.texts.join(shared_counts, "doc_id", "left"),
        partial(_summarize_sets, **settings),
        f"{DOCUMENT_KEY_FIELDS}, size long, digest binary, tokens array<long>",
    )


def _floor_fraction(value: Column, fraction: Fraction) -> Column:
    return F.call_function(
        "div", value * fraction.numerator, F.lit(fraction.denominator)
    )


def _prefix_length(threshold: Fraction) -> Column:
    """Return the prefix length within ``tokens``, less the omitted unique tokens that sort first."""
    n_unique = F.col("size") - F.size("tokens")
    return (_floor_fraction(F.col("size"), 1 - threshold) + 1 - n_unique).cast("int")


def _sort_tokens_by_frequency(
    distinct_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Sort each set's shared tokens rarest first, dropping sets that share too few to match."""
    postings = distinct_sets.select("set_id", F.explode("tokens").alias("token"))
    frequencies = postings.groupBy("token").count().filter(F.col("count") > 1)
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "token")))
    return (
        lookup_join(postings, frequencies, ["token"], "inner")
        .groupBy("set_id")
        .agg(by_frequency["token"].alias("tokens"), F.sum("count").alias("support"))
        .join(distinct_sets.select("set_id", "label", "size"), "set_id")
        .filter(_prefix_length(threshold) > 0)
    )


def _assign_cells(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``cell, set_id, label, n_tokens`` such that any two similar sets share a cell.

    Applies a positional filter: the tokens from a pair's first common token onward bound its
    overlap, and therefore the other set's size. Postings that cannot meet this bound are dropped.
    """
    prefix = F.posexplode(F.slice("tokens", 1, _prefix_length(threshold))).alias(
        "place", "token"
    )
    postings = sets.select(
        "set_id",
        "label",
        "size",
        F.size("tokens").cast("long").alias("n_tokens"),
        (F.col("support") / F.col("size")).alias("typicality"),
        "tokens",
    ).select("set_id", "label", "size", "n_tokens", "typicality", prefix)
    max_size = _floor_fraction(
        F.col("n_tokens") - F.col("place"), 1 + 1 / threshold
    ) - F.col("size")
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("holders"),
        F.min("size").alias("least_size"),
        F.max(max_size).alias("widest_reach"),
        F.max(F.struct("typicality", "set_id"))["set_id"].alias("cell"),
    )
    return (
        lookup_join(
            postings, token_stats.filter(F.col("holders") > 1), ["token"], "inner"
        )
        .filter(
            (max_size >= F.col("least_size")) & (F.col("size") <= F.col("widest_reach"))
        )
        .select("cell", "set_id", "label", "n_tokens")
        .distinct()
    )


def _tile_count(sets: Column, tokens: Column) -> Column:
    """Return the number of tiles needed for the given set and token counts, or 0 for no sets."""
    return F.least(
        F.greatest(F.ceil(sets / TILE_SETS), F.ceil(tokens / TILE_TOKENS)), sets
    )


def _tile_id(n_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("set_id"), n_tiles)


def _initial_tile_pairs(members: DataFrame) -> DataFrame:
    """Assign each set to its tile and replicate each cell's pivot set to all of the cell's tiles."""
    tile_id = _tile_id(F.col("tiles"))
    last_tile = F.col("tiles") - 1
    pivot_tiles = F.when(
        F.col("set_id") == F.col("cell"), F.sequence(F.lit(0), last_tile)
    )
    assigned = members.select(
        "*", F.explode(pivot_tiles.otherwise(F.array(tile_id))).alias("tile")
    )
    return assigned.select(
        "cell", "set_id", "label", "tile", F.col("tile").alias("other_tile")
    )


def _replicate_to_tile_pairs(
    members: DataFrame, own: Column, partners: Column
) -> DataFrame:
    """Replicate each set to pair its ``own`` tile with its cell's first ``partners`` tiles."""
    partner = F.explode(F.sequence(F.lit(0), partners - 1))
    return members.select("*", own.alias("own"), partner.alias("partner")).withColumns(
        {"tile": F.least("own", "partner"), "other_tile": F.greatest("own", "partner")}
    )


def _remaining_tile_pairs(members: DataFrame) -> DataFrame:
    """Pair each tile of outliers (sets outside their cell's largest component) with every tile."""
    component_sizes = members.groupBy("cell", "label").agg(
        F.count("*").alias("sets"), F.sum("n_tokens").alias("tokens")
    )
    largest = F.max(F.struct("sets", "label", "tokens"))
    outlier_counts = (F.sum(name) - largest[name] for name in ("sets", "tokens"))
    cells = component_sizes.groupBy("cell").agg(
        largest["label"].alias("largest"),
        _tile_count(largest["sets"], largest["tokens"]).alias("main_tiles"),
        _tile_count(*outlier_counts).alias("stray_tiles"),
    )
    is_outlier = F.col("label") != F.col("largest")
    n_outlier = F.col("stray_tiles")
    n_main = F.col("main_tiles")
    return _replicate_to_tile_pairs(
        lookup_join(members, cells.filter(n_outlier > 0), ["cell"], "inner"),
        own=F.when(is_outlier, _tile_id(n_outlier)).otherwise(
            n_outlier + _tile_id(n_main)
        ),
        partners=F.when(is_outlier, n_outlier + n_main).otherwise(n_outlier),
    ).select(*_MEETING, "set_id", "label")


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy().view(np.uint64), lists.value_lengths().to_numpy()


def _link_tiles(rows: pa.RecordBatch, threshold: Fraction, orders: int) -> Columns:
    sizes, support = numbers(rows, "size", "support")
    rows = rows.take(np.argsort(-support / sizes))
    sizes, labels = numbers(rows, "size", "label")
    roots = cluster_similar_sets(
        *_flatten_lists(rows["tokens"]), sizes, labels, threshold, orders
    )
    return {"label": labels[labels != roots], "root": roots[labels != roots]}


def _count_tile_links(
    rows: pa.RecordBatch, threshold: Fraction, orders: int
) -> Columns:
    """Count links between two tiles or within one. A pair counts only in its first common cell."""
    sizes, copies, tile_ids, set_ids = numbers(rows, "size", "copies", "own", "set_id")
    is_same_tile = rows["tile"][0] == rows["other_tile"][0]
    earlier_cells = PrefixIndex(*_flatten_lists(rows["earlier_cells"]))

    def get_candidate_mask(row: int) -> np.ndarray:
        return (is_same_tile | (tile_ids != tile_ids[row])) & ~earlier_cells.partners(
            row
        )

    n_links = np.zeros(rows.num_rows, np.int64)
    tokens, lengths = _flatten_lists(rows["tokens"])
    for row, matches in find_similar_sets(
        tokens, lengths, sizes, threshold, orders, get_candidate_mask
    ):
        n_links[row] += copies[matches].sum()
        n_links[matches] += copies[row]
    return {"set_id": set_ids[n_links > 0], "n_links": n_links[n_links > 0]}


def _apply_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(df, components.withColumnRenamed("node", "label"), ["label"])
    return joined.withColumn("label", F.coalesce("component_id", "label")).drop(
        "component_id"
    )


class _CandidateCells:
    """The distinct sets of a corpus, assigned to cells so that any similar pair shares a cell."""

    def __init__(
        self,
        distinct_sets: DataFrame,
        threshold: Fraction,
        orders: int,
        scratch: ScratchTables,
    ) -> None:
        self._classes = distinct_sets
        self._scratch = scratch
        self._filters = {"threshold": threshold, "orders": orders}
        self._sets = scratch.store(
            _sort_tokens_by_frequency(distinct_sets, threshold), "ordered-sets"
        )
        members = scratch.store(_assign_cells(self._sets, threshold), "cell-members")
        n_tiles = _tile_count(F.count("*"), F.sum("n_tokens"))
        self._tiles = members.groupBy("cell").agg(n_tiles.alias("tiles"))
        self._members = lookup_join(members, self._tiles, ["cell"])

    def _compare(
        self, tile_pairs: DataFrame, compare_fn: Callable, schema: str
    ) -> DataFrame:
        sets = tile_pairs.join(self._sets.drop("label"), "set_id")
        return map_groups(sets, _MEETING, partial(compare_fn, **self._filters), schema)

    def _components(self, tile_pairs: DataFrame) -> DataFrame:
        edges = self._compare(tile_pairs, _link_tiles, "label long, root long")
        return self._scratch.store(smallest_reachable(edges), "components")

    def labels(self) -> DataFrame:
        """Return ``digest, label`` with the minimum label in each set's connected component."""
        components = self._components(_initial_tile_pairs(self._members))
        labels = _apply_component_labels(
            self._classes.select("digest", "label"), components
        )
        is_tiled = F.col("tiles") > 1
        if self._tiles.filter(is_tiled).isEmpty():
            return labels
        tiled = _apply_component_labels(self._members.filter(is_tiled), components)
        tiled = self._scratch.store(tiled, "tiled-members")
        return _apply_component_labels(
            labels, self._components(_remaining_tile_pairs(tiled))
        )

    def link_counts(self) -> DataFrame:
        """Return ``digest, n_links``: the number of other rows similar to a row with that set."""
        cells_by_set = self._members.groupBy("set_id").agg(
            F.collect_list("cell").alias("cells")
        )
        members = (
            self._members.join(cells_by_set, "set_id")
            .join(self._classes.select("set_id", "copies"), "set_id")
            .withColumn(
                "earlier_cells", F.filter("cells", lambda cell: cell < F.col("cell"))
            )
        )
        tile_pairs = _replicate_to_tile_pairs(
            members, _tile_id(F.col("tiles")), F.col("tiles")
        )
        tile_pairs = tile_pairs.select(
            *_MEETING, "set_id", "own", "copies", "earlier_cells"
        )
        counts = self._compare(
            tile_pairs, _count_tile_links, "set_id long, n_links long"
        )
        totals = counts.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
        n_links = (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links")
        return self._classes.join(totals, "set_id", "left").select("digest", n_links)


def jaccard_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    orders: int = 3,
    *,
    count_links: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    output: str = "group",
) -> DataFrame:
    """Cluster documents by linking pairs with a shingle Jaccard similarity >= ``threshold``.

    Each set holds the 64-bit hashes of a text's distinct n-grams of ``shingle_words`` words. Text
    is split on ASCII whitespace with A-Z lowercased, and a shorter text forms a single shingle. The
    threshold uses integer arithmetic, so exact ties match. ``orders`` is the number of prefix
    filters a pair must pass; it affects performance but never the result.

    Returns every row with the struct column ``output``, replacing any column of that name. It holds
    ``n_shingles`` and ``component_id``, the minimum id in the document's connected component.
    ``count_links`` adds ``n_links``, the exact number of other rows it matches directly, including
    duplicates. This verifies every link, so runtime is quadratic in the number of distinct texts in
    a near-duplicate cluster, though a task still holds only two tiles.

    Null texts and texts without words have empty sets and match nothing. Texts are never truncated.
    Rows with the same id and text get the same result, and different texts that share an id can
    merge their clusters. Rows with a null id are skipped and get nulls. Empty input returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1 or orders < 1:
        raise ValueError(
            "threshold must lie in (0, 1], shingle_words and orders be at least 1"
        )
    cutoff = Fraction(threshold).limit_denominator(10**6)
    corpus = Corpus(documents, id_column, text_column)
    with ScratchTables(corpus.spark) as scratch:
        sets = scratch.store(
            _filter_by_hash_order(corpus, shingle_words, cutoff), "shingle-sets"
        )
        is_candidate = F.col("digest").isNotNull()
        deduped = (
            sets.filter(is_candidate)
            .groupBy("digest", "size")
            .agg(
                F.min("doc_id").alias("label"),
                F.count("*").alias("copies"),
                F.first("tokens").alias("tokens"),
            )
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        cells = _CandidateCells(
            scratch.store(deduped, "distinct-sets"), cutoff, orders, scratch
        )
        labels = cells.labels()
        if count_links:
            labels = labels.join(cells.link_counts(), "digest")
        sets = sets.drop("tokens")
        candidates = lookup_join(sets.filter(is_candidate), labels, ["digest"])
        singleton_defaults = {"label": F.col("doc_id"), "n_links": F.lit(0)}
        singletons = sets.filter(~is_candidate).withColumns(singleton_defaults)
        groups = candidates.union(singletons.select(candidates.columns)).drop("digest")
        groups = scratch.result(groups.dropDuplicates(DOCUMENT_KEY), "groups")
    fields = [F.col("size").alias("n_shingles"), F.col("label").alias("component_id")]
    return corpus.annotate(
        groups, output, F.struct(*fields, *["n_links"] * count_links)
    )
