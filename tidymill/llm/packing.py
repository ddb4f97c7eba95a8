"""Bin packing of tokenized documents into training sequences, splitting only oversized documents.

Pieces are hash-partitioned into pools of bounded size, so each pool reflects the corpus's length
distribution. Each pool is packed by an island-model grouping genetic algorithm, with one Spark
group per island. Between epochs, a shuffle migrates each island's best packing to the next island
in the ring. The search uses only lengths; token ids are joined to their placements once at the end.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.llm.kernels import arrays
from tidymill.llm.kernels.grouping_ga import PackingProblem
from tidymill.llm.support.corpus import PositionalColumns
from tidymill.llm.support.tasks import Columns, map_groups, map_texts, numbers
from tidymill.llm.support.tokens import Vocabulary, broadcast_encoder
from tidymill.operators.columns import column
from tidymill.sources.storage import materialize

# ``lengths`` and ``bins`` are serialized int32 arrays with one element per piece in the pool.
_PACKING_FIELDS = (
    "pool long, island int, n_bins int, evenness long, lengths binary, bins binary"
)
_INITIAL_POPULATION_NOISE = 0.1


@dataclass(frozen=True)
class EvolutionSettings:
    """Search parameters for the genetic algorithm.

    A task holds one island: ``population`` packings of about ``pool_size`` pieces. An island breeds
    ``children`` offspring per epoch and stops early at the lower bound on the number of sequences.
    """

    pool_size: int = 30_000
    islands: int = 3
    epochs: int = 3
    population: int = 6
    children: int = 60
    seed: int = 0


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, with ids as little-endian unsigned 32-bit
    integers. Every piece of a document except the last has exactly ``capacity`` tokens.

    A null or empty text produces one piece containing only the end id. Texts are never truncated.
    Every row produces its own pieces, including duplicates and rows with a null id. Other columns
    are ignored. Empty input returns an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder = broadcast_encoder(documents.sparkSession, Vocabulary(tokenizer_path))

    def tokenize_batch(rows: pa.RecordBatch) -> Columns:
        ids, offsets = encoder.value.encode(rows["text"], end_id)
        counts = -(-np.diff(offsets) // capacity)
        row_indices = arrays.lengths_to_row_indices(counts)
        pieces = arrays.expand_ranges(0, counts)
        piece_offsets = np.append(offsets[row_indices] + pieces * capacity, len(ids))
        return {
            "doc_id": rows["doc_id"].take(row_indices),
            "piece": pieces,
            "start": pieces * capacity,
            "length": np.diff(piece_offsets),
            "ids": arrays.binary_array(ids, piece_offsets),
        }

    texts = documents.select(
        column(id_column).cast("long"), column(text_column).cast("string")
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(texts.toDF("doc_id", "text"), tokenize_batch, schema)


def _deserialize_ints(binary: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(binary.as_py(), "<i4").astype(np.int64)


def _serialize_ints(values: np.ndarray) -> bytes:
    return values.astype("<i4").tobytes()


def _initialize_islands(pieces: pa.RecordBatch, islands: int) -> Columns:
    """Create one row per island with the pool's sorted piece lengths and a null packing."""
    (lengths,) = numbers(pieces, "length")
    return {
        "pool": pa.repeat(pieces["pool"][0], islands),
        "island": np.arange(islands),
        "lengths": pa.repeat(_serialize_ints(np.sort(lengths)[::-1]), islands),
        **dict.fromkeys(["n_bins", "evenness", "bins"], pa.nulls(islands)),
    }


def _run_epoch(
    rows: pa.RecordBatch, epoch: int, capacity: int, plan: EvolutionSettings
) -> Columns:
    """Evolve one island, keeping its survivors and migrating a copy of the best to the next."""
    pool = rows["pool"][0].as_py()
    island = rows["island"][0].as_py()
    rng = np.random.default_rng([plan.seed, pool, island, epoch])
    problem = PackingProblem(_deserialize_ints(rows["lengths"][0]), capacity, rng)
    packings = [_deserialize_ints(bins) for bins in rows["bins"].drop_null()]
    if not packings:
        packings = [
            problem.founder(_INITIAL_POPULATION_NOISE * bool(n))
            for n in range(plan.population)
        ]
    survivors = problem.evolve(packings, plan.population, plan.children)
    packings = [survivors[0], *survivors]
    n_bins, evenness = np.array([problem.cost(bins) for bins in packings]).T
    return {
        "pool": np.full(len(packings), pool),
        "island": np.array([(island + 1) % plan.islands] + [island] * len(survivors)),
        "n_bins": n_bins,
        "evenness": evenness,
        "lengths": pa.repeat(rows["lengths"][0], len(packings)),
        "bins": pa.array(map(_serialize_ints, packings), pa.binary()),
    }


def _place(rows: pa.RecordBatch) -> Columns:
    """Assign each piece in a pool a sequence and an offset, using the pool's best packing."""
    packings = rows.filter(rows["bins"].is_valid())
    ranked = packings.sort_by(
        [(name, "ascending") for name in ("n_bins", "evenness", "bins")]
    )
    keys, lengths = numbers(rows.filter(rows["bins"].is_null()), "key", "length")
    bins = _deserialize_ints(ranked["bins"][0])
    order = np.lexsort([keys, -lengths])[np.argsort(bins, kind="stable")]
    keys = keys[order]
    offsets = arrays.lengths_to_offsets(lengths[order])[:-1]
    bin_starts = np.repeat(*arrays.find_runs(np.sort(bins)))
    return {
        "key": keys,
        "sequence_id": keys[bin_starts],
        "offset": offsets - offsets[bin_starts],
    }


def _compute_placements(
    items: DataFrame, capacity: int, plan: EvolutionSettings
) -> DataFrame:
    """Return ``key, sequence_id, offset`` for the items shorter than ``capacity``."""
    length = F.col("length")
    is_invalid = length.isNull() | ~length.between(0, capacity)
    n_short, n_invalid = items.select(
        F.count_if(length < capacity), F.count_if(is_invalid)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 0 to {capacity}")
    pool = F.pmod(F.xxhash64("key"), F.lit(n_short // plan.pool_size + 1))
    pooled = items.filter(length < capacity).withColumn("pool", pool)
    initialize = partial(_initialize_islands, islands=plan.islands)
    packings = map_groups(pooled, ["pool"], initialize, _PACKING_FIELDS)
    for epoch in range(plan.epochs):
        run_epoch = partial(_run_epoch, epoch=epoch, capacity=capacity, plan=plan)
        packings = map_groups(packings, ["pool", "island"], run_epoch, _PACKING_FIELDS)
    combined = pooled.unionByName(
        packings.drop("island", "lengths"), allowMissingColumns=True
    )
    return map_groups(
        combined, ["pool"], _place, "key long, sequence_id long, offset long"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    evolution: EvolutionSettings = EvolutionSettings(),
    *,
    length_column: str = "length",
) -> DataFrame:
    """Pack pieces into sequences, adding or replacing the ``sequence_id`` and ``offset`` columns.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. No pool uses more
    sequences than best-fit decreasing would. The search is seeded, so the result is deterministic
    for the same input and partitioning, even when tasks are retried.

    Every row is placed exactly once, including duplicates, and ties in length follow input order.
    Other columns of any type are passed through. A null, negative or oversized length raises an
    error; :func:`tokenize_and_split` never produces one. Empty input returns an empty result.
    """
    if (
        min(
            evolution.pool_size,
            evolution.islands,
            evolution.epochs,
            evolution.population,
        )
        < 1
    ):
        raise ValueError(f"{evolution} leaves nothing to search with")
    source = PositionalColumns(pieces)
    length = source[length_column].cast("long").alias("length")
    # Materialize the pieces to keep the generated keys stable and avoid tokenizing twice.
    keyed = materialize(
        source.rows.withColumn("key", F.monotonically_increasing_id()), "pieces"
    )
    placements = _compute_placements(keyed.select("key", length), capacity, evolution)
    # A full-length piece has no placement row and becomes its own sequence.
    placement_columns = {
        "sequence_id": F.coalesce("sequence_id", "key"),
        "offset": F.coalesce("offset", F.lit(0)),
    }
    return source.restore(keyed.join(placements, "key", "left"), placement_columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, ids, doc_ids, offsets``, without padding.

    The offsets mark the start of each piece, which a trainer needs to mask attention between them.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
