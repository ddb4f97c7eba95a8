"""Store a tokenised corpus as bit-packed binary files with random access for training.

A token folder contains:

``tokens/*.bin``
    One file per shard, each covering a range of document ids. Token ids are packed at the minimum
    bit width for the vocabulary, in byte-aligned blocks. The blocks are followed by an index with
    the byte offset and token position of each block and of the end of the data (little-endian
    int64), then a trailer with the block count, the bit width (uint32 each) and the magic bytes.
``documents/``
    Parquet metadata: each document's ``shard``, ``position`` within the shard and ``n_tokens``.
``shards/``
    Parquet manifest: each shard's ``file``, ``first_token`` and ``n_tokens``. It is written last,
    so a folder without it is incomplete.

Each task attempt writes a uniquely named file, and only the attempt that Spark commits appears in
the manifest. A lost executor can leave an orphan file, but never a corrupt file in the manifest.
"""

import re
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.llm.kernels.arrays import binary_array, lengths_to_offsets, find_runs
from tidymill.llm.kernels.bit_packing import (
    bits_for,
    pack_bits,
    packed_size,
    unpack_bits,
)
from tidymill.llm.support.tasks import (
    Batches,
    Columns,
    map_batches,
    numbers,
    slice_batches,
)
from tidymill.llm.support.tokens import TOKEN_ID_DTYPE, Vocabulary, broadcast_encoder
from tidymill.operators.columns import column
from tidymill.operators.skew import get_shuffle_partitions
from tidymill.sources.storage import join_path, list_names, qualify_path

BLOCK_TOKENS = 1 << 17
_READ_TOKENS = 1 << 20
_MAGIC = b"TIDYTOK1"
_TRAILER = struct.Struct("<II8s")
_DOCUMENT_SCHEMA = "doc_id long, shard int, file string, position long, n_tokens long"
_SHARD_SCHEMA = "shard int, file string, first_token long, n_tokens long"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


class ShardWriter:
    """Appends token ids to a new shard file, finalised when the ``with`` block exits cleanly."""

    def __init__(self, path: str, bits: int, block_tokens: int = BLOCK_TOKENS) -> None:
        file_system, location = _resolve_filesystem(path)
        file_system.create_dir(location.rpartition("/")[0])
        self._file = file_system.open_output_stream(location, compression=None)
        self._bits = bits
        self._block_tokens = block_tokens
        self._directory = [(0, 0)]

    def __enter__(self) -> "ShardWriter":
        return self

    def __exit__(self, exc_type, *_) -> None:
        with self._file:
            if exc_type is None:
                self._file.write(np.array(self._directory, "<i8").tobytes())
                self._file.write(
                    _TRAILER.pack(len(self._directory) - 1, self._bits, _MAGIC)
                )

    def append(self, ids: np.ndarray) -> int:
        """Write token ids and return the position of the first one."""
        _, first_position = self._directory[-1]
        for start in range(0, len(ids), self._block_tokens):
            block = ids[start : start + self._block_tokens]
            self._file.write(pack_bits(block, self._bits))
            self._directory.append(
                (self._file.tell(), first_position + start + len(block))
            )
        return first_position


class ShardReader:
    """Random-access reader for the token ids in one shard file. Requires no Spark session."""

    def __init__(self, path: str) -> None:
        file_system, location = _resolve_filesystem(path)
        self._file = file_system.open_input_file(location)
        trailer_offset = max(self._file.size() - _TRAILER.size, 0)
        trailer = self._file.read_at(_TRAILER.size, trailer_offset)
        if len(trailer) < _TRAILER.size or not trailer.endswith(_MAGIC):
            self._file.close()
            raise ValueError(f"{path} is not a complete token file")
        block_count, self.bits, _ = _TRAILER.unpack(trailer)
        size = 16 * (block_count + 1)
        block_index = np.frombuffer(
            self._file.read_at(size, trailer_offset - size), "<i8"
        )
        self._offsets = block_index[0::2]
        self._positions = block_index[1::2].copy()

    def __enter__(self) -> "ShardReader":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def __len__(self) -> int:
        return int(self._positions[-1])

    def read(self, start: int, count: int) -> np.ndarray:
        """Return ``count`` token ids from position ``start``, reading only the required bytes."""
        end = start + count
        if not 0 <= start <= end <= len(self):
            raise IndexError(
                f"positions {start} to {end} are outside a shard of {len(self)} ids"
            )
        parts = [np.zeros(0, TOKEN_ID_DTYPE)]
        while start < end:
            block = np.searchsorted(self._positions, start, "right") - 1
            groups, n_skip = divmod(start - int(self._positions[block]), 8)
            n_read = min(end, int(self._positions[block + 1])) - start
            offset = int(self._offsets[block]) + groups * self.bits
            packed = self._file.read_at(packed_size(n_skip + n_read, self.bits), offset)
            ids = unpack_bits(
                np.frombuffer(packed, np.uint8), self.bits, n_skip + n_read
            )
            parts.append(ids[n_skip:])
            start += n_read
        return np.concatenate(parts)


def _write_shard(
    batches: Batches,
    folder: str,
    encoder: Broadcast,
    end_id: int,
    bits: int,
    block_tokens: int,
) -> Iterator[Columns]:
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    file_name = f"{shard:06d}-{uuid.uuid4().hex}.bin"
    with ShardWriter(
        join_path(folder, "tokens", file_name), bits, block_tokens
    ) as writer:
        for batch in slice_batches(chain([first_batch], batches)):
            ids, offsets = encoder.value.encode(batch["text"], end_id)
            yield {
                "doc_id": batch["doc_id"],
                "shard": pa.repeat(shard, batch.num_rows),
                "file": pa.repeat(file_name, batch.num_rows),
                "position": writer.append(ids) + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
    block_tokens: int = BLOCK_TOKENS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> dict[str, int]:
    """Tokenise documents, append ``end_id`` to each and write them to a new folder in id order.

    Writes at most ``shards`` files, by default one per shuffle partition. The folder must be on a
    filesystem that all executors can access through Arrow. Returns the document, token and file
    counts and the bit width.

    Null or empty text is encoded as just ``end_id``, and text is never truncated. Rows are not
    deduplicated: null ids sort first, and duplicate ids are ordered by text. Other columns are
    ignored. Empty input produces a valid folder with no shard files.
    """
    spark = documents.sparkSession
    folder = qualify_path(spark, folder)
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    vocabulary = Vocabulary(tokenizer_path)
    bits = bits_for(max(vocabulary.size(), end_id + 1))
    sorted_df = (
        documents.select(
            column(id_column).cast("long"), column(text_column).cast("string")
        )
        .toDF("doc_id", "text")
        .repartitionByRange(shards or get_shuffle_partitions(documents), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    write = partial(
        _write_shard,
        folder=folder,
        encoder=broadcast_encoder(spark, vocabulary),
        end_id=end_id,
        bits=bits,
        block_tokens=block_tokens,
    )
    map_batches(sorted_df, write, _DOCUMENT_SCHEMA).write.parquet(
        join_path(folder, "documents")
    )

    totals = F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_documents")
    shard_stats = sorted(
        _read_document_metadata(spark, folder)
        .groupBy("shard", "file")
        .agg(*totals)
        .collect()
    )
    offsets = list(accumulate((row.n_tokens for row in shard_stats), initial=0))
    columns = {name: [row[name] for row in shard_stats] for name in ("shard", "file")}
    columns |= {
        "first_token": offsets[:-1],
        "n_tokens": [row.n_tokens for row in shard_stats],
    }
    manifest = spark.createDataFrame(pa.table(columns), _SHARD_SCHEMA)
    manifest.coalesce(1).write.parquet(join_path(folder, "shards"))
    n_documents = sum(row.n_documents for row in shard_stats)
    return {
        "documents": n_documents,
        "tokens": offsets[-1],
        "files": len(shard_stats),
        "bits": bits,
    }


def _read_document_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_DOCUMENT_SCHEMA).parquet(join_path(folder, "documents"))


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder's document index, adding each document's global offset as ``start``."""
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(join_path(folder, "shards"))
    # Safe to broadcast: the manifest is bounded by the requested shard count, not the corpus size.
    index = _read_document_metadata(spark, folder).join(
        F.broadcast(shards["shard", "first_token"]), "shard"
    )
    return index.withColumn("start", F.col("first_token") + F.col("position")).drop(
        "first_token"
    )


def _read_document_tokens(batches: Batches, folder: str) -> Iterator[Columns]:
    """Read token ids for the given index rows, coalescing reads of adjacent documents."""
    for batch in batches:
        for run_start, run_length in zip(*find_runs(*numbers(batch, "shard"))):
            entries = batch.slice(run_start, run_length)
            positions, counts = numbers(entries, "position", "n_tokens")
            output_offsets = lengths_to_offsets(counts)[:-1]
            with ShardReader(
                join_path(folder, "tokens", entries["file"][0].as_py())
            ) as reader:
                for row, n_rows in zip(
                    *find_runs(
                        positions - output_offsets, output_offsets // _READ_TOKENS
                    )
                ):
                    offsets = lengths_to_offsets(counts[row : row + n_rows])
                    ids = reader.read(int(positions[row]), int(offsets[-1]))
                    yield entries.slice(row, n_rows).append_column(
                        "ids", binary_array(ids, offsets)
                    )


def read_token_files(
    spark: SparkSession, folder: str, index: DataFrame | None = None
) -> DataFrame:
    """Read token files as ``doc_id, start, n_tokens, ids``, with ids as packed 32-bit integers.

    To read a subset of documents, pass their rows from :func:`read_token_index` as ``index``.
    """
    index = read_token_index(spark, folder) if index is None else index
    read = partial(_read_document_tokens, folder=qualify_path(spark, folder))
    return map_batches(
        index, read, "doc_id long, start long, n_tokens long, ids binary"
    )
