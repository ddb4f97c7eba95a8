"""Line-level deduplication to remove boilerplate shared by many documents.

Only line hashes are shuffled. They are range-partitioned by hash, document and position, so a very
frequent line spans multiple partitions instead of causing skew. Tasks stream through the hashes and
compute each line's document frequency, and the results are aggregated into one run-length encoded
keep bitmap per document. The text is read again only to apply the bitmap.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tidymill.llm.kernels.arrays import (
    expand_ranges,
    lengths_to_row_indices,
    mark_run_starts,
    find_runs,
)
from tidymill.llm.support.corpus import DOCUMENT_KEY, DOCUMENT_KEY_FIELDS, Corpus
from tidymill.llm.support.tasks import (
    Batches,
    Columns,
    coalesce_batches,
    map_batches,
    map_texts,
    numbers,
)
from tidymill.operators.joins import lookup_join
from tidymill.sources.storage import ScratchTables

BLOCK_LINES = 500_000
_HASH = ["hash_high", "hash_low"]
_PLACE = [*DOCUMENT_KEY, "line"]
_LINE_FIELDS = f"hash_high long, hash_low long, {DOCUMENT_KEY_FIELDS}, line int"


def _hash_lines(rows: pa.RecordBatch, min_length: int) -> Columns:
    lines = pc.split_pattern(rows["text"].fill_null(""), "\n")
    line_counts = lines.value_lengths().to_numpy()
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    is_eligible = pc.utf8_length(keys).to_numpy() >= min_length
    key_bytes = (
        keys.filter(is_eligible).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    hash_halves = np.frombuffer(b"".join(map(xxh3_128_digest, key_bytes)), np.int64)
    row_indices = lengths_to_row_indices(line_counts)[is_eligible]
    return {
        "hash_high": hash_halves[0::2],
        "hash_low": hash_halves[1::2],
        **{name: rows[name].take(row_indices) for name in DOCUMENT_KEY},
        "line": expand_ranges(0, line_counts)[is_eligible],
    }


def _classify_lines(
    batches: Batches, min_documents: int, keep_first: bool, block_lines: int
) -> Iterator[Columns]:
    """Stream sorted lines and yield those to drop and those that are still unresolved.

    The first and last hash of a block may continue in other blocks. Their lines in the first
    ``min_documents`` documents are flagged ``is_open``, which is enough for the later global count.
    """
    for block in coalesce_batches(batches, block_lines):
        *line_hash, doc_id = numbers(block, *_HASH, "doc_id")
        starts, lengths = find_runs(*line_hash)
        documents_seen = np.cumsum(mark_run_starts(*line_hash, doc_id))
        documents_seen -= np.repeat(documents_seen[starts] - 1, lengths)
        is_dropped = np.repeat(
            documents_seen[starts + lengths - 1] >= min_documents, lengths
        )
        if keep_first:
            is_dropped[starts] = False
        is_unresolved = documents_seen <= min_documents
        is_unresolved[lengths[0] : starts[-1]] = False
        is_first_copy = mark_run_starts(*numbers(block, *_HASH, *_PLACE))
        classified = block.append_column("is_open", pa.array(is_unresolved))
        yield classified.filter((is_dropped | is_unresolved) & is_first_copy)


def _resolve_boundary_lines(
    unresolved: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the unresolved lines to drop, based on document counts across all blocks."""
    frequent_hashes = (
        unresolved.groupBy(*_HASH)
        .agg(
            F.count_distinct("doc_id").alias("documents"),
            F.min(F.struct(*_PLACE)).alias("first"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    dropped = lookup_join(unresolved, frequent_hashes, _HASH, "inner")
    return (
        dropped.filter(F.struct(*_PLACE) != F.col("first")) if keep_first else dropped
    )


def keep_bitmaps(
    corpus: Corpus,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return ``doc_id, variant, keep_flips`` for each document with at least one dropped line.

    ``keep_flips`` is the run-length encoded keep bitmap: the ascending, zero-based line numbers at
    which the bit flips. The initial state is "keep", so ``[2, 5]`` drops lines 2, 3 and 4.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1")
    classify = partial(
        _classify_lines,
        min_documents=min_documents,
        keep_first=keep_first,
        block_lines=BLOCK_LINES,
    )
    with ScratchTables(corpus.spark) as scratch:
        hashes = map_texts(
            corpus.texts, partial(_hash_lines, min_length=min_length), _LINE_FIELDS
        )
        # Materialize first, because range partitioning makes an extra pass to sample its bounds.
        sorted_hashes = (
            scratch.store(hashes, "line-hashes")
            .repartitionByRange(*_HASH, *_PLACE)
            .sortWithinPartitions(*_HASH, *_PLACE)
        )
        flagged = map_batches(
            sorted_hashes, classify, f"{_LINE_FIELDS}, is_open boolean"
        )
        flagged = scratch.store(flagged, "line-verdicts")
        resolved = _resolve_boundary_lines(
            flagged.filter("is_open"), min_documents, keep_first
        )
        dropped = (
            flagged.filter(~F.col("is_open"))
            .select(*_PLACE)
            .union(resolved.select(*_PLACE))
        )
        lines = F.collect_list("line")
        next_lines = F.transform(lines, lambda line: line + 1)
        flips = F.concat(
            F.array_except(lines, next_lines), F.array_except(next_lines, lines)
        )
        bitmaps = dropped.groupBy(*DOCUMENT_KEY).agg(
            F.sort_array(flips).alias("keep_flips")
        )
        return scratch.result(bitmaps, "keep-bitmaps")


def apply_bitmap(text: Column, keep_flips: Column) -> Column:
    """Return the struct ``text, n_lines, n_dropped, keep_flips``; a null bitmap keeps all lines."""
    flips = F.coalesce(keep_flips, F.array().cast("array<int>"))

    def build_result(lines: Column) -> Column:
        bounds = F.concat(F.array(F.lit(0)), flips, F.array(F.size(lines)))
        starts = F.filter(bounds, lambda _, index: index % 2 == 0)
        ends = F.filter(bounds, lambda _, index: index % 2 == 1)
        kept_lines = F.flatten(
            F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a))
        )
        return F.struct(
            F.when(text.isNotNull(), F.array_join(kept_lines, "\n")).alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(kept_lines)).cast("long").alias("n_dropped"),
            flips.alias("keep_flips"),
        )

    # Bind the lines to a lambda variable so the text is split once rather than once per run.
    return F.transform(
        F.array(F.split(F.coalesce(text, F.lit("")), "\n")), build_result
    )[0]


def dedup_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    output: str = "deduplicated",
) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_documents`` documents.

    Texts are split on ``\\n``. A line's key is the line trimmed of ASCII whitespace, with A-Z
    lowercased. Keys are compared by a 128-bit hash, and those shorter than ``min_length`` code
    points are always kept. ``keep_first`` keeps each key's first occurrence by id and position.

    Returns every row, adding or replacing the struct column ``output``: the remaining ``text``,
    ``n_lines``, ``n_dropped`` and the bitmap from :func:`keep_bitmaps`.

    A null or empty text counts as one empty line, and nulls are preserved. Texts are never
    truncated. Rows with the same id count as one document, and identical rows get identical
    results. Rows with a null id are not counted and keep all their lines. Empty input returns an
    empty result.
    """
    corpus = Corpus(documents, id_column, text_column)
    bitmaps = keep_bitmaps(corpus, min_documents, min_length, keep_first)
    return corpus.annotate(
        bitmaps, output, apply_bitmap(F.col("text"), F.col("keep_flips"))
    )
