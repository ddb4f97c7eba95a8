"""Exact substring deduplication with sparse suffix arrays, keeping the first occurrence.

Every window of the minimum length has an anchor: its minimizer, the short substring with the
smallest hash. Identical windows have the same anchor at the same offset, so suffixes only need to
be sorted at anchors, and only within their anchor's bucket. The job has three steps:

1. Count anchors across the corpus and drop those that occur only once.
2. Shuffle each remaining anchor's context (the bytes of the windows that share it) to the anchor's
   bucket. A suffix sort using hash comparisons finds exactly which windows duplicate earlier ones.
3. Group the duplicate windows by document and remove them.

Skewed buckets that are too large for one task are split. Their contexts are first sorted map-side
to resolve local duplicates, then each remaining window is bucketed by a hash of its full content.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from tidymill.llm.kernels import arrays
from tidymill.llm.kernels.hashing import byte_window_hashes, mix64, minimizer_positions
from tidymill.llm.kernels.suffix_sort import later_windows
from tidymill.llm.support import tasks
from tidymill.llm.support.corpus import DOCUMENT_KEY, DOCUMENT_KEY_FIELDS, Corpus
from tidymill.llm.support.repeats import find_repeated_records
from tidymill.llm.support.tasks import Batches, Columns, numbers
from tidymill.operators.joins import lookup_join
from tidymill.operators.skew import get_shuffle_partitions
from tidymill.sources.storage import ScratchTables

# A bucket is split if it exceeds the average contexts per partition, clamped to these bounds.
MIN_SPLIT_CONTEXTS = 1_000
MAX_BUCKET_CONTEXTS = 50_000
BLOCK_CONTEXTS = 20_000
_MAX_ANCHOR_BYTES = 32
# Number of windows scanned for anchors at a time, sized to keep the working arrays in CPU cache.
_SCAN_WINDOWS = 1 << 15

# ``count`` consecutive windows from byte ``start``, with their anchor at ``start + anchor``.
_RANGE_FIELDS = f"{DOCUMENT_KEY_FIELDS}, start int, count int"
_ANCHOR_FIELDS = f"fingerprint long, {_RANGE_FIELDS}, anchor int"
_CONTEXT = pa.schema(
    {
        "fingerprint": pa.int64(),
        "doc_id": pa.int64(),
        **dict.fromkeys(["variant", "start", "count", "anchor"], pa.int32()),
        "context": pa.binary(),
    }
)
_RESULT_FIELDS = (
    "text string, kept binary, n_bytes long, n_removed long,"
    " spans array<struct<start: long, length: long>>"
)


def _anchor_bytes(length: int) -> int:
    return min(_MAX_ANCHOR_BYTES, (length + 2) // 3)


def _extract_anchors(rows: pa.RecordBatch, length: int) -> dict[str, np.ndarray]:
    """Return one record per run of consecutive windows that share an anchor."""
    data, offsets = arrays.flatten_bytes(rows["text"])
    anchor_bytes = _anchor_bytes(length)
    candidates = [np.zeros((3, 0), np.int64)]
    for offset in range(0, len(data) - length + 1, _SCAN_WINDOWS):
        hashes = byte_window_hashes(
            data[offset : offset + _SCAN_WINDOWS + length - 1], anchor_bytes
        )
        minimizers = minimizer_positions(hashes, length - anchor_bytes + 1)
        run_starts, _ = arrays.find_runs(minimizers)
        minimizers = minimizers[run_starts]
        candidates.append(
            np.stack(
                [
                    offset + run_starts,
                    offset + minimizers,
                    mix64(hashes[minimizers]).view(np.int64),
                ]
            )
        )
    candidates = np.concatenate(candidates, axis=1)
    starts, anchors, fingerprints = candidates[:, arrays.mark_run_starts(candidates[1])]
    # The scan ignores document boundaries, so keep only the windows inside the anchor's document.
    row_indices = np.searchsorted(offsets, anchors, "right") - 1
    ends = np.minimum(
        np.append(starts, len(data))[1:], offsets[row_indices + 1] - length + 1
    )
    starts = np.maximum(starts, offsets[row_indices])
    records = {
        "fingerprint": fingerprints,
        **{name: rows[name].to_numpy()[row_indices] for name in DOCUMENT_KEY},
        "start": (starts - offsets[row_indices]).astype("i4"),
        "count": (ends - starts).astype("i4"),
        "anchor": (anchors - starts).astype("i4"),
    }
    return {name: values[starts < ends] for name, values in records.items()}


def _find_repeated_anchors(
    texts: DataFrame, length: int, scratch: ScratchTables
) -> DataFrame:
    """Group repeated anchors by document, flagging those in skewed buckets that must be split."""
    anchors = find_repeated_records(
        texts, partial(_extract_anchors, length=length), _ANCHOR_FIELDS
    )
    anchors = scratch.store(anchors, "anchors")
    avg_partition_size = anchors.count() // get_shuffle_partitions(anchors)
    skew_threshold = min(
        max(avg_partition_size, MIN_SPLIT_CONTEXTS), MAX_BUCKET_CONTEXTS
    )
    skew_flags = anchors.groupBy("fingerprint").agg(
        (F.count("*") > skew_threshold).alias("is_crowded")
    )
    hot_keys = scratch.store(skew_flags.filter("is_crowded"), "crowded-anchors")
    flagged = lookup_join(anchors, hot_keys, ["fingerprint"]).fillna(
        {"is_crowded": False}
    )
    anchor = F.struct("start", "count", "anchor", "is_crowded")
    return flagged.groupBy(*DOCUMENT_KEY).agg(F.collect_list(anchor).alias("anchors"))


def _fingerprints(strings: pa.Array) -> np.ndarray:
    digests = map(xxh3_64_digest, strings.to_numpy(zero_copy_only=False))
    return np.frombuffer(b"".join(digests), np.int64)


def _context_batch(columns: Columns) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in _CONTEXT.names}).cast(
        _CONTEXT
    )


class _SortedContexts:
    """Contexts sorted by bucket and corpus position, with duplicates of earlier windows flagged."""

    def __init__(self, contexts: pa.RecordBatch, length: int) -> None:
        start, anchor, *sort_keys = numbers(
            contexts, "start", "anchor", "fingerprint", *DOCUMENT_KEY
        )
        sort_keys.append(start + anchor)
        order = np.lexsort(sort_keys[::-1])
        self.contexts = contexts.take(order)
        self._length = length
        self._data, self._offsets = arrays.flatten_bytes(self.contexts["context"])
        _, bucket_sizes = arrays.find_runs(sort_keys[0][order])
        ranks = np.cumsum(arrays.mark_run_starts(*(key[order] for key in sort_keys)))
        self._is_later = later_windows(
            self._data, self._offsets, anchor[order], bucket_sizes, ranks, length
        )
        (counts,) = numbers(self.contexts, "count")
        self._owners = arrays.lengths_to_row_indices(counts)
        self._shifts = arrays.expand_ranges(0, counts)

    def _places(self, windows: np.ndarray) -> dict[str, np.ndarray]:
        names = [*DOCUMENT_KEY, "start"]
        positions = {
            name: self.contexts[name].to_numpy()[self._owners[windows]]
            for name in names
        }
        positions["start"] += self._shifts[windows]
        return positions | {"anchor": np.zeros(len(windows), np.int32)}

    def later_ranges(self) -> pa.RecordBatch:
        """Return the ranges of duplicate windows. They have no context and can go to any bucket."""
        run_starts, counts = arrays.find_runs(self._owners, self._is_later)
        is_duplicate = self._is_later[run_starts]
        ranges = self._places(run_starts[is_duplicate]) | {
            "count": counts[is_duplicate]
        }
        null_contexts = pa.nulls(is_duplicate.sum(), pa.binary())
        return _context_batch(
            ranges | {"fingerprint": ranges["doc_id"], "context": null_contexts}
        )

    def earliest_windows(self) -> Batches:
        """Yield each window's first occurrence as a separate context, keyed by its content hash."""
        first_occurrences = np.flatnonzero(~self._is_later)
        for block_start in range(0, len(first_occurrences), BLOCK_CONTEXTS):
            windows = first_occurrences[block_start : block_start + BLOCK_CONTEXTS]
            starts = self._offsets[self._owners[windows]] + self._shifts[windows]
            contexts = arrays.extract_ranges(
                self._data, starts, np.full(len(starts), self._length)
            )
            content_columns = {
                "fingerprint": _fingerprints(contexts),
                "context": contexts,
            }
            yield _context_batch(
                self._places(windows)
                | content_columns
                | {"count": np.ones_like(windows)}
            )

    def still_needed(self, fingerprint: int) -> pa.RecordBatch:
        """Return the contexts in the given bucket that contain a window's first occurrence."""
        has_first_occurrence = np.zeros(self.contexts.num_rows, bool)
        has_first_occurrence[self._owners[~self._is_later]] = True
        (fingerprints,) = numbers(self.contexts, "fingerprint")
        return self.contexts.filter(
            has_first_occurrence & (fingerprints == fingerprint)
        )


def _extract_contexts(batches: Batches, length: int) -> Iterator[Columns]:
    """Extract the contexts of repeated anchors, splitting those in skewed buckets into windows."""
    for rows in tasks.slice_batches(batches):
        data, offsets = arrays.flatten_bytes(rows["text"])
        row_indices, fields = arrays.flatten_struct_lists(rows["anchors"])
        fields |= {name: rows[name].to_numpy()[row_indices] for name in DOCUMENT_KEY}
        fields["begin"] = offsets[row_indices] + fields["start"]
        anchor_lengths = np.full(len(row_indices), _anchor_bytes(length))
        anchors = arrays.extract_ranges(
            data, fields["begin"] + fields["anchor"], anchor_lengths
        )
        fields["fingerprint"] = _fingerprints(anchors)
        bucket_order = np.lexsort(
            [fields["begin"], fields["fingerprint"], fields["is_crowded"]]
        )
        for block_start in range(0, len(row_indices), BLOCK_CONTEXTS):
            block_indices = bucket_order[block_start : block_start + BLOCK_CONTEXTS]
            block = {name: values[block_indices] for name, values in fields.items()}
            block["context"] = arrays.extract_ranges(
                data, block["begin"], block["count"] + length - 1
            )
            contexts = _context_batch(block)
            yield contexts.filter(~block["is_crowded"])
            if block["is_crowded"].any():
                skewed_contexts = _SortedContexts(
                    contexts.filter(block["is_crowded"]), length
                )
                yield skewed_contexts.later_ranges()
                yield from skewed_contexts.earliest_windows()


def _find_duplicate_ranges(
    batches: Batches, length: int, block_contexts: int
) -> Iterator[Columns]:
    """Find duplicate ranges block by block, carrying over buckets that span a block boundary."""
    carryover = []
    for block in tasks.coalesce_batches(map(_context_batch, batches), block_contexts):
        yield block.filter(block["context"].is_null())
        if block["context"].null_count < block.num_rows:
            contexts = _SortedContexts(
                pa.concat_batches([*carryover, block.drop_null()]), length
            )
            yield contexts.later_ranges()
            carryover = [contexts.still_needed(block["fingerprint"][-1].as_py())]


def _remove_duplicate_ranges(rows: pa.RecordBatch, length: int) -> Columns:
    data, offsets = arrays.flatten_bytes(rows["text"])
    row_indices, ranges = arrays.flatten_struct_lists(rows["ranges"])
    row_indices, starts, lengths = arrays.merge_ranges(
        row_indices, ranges["start"], ranges["count"] + length - 1
    )
    abs_starts = offsets[row_indices] + starts
    abs_ends = abs_starts + lengths
    remaining_bytes = arrays.remove_ranges(data, offsets, abs_starts, abs_ends)
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    is_continuation[offsets] = False
    for _ in range(3):
        abs_starts = abs_starts - is_continuation[abs_starts]
        abs_ends = abs_ends + is_continuation[abs_ends]
    abs_starts[1:] = np.maximum(abs_starts[1:], abs_ends[:-1])
    valid_utf8 = arrays.remove_ranges(data, offsets, abs_starts, abs_ends)
    return {
        "text": arrays.as_text(valid_utf8, null_like=rows["text"]),
        "kept": remaining_bytes,
        "n_bytes": np.diff(offsets),
        "n_removed": np.bincount(row_indices, lengths, rows.num_rows),
        "spans": arrays.build_struct_lists(
            row_indices, rows.num_rows, start=starts, length=lengths
        ),
    }


def dedup_suffixes(
    documents: DataFrame,
    min_length: int = 100,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    output: str = "deduplicated",
) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or starts at a lower offset
    in the same document, even if the two overlap. Substrings never span documents and are matched
    against the original input, not the partially deduplicated text. Every match is verified byte
    for byte, so hash collisions cannot affect the result.

    Returns every input row with a struct column ``output``, replacing any column of that name. It
    contains ``kept`` (the remaining bytes), ``text`` (the remaining text, excluding partially
    removed characters), ``n_bytes``, ``n_removed`` and ``spans`` (the maximal removed ranges, with
    zero-based byte offsets).

    Null text counts as zero bytes and stays null. Long texts are never truncated. Rows with the
    same id and text are treated as one document and get the same result; different texts with the
    same id are ordered by hash. Rows with a null id are excluded from matching and have nothing
    removed. Empty input produces empty output.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    corpus = Corpus(documents, id_column, text_column)
    with ScratchTables(corpus.spark) as scratch:
        # Release the anchor count tables before the largest shuffle starts.
        with ScratchTables(corpus.spark) as count_scratch:
            anchors = scratch.store(
                _find_repeated_anchors(corpus.texts, min_length, count_scratch), "marks"
            )
        texts_with_anchors = corpus.texts.join(anchors, DOCUMENT_KEY)
        # Sort deterministically so that a retried task resolves the same duplicates map-side.
        contexts = tasks.map_batches(
            texts_with_anchors.sortWithinPartitions(*DOCUMENT_KEY),
            partial(_extract_contexts, length=min_length),
            f"{_ANCHOR_FIELDS}, context binary",
        )
        duplicate_ranges = tasks.map_batches(
            contexts.repartition("fingerprint").sortWithinPartitions("fingerprint"),
            partial(
                _find_duplicate_ranges, length=min_length, block_contexts=BLOCK_CONTEXTS
            ),
            _RANGE_FIELDS,
        )
        ranges = F.collect_list(F.struct("start", "count")).alias("ranges")
        ranges_by_doc = scratch.result(
            duplicate_ranges.groupBy(*DOCUMENT_KEY).agg(ranges), "later-windows"
        )
    remove_duplicates = partial(_remove_duplicate_ranges, length=min_length)
    inputs = {"text": F.col("text"), "ranges": F.col("ranges")}
    result = tasks.per_row(corpus.spark, remove_duplicates, _RESULT_FIELDS, **inputs)
    return corpus.annotate(ranges_by_doc, output, result)
