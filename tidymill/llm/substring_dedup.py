"""Remove all occurrences of long duplicated word sequences, using level-wise window doubling.

A window can only be a duplicate if the shorter windows inside it are. Each level counts windows of
one length across the corpus and extends only the duplicates to twice that length: 9, 18 and then 35
words by default. Only passages that still contain candidates are passed to the next level.

At each level, a full window is represented by a probe. The first probe is its minimizer: the short
window inside it with the smallest hash. Equal full windows have equal minimizers and extend them
identically, so there are no false negatives. Adjacent windows that share a probe form a run, and
each level shuffles one record per run, or one per 14 words at the first level.

A run with an exact duplicate is resolved immediately, since all its windows are duplicates. One
copy is carried forward only if an unresolved run may share its probe. The expensive full-window
count therefore processes the boundaries of duplicated text instead of every copy in full.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.llm.kernels import arrays
from tidymill.llm.kernels.hashing import (
    Words,
    mix64,
    span_hashes,
    window_hashes,
    minimizer_positions,
)
from tidymill.llm.support.buckets import shuffle_into_buckets, iter_complete_buckets
from tidymill.llm.support.corpus import DOCUMENT_KEY, DOCUMENT_KEY_FIELDS, Corpus
from tidymill.llm.support.repeats import BLOCK_RECORDS
from tidymill.llm.support.tasks import (
    Batches,
    Columns,
    coalesce_batches,
    map_batches,
    map_texts,
    numbers,
    per_row,
    slice_batches,
)
from tidymill.sources.storage import ScratchTables

# Shorter windows repeat by chance, so counting them would prune few candidates.
SHORTEST_LEVEL = 8
# A passage is a slice of a document that starts at word offset ``first_word``.
_PASSAGE_KEY = [*DOCUMENT_KEY, "first_word"]
_PASSAGE_KEY_FIELDS = f"{DOCUMENT_KEY_FIELDS}, first_word int"
_RANGES = "array<struct<start: int, count: int>>"
_RESULT_FIELDS = "text string, n_words long, n_removed long, spans array<struct<start: long, length: long>>"
# Match status of ``count`` consecutive full windows in a passage, beginning at word ``start``.
_MATCH_DTYPE = np.dtype(
    [("doc_id", "<i8")]
    + [(name, "<i4") for name in ("variant", "first_word", "start", "count")]
    + [("repeated", "?"), ("carried", "?")]
)
# A probe collision only causes extra work; the words of a run are compared by a 128-bit hash.
_RUN_KEY = ["probe", "fingerprint", "confirmation"]
_RUN_DTYPE = np.dtype([(name, "<u8") for name in _RUN_KEY] + _MATCH_DTYPE.descr)


def level_lengths(window: int) -> list[int]:
    """Return ascending level lengths by halving ``window``, never below ``SHORTEST_LEVEL``."""
    lengths = [window]
    while (half := (lengths[0] + 1) // 2) >= SHORTEST_LEVEL:
        lengths.insert(0, half)
    return lengths


def _fingerprint_runs(
    passages: pa.RecordBatch, lengths: Sequence[int], window: int
) -> pa.RecordBatch:
    """Fingerprint each run of full windows and its probe of ``lengths[-1]`` words."""
    words = Words(passages["text"])
    hashes = words.hashes()
    min_length, probe_length = lengths[0], lengths[-1]
    rank_hashes, key_hashes = (
        window_hashes(hashes, min_length, seed=seed) for seed in range(2)
    )
    counts = np.maximum(words.counts - window + 1, 0)
    starts = arrays.expand_ranges(words.offsets[:-1], counts)
    probes = minimizer_positions(rank_hashes, window - min_length + 1)[starts]
    for prev_length, next_length in pairwise(lengths):
        # Extend the probe to the right, or to the left if it would overrun its full window.
        extended_left = np.maximum(probes - (next_length - prev_length), starts)
        probes = np.where(
            probes + next_length <= starts + window, probes, extended_left
        )
    run_starts, run_lengths = arrays.find_runs(probes)
    starts = starts[run_starts]
    probes = probes[run_starts]
    row_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    runs = {name: passages[name].to_numpy()[row_indices] for name in _PASSAGE_KEY}
    runs["start"] = (runs["first_word"] + starts - words.offsets[row_indices]).astype(
        "i4"
    )
    runs["count"] = run_lengths.astype("i4")
    runs["probe"] = span_hashes(
        key_hashes, min_length, probes, probe_length, probe_length
    )
    span_args = (
        min_length,
        starts,
        run_lengths + window - 1,
        2 * window - probe_length,
    )
    runs["fingerprint"] = span_hashes(key_hashes, *span_args)
    runs["confirmation"] = span_hashes(rank_hashes, *span_args)
    return pa.record_batch(runs)


def _mark_duplicates(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose key occurs more than once; keys must be sorted."""
    _, sizes = arrays.find_runs(*keys)
    return np.repeat(sizes > 1, sizes)


def _match_duplicate_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted runs with duplicates flagged ``repeated``, and a first-occurrence mask.

    The first occurrence is in the earliest document, so runs carried forward tend to be adjacent.
    """
    order = np.argsort(runs["probe"])
    is_tied = _mark_duplicates(runs["probe"][order])
    tied_runs = runs.take(order[is_tied])
    sort_fields = [*_RUN_KEY, *DOCUMENT_KEY, "start"]
    order[is_tied] = order[is_tied][
        np.lexsort([tied_runs[name] for name in reversed(sort_fields)])
    ]
    runs = runs.take(order)
    keys = [runs[name] for name in _RUN_KEY]
    runs["repeated"] |= _mark_duplicates(*keys)
    return runs, arrays.mark_run_starts(*keys)


def _assign_shuffle_keys(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's runs and their shuffle keys, chosen so frequent probes cannot cause skew.

    One representative per probe is sent to the probe's bucket. If distinct runs share a probe, one
    copy of each is always carried forward, and the representative is flagged accordingly. The other
    distinct runs are keyed by fingerprint, which equals the probe at the last level. Remaining
    copies are already resolved and can go to any bucket, so their keys are salted.
    """
    runs = np.zeros(block.num_rows, _RUN_DTYPE)
    for name in block.column_names:
        runs[name] = block[name].to_numpy()
    runs, is_first = _match_duplicate_runs(runs)
    runs["carried"][is_first] = _mark_duplicates(runs["probe"][is_first])
    hashes = np.where(
        arrays.mark_run_starts(runs["probe"]), runs["probe"], runs["fingerprint"]
    )
    hashes[~is_first] += np.arange(np.count_nonzero(~is_first), dtype=np.uint64)
    return runs, hashes


def _classify_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the duplicate and candidate runs of complete buckets, with document key hashes."""
    runs, is_first = _match_duplicate_runs(runs)
    group_starts, sizes = arrays.find_runs(runs["probe"])
    is_pending = runs["carried"] | (np.repeat(sizes > 1, sizes) & ~runs["repeated"])
    runs["carried"] = is_first & np.repeat(
        np.logical_or.reduceat(is_pending, group_starts), sizes
    )
    matches = runs.compress(runs["repeated"] | runs["carried"])[
        list(_MATCH_DTYPE.names)
    ].astype(_MATCH_DTYPE)
    return matches, mix64((matches["doc_id"] + matches["variant"]).view(np.uint64))


def _merge_matches_by_passage(findings: np.ndarray) -> Columns:
    """Merge matches into ranges of full windows; all matches of a passage must be present."""
    findings = findings.take(np.lexsort([findings[name] for name in _PASSAGE_KEY]))
    offsets, sizes = arrays.find_runs(*(findings[name] for name in _PASSAGE_KEY))
    columns = {name: findings[name][offsets] for name in _PASSAGE_KEY}
    ranges = arrays.lengths_to_row_indices(sizes), findings["start"], findings["count"]
    for kind in ("repeated", "carried"):
        row_indices, starts, counts = arrays.merge_ranges(
            *(arr[findings[kind]] for arr in ranges)
        )
        columns[kind] = arrays.build_struct_lists(
            row_indices, len(offsets), start=starts, count=counts
        )
    return columns


def _run_level(passages: DataFrame, lengths: Sequence[int], window: int) -> DataFrame:
    """Return each passage's duplicate (``repeated``) and candidate (``carried``) window ranges."""

    def emit_keyed_runs(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        runs = (
            _fingerprint_runs(rows, lengths, window) for rows in slice_batches(batches)
        )
        return map(_assign_shuffle_keys, coalesce_batches(runs, BLOCK_RECORDS))

    # Sort so that a retried task picks the same representatives.
    by_probe = shuffle_into_buckets(
        passages.sortWithinPartitions(*_PASSAGE_KEY), emit_keyed_runs
    )
    by_document = shuffle_into_buckets(
        by_probe,
        lambda batches: map(_classify_runs, iter_complete_buckets(batches, _RUN_DTYPE)),
    )
    return map_batches(
        by_document,
        lambda batches: map(
            _merge_matches_by_passage, iter_complete_buckets(batches, _MATCH_DTYPE)
        ),
        f"{_PASSAGE_KEY_FIELDS}, repeated {_RANGES}, carried {_RANGES}",
    )


def _select_ranges(findings: DataFrame, kind: str) -> DataFrame:
    return findings.filter(F.size(kind) > 0).select(
        *_PASSAGE_KEY, F.col(kind).alias("ranges")
    )


def _extract_candidate_passages(passages: pa.RecordBatch, window: int) -> Columns:
    """Extract one passage per contiguous range of full windows carried to the next level."""
    words = Words(passages["text"])
    row_indices, ranges = arrays.flatten_struct_lists(passages["ranges"])
    row_indices, starts, counts = arrays.merge_ranges(
        row_indices, ranges["start"], ranges["count"]
    )
    (first_word,) = numbers(passages, "first_word")
    word_indices = words.offsets[row_indices] + starts - first_word[row_indices]
    begins = words.starts[word_indices]
    ends = words.ends[word_indices + counts + window - 2]
    return {
        **{name: passages[name].take(row_indices) for name in DOCUMENT_KEY},
        "first_word": starts,
        "text": arrays.extract_ranges(words.data, begins, ends - begins),
    }


def _remove_repeated_windows(
    rows: pa.RecordBatch, window: int, keep_spacing: bool
) -> Columns:
    """Remove the words in duplicated windows, along with their trailing whitespace."""
    words = Words(rows["text"])
    row_indices, ranges = arrays.flatten_struct_lists(rows["ranges"])
    row_indices, starts, lengths = arrays.merge_ranges(
        row_indices, ranges["start"], ranges["count"] + window - 1
    )
    word_indices = words.offsets[row_indices] + starts
    next_word_starts = np.append(words.starts, len(words.data))[word_indices + lengths]
    ends = np.minimum(next_word_starts, words.text_offsets[row_indices + 1])
    cleaned = arrays.remove_ranges(
        words.data, words.text_offsets, words.starts[word_indices], ends
    )
    text = arrays.as_text(cleaned, null_like=rows["text"])
    if not keep_spacing:
        text = pc.binary_join(
            pc.ascii_split_whitespace(pc.ascii_trim_whitespace(text)), " "
        )
    return {
        "text": text,
        "n_words": words.counts,
        "n_removed": np.bincount(row_indices, lengths, rows.num_rows),
        "spans": arrays.build_struct_lists(
            row_indices, rows.num_rows, start=starts, length=lengths
        ),
    }


def dedup_substrings(
    documents: DataFrame,
    window: int = 35,
    keep_spacing: bool = True,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    output: str = "deduplicated",
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. Occurrences may be in
    the same document and may overlap; all are removed, including the first. Duplicates are detected
    in the original input, not in the text left after removal.

    Returns every row, adding or replacing the struct column ``output``: the remaining ``text``,
    ``n_words``, ``n_removed`` and the removed ``spans``, measured in words with zero-based offsets.
    If ``keep_spacing`` is false, the remaining words are joined with single spaces.

    A null or empty text has no words, and nulls are preserved. Texts are never truncated. A
    duplicate row counts as another occurrence of its text, regardless of its id. Rows with a null
    id are not compared and keep all their words. Empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    corpus = Corpus(documents, id_column, text_column)
    lengths = level_lengths(window)
    with ScratchTables(corpus.spark) as scratch:
        passages = corpus.texts.withColumn("first_word", F.lit(0))
        resolved_ranges = []
        for level, length in enumerate(lengths, 1):
            matches = scratch.store(
                _run_level(passages, lengths[:level], window), "judged-windows"
            )
            resolved_ranges.append(_select_ranges(matches, "repeated"))
            candidate_ranges = _select_ranges(matches, "carried")
            if length == window or candidate_ranges.isEmpty():
                break
            candidate_passages = map_texts(
                passages.join(candidate_ranges.hint("merge"), _PASSAGE_KEY),
                partial(_extract_candidate_passages, window=window),
                f"{_PASSAGE_KEY_FIELDS}, text binary",
            )
            passages = scratch.store(candidate_passages, "candidate-passages")
        ranges = F.flatten(F.collect_list("ranges")).alias("ranges")
        duplicates = (
            reduce(DataFrame.union, resolved_ranges).groupBy(*DOCUMENT_KEY).agg(ranges)
        )
        duplicates = scratch.result(duplicates, "repeated-windows")
    dedup = partial(_remove_repeated_windows, window=window, keep_spacing=keep_spacing)
    result = per_row(
        corpus.spark, dedup, _RESULT_FIELDS, text=F.col("text"), ranges=F.col("ranges")
    )
    return corpus.annotate(duplicates, output, result)
