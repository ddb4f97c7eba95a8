"""BPE encoding and decoding with a compiled automaton, matching the output of ``tokenizers``.

The merges of a byte-level vocabulary are compiled once on the driver and broadcast. No shuffle is
needed: tasks pre-tokenise text with the vocabulary's own normaliser and pattern, then run each
distinct word through the automaton. Decoding emits the transition label for each token ID.
"""

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tidymill.llm.kernels.arrays import binary_array, flatten_bytes, lengths_to_offsets
from tidymill.llm.kernels.bpe_automaton import BpeAutomaton
from tidymill.llm.support.tasks import Columns, per_row
from tidymill.llm.support.tokens import TOKEN_ID_DTYPE, Vocabulary, broadcast_encoder
from tidymill.operators.columns import column


def _byte_characters() -> list[str]:
    """Build the byte-to-Unicode table: visible bytes map to themselves, others to U+0100 and up."""
    visible_bytes = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in visible_bytes else next(unused_code_points))
        for byte in range(256)
    ]


_CHARACTERS = _byte_characters()
_TO_LATIN_1 = {ord(character): byte for byte, character in enumerate(_CHARACTERS)}


def _token_to_bytes(spelling: str) -> bytes:
    return spelling.translate(_TO_LATIN_1).encode("latin-1")


def _validate_tokenizer_settings(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = {
        "a model other than BPE": model["type"] != "BPE",
        "an alphabet other than bytes": all(
            step.get("type") != "ByteLevel"
            for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        ),
        "its decoder": (settings["decoder"] or {}).get("type")
        not in (None, "ByteLevel"),
        **{option: model.get(option) for option in options},
        **{
            f"{flag} tokens": any(t[flag] for t in settings["added_tokens"])
            for flag in flags
        },
    }
    if violations := [name for name, is_used in unsupported.items() if is_used]:
        raise ValueError(
            f"the automaton cannot follow a vocabulary with {', '.join(violations)}"
        )


class CompiledBpe:
    """A BPE vocabulary compiled into an automaton and its transition labels."""

    def __init__(self, path: str) -> None:
        self._vocabulary = Vocabulary(path)
        settings = self._vocabulary.settings()
        _validate_tokenizer_settings(settings)
        ids = settings["model"]["vocab"]
        suffix = settings["model"].get("end_of_word_suffix")
        # The alphabet is the 256 bytes, plus an end-of-word variant of each if a suffix is set.
        self._word_end_shift = 256 if suffix else 0
        symbols = _CHARACTERS + [
            character + suffix for character in _CHARACTERS if suffix
        ]
        merges = (
            m.split(" ") if isinstance(m, str) else m
            for m in settings["model"]["merges"]
        )
        self._automaton = BpeAutomaton(
            [ids[symbol] for symbol in symbols],
            [(ids[a], ids[b], ids[a + b]) for a, b in merges],
        )
        self._special_ids = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Without a decoder, ``tokenizers`` joins the raw token strings with spaces.
        self._separator, to_bytes = (
            (b"", _token_to_bytes) if settings["decoder"] else (b" ", str.encode)
        )
        labels = {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        labels |= {
            ids[token]: to_bytes(token)
            for token in ids
            if token not in self._special_ids
        }
        self._labels = pa.array(map(labels.get, range(max(labels) + 2)), pa.binary())

    def encode_chunks(self, chunks: list[str]) -> pa.Array:
        """Encode each text chunk as packed token IDs."""
        words = []
        chunk_offsets = [0]
        special_indices = []
        special_ids = []
        for chunk in chunks:
            for i, part in enumerate(self._special.split(chunk)):
                if i % 2:
                    special_indices.append(len(words))
                    special_ids.append(self._special_ids[part])
                    words.append("")
                else:
                    words += self._vocabulary.words(part)
            chunk_offsets.append(len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = lengths_to_offsets(lengths)
        symbols = np.frombuffer(_token_to_bytes("".join(words)), np.uint8).astype(
            np.int16
        )
        symbols[offsets[1:][lengths > 0] - 1] += self._word_end_shift
        ids, offsets = self._automaton.encode(symbols, offsets)
        ids = np.insert(ids, offsets[special_indices], special_ids).astype(
            TOKEN_ID_DTYPE
        )
        return binary_array(
            ids,
            offsets[chunk_offsets] + np.searchsorted(special_indices, chunk_offsets),
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token IDs to text, skipping out-of-vocabulary IDs."""
        labels = self._labels.take(np.minimum(ids, len(self._labels) - 1))
        if labels.null_count:
            offsets = lengths_to_offsets(
                labels.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            labels = labels.drop_null()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, labels), self._separator
        )
        texts = (
            raw.decode(errors="replace")
            for raw in joined.to_numpy(zero_copy_only=False)
        )
        return pa.array(texts, pa.string())


@lru_cache(maxsize=2)
def compile_vocabulary(path: str) -> CompiledBpe:
    """Compile a vocabulary file, caching the result by path."""
    return CompiledBpe(path)


def _encode_texts(
    documents: DataFrame, path: str, text_column: str, and_decode: bool
) -> Column:
    spark = documents.sparkSession
    encoder = broadcast_encoder(spark, compile_vocabulary(path))

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encoder.value.encode(batch["text"])
        encoded = {"ids": binary_array(ids, offsets), "n_tokens": np.diff(offsets)}
        return encoded | {
            "text": encoder.value.model.decode(ids, offsets) if and_decode else None
        }

    schema = "ids binary, n_tokens long" + ", text string" * and_decode
    return per_row(spark, encode_batch, schema, text=column(text_column).cast("string"))


def encode(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    text_column: str = "text",
    output: str = "encoded",
) -> DataFrame:
    """Tokenise each document into the struct column ``output``, with ``ids`` and ``n_tokens``.

    ``ids`` is packed as little-endian unsigned 32-bit integers. No special tokens are added, but
    any that appear in the text are mapped to their IDs. Null or empty text produces no tokens, and
    texts and words are never truncated. Rows are encoded independently, so duplicates and other
    columns have no effect. An existing ``output`` column is replaced. Empty input returns no rows.
    """
    encoded = _encode_texts(documents, tokenizer_path, text_column, and_decode=False)
    return documents.withColumn(output, encoded)


def decode(
    encoded: DataFrame,
    tokenizer_path: str,
    *,
    ids_column: str = "ids",
    output: str = "text",
) -> DataFrame:
    """Decode packed token IDs, including special tokens, into the text column ``output``.

    Null input decodes to an empty string, unknown IDs are skipped and invalid UTF-8 becomes U+FFFD.
    """
    spark = encoded.sparkSession
    model = spark.sparkContext.broadcast(compile_vocabulary(tokenizer_path))

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_bytes(batch["ids"])
        return {
            "text": model.value.decode(
                data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
            )
        }

    decoded = per_row(spark, decode_batch, "text string", ids=column(ids_column))
    return encoded.withColumn(output, decoded["text"])


def round_trip(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    text_column: str = "text",
    output: str = "encoded",
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass to show the text a model would receive.

    The ``output`` struct includes the decoded ``text`` as a third field.
    """
    encoded = _encode_texts(documents, tokenizer_path, text_column, and_decode=True)
    return documents.withColumn(output, encoded)
