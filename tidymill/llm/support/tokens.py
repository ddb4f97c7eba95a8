"""Tokenize texts, using a cache to encode each distinct word only once per executor.

Token ids are packed into binary values as little-endian unsigned 32-bit integers. Spark shuffles
and hashes these without deserializing each id. Decode them with ``numpy.frombuffer(ids, "<u4")``.
"""

import json
import os
import re
from array import array
from functools import cached_property
from operator import attrgetter
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tidymill.llm.kernels.arrays import binary_array, flatten_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHE_BYTES = 48 << 20
# Latin, Greek and Cyrillic letters, none of which combines with the preceding letter.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PUNCTUATION = ".,;:!?"
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(character.encode()[-2:], "big")
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace()
]
_IS_SPACE, _IS_LETTER, _IS_PUNCTUATION = (
    np.array([predicate(bytes([byte])) for byte in range(256)])
    for predicate in (bytes.isspace, bytes.isalpha, _PUNCTUATION.encode().__contains__)
)
_PROBE_TEXT = "It's 1234.\n\n  Two,three!? four.'s  \tFünf;\r\n(six). \n"


class ChunkTokenizer(Protocol):
    """The tokenizer interface required by :class:`TextEncoder`."""

    def encode_chunks(self, chunks: list[str]) -> pa.Array:
        """Return the packed token ids for each text chunk."""


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], filename))


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at token boundaries and return the chunks and each text's first chunk index.

    Texts are split where ASCII whitespace follows non-whitespace, and where punctuation follows an
    ASCII letter, as no token can span these positions. Each chunk is roughly one word plus its
    leading whitespace.
    """
    data, offsets = flatten_bytes(texts)
    is_space = _IS_SPACE[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    after_multibyte = np.flatnonzero(is_boundary[2:] & (data[1:] >= 0x80)) + 2
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    punctuation_positions = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
    is_boundary[punctuation_positions[_IS_LETTER[data[punctuation_positions - 1]]]] = (
        True
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class TextEncoder:
    """Encodes texts chunk by chunk, using a size-bounded cache."""

    def __init__(self, model: ChunkTokenizer, cache_bytes: int = CACHE_BYTES) -> None:
        self.model = model
        self._cache_bytes = cache_bytes
        self._chunks = self._ids = pa.array([], pa.binary())
        self._was_reused = np.zeros(0, bool)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending ``end_id`` to each text if set."""
        chunks, chunk_offsets = split_chunks(texts)
        chunks = chunks.dictionary_encode()
        data, byte_offsets = flatten_bytes(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        ids = data.view(TOKEN_ID_DTYPE)
        offsets = byte_offsets[chunk_offsets] // TOKEN_ID_DTYPE.itemsize
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._ids.nbytes > self._cache_bytes:
            self._chunks = self._chunks.filter(self._was_reused)
            self._ids = self._ids.filter(self._was_reused)
            self._was_reused = np.zeros(len(self._chunks), bool)
        input_indices = (
            pc.index_in(self._chunks, value_set=distinct_chunks)
            .fill_null(-1)
            .to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        self._was_reused[cache_hits] = True
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        new_chunks = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
            len(new_chunks)
        )
        decoded_chunks = [
            raw.decode(errors="replace") for raw in new_chunks.to_numpy(False)
        ]
        new_ids = [self.model.encode_chunks(decoded_chunks)] if decoded_chunks else []
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._was_reused = np.pad(self._was_reused, (0, len(new_chunks)))
        return self._ids.take(cache_indices)


class Vocabulary:
    """A ``tokenizers`` JSON file, loaded on the driver and serialized to tasks.

    Truncation and padding are disabled. A tokenizer is rejected if its tokens can span the chunk
    boundaries produced by :func:`split_chunks`.
    """

    def __init__(self, path: str) -> None:
        self._source = Path(path).read_text(encoding="utf-8")
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        probe = " ".join(
            [_PROBE_TEXT, *(token.content for token in added_tokens), _PROBE_TEXT]
        )
        chunked_ids, _ = TextEncoder(self).encode(pa.array([probe]))
        if (
            chunked_ids.tolist()
            != self.tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"{path} does not split texts into words before it encodes them"
            )

    def __getstate__(self) -> dict:
        return {"_source": self._source}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying ``tokenizers.Tokenizer``."""
        tokenizer = Tokenizer.from_str(self._source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def settings(self) -> dict:
        """Return the parsed tokenizer JSON."""
        return json.loads(self._source)

    def size(self) -> int:
        """Return the highest token id plus one."""
        return max(self.tokenizer.get_vocab().values()) + 1

    def _split(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    @cached_property
    def _plain_words(self) -> tuple[re.Pattern, dict[int, str]]:
        """Probe the tokenizer to build a fast-path regex and translation table for plain words.

        A plain word is a run of letters with an optional leading space. Most chunks are plain
        words, and pre-tokenizing them costs twice as much as encoding them. The regex matches
        nothing if the tokenizer does not map them character by character.
        """
        splits = {letter: self._split(f"a{letter}a") for letter in _LETTERS}
        char_map = {
            ord(letter): words[0][1:-1]
            for letter, words in splits.items()
            if len(words) == 1
        }
        letters = "".join(map(chr, char_map))
        char_map[ord(" ")] = self._split(" a")[0][:-1]
        pattern = re.compile(f" ?[{letters}a]+")
        probes = [letters, " " + letters[::-1], *letters]
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        matches_tokenizer = all(
            self._split(probe) == [probe.translate(char_map)] for probe in probes
        )
        if matches_tokenizer and not any(
            pattern.fullmatch(token.content) for token in added_tokens
        ):
            return pattern, char_map
        return re.compile("(?!)"), {}

    def words(self, text: str) -> list[str]:
        """Normalise and pre-tokenize text into words. The text must not contain added tokens."""
        pattern, char_map = self._plain_words
        return (
            [text.translate(char_map)] if pattern.fullmatch(text) else self._split(text)
        )

    def encode_chunks(self, chunks: list[str]) -> pa.Array:
        """Encode each chunk with the tokenizer, without adding special tokens."""
        (pattern, char_map), tokenizer = self._plain_words, self.tokenizer
        encode_word = tokenizer.model.tokenize
        get_id = attrgetter("id")
        ids, offsets = array("I"), array("q", [0])
        for chunk in chunks:
            if pattern.fullmatch(chunk):
                ids.extend(map(get_id, encode_word(chunk.translate(char_map))))
            else:
                ids.extend(tokenizer.encode(chunk, add_special_tokens=False).ids)
            offsets.append(len(ids))
        return binary_array(np.asarray(ids, TOKEN_ID_DTYPE), np.asarray(offsets))


def broadcast_encoder(spark: SparkSession, model: ChunkTokenizer) -> Broadcast:
    """Broadcast an encoder, which is about the size of its vocabulary.

    Python workers reuse it across tasks, so its cache stays warm for the whole stage.
    """
    return spark.sparkContext.broadcast(TextEncoder(model))
