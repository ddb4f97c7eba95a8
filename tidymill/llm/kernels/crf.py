"""A linear-chain conditional random field (CRF) for word-level language identification.

Word features are prefixes, suffixes and byte n-grams, hashed into a shared feature space, plus
lexicon membership. Learned transition scores model switches between languages, and the
forward-backward algorithm combines both into per-word marginal probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidymill.llm.kernels.arrays import (
    expand_ranges,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from tidymill.llm.kernels.hashing import Words, mix64

FEATURE_BITS = 18
MAX_GRAM_BYTES = 4
LEXICON_WORDS = 2_000
# Exclude rarer words so that the lexicon does not simply memorise the training labels.
LEXICON_MIN_COUNT = 4
# Texts are split into chains of at most this many words, which are labelled as one batch.
CHAIN_WORDS = 128
_TRAINING_CHAIN_WORDS = 64
_CHAINS_PER_STEP = 32
_MIN_STEPS = 40
_EPOCHS = 2
_LEARNING_RATE, _TRANSITION_RATE = 0.1, 0.5
_SCORING_BATCH_SIZE = 8_192


class LetterWords:
    """Tokenized texts, lowercased and stripped of non-letters. Words with no letters are dropped.

    ``places`` holds each word's index into ``spellings``, and ``positions`` holds its index among
    all whitespace-separated words of its text.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = Words(texts)
        vocab, vocab_indices = words.vocabulary()
        letters = pc.replace_substring_regex(
            vocab.view(pa.string()), r"^\PL+|[^\pL\pM]+", ""
        )
        self.spellings = pc.utf8_lower(letters)
        nonempty = np.flatnonzero(
            pc.binary_length(self.spellings).to_numpy()[vocab_indices] > 0
        )
        self.places = vocab_indices[nonempty]
        self.counts = np.diff(np.searchsorted(nonempty, words.offsets))
        self.positions = nonempty - np.repeat(words.offsets[:-1], self.counts)


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled forward and backward messages for (position, chain, label) potentials."""
    forward = np.empty_like(potentials)
    backward = np.ones_like(potentials)
    ones = np.ones((potentials.shape[2], 1), potentials.dtype)
    for position in range(len(potentials)):
        message = potentials[position] * (
            forward[position - 1] @ transitions if position else 1
        )
        forward[position] = message / (message @ ones)
    for position in reversed(range(len(potentials) - 1)):
        message = (potentials[position + 1] * backward[position + 1]) @ transitions.T
        backward[position] = message / (message @ ones)
    return forward, backward


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / (weights @ np.ones((weights.shape[-1], 1), weights.dtype))


def _potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=-1, keepdims=True))


def _sum_by(rows: np.ndarray, values: np.ndarray, row_count: int) -> np.ndarray:
    sums = [np.bincount(rows, column, row_count) for column in values.T]
    return np.column_stack(sums).astype(np.float32)


@dataclass
class WordCrf:
    """A CRF with per-label lexicons, a (feature, label) weight matrix and transition scores."""

    lexicon_words: pa.Array
    lexicon_members: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def _features(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sparse features as parallel arrays of word indices and weight matrix rows."""
        data, offsets = flatten_bytes(tokens)
        byte_to_word = lengths_to_row_indices(np.diff(offsets))
        bytes_before = expand_ranges(0, np.diff(offsets))
        bytes_left = offsets[byte_to_word + 1] - np.arange(len(data))
        ngrams = np.zeros(len(data), np.uint64)
        word_indices, rows = [], []
        for n in range(1, MAX_GRAM_BYTES + 1):
            ngrams = ngrams << np.uint64(8) | np.roll(data, 1 - n)
            is_ngram = bytes_left >= n
            for kind, mask in enumerate(
                [is_ngram, is_ngram & (bytes_before == 0), bytes_left == n]
            ):
                word_indices.append(byte_to_word[mask])
                rows.append(
                    mix64(ngrams[mask], kind).view(np.int64) & ((1 << FEATURE_BITS) - 1)
                )
        lexicon_indices = (
            pc.index_in(tokens, self.lexicon_words).fill_null(-1).to_numpy()
        )
        matched_words = np.flatnonzero(lexicon_indices >= 0)
        match_indices, labels = np.nonzero(
            self.lexicon_members[lexicon_indices[matched_words]]
        )
        word_indices.append(matched_words[match_indices])
        rows.append((1 << FEATURE_BITS) + labels)
        return np.concatenate(word_indices), np.concatenate(rows)

    def _scores(self, tokens: pa.Array) -> np.ndarray:
        word_indices, rows = self._features(tokens)
        return _sum_by(word_indices, self.weights.take(rows, axis=0), len(tokens))

    def probabilities(self, words: LetterWords) -> np.ndarray:
        """Return each word's marginal label probabilities, conditioned on its context."""
        label_count = len(self.transitions)
        counts = words.counts
        if not len(words.places):
            return np.zeros((0, label_count), np.float32)
        starts = range(0, len(words.spellings), _SCORING_BATCH_SIZE)
        scores = [
            self._scores(words.spellings.slice(start, _SCORING_BATCH_SIZE))
            for start in starts
        ]
        # Split each text into chains of similar length, padded with neutral potentials.
        chain_counts = -(-counts // CHAIN_WORDS)
        chain_lengths = -(-counts // np.maximum(chain_counts, 1))
        chain, position = np.divmod(
            expand_ranges(0, counts), np.repeat(chain_lengths, counts)
        )
        flat_indices = (
            position * chain_counts.sum()
            + chain
            + np.repeat(lengths_to_offsets(chain_counts)[:-1], counts)
        )
        potentials = np.ones((CHAIN_WORDS, chain_counts.sum(), label_count), np.float32)
        word_potentials = _potentials(np.concatenate(scores)).take(words.places, axis=0)
        potentials.reshape(-1, label_count)[flat_indices] = word_potentials
        forward, backward = forward_backward(potentials, np.exp(self.transitions))
        forward *= backward
        return _normalize(forward.reshape(-1, label_count).take(flat_indices, axis=0))

    def _gradients(
        self, tokens: pa.Array, word_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return active weight rows and the log-likelihood gradients for them and the transitions.

        ``word_labels`` has shape (position, chain), and ``tokens`` lists the words in that order.
        """
        label_count = len(self.transitions)
        exp_transitions = np.exp(self.transitions)
        word_indices, rows = self._features(tokens)
        scores = _sum_by(word_indices, self.weights[rows], len(tokens))
        potentials = _potentials(scores).reshape(*word_labels.shape, label_count)
        forward, backward = forward_backward(potentials, exp_transitions)
        one_hot = np.eye(label_count, dtype=np.float32)[word_labels]
        residuals = (one_hot - _normalize(forward * backward)).reshape(-1, label_count)
        active_rows, rows = np.unique(rows, return_inverse=True)
        left = forward[:-1].reshape(-1, label_count)
        right = (potentials * backward)[1:].reshape(-1, label_count)
        expected = exp_transitions * (
            left.T @ (right / np.vecdot(left @ exp_transitions, right)[:, None])
        )
        observed = one_hot[:-1].reshape(-1, label_count).T @ one_hot[1:].reshape(
            -1, label_count
        )
        return (
            active_rows,
            _sum_by(rows, residuals[word_indices], len(active_rows)),
            observed - expected,
        )

    @classmethod
    def fit(cls, passages: pa.Array, labels: np.ndarray, label_count: int) -> "WordCrf":
        """Fit by maximum likelihood with AdaGrad on monolingual passages that contain letters.

        Each epoch shuffles and concatenates the passages, producing the synthetic code-switched
        text from which the transitions are learned.
        """
        words = LetterWords(passages)
        word_labels = np.repeat(labels, words.counts)
        offsets = lengths_to_offsets(words.counts)
        model = cls(
            *_build_lexicons(words, word_labels, label_count),
            weights=np.zeros(
                ((1 << FEATURE_BITS) + label_count, label_count), np.float32
            ),
            transitions=np.zeros((label_count, label_count), np.float32),
        )
        weight_sum_sq = np.ones_like(model.weights)
        transition_sum_sq = np.ones_like(model.transitions)
        chain_count = -(-len(word_labels) // _TRAINING_CHAIN_WORDS)
        batch_starts = range(0, chain_count, _CHAINS_PER_STEP)
        rng = np.random.default_rng(0)
        for _ in range(max(_EPOCHS, _MIN_STEPS // max(len(batch_starts), 1))):
            order = rng.permutation(len(labels))
            word_indices = expand_ranges(offsets[order], words.counts[order])
            word_indices = np.resize(word_indices, (chain_count, _TRAINING_CHAIN_WORDS))
            for start in batch_starts:
                batch = word_indices[start : start + _CHAINS_PER_STEP].T
                tokens = words.spellings.take(words.places[batch].ravel())
                rows, weight_grad, transition_grad = model._gradients(
                    tokens, word_labels[batch]
                )
                weight_sum_sq[rows] += weight_grad**2
                model.weights[rows] += (
                    _LEARNING_RATE * weight_grad / np.sqrt(weight_sum_sq[rows])
                )
                transition_sum_sq += transition_grad**2
                model.transitions += (
                    _TRANSITION_RATE * transition_grad / np.sqrt(transition_sum_sq)
                )
        return model


def _build_lexicons(
    words: LetterWords, word_labels: np.ndarray, label_count: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the union of each label's most frequent words and a (word, label) membership mask."""
    encoded = words.spellings.dictionary_encode()
    word_ids = encoded.indices.to_numpy()[words.places]
    is_member = np.zeros((len(encoded.dictionary), label_count), bool)
    for label in range(label_count):
        counts = np.bincount(word_ids[word_labels == label], minlength=len(is_member))
        top_words = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
        is_member[top_words, label] = counts[top_words] >= LEXICON_MIN_COUNT
    in_any_lexicon = is_member.any(axis=1)
    return encoded.dictionary.filter(in_any_lexicon), is_member[in_any_lexicon]
