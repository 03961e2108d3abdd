"""A linear-chain conditional random field (CRF) over words, vectorised across the texts of a batch."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from opsglass.llm.buffers import (
    Words,
    flatten_to_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    mix_bits,
)

_HASH_BITS = 17
_LONGEST_GRAM, _LONGEST_AFFIX = 3, 4
_EPOCHS = 3
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 0.01
# Clip log scores so that every label keeps a non-zero potential and probabilities cannot underflow.
_MIN_SCORE = -20


class Chains(NamedTuple):
    """Texts as token sequences: split on whitespace and reduced to lower-case letters, with empty tokens dropped.

    `words` holds each token's index into the `distinct` vocabulary. Text `i` has the tokens from `bounds[i]`
    up to `bounds[i + 1]`, and `starts` and `ends` are each token's byte offsets within its text.
    """

    distinct: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Chains":
        """Tokenize a batch of texts."""
        data, offsets = flatten_to_bytes(texts)
        tokens = Words.find(data, offsets)
        encoded = tokens.as_strings().dictionary_encode()
        letters_only = pc.replace_substring_regex(
            encoded.dictionary, r"^\PL+|[^\pL\pM]+", ""
        )
        normalised = pc.utf8_lower(letters_only).dictionary_encode()
        word_ids = normalised.indices.to_numpy()[encoded.indices.to_numpy()]
        valid_idx = np.flatnonzero(
            (pc.binary_length(normalised.dictionary).to_numpy() > 0)[word_ids]
        )
        bounds = np.searchsorted(valid_idx, tokens.bounds)
        text_starts = np.repeat(offsets[:-1], np.diff(bounds))
        return cls(
            normalised.dictionary,
            word_ids[valid_idx],
            bounds,
            tokens.starts[valid_idx] - text_starts,
            tokens.ends[valid_idx] - text_starts,
        )


class Features(NamedTuple):
    """A sparse word-by-feature matrix in coordinate (COO) format, with `count` rows and implicit values of one."""

    word: np.ndarray
    feature: np.ndarray
    count: int

    @classmethod
    def of(cls, words: pa.Array, lexicon: pa.Array) -> "Features":
        """Extract hashed character n-grams, prefixes and suffixes, plus one-hot features for lexicon words."""
        data, offsets = flatten_to_bytes(words)
        # Pad with spaces to mark word boundaries.
        padded = np.insert(data, offsets, ord(" ")).tobytes().decode()
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.int64)
        word_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        char_to_word = offsets_to_segment_ids(word_offsets)
        padded_lengths = np.diff(word_offsets) + 1
        remaining_chars = (
            word_offsets[char_to_word + 1] + 1 - np.arange(len(char_to_word))
        )

        lexicon_idx = pc.index_in(words, lexicon).fill_null(-1).to_numpy()
        word_ids = [np.flatnonzero(lexicon_idx >= 0)]
        feature_ids = [lexicon_idx[lexicon_idx >= 0] + 2**_HASH_BITS]
        ngram_hashes = np.zeros(len(code_points) + 1, np.int64)
        for n in range(1, _LONGEST_AFFIX + 2):
            ngram_hashes = mix_bits(ngram_hashes[:-1] + code_points[n - 1 :])
            if n <= _LONGEST_GRAM:
                positions = np.flatnonzero(remaining_chars >= n)
            else:
                positions = np.concatenate(
                    [
                        word_offsets[:-1][padded_lengths >= n],
                        word_offsets[1:][padded_lengths > n] - n + 1,
                    ]
                )
            word_ids.append(char_to_word[positions])
            feature_ids.append(
                ngram_hashes[positions] >> (64 - _HASH_BITS) & (2**_HASH_BITS - 1)
            )
        return cls(np.concatenate(word_ids), np.concatenate(feature_ids), len(words))


@dataclass(frozen=True)
class ChainModel:
    """A linear-chain CRF with label-by-feature emission `weights` and label-to-label `transitions`."""

    labels: tuple[str, ...]
    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    def potentials(self, features: Features) -> np.ndarray:
        """Return the emission potential of each word and label, scaled so that each word's maximum is one."""
        scores = np.array(
            [
                np.bincount(features.word, row[features.feature], features.count)
                for row in self.weights
            ]
        )
        return np.exp(np.maximum(scores - scores.max(axis=0), _MIN_SCORE)).T.astype(
            np.float32, order="C"
        )

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return the marginal probability of each label at each token, given the token's whole sequence."""
        potentials = self.potentials(Features.of(chains.distinct, self.lexicon)).take(
            chains.words, axis=0
        )
        forward, backward = forward_backward(
            potentials, chains.bounds, self.transitions
        )
        return _normalise_rows(forward * backward)


def forward_backward(
    potentials: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> list[np.ndarray]:
    """Compute scaled forward and backward messages per token. Their product is proportional to the marginal.

    Tokens are packed in time-major order, longest sequence first. The sequences still active at a time
    step are then contiguous, so each step of the recursion advances all of them at once.
    """
    lengths = np.diff(bounds)
    chain_ids = offsets_to_segment_ids(bounds)
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    step_offsets = lengths_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    packed_idx = (
        step_offsets[np.arange(len(chain_ids)) - bounds[chain_ids]]
        + length_rank[chain_ids]
    )
    token_idx = np.empty_like(packed_idx)
    token_idx[packed_idx] = np.arange(len(packed_idx))
    emissions = potentials.take(token_idx, axis=0)
    exp_transitions = np.exp(transitions).astype(potentials.dtype)
    ones = np.ones_like(exp_transitions)

    forward = emissions.copy()
    backward = np.ones_like(emissions)
    offsets = step_offsets.tolist()
    step_slices = [
        (slice(prev_start, prev_start + stop - start), slice(start, stop))
        for prev_start, start, stop in zip(offsets, offsets[1:], offsets[2:])
    ]
    for prev_step, next_step in step_slices:
        message = forward[prev_step].dot(exp_transitions) * emissions[next_step]
        np.divide(message, message.dot(ones), out=forward[next_step])
    for prev_step, next_step in reversed(step_slices):
        message = (backward[next_step] * emissions[next_step]).dot(exp_transitions.T)
        np.divide(message, message.dot(ones), out=backward[prev_step])
    return [messages.take(packed_idx, axis=0) for messages in (forward, backward)]


def fit(
    batches: Sequence[tuple[Chains, np.ndarray]],
    labels: Sequence[str],
    lexicon: pa.Array,
) -> ChainModel:
    """Fit a CRF to batches of sequences and label ids by maximising the conditional likelihood with AdaGrad."""
    shapes = (len(labels), 2**_HASH_BITS + len(lexicon)), (len(labels), len(labels))
    model = ChainModel(
        tuple(labels), lexicon, *[np.zeros(shape, np.float32) for shape in shapes]
    )
    accumulators = [np.ones(shape, np.float32) for shape in shapes]
    training_batches = [
        (chains, Features.of(chains.distinct, lexicon), targets)
        for chains, targets in batches
    ]
    # The few transition weights need to change much more than the feature weights, so use a higher learning rate.
    parameters = (model.weights, model.transitions)
    learning_rates = (_LEARNING_RATE, 5 * _LEARNING_RATE)
    for batch in training_batches * _EPOCHS:
        for param, grad, accumulator, learning_rate in zip(
            parameters, compute_gradient(model, *batch), accumulators, learning_rates
        ):
            grad -= _WEIGHT_DECAY * param
            accumulator += grad**2
            param += learning_rate * grad / np.sqrt(accumulator)
    return model


def compute_gradient(
    model: ChainModel, chains: Chains, features: Features, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients (observed minus expected counts) for feature and transition weights."""
    potentials = model.potentials(features)[chains.words]
    forward, backward = forward_backward(potentials, chains.bounds, model.transitions)
    observed = np.eye(len(model.labels), dtype=np.float32)[targets]
    feature_grad = np.empty_like(model.weights)
    for label, residuals in enumerate(
        (observed - _normalise_rows(forward * backward)).T
    ):
        word_residuals = np.bincount(chains.words, residuals, features.count)
        feature_grad[label] = np.bincount(
            features.feature, word_residuals[features.word], feature_grad.shape[1]
        )

    non_initial_idx = np.setdiff1d(np.arange(len(targets)), chains.bounds)
    from_scores = forward[non_initial_idx - 1]
    to_scores = (potentials * backward)[non_initial_idx]
    exp_transitions = np.exp(model.transitions)
    normalisers = ((from_scores @ exp_transitions) * to_scores).sum(
        axis=1, keepdims=True
    )
    return feature_grad, observed[non_initial_idx - 1].T @ observed[
        non_initial_idx
    ] - exp_transitions * (from_scores.T @ (to_scores / normalisers))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((matrix.shape[1], 1), matrix.dtype))
