"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

It labels whole segments rather than tokens, so features can use an entire span: its shape, its checksum and both
boundaries. Label 0 marks a single token outside any entity.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple, Protocol

import numpy as np

OUTSIDE = 0
MAX_TOKENS = 9
# Scoring uses about 15 KB per token, so long texts are scored in blocks of this many tokens.
BLOCK_TOKENS = 512

_LOG_ZERO = -1e9


class Segment(NamedTuple):
    """An entity of type ``label`` spanning ``length`` tokens from ``start``."""

    start: int
    length: int
    label: int


class Lattice(NamedTuple):
    """The start, length and feature IDs of each candidate entity that starts in a block of ``size`` tokens."""

    size: int
    starts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


class TokenSequence(Protocol):
    """Tokens to be segmented."""

    def __len__(self) -> int: ...

    def candidates(self, starts: range) -> Iterator[tuple[int, int, Sequence]]:
        """Yield (start, length, features) for candidates beginning in ``starts``, all with the same feature count."""


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return np.log(
        np.exp(np.maximum(values - max_values, -50)).sum(axis=axis)
    ) + max_values.squeeze(axis)


@dataclass(frozen=True)
class SemiCrf:
    """A model that scores spans by ``weights[feature, label]`` and label pairs by ``transitions[label, next_label]``.

    Feature ID 0 is reserved for out-of-vocabulary features and has zero weight.
    """

    vocabulary: Mapping[tuple, int]
    weights: np.ndarray
    transitions: np.ndarray

    def lattice(self, sequence: TokenSequence, starts: range) -> Lattice:
        """Build the lattice of candidates beginning in ``starts``, with offsets relative to the start of that range."""
        encoded = [
            (
                start - starts.start,
                length,
                *[self.vocabulary.get(feature, 0) for feature in enumerate(features)],
            )
            for start, length, features in sequence.candidates(starts)
        ]
        rows = np.array(encoded, np.int32) if encoded else np.empty((0, 2), np.int32)
        return Lattice(len(starts), rows[:, 0], rows[:, 1], rows[:, 2:])

    def lattices(
        self, sequence: TokenSequence, block_tokens: int = BLOCK_TOKENS
    ) -> Iterator[Lattice]:
        """Split the sequence into consecutive lattices of at most ``block_tokens`` tokens."""
        starts = range(len(sequence))
        return (
            self.lattice(sequence, starts[offset : offset + block_tokens])
            for offset in starts[::block_tokens]
        )

    def scores(self, lattice: Lattice, size: int) -> np.ndarray:
        """Return segment scores indexed by ``[start, length - 1, label]``, padded to ``size`` with outside tokens."""
        scores = np.full((size, MAX_TOKENS, len(self.transitions)), _LOG_ZERO)
        scores[lattice.starts, lattice.lengths - 1, 1:] = self.weights[
            lattice.features.T, 1:
        ].sum(axis=0)
        scores[:, 0, OUTSIDE] = 0
        return scores

    def decode(self, lattices: Iterable[Lattice]) -> list[Segment]:
        """Viterbi-decode consecutive lattices into entities, choosing boundaries and labels jointly.

        Paths that extend past a lattice carry over to the next, so block boundaries do not affect the result.
        Only backpointers are retained for processed lattices.
        """
        n_labels = len(self.transitions)
        size = 0
        backpointers = []
        best = np.full((MAX_TOKENS, n_labels), -np.inf)
        best_starts = np.zeros((MAX_TOKENS, n_labels), np.int32)
        best[0, OUTSIDE] = 0
        for lattice in lattices:
            prev_labels = np.zeros((lattice.size, n_labels), np.int32)
            best = np.concatenate(
                [best[-MAX_TOKENS:], np.full(prev_labels.shape, -np.inf)]
            )
            best_starts = np.concatenate(
                [best_starts[-MAX_TOKENS:], np.zeros_like(prev_labels)]
            )
            for start, scores in enumerate(self.scores(lattice, lattice.size)):
                incoming = best[start, :, None] + self.transitions
                prev_labels[start] = incoming.argmax(axis=0)
                path_scores = incoming.max(axis=0) + scores
                ends = slice(start + 1, start + 1 + MAX_TOKENS)
                best_starts[ends][path_scores > best[ends]] = size + start
                np.maximum(best[ends], path_scores, out=best[ends])
            backpointers.append((best_starts[1 : lattice.size + 1], prev_labels))
            size += lattice.size

        best_starts, prev_labels = map(np.concatenate, zip(*backpointers))
        segments = []
        end = size
        label = int((best[-MAX_TOKENS] + self.transitions[:, OUTSIDE]).argmax())
        while end:
            start = int(best_starts[end - 1, label])
            if label != OUTSIDE:
                segments.append(Segment(start, end - start, label))
            end, label = start, int(prev_labels[start, label])
        return segments[::-1]

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward on a batch of ``scores`` to get segment marginals and expected transition counts."""
        batch_size, size, _, n_labels = scores.shape
        # ``forward`` stores position p at p + MAX_TOKENS, so lookbacks before the start of the sequence stay in bounds.
        alpha = np.full((batch_size, size + 1, n_labels), _LOG_ZERO)
        padding = np.full_like(scores[:, :1], _LOG_ZERO)
        forward = np.concatenate([padding.repeat(MAX_TOKENS, axis=1), scores], axis=1)
        alpha[:, 0, OUTSIDE], lengths = 0, np.arange(MAX_TOKENS)
        for start in range(size):
            forward[:, start + MAX_TOKENS] += _logsumexp(
                alpha[:, start, :, None] + self.transitions, 1
            )[:, None]
            alpha[:, start + 1] = _logsumexp(
                forward[:, start + MAX_TOKENS - lengths, lengths], 1
            )

        beta = np.full((batch_size, size + MAX_TOKENS, n_labels), _LOG_ZERO)
        beta[:, size, OUTSIDE] = -alpha[:, size, OUTSIDE]
        segment_logp = forward[:, MAX_TOKENS:]
        transition_logp = np.empty((batch_size, size, n_labels, n_labels))
        for start in reversed(range(size)):
            next_beta = beta[:, start + 1 : start + 1 + MAX_TOKENS]
            segment_logp[:, start] += next_beta
            outgoing = (
                self.transitions + _logsumexp(scores[:, start] + next_beta, 1)[:, None]
            )
            beta[:, start], transition_logp[:, start] = (
                _logsumexp(outgoing, 2),
                alpha[:, start, :, None] + outgoing,
            )
        return np.exp(np.maximum(segment_logp, -50)), np.exp(
            np.maximum(transition_logp, -50)
        ).sum(axis=(0, 1))

    def gradient(
        self, batch: Sequence[tuple[Lattice, Sequence[Segment]]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the batch's negative log-likelihood with respect to the weights and transitions."""
        size = max(lattice.size for lattice, _ in batch) + 1
        errors, transition_grad = self.marginals(
            np.stack([self.scores(lattice, size) for lattice, _ in batch])
        )
        for error, (_, entities) in zip(errors, batch):
            path, prev_end = [OUTSIDE], 0
            for start, length, label in sorted(entities):
                error[start, length - 1, label] -= 1
                path = [*path, *[OUTSIDE] * (start - prev_end), label]
                prev_end = start + length
            path += [OUTSIDE] * (size - prev_end)
            np.subtract.at(transition_grad, (path[:-1], path[1:]), 1)

        features = np.concatenate([lattice.features for lattice, _ in batch])
        errors = np.concatenate(
            [
                err[lattice.starts, lattice.lengths - 1]
                for err, (lattice, _) in zip(errors, batch)
            ]
        )
        weight_grad = np.zeros_like(self.weights)
        for label in range(1, weight_grad.shape[1]):
            weight_grad[:, label] = np.bincount(
                features.ravel(),
                errors[:, label].repeat(features.shape[1]),
                len(weight_grad),
            )
        weight_grad[0] = 0
        return weight_grad, transition_grad


def _build_vocabulary(
    sequences: Sequence[TokenSequence], min_count: int = 3
) -> dict[tuple, int]:
    """Assign IDs to features in the order they reach ``min_count``. Most never do, so only hashes are counted."""
    counts, vocabulary = Counter(), {}
    for sequence in sequences:
        candidates = sequence.candidates(range(len(sequence)))
        for feature in chain.from_iterable(
            enumerate(features) for _, _, features in candidates
        ):
            if feature not in vocabulary:
                counts[key := hash(feature)] += 1
                if counts[key] == min_count:
                    vocabulary[feature] = len(vocabulary) + 1
    return vocabulary


def train(
    examples: Sequence[tuple[TokenSequence, Sequence[Segment]]],
    n_labels: int,
    epochs: int = 6,
    batch_size: int = 64,
    learning_rate: float = 0.4,
    dropout: float = 0.15,
) -> SemiCrf:
    """Fit a model to labelled sequences by maximum likelihood with AdaGrad. Training is deterministic.

    Feature dropout makes the model robust to unseen features.
    """
    vocabulary = _build_vocabulary([sequence for sequence, _ in examples])
    model = SemiCrf(
        vocabulary,
        np.zeros((len(vocabulary) + 1, n_labels)),
        np.zeros((n_labels, n_labels)),
    )
    lattices = [
        (model.lattice(sequence, range(len(sequence))), entities)
        for sequence, entities in examples
    ]
    rng = np.random.default_rng(0)
    parameters = (model.weights, model.transitions)
    grad_sq_sums = [np.full_like(param, 0.1) for param in parameters]

    def apply_dropout(lattice: Lattice) -> Lattice:
        return lattice._replace(
            features=lattice.features * (rng.random(lattice.features.shape) >= dropout)
        )

    for _ in range(epochs):
        order = rng.permutation(len(lattices))
        for offset in range(0, len(order), batch_size):
            batch = [
                (apply_dropout(lattices[i][0]), lattices[i][1])
                for i in order[offset : offset + batch_size]
            ]
            for param, grad_sq_sum, grad in zip(
                parameters, grad_sq_sums, model.gradient(batch)
            ):
                grad_sq_sum += grad**2
                param -= learning_rate * grad / np.sqrt(grad_sq_sum)
    return model
