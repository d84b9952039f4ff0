"""A linear-chain conditional random field (CRF) that tags each token as inside or outside a span.

With two tags, a tag sequence's score is the sum of the feature weights of its inside tokens plus a transition
weight for each adjacent pair of them. The features are the token itself, its neighbors and its affixes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadgate.llm.words import sizes_to_offsets

PREFIX_LENGTHS = (4, 5, 6)

# Reserved indices in the weight vector; feature weights start at _FIRST_FEATURE.
_UNKNOWN, _BIAS, _TRANSITION, _FIRST_FEATURE = range(4)


@dataclass(frozen=True)
class CrfModel:
    """A trained CRF. ``known`` holds the values seen in training for each feature type."""

    known: list[pa.Array]
    weights: np.ndarray

    def marginals(
        self, vocabulary: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each token's probability of being inside a span. ``offsets`` splits ``ids`` into sequences."""
        return _LinearChain(vocabulary, ids, offsets, self.known).infer(self.weights)[0]


def fit_crf(
    tokens: pa.Array, tags: pa.Array, l2: float = 0.1, iterations: int = 40
) -> CrfModel:
    """Fit a CRF to lists of ``tokens`` and boolean ``tags`` by maximizing the L2-regularized log-likelihood."""
    encoded = tokens.flatten().cast(pa.large_string()).fill_null("").dictionary_encode()
    feature_vocabs = [
        values.unique() for values in _extract_features(encoded.dictionary)
    ]
    offsets = sizes_to_offsets(tokens.value_lengths().to_numpy())
    chain = _LinearChain(
        encoded.dictionary, encoded.indices.to_numpy(), offsets, feature_vocabs
    )
    labels = (
        tags.flatten().fill_null(False).to_numpy(zero_copy_only=False).astype(float)
    )
    observed_counts = chain.counts(labels, labels[:-1] * labels[1:])

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        token_probs, pair_probs, log_partition = chain.infer(weights)
        loss = log_partition - observed_counts @ weights + l2 / 2 * weights @ weights
        return (
            loss,
            chain.counts(token_probs, pair_probs) - observed_counts + l2 * weights,
        )

    return CrfModel(
        feature_vocabs,
        minimize(compute_loss_and_gradient, np.zeros(len(observed_counts)), iterations),
    )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the inside-tag marginals for tokens and adjacent token pairs, and the log partition function.

    ``transitions[n]`` is the score for tokens ``n`` and ``n + 1`` both being inside. A score of 0 makes them
    independent, so one call can process any number of concatenated sequences.
    """
    emission = np.exp(np.clip(scores, -30, 30))
    coupling = np.exp(np.clip(transitions, -30, 30))
    forward = _forward_odds(emission, coupling)
    backward = _forward_odds(emission[::-1], coupling[::-1])[::-1]
    unary = forward * backward / emission
    pairwise = coupling * forward[:-1] * backward[1:]
    return (
        unary / (1 + unary),
        pairwise / (1 + forward[:-1] + backward[1:] + pairwise),
        np.log1p(forward).sum(),
    )


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimize ``loss_fn`` using L-BFGS with a backtracking line search.

    ``loss_fn`` must be strictly convex and return the loss and its gradient.
    """
    loss, gradient = loss_fn(x)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(iterations):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (None, None)
        direction *= (
            step @ grad_diff / (grad_diff @ grad_diff)
            if history
            else 1 / (1 + np.linalg.norm(gradient))
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        if gradient @ direction > -1e-8:
            break
        while (trial := loss_fn(x + direction))[0] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        history = [*history[-7:], (direction, trial[1] - gradient)]
        x, (loss, gradient) = x + direction, trial
    return x


class _LinearChain:
    """Concatenated token sequences, with the weight index for each feature of each distinct token."""

    def __init__(
        self,
        vocabulary: pa.Array,
        ids: np.ndarray,
        offsets: np.ndarray,
        feature_vocabs: list[pa.Array],
    ):
        *weight_offsets, self.size = _FIRST_FEATURE + sizes_to_offsets(
            [len(values) for values in feature_vocabs]
        )
        self.slots = [
            pc.add(pc.index_in(values, feature_vocab), offset)
            .fill_null(_UNKNOWN)
            .to_numpy()
            for values, feature_vocab, offset in zip(
                _extract_features(vocabulary), feature_vocabs, weight_offsets
            )
        ]
        self.ids = ids
        self.adjacent = np.bincount(offsets, minlength=len(ids) + 1)[1 : len(ids)] == 0

    def infer(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        prev_weights, next_weights, *token_weights = (
            weights[indices] for indices in self.slots
        )
        scores = sum(token_weights)[self.ids] + weights[_BIAS]
        scores[1:] += prev_weights[self.ids[:-1]] * self.adjacent
        scores[:-1] += next_weights[self.ids[1:]] * self.adjacent
        return forward_backward(scores, weights[_TRANSITION] * self.adjacent)

    def counts(self, token_probs: np.ndarray, pair_probs: np.ndarray) -> np.ndarray:
        """Return expected feature counts, given inside-tag probabilities for tokens and adjacent pairs."""
        vocab_size = len(self.slots[0])
        prev_counts = np.bincount(
            self.ids[:-1], token_probs[1:] * self.adjacent, vocab_size
        )
        next_counts = np.bincount(
            self.ids[1:], token_probs[:-1] * self.adjacent, vocab_size
        )
        token_counts = [np.bincount(self.ids, token_probs, vocab_size)] * (
            len(self.slots) - 2
        )
        slot_counts = np.concatenate([prev_counts, next_counts, *token_counts])
        counts = np.bincount(np.concatenate(self.slots), slot_counts, self.size).astype(
            float
        )
        counts[[_BIAS, _TRANSITION]] = (
            token_probs.sum(),
            pair_probs[self.adjacent].sum(),
        )
        return counts


def _extract_features(vocabulary: pa.Array) -> list[pa.Array]:
    word = pc.utf8_lower(vocabulary)
    prefixes = [pc.utf8_slice_codeunits(word, 0, length) for length in PREFIX_LENGTHS]
    return [word, word, word, *prefixes, pc.utf8_slice_codeunits(word, -3)]


def _forward_odds(emission: np.ndarray, coupling: np.ndarray) -> np.ndarray:
    """Return each token's odds of being inside a span, given that token and the preceding ones."""
    return _scan_mobius_transforms(
        emission * np.append(1.0, coupling), emission, np.ones_like(emission)
    )


def _scan_mobius_transforms(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return the value after each successive transform ``x -> (a * x + b) / (c * x + 1)``, starting from 0.

    Two such transforms compose into one of the same form, so recursive halving avoids a per-token loop.
    """
    if len(a) < 2:
        return b
    even_length = len(a) // 2 * 2
    (a1, b1, c1), (a2, b2, c2) = (
        [coeffs[start:even_length:2] for coeffs in (a, b, c)] for start in (0, 1)
    )
    scale = c2 * b1 + 1
    values = np.empty_like(a)
    values[1::2] = _scan_mobius_transforms(
        (a2 * a1 + b2 * c1) / scale, (a2 * b1 + b2) / scale, (c2 * a1 + c1) / scale
    )
    prev_values = np.append(0.0, values[1:-1:2])
    values[::2] = (a[::2] * prev_values + b[::2]) / (c[::2] * prev_values + 1)
    return values
