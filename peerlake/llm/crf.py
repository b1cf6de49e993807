"""Linear-chain conditional random field (CRF) for binary sequence tagging.

Sequences are concatenated into a single array. The ``starts`` mask flags the first token of each.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd

# Prevents overflow in exp(). Probabilities saturate to 0 or 1 well before this limit.
_MAX_SCORE = 60
_NEGLIGIBLE_WEIGHT = 0.01
_TOKENS_PER_BATCH = 50_000


class ChainCrf(NamedTuple):
    """CRF parameters: feature weights for the positive tag and transition scores between tags."""

    weights: pd.Series
    transitions: np.ndarray

    def weights_of(self, features: np.ndarray) -> np.ndarray:
        indices = self.weights.index.get_indexer(features.ravel())
        return np.append(self.weights.to_numpy(), 0.0)[indices].reshape(features.shape)

    def marginals(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of the positive tag, given its sequence."""
        # Process whole sequences in batches to bound the size of intermediate arrays.
        seq_offsets = np.flatnonzero(starts)
        batch_offsets = seq_offsets[
            np.diff(seq_offsets // _TOKENS_PER_BATCH, prepend=-1) > 0
        ]
        marginals = np.empty(len(scores))
        for batch in map(slice, batch_offsets, [*batch_offsets[1:], None]):
            potentials = _compute_potentials(
                scores[batch], self.transitions, starts[batch]
            )
            negative, positive = np.multiply(*_forward_backward(potentials))
            marginals[batch] = positive / (negative + positive)
        return marginals


def fit_chain_crf(
    features: np.ndarray, tags: np.ndarray, starts: np.ndarray, penalty: float = 0.3
) -> ChainCrf:
    """Fit a CRF by maximising the L2-regularised log-likelihood of ``tags``.

    ``features`` has one column of feature hashes per token.
    """
    if not len(tags):
        all_negative_transitions = np.array([[0.0, -_MAX_SCORE]] * 2)
        return ChainCrf(
            pd.Series([], pd.Index([], np.uint64), float), all_negative_transitions
        )
    feature_ids, feature_hashes = pd.factorize(features.ravel())
    feature_ids, tags = feature_ids.reshape(features.shape), tags.astype(int)
    prev_tags = np.where(starts, 0, np.roll(tags, 1))
    pair_counts = np.bincount(2 * prev_tags + tags, minlength=4)

    def compute_loss_and_grad(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = parameters[:4]
        weights = parameters[4:]
        scores = weights[feature_ids].sum(axis=0).clip(-_MAX_SCORE, _MAX_SCORE)
        potentials = _compute_potentials(scores, transitions.reshape(2, 2), starts)
        forward, backward = _forward_backward(potentials)
        pair_forward = (
            np.where(starts, [[1], [0]], np.roll(forward, 1, axis=1))[:, None]
            * potentials
        )
        pair_probs = pair_forward * backward
        pair_probs /= pair_probs.sum(axis=(0, 1))
        errors = np.tile(pair_probs[:, 1].sum(axis=0) - tags, len(feature_ids))
        grad = np.r_[
            pair_probs.sum(axis=2).ravel() - pair_counts,
            np.bincount(feature_ids.ravel(), errors),
        ]
        loss = (
            np.log(pair_forward.sum(axis=(0, 1))).sum()
            - scores @ tags
            - transitions @ pair_counts
        )
        return loss + penalty / 2 * parameters @ parameters, grad + penalty * parameters

    fitted = minimise_lbfgs(compute_loss_and_grad, np.zeros(4 + len(feature_hashes)))
    weights = pd.Series(fitted[4:], feature_hashes)
    return ChainCrf(
        weights[weights.abs() > _NEGLIGIBLE_WEIGHT], fitted[:4].reshape(2, 2)
    )


def minimise_lbfgs(
    objective: Callable, point: np.ndarray, max_iterations: int = 60
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS. ``objective`` returns (loss, gradient)."""
    loss, grad = objective(point)
    history = deque(maxlen=8)
    for _ in range(max_iterations):
        step, alphas = -grad, []
        for point_delta, grad_delta in reversed(history):
            alphas.append(point_delta @ step / (point_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            step *= history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
        else:
            step /= max(np.linalg.norm(grad), 1)
        for point_delta, grad_delta in history:
            step += (
                alphas.pop() - grad_delta @ step / (point_delta @ grad_delta)
            ) * point_delta
        if -grad @ step < 1e-4 * loss + 1e-9:
            break
        while (trial := objective(point + step))[0] > loss + 1e-4 * grad @ step:
            step /= 2
        history.append((step, trial[1] - grad))
        point, (loss, grad) = point + step, trial
    return point


def _compute_potentials(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Compute potentials indexed by (previous tag, tag, token).

    The first token of a sequence is treated as following a negative tag.
    """
    potentials = np.repeat(np.exp(transitions)[:, :, None], len(scores), axis=2)
    potentials[:, 1] *= np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
    potentials[1][:, starts] = potentials[0][:, starts]
    return potentials


def _forward_backward(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    backward = _scan(potentials.transpose(1, 0, 2)[..., ::-1])[:, ::-1]
    return _scan(potentials), np.c_[backward[:, 1:], [0.5, 0.5]]


def _scan(potentials: np.ndarray) -> np.ndarray:
    """Compute normalised messages with a prefix scan that recursively multiplies adjacent pairs."""
    num_tokens = potentials.shape[2]
    messages = np.empty((2, num_tokens))
    messages[:, 0] = potentials[..., 0].sum(axis=0)
    if num_tokens > 1:
        left = potentials[..., :-1:2]
        right = potentials[..., 1::2]
        products = left[:, :1] * right[0] + left[:, 1:] * right[1]
        messages[:, 1::2] = _scan(products / products[0, 0])
        incoming = messages[:, 1:-1:2]
        even_potentials = potentials[..., 2::2]
        messages[:, 2::2] = (
            incoming[0] * even_potentials[0] + incoming[1] * even_potentials[1]
        )
    return messages / (messages[0] + messages[1])
