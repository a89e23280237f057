"""A binary linear-chain conditional random field (CRF), vectorised over a batch of sequences.

An item's *emission* is the score of label 1 relative to label 0, and ``transitions[a, b]`` is the
score of label ``b`` following label ``a``. With two labels, each forward-backward message is a
scalar: the log odds of label 1.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from grantbook.llm.arrays import sizes_to_offsets

UNKNOWN_LABEL = -1

# An emission score large enough to make the other label's probability effectively zero.
_LABEL_CLAMP_SCORE = 1e3


class Posterior(NamedTuple):
    """Per-item marginals for label 1, expected transition counts and the log partition function."""

    marginals: np.ndarray
    transition_counts: np.ndarray
    log_partition: float


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> Posterior:
    """Compute the posterior for sequences of the given ``lengths``, concatenated in ``emissions``."""
    longest_first = np.argsort(-lengths, kind="stable")
    starts = sizes_to_offsets(lengths)[longest_first]
    n_active = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=1))
    )
    step_indices = [
        starts[:count] + step for step, count in enumerate(n_active, start=1)
    ]
    (trans_00, trans_01), (trans_10, trans_11) = transitions

    forward = emissions.astype(float)
    backward = np.zeros(len(emissions))
    log_partition = 0.0
    for idx in step_indices:
        log_norm = np.logaddexp(trans_00, forward[idx - 1] + trans_10)
        forward[idx] += np.logaddexp(trans_01, forward[idx - 1] + trans_11) - log_norm
        log_partition += log_norm.sum()
    log_partition += np.logaddexp(0, forward[np.cumsum(lengths[lengths > 0]) - 1]).sum()
    for idx in reversed(step_indices):
        suffix_score = emissions[idx] + backward[idx]
        backward[idx - 1] = np.logaddexp(
            trans_10, suffix_score + trans_11
        ) - np.logaddexp(trans_00, suffix_score + trans_01)

    idx = np.concatenate([np.zeros(0, int), *step_indices])
    prefix_score = forward[idx - 1]
    suffix_score = emissions[idx] + backward[idx]
    scores = np.stack(
        [0 * suffix_score, suffix_score, prefix_score, prefix_score + suffix_score]
    ) + transitions.reshape(4, 1)
    pair_weights = np.exp(scores - scores.max(axis=0))
    counts = (pair_weights / pair_weights.sum(axis=0)).sum(axis=1).reshape(2, 2)
    return Posterior(
        0.5 + 0.5 * np.tanh((forward + backward) / 2), counts, log_partition
    )


def fit(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and transitions to ``labels`` by maximum likelihood with L2 regularisation.

    Labels equal to :data:`UNKNOWN_LABEL` are marginalised out (Tsuboi et al., "Training
    conditional random fields using incomplete annotations", COLING 2008).
    """
    clamp_scores = np.select(
        [labels == 1, labels == 0], [_LABEL_CLAMP_SCORE, -_LABEL_CLAMP_SCORE]
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = features @ params[4:]
        transitions = params[:4].reshape(2, 2)
        unclamped = forward_backward(emissions, transitions, lengths)
        clamped = forward_backward(emissions + clamp_scores, transitions, lengths)
        loss = (
            unclamped.log_partition
            - clamped.log_partition
            + _LABEL_CLAMP_SCORE * np.sum(labels == 1)
        )
        gradient = np.concatenate(
            [
                (unclamped.transition_counts - clamped.transition_counts).ravel(),
                (unclamped.marginals - clamped.marginals) @ features,
            ]
        )
        return loss + l2 / 2 * params @ params, gradient + l2 * params

    best_params = _minimise_lbfgs(loss_and_gradient, np.zeros(4 + features.shape[1]))
    return best_params[4:], best_params[:4].reshape(2, 2)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_steps):
        step = -_quasi_newton_step(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step = step / 2
            if np.abs(step).max() < 1e-9:
                return params
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        params, (loss, gradient) = params + step, trial
        if improvement <= tolerance * max(1.0, abs(loss)):
            break
    return params


def _quasi_newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
