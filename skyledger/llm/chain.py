"""Vectorised forward-backward algorithm for batches of two-state chains.

Each step of a chain is a 2x2 matrix, and the forward and backward messages are cumulative products of these
matrices. They are computed with a parallel prefix scan, so thousands of steps take about a dozen array operations.
Longer chains are processed in blocks, retaining only one value per position and direction after each block.
"""

import numpy as np

from skyledger.llm.arrays import positions_in_runs, slices_within_budget

_MAX_LOG_ODDS = 30
_STEPS_AT_ONCE = 2**13


def state_marginals(
    log_odds: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of state 1 at each position. Chains must be non-empty.

    `log_odds` is each position's emission score for state 1 relative to state 0, and `transitions[a, b]` is the
    transition score from `a` to `b`.
    """
    return _forward_backward(log_odds, transitions, offsets)[0]


def chain_marginals(
    log_odds: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `state_marginals` and the pairwise marginals of the transition into each position, shaped (2, 2, n).

    The first position of a chain has no incoming transition, so its pairwise marginals are zero.
    """
    marginals, forward, backward = _forward_backward(log_odds, transitions, offsets)
    pairwise = (
        _odds_to_state_weights(np.roll(forward, 1))[:, None]
        * np.exp(transitions)[:, :, None]
        * _odds_to_state_weights(backward)
    )
    pairwise /= pairwise.sum(axis=(0, 1))
    pairwise[:, :, offsets[:-1]] = 0
    return marginals, pairwise


def _forward_backward(
    log_odds: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each position's state 1 marginal and its forward and backward odds, which both include its emission."""
    odds = np.exp(np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    weights = np.exp(transitions)
    forward = _filtered_odds(odds, weights, offsets)
    backward = _filtered_odds(odds[::-1], weights.T, offsets[-1] - offsets[::-1])[::-1]
    return 1 / (1 + odds / forward / backward), forward, backward


def _filtered_odds(
    odds: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Run the forward pass in blocks. A block holds whole chains or part of one, so chains never affect each other."""
    filtered = np.empty(len(odds))
    for chains in slices_within_budget(offsets, _STEPS_AT_ONCE):
        starts = offsets[chains]
        stop = offsets[chains.stop]
        prior = np.ones((2, 1))
        for block_start in range(starts[0], stop, _STEPS_AT_ONCE):
            block_stop = min(block_start + _STEPS_AT_ONCE, stop)
            local_starts = np.maximum(starts - block_start, 0)
            emissions = _odds_to_state_weights(odds[block_start:block_stop])
            steps = weights[:, :, None] * emissions
            steps[:, :, local_starts] = prior * emissions[:, local_starts]
            alpha_0, alpha_1 = _cumulative_products(
                steps, np.append(local_starts, block_stop - block_start)
            )[0]
            filtered[block_start:block_stop] = alpha_1 / alpha_0
            prior = weights.T @ _odds_to_state_weights(
                filtered[block_stop - 1 : block_stop]
            )
    return filtered


def _odds_to_state_weights(odds: np.ndarray) -> np.ndarray:
    return np.stack([np.ones_like(odds), odds])


def _cumulative_products(matrices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the cumulative matrix products within each chain, up to a scaling factor."""
    products = matrices.copy()
    positions = positions_in_runs(offsets)
    stride = 1
    while len(indices := np.flatnonzero(positions >= stride)):
        left = products.take(indices - stride, axis=2)
        right = products.take(indices, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, indices] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products
