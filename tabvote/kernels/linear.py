"""Per-block partial sums of the logistic loss, gradient and Hessian."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tabvote.kernels.blocks import Block, cross_entropy, retain_freed_memory, sigmoid

# Minimum number of models for batched Hessian computation, and rows per chunk (sized to fit the CPU cache).
MANY_MODELS, PART_ROWS = 8, 1_024


def linear_logits(block: Block, weights: np.ndarray) -> np.ndarray:
    """Compute [model, row] logits from [model, term] weights. The last term is the intercept."""
    n_numeric = len(block.numbers)
    logits = weights[:, :n_numeric] @ block.scaled_numbers() + weights[:, -1:]
    for term_indices, codes in zip(
        n_numeric + block.layout.offsets + block.codes, block.codes
    ):
        logits += weights[:, term_indices] * (codes >= 0)
    return logits


def compute_newton_statistics(block: Block, weights: np.ndarray) -> np.ndarray:
    """Return a square matrix per model: the Hessian, with the gradient in an extra row and the loss in the corner."""
    retain_freed_memory()
    if len(weights) < MANY_MODELS:
        return _build_bordered_hessians(block, weights, _hessians_one_by_one)
    return sum(
        _build_bordered_hessians(chunk, weights, _compute_batched_hessians)
        for chunk in block.cut(PART_ROWS)
    )


def _build_bordered_hessians(
    block: Block, weights: np.ndarray, hessian_fn: Callable[..., np.ndarray]
) -> np.ndarray:
    n_models, n_terms = weights.shape
    design = _design(block, n_terms)
    logits = weights @ design
    probabilities = sigmoid(logits)
    sums = np.zeros((n_models, n_terms + 1, n_terms + 1))
    sums[:, -1, -1] = cross_entropy(block.labels, logits).sum(-1)
    sums[:, -1, :-1] = (probabilities - block.labels) @ design.T
    sums[:, :-1, :-1] = hessian_fn(design, probabilities * (1 - probabilities))
    return sums


def _hessians_one_by_one(design: np.ndarray, variances: np.ndarray) -> np.ndarray:
    return np.stack(
        [
            weighted @ weighted.T
            for weighted in (design * stddevs for stddevs in np.sqrt(variances))
        ]
    )


def _compute_batched_hessians(design: np.ndarray, variances: np.ndarray) -> np.ndarray:
    """Compute each pairwise product of terms once, and weight the products for all models in one matmul."""
    hessians = np.empty((len(design), len(design), len(variances)))
    row_weights = variances.T.copy()
    for term, values in enumerate(design):
        hessians[term, term:] = hessians[term:, term] = (
            design[term:] * values
        ) @ row_weights
    return hessians.T


def _design(block: Block, n_terms: int) -> np.ndarray:
    n_numeric = len(block.numbers)
    design = np.zeros((n_terms, block.rows))
    design[:n_numeric] = block.scaled_numbers()
    # Unknown categories write to the intercept row, which is all ones anyway.
    design[
        np.where(block.codes < 0, -1, n_numeric + block.layout.offsets + block.codes),
        np.arange(block.rows),
    ] = 1
    design[-1] = 1
    return design
