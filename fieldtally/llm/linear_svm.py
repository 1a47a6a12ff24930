"""Fit a linear support vector machine (SVM) on a bounded sample and calibrate its margins into probabilities."""

from collections.abc import Sequence

import numpy as np

# A sparse vector as (indices, values). Indices must be unique.
SparseVector = tuple[np.ndarray, np.ndarray]


def fit_linear_svm(
    vectors: Sequence[SparseVector],
    labels: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 0.05,
) -> np.ndarray:
    """Return the weights minimizing ``0.5 * ||w||^2 + cost * sum(hinge losses)`` for ``labels`` of +1 or -1.

    Follows Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008): each step solves
    exactly for one example's dual variable. Stops when no projected gradient exceeds ``tolerance``.
    """
    weights = np.zeros(n_features)
    duals = [0.0] * len(vectors)
    squared_norms = [float(values @ values) for _, values in vectors]
    rng = np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > tolerance:
        max_violation = 0.0
        for i in rng.permutation(len(vectors)):
            (indices, values), dual, label = vectors[i], duals[i], labels[i]
            gradient = label * (weights[indices] @ values) - 1
            if (gradient < 0 and dual < cost) or (gradient > 0 and dual > 0):
                max_violation = max(max_violation, abs(gradient))
                duals[i] = min(max(dual - gradient / squared_norms[i], 0.0), cost)
                weights[indices] += (duals[i] - dual) * label * values
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling: return the slope and intercept for ``P(+1) = sigmoid(slope * margin + intercept)``.

    Targets are smoothed by class size, so separable data gives a finite slope. Empty input gives probability 0.5.
    """
    n_positive = np.sum(labels > 0)
    n_negative = np.sum(labels < 0)
    targets = np.where(
        labels > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    ridge = 1e-6

    def loss(params: np.ndarray) -> float:
        return (
            np.sum(np.logaddexp(0, design @ params) - targets * (design @ params))
            + ridge * params @ params / 2
        )

    params = np.zeros(2)
    while True:
        probs = sigmoid(design @ params)
        hessian = (design.T * probs * (1 - probs)) @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (probs - targets) + ridge * params)
        while loss(params - step) > loss(params):
            step /= 2
        if loss(params) - loss(params - step) < 1e-9:
            return float(params[0]), float(params[1])
        params = params - step
