"""Softmax regression on a bounded sample of dense features, shared by the corpus classifiers."""

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 50
_CONJUGATE_STEPS = 25


@dataclass(frozen=True)
class Softmax:
    """A linear softmax classifier. Class 0 is the reference class, with its logit fixed at zero."""

    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return np.exp(_log_softmax(features @ self.weights + self.bias))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of class 1 versus class 0."""
        return features @ self.weights[:, 1] + self.bias[1]


def fit_softmax(
    features: np.ndarray,
    labels: np.ndarray,
    n_classes: int = 2,
    penalty: float = 1e-4,
    standardise: bool = True,
) -> Softmax:
    """Minimise the mean log loss plus a ridge ``penalty`` on the weights.

    The penalty keeps weights finite when classes are separable or missing. Avoid standardising
    features that already share a scale, as it amplifies noise in the low-variance ones. Empty input
    yields a model with uniform class probabilities.
    """
    n_samples, n_features = features.shape
    if not n_samples or n_classes < 2:
        return Softmax(np.zeros((n_features, n_classes)), np.zeros(n_classes))
    mean = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0, dtype=float) if standardise else np.ones(n_features)
    scale[scale < 1e-6] = np.inf
    design = np.column_stack([(features - mean) / scale, np.ones(n_samples)])
    one_hot = np.eye(n_classes)[labels]

    def predict_log_probs(coef: np.ndarray) -> np.ndarray:
        return _log_softmax(np.pad(design @ coef.T, ((0, 0), (1, 0))))

    def loss(coef: np.ndarray) -> float:
        return (
            penalty / 2 * np.sum(coef**2)
            - np.sum(one_hot * predict_log_probs(coef)) / n_samples
        )

    coef = np.zeros((n_classes - 1, n_features + 1))
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(predict_log_probs(coef))[:, 1:]
        gradient = (probs - one_hot[:, 1:]).T @ design / n_samples + penalty * coef
        step = _newton_step(design, probs, gradient, penalty)
        if np.sum(gradient * step) < 1e-8:
            break
        while loss(coef - step) > loss(coef):
            step /= 2
        coef -= step
    full_coef = np.pad(coef.T, ((0, 0), (1, 0)))
    weights = full_coef[:-1] / scale[:, None]
    return Softmax(weights, full_coef[-1] - mean @ weights)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _newton_step(
    design: np.ndarray, probs: np.ndarray, gradient: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve for the Newton step by preconditioned conjugate gradients, avoiding the full Hessian.

    Only the per-class diagonal blocks are formed, and they serve as the preconditioner. With two
    classes the single block is the whole Hessian, so one iteration is exact.
    """
    n_samples, n_features = design.shape
    blocks = np.array([design.T * (p * (1 - p)) @ design for p in probs.T])
    block_inverses = np.linalg.inv(blocks / n_samples + penalty * np.eye(n_features))

    def hessian_vector_product(direction: np.ndarray) -> np.ndarray:
        d_probs = probs * (design @ direction.T)
        d_probs -= probs * d_probs.sum(axis=1, keepdims=True)
        return d_probs.T @ design / n_samples + penalty * direction

    step, direction, residual, prev_rho = np.zeros_like(gradient), 0, gradient, 1
    for _ in range(_CONJUGATE_STEPS):
        if np.linalg.norm(residual) <= 1e-2 * np.linalg.norm(gradient):
            break
        preconditioned = np.vecdot(block_inverses, residual[:, None])
        rho = np.sum(residual * preconditioned)
        direction, prev_rho = preconditioned + rho / prev_rho * direction, rho
        hvp = hessian_vector_product(direction)
        alpha = rho / np.sum(direction * hvp)
        step = step + alpha * direction
        residual = residual - alpha * hvp
    return step
