"""Linear classifier training on a bounded sample of sparse examples."""

from collections.abc import Sequence

import numpy as np

# A sparse feature vector as (indices, values).
Example = tuple[np.ndarray, np.ndarray]


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    examples: Sequence[Example],
    is_positive: Sequence[bool],
    prior: np.ndarray,
    penalty: float,
    steps: int = 300,
) -> np.ndarray:
    """Minimise the summed log loss plus `penalty` / 2 times the squared L2 distance of the weights from `prior`.

    Uses accelerated gradient descent, with each weight's step size derived from a bound on its curvature.
    """
    if not examples:
        return prior
    feature_indices, values = map(np.concatenate, zip(*examples))
    row_indices = np.repeat(
        np.arange(len(examples)), [len(indices) for indices, _ in examples]
    )
    labels = np.asarray(is_positive, float)
    l1_norms = np.bincount(row_indices, np.abs(values), len(examples))
    curvature = (
        np.bincount(feature_indices, np.abs(values) * l1_norms[row_indices], len(prior))
        / 4
        + penalty
    )

    weights = lookahead = prior
    for step in range(steps):
        errors = (
            logistic(
                np.bincount(
                    row_indices, lookahead[feature_indices] * values, len(examples)
                )
            )
            - labels
        )
        gradient = np.bincount(
            feature_indices, errors[row_indices] * values, len(prior)
        ) + penalty * (lookahead - prior)
        prev_weights = weights
        weights = lookahead - gradient / curvature
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def fit_svm(
    positives: Sequence[Example],
    negatives: Sequence[Example],
    n_features: int,
    cost: float,
    epochs: int = 12,
) -> np.ndarray:
    """Fit a soft-margin support vector machine by dual coordinate descent (Hsieh et al., ICML 2008).

    Class weights are balanced regardless of class size. Feature indices must be unique within each example.
    """
    n_examples = len(positives) + len(negatives)
    examples = [
        (
            indices,
            values,
            label,
            float(values @ values),
            cost * n_examples / (2 * len(class_examples)),
        )
        for label, class_examples in ((1, positives), (-1, negatives))
        for indices, values in class_examples
    ]
    weights = np.zeros(n_features)
    alphas = [0.0] * n_examples
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(n_examples):
            indices, values, label, squared_norm, max_alpha = examples[i]
            new_alpha = min(
                max(
                    alphas[i]
                    + (1 - label * (weights[indices] @ values)) / squared_norm,
                    0.0,
                ),
                max_alpha,
            )
            if new_alpha != alphas[i]:
                weights[indices] += label * (new_alpha - alphas[i]) * values
                alphas[i] = new_alpha
    return weights
