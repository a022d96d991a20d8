"""Brute-force reference implementations of the training algorithms, used as test oracles."""

from collections.abc import Callable, Sequence

import numpy as np


def softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def log_loss(margins: np.ndarray, labels: np.ndarray) -> float:
    return float(-np.log(softmax(margins)[np.arange(len(labels)), labels]).mean())


def boost(
    values: np.ndarray,
    labels: np.ndarray,
    margins: np.ndarray,
    features: Sequence[str],
    thresholds: Sequence[float],
    rounds: range,
    eta: float,
    max_depth: int = 5,
    gamma: float = 3.0,
    sample: Callable[[int, int], np.ndarray] | None = None,
) -> list[tuple]:
    """Fit boosted trees by exhaustive split search and return their ``tree_nodes`` rows.

    Updates ``margins`` in place.
    """

    def grow_tree(
        tree_key: tuple, node_no: int, rows: np.ndarray, g: np.ndarray, h: np.ndarray
    ) -> list:
        def score(indices: np.ndarray) -> float:
            return g[indices].sum() ** 2 / (h[indices].sum() + 1)

        candidates = []
        for feature, x in zip(
            features, values[rows].T if node_no < 2 ** max_depth else ()
        ):
            for threshold in thresholds:
                for missing_left in (True, False):
                    goes_left = np.where(np.isnan(x), missing_left, x <= threshold)
                    left, right = rows[goes_left], rows[~goes_left]
                    if h[left].sum() >= 1 and h[right].sum() >= 1:
                        gain = score(left) + score(right) - score(rows)
                        candidates.append(
                            (gain, feature, float(threshold), missing_left, left, right)
                        )

        best_gain = max((candidate[0] for candidate in candidates), default=-1)
        if best_gain < gamma:
            leaf_value = -eta * g[rows].sum() / (h[rows].sum() + 1)
            return [
                (*tree_key, node_no, None, None, None, None, h[rows].sum(), leaf_value)
            ]
        gain, *split, left, right = next(
            c for c in candidates if c[0] >= best_gain * (1 - 1e-9)
        )
        return [
            (*tree_key, node_no, *split, gain, h[rows].sum(), None),
            *grow_tree(tree_key, 2 * node_no, left, g, h),
            *grow_tree(tree_key, 2 * node_no + 1, right, g, h),
        ]

    nodes = []
    for round_no in rounds:
        for class_index, p in enumerate(softmax(margins).T):
            gradient = p - (labels == class_index)
            hessian = 2 * p * (1 - p)
            rows = sample(round_no, class_index) if sample else np.arange(len(labels))
            nodes += grow_tree((round_no, class_index), 1, rows, gradient, hessian)
        round_nodes = [node for node in nodes if node[0] == round_no]
        margins += tree_margins(round_nodes, values, features, margins.shape[1])
    return nodes


def tree_margins(
    nodes: Sequence[Sequence],
    values: np.ndarray,
    features: Sequence[str],
    n_classes: int,
) -> np.ndarray:
    """Compute per-class margins by traversing every tree for each row."""
    nodes_by_key = {tuple(node[:3]): node[3:] for node in nodes}
    margins = np.zeros((len(values), n_classes))
    for round_no, class_index in sorted({key[:2] for key in nodes_by_key}):
        for row, x in enumerate(values):
            node_no = 1
            while (node := nodes_by_key[round_no, class_index, node_no])[0] is not None:
                feature, threshold, missing_left = node[:3]
                value = x[features.index(feature)]
                within_threshold = threshold is not None and value <= threshold
                node_no = 2 * node_no + (
                    not (missing_left if np.isnan(value) else within_threshold)
                )
            margins[row, class_index] += node[-1] or 0
    return margins


def logit(
    values: np.ndarray, label_names: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, float]:
    """Fit multinomial logistic regression by damped Fisher scoring.

    Return the coefficients, with the last class as the reference, and their log-likelihood.
    """
    classes, labels = np.unique(label_names, return_inverse=True)
    weights = np.ones(len(labels)) if weights is None else weights
    design = np.column_stack([np.ones(len(labels)), values])
    onehot = np.eye(len(classes))[labels]

    def log_likelihood(coefficients: np.ndarray) -> float:
        true_class_probs = (logit_probabilities(coefficients, values) * onehot).sum(
            axis=1
        )
        return float(weights @ np.log(np.maximum(true_class_probs, 1e-300)))

    coefficients, damping = np.zeros((len(classes) - 1, design.shape[1])), 1.0
    for _ in range(60):
        p = logit_probabilities(coefficients, values)[:, :-1]
        gradient = ((onehot[:, :-1] - p).T * weights) @ design
        fisher_info = np.block(
            [
                [
                    (design.T * (weights * pk * ((j == k) - pj))) @ design
                    for j, pj in enumerate(p.T)
                ]
                for k, pk in enumerate(p.T)
            ]
        )
        step = np.linalg.solve(
            fisher_info + damping * np.eye(gradient.size), gradient.ravel()
        )
        candidate = coefficients + step.reshape(coefficients.shape)
        if log_likelihood(candidate) >= log_likelihood(coefficients):
            coefficients, damping = candidate, max(damping / 10, 1e-10)
        else:
            damping *= 10
    return coefficients, log_likelihood(coefficients)


def logit_probabilities(coefficients: np.ndarray, values: np.ndarray) -> np.ndarray:
    log_odds = coefficients[:, 0] + values @ coefficients[:, 1:].T
    return softmax(np.column_stack([log_odds, np.zeros(len(values))]))
