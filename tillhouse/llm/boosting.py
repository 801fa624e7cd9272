"""Gradient-boosted trees for binary classification, small enough to fit on a bounded sample and ship to executors."""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.calibration import sigmoid

_NUM_BINS = 32
_L2_PENALTY = 1.0


class BoostedTrees(NamedTuple):
    """An ensemble of full binary trees, stored in arrays indexed by `[tree, node]`.

    Node 1 is the root. Node n routes values above its split threshold (`cuts`) to 2n + 1 and all others to 2n.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of a feature matrix."""
        margins = np.zeros(len(samples))
        row_idx = np.arange(len(samples))
        num_leaves = self.leaves.shape[1]
        for split_features, thresholds, leaf_values in zip(*self):
            nodes = np.ones(len(samples), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    samples[row_idx, split_features[nodes]] > thresholds[nodes]
                )
            margins += leaf_values[nodes - num_leaves]
        return margins


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, using histogram-based split finding."""
    num_leaves = 2**depth
    num_features = samples.shape[1]
    bin_edges = np.array(
        [
            np.quantile(np.unique(values), np.linspace(0, 1, _NUM_BINS))
            for values in samples.T
        ]
    )
    bins = np.column_stack(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(bin_edges, samples.T)
        ]
    )
    flat_bins = bins + _NUM_BINS * np.arange(num_features)
    model = BoostedTrees(
        np.zeros((num_trees, num_leaves), np.int64),
        np.zeros((num_trees, num_leaves)),
        np.zeros((num_trees, num_leaves)),
    )
    margins = np.zeros(len(samples))
    for split_features, thresholds, leaf_values in zip(*model):
        probs = sigmoid(margins)
        residuals, hessians, nodes = (
            labels - probs,
            probs * (1 - probs),
            np.zeros(len(samples), np.int64),
        )
        for level_size in 2 ** np.arange(depth):
            hist_idx = (nodes[:, None] * num_features * _NUM_BINS + flat_bins).ravel()
            left_residual, left_hessian = (
                np.bincount(
                    hist_idx, values.repeat(num_features), level_size * bin_edges.size
                )
                .reshape(level_size, *bin_edges.shape)
                .cumsum(2)
                for values in (residuals, hessians)
            )
            right_residual = left_residual[..., -1:] - left_residual
            right_hessian = left_hessian[..., -1:] - left_hessian
            gains = left_residual**2 / (
                left_hessian + _L2_PENALTY
            ) + right_residual**2 / (right_hessian + _L2_PENALTY)
            best_feature, best_bin = np.divmod(
                gains.reshape(level_size, -1).argmax(axis=1), _NUM_BINS
            )
            (
                split_features[level_size : 2 * level_size],
                thresholds[level_size : 2 * level_size],
            ) = (best_feature, bin_edges[best_feature, best_bin])
            nodes = 2 * nodes + (
                bins[np.arange(len(samples)), best_feature[nodes]] > best_bin[nodes]
            )
        leaf_values[:] = (
            learning_rate
            * np.bincount(nodes, residuals, num_leaves)
            / (np.bincount(nodes, hessians, num_leaves) + _L2_PENALTY)
        )
        margins += leaf_values[nodes]
    return model
