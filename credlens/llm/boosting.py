"""Gradient-boosted trees and isotonic calibration, stored as NumPy arrays for use in tasks.

Both are fitted on a bounded sample of feature rows. Scoring then happens in the task that computes
the features, so feature rows are never stored or sent back to the JVM.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 48
_L2_REGULARIZATION = 1.0
_FEATURE_FRACTION = 0.6
_SCORING_BATCH_ROWS = 2048


@dataclass(frozen=True)
class BoostedTrees:
    """Full binary trees in heap order, one per row. Values above a split's threshold go right."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Minimize logistic loss using Newton boosting with histogram-based split finding."""
        bin_thresholds = np.array(
            [_compute_bin_thresholds(column) for column in samples.T]
        )
        bins = np.array(
            [
                np.searchsorted(thresholds, column)
                for thresholds, column in zip(bin_thresholds, samples.T)
            ]
        )
        base_margin = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        margins = np.full(len(labels), base_margin)
        rng = np.random.default_rng(0)
        trees = []
        for _ in range(n_trees):
            probs = 1 / (1 + np.exp(-margins))
            sampled_features = rng.permutation(len(bins))[
                : int(np.ceil(_FEATURE_FRACTION * len(bins)))
            ]
            split_features, split_bins, leaf_values, leaf_indices = _grow_tree(
                bins[sampled_features], labels - probs, probs * (1 - probs), depth
            )
            margins += learning_rate * leaf_values[leaf_indices]
            trees.append(
                (
                    sampled_features[split_features],
                    bin_thresholds[sampled_features[split_features], split_bins],
                    learning_rate * leaf_values,
                )
            )
        return cls(base_margin, *map(np.array, zip(*trees)))

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each sample."""
        n_trees, n_splits = self.features.shape
        tree_indices = np.arange(n_trees)
        margins = np.empty(len(samples))
        for start in range(0, len(samples), _SCORING_BATCH_ROWS):
            batch = np.ascontiguousarray(samples[start : start + _SCORING_BATCH_ROWS])
            row_offsets = np.arange(len(batch))[:, None] * batch.shape[1]
            node = np.zeros((len(batch), n_trees), np.int64)
            for _ in range(n_splits.bit_length()):
                split = node + tree_indices * n_splits
                values = batch.take(row_offsets + self.features.take(split))
                node = 2 * node + 1 + (values > self.thresholds.take(split))
            margins[start : start + len(batch)] = self.leaves[
                tree_indices, node - n_splits
            ].sum(axis=1)
        return self.base + margins


@dataclass(frozen=True)
class IsotonicCurve:
    """A non-decreasing, piecewise linear mapping from scores to probabilities."""

    scores: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "IsotonicCurve":
        """Fit by pooling adjacent violators. Ties share a probability; empty input predicts 0."""
        if not len(scores):
            return cls(np.zeros(1), np.zeros(1))
        unique_scores, inverse, counts = np.unique(
            scores, return_inverse=True, return_counts=True
        )
        pools = []
        for max_score, positives, count in zip(
            unique_scores, np.bincount(inverse, labels), counts
        ):
            min_score = max_score
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                min_score, _, prev_positives, prev_count = pools.pop()
                positives = positives + prev_positives
                count = count + prev_count
            pools.append((min_score, max_score, positives, count))
        pool_stats = np.array(pools)
        return cls(
            pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
        )

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.chances).clip(0, 1)


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Compute thresholds between distinct values, so sparse features also get useful bins."""
    values = np.unique(column).astype(np.float64)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= _BINS:
        midpoints = midpoints[np.linspace(0, len(midpoints) - 1, _BINS - 1).astype(int)]
    return np.pad(midpoints, (0, _BINS - len(midpoints)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fit one tree and return its split features, split bins, leaf values and each row's leaf."""
    n_features, n_rows = bins.shape
    node, split_features, split_bins = np.zeros(n_rows, np.int64), [], []
    for level in range(depth):
        n_nodes = 2**level
        histogram_indices = node * _BINS + bins
        residual_sum, hessian_sum = (
            np.array(
                [
                    np.bincount(indices, weights, n_nodes * _BINS)
                    for indices in histogram_indices
                ]
            )
            .reshape(n_features, n_nodes, _BINS)
            .cumsum(axis=2)
            for weights in (residuals, hessians)
        )
        gain = residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)
        gain += (residual_sum[..., -1:] - residual_sum) ** 2 / (
            hessian_sum[..., -1:] - hessian_sum + _L2_REGULARIZATION
        )
        best_feature, best_bin = np.divmod(
            gain.transpose(1, 0, 2).reshape(n_nodes, -1).argmax(axis=1), _BINS
        )
        node = 2 * node + (bins[best_feature[node], np.arange(n_rows)] > best_bin[node])
        split_features.append(best_feature)
        split_bins.append(best_bin)
    residual_sum, hessian_sum = (
        np.bincount(node, row_values, 2**depth) for row_values in (residuals, hessians)
    )
    return (
        np.concatenate(split_features),
        np.concatenate(split_bins),
        residual_sum / (hessian_sum + _L2_REGULARIZATION),
        node,
    )
