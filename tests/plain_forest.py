"""A brute-force random forest that tries every threshold, used as a reference in tests."""

import numpy as np


def reference_forest_scores(
    x,
    y,
    weights,
    x_test,
    num_trees: int,
    features_per_node: int,
    min_samples_leaf: int = 1,
):
    """Fit trees of max depth 10 on bootstrap samples of `x`; return mean predictions for `x_test`.

    Splits minimise the weighted squared error, which is equivalent to Gini impurity for 0/1 labels.
    """
    rng = np.random.default_rng(0)
    score_sums = np.zeros(len(x_test))

    def grow_tree(train_idx: np.ndarray, test_idx: np.ndarray, depth: int) -> None:
        features = rng.permutation(x.shape[1])[:features_per_node]
        labels = y[train_idx]
        node_weights = weights[train_idx]
        can_split = depth < 10 and np.ptp(labels) > 0 and len(test_idx)
        split = can_split and _best_split(
            x[train_idx][:, features], labels, node_weights, min_samples_leaf
        )
        if not split:
            score_sums[test_idx] += np.average(labels, weights=node_weights)
            return
        feature, threshold = features[split[0]], split[1]
        for compare in (np.less_equal, np.greater):
            child_idx = train_idx[compare(x[train_idx, feature], threshold)]
            grow_tree(
                child_idx,
                test_idx[compare(x_test[test_idx, feature], threshold)],
                depth + 1,
            )

    for _ in range(num_trees):
        grow_tree(rng.integers(len(x), size=len(x)), np.arange(len(x_test)), 0)
    return score_sums / num_trees


def _best_split(x, y, weights, min_samples_leaf: int) -> tuple[int, float] | None:
    order = x.argsort(axis=0)
    values = np.take_along_axis(x, order, axis=0)
    cum_weights = weights[order].cumsum(axis=0)
    cum_sums = (weights * y)[order].cumsum(axis=0)
    gain = cum_sums[:-1] ** 2 / cum_weights[:-1] + (
        cum_sums[-1] - cum_sums[:-1]
    ) ** 2 / (cum_weights[-1] - cum_weights[:-1])
    left_count = np.arange(1, len(x))[:, None]
    is_valid = (
        (values[:-1] < values[1:])
        & (left_count >= min_samples_leaf)
        & (len(x) - left_count >= min_samples_leaf)
    )
    if not is_valid.any():
        return None
    split_idx, feature = np.unravel_index(
        np.where(is_valid, gain, -1).argmax(), gain.shape
    )
    return feature, values[split_idx, feature]
