"""Gradient-boosted trees over small integer features, which Spark evaluates as a native column expression."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, lit

from eventweir.llm.expressions import let
from eventweir.llm.network import sigmoid

NUM_TREES = 60
TREE_DEPTH = 4

_LEARNING_RATE = 0.4
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree stored in level order. A row goes right if its feature exceeds the node's threshold."""

    features: list[int]
    thresholds: list[int]
    leaves: list[float]

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(inputs), int)
        rows = np.arange(len(inputs))
        for _ in range(len(self.features).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    inputs[rows, np.take(self.features, nodes)]
                    > np.take(self.thresholds, nodes)
                )
            )
        return np.take(self.leaves, nodes - len(self.features))


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble for binary classification. The logit is the sum of the trees' predictions."""

    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        counts: np.ndarray,
        trees: int = NUM_TREES,
        depth: int = TREE_DEPTH,
    ) -> BoostedTrees:
        """Fit by Newton boosting with logistic loss on distinct, non-negative feature rows weighted by ``counts``."""
        ensemble, logits = [], np.zeros(len(labels))
        for _ in range(trees):
            probs = sigmoid(logits)
            ensemble.append(
                _grow_tree(
                    inputs,
                    counts * (labels - probs),
                    counts * probs * (1 - probs),
                    depth,
                )
            )
            logits += ensemble[-1].predict(inputs)
        return cls(ensemble)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return sum(tree.predict(inputs) for tree in self.trees)

    def logit(self, features: Column) -> Column:
        """Compute the logit for an array column. The trees are a single literal, so the expression does not grow."""
        schema = "array<struct<features: array<int>, thresholds: array<int>, leaves: array<double>>>"
        trees = from_json(lit(json.dumps(asdict(self)["trees"])), schema)
        n_splits = len(self.trees[0].features)

        def predict(tree: Column, values: Column) -> Column:
            def descend(node: Column, level: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (values[tree["features"][node]] > tree["thresholds"][node]).cast(
                        "int"
                    )
                )

            return tree["leaves"][
                aggregate(lit(list(range(n_splits.bit_length()))), lit(0), descend)
                - n_splits
            ]

        return let(
            features,
            lambda row: aggregate(
                trees, lit(0.0), lambda acc, tree: acc + predict(tree, row)
            ),
        )


def _grow_tree(
    inputs: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    """Grow a tree level-wise, choosing splits from histograms indexed by node, feature and value."""
    (n_rows, n_features), n_bins = inputs.shape, inputs.max(initial=0) + 1
    nodes, features, thresholds = np.zeros(n_rows, int), [], []
    for level in range(depth):
        shape = (1 << level, n_features, n_bins)
        bin_indices = (
            (nodes[:, None] * n_features + np.arange(n_features)) * n_bins + inputs
        ).ravel()
        residual_sums, hessian_sums = (
            np.bincount(bin_indices, np.repeat(weights, n_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for weights in (residuals, hessians)
        )
        gains = residual_sums**2 / (hessian_sums + _LEAF_L2_PENALTY)
        gains += (residual_sums[..., -1:] - residual_sums) ** 2 / (
            hessian_sums[..., -1:] - hessian_sums + _LEAF_L2_PENALTY
        )
        best_features, best_thresholds = np.divmod(
            gains.reshape(1 << level, -1).argmax(axis=1), n_bins
        )
        nodes = 2 * nodes + (
            inputs[np.arange(n_rows), best_features[nodes]] > best_thresholds[nodes]
        )
        features += best_features.tolist()
        thresholds += best_thresholds.tolist()
    residual_sums, hessian_sums = (
        np.bincount(nodes, weights, 1 << depth) for weights in (residuals, hessians)
    )
    return Tree(
        features,
        thresholds,
        (_LEARNING_RATE * residual_sums / (hessian_sums + _LEAF_L2_PENALTY)).tolist(),
    )
