"""Gradient-boosted trees for tables of numeric features, small ones in memory or large ones on Spark."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

ROUNDS, DEPTH, RATE, BINS, RIDGE = 60, 3, 0.3, 16, 1.0
#: Cuts per feature of a distributed fit; whole numbers up to this many values are told apart exactly.
TABLE_BINS = 256


@dataclass
class Booster:
    """Logistic boosting; a tree is (feature, cut, left, right) with numbers as leaves."""

    base: float = 0.0
    trees: list = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray) -> Booster:
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base, self.trees = float(np.log(share / (1 - share))), []
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[:-1], method="higher")) for c in x.T]
        raw = np.full(len(y), self.base)
        for _ in range(ROUNDS):
            p = 1 / (1 + np.exp(-raw))
            tree = _grow(x, p - y, p * (1 - p), cuts, DEPTH)
            self.trees.append(tree)
            raw += _walk(tree, x)
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of each row."""
        raw = np.full(len(x), self.base)
        for tree in self.trees:
            raw += _walk(tree, x)
        return 1 / (1 + np.exp(-raw))


def fit_table(rows: DataFrame) -> Booster:
    """Trees learnt from all of ``rows`` (label 0 or 1, features array<double>, n: how often the row counts).

    The rows stay distributed; only sums per tree node come together.
    """
    table = rows.select("label", array_to_vector("features").alias("features"), rows["n"].cast("double").alias("n"))
    model = GBTClassifier(weightCol="n", maxIter=ROUNDS, maxDepth=DEPTH, stepSize=RATE, maxBins=TABLE_BINS, seed=1).fit(table)
    # the classifier's probability is the logistic function of twice the trees' sum
    return Booster(0.0, [_plain(t._java_obj.rootNode(), 2 * w) for t, w in zip(model.trees, model.treeWeights)])


def _plain(node, weight: float):
    """A fitted tree node in the form of ``Booster.trees``, its leaves times ``weight``."""
    if not node.subtreeDepth():
        return weight * node.prediction()
    split = node.split()
    # Spark sends values up to the threshold to the left, trees here those below the cut
    cut = float(np.nextafter(split.threshold(), np.inf))
    return split.featureIndex(), cut, _plain(node.leftChild(), weight), _plain(node.rightChild(), weight)


def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, cuts: list[np.ndarray], depth: int):
    total, weight = slope.sum(), curve.sum()
    best = (1e-6, None)
    for f in range(x.shape[1]) if depth and len(x) > 1 else ():
        at = np.searchsorted(cuts[f], x[:, f], "right")
        left = np.cumsum(np.bincount(at, slope, len(cuts[f]) + 1))[:-1]
        mass = np.cumsum(np.bincount(at, curve, len(cuts[f]) + 1))[:-1]
        gain = left**2 / (mass + RIDGE) + (total - left) ** 2 / (weight - mass + RIDGE) - total**2 / (weight + RIDGE)
        if len(gain) and gain.max() > best[0]:
            best = (gain.max(), (f, cuts[f][gain.argmax()]))
    if best[1] is None:
        return float(-RATE * total / (weight + RIDGE))
    f, cut = best[1]
    low = x[:, f] < cut
    return f, cut, *(_grow(x[s], slope[s], curve[s], cuts, depth - 1) for s in (low, ~low))


def _walk(tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    f, cut, left, right = tree
    return np.where(x[:, f] < cut, _walk(left, x), _walk(right, x))
