"""Reading decision trees of fitted models as plain conditions and Spark columns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A condition on a feature: its number, "<=" or ">", and the threshold.
Condition = tuple[int, str, float]


def tree_paths(model) -> list[tuple[float, list[tuple[tuple[Condition, ...], float]]]]:
    """Per tree of a fitted ensemble of ``pyspark.ml``: its weight, and each leaf's conditions and prediction."""
    trees: list[tuple[float, list]] = []
    above: list[Condition] = []
    for line in model.toDebugString.splitlines():
        depth = len(line) - len(line.lstrip())
        if tree := re.search(r"Tree \d+ \(weight (\S+)\)", line):
            trees.append((float(tree[1]), []))
            top = depth + 2
        elif test := re.search(r"\(feature (\d+) (<=|>) (\S+)\)", line):
            above[depth - top:] = [(int(test[1]), test[2], float(test[3]))]
        elif leaf := re.search(r"Predict: (\S+)", line):
            trees[-1][1].append((tuple(above[:depth - top]), float(leaf[1])))
    return trees


def holds(conditions: tuple[Condition, ...], features: list[Column]) -> Column:
    """Whether all conditions hold."""
    found = F.lit(True)
    for feature, sign, threshold in conditions:
        found &= features[feature] <= threshold if sign == "<=" else features[feature] > threshold
    return found
