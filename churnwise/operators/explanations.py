"""Exact Shapley contributions of each feature to the score of a boosted-tree model."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import comb

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from churnwise.operators.model_selection import slot_names


@dataclass
class Rules:
    """One feature's splits on the way to a leaf, and the share of training rows that they let through."""

    reached: float = 1.0
    splits: list[tuple[Row, bool]] = field(default_factory=list)  # a split, and whether the way goes left there

    def passed(self, x: np.ndarray) -> np.ndarray:
        """1 for the rows of ``x`` that follow all splits, else 0."""
        followed = np.ones(len(x), bool)
        for split, left in self.splits:
            values = x[:, split.featureIndex]
            # Category splits list what goes left; others hold one threshold.
            is_left = (np.isin(values, split.leftCategoriesOrThreshold) if split.numCategories >= 0
                       else values <= split.leftCategoriesOrThreshold[0])
            followed &= is_left == left
        return followed.astype(float)


@dataclass
class Leaf:
    value: float
    rules: dict[str, Rules]


def tree_leaves(nodes: list[Row], weight: float, slots: list[str]) -> list[Leaf]:
    """The leaves of one saved tree with the rules that lead there, by feature. ``slots`` names each vector slot's feature."""
    by_id = {n.id: n for n in nodes}
    found, waiting = [], [(by_id[0], {})]
    while waiting:
        node, rules = waiting.pop()
        if node.leftChild < 0:
            found.append(Leaf(weight * node.prediction, rules))
            continue
        name = slots[node.split.featureIndex]
        own = rules.get(name, Rules())
        for child, left in ((by_id[node.leftChild], True), (by_id[node.rightChild], False)):
            share = child.rawCount / node.rawCount
            waiting.append((child, rules | {name: Rules(own.reached * share, [*own.splits, (node.split, left)])}))
    return found


def shapley_values(leaves: list[Leaf], x: np.ndarray, names: list[str]) -> np.ndarray:
    """Contribution of each of ``names`` for each row of ``x``.

    A leaf counts with its value times a product over the features that lead to it: whether the row passes
    their splits if the feature is known, else the share of training rows that do. Its Shapley values need only
    those few features, and the sums over all sets of k known ones come from multiplying out a polynomial.
    """
    found = np.zeros((len(x), len(names)))
    for leaf in leaves:
        passed = {name: rules.passed(x) for name, rules in leaf.rules.items()}
        for name, rules in leaf.rules.items():
            by_known = [np.ones(len(x))]
            for other in leaf.rules.keys() - {name}:
                unknown = [leaf.rules[other].reached * s for s in by_known] + [0.0]
                known = [0.0] + [passed[other] * s for s in by_known]
                by_known = [a + b for a, b in zip(unknown, known)]
            size = len(leaf.rules)
            mean = sum(s / (size * comb(size - 1, k)) for k, s in enumerate(by_known))
            found[:, names.index(name)] += leaf.value * (passed[name] - rules.reached) * mean
    return found


def expected_margin(leaves: list[Leaf]) -> float:
    """The margin with no feature known: each leaf's value by its share of training rows."""
    return sum(leaf.value * float(np.prod([r.reached for r in leaf.rules.values()])) for leaf in leaves)


def score_contributions(model: PipelineModel, nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """How much each feature raised or lowered the boosted-tree margin of each of ``rows``.

    ``nodes`` are the saved trees of the model's last stage; their number is set by the model, not by the data.
    Returns customer_id, feature, contribution, base_value and margin. Contributions and base_value add up to
    the margin. A text column is one feature, and features that no tree uses get 0.
    """
    slots = slot_names(model)
    names = list(dict.fromkeys(slots))
    trees: dict[int, list[Row]] = {}
    for row in nodes.select("treeID", "nodeData").collect():
        trees.setdefault(row.treeID, []).append(row.nodeData)
    leaves = [x for k, w in enumerate(model.stages[-1].treeWeights) for x in tree_leaves(trees[k], w, slots)]
    base = expected_margin(leaves)

    def explain(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                found = shapley_values(leaves, np.stack(f.pop("features").to_list()), names)
                yield f.assign(contributions=list(found))

    scored = model.transform(rows).select(
        "customer_id", vector_to_array("rawPrediction")[1].alias("margin"), vector_to_array("features").alias("features"))
    explained = scored.mapInPandas(explain, "customer_id string, margin double, contributions array<double>")
    each = F.arrays_zip(F.array(*map(F.lit, names)).alias("feature"), F.col("contributions").alias("contribution"))
    return explained.select("customer_id", "margin", F.inline(each).alias("feature", "contribution")).select(
        "customer_id", "feature", "contribution", F.lit(base).alias("base_value"), "margin")
