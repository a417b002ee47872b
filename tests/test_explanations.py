"""Contributions of features to boosted-tree scores."""

from itertools import combinations
from math import factorial

import numpy as np
import pytest
from pyspark.sql import Row

from churnwise.operators.explanations import expected_margin, shapley_values, tree_leaves
from churnwise.operators.model_selection import NOT_FEATURES
from churnwise.plans import snapshot as pn
from churnwise.plans import training as pt

SLOTS = ["age", "city", "city", "spend"]  # a text column takes two slots


def _tree(rng, depth):
    """A random tree as it would be saved."""
    nodes = []

    def grow(count, level):
        at = len(nodes)
        nodes.append(None)
        if level == depth or count < 2:
            nodes[at] = Row(id=at, prediction=float(rng.normal()), rawCount=count, leftChild=-1, rightChild=-1, split=None)
            return at
        slot = int(rng.integers(4))
        split = Row(featureIndex=slot, leftCategoriesOrThreshold=[float(rng.integers(2)) if slot in (1, 2) else float(rng.normal())],
                    numCategories=2 if slot in (1, 2) else -1)
        left = int(rng.integers(1, count))
        children = grow(left, level + 1), grow(count - left, level + 1)
        nodes[at] = Row(id=at, prediction=0.0, rawCount=count, leftChild=children[0], rightChild=children[1], split=split)
        return at

    grow(1000, 0)
    return nodes


def _expected(nodes, x, known, at=0):
    node = nodes[at]
    if node.leftChild < 0:
        return node.prediction
    split = node.split
    sides = [_expected(nodes, x, known, c) for c in (node.leftChild, node.rightChild)]
    if SLOTS[split.featureIndex] in known:
        value, limits = x[split.featureIndex], split.leftCategoriesOrThreshold
        return sides[0 if (value in limits if split.numCategories >= 0 else value <= limits[0]) else 1]
    share = nodes[node.leftChild].rawCount / node.rawCount
    return share * sides[0] + (1 - share) * sides[1]


@pytest.mark.parametrize("depth", [0, 1, 3, 6])
def test_contributions_equal_the_sum_over_all_feature_sets(depth):
    rng = np.random.default_rng(depth)
    trees = [_tree(rng, depth) for _ in range(3)]
    weights = [1.0, 0.1, 0.1]
    leaves = [leaf for nodes, w in zip(trees, weights) for leaf in tree_leaves(nodes, w, SLOTS)]
    x = np.column_stack([rng.normal(size=20), rng.integers(0, 2, (20, 2)), rng.normal(size=20)])
    names = ["age", "city", "spend", "unused"]
    found = shapley_values(leaves, x, names)

    def value(row, known):
        return sum(w * _expected(nodes, row, known) for nodes, w in zip(trees, weights))

    assert np.isclose(expected_margin(leaves), value(x[0], ()))
    for row, got in zip(x, found):
        for name, contribution in zip(names, got):
            others = [n for n in names if n != name]
            exact = sum(
                factorial(k) * factorial(3 - k) / factorial(4) * (value(row, (*s, name)) - value(row, s))
                for k in range(4) for s in combinations(others, k))
            assert np.isclose(contribution, exact)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_contributions_add_up_to_each_customers_score(spark, data_root, scratch, scale):
    snapshot = pn.modeling_snapshot(spark, f"{data_root}/{scale}")
    found = pt.explain_snapshot_scores(spark, snapshot, f"{scratch}/explained").toPandas()
    features = [c for c in snapshot.columns if c not in NOT_FEATURES]
    assert len(found) == snapshot.count() * len(features) and set(found.feature) == set(features)
    assert found.base_value.nunique() == 1
    by_customer = found.groupby("customer_id").agg({"contribution": "sum", "base_value": "first", "margin": "first"})
    assert np.allclose(by_customer.contribution + by_customer.base_value, by_customer.margin, atol=1e-6)
    importance = spark.read.parquet(f"{scratch}/explained/importance").toPandas().set_index("feature")
    assert np.allclose(importance.mean_absolute_contribution.sort_index(),
                       found.contribution.abs().groupby(found.feature).mean().sort_index())
