"""Level changes in daily metrics."""

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest

from churnwise.operators.change_points import best_cuts, change_points
from churnwise.plans import monitoring as pm
from churnwise.plans import order_history as po


def _all_cuts(values, min_run, penalty=3.0):
    """The best of all ways to cut a short series, tried one by one."""
    n = len(values)
    variance = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2
    found = []
    for count in range(n // min_run):
        for cuts in combinations(range(min_run, n - min_run + 1), count):
            edges = [0, *cuts, n]
            runs = [values[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, runs)) >= min_run:
                spread = sum(((r - r.mean()) ** 2).sum() for r in runs) / variance
                found.append((round(spread + penalty * math.log(n) * count, 7), count, list(cuts)))
    return min(found)[2]


@pytest.mark.parametrize("seed", range(40))
def test_cuts_equal_trying_all(seed):
    rng = np.random.default_rng(seed)
    levels = np.repeat(rng.integers(0, 4, 5), 5)[: int(rng.integers(14, 26))]
    values = levels + rng.choice([0.0, 0.5, 1.0], len(levels))  # few different values, so that cuts tie
    if np.ptp(values):
        assert best_cuts(values, 7) == _all_cuts(values, 7)
        assert best_cuts(values, 3, 1.0) == _all_cuts(values, 3, 1.0)


def test_short_and_constant_series_have_no_cut(spark):
    assert best_cuts(np.arange(13.0)) == [] and best_cuts(np.ones(50)) == [] and best_cuts(np.zeros(0)) == []
    rows = [("latency", "/a", dt.date(2025, 1, 1) + dt.timedelta(days=d), float(d >= 20) * 9 + d % 2) for d in range(40)]
    daily = spark.createDataFrame(rows, "metric string, series string, day date, value double")
    assert [tuple(r) for r in change_points(daily).collect()] == [("latency", "/a", dt.date(2025, 1, 21), 0.5, 9.5)]
    assert change_points(daily.limit(0)).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_revenue_changes_of_the_order_table(spark, data_root, scale):
    found = pm.metric_change_points(spark, f"{data_root}/{scale}").toPandas()
    assert not found.duplicated(["metric", "series", "change_date"]).any()
    orders = po.clean_orders(spark, f"{data_root}/{scale}").toPandas()
    orders = orders[~orders.is_outlier.astype(bool) & orders.gross_amount.notna()]
    for category, own in orders.groupby("category"):
        daily = own.groupby("order_date").gross_amount.sum().astype(float)
        days = [daily.index.min() + dt.timedelta(days=d) for d in range((daily.index.max() - daily.index.min()).days + 1)]
        values = np.array([daily.get(d, 0.0) for d in days])
        got = found[(found.metric == "revenue") & (found.series == category)].sort_values("change_date")
        cuts = best_cuts(values)
        assert got.change_date.tolist() == [days[c] for c in cuts]
        assert np.allclose(got.mean_after, [r.mean() for r in np.split(values, cuts)[1:]])
