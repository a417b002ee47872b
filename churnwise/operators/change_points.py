"""Days on which a daily metric moved to a new level, by exact penalised segmentation of each series."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions import time as T
from churnwise.operators.ranks import exact_percentiles

MIN_RUN = 7
PENALTY = 3.0


def order_series(orders: DataFrame) -> DataFrame:
    """Daily revenue and mean order value per category: metric, series, day and value.

    ``orders`` are repaired orders; those above the outlier limit are left out. Revenue is 0 on days without
    orders between a category's first and last day.
    """
    daily = orders.where("NOT is_outlier AND gross_amount IS NOT NULL AND category IS NOT NULL AND order_date IS NOT NULL").groupBy(
        F.col("category").alias("series"), F.col("order_date").alias("day")).agg(
        F.sum("gross_amount").cast("double").alias("revenue"), F.avg("gross_amount").cast("double").alias("order_value"))
    every_day = daily.groupBy("series").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    revenue = every_day.join(daily, ["series", "day"], "left").select(
        F.lit("revenue").alias("metric"), "series", "day", F.coalesce("revenue", F.lit(0.0)).alias("value"))
    return revenue.union(daily.select(F.lit("order_value"), "series", "day", "order_value"))


def latency_series(requests: DataFrame) -> DataFrame:
    """Median latency per path and day."""
    timed = requests.where("path IS NOT NULL AND received_at IS NOT NULL").select(
        F.col("path").alias("series"), T.utc_date(F.col("received_at")).alias("day"), F.col("duration_ms").cast("double").alias("ms"))
    medians = exact_percentiles(timed, ["series", "day"], "ms", [0.5], ["value"])
    return medians.select(F.lit("latency").alias("metric"), "series", "day", "value")


def positive_rate_series(predictions: DataFrame) -> DataFrame:
    """Share of positive predictions per prediction type and day."""
    daily = predictions.where(
        "prediction_type IS NOT NULL AND predicted_at IS NOT NULL AND predicted_class IS NOT NULL").groupBy(
        F.col("prediction_type").alias("series"), T.utc_date(F.col("predicted_at")).alias("day")).agg(
        F.avg("predicted_class").alias("value"))
    return daily.select(F.lit("positive_rate").alias("metric"), "series", "day", "value")


def best_cuts(values: np.ndarray, min_run: int = MIN_RUN, penalty: float = PENALTY) -> list[int]:
    """Where to cut ``values`` into runs of at least ``min_run``: the first place of each run after the first.

    The cuts make the squared distances from the runs' means, over the variance between neighbours, plus
    ``penalty`` * ln(n) for each cut as small as possible. Of equally good cuts the fewest and then the
    earliest win. The best cuts of each tail are found from the end on, in time that grows with the square of n.
    """
    n = len(values)
    variance = float(np.mean(np.diff(values) ** 2)) / 2 if n > 1 else 0.0
    if n < 2 * min_run or variance == 0:
        return []
    x = (values - values.mean()) / math.sqrt(variance)
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n], cuts[n] = -penalty * math.log(n), -1  # the last run has no cut after it
    tolerance = 1e-12 * (squares[n] + n)
    for start in range(n - min_run, -1, -1):
        ends = np.arange(start + min_run, n + 1)
        total = sums[ends] - sums[start]
        costs = squares[ends] - squares[start] - total ** 2 / (ends - start) + penalty * math.log(n) + cost[ends]
        good = np.flatnonzero(costs <= costs.min() + tolerance)
        best = good[cuts[ends[good]].argmin()]
        cost[start], cuts[start], following[start] = costs[best], cuts[ends[best]] + 1, ends[best]
    found, at = [], following[0]
    while at < n:
        found.append(int(at))
        at = following[at]
    return found


def change_points(daily: DataFrame) -> DataFrame:
    """Each new level of each series in ``daily`` (metric, series, day, value), with the means before and after.

    One task cuts a whole series, which holds at most one value for each day of the calendar.
    """
    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        values = series["value"].to_numpy(float)
        starts = best_cuts(values)
        means = [run.mean() for run in np.split(values, starts)]
        return pd.DataFrame({
            "metric": series["metric"].iloc[0], "series": series["series"].iloc[0],
            "change_date": series["day"].to_numpy()[starts], "mean_before": means[:-1], "mean_after": means[1:]})

    return daily.groupBy("metric", "series").applyInPandas(
        cut, "metric string, series string, change_date date, mean_before double, mean_after double")
