"""Rolling windows from panes: each row is aggregated once, however many windows overlap it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PANE = "5 minutes"
LENGTH = "24 hours"
ERROR_LIMIT = 0.01


def _interval(text: str) -> Column:
    return F.expr(f"INTERVAL {text}")


def request_panes(requests: DataFrame, pane: str = PANE) -> DataFrame:
    """Requests and server errors per path and pane: pane_end, path, requests, errors."""
    counts = requests.groupBy(F.window("received_at", pane), "path").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status_code") >= 500).alias("errors"))
    return counts.select(F.col("window.end").alias("pane_end"), "path", "requests", "errors")


def rolling_error_rates(panes: DataFrame, after: dt.datetime | None = None, until: dt.datetime | None = None,
                        length: str = LENGTH, pane: str = PANE, limit: float = ERROR_LIMIT) -> DataFrame:
    """Error rate of each path over the last ``length``, for every pane end in (``after``, ``until``].

    A pane enters the windows from its own end on and leaves them ``length`` later, so the totals of all
    windows are running sums over these changes. Between two changes they stay the same. Windows without
    a request have no row.
    """
    changes = panes.select("path", F.col("pane_end").alias("at"), "requests", "errors").union(
        panes.select("path", F.col("pane_end") + _interval(length), -F.col("requests"), -F.col("errors"))
    ).groupBy("path", "at").agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    order = Window.partitionBy("path").orderBy("at")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first, last = F.col("at"), F.lead("at").over(order) - _interval(pane)
    if after is not None:
        first = F.greatest(first, F.lit(after) + _interval(pane))
    if until is not None:
        last = F.least(last, F.lit(until))
    spans = changes.select(
        "path", first.alias("first"), last.alias("last"), F.sum("requests").over(running).alias("requests"),
        F.sum("errors").over(running).alias("errors")).where("requests > 0 AND first <= last")
    rate = F.col("errors") / F.col("requests")
    return spans.select(
        F.explode(F.sequence("first", "last", _interval(pane))).alias("window_end"), "path", "requests", "errors",
        rate.alias("error_rate"), (rate > limit).alias("alert"))
