"""Clickstream sessions: maximal runs of a customer's events with gaps of at most 30 minutes.

A window over all of one customer's events would put a heavy customer (a
reseller account can hold a large share of the clickstream) into a single task.
Instead events are split by ``(customer, time chunk)``; each chunk is
sessionised locally, a small per-chunk summary decides which chunk edges a
session crosses, and running offsets over that summary turn local session
numbers into global ones. Any chunk length gives the same sessions; shorter
chunks spread a hot customer over more tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_SECONDS = 30 * 60
DEFAULT_CHUNK_SECONDS = 3600


def clean_events(events: DataFrame) -> DataFrame:
    """Identified events, one per ``event_id``, with ``event_type`` trimmed and lower-cased."""
    return (
        events.where(F.col("customer_id").isNotNull())
        .dropDuplicates(["event_id"])
        .withColumn("event_type", F.lower(F.trim(F.col("event_type"))))
    )


def assign_sessions(
    events: DataFrame,
    key: str = "customer_id",
    time_col: str = "event_time",
    gap_seconds: int = SESSION_GAP_SECONDS,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Add ``session_no`` (1-based, per key, in time order): a new session starts after a gap above ``gap_seconds``."""
    us = F.unix_micros(F.col(time_col))
    gap_us = F.lit(int(gap_seconds) * 1_000_000)
    staged = events.withColumn("_us", us).withColumn("_chunk", F.floor(F.col("_us") / F.lit(int(chunk_seconds) * 1_000_000)))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy("_us")
    prev = F.lag("_us").over(in_chunk)
    staged = staged.withColumn("_new", F.when(prev.isNull() | (F.col("_us") - prev > gap_us), 1).otherwise(0))
    staged = staged.withColumn(
        "_local", F.sum("_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    summary = staged.groupBy(key, "_chunk").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.max("_local").alias("_n")
    )
    # One row per (key, non-empty chunk): a hot key has one row per chunk here, not per event.
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    cont = F.when(F.col("_first") - F.lag("_last").over(by_chunk) <= gap_us, 1).otherwise(0)
    summary = summary.withColumn("_cont", cont).withColumn("_net", F.col("_n") - F.col("_cont"))
    summary = summary.withColumn(
        "_before", F.coalesce(F.sum("_net").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    joined = staged.join(summary.select(key, "_chunk", "_before", "_cont"), [key, "_chunk"], "inner")
    return joined.withColumn("session_no", (F.col("_before") + F.col("_local") - F.col("_cont")).cast("long")).drop(
        "_us", "_chunk", "_new", "_local", "_before", "_cont"
    )


def session_table(events: DataFrame, **kwargs) -> DataFrame:
    """One row per session: start, end, events, product views, cart adds, purchases, abandoned flag."""
    tagged = assign_sessions(events, **kwargs)
    t = F.col("event_type")
    sessions = tagged.groupBy("customer_id", "session_no").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(t == "product_view").alias("product_views"),
        F.count_if(t == "cart_add").alias("cart_adds"),
        F.count_if(t == "purchase").alias("purchases"),
    )
    return sessions.select(
        "customer_id", "session_start", "session_end", "events", "product_views", "cart_adds", "purchases",
        ((F.col("cart_adds") > 0) & (F.col("purchases") == 0)).alias("abandoned_cart"),
    )


def usable_events(events: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """Identified events that arrived within ``lateness_hours``; rows equal but for their arrival are one event."""
    on_time = events.where(F.col("customer_id").isNotNull()).where(
        F.col("ingested_at") <= F.col("event_time") + F.expr(f"INTERVAL {lateness_hours} HOURS"))
    once = on_time.dropDuplicates([c for c in events.columns if c != "ingested_at"])
    return once.withColumn("event_type", F.lower(F.trim(F.col("event_type"))))
