"""How many different customers were active, from small summaries that can be merged over days and channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions import time as T

# Logarithm of a summary's number of registers; the standard error of a count is about 0.8 %.
SKETCH_SIZE = 14
ALL_CHANNELS = "all"


def visitor_sketches(events: DataFrame, customers: DataFrame) -> DataFrame:
    """One summary of the active customers per UTC day and acquisition channel: day, channel, visitors.

    Customers without a profile don't count. A customer's events of a day are reduced to one row before
    anything else, so a very active one costs no more than others. Summaries of the same day may be kept
    side by side: merging them counts each customer once, so late or repeated events only add a row for
    their own day.
    """
    active = events.select(T.utc_date(F.col("event_time")).alias("day"), "customer_id").where(
        "customer_id IS NOT NULL").distinct()
    channels = customers.select("customer_id", F.lower(F.trim("acquisition_channel")).alias("channel"))
    return active.join(channels, "customer_id").groupBy("day", "channel").agg(
        F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("visitors"))


def active_customers(sketches: DataFrame) -> DataFrame:
    """Different customers per day, week (from Monday) and month, for each channel and for all together."""
    periods = F.array(*[
        F.struct(F.lit(name).alias("period"), start.cast("date").alias("period_start"))
        for name, start in (("day", F.col("day")), ("week", F.trunc("day", "week")), ("month", F.trunc("day", "month")))])
    spread = sketches.select(F.inline(periods), "channel", "visitors").select(
        "period", "period_start", F.explode(F.array("channel", F.lit(ALL_CHANNELS))).alias("channel"), "visitors")
    return spread.groupBy("period", "period_start", "channel").agg(
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("active_customers"))
