"""How long customers wait until their next order, counting those who are still waiting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_waits(orders: DataFrame, customers: DataFrame, until: dt.date) -> DataFrame:
    """Every wait that begins on a customer's order day: customer_id, loyalty_tier, days and whether it ``ended``.

    ``orders`` are repaired orders. A wait without a next order is cut off on ``until``, and later orders
    don't count. Customers without a loyalty tier form the tier 'none'.
    """
    days = orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") <= F.lit(until))).select(
        "customer_id", "order_date").distinct()
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    waits = days.withColumn("next", following).select(
        "customer_id", F.datediff(F.coalesce("next", F.lit(until)), "order_date").alias("days"),
        F.col("next").isNotNull().alias("ended"))
    tiers = customers.select("customer_id", F.coalesce("loyalty_tier", F.lit("none")).alias("loyalty_tier"))
    return waits.join(tiers, "customer_id")


def waiting_curves(waits: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per tier of the share of customers still waiting after so many days.

    Waits are counted per tier and length first, so the running totals and products go over at most one
    row for each day of the calendar.
    """
    lengths = waits.groupBy("loyalty_tier", "days").agg(
        F.count(F.lit(1)).alias("waits"), F.count_if(F.col("ended")).alias("reorders"))
    by_length = Window.partitionBy("loyalty_tier").orderBy("days")
    longer = by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = lengths.withColumn("at_risk", F.sum("waits").over(longer)).where("reorders > 0")
    shorter = by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return at_risk.select(
        "loyalty_tier", "days", "at_risk", "reorders",
        F.product(1 - F.col("reorders") / F.col("at_risk")).over(shorter).alias("still_waiting"))


def reorder_chances(waits: DataFrame, curves: DataFrame, horizon: int = 60) -> DataFrame:
    """Each customer's chance of an order in the next ``horizon`` days, given the wait so far.

    Null where no customer of the tier has waited that long. The curve is read once for each tier and
    length of wait, not for each customer.
    """
    open_waits = waits.where("NOT ended")
    lengths = open_waits.select("loyalty_tier", F.col("days").alias("waited")).distinct()

    def waiting(days):  # the curve falls, so its last value up to a day is the smallest
        return F.coalesce(F.min(F.when(F.col("days") <= days, F.col("still_waiting"))), F.lit(1.0))

    chances = lengths.join(curves, "loyalty_tier", "left").groupBy("loyalty_tier", "waited").agg(
        waiting(F.col("waited")).alias("now"), waiting(F.col("waited") + horizon).alias("then"))
    return open_waits.withColumnRenamed("days", "waited").join(chances, ["loyalty_tier", "waited"]).select(
        "customer_id", "loyalty_tier", F.col("waited").alias("days_waiting"),
        (1 - F.try_divide("then", "now")).alias("reorder_chance"))
