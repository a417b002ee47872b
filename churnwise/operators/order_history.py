"""The repaired order history, and the campaigns that its orders followed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions import time as T
from churnwise.operators.snapshot import outlier_limit

COPY_SUFFIX = "_DUP"
ATTRIBUTION_DAYS = 30


def _plain(customer_id: str) -> Column:
    return F.lower(F.trim(F.col(customer_id)))


def customer_matches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per stored customer id of ``orders``: ``stored_id``, its profile's id and how that was found.

    'exact' is the profile's own spelling, 'repaired' differs from exactly one profile id in case and
    outer spaces only, 'unknown' has no such profile. Works on distinct ids, so a customer with many
    orders costs no more than any other.
    """
    stored = orders.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("stored_id")).distinct()
    exact = customers.select(F.col("customer_id").alias("exact_id"))
    alike = (
        customers.groupBy(_plain("customer_id").alias("plain_id"))
        .agg(F.min("customer_id").alias("repaired_id"), F.count(F.lit(1)).alias("profiles"))
        .where("profiles = 1")
    )
    found = stored.join(exact, F.col("stored_id") == F.col("exact_id"), "left").join(
        alike, _plain("stored_id") == F.col("plain_id"), "left")
    return found.select(
        "stored_id",
        F.coalesce("exact_id", "repaired_id").alias("profile_id"),
        F.when(F.col("exact_id").isNotNull(), "exact").when(F.col("repaired_id").isNotNull(), "repaired")
        .otherwise("unknown").alias("customer_match"),
    )


def real_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per real order, under its profile's customer id.

    An order stored under another order's id with a copy suffix is dropped, whatever else it holds.
    ``stored_customer_id`` keeps the id as it was delivered.
    """
    copies = orders.select(F.concat("order_id", F.lit(COPY_SUFFIX)).alias("order_id")).distinct()
    real = orders.dropDuplicates(["order_id"]).join(copies, "order_id", "left_anti")
    matched = real.join(customer_matches(orders, customers), F.col("customer_id") == F.col("stored_id"), "left")
    return matched.select(
        "order_id",
        F.col("profile_id").alias("customer_id"),
        F.coalesce("customer_match", F.lit("guest")).alias("customer_match"),
        "order_date", "category", "quantity", "gross_amount", "discount_pct", "delivery_days", "returned", "rating",
        F.col("customer_id").alias("stored_customer_id"),
    )


def clean_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The real orders, with amounts above the outlier limit of all stored rows flagged."""
    suspicious = F.coalesce(F.col("gross_amount") > outlier_limit(orders), F.lit(False))
    return real_orders(orders, customers).withColumn("is_outlier", suspicious)


def campaign_order_attribution(orders: DataFrame, sends: DataFrame, days: int = ATTRIBUTION_DAYS) -> DataFrame:
    """Per campaign: its sends and cost, and the orders of customers for whom it was the latest send.

    A send counts for orders of the same day and the ``days`` after it. ``orders`` are real orders. Both
    sides are reduced to one row per customer and day before they meet, so no customer makes a large group.
    """
    bought = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id", F.col("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("gross_amount").alias("revenue"))
    latest = sends.where(F.col("customer_id").isNotNull()).groupBy("customer_id", T.utc_date(F.col("sent_at")).alias("day")).agg(
        F.max_by("campaign_id", F.struct("sent_at", "send_id")).alias("sent"))
    recent = Window.partitionBy("customer_id").orderBy(F.unix_date("day")).rangeBetween(-days, 0)
    credited = (
        bought.join(latest, ["customer_id", "day"], "full")
        .withColumn("campaign_id", F.last("sent", ignorenulls=True).over(recent))
        .where("orders > 0 AND campaign_id IS NOT NULL")
        .groupBy("campaign_id", "customer_id").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
        .groupBy("campaign_id").agg(
            F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"))
    )
    campaigns = sends.dropDuplicates(["send_id"]).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("sends"), F.sum("cost").alias("cost"))
    revenue = F.coalesce("revenue", F.lit(0.0))
    return campaigns.join(credited, "campaign_id", "left").select(
        "campaign_id", "sends", "cost",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("customers", F.lit(0)).alias("customers"),
        revenue.alias("revenue"),
        F.try_divide(revenue, F.col("cost")).alias("revenue_per_cost"),
    )
