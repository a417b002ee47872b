"""A customer feature table that grows by deliveries of new and late rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.sources.versions import latest_version, read_version, write_version


def delivery_changes(orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """What each delivery adds to its customers, from rows with their ``delivery`` number.

    One row per delivery and customer, reduced before it is shuffled. Every part can be added to later:
    counts and sums instead of means.
    """
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    bought = orders.select(
        "delivery", "customer_id", one.alias("total_orders"), "gross_amount", "order_date", zero.alias("support_ticket_count"))
    asked = tickets.select(
        "delivery", "customer_id", zero.alias("total_orders"), F.lit(None).cast("double").alias("gross_amount"),
        F.lit(None).cast("date").alias("order_date"), one.alias("support_ticket_count"))
    return bought.union(asked).where("customer_id IS NOT NULL").groupBy("delivery", "customer_id").agg(
        F.sum("total_orders").alias("total_orders"), F.coalesce(F.sum("gross_amount"), F.lit(0.0)).alias("total_amount"),
        F.count("gross_amount").alias("amounts"), F.sum("support_ticket_count").alias("support_ticket_count"),
        F.max("order_date").alias("last_order_date"))


def apply_delivery(spark: SparkSession, path: str, delivery: int, changes: DataFrame, day: dt.date) -> None:
    """Merge the ``changes`` of one delivery, which ended on ``day``, into the table at ``path``.

    Deliveries have rising numbers. The new state is a new version, so readers never see half of it, a
    stop leaves the earlier one in place, and a delivery that was applied before changes nothing.
    """
    version = latest_version(spark, path)
    if version is not None and version >= delivery:
        return
    rows = changes.drop("delivery").withColumn("last_changed", F.lit(day))
    if version is not None:
        rows = rows.unionByName(read_version(spark, path, version))
    write_version(rows.groupBy("customer_id").agg(
        *[F.sum(c).alias(c) for c in ("total_orders", "total_amount", "amounts", "support_ticket_count")],
        *[F.max(c).alias(c) for c in ("last_order_date", "last_changed")]), path, delivery)


def refreshed_features(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of the feature table."""
    return read_version(spark, path).select(
        "customer_id", "total_orders", "total_amount",
        F.coalesce(F.try_divide("total_amount", "amounts"), F.lit(0.0)).alias("avg_order_value"),
        "support_ticket_count", "last_order_date", "last_changed")
