"""Customer jobs over time: activity by period, waits between orders, and the feature table kept current."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import order_history as oh
from churnwise.operators import refresh as rf
from churnwise.operators import visitors as vi
from churnwise.operators import waits as wa
from churnwise.plans.common import SNAPSHOT, output_dir, table, written
from churnwise.session import materialize
from churnwise.sources.files import write_partitioned, write_table

DELIVERY_DAYS = 7


def active_customers_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Different active customers per day, week and month and acquisition channel, from stored daily summaries."""
    path = output_dir(spark, "visitor_sketches")
    write_table(vi.visitor_sketches(table(spark, base_dir, "web_events"), table(spark, base_dir, "customer_profiles")), path)
    return vi.active_customers(written(spark, None, path))


def time_to_next_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each loyalty tier still waiting for the next order, by days; writes each customer's chance of one."""
    customers = table(spark, base_dir, "customer_profiles")
    orders = oh.real_orders(table(spark, base_dir, "order_lines"), customers)
    waits = materialize(wa.order_waits(orders, customers, _day(SNAPSHOT)))
    path = output_dir(spark, "time_to_next_order")
    write_table(wa.waiting_curves(waits), f"{path}/curves")
    curves = written(spark, None, f"{path}/curves")
    write_table(wa.reorder_chances(waits, curves), f"{path}/reorder_chances", key_first="customer_id")
    return curves


def _day(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _delivery(arrived: Column, first: dt.date) -> Column:
    """Number of the delivery that brings a row: 0 for all up to ``first``, then one for each week."""
    return F.greatest(F.lit(0), F.ceil(F.datediff(arrived, F.lit(first)) / DELIVERY_DAYS)).cast("int")


def customer_features_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer feature table after its weekly deliveries, each merged into the version before.

    A row is delivered once its last value is known: an order when it reaches the customer, a ticket when
    it is resolved.
    """
    first, path = _day(SNAPSHOT), output_dir(spark, "customer_features_refresh")
    orders = table(spark, base_dir, "order_lines").withColumn(
        "delivery", _delivery(F.date_add("order_date", F.col("delivery_days")), first))
    tickets = table(spark, base_dir, "support_tickets").withColumn(
        "delivery", _delivery(F.date_add("ticket_date", F.floor(F.col("resolution_hours") / 24).cast("int")), first))
    write_partitioned(rf.delivery_changes(orders, tickets), f"{path}/deliveries", "delivery")
    changes = written(spark, None, f"{path}/deliveries")
    for row in changes.select("delivery").distinct().orderBy("delivery").collect():
        day = first + dt.timedelta(days=DELIVERY_DAYS * row.delivery)
        rf.apply_delivery(spark, f"{path}/table", row.delivery, changes.where(F.col("delivery") == row.delivery), day)
    return rf.refreshed_features(spark, f"{path}/table")
