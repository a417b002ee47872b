"""Order history jobs: the repaired order table, and which campaigns its orders followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import order_history as oh
from churnwise.plans.common import output_dir, table, written
from churnwise.sources.files import write_table


def clean_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the repaired order table, and the orders of unknown customers to a folder for review beside it."""
    path = output_dir(spark, "clean_orders")
    cleaned = oh.clean_orders(table(spark, base_dir, "order_lines"), table(spark, base_dir, "customer_profiles"))
    write_table(cleaned, f"{path}/orders")
    orders = written(spark, None, f"{path}/orders")
    write_table(orders.where("customer_match = 'unknown'"), f"{path}/unknown_customers")
    return orders.drop("stored_customer_id")


def campaign_order_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, customers and revenue that each campaign brought in within 30 days, against its cost."""
    orders = oh.real_orders(table(spark, base_dir, "order_lines"), table(spark, base_dir, "customer_profiles"))
    return oh.campaign_order_attribution(orders, table(spark, base_dir, "campaign_sends"))
