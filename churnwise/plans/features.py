"""Feature jobs: order and ticket aggregates, recency, training features and sets, cohorts, labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import features as feat
from churnwise.plans.common import SNAPSHOT, output_dir, table, written
from churnwise.sources import storage
from churnwise.sources.files import write_features


def order_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer order count, spend, mean order value and last order date over all history."""
    return feat.order_aggregates(table(spark, base_dir, "order_lines"))


def ticket_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Support tickets per customer over all history."""
    return feat.ticket_counts(table(spark, base_dir, "support_tickets"))


def order_recency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days since each customer's last order, measured to the latest order date in the data."""
    return feat.order_recency(table(spark, base_dir, "order_lines"), table(spark, base_dir, "support_tickets"))


def as_of_features(spark: SparkSession, base_dir: str, as_of=SNAPSHOT) -> DataFrame:
    """The five model features from orders and tickets dated on or before ``as_of``."""
    return feat.customer_features(
        table(spark, base_dir, "order_lines"), table(spark, base_dir, "support_tickets"), as_of=as_of
    )


def customer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the leak-free feature table as of the snapshot and write it, key first."""
    path = output_dir(spark, "customer_features")
    write_features(as_of_features(spark, base_dir), path)
    return written(spark, None, path)


def training_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order and ticket aggregates over all history, recency fixed at 0 (the training builder)."""
    return feat.training_features(table(spark, base_dir, "order_lines"), table(spark, base_dir, "support_tickets"))


def training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn labels joined to the training features, zero-filled; at least 20 rows required."""
    return feat.training_set(table(spark, base_dir, "churn_labels"), training_features(spark, base_dir))


def column_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which columns play the customer, amount and label roles in each input table."""
    rows = []
    for name in ("order_lines", "support_tickets", "churn_labels"):
        roles = feat.resolve_roles(table(spark, base_dir, name).columns)
        rows.append((name, roles["customer"], roles["amount"], roles["label"]))
    return spark.createDataFrame(
        rows, "table_name string, customer_column string, amount_column string, label_column string"
    )


def cohort_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline (train split) and recent (validation, test) cohort members."""
    return feat.cohort_ids(table(spark, base_dir, "churn_labels"))


def drift_cohort_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features over all history for both drift cohorts, written as two feature files."""
    path = output_dir(spark, "drift_cohort_features")
    if not build_cohort_files(spark, base_dir, path):
        return spark.createDataFrame([], "cohort string, customer_id string, total_orders long, total_amount double, "
                                         "avg_order_value double, recency_days int, support_ticket_count long")
    return (
        written(spark, None, os.path.join(path, "baseline"))
        .withColumn("cohort", F.lit("baseline"))
        .unionByName(written(spark, None, os.path.join(path, "recent")).withColumn("cohort", F.lit("recent")))
        .select(
            "cohort", "customer_id", "total_orders", "total_amount", "avg_order_value", "recency_days",
            "support_ticket_count",
        )
    )


REQUIRED_INPUTS = {
    "order_lines": ("customer_id",),
    "support_tickets": ("customer_id",),
    "churn_labels": ("customer_id", "split"),
}


def build_cohort_files(spark: SparkSession, base_dir: str, path: str) -> bool:
    """Write ``<path>/baseline`` and ``<path>/recent`` unless both were written completely before.

    Gives up (returns False, writes nothing) when an input, the id or split
    column, or either cohort is missing.
    """
    baseline, recent = os.path.join(path, "baseline"), os.path.join(path, "recent")
    if all(storage.exists(spark, f"{p}/_SUCCESS") for p in (baseline, recent)):
        return True
    frames = {}
    for name, needed in REQUIRED_INPUTS.items():
        try:
            df = table(spark, base_dir, name)
        except Exception:
            return False
        if any(c not in df.columns for c in needed):
            return False
        frames[name] = df
    cohorts = feat.cohort_ids(frames["churn_labels"])
    present = {r["cohort"] for r in cohorts.select("cohort").distinct().collect()}
    if not {"baseline", "recent"} <= present:
        return False
    tagged = feat.cohort_features(feat.customer_features(frames["order_lines"], frames["support_tickets"]), cohorts)
    for cohort, target in (("baseline", baseline), ("recent", recent)):
        write_features(tagged.where(F.col("cohort") == cohort).drop("cohort"), target)
    return True


def churn_labels_from_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """60-day churn label for every customer from orders placed after the snapshot."""
    return feat.churn_labels_from_orders(
        table(spark, base_dir, "customer_profiles"), table(spark, base_dir, "order_lines"), SNAPSHOT
    )


def label_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplied labels against labels recomputed from orders, counted by combination."""
    derived = churn_labels_from_orders(spark, base_dir).withColumnRenamed("churn_next_60d", "derived_label")
    given = table(spark, base_dir, "churn_labels").select("customer_id", F.col("churn_next_60d").alias("given_label"))
    return (
        given.join(derived, "customer_id", "left")
        .groupBy("given_label", "derived_label")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
