"""Snapshot jobs: RFM, support and web features, sessions, interventions, the modelling
snapshot, data-quality counts, risk by segment, the review queue and the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions import time as T
from churnwise.operators import segments as sg
from churnwise.operators import sessions as se
from churnwise.operators import snapshot as sn
from churnwise.operators import validation as V
from churnwise.plans.common import SNAPSHOT, output_dir, table, written
from churnwise.plans.scoring import customer_scores
from churnwise.sources.files import write_partitioned, write_table


def rfm_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency, spend, returns, discount, rating and category breadth over 180 days."""
    return sn.rfm_features(table(spark, base_dir, "customer_profiles"), table(spark, base_dir, "order_lines"), SNAPSHOT)


def support_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket count, negative-sentiment share and mean resolution time over 90 days."""
    return sn.support_features(
        table(spark, base_dir, "customer_profiles"), table(spark, base_dir, "support_tickets"), SNAPSHOT
    )


def web_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions and activity counts over the 30 days ending on the snapshot, and days since last visit."""
    return sn.web_activity(table(spark, base_dir, "customer_profiles"), table(spark, base_dir, "web_events"), SNAPSHOT)


def web_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every identified customer's visits, split at more than 30 minutes of inactivity."""
    return se.session_table(se.clean_events(table(spark, base_dir, "web_events")))


def last_intervention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's latest campaign sent on or before the snapshot, and its cost."""
    return sn.last_intervention(
        table(spark, base_dir, "customer_profiles"), table(spark, base_dir, "campaign_sends"), SNAPSHOT
    )


def modeling_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide modelling table at the snapshot, written and read back."""
    df = sn.modeling_snapshot(
        table(spark, base_dir, "customer_profiles"),
        table(spark, base_dir, "order_lines"),
        table(spark, base_dir, "support_tickets"),
        table(spark, base_dir, "web_events"),
        table(spark, base_dir, "churn_labels"),
        SNAPSHOT,
    )
    path = output_dir(spark, "modeling_snapshot")
    write_table(df, path, key_first="customer_id")
    return written(spark, None, path)


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all customers in five behaviour segments, and a profile of each segment beside them."""
    path = output_dir(spark, "customer_segments")
    names = ("customer_profiles", "order_lines", "support_tickets", "web_events")
    write_table(sg.behaviour(*[table(spark, base_dir, n) for n in names], SNAPSHOT), f"{path}/features")
    write_table(sg.customer_segments(written(spark, None, f"{path}/features")), f"{path}/segments")
    segments = written(spark, None, f"{path}/segments")
    write_table(sg.segment_profiles(segments), f"{path}/profiles")
    return segments


def order_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the known data-quality defects of the order and customer tables."""
    return sn.order_quality(table(spark, base_dir, "order_lines"), table(spark, base_dir, "customer_profiles"), SNAPSHOT)


def risk_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk tiers by normalised city tier and loyalty tier."""
    scores = customer_scores(spark, base_dir)
    profiles = table(spark, base_dir, "customer_profiles").select(
        "customer_id",
        F.lower(F.trim(F.col("city_tier"))).alias("city_tier"),
        F.coalesce(F.col("loyalty_tier"), F.lit("none")).alias("loyalty_tier"),
    )
    return scores.join(profiles, "customer_id", "inner").groupBy("city_tier", "loyalty_tier", "risk_level").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("predicted_class") == 1).alias("positives"),
        F.avg("churn_probability").alias("mean_probability"),
    )


def vip_review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-risk Platinum customers for human review, with reasons, consent and last campaign."""
    profiles = table(spark, base_dir, "customer_profiles")
    high = customer_scores(spark, base_dir).where(F.col("risk_level") == "high")
    platinum = profiles.where(F.col("loyalty_tier") == "Platinum").select("customer_id", "marketing_consent")
    last = sn.last_intervention(profiles, table(spark, base_dir, "campaign_sends"), SNAPSHOT)
    return high.join(platinum, "customer_id", "inner").join(last, "customer_id", "left").select(
        "customer_id", "churn_probability", "risk_explanation", "marketing_consent",
        "last_campaign_received", "last_campaign_cost",
    )


def audit_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each returned prediction with its request context, typed inputs and outputs."""
    preds = table(spark, base_dir, "prediction_log")
    requests = table(spark, base_dir, "api_requests")
    inputs = V.validate_feature_records(requests).where(F.col("position").isNotNull()).select(
        "request_id", "position", "total_orders", "total_amount", "avg_order_value", "recency_days",
        "support_ticket_count",
    )
    req = requests.select("request_id", "received_at", "path", "duration_ms")
    j = preds.join(req, "request_id", "left").join(inputs, ["request_id", "position"], "left")
    return j.select(
        F.coalesce(T.utc_date(F.col("received_at")), T.utc_date(F.col("predicted_at"))).alias("log_date"),
        "prediction_id", "request_id", "position", "received_at", "path", "duration_ms", "model_version",
        "customer_id", "total_orders", "total_amount", "avg_order_value", "recency_days", "support_ticket_count",
        "churn_probability", "predicted_class", "risk_level",
    )


def audit_log_write(spark: SparkSession, base_dir: str, log_table: str | None = None) -> DataFrame:
    """Write the audit log partitioned by day and read the table back.

    Rewriting a day of an existing ``log_table`` replaces only that day; by default the table is new.
    """
    path = log_table or output_dir(spark, "audit_log")
    log = audit_log(spark, base_dir)
    write_partitioned(log, path, "log_date")
    return written(spark, None, path).select(*log.columns)
