"""Monitoring jobs: drift alerts and history, prediction and input drift, rate alerts,
campaign review, service health, model quality, retraining triggers and approximate quantiles."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import config
from churnwise.functions import time as T
from churnwise.operators import change_points as cp
from churnwise.operators import drift as dr
from churnwise.operators import features as feat
from churnwise.operators import monitoring as mon
from churnwise.operators import order_history as oh
from churnwise.operators import validation as V
from churnwise.plans.common import table
from churnwise.plans.features import as_of_features

DECILES = [round(i / 10, 1) for i in range(1, 10)]


def drift_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs and features whose KS exceeds 0.2 or whose mean moved more than 20%."""
    return mon.drift_alerts(table(spark, base_dir, "drift_reports"))


def drift_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution across runs of each feature's KS statistic and mean shift."""
    return mon.drift_history(table(spark, base_dir, "drift_reports"))


def positive_rate_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily positive-prediction rate against the pooled rate of all earlier days."""
    return mon.positive_rate_alerts(table(spark, base_dir, "prediction_log"))


def retention_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly campaign review for medium and high risk customers."""
    return mon.retention_review(table(spark, base_dir, "outcome_events"))


def service_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly service health with the alert rules."""
    return mon.service_health(table(spark, base_dir, "api_requests"))


def weekly_model_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly quality of served predictions against known churn labels."""
    return mon.weekly_model_quality(table(spark, base_dir, "prediction_log"), table(spark, base_dir, "churn_labels"))


def retrain_triggers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly retraining decision."""
    labels = table(spark, base_dir, "churn_labels")
    quality = mon.weekly_model_quality(table(spark, base_dir, "prediction_log"), labels)
    return mon.retrain_triggers(quality, labels, mon.drift_alerts(table(spark, base_dir, "drift_reports")))


def prediction_drift_monthly(
    spark: SparkSession, base_dir: str, baseline_month: _dt.date = _dt.date(2025, 7, 1)
) -> DataFrame:
    """Monthly KS drift of served churn probabilities against the first month of service."""
    preds = table(spark, base_dir, "prediction_log").select(
        T.month_start(F.col("predicted_at")).alias("month"), F.col("churn_probability").alias("value")
    ).where(F.col("value").isNotNull())
    reference = preds.where(F.col("month") == F.lit(baseline_month)).select(F.lit(1).alias("_ref"), "value")
    later = preds.where(F.col("month") > F.lit(baseline_month)).withColumn("_ref", F.lit(1))
    ks = dr.ks_against_reference(reference, later, ["_ref"], ["month"])
    return ks.select(
        "month",
        F.col("sample_rows").alias("predictions"),
        F.col("sample_mean").alias("mean_probability"),
        "ks_stat",
        "p_value",
    )


def weekly_input_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each week's valid scoring inputs against the training cohort's as-of features, per feature."""
    records = V.validate_feature_records(table(spark, base_dir, "api_requests"), keep=("received_at",))
    recent = dr.long_values(
        records.where(F.col("is_valid")).withColumn("week_start", T.week_start(F.col("received_at"))),
        config.FEATURES,
        keep=["week_start"],
    )
    cohorts = feat.cohort_ids(table(spark, base_dir, "churn_labels")).where(F.col("cohort") == "baseline")
    baseline = dr.long_values(feat.restrict_to_cohort(as_of_features(spark, base_dir), cohorts), config.FEATURES)
    ks = dr.ks_against_reference(baseline, recent, ["feature"], ["week_start"])
    return ks.select(
        "week_start",
        "feature",
        F.col("sample_rows").alias("recent_rows"),
        F.col("reference_mean").alias("baseline_mean"),
        F.col("sample_mean").alias("recent_mean"),
        "ks_stat",
        F.coalesce(F.col("ks_stat") > F.lit(config.DRIFT_KS_ALERT), F.lit(False)).alias("ks_alert"),
    )


def latency_p95_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate daily median and p95 latency per path from quantile sketches."""
    log = table(spark, base_dir, "api_requests").withColumn("day", T.utc_date(F.col("received_at")))
    q = mon.approx_quantiles(log, ["day", "path"], "duration_ms", [0.5, 0.95])
    return q.select("day", "path", F.col("n").alias("requests"), F.col("qs")[0].alias("p50_ms"),
                    F.col("qs")[1].alias("p95_ms"))


def probability_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate deciles of served churn probabilities per model version."""
    preds = table(spark, base_dir, "prediction_log")
    q = mon.approx_quantiles(preds, ["model_version"], "churn_probability", DECILES)
    return q.select(
        "model_version", F.posexplode("qs").alias("_i", "value"), F.col("n").alias("predictions")
    ).select(
        "model_version",
        F.element_at(F.array(*[F.lit(x) for x in DECILES]), F.col("_i") + 1).alias("q"),
        "predictions",
        "value",
    )


def campaign_uplift_by_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treated versus control conversion and churn per campaign type and risk tier, whole history."""
    return mon.campaign_uplift(table(spark, base_dir, "outcome_events"), table(spark, base_dir, "campaign_sends"))


def churn_score_drift_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly KS drift of served churn probabilities per city tier and loyalty tier against the first month."""
    return mon.score_drift_by_segment(table(spark, base_dir, "prediction_log"), table(spark, base_dir, "customer_profiles"))


def served_score_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed churn per tenth of served probability, with the overall Brier score: can scores be read as probabilities?"""
    return mon.score_calibration(table(spark, base_dir, "prediction_log"), table(spark, base_dir, "churn_labels"))


def serving_feature_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """The features that callers send for scoring against the customer's real ones on the request day."""
    return mon.serving_feature_skew(
        table(spark, base_dir, "api_requests"), table(spark, base_dir, "order_lines"), table(spark, base_dir, "support_tickets")
    )


def metric_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which sales, request latency or the positive-prediction rate moved to a new level."""
    orders = oh.clean_orders(table(spark, base_dir, "order_lines"), table(spark, base_dir, "customer_profiles"))
    return cp.change_points(
        cp.order_series(orders)
        .union(cp.latency_series(table(spark, base_dir, "api_requests")))
        .union(cp.positive_rate_series(table(spark, base_dir, "prediction_log"))))
