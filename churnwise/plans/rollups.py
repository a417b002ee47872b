"""Service metric jobs over the request log, the prediction log and campaign outcome events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import rollups as ru
from churnwise.plans.common import table


def request_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and server errors by method, path and status."""
    return ru.request_counts(table(spark, base_dir, "api_requests"))


def latency_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latency count, sum, extremes, buckets and exact p50/p95 by method, path and status."""
    return ru.latency_histogram(table(spark, base_dir, "api_requests"))


def prediction_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions, positives and positive rate by prediction type."""
    return ru.prediction_counts(table(spark, base_dir, "prediction_log"))


def prediction_counts_by_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions, positive rate, mean probability and time span per model version and type."""
    return ru.prediction_counts_by_version(table(spark, base_dir, "prediction_log"))


def probability_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served churn probabilities in tenths per prediction type."""
    return ru.probability_histogram(table(spark, base_dir, "prediction_log"))


def risk_level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prediction counts by route, class and tier, by tier, and batch totals by route."""
    return ru.risk_level_counts(table(spark, base_dir, "prediction_log"))


def campaign_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome rollup by campaign and risk level over valid, de-duplicated events."""
    return ru.campaign_outcomes(table(spark, base_dir, "outcome_events"))
