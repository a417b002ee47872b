"""Drift jobs: the cohort drift check, its leak-free variant and an approximate KS for huge cohorts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import drift as dr
from churnwise.operators import features as feat
from churnwise.plans.common import output_dir, table, written
from churnwise.plans.features import as_of_features, build_cohort_files
from churnwise.sources.files import write_report


def run_drift_check(spark: SparkSession, base_dir: str, work_dir: str) -> DataFrame | None:
    """Build the two cohort feature files unless both exist, compare them and write the JSON report.

    Returns the report, or None when the inputs do not allow a check.
    """
    if not build_cohort_files(spark, base_dir, work_dir):
        return None
    baseline = written(spark, None, os.path.join(work_dir, "baseline"))
    recent = written(spark, None, os.path.join(work_dir, "recent"))
    report = dr.drift_report(baseline, recent)
    write_report(report, os.path.join(work_dir, "drift_report.json"), key="feature")
    return report


def drift_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """KS statistic, p-value and means per feature between the baseline and recent cohorts (all history)."""
    report = run_drift_check(spark, base_dir, output_dir(spark, "drift_check"))
    if report is None:
        raise ValueError("drift check needs orders, tickets and labels with both cohorts present")
    return report


def as_of_cohort_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.cohort_features(as_of_features(spark, base_dir), feat.cohort_ids(table(spark, base_dir, "churn_labels")))


def drift_report_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift between cohorts on leak-free features as of the snapshot, with absolute and relative shift."""
    report = dr.cohort_drift_report(as_of_cohort_features(spark, base_dir))
    rel = F.try_divide(F.col("recent_mean") - F.col("baseline_mean"), F.abs(F.col("baseline_mean")))
    return report.select(
        "feature", "ks_stat", "p_value", "baseline_mean", "recent_mean", "mean_shift",
        F.when(F.col("baseline_mean") != 0, rel).alias("relative_shift"),
        "baseline_rows", "recent_rows",
    )


def ks_drift_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate KS per feature from quantile sketches of each cohort (as of the snapshot)."""
    return dr.ks_approx(as_of_cohort_features(spark, base_dir))
