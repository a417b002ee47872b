"""Hold-out evaluation jobs of the fixed churn model on the supplied test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import config
from churnwise.functions import scoring as S
from churnwise.operators import evaluation as ev
from churnwise.plans.common import table
from churnwise.plans.features import as_of_features


def labelled_as_of(spark: SparkSession, base_dir: str, split: str | None = None) -> DataFrame:
    """Churn labels (optionally one split) left join as-of features; null features and labels become 0."""
    labels = table(spark, base_dir, "churn_labels")
    if split is not None:
        labels = labels.where(F.col("split") == split)
    joined = labels.join(as_of_features(spark, base_dir), "customer_id", "left")
    return joined.select(
        "customer_id",
        *[
            F.coalesce(F.col(f), F.lit(0)).cast("long" if f in config.COUNT_FEATURES else "double").alias(f)
            for f in config.FEATURES
        ],
        F.coalesce(F.col("churn_next_60d"), F.lit(0)).cast("int").alias("label"),
        "split",
    )


def holdout_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixed-model probability (unrounded) and evaluation class (p > 0.5) for each test customer."""
    test = labelled_as_of(spark, base_dir, "test")
    p = S.fixed_model_probability()
    return test.select(
        "customer_id",
        "label",
        p.alias("churn_probability"),
        S.predicted_class(p, inclusive=False).alias("predicted_class"),
    )


def holdout_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 of the churn class on the hold-out."""
    return ev.confusion_metrics(holdout_scores(spark, base_dir))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of the churn probability on the hold-out, ties counting one half."""
    return ev.roc_auc(holdout_scores(spark, base_dir))


def pr_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Step-wise average precision of the churn probability on the hold-out."""
    return ev.pr_auc(holdout_scores(spark, base_dir))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support on the hold-out, with accuracy and averages."""
    return ev.classification_report(holdout_scores(spark, base_dir))
