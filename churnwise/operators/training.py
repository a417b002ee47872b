"""Churn model training: seeded stratified hold-out, population standardisation and an
L2 logistic regression with Spark ML.

The split ranks rows by a seeded hash within each class. Ranks come from
bucketed running counts (hash-prefix buckets), so neither class is ever sorted
in one task, and the draw does not depend on partitioning. The regression
minimises ``½‖w‖² + C·Σ log-loss`` (intercept unpenalised): Spark averages the
loss, so ``regParam = 1/(C·n)``. Imputation and standardisation are
``SQLTransformer`` stages, so the fitted pipeline saves and reloads with no
custom classes and scores identically after reload.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise import config
from churnwise.functions.scoring import number, sigmoid
from churnwise.operators.ranks import running_totals

HASH_BUCKET_HEX = 3  # 4096 order-preserving buckets from the hash prefix


def test_quotas(class_counts: dict[int, int], test_fraction: float = config.TEST_FRACTION) -> dict[int, int]:
    """Test rows per class: ``t = ceil(f·n)`` shared by floor, then largest remainder."""
    n = sum(class_counts.values())
    if any(c < 2 for c in class_counts.values()):
        raise ValueError("every class needs at least two rows for a stratified split")
    t = math.ceil(test_fraction * n)
    exact = {k: t * c / n for k, c in class_counts.items()}
    quotas = {k: math.floor(v) for k, v in exact.items()}
    missing = t - sum(quotas.values())
    by_remainder = sorted(exact, key=lambda k: (-(exact[k] - quotas[k]), k))
    for k in by_remainder[:missing]:
        quotas[k] += 1
    return quotas


def class_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    """Rows per class (one small row per class reaches the driver)."""
    return {int(r[0]): int(r[1]) for r in df.groupBy(label).count().collect()}


def stratified_split(
    df: DataFrame,
    label: str = "label",
    key: str = "customer_id",
    test_fraction: float = config.TEST_FRACTION,
    seed: int = config.SPLIT_SEED,
    counts: dict[int, int] | None = None,
) -> DataFrame:
    """Tag each row ``holdout`` = 'test' or 'train' with exact per-class test counts.

    Rows are ordered within their class by ``md5('<seed>:<key>')``: repeatable,
    independent of partitioning, disjoint and complete.
    """
    counts = counts if counts is not None else class_counts(df, label)
    quotas = test_quotas(counts, test_fraction)
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    staged = df.withColumn("_h", h).withColumn("_one", F.lit(1))
    bucket = F.conv(F.substring(F.col("_h"), 1, HASH_BUCKET_HEX), 16, 10).cast("int")
    ranked = running_totals(staged, [label], ["_h", key], ["_one"], bucket=bucket)
    quota = F.create_map(*[x for k, q in quotas.items() for x in (F.lit(k), F.lit(q))])
    holdout = F.when(F.col("cum__one") <= F.element_at(quota, F.col(label)), F.lit("test")).otherwise(F.lit("train"))
    return ranked.select(*df.columns, holdout.alias("holdout"))


def standardization(train: DataFrame, features: Sequence[str] = config.FEATURES) -> DataFrame:
    """One row per feature: training mean, population std and scale (std, or 1 when std is 0)."""
    aggs = []
    for f in features:
        x = F.coalesce(number(F.col(f)), F.lit(0.0))
        aggs += [F.avg(x).alias(f"{f}__mean"), F.stddev_pop(x).alias(f"{f}__std")]
    one = train.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__mean").alias("mean"), F.col(f"{f}__std").alias("std"))
        for f in features
    ]))
    return one.select(rows.alias("r")).select(
        "r.feature", "r.mean", "r.std", F.when(F.col("r.std") == 0, F.lit(1.0)).otherwise(F.col("r.std")).alias("scale")
    )


def _standardize_stage(stats: dict[str, tuple[float, float]]) -> SQLTransformer:
    cols = ", ".join(
        f"(coalesce(nanvl(CAST({f} AS DOUBLE), 0D), 0D) - CAST('{mean!r}' AS DOUBLE)) / CAST('{scale!r}' AS DOUBLE) AS z_{f}" for f, (mean, scale) in stats.items()
    )
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def fit_logistic(
    train: DataFrame,
    features: Sequence[str] = config.FEATURES,
    label: str = "label",
    inverse_regularization: float = config.INVERSE_REGULARIZATION,
    max_iter: int = 1000,
    tol: float = 1e-10,
) -> PipelineModel:
    """Impute (0) → standardise (training mean and population std) → L2 logistic regression.

    Fails when either class is absent (a one-class fit has no finite optimum).
    """
    counts = class_counts(train, label)
    if sorted(k for k, v in counts.items() if v > 0) != [0, 1]:
        raise ValueError("training rows must hold both classes")
    return _fit(train, features, label, LogisticRegression(
        regParam=1.0 / (inverse_regularization * sum(counts.values())), elasticNetParam=0.0, standardization=False,
        maxIter=max_iter, tol=tol,
    ))


def fit_margin(train: DataFrame, features: Sequence[str] = config.FEATURES, label: str = "label") -> PipelineModel:
    """The same pipeline with a linear support-vector classifier, which gives decision scores but no probabilities.

    Minimises ``½‖w‖² + Σ hinge loss``; Spark averages the loss, so ``regParam = 1/n``.
    """
    n = train.count()
    return _fit(train, features, label, LinearSVC(regParam=1.0 / max(n, 1), standardization=False, maxIter=500, tol=1e-9))


def _fit(train: DataFrame, features: Sequence[str], label: str, classifier) -> PipelineModel:
    stats = {r["feature"]: (float(r["mean"]), float(r["scale"])) for r in standardization(train, features).collect()}
    pipeline = Pipeline(stages=[
        _standardize_stage({f: stats[f] for f in features}),
        VectorAssembler(inputCols=[f"z_{f}" for f in features], outputCol="features"),
        classifier.setFeaturesCol("features").setLabelCol("_label"),
    ])
    # The label is cast outside the pipeline, so the saved model scores unlabelled rows.
    return pipeline.fit(train.withColumn("_label", F.col(label).cast("double")))


def fallback_model() -> PipelineModel:
    """A constant 'no churn' model (probability 0), saved only on request and flagged as such."""
    stage = SQLTransformer(statement="SELECT *, CAST(0.0 AS DOUBLE) AS p_churn FROM __THIS__")
    return PipelineModel(stages=[stage])


def coefficients(model: PipelineModel, features: Sequence[str] = config.FEATURES) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [(f, float(w)) for f, w in zip(features, lr.coefficients.toArray())]


def model_probability(scored: DataFrame) -> Column:
    """Class-1 probability of a transformed frame.

    A classifier's own probability comes first. One that only gives decision scores is read
    through the logistic curve. The constant fallback model has its own column.
    """
    if "probability" in scored.columns:
        return vector_to_array(F.col("probability"))[1]
    if "rawPrediction" in scored.columns:
        return sigmoid(vector_to_array(F.col("rawPrediction"))[1])
    if "p_churn" in scored.columns:
        return F.col("p_churn")
    raise ValueError("the model gives neither probabilities nor decision scores")
