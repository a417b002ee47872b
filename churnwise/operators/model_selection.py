"""Churn classifiers on the wide modelling snapshot: preparation, candidates, threshold and importance."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_FEATURES = ("customer_id", "snapshot_date", "churn_next_60d", "split")


def candidates() -> dict:
    """The classifiers to choose from, simplest first."""
    return {
        "logistic": LogisticRegression(regParam=0.01, maxIter=200),
        "boosted_trees": GBTClassifier(maxIter=20, maxDepth=4, seed=1),
    }


def preparation(train: DataFrame) -> Pipeline:
    """Stages that turn snapshot rows into ``features``, with everything they need learned from ``train``.

    Numbers are standardised and missing ones take the mean. Texts ignore case and outer spaces; missing
    and unseen ones are categories of their own.
    """
    names = [c for c in train.columns if c not in NOT_FEATURES]
    texts = [c for c in names if train.schema[c].dataType.typeName() == "string"]
    numbers = [c for c in names if c not in texts]
    stats = train.agg(*[
        F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("deviation")).alias(c) for c in numbers
    ]).first()
    scaled = [
        f"coalesce((CAST({c} AS DOUBLE) - CAST('{stats[c]['mean'] or 0.0!r}' AS DOUBLE))"
        f" / CAST('{stats[c]['deviation'] or 1.0!r}' AS DOUBLE), 0D) AS z_{c}" for c in numbers
    ]
    plain = [f"coalesce(nullif(lower(trim({c})), ''), '(none)') AS t_{c}" for c in texts]
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {', '.join(scaled + plain)} FROM __THIS__"),
        StringIndexer(inputCols=[f"t_{c}" for c in texts], outputCols=[f"i_{c}" for c in texts], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"i_{c}" for c in texts], outputCols=[f"h_{c}" for c in texts], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"z_{c}" for c in numbers] + [f"h_{c}" for c in texts], outputCol="features"),
    ])


def slot_names(model: PipelineModel) -> list[str]:
    """The snapshot column behind each slot of ``features``; a text column has one slot for each category."""
    encoder, assembler = model.stages[-3:-1]
    sizes = dict(zip(encoder.getOutputCols(), encoder.categorySizes))
    return [column[2:] for column in assembler.getInputCols() for _ in range(sizes.get(column, 1))]


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    """Each feature's share in the fitted classifier: of the trees' gain, or of the absolute coefficients."""
    classifier = model.stages[-1]
    weights = classifier.featureImportances if hasattr(classifier, "featureImportances") else classifier.coefficients
    weights = abs(weights.toArray())
    found: dict[str, float] = {}
    for column, weight in zip(slot_names(model), weights):
        found[column] = found.get(column, 0.0) + float(weight / (weights.sum() or 1.0))
    return list(found.items())
