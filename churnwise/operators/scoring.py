"""Churn scoring of feature tables and of posted requests.

Scoring is a single projection: the fixed model is a closed-form expression and
a trained Spark ML pipeline is a narrow ``transform``, so no exchange appears in
the plan and a table of any size streams through one stage.
"""

from __future__ import annotations

import functools

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise import config
from churnwise.functions import records as R
from churnwise.functions import scoring as S
from churnwise.operators import training as tr
from churnwise.operators import validation as V


def decide(p: Column) -> dict[str, Column]:
    """Display probability, class and tier from an unrounded probability."""
    cls = S.predicted_class(p)
    return {
        "churn_probability": S.rounded_probability(p),
        "predicted_class": cls,
        "risk_level": S.risk_level(p),
    }


def score_explained(features: DataFrame, probability: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """Probability (rounded to 4 places), class, risk tier and reasons for each feature row.

    ``probability`` defaults to the fixed model on the row's raw features.
    Decisions use the unrounded probability; reasons read the un-imputed inputs.
    """
    p = probability if probability is not None else S.fixed_model_probability()
    keep = keep if keep is not None else list(features.columns)
    staged = features.withColumn("_p", p)
    d = decide(F.col("_p"))
    return staged.select(
        *keep,
        d["churn_probability"].alias("churn_probability"),
        d["predicted_class"].alias("predicted_class"),
        d["risk_level"].alias("risk_level"),
        S.risk_explanation(
            F.col("recency_days"), F.col("total_orders"), F.col("support_ticket_count"), d["predicted_class"]
        ).alias("risk_explanation"),
    )


def score_batch(features: DataFrame, probability: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """Probability, class and tier per row, without reasons; one output per input row."""
    p = probability if probability is not None else S.fixed_model_probability()
    keep = keep if keep is not None else list(features.columns)
    staged = features.withColumn("_p", p)
    d = decide(F.col("_p"))
    return staged.select(*keep, *[c.alias(n) for n, c in d.items()])


def score_predict_requests(requests: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Re-score each valid POST ``/predict`` record: probability, class, tier and reasons.

    Absent features take their defaults; explicit nulls reach the model as 0 and
    fire no reason. ``model`` replaces the fixed one.
    """
    records = V.validate_feature_records(requests.where(F.col("path") == "/predict"))
    valid = records.where(F.col("is_valid"))
    return score_explained(*_with_model(valid, model), keep=["request_id", "customer_id"])


def _with_model(records: DataFrame, model: PipelineModel | None) -> tuple[DataFrame, Column | None]:
    """Records with the model's output, and the probability in it; none for the fixed model."""
    if model is None:
        return records, None
    scored = model.transform(records)
    return scored, tr.model_probability(scored)


def accepted_batches(requests: DataFrame) -> DataFrame:
    """POST ``/batch_predict`` requests whose body is an array of objects that are all valid.

    The check runs over the parsed array inside the request row (a higher-order
    function), so rejecting a whole batch needs no shuffle.
    """
    posted = requests.where((F.col("method") == "POST") & (F.col("path") == "/batch_predict"))
    elements, ok = _batch_body_columns()
    return posted.withColumn("_records", elements).where(ok)


@functools.cache
def _batch_body_columns() -> tuple[Column, Column]:
    """The parsed record array of a batch body and the rule accepting the batch, built once per process.

    Both refer to ``body`` by name only; the rule embeds the full record typing
    for every element, whose construction costs hundreds of calls into the JVM.
    """
    v = R.parse_json(F.col("body"))
    elements = F.try_variant_get(v, "$", "array<variant>")
    ok = F.coalesce(
        R.is_array(v)
        & F.forall(elements, lambda e: R.is_object(e) & V.feature_record_columns(e)["is_valid"]),
        F.lit(False),
    )
    return elements, ok


def batch_records(requests: DataFrame) -> DataFrame:
    """Typed records of accepted batches: ``request_id, position`` and the five features."""
    batches = accepted_batches(requests)
    exploded = batches.select("request_id", F.posexplode("_records").alias("position", "_rec"))
    typed = V.type_feature_records(exploded, "_rec")
    return typed.select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        F.col("_cid").alias("customer_id"),
        *[F.col(f"_typed_{n}").alias(n) for n in config.FEATURES],
    )


def score_batch_requests(requests: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """One scored row per record of every accepted batch, in order, duplicates kept."""
    return score_batch(*_with_model(batch_records(requests), model), keep=["request_id", "position", "customer_id"])
