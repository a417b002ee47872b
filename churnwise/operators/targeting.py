"""Who reacts to a retention campaign: treated and control customers compared by models that never saw the customer."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise import config
from churnwise.functions import time as T
from churnwise.operators.features import customer_features_on
from churnwise.operators.model_selection import preparation
from churnwise.operators.ranks import running_totals
from churnwise.operators.rollups import OUTCOME_CHECK_COLUMNS, first_deliveries, valid_outcome
from churnwise.operators.snapshot import PROFILE_COLUMNS

FOLDS = 3
ARMS = {"treated": True, "control": False}
FEATURES = (*PROFILE_COLUMNS, *config.FEATURES)


def campaign_events(outcomes: DataFrame) -> DataFrame:
    """Valid campaign events as first delivered: customer_id, day before the event, day, treated and converted."""
    events = first_deliveries(outcomes, columns=("customer_id", "event_time", "is_control", *OUTCOME_CHECK_COLUMNS))
    day = T.utc_date(F.col("event_time"))
    return events.where(valid_outcome() & F.col("customer_id").isNotNull() & F.col("is_control").isNotNull()).select(
        "customer_id", F.date_sub(day, 1).alias("day"), day.alias("event_day"), (~F.col("is_control")).alias("treated"),
        F.col("conversion").cast("double").alias("converted"))


def customers_on(wanted: DataFrame, customers: DataFrame, orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """``wanted`` (customer_id, day, ...) with profile, model features as known that day, and fold.

    Rows without a profile are left out. A customer's rows all lie in one fold. Features are on a log scale, so
    that accounts with very many orders don't lie far outside of what the models have seen.
    """
    known = customer_features_on(wanted.select("customer_id", "day").distinct(), orders, tickets)
    profiles = customers.select("customer_id", *PROFILE_COLUMNS)
    filled = [
        F.log1p(F.greatest(F.coalesce(F.col(f).cast("double"), F.lit(float(config.FEATURE_DEFAULTS[f]))), F.lit(0.0))).alias(f)
        for f in config.FEATURES]
    return wanted.join(profiles, "customer_id").join(known, ["customer_id", "day"], "left").select(
        *wanted.columns, *PROFILE_COLUMNS, *filled, F.pmod(F.xxhash64("customer_id"), F.lit(FOLDS)).cast("int").alias("fold"))


def fit_arms(rows: DataFrame) -> PipelineModel:
    """Preparation and one conversion model for each arm, all learned from ``rows``. Both arms must have rows."""
    prepared = preparation(rows.select(*FEATURES)).fit(rows)
    ready = prepared.transform(rows)
    models = [
        LogisticRegression(labelCol="converted", regParam=0.01, probabilityCol=f"p_{arm}", rawPredictionCol=f"raw_{arm}",
                           predictionCol=f"class_{arm}").fit(ready.where(F.col("treated") == is_treated))
        for arm, is_treated in ARMS.items()]
    return PipelineModel([*prepared.stages, *models])


def fit_folds(events: DataFrame) -> dict[int, PipelineModel]:
    """For each fold, the models learned from the customers of all others; none where an arm has no events there."""
    arms = {(r["fold"], r["treated"]) for r in events.select("fold", "treated").distinct().collect()}
    return {
        fold: fit_arms(events.where(F.col("fold") != fold)) for fold in range(FOLDS)
        if {treated for other, treated in arms if other != fold} == {True, False}}


def predicted_uplift(models: dict[int, PipelineModel], customers: DataFrame) -> DataFrame:
    """Conversion probability with a campaign minus that without, by the models of each customer's fold, and its rank."""
    missing = customers.where(~F.col("fold").isin(list(models))).select("customer_id", F.lit(None).cast("double").alias("predicted_uplift"))
    found = missing
    for fold, model in models.items():
        scored = model.transform(customers.where(F.col("fold") == fold))
        found = found.union(scored.select("customer_id", vector_to_array("p_treated")[1] - vector_to_array("p_control")[1]))
    order = F.struct(F.coalesce(0 - F.col("predicted_uplift"), F.lit(float("inf"))).alias("falling"), "customer_id")
    ranked = running_totals(found.withColumn("place", order).withColumn("one", F.lit(1)), [], ["place"], ["one"])
    return ranked.select("customer_id", "predicted_uplift", F.col("cum_one").cast("long").alias("uplift_rank"))


def gain_curve(ranked: DataFrame, events: DataFrame) -> DataFrame:
    """Treated minus control conversion rate among the customers ranked in the top tenth, two tenths, up to all."""
    customers = ranked.agg(F.count(F.lit(1))).scalar()
    tenth = F.ceil(F.col("uplift_rank") * 10 / customers).cast("int")
    counted = events.join(ranked.select("customer_id", tenth.alias("tenth")), "customer_id").groupBy("tenth", "treated").agg(
        F.count(F.lit(1)).alias("events"), F.sum("converted").alias("conversions"))

    def rate(arm: Column) -> Column:
        return F.try_divide(F.sum(F.when(arm, F.col("conversions"))), F.sum(F.when(arm, F.col("events"))))

    return counted.withColumn("top_tenths", F.explode(F.sequence("tenth", F.lit(10)))).groupBy("top_tenths").agg(
        F.sum("events").alias("events"), rate(F.col("treated")).alias("treated_rate"), rate(~F.col("treated")).alias("control_rate"),
    ).withColumn("gain", F.col("treated_rate") - F.col("control_rate"))
