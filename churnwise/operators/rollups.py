"""Service metrics as aggregations over event tables.

The service keeps counters and histograms in memory one event at a time; here
each metric is a grouped aggregation over the request log, the prediction log or
the outcome events. Every aggregate is decomposable (count, sum, min, max and
bucket counts), so Spark combines on the map side before the shuffle and a hot
group costs one partial row per partition. The same expressions drive the
streaming rollups, where they are kept as checkpointed state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise import config
from churnwise.functions import time as T
from churnwise.functions.stats import safe_ratio
from churnwise.operators.ranks import exact_percentiles

REQUEST_KEYS = ("method", "path", "status_code")


def bucket_count_columns(value: Column, bounds: Sequence[float]) -> Column:
    """Array of counts over upper-inclusive buckets ``(−∞, b0], (b0, b1], …, (b_last, ∞)``."""
    edges = [float(b) for b in bounds]
    cells = [F.count_if(value <= F.lit(edges[0]))]
    for lo, hi in zip(edges, edges[1:]):
        cells.append(F.count_if((value > F.lit(lo)) & (value <= F.lit(hi))))
    cells.append(F.count_if(value > F.lit(edges[-1])))
    return F.array(*cells)


def request_count_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") >= 500).alias("errors"),
    ]


def latency_aggs(bounds: Sequence[float] = config.LATENCY_BOUNDS_MS) -> list[Column]:
    d = F.col("duration_ms")
    return [
        F.sum(d).alias("sum_ms"),
        F.min(d).alias("min_ms"),
        F.max(d).alias("max_ms"),
        bucket_count_columns(d, bounds).alias("bucket_counts"),
    ]


def request_counts(log: DataFrame, by: Sequence[str] = REQUEST_KEYS) -> DataFrame:
    """Requests and server errors (status ≥ 500) per key."""
    return log.groupBy(*by).agg(*request_count_aggs())


def latency_histogram(
    log: DataFrame, by: Sequence[str] = REQUEST_KEYS, bounds: Sequence[float] = config.LATENCY_BOUNDS_MS
) -> DataFrame:
    """Count, sum, extremes, bucket counts and exact p50/p95 of ``duration_ms`` per key."""
    base = log.groupBy(*by).agg(F.count(F.lit(1)).alias("requests"), *latency_aggs(bounds))
    pct = exact_percentiles(log, list(by), "duration_ms", [0.5, 0.95], ["p50_ms", "p95_ms"])
    # Both sides are one row per key and hash-partitioned on it.
    return base.join(pct, list(by), "left").select(
        *by, "requests", "sum_ms", "min_ms", "max_ms", "bucket_counts", "p50_ms", "p95_ms"
    )


def probability_bucket(p: Column) -> Column:
    """Tenths bucket 0..9 of a probability; 1.0 goes to bucket 9."""
    return F.least(F.floor(p * F.lit(10.0)), F.lit(9)).cast("int")


def prediction_count_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(F.col("predicted_class") == 1).alias("positive_predictions"),
    ]


def prediction_counts(predictions: DataFrame, by: Sequence[str] = ("prediction_type",)) -> DataFrame:
    """Predictions, positive predictions and positive rate per key."""
    return predictions.groupBy(*by).agg(*prediction_count_aggs()).withColumn(
        "positive_rate", safe_ratio(F.col("positive_predictions"), F.col("predictions"), None)
    )


def prediction_counts_by_version(predictions: DataFrame) -> DataFrame:
    """Per model version and type: counts, positive rate, mean probability and first/last time."""
    return predictions.groupBy("model_version", "prediction_type").agg(
        *prediction_count_aggs(),
        F.avg("churn_probability").alias("mean_probability"),
        F.min("predicted_at").alias("first_at"),
        F.max("predicted_at").alias("last_at"),
    ).select(
        "model_version", "prediction_type", "predictions", "positive_predictions",
        safe_ratio(F.col("positive_predictions"), F.col("predictions"), None).alias("positive_rate"),
        "mean_probability", "first_at", "last_at",
    )


def probability_bucket_counts(p: Column) -> Column:
    """Array of the ten tenths-bucket counts of a probability column (an aggregate)."""
    b = probability_bucket(p)
    return F.array(*[F.count_if(b == F.lit(i)) for i in range(10)])


def probability_histogram(predictions: DataFrame, by: Sequence[str] = ("prediction_type",)) -> DataFrame:
    """One row per key and tenths bucket 0..9 (empty buckets included): lower, upper, predictions."""
    counts = predictions.groupBy(*by).agg(probability_bucket_counts(F.col("churn_probability")).alias("_c"))
    exploded = counts.select(*by, F.posexplode("_c").alias("bucket", "predictions"))
    return exploded.select(
        *by,
        F.col("bucket").cast("int").alias("bucket"),
        (F.col("bucket") / F.lit(10.0)).alias("lower"),
        ((F.col("bucket") + 1) / F.lit(10.0)).alias("upper"),
        F.col("predictions").cast("long").alias("predictions"),
    )


def risk_level_counts(predictions: DataFrame) -> DataFrame:
    """Counts by (route, class, tier), by tier, and batch totals by route, as one grouping-set table.

    One pass with ``GROUPING SETS``; ``grouping_id`` tells the three groupings apart.
    """
    route = F.when(F.col("prediction_type") == "single", F.lit("/predict")).when(
        F.col("prediction_type") == "batch", F.lit("/batch_predict")
    )
    staged = predictions.select(route.alias("route"), "predicted_class", "risk_level", "prediction_type")
    r, c, t = F.col("route"), F.col("predicted_class"), F.col("risk_level")
    is_batch = F.col("prediction_type") == "batch"
    grouped = staged.groupingSets([[r, c, t], [t], [r]], r, c, t).agg(
        F.grouping_id(r, c, t).alias("gid"),
        F.count(F.lit(1)).alias("_all"),
        F.count_if(c == 1).alias("_pos"),
        F.count_if(is_batch).alias("_batch"),
        F.count_if(is_batch & (c == 1)).alias("_batch_pos"),
    )
    gid = F.col("gid")
    grouping = (
        F.when(gid == 0, F.lit("route_class_tier"))
        .when(gid == 6, F.lit("tier"))
        .when(gid == 3, F.lit("batch_route"))
    )
    return grouped.where((gid != 3) | (F.col("_batch") > 0)).select(
        grouping.alias("grouping"),
        "route",
        F.col("predicted_class").cast("int").alias("predicted_class"),
        "risk_level",
        F.when(gid == 3, F.col("_batch")).otherwise(F.col("_all")).alias("predictions"),
        F.when(gid == 3, F.col("_batch_pos")).otherwise(F.col("_pos")).alias("positive_predictions"),
    )


def outcome_key(c: Column) -> Column:
    """Campaign or risk key: null or empty becomes 'unknown'; otherwise kept as stored."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("unknown"))


def valid_outcome() -> Column:
    """An outcome event is valid when conversion is known and counts and revenue are not negative."""
    return (
        F.col("conversion").isNotNull()
        & F.coalesce(F.col("interaction_count") >= 0, F.lit(True))
        & F.coalesce(F.col("revenue_retention") >= 0, F.lit(True))
    )


def outcome_aggs() -> list[Column]:
    rr, cl = F.col("revenue_retention"), F.col("churn_lift")
    return [
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("interaction_count"), F.lit(0)).cast("long").alias("interactions"),
        F.count_if(F.col("conversion")).alias("conversions"),
        F.count(rr).alias("revenue_count"),
        F.coalesce(F.sum(rr), F.lit(0.0)).alias("revenue_sum"),
        F.min(rr).alias("revenue_min"),
        F.max(rr).alias("revenue_max"),
        F.count(cl).alias("lift_count"),
        F.coalesce(F.sum(cl), F.lit(0.0)).alias("lift_sum"),
        F.min(cl).alias("lift_min"),
        F.max(cl).alias("lift_max"),
    ]


# Columns the outcome validity rule reads.
OUTCOME_CHECK_COLUMNS = ("conversion", "interaction_count", "revenue_retention")


def merged_outcome_aggs() -> list[Column]:
    """Aggregates of :func:`outcome_aggs` again, from those of parts of the events."""
    return [{"min": F.min, "max": F.max}.get(c[-3:], F.sum)(c).alias(c) for c in (
        "events", "interactions", "conversions", "revenue_count", "revenue_sum", "revenue_min", "revenue_max",
        "lift_count", "lift_sum", "lift_min", "lift_max")]


def merged_daily_outcome_aggs() -> list[Column]:
    return [F.sum(c).alias(c) for c in ("events", "conversions", "interactions", "revenue_sum")]


def first_deliveries(
    events: DataFrame,
    key: str = "event_id",
    arrival: str = "ingested_at",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: its earliest arrival, and of several at that time the earliest event.

    Events without an ``event_time`` column go by arrival alone.
    The first copy is carried as one struct, which the optimizer cannot prune
    through the aggregation, so ``columns`` names what the caller reads (the key
    and arrival time are always kept) and the scan reads only those.
    """
    if columns is None:
        keep = list(events.columns)
    else:
        keep = [key, arrival] + [c for c in dict.fromkeys(columns) if c not in (key, arrival)]
    order = [arrival, *(c for c in events.columns if c == "event_time")]
    first = F.min_by(F.struct(*keep), F.struct(*order))
    return events.groupBy(key).agg(first.alias("_e")).select("_e.*")


def campaign_outcomes(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Outcome rollup by campaign and risk level over valid, de-duplicated events."""
    if dedupe:
        events = first_deliveries(
            events, columns=("campaign_id", "risk_level", "churn_lift") + OUTCOME_CHECK_COLUMNS
        )
    return outcome_rollup(events.where(valid_outcome()))


def _keyed(events: DataFrame) -> DataFrame:
    return events.withColumn("campaign_id", outcome_key(F.col("campaign_id"))).withColumn(
        "risk_level", outcome_key(F.col("risk_level")))


def outcome_rollup(events: DataFrame) -> DataFrame:
    """Outcome aggregates of valid first deliveries by campaign and risk level."""
    return _keyed(events).groupBy("campaign_id", "risk_level").agg(*outcome_aggs())


def daily_outcome_rollup(events: DataFrame) -> DataFrame:
    """Daily outcome aggregates of valid first deliveries that were in time."""
    return _keyed(events).groupBy(T.utc_date(F.col("event_time")).alias("day"), "campaign_id", "risk_level").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("conversion")).alias("conversions"),
        F.coalesce(F.sum("interaction_count"), F.lit(0)).cast("long").alias("interactions"),
        F.coalesce(F.sum("revenue_retention"), F.lit(0.0)).alias("revenue_sum"),
    )


def daily_outcomes(events: DataFrame, allowance_hours: int = 48) -> DataFrame:
    """Daily outcome rows over events that arrived within the allowance after their UTC day ended.

    The batch form of the daily outcome stream: first deliveries, valid events,
    keys as in :func:`campaign_outcomes`.
    """
    deadline = T.day_start(F.col("event_time")) + F.expr(f"INTERVAL {24 + allowance_hours} HOURS")
    first = first_deliveries(events, columns=("event_time", "campaign_id", "risk_level") + OUTCOME_CHECK_COLUMNS)
    return daily_outcome_rollup(first.where(F.col("ingested_at") <= deadline).where(valid_outcome()))
