"""Streaming jobs over arriving request, prediction, outcome and clickstream rows.

Each ``*_stream`` function builds the streaming DataFrame from a streaming
source; each ``start_*`` function attaches a checkpointed sink and starts the
query. Aggregations reuse the batch operators' expressions, so a stream and the
corresponding batch job compute the same numbers.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnwise.functions import time as T
from churnwise.operators import monitoring as mon
from churnwise.operators import rolling as ro
from churnwise.operators import rollups as ru
from churnwise.operators import scoring as sc
from churnwise.sources import storage
from churnwise.streaming.sinks import carry_forward, epoch_path, epoch_writer

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}

REQUEST_METRIC_COLUMNS = ["method", "path", "status_code", "requests", "errors", "sum_ms", "min_ms", "max_ms",
                          "bucket_counts"]
PREDICTION_METRIC_COLUMNS = ["prediction_type", "predictions", "positive_predictions", "bucket_counts"]
HEALTH_COLUMNS = ["window_start", "requests", "success_rate", "error_5xx_rate", "p95_ms", "health_failures", "alert"]
SESSION_COLUMNS = ["customer_id", "session_start", "session_end", "events", "product_views", "cart_adds",
                   "purchases", "abandoned_cart"]
SCORE_COLUMNS = ["request_id", "position", "prediction_type", "customer_id", "churn_probability", "predicted_class",
                 "risk_level", "risk_explanation"]


def _start(df: DataFrame, checkpoint: str, mode: str, trigger: dict, sink_path: str | None = None,
           foreach=None, name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    if foreach is not None:
        return writer.foreachBatch(foreach).start()
    return writer.format("parquet").option("path", sink_path).start()


# Cumulative rollups (update mode, one row per key kept current in an epoch sink).

def request_metrics_stream(requests: DataFrame) -> DataFrame:
    """Requests, errors and latency distribution per (method, path, status), cumulative."""
    return requests.groupBy(*ru.REQUEST_KEYS).agg(*ru.request_count_aggs(), *ru.latency_aggs())


def prediction_metrics_stream(predictions: DataFrame) -> DataFrame:
    """Predictions, positives and the tenths histogram per prediction type, cumulative."""
    return predictions.groupBy("prediction_type").agg(
        *ru.prediction_count_aggs(), ru.probability_bucket_counts(F.col("churn_probability")).alias("bucket_counts")
    )


def first_deliveries_stream(events: DataFrame, key: str = "event_id",
                            order: Sequence[str] = ("ingested_at", "event_time")) -> DataFrame:
    """The first delivered row of each ``key``, in the micro-batch in which the key appears (update mode).

    The state keeps each key's first row and the time of its first batch, so later copies change
    nothing, whenever they arrive, and among the copies of one batch the smallest ``order`` decides. A
    replayed batch has its old batch time and gives the same rows. The state has no expiry, as a copy
    may come at any time and with another event time.
    """
    first = events.withColumn("_batch", F.current_timestamp()).groupBy(key).agg(
        F.min_by(F.struct(*events.columns), F.struct(*order)).alias("_first"), F.min("_batch").alias("_batch"))
    return first.where(F.col("_batch") == F.current_timestamp()).select("_first.*")


def _store_batch(batch: DataFrame, path: str, epoch_id: int) -> DataFrame:
    """The batch, written once and read back, so that the stateful part of the query runs once."""
    epoch_writer(path)(batch, epoch_id)
    return batch.sparkSession.read.schema(batch.schema).parquet(epoch_path(path, epoch_id))


def outcome_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function for first deliveries: the outcome rollup, and invalid events in quarantine.

    One set of deliveries feeds both, so an event is in exactly one of them. ``rollup`` holds the totals
    after each batch, ``quarantine`` the invalid events of each batch with the rules they break.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        events = _store_batch(batch, os.path.join(path, "deliveries"), epoch_id)
        carry_forward(ru.outcome_rollup(events.where(ru.valid_outcome())), os.path.join(path, "rollup"), epoch_id,
                      ["campaign_id", "risk_level"], ru.merged_outcome_aggs())
        invalid = events.where(~ru.valid_outcome()).withColumn("error_fields", F.array_compact(F.array(
            F.when(F.col("conversion").isNull(), F.lit("conversion")),
            F.when(F.col("interaction_count") < 0, F.lit("interaction_count")),
            F.when(F.col("revenue_retention") < 0, F.lit("revenue_retention")),
        )))
        epoch_writer(os.path.join(path, "quarantine"))(invalid, epoch_id)

    return write


def daily_outcomes_writer(path: str, allowance_hours: int = 48) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function for first deliveries: daily outcome rows, each day written once to ``days``.

    An event counts if its first delivery came within the allowance after its UTC day. Rows arrive in
    order of ``ingested_at``, so a day is complete once a later arrival than its deadline was seen. Until
    then its totals are carried from batch to batch in ``open``.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        events = _store_batch(batch, os.path.join(path, "deliveries"), epoch_id)
        on_time = F.col("ingested_at") <= day_deadline(F.col("event_time"), allowance_hours)
        totals = carry_forward(
            ru.daily_outcome_rollup(events.where(on_time & ru.valid_outcome())), os.path.join(path, "totals"), epoch_id,
            ["day", "campaign_id", "risk_level"], ru.merged_daily_outcome_aggs(), before=os.path.join(path, "open"))
        latest = events.agg(F.max("ingested_at")).first()[0]
        complete = F.lit(False) if latest is None else (
            F.timestamp_seconds((F.unix_date("day") + 1) * 86_400 + allowance_hours * 3600) < F.lit(latest))
        epoch_writer(os.path.join(path, "days"))(totals.where(complete), epoch_id)
        epoch_writer(os.path.join(path, "open"))(totals.where(~complete), epoch_id)

    return write


def start_update_rollup(df: DataFrame, sink: str, checkpoint: str, trigger: dict = DEFAULT_TRIGGER) -> StreamingQuery:
    return _start(df, checkpoint, "update", trigger, foreach=epoch_writer(sink))


def start_append(df: DataFrame, sink: str, checkpoint: str, trigger: dict = DEFAULT_TRIGGER) -> StreamingQuery:
    return _start(df, checkpoint, "append", trigger, sink_path=sink)


# Event-time windows (append mode: a window is written once it can no longer change).

def day_deadline(event_time: Column, allowance_hours: int = 48) -> Column:
    """End of the event's UTC day plus the lateness allowance."""
    return T.day_start(event_time) + F.expr(f"INTERVAL {24 + allowance_hours} HOURS")


def _first_copies(events: DataFrame, keys: list[str], bounded: bool) -> DataFrame:
    """One row for each event, which ``keys`` identify.

    Late rows must be gone before: if two copies meet in one micro-batch, either may
    stay, and a late one would be dropped afterwards together with the event. Where the
    first copy is late, all others are too.

    Bounded: an id's state expires once the watermark passes its event time plus
    the delay. A redelivered copy repeats the event time, so until then it meets
    the state and afterwards it is older than the watermark and dropped as late;
    the result is exact and the state stays proportional to the lateness window,
    not to the whole history. Unbounded: the id state never expires, so a copy is
    dropped however late it comes, even with a different event time.
    """
    if bounded:
        return events.dropDuplicatesWithinWatermark(keys)
    return events.dropDuplicates(keys)


def service_health_counts_stream(requests: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Request counts per UTC hour and latency value, emitted once the hour is complete.

    Keying the state by hour and latency value spreads a busy hour over all
    state partitions, where an exact percentile aggregate would buffer every
    latency of the hour in one group; :func:`health_writer` turns each closed
    hour's counts into its health row with the exact p95.
    """
    counts = requests.withWatermark("received_at", delay).groupBy(
        F.window("received_at", "1 hour"), "duration_ms"
    ).agg(*mon.health_aggs())
    return counts.select(
        F.col("window.start").alias("window_start"), "duration_ms", "requests", "_ok", "_5xx", "health_failures"
    )


def health_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function for :func:`service_health_counts_stream`.

    All counts of an hour arrive in the batch that closes the hour, so each
    batch holds whole hours. The batch's counts are stored first (the stateful
    aggregation runs once), then the hours' health rows are computed from the
    stored copy. Both go to folders named after the batch id and are
    overwritten, so a replayed batch does not double any hour.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        counts_path = os.path.join(path, "counts", f"_epoch={epoch_id}")
        batch.write.mode("overwrite").parquet(counts_path)
        stored = batch.sparkSession.read.parquet(counts_path)
        if stored.isEmpty():  # no hour closed in this batch
            return
        hours = mon.service_health_from_counts(stored)
        hours.write.mode("overwrite").parquet(os.path.join(path, "hours", f"_epoch={epoch_id}"))

    return write


def start_foreach(df: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict = DEFAULT_TRIGGER, mode: str = "append") -> StreamingQuery:
    """Start a query whose batches go through ``writer``."""
    return _start(df, checkpoint, mode, trigger, foreach=writer)


def error_rate_panes_stream(requests: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Five-minute request counts per path, each emitted once it is complete."""
    return ro.request_panes(requests.withWatermark("received_at", delay))


def error_rate_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function for :func:`error_rate_panes_stream`: the rolling windows that the new panes complete.

    A batch holds all panes up to its last one, so windows up to there are final and go to ``windows``. The
    panes of the last 24 hours are carried in ``recent``, and no request is read or counted again.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark, recent = batch.sparkSession, os.path.join(path, "recent")
        panes, before = _store_batch(batch, os.path.join(path, "panes"), epoch_id), None
        until = panes.agg(F.max("pane_end")).first()[0]
        if storage.exists(spark, epoch_path(recent, epoch_id - 1)):
            known = spark.read.schema(panes.schema).parquet(epoch_path(recent, epoch_id - 1))
            before = known.agg(F.max("pane_end")).first()[0]
            panes = panes.union(known)
        if until is not None:
            epoch_writer(os.path.join(path, "windows"))(ro.rolling_error_rates(panes, before, until), epoch_id)
            panes = panes.where(F.col("pane_end") > F.lit(until) - F.expr(f"INTERVAL {ro.LENGTH}"))
        epoch_writer(recent)(panes, epoch_id)

    return write


def web_sessions_stream(events: DataFrame, lateness_hours: int = 24, gap: str = "30 minutes",
                        bounded_dedupe: bool = True) -> DataFrame:
    """Sessions of identified customers from events arriving within ``lateness_hours`` of their time.

    Rows that differ in nothing but their arrival are one event. Spark's session windows merge events at most ``gap`` apart; a session is
    written once the watermark passes its end, when no usable event can extend it.
    """
    identified = events.where(F.col("customer_id").isNotNull())
    on_time = identified.withWatermark("event_time", f"{lateness_hours} hours").where(
        F.col("ingested_at") <= F.col("event_time") + F.expr(f"INTERVAL {lateness_hours} HOURS"))
    used = _first_copies(on_time, [c for c in events.columns if c != "ingested_at"], bounded_dedupe)
    t = F.lower(F.trim(F.col("event_type")))
    sessions = used.groupBy("customer_id", F.session_window("event_time", gap)).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(t == "product_view").alias("product_views"),
        F.count_if(t == "cart_add").alias("cart_adds"),
        F.count_if(t == "purchase").alias("purchases"),
    )
    return sessions.select(
        "customer_id", "session_start", "session_end", "events", "product_views", "cart_adds", "purchases",
        ((F.col("cart_adds") > 0) & (F.col("purchases") == 0)).alias("abandoned_cart"),
    )


# Stateless scoring of arriving requests.

def score_request_stream(requests: DataFrame) -> DataFrame:
    """Predictions for every valid /predict request and every record of every accepted batch."""
    single = sc.score_predict_requests(requests).select(
        "request_id", F.lit(0).alias("position"), F.lit("single").alias("prediction_type"), "customer_id",
        "churn_probability", "predicted_class", "risk_level", "risk_explanation",
    )
    batch = sc.score_batch_requests(requests).select(
        "request_id", "position", F.lit("batch").alias("prediction_type"), "customer_id",
        "churn_probability", "predicted_class", "risk_level", F.lit(None).cast("string").alias("risk_explanation"),
    )
    return single.unionByName(batch)


def paths(root: str) -> tuple[str, str]:
    """``(sink, checkpoint)`` folders under a job root."""
    return os.path.join(root, "output"), os.path.join(root, "checkpoint")

