"""Streaming jobs run over a table replayed as a stream.

Each job starts its streaming query with checkpointed state and sinks in a fresh
folder under the shared root, lets it consume everything available
(``availableNow``) and returns what the sink holds. Event-time jobs write a
window only once it is final; when the replayed input ends, the windows still
open are completed from the same rows by the batch operators, as the end of
the input closes them.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions import time as T
from churnwise.operators import monitoring as mon
from churnwise.operators import responses as re
from churnwise.operators import rolling as ro
from churnwise.operators import rollups as ru
from churnwise.operators import sessions as se
from churnwise.plans.common import output_dir
from churnwise.sources.tables import read_table, read_table_stream
from churnwise.streaming import jobs
from churnwise.streaming.sinks import latest_by_key, newest_epoch, read_epochs

NOW = {"availableNow": True}

HEALTH_SCHEMA = (
    "window_start timestamp, requests bigint, success_rate double, error_5xx_rate double, p95_ms double, "
    "health_failures bigint, alert boolean"
)


def _paths(spark: SparkSession, job: str, root: str | None = None) -> tuple[str, str]:
    """Sink and checkpoint of a job: under ``root`` when given (to resume a run), else a fresh folder."""
    return jobs.paths(f"{root}/{job}" if root else output_dir(spark, job))


def _source(spark: SparkSession, base_dir: str, name: str, files_per_trigger: int | None) -> DataFrame:
    return read_table_stream(spark, base_dir, name, max_files_per_trigger=files_per_trigger)


def request_metrics_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative request, error and latency metrics by method, path and status from the request stream."""
    return run_request_metrics_stream(spark, base_dir)


def run_request_metrics_stream(spark: SparkSession, base_dir: str, root: str | None = None,
        files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume, given the same ``root``) the stream over what is available and return its result."""
    sink, ck = _paths(spark, "request_metrics_stream", root)
    src = _source(spark, base_dir, "api_requests", files_per_trigger)
    jobs.start_update_rollup(jobs.request_metrics_stream(src), sink, ck, NOW).awaitTermination()
    return latest_by_key(spark, sink, list(ru.REQUEST_KEYS), jobs.REQUEST_METRIC_COLUMNS)


def prediction_metrics_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative prediction counts and probability histogram per prediction type from the prediction stream."""
    return run_prediction_metrics_stream(spark, base_dir)


def run_prediction_metrics_stream(spark: SparkSession, base_dir: str, root: str | None = None,
        files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume, given the same ``root``) the stream over what is available and return its result."""
    sink, ck = _paths(spark, "prediction_metrics_stream", root)
    src = _source(spark, base_dir, "prediction_log", files_per_trigger)
    jobs.start_update_rollup(jobs.prediction_metrics_stream(src), sink, ck, NOW).awaitTermination()
    return latest_by_key(spark, sink, ["prediction_type"], jobs.PREDICTION_METRIC_COLUMNS)


def outcome_metrics_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome rollup maintained from the event stream; invalid events go to a quarantine table."""
    return run_outcome_metrics_stream(spark, base_dir)


def run_outcome_metrics_stream(spark: SparkSession, base_dir: str, root: str | None = None,
        files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume, given the same ``root``) the stream over what is available and return its result."""
    sink, ck = _paths(spark, "outcome_metrics_stream", root)
    first = jobs.first_deliveries_stream(_source(spark, base_dir, "outcome_events", files_per_trigger))
    jobs.start_foreach(first, jobs.outcome_writer(sink), ck, NOW, mode="update").awaitTermination()
    return newest_epoch(spark, os.path.join(sink, "rollup"))


def _emitted(spark: SparkSession, sink: str, stream_df: DataFrame) -> DataFrame:
    return spark.read.schema(stream_df.schema).parquet(sink)


def daily_outcomes_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily outcome windows written once each day's lateness allowance has passed."""
    return run_daily_outcomes_stream(spark, base_dir)


def run_daily_outcomes_stream(spark: SparkSession, base_dir: str, root: str | None = None,
        files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume, given the same ``root``) the stream over what is available and return its result."""
    sink, ck = _paths(spark, "daily_outcomes_stream", root)
    first = jobs.first_deliveries_stream(_source(spark, base_dir, "outcome_events", files_per_trigger))
    jobs.start_foreach(first, jobs.daily_outcomes_writer(sink), ck, NOW, mode="update").awaitTermination()
    # The end of the input closes the days whose allowance is still running.
    still_open = newest_epoch(spark, os.path.join(sink, "open"))
    return spark.read.schema(still_open.schema).parquet(os.path.join(sink, "days")).drop("_epoch").unionByName(still_open)


def service_health_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly service health written once each hour is complete."""
    return run_service_health_stream(spark, base_dir)


def run_service_health_stream(spark: SparkSession, base_dir: str, root: str | None = None,
        files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume, given the same ``root``) the stream over what is available and return its result."""
    sink, ck = _paths(spark, "service_health_stream", root)
    counts = jobs.service_health_counts_stream(_source(spark, base_dir, "api_requests", files_per_trigger))
    jobs.start_foreach(counts, jobs.health_writer(sink), ck, NOW).awaitTermination()
    emitted = read_epochs(spark, os.path.join(sink, "hours"), HEALTH_SCHEMA).select(*jobs.HEALTH_COLUMNS)
    closed = emitted.select("window_start").distinct()
    log = read_table(spark, base_dir, "api_requests")
    still_open = log.join(closed, T.hour_start(F.col("received_at")) == closed["window_start"], "left_anti")
    return emitted.unionByName(mon.service_health(still_open).select(*jobs.HEALTH_COLUMNS))


def rolling_error_rate_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each path's error rate over the last 24 hours, every five minutes, written once its requests are complete."""
    return run_rolling_error_rate_stream(spark, base_dir)


def run_rolling_error_rate_stream(spark: SparkSession, base_dir: str, root: str | None = None,
        files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume, given the same ``root``) the stream over what is available and return its result."""
    sink, ck = _paths(spark, "rolling_error_rate_stream", root)
    panes = jobs.error_rate_panes_stream(_source(spark, base_dir, "api_requests", files_per_trigger))
    jobs.start_foreach(panes, jobs.error_rate_writer(sink), ck, NOW).awaitTermination()
    # The end of the input completes the last panes, and with them all windows that still hold a request.
    recent = newest_epoch(spark, os.path.join(sink, "recent"))
    until = recent.agg(F.max("pane_end")).first()[0]
    log = read_table(spark, base_dir, "api_requests")
    if until is None:
        return ro.rolling_error_rates(ro.request_panes(log))
    rest = ro.request_panes(log.where(F.col("received_at") >= F.lit(until)))
    emitted = spark.read.parquet(os.path.join(sink, "windows")).drop("_epoch")
    return emitted.unionByName(ro.rolling_error_rates(recent.unionByName(rest), after=until))


def campaign_response_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opens, clicks and purchases in the 48 hours after each campaign send, written once they are final."""
    return run_campaign_response_stream(spark, base_dir)


def run_campaign_response_stream(spark: SparkSession, base_dir: str, root: str | None = None,
        files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume, given the same ``root``) the stream over what is available and return its result."""
    sink, ck = _paths(spark, "campaign_response_stream", root)
    stream_df = re.campaign_responses(*[
        _source(spark, base_dir, name, files_per_trigger) for name in ("campaign_sends", "web_events")])
    jobs.start_append(stream_df, sink, ck, NOW).awaitTermination()
    emitted = _emitted(spark, sink, stream_df)
    # The end of the input closes the windows of the latest sends, which are joined to the events since the first of them.
    waiting = read_table(spark, base_dir, "campaign_sends").join(emitted.select("send_id"), "send_id", "left_anti")
    since = waiting.agg(F.min("sent_at")).first()[0]
    events = read_table(spark, base_dir, "web_events")
    return emitted.unionByName(re.campaign_responses(waiting, events.where(F.col("event_time") >= F.lit(since))))


def web_sessions_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions written once they can no longer change, tolerating a day of lateness."""
    return run_web_sessions_stream(spark, base_dir)


def run_web_sessions_stream(spark: SparkSession, base_dir: str, root: str | None = None,
        files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume, given the same ``root``) the stream over what is available and return its result."""
    sink, ck = _paths(spark, "web_sessions_stream", root)
    stream_df = jobs.web_sessions_stream(_source(spark, base_dir, "web_events", files_per_trigger))
    query = jobs.start_append(stream_df, sink, ck, NOW)
    query.awaitTermination()
    emitted = _emitted(spark, sink, stream_df).select(*jobs.SESSION_COLUMNS)
    watermark = _last_watermark(query)
    used = se.usable_events(read_table(spark, base_dir, "web_events"))
    # Sessions not yet written end after the watermark used by the last batch, minus the gap.
    since = watermark - _dt.timedelta(minutes=30) if watermark else None
    recent_customers = used if since is None else used.where(F.col("event_time") >= F.lit(since))
    pending = used.join(recent_customers.select("customer_id").distinct(), "customer_id", "left_semi")
    drained = se.session_table(pending).join(emitted.select("customer_id", "session_start"),
                                             ["customer_id", "session_start"], "left_anti")
    return emitted.unionByName(drained.select(*jobs.SESSION_COLUMNS))


def _last_watermark(query) -> _dt.datetime | None:
    """The event-time watermark applied by the query's last batch, if any."""
    progress = query.recentProgress or []
    for p in reversed(progress):
        wm = (p.get("eventTime") or {}).get("watermark") if isinstance(p, dict) else None
        if wm is None and hasattr(p, "eventTime"):
            wm = (p.eventTime or {}).get("watermark")
        if wm:
            parsed = _dt.datetime.fromisoformat(wm.replace("Z", "+00:00"))
            return None if parsed.year <= 1970 else parsed
    return None


def score_request_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions appended for every valid scoring request as requests arrive."""
    return run_score_request_stream(spark, base_dir)


def run_score_request_stream(spark: SparkSession, base_dir: str, root: str | None = None,
        files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume, given the same ``root``) the stream over what is available and return its result."""
    sink, ck = _paths(spark, "score_request_stream", root)
    stream_df = jobs.score_request_stream(_source(spark, base_dir, "api_requests", files_per_trigger))
    jobs.start_append(stream_df, sink, ck, NOW).awaitTermination()
    return spark.read.schema(stream_df.schema).parquet(sink).select(*jobs.SCORE_COLUMNS)
