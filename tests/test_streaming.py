"""Streams equal their batch jobs after arriving in several files and a restart from the checkpoint."""

import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnwise.operators import monitoring as mon
from churnwise.operators import rollups as ru
from churnwise.operators import scoring as sc
from churnwise.operators import sessions as se
from churnwise.plans import streams as st
from churnwise.plans.reference_sql import load
from tests.compare import assert_same, duckdb_result

PARTS = 4


def _stage(src_dir, dest_dir, name, arrival, parts):
    """Write ``name`` into ``dest_dir/<name>.parquet/`` as ``parts`` files in arrival order."""
    pdf = pd.read_parquet(os.path.join(src_dir, f"{name}.parquet"))
    pdf = pdf.sort_values([arrival, "event_time"] if "event_time" in pdf else arrival, kind="stable")
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-len(pdf) // PARTS)
    for i in parts:
        pdf.iloc[i * size:(i + 1) * size].to_parquet(os.path.join(folder, f"part-{i:04d}.parquet"), index=False)
    return folder


def _run_in_two_goes(runner, spark, src, scratch, name, arrival):
    base = os.path.join(scratch, "in")
    root = os.path.join(scratch, "state")
    _stage(src, base, name, arrival, range(0, PARTS // 2))
    runner(spark, base, root=root, files_per_trigger=1)
    _stage(src, base, name, arrival, range(PARTS // 2, PARTS))
    return runner(spark, base, root=root, files_per_trigger=1), spark.read.parquet(os.path.join(base, f"{name}.parquet"))


@pytest.fixture(params=["sf0.01", "odd"])
def src(request, data_root):
    return os.path.join(data_root, request.param)


def test_request_metrics_stream(spark, src, scratch):
    got, table = _run_in_two_goes(st.run_request_metrics_stream, spark, src, scratch, "api_requests", "received_at")
    exp = ru.request_counts(table).join(ru.latency_histogram(table).drop("requests"), list(ru.REQUEST_KEYS)).select(*got.columns)
    assert_same(got, exp.toPandas())


def test_prediction_metrics_stream(spark, src, scratch):
    got, table = _run_in_two_goes(st.run_prediction_metrics_stream, spark, src, scratch, "prediction_log", "predicted_at")
    hist = ru.probability_histogram(table).groupBy("prediction_type").agg(
        F.sort_array(F.collect_list(F.struct("bucket", "predictions"))).alias("b")
    ).select("prediction_type", F.transform("b", lambda x: x["predictions"]).alias("bucket_counts"))
    exp = ru.prediction_counts(table).join(hist, "prediction_type").select(*got.columns)
    assert_same(got, exp.toPandas())


def _first_rows(spark, table):
    """First deliveries picked one by one: smallest arrival time, then smallest event time."""
    first = {}
    for row in sorted(table.collect(), key=lambda r: (r.ingested_at, r.event_time)):
        first.setdefault(row.event_id, row)
    return spark.createDataFrame(list(first.values()), table.schema)


def test_outcome_metrics_stream(spark, src, scratch):
    got, table = _run_in_two_goes(st.run_outcome_metrics_stream, spark, src, scratch, "outcome_events", "ingested_at")
    first = _first_rows(spark, table)
    assert_same(got, ru.campaign_outcomes(first, dedupe=False).toPandas())
    assert_same(ru.campaign_outcomes(table), ru.campaign_outcomes(first, dedupe=False).toPandas())
    quarantined = spark.read.parquet(os.path.join(scratch, "state", "outcome_metrics_stream", "output", "quarantine"))
    invalid = first.where(~ru.valid_outcome())
    assert invalid.count() > 0
    assert sorted(r.event_id for r in quarantined.collect()) == sorted(r.event_id for r in invalid.collect())


def test_daily_outcomes_stream(spark, src, scratch):
    got, table = _run_in_two_goes(st.run_daily_outcomes_stream, spark, src, scratch, "outcome_events", "ingested_at")
    first = _first_rows(spark, table)
    assert_same(got, ru.daily_outcomes(first).toPandas())
    days = spark.read.parquet(os.path.join(scratch, "state", "daily_outcomes_stream", "output", "days"))
    assert days.count() > 0 and days.groupBy("day").agg(F.countDistinct("_epoch").alias("n")).where("n > 1").count() == 0


def test_outcomes_in_one_batch(spark, src):
    first = _first_rows(spark, spark.read.parquet(os.path.join(src, "outcome_events.parquet")))
    assert_same(st.outcome_metrics_stream(spark, src), ru.campaign_outcomes(first, dedupe=False).toPandas())
    assert_same(st.daily_outcomes_stream(spark, src), ru.daily_outcomes(first).toPandas())


def test_service_health_stream(spark, src, scratch):
    got, table = _run_in_two_goes(st.run_service_health_stream, spark, src, scratch, "api_requests", "received_at")
    assert_same(got, mon.service_health(table).toPandas())


def test_rolling_error_rate_stream(spark, src, scratch):
    got, table = _run_in_two_goes(st.run_rolling_error_rate_stream, spark, src, scratch, "api_requests", "received_at")
    emitted = spark.read.parquet(os.path.join(scratch, "state", "rolling_error_rate_stream", "output", "windows"))
    assert emitted.select("_epoch").distinct().count() > 1
    step, pdf = pd.Timedelta("5min"), table.select("received_at", "path", "status_code").toPandas()
    counts = Counter()
    for (start, path), rows in pdf.groupby([pdf.received_at.dt.floor(step), "path"]):
        for k in range(1, 289):
            counts[start + k * step, path] += np.array([len(rows), (rows.status_code >= 500).sum()])
    exp = pd.DataFrame([(t, p, n, e, e / n, e / n > 0.01) for (t, p), (n, e) in counts.items()], columns=got.columns)
    assert_same(got, exp)


def _stage_responses(src, base, parts):
    _stage(src, base, "campaign_sends", "sent_at", parts)
    _stage(src, base, "web_events", "ingested_at", parts)


def test_campaign_response_stream(spark, src, scratch):
    base, root = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    _stage_responses(src, base, range(0, 2))
    st.run_campaign_response_stream(spark, base, root=root, files_per_trigger=1)
    _stage_responses(src, base, range(2, PARTS))
    got = st.run_campaign_response_stream(spark, base, root=root, files_per_trigger=1)
    emitted = spark.read.parquet(os.path.join(root, "campaign_response_stream", "output"))
    assert 0 < emitted.count() < got.count()
    assert_same(got, duckdb_result(src, load("campaign_responses")))


def test_web_sessions_stream(spark, src, scratch):
    got, table = _run_in_two_goes(st.run_web_sessions_stream, spark, src, scratch, "web_events", "ingested_at")
    assert_same(got, se.session_table(se.usable_events(table)).toPandas())


def test_score_request_stream(spark, src, scratch):
    got, table = _run_in_two_goes(st.run_score_request_stream, spark, src, scratch, "api_requests", "received_at")
    single = sc.score_predict_requests(table).select(
        "request_id", F.lit(0).alias("position"), F.lit("single").alias("prediction_type"), "customer_id",
        "churn_probability", "predicted_class", "risk_level", "risk_explanation")
    batch = sc.score_batch_requests(table).select(
        "request_id", "position", F.lit("batch").alias("prediction_type"), "customer_id", "churn_probability",
        "predicted_class", "risk_level", F.lit(None).cast("string").alias("risk_explanation"))
    assert_same(got, single.unionByName(batch).toPandas())


def test_emitted_sessions_are_final(spark, src, scratch):
    """Sessions written before the end of the input already equal their batch values."""
    base = os.path.join(scratch, "in")
    _stage(src, base, "web_events", "ingested_at", range(PARTS))
    from churnwise.sources.tables import read_table_stream
    from churnwise.streaming import jobs

    sink, ck = jobs.paths(os.path.join(scratch, "raw"))
    stream_df = jobs.web_sessions_stream(read_table_stream(spark, base, "web_events", max_files_per_trigger=1))
    jobs.start_append(stream_df, sink, ck, {"availableNow": True}).awaitTermination()
    emitted = spark.read.schema(stream_df.schema).parquet(sink)
    batch = se.session_table(se.usable_events(spark.read.parquet(os.path.join(base, "web_events.parquet"))))
    assert emitted.count() > 0
    assert emitted.exceptAll(batch.select(*emitted.columns)).count() == 0


def test_health_writer_replay_does_not_double_hours(spark, src, scratch):
    """Writing the same batch id twice (a replay after a failure) leaves each hour once, equal to batch."""
    from churnwise.streaming import jobs
    from churnwise.streaming.sinks import read_epochs

    log = spark.read.parquet(os.path.join(src, "api_requests.parquet"))
    counts = log.groupBy(F.date_trunc("hour", "received_at").alias("window_start"), "duration_ms").agg(
        *mon.health_aggs())
    sink = os.path.join(scratch, "health")
    write = jobs.health_writer(sink)
    write(counts, 0)
    write(counts, 0)
    write(counts.where(F.lit(False)), 1)  # a batch that closes no hour
    got = read_epochs(spark, os.path.join(sink, "hours"), st.HEALTH_SCHEMA).select(*jobs.HEALTH_COLUMNS)
    assert_same(got, mon.service_health(log).toPandas())
