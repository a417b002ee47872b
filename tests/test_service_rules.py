"""Rules that only show on unusual input: late copies, other time zones, missing numbers, half-written files."""

import os

import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from churnwise.operators import monitoring as mon
from churnwise.operators import rollups as ru
from churnwise.operators import scoring as sc
from churnwise.operators import sessions as se
from churnwise.operators import training as tr
from churnwise.plans import features as pf
from churnwise.plans import monitoring as pm
from churnwise.plans import snapshot as pn
from churnwise.plans import streams as st
from tests.compare import assert_same


def _late_copies(folder, name, columns):
    """Made-up events, each delivered on time and again much later. The later file is read first."""
    times = pd.date_range("2025-08-01 10:00", periods=40, freq="7min", tz="UTC")
    rows = pd.DataFrame({"event_id": range(40), "event_time": times, "ingested_at": times + pd.Timedelta("1h"),
                         "customer_id": ["a"] * 30 + ["b"] * 10, **columns})
    late = rows.assign(ingested_at=rows["ingested_at"] + pd.Timedelta("30D"))
    os.makedirs(f"{folder}/{name}.parquet")
    late.to_parquet(f"{folder}/{name}.parquet/a.parquet", index=False, coerce_timestamps="us")
    rows.to_parquet(f"{folder}/{name}.parquet/b.parquet", index=False, coerce_timestamps="us")
    return rows


def test_late_copies_in_the_same_batch_do_not_hide_events(spark, scratch):
    _late_copies(scratch, "web_events", {"event_type": "cart_add", "url_path": "/x", "device": "web", "campaign_id": "c"})
    table = spark.read.parquet(f"{scratch}/web_events.parquet")
    got = st.web_sessions_stream(spark, scratch)
    assert got.agg(F.sum("events")).first()[0] == 40
    assert_same(got, se.session_table(se.usable_events(table)).toPandas())
    _late_copies(scratch, "outcome_events", {
        "campaign_id": "c", "risk_level": "high", "conversion": True, "interaction_count": 1, "revenue_retention": 1.0,
        "churn_lift": 0.1, "is_control": False, "churned": False})
    got = st.daily_outcomes_stream(spark, scratch)
    assert got.agg(F.sum("events")).first()[0] == 40
    assert_same(got, ru.daily_outcomes(spark.read.parquet(f"{scratch}/outcome_events.parquet")).toPandas())


@pytest.mark.parametrize("job", [st.request_metrics_stream, st.prediction_metrics_stream, st.score_request_stream])
def test_streams_read_uri_paths(spark, sf0001, job):
    assert_same(job(spark, f"file://{sf0001}"), job(spark, sf0001).toPandas())


@pytest.mark.parametrize("job", [pm.positive_rate_alerts, pm.retention_review, pm.weekly_model_quality, pn.web_activity])
def test_days_are_utc_in_any_session(spark, sf0001, job):
    expected = job(spark, sf0001).toPandas()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(job(spark, sf0001), expected)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


FEATURES = "customer_id string, total_orders long, total_amount double, avg_order_value double, recency_days double, support_ticket_count long"


def test_nan_counts_as_missing(spark):
    rows = [("nan", 3, float("nan"), 10.0, float("nan"), 1), ("null", 3, None, 10.0, None, 1)]
    nan, null = sc.score_explained(spark.createDataFrame(rows, FEATURES)).orderBy("customer_id").collect()
    assert nan[6:] == null[6:] and nan.churn_probability == nan.churn_probability


def test_decision_scores_become_probabilities(spark):
    rows = spark.createDataFrame([(float(i), float(i > 5)) for i in range(12)], "x double, y double")
    model = Pipeline(stages=[VectorAssembler(inputCols=["x"], outputCol="features"), LinearSVC(labelCol="y")]).fit(rows)
    scored = model.transform(rows)
    got = [r.p for r in scored.select(tr.model_probability(scored).alias("p"), "x").orderBy("x").collect()]
    assert got == sorted(got) and got[0] < 0.5 < got[-1]
    with pytest.raises(ValueError):
        tr.model_probability(rows)


def test_no_division_by_a_zero_label_rate(spark):
    quality = spark.sql("SELECT DATE'2025-09-01' week_start, 0.3D label_rate, 0.7D roc_auc, 0.6D average_precision")
    labels = spark.sql("SELECT 'train' split, 0 churn_next_60d")
    alerts = spark.sql("SELECT DATE'2025-09-01' run_at, 'x' feature, false alert LIMIT 0").withColumn("run_at", F.col("run_at").cast("timestamp"))
    assert mon.retrain_triggers(quality, labels, alerts).first().label_shift is False


def test_half_written_cohorts_are_built_again(spark, sf0001, scratch):
    for cohort in ("baseline", "recent"):
        os.makedirs(f"{scratch}/{cohort}/_temporary")
    assert pf.build_cohort_files(spark, sf0001, scratch)
    assert spark.read.parquet(f"{scratch}/baseline").count() > 0


def test_missing_cohort_gives_no_rows(spark, sf0001, scratch):
    for name in ("order_lines", "support_tickets"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    labels = spark.read.parquet(f"{sf0001}/churn_labels.parquet")
    labels.where("split = 'train'").write.parquet(f"{scratch}/churn_labels.parquet")
    assert pf.drift_cohort_features(spark, scratch).count() == 0


def test_audit_log_keeps_other_days(spark, sf0001, scratch):
    whole = pn.audit_log_write(spark, sf0001, f"{scratch}/log").count()
    assert pn.audit_log_write(spark, sf0001, f"{scratch}/log").count() == whole > 0
