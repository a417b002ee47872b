"""Job-level checks: approximate statistics within their stated bounds, written outputs, column roles."""

import json
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnwise.operators import features as feat
from churnwise.plans import drift as pd_
from churnwise.plans import features as pf
from churnwise.plans import monitoring as pm
from churnwise.plans import snapshot as pn
from churnwise.sources.files import write_partitioned
from tests import request_reference as ref


def _rank_ok(values, v, q, tol=0.01):
    """``v`` is a value whose 1-based rank in ``values`` lies within tol·n of ceil(q·n)."""
    s = np.sort(np.asarray(values))
    n = len(s)
    lo = np.searchsorted(s, v, side="left") + 1
    hi = np.searchsorted(s, v, side="right")
    target = math.ceil(q * n)
    # v occupies ranks lo..hi (ties); some of them must lie within tol·n of the target rank.
    return hi >= lo and hi >= target - tol * n and lo <= target + tol * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latency_quantiles_within_rank_error(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    log = pd.read_parquet(f"{base}/api_requests.parquet")
    log["day"] = log.received_at.dt.tz_convert("UTC").dt.date
    groups = {k: g.duration_ms.to_numpy() for k, g in log.groupby(["day", "path"])}
    rows = pm.latency_p95_approx(spark, base).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[(r.day, r.path)]
        assert r.requests == len(vals) and r.p50_ms <= r.p95_ms
        assert _rank_ok(vals, r.p50_ms, 0.5) and _rank_ok(vals, r.p95_ms, 0.95)


def test_probability_deciles_within_rank_error(spark, sf001):
    preds = pd.read_parquet(f"{sf001}/prediction_log.parquet")
    rows = pm.probability_quantiles_approx(spark, sf001).collect()
    by_version = {}
    for r in rows:
        vals = preds[preds.model_version.isna()] if r.model_version is None else preds[preds.model_version == r.model_version]
        assert r.predictions == len(vals)
        assert _rank_ok(vals.churn_probability.to_numpy(), r.value, r.q)
        by_version.setdefault(r.model_version, []).append((r.q, r.value))
    for pairs in by_version.values():
        vals = [v for _, v in sorted(pairs)]
        assert vals == sorted(vals) and len(vals) == 9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ks_approx_within_bound(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    exact = {r.feature: r for r in pd_.drift_report_as_of(spark, base).collect()}
    for r in pd_.ks_drift_approx(spark, base).collect():
        e = exact[r.feature]
        assert r.baseline_rows == e.baseline_rows and r.recent_rows == e.recent_rows
        assert 0.0 <= r.ks_stat_approx <= 1.0 and abs(r.ks_stat_approx - e.ks_stat) <= 0.01


def test_column_roles(spark, sf001):
    got = {r.table_name: r for r in pf.column_roles(spark, sf001).collect()}
    assert got["order_lines"].customer_column == "customer_id" and got["order_lines"].amount_column == "gross_amount"
    assert got["support_tickets"].amount_column is None and got["support_tickets"].label_column == "reopened"
    assert got["churn_labels"].label_column == "churn_next_60d"
    roles = feat.resolve_roles(["o_orderkey", "o_custkey", "o_totalprice"])
    assert roles == {"customer": "o_orderkey", "amount": "o_totalprice", "label": "o_totalprice"}
    assert feat.resolve_roles(["a", "b"], customer="b")["customer"] == "b"


def test_drift_check_writes_files_and_keyed_report(spark, sf001, scratch):
    report = pd_.run_drift_check(spark, sf001, scratch)
    assert report is not None and report.count() == 5
    for side in ("baseline", "recent"):
        df = spark.read.parquet(os.path.join(scratch, side))
        assert df.columns[0] == "customer_id"
    text = spark.read.text(os.path.join(scratch, "drift_report.json")).first().value
    doc = json.loads(text)
    assert set(doc) == {"total_orders", "total_amount", "avg_order_value", "recency_days", "support_ticket_count"}
    assert set(doc["total_orders"]) >= {"ks_stat", "p_value", "baseline_mean", "recent_mean"}
    mtime = os.path.getmtime(os.path.join(scratch, "baseline"))
    pd_.run_drift_check(spark, sf001, scratch)
    assert os.path.getmtime(os.path.join(scratch, "baseline")) == mtime


def test_drift_cohort_files_need_both_cohorts(spark, scratch, sf001):
    only_train = os.path.join(scratch, "in")
    os.makedirs(only_train)
    for t in ("order_lines", "support_tickets"):
        spark.read.parquet(f"{sf001}/{t}.parquet").write.parquet(f"{only_train}/{t}.parquet")
    spark.read.parquet(f"{sf001}/churn_labels.parquet").where("split = 'train'").write.parquet(
        f"{only_train}/churn_labels.parquet")
    assert pf.build_cohort_files(spark, only_train, os.path.join(scratch, "out")) is False
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_customer_features_table_written_key_first(spark, sf001):
    df = pf.customer_features(spark, sf001)
    assert df.columns[0] == "customer_id" and df.count() > 0


def test_audit_log_inputs_and_partitions(spark, sf001, scratch):
    log = pn.audit_log(spark, sf001)
    preds = pd.read_parquet(f"{sf001}/prediction_log.parquet")
    reqs = pd.read_parquet(f"{sf001}/api_requests.parquet").set_index("request_id")
    got = {r.prediction_id: r for r in log.collect()}
    assert len(got) == len(preds)
    for p in preds.itertuples():
        r = got[p.prediction_id]
        if p.request_id in reqs.index:
            req = reqs.loc[p.request_id]
            recs = ref.feature_records(int(p.request_id), req.path, req.body)
            typed = dict((x[1], x[5]) for x in recs)
            if p.position in typed:
                assert r.total_orders == typed[p.position]["total_orders"]
                assert r.recency_days == typed[p.position]["recency_days"]
            assert r.log_date == req.received_at.tz_convert("UTC").date()
        else:
            assert r.received_at is None and r.log_date == p.predicted_at.tz_convert("UTC").date()
    path = os.path.join(scratch, "audit")
    write_partitioned(log, path, "log_date")
    days = sorted({r.log_date for r in got.values()})
    one_day = log.where(F.col("log_date") == days[0]).limit(1)
    write_partitioned(one_day, path, "log_date")
    back = spark.read.parquet(path)
    assert back.where(F.col("log_date") == days[0]).count() == 1
    assert back.where(F.col("log_date") != days[0]).count() == sum(1 for r in got.values() if r.log_date != days[0])
