"""Monitoring jobs against their reference SQL in DuckDB."""

import pytest

from churnwise.plans import monitoring as pm
from churnwise.plans.reference_sql import load
from tests.compare import assert_same, duckdb_result

CASES = [
    (pm.drift_alerts, "drift_alerts"),
    (pm.drift_history, "drift_history"),
    (pm.positive_rate_alerts, "positive_rate_alerts"),
    (pm.retention_review, "retention_review"),
    (pm.service_health, "service_health"),
    (pm.weekly_model_quality, "weekly_model_quality"),
    (pm.retrain_triggers, "retrain_triggers"),
    (pm.prediction_drift_monthly, "prediction_drift_monthly"),
    (pm.campaign_uplift_by_tier, "campaign_uplift_by_tier"),
    (pm.churn_score_drift_by_segment, "churn_score_drift_by_segment"),
    (pm.served_score_calibration, "served_score_calibration"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same(job(spark, base), duckdb_result(base, load(sql)))
