"""Monitoring rules: drift alerts and history, prediction-rate alerts, campaign review,
service health, weekly model quality and retraining triggers.

Each rule is an aggregation to a small per-period table (per day, hour, week or
run) followed by predicates. Windows that look across periods run on those
per-period tables, whose size is bounded by the number of periods, never on
row-level data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise import config
from churnwise.functions import time as T
from churnwise.functions.stats import safe_ratio
from churnwise.operators.drift import ks_against_reference
from churnwise.operators.evaluation import rank_metrics
from churnwise.operators.features import customer_features_on
from churnwise.operators.ranks import exact_percentiles
from churnwise.operators.rollups import OUTCOME_CHECK_COLUMNS, first_deliveries, valid_outcome
from churnwise.operators.validation import validate_feature_records
from churnwise.session import materialize


def unique_runs(reports: DataFrame) -> DataFrame:
    """Drift report rows, one per (run_id, feature); stored copies count once."""
    return reports.dropDuplicates(["run_id", "feature"])


def drift_alerts(
    reports: DataFrame, ks_limit: float = config.DRIFT_KS_ALERT, mean_limit: float = config.DRIFT_MEAN_ALERT
) -> DataFrame:
    """Per run and feature: KS alert, relative mean shift, mean alert (any move from a zero mean alerts)."""
    r = unique_runs(reports)
    base, recent = F.col("baseline_mean"), F.col("recent_mean")
    rel = F.when(base != 0, F.abs(recent - base) / F.abs(base))
    ks_alert = F.coalesce(F.col("ks_stat") > F.lit(ks_limit), F.lit(False))
    mean_alert = F.when(base == 0, recent != 0).otherwise(F.coalesce(rel > F.lit(mean_limit), F.lit(False)))
    return r.select(
        "run_id", "feature", "run_at",
        ks_alert.alias("ks_alert"),
        rel.alias("relative_shift"),
        mean_alert.alias("mean_alert"),
        (ks_alert | mean_alert).alias("alert"),
    )


def drift_history(reports: DataFrame) -> DataFrame:
    """Per feature across runs: KS and absolute mean-shift min, max and mean; null KS rows skipped."""
    r = unique_runs(reports).where(F.col("ks_stat").isNotNull())
    shift = F.abs(F.col("recent_mean") - F.col("baseline_mean"))
    return r.groupBy("feature").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("ks_stat").alias("ks_min"),
        F.max("ks_stat").alias("ks_max"),
        F.avg("ks_stat").alias("ks_mean"),
        F.min(shift).alias("shift_min"),
        F.max(shift).alias("shift_max"),
        F.avg(shift).alias("shift_mean"),
    )


def positive_rate_alerts(predictions: DataFrame, high: float = 2.0, low: float = 0.5) -> DataFrame:
    """Daily positive rate against the pooled rate of all earlier days."""
    daily = predictions.groupBy(T.utc_date(F.col("predicted_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(F.col("predicted_class") == 1).alias("positives"),
    )
    # One row per day: the cross-day window runs over a table bounded by the calendar.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    hist = safe_ratio(F.sum("positives").over(earlier), F.sum("predictions").over(earlier), None)
    staged = daily.select("day", "predictions", "positives",
                          safe_ratio(F.col("positives"), F.col("predictions"), None).alias("rate"),
                          hist.alias("historical_rate"))
    h = F.col("historical_rate")
    alert = F.coalesce((F.col("rate") > F.lit(high) * h) | (F.col("rate") < F.lit(low) * h), F.lit(False))
    return staged.withColumn("alert", alert)


def retention_review(
    events: DataFrame,
    baseline_start: _dt.date = _dt.date(2025, 7, 1),
    baseline_end: _dt.date = _dt.date(2025, 8, 1),
    levels: tuple[str, ...] = ("medium", "high"),
) -> DataFrame:
    """Weekly conversion, revenue lift over control and churn change for the listed risk levels.

    The baseline period is ``[baseline_start, baseline_end)`` of event time; its
    treated churn rate per risk level is one small row per level.
    """
    e = first_deliveries(
        events, columns=("event_time", "risk_level", "is_control", "churned") + OUTCOME_CHECK_COLUMNS
    ).where(valid_outcome())
    e = e.withColumn("risk_level", F.lower(F.trim(F.col("risk_level")))).where(F.col("risk_level").isin(*levels))
    treated = ~F.col("is_control")
    control = F.col("is_control")
    rev = F.col("revenue_retention")
    weekly = e.groupBy(T.week_start(F.col("event_time")).alias("week_start"), "risk_level").agg(
        F.count_if(treated).alias("treated_events"),
        F.count_if(control).alias("control_events"),
        F.count_if(treated & F.col("conversion")).alias("_t_conv"),
        F.count_if(control & F.col("conversion")).alias("_c_conv"),
        F.avg(F.when(treated, rev)).alias("_t_rev"),
        F.avg(F.when(control, rev)).alias("_c_rev"),
        F.count_if(treated & F.col("churned").isNotNull()).alias("_t_known"),
        F.count_if(treated & F.col("churned")).alias("_t_churn"),
    )
    in_base = (F.col("event_time") >= T.midnight(baseline_start)) & (F.col("event_time") < T.midnight(baseline_end))
    base = e.where(in_base & treated).groupBy("risk_level").agg(
        safe_ratio(F.count_if(F.col("churned")), F.count(F.col("churned")), None).alias("baseline_churn_rate")
    )
    joined = weekly.join(F.broadcast(base), "risk_level", "left")  # at most one row per risk level
    churn_rate = safe_ratio(F.col("_t_churn"), F.col("_t_known"), None)
    lift = F.when(F.col("_c_rev") != 0, F.col("_t_rev") / F.col("_c_rev") - F.lit(1.0))
    return joined.select(
        "week_start", "risk_level", "treated_events", "control_events",
        safe_ratio(F.col("_t_conv"), F.col("treated_events"), None).alias("conversion_rate"),
        safe_ratio(F.col("_c_conv"), F.col("control_events"), None).alias("control_conversion_rate"),
        lift.alias("revenue_lift"),
        churn_rate.alias("churn_rate"),
        F.col("baseline_churn_rate"),
        (churn_rate - F.col("baseline_churn_rate")).alias("churn_change"),
    )


def campaign_uplift(events: DataFrame, sends: DataFrame) -> DataFrame:
    """Treated versus control conversion, churn and retained revenue per campaign type and risk tier.

    Outcome events are de-duplicated by id and invalid ones dropped, as in the
    outcome rollup. The campaign type comes from the sends table; an event whose
    campaign is null, empty or never sent falls under type ``unknown``, and a
    null or empty risk level under ``unknown``. Events are first reduced to
    additive partial counts per ``(campaign_id, risk_level)``, so the join to the
    campaign list and the final shuffle carry one row per campaign and tier,
    however many events one campaign holds.
    """
    e = first_deliveries(
        events, columns=("campaign_id", "risk_level", "is_control", "churned") + OUTCOME_CHECK_COLUMNS
    ).where(valid_outcome())
    treated, control = ~F.col("is_control"), F.col("is_control")
    rev = F.col("revenue_retention")
    partial = e.select(
        F.nullif(F.trim(F.col("campaign_id")), F.lit("")).alias("campaign_id"),
        F.coalesce(F.nullif(F.lower(F.trim(F.col("risk_level"))), F.lit("")), F.lit("unknown")).alias("risk_level"),
        "is_control", "conversion", "churned", "revenue_retention",
    ).groupBy("campaign_id", "risk_level").agg(
        F.count_if(treated).alias("treated_events"),
        F.count_if(control).alias("control_events"),
        F.count_if(treated & F.col("conversion")).alias("t_conv"),
        F.count_if(control & F.col("conversion")).alias("c_conv"),
        F.count_if(treated & F.col("churned").isNotNull()).alias("t_known"),
        F.count_if(control & F.col("churned").isNotNull()).alias("c_known"),
        F.count_if(treated & F.col("churned")).alias("t_churn"),
        F.count_if(control & F.col("churned")).alias("c_churn"),
        F.sum(F.when(treated, rev)).alias("t_rev"),
        F.count(F.when(treated, rev)).alias("t_rev_n"),
        F.sum(F.when(control, rev)).alias("c_rev"),
        F.count(F.when(control, rev)).alias("c_rev_n"),
    )
    # One type per campaign id; a conflicting second type cannot multiply events.
    campaigns = sends.groupBy(F.trim(F.col("campaign_id")).alias("campaign_id")).agg(
        F.min("campaign_type").alias("campaign_type")
    )
    sums = ["treated_events", "control_events", "t_conv", "c_conv", "t_known", "c_known",
            "t_churn", "c_churn", "t_rev", "t_rev_n", "c_rev", "c_rev_n"]
    by_type = partial.join(campaigns, "campaign_id", "left").groupBy(
        F.coalesce(F.col("campaign_type"), F.lit("unknown")).alias("campaign_type"), "risk_level"
    ).agg(*[F.sum(c).alias(c) for c in sums])
    t_conv = safe_ratio(F.col("t_conv"), F.col("treated_events"), None)
    c_conv = safe_ratio(F.col("c_conv"), F.col("control_events"), None)
    t_churn = safe_ratio(F.col("t_churn"), F.col("t_known"), None)
    c_churn = safe_ratio(F.col("c_churn"), F.col("c_known"), None)
    t_rev = safe_ratio(F.col("t_rev"), F.col("t_rev_n"), None)
    c_rev = safe_ratio(F.col("c_rev"), F.col("c_rev_n"), None)
    return by_type.select(
        "campaign_type",
        "risk_level",
        F.col("treated_events").cast("long").alias("treated_events"),
        F.col("control_events").cast("long").alias("control_events"),
        t_conv.alias("treated_conversion_rate"),
        c_conv.alias("control_conversion_rate"),
        (t_conv - c_conv).alias("conversion_uplift"),
        t_churn.alias("treated_churn_rate"),
        c_churn.alias("control_churn_rate"),
        (c_churn - t_churn).alias("churn_reduction"),
        t_rev.alias("treated_mean_revenue"),
        c_rev.alias("control_mean_revenue"),
        F.when(c_rev != 0, t_rev / c_rev - F.lit(1.0)).alias("revenue_lift"),
    )


def score_drift_by_segment(
    predictions: DataFrame, profiles: DataFrame, baseline_month: _dt.date | None = None
) -> DataFrame:
    """Monthly KS drift of served churn probabilities within each city tier and loyalty tier.

    Each prediction takes its customer's segment: city tier lower-cased and
    trimmed, loyalty tier ``none`` when the customer is not enrolled. Ids are
    matched after trimming and upper-casing, as the service logs them as sent;
    predictions whose id has no profile form the ``unknown`` segment instead of
    being dropped. Every later month of a segment is compared with the same
    segment's probabilities in the baseline month (by default the first month
    in the log), so a shift confined to one segment is not averaged away. A
    segment without baseline predictions gets a null statistic.
    """
    segs = profiles.select(
        "customer_id",
        F.lower(F.trim(F.col("city_tier"))).alias("city_tier"),
        F.coalesce(F.col("loyalty_tier"), F.lit("none")).alias("loyalty_tier"),
    )
    preds = predictions.where(F.col("churn_probability").isNotNull()).select(
        F.upper(F.trim(F.col("customer_id"))).alias("customer_id"),
        T.month_start(F.col("predicted_at")).alias("month"),
        F.col("churn_probability").alias("value"),
    )
    if baseline_month is None:
        baseline_month = preds.agg(F.min("month")).scalar()
    keyed = preds.join(segs, "customer_id", "left").select(
        F.coalesce(F.col("city_tier"), F.lit("unknown")).alias("city_tier"),
        F.coalesce(F.col("loyalty_tier"), F.lit("unknown")).alias("loyalty_tier"),
        "month",
        "value",
    )
    keys = ["city_tier", "loyalty_tier"]
    reference = keyed.where(F.col("month") == F.lit(baseline_month)).select(*keys, "value")
    later = keyed.where(F.col("month") > F.lit(baseline_month))
    ks = ks_against_reference(reference, later, keys, ["month"])
    return ks.select(
        *keys,
        "month",
        F.col("sample_rows").alias("predictions"),
        F.col("sample_mean").alias("mean_probability"),
        F.col("reference_rows").alias("baseline_predictions"),
        F.col("reference_mean").alias("baseline_mean"),
        "ks_stat",
        "p_value",
        F.coalesce(F.col("ks_stat") > F.lit(config.DRIFT_KS_ALERT), F.lit(False)).alias("ks_alert"),
    )


def service_health(
    log: DataFrame,
    error_limit: float = config.ERROR_5XX_ALERT,
    p95_limit: float = config.P95_LATENCY_ALERT_MS,
) -> DataFrame:
    """Hourly success rate, 5xx rate, exact p95 latency, failed health checks and alert."""
    hourly = log.withColumn("window_start", T.hour_start(F.col("received_at")))
    counts = hourly.groupBy("window_start").agg(*health_aggs())
    p95 = exact_percentiles(hourly, ["window_start"], "duration_ms", [0.95], ["p95_ms"])
    return health_rules(counts.join(p95, "window_start", "left"), error_limit, p95_limit)


def service_health_from_counts(
    counts: DataFrame,
    error_limit: float = config.ERROR_5XX_ALERT,
    p95_limit: float = config.P95_LATENCY_ALERT_MS,
) -> DataFrame:
    """Hourly health from request counts per hour and latency value.

    ``counts`` has ``window_start, duration_ms, requests, _ok, _5xx,
    health_failures``; the exact p95 is taken over latency values weighted by
    their request counts, so it equals the p95 over the individual requests.
    """
    sums = [F.sum(c).cast("long").alias(c) for c in ("requests", "_ok", "_5xx", "health_failures")]
    hourly = counts.groupBy("window_start").agg(*sums)
    p95 = exact_percentiles(counts, ["window_start"], "duration_ms", [0.95], ["p95_ms"], weight="requests")
    return health_rules(hourly.join(p95, "window_start", "left"), error_limit, p95_limit)


def health_aggs():
    s = F.col("status_code")
    return [
        F.count(F.lit(1)).alias("requests"),
        F.count_if(s < 400).alias("_ok"),
        F.count_if(s >= 500).alias("_5xx"),
        F.count_if((F.col("method") == "GET") & (F.col("path") == "/health") & (s != 200)).alias("health_failures"),
    ]


def health_rules(counts: DataFrame, error_limit: float = config.ERROR_5XX_ALERT,
                 p95_limit: float = config.P95_LATENCY_ALERT_MS) -> DataFrame:
    err = safe_ratio(F.col("_5xx"), F.col("requests"), None)
    alert = (err > F.lit(error_limit)) | F.coalesce(F.col("p95_ms") > F.lit(p95_limit), F.lit(False)) | (
        F.col("health_failures") > 0
    )
    return counts.select(
        "window_start", "requests",
        safe_ratio(F.col("_ok"), F.col("requests"), None).alias("success_rate"),
        err.alias("error_5xx_rate"),
        "p95_ms", "health_failures",
        alert.alias("alert"),
    )


def weekly_model_quality(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Weekly label rate, positive rate, ROC AUC and average precision of served predictions."""
    known = labels.where(F.col("churn_next_60d").isNotNull()).select(
        "customer_id", F.col("churn_next_60d").cast("int").alias("label")
    )
    joined = predictions.join(known, "customer_id", "inner").withColumn(
        "week_start", T.week_start(F.col("predicted_at"))
    )
    rates = joined.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg(F.col("label").cast("double")).alias("label_rate"),
        F.avg(F.col("predicted_class").cast("double")).alias("positive_rate"),
    )
    ranks = rank_metrics(joined, ["week_start"], "label", "churn_probability")
    return rates.join(ranks, "week_start", "left").select(
        "week_start", "predictions", "label_rate", "positive_rate", "roc_auc", "average_precision"
    )


def drift_persistence(alerts: DataFrame, weeks: int = config.DRIFT_PERSIST_WEEKS) -> DataFrame:
    """Weeks (``week_start``) in which some feature alerted in that week and each of the preceding ``weeks − 1``."""
    by_week = (
        alerts.where(F.col("alert"))
        .select("feature", T.week_start(F.col("run_at")).alias("week_start"))
        .distinct()
    )
    persisted = by_week
    for lag in range(1, weeks):
        earlier = by_week.select("feature", F.date_add("week_start", 7 * lag).alias("week_start"))
        persisted = persisted.join(earlier, ["feature", "week_start"], "left_semi")
    return persisted.select("week_start").distinct().withColumn("drift_persist", F.lit(True))


def retrain_triggers(
    quality: DataFrame,
    labels: DataFrame,
    alerts: DataFrame,
    shift_limit: float = config.LABEL_SHIFT_ALERT,
    drop_limit: float = config.METRIC_DROP_ALERT,
) -> DataFrame:
    """Weekly retrain decision from label shift, AUC / PR-AUC drops and persistent drift alerts."""
    train_rate = labels.where(F.col("split") == "train").agg(F.avg(F.col("churn_next_60d").cast("double"))).scalar()
    first_auc = quality.agg(F.min_by("roc_auc", "week_start")).scalar()
    first_ap = quality.agg(F.min_by("average_precision", "week_start")).scalar()
    staged = quality.select(
        "*", train_rate.alias("train_label_rate"), first_auc.alias("first_auc"), first_ap.alias("first_ap")
    )
    staged = staged.join(drift_persistence(alerts), "week_start", "left")
    label_shift = F.coalesce(
        F.try_divide(F.abs(F.col("label_rate") - F.col("train_label_rate")), F.col("train_label_rate")) > F.lit(shift_limit),
        F.lit(False),
    )
    auc_drop = F.coalesce(F.col("roc_auc") < F.col("first_auc") - F.lit(drop_limit), F.lit(False))
    ap_drop = F.coalesce(F.col("average_precision") < F.col("first_ap") - F.lit(drop_limit), F.lit(False))
    persist = F.coalesce(F.col("drift_persist"), F.lit(False))
    return staged.select(
        "week_start",
        label_shift.alias("label_shift"),
        auc_drop.alias("auc_drop"),
        ap_drop.alias("pr_auc_drop"),
        persist.alias("drift_persist"),
        (label_shift | auc_drop | ap_drop | persist).alias("retrain"),
    )


def approx_quantiles(df: DataFrame, keys: list[str], value_col: str, quantiles: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per key from a mergeable sketch (rank error about n/accuracy)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value_col, quantiles, accuracy).alias("qs"),
    )


def score_calibration(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Predictions, mean probability and churn rate per tenth of probability, with the Brier score of all of them.

    Predictions for customers without a known label are left out.
    """
    known = labels.where(F.col("churn_next_60d").isNotNull()).select("customer_id", "churn_next_60d")
    p, y = F.col("churn_probability"), F.col("churn_next_60d")
    tenths = predictions.join(known, "customer_id").groupBy(F.least(F.floor(p * 10), F.lit(9)).cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("predictions"), F.avg(p).alias("mean_probability"), F.avg(y).alias("churn_rate"),
        F.sum((p - y) * (p - y)).alias("_squares"))
    # At most ten rows are left, so one window over all of them is small.
    everything = Window.partitionBy(F.lit(0))
    brier = F.sum("_squares").over(everything) / F.sum("predictions").over(everything)
    return tenths.select("bucket", "predictions", "mean_probability", "churn_rate", brier.alias("brier_score"))


def serving_feature_skew(requests: DataFrame, orders: DataFrame, tickets: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per model feature: how far the values that callers send are from the customer's real ones on the request day.

    Valid records of customers with orders or tickets up to that day count, each time they are sent.
    Features sent as null are left out. Equal records are counted together before the join.
    """
    names = list(config.FEATURES)
    # Stored, so that the bodies are parsed once and their long typing expressions stay in one projection.
    records = materialize(validate_feature_records(requests, keep=("received_at",))).where("is_valid")
    sent = (
        records.groupBy("customer_id", T.utc_date(F.col("received_at")).alias("day"), F.struct(*names).alias("sent"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    real = customer_features_on(sent, orders, tickets).select("customer_id", "day", F.struct(*names).alias("real"))
    pairs = sent.join(real, ["customer_id", "day"]).select("n", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"sent.{f}").cast("double").alias("sent"),
                 F.col(f"real.{f}").cast("double").alias("real")) for f in names
    ]))).where("sent IS NOT NULL")
    n, gap = F.col("n"), F.abs(F.col("sent") - F.col("real"))
    total = F.sum("n")
    return pairs.groupBy("feature").agg(
        total.alias("records"),
        F.sum(F.when(gap <= tolerance, n).otherwise(0)).alias("matching"),
        (F.sum(F.col("sent") * n) / total).alias("mean_sent"),
        (F.sum(F.col("real") * n) / total).alias("mean_real"),
        (F.sum(gap * n) / total).alias("mean_abs_difference"),
    )
