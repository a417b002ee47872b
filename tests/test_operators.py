"""Operator edge cases on small rows built here, including odd ones, and properties of exact ranks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwise.functions import scoring as S
from churnwise.operators import drift as dr
from churnwise.operators import evaluation as ev
from churnwise.operators import features as feat
from churnwise.operators import monitoring as mon
from churnwise.operators import ranks
from churnwise.operators import rollups as ru
from churnwise.operators import scoring as sc


def test_risk_tiers_use_unrounded_probability(spark):
    ps = [0.39999, 0.4, 0.49996, 0.5, 0.69999, 0.7]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    out = df.select(S.risk_level(F.col("p")).alias("t"), S.predicted_class(F.col("p")).alias("c"),
                    S.rounded_probability(F.col("p")).alias("r")).collect()
    assert [(r.t, r.c) for r in out] == [("low", 0), ("medium", 0), ("medium", 0), ("medium", 1), ("medium", 1), ("high", 1)]
    assert out[2].r == 0.5 and out[2].c == 0


@pytest.mark.parametrize("rec,orders,tickets,cls,text", [
    (180, 2, 2, 0, "No immediate risk signals"),
    (180, 2, 2, 1, "Model indicates elevated churn risk"),
    (181, 1, 3, 0, "Long time since last purchase; Low purchase frequency; Multiple support tickets"),
    (400, 1, 0, 1, "Long time since last purchase; Low purchase frequency"),
    (None, None, None, 1, "Model indicates elevated churn risk"),
])
def test_reasons(spark, rec, orders, tickets, cls, text):
    df = spark.createDataFrame([(None if rec is None else float(rec), orders, tickets, cls)], "r double, o long, t long, c int")
    got = df.select(S.risk_explanation(F.col("r"), F.col("o"), F.col("t"), F.col("c"))).first()[0]
    assert got == text


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i, "POST", path, body) for i, (path, body) in enumerate(rows)],
        "request_id long, method string, path string, body string")


def test_order_aggregates_counting_rules(spark):
    orders = spark.createDataFrame([
        ("O1", "A", dt.date(2025, 1, 1), None), ("O2", "A", dt.date(2025, 2, 1), None),
        (None, "B", dt.date(2025, 1, 1), 10.0), ("O4", "B", dt.date(2025, 1, 2), 20.0),
        ("O5", None, dt.date(2025, 1, 3), 5.0),
    ], "order_id string, customer_id string, order_date date, gross_amount double")
    rows = {r.customer_id: r for r in feat.order_aggregates(orders).collect()}
    assert set(rows) == {"A", "B"}
    assert rows["A"].total_orders == 2 and rows["A"].total_amount == 0.0 and rows["A"].avg_order_value == 0.0
    drift_rows = {r.customer_id: r for r in feat.order_aggregates(orders, count_col="order_id").collect()}
    assert drift_rows["B"].total_orders == 1 and rows["B"].total_orders == 2


def test_ticket_only_customers_and_post_snapshot_orders(spark):
    orders = spark.createDataFrame([("O1", "A", dt.date(2025, 9, 1), 10.0), ("O2", "A", dt.date(2025, 10, 5), 99.0)],
                                   "order_id string, customer_id string, order_date date, gross_amount double")
    tickets = spark.createDataFrame([("T1", "B", dt.date(2025, 9, 2))], "ticket_id string, customer_id string, ticket_date date")
    train = {r.customer_id: r for r in feat.training_features(orders, tickets).collect()}
    assert train["B"].total_orders == 0 and train["B"].recency_days == 0
    snap = {r.customer_id: r for r in feat.customer_features(orders, tickets, as_of="2025-09-30").collect()}
    assert snap["B"].recency_days == 9999 and snap["A"].total_orders == 1 and snap["A"].recency_days == 29
    leaky = {r.customer_id: r for r in feat.customer_features(orders, tickets).collect()}
    assert leaky["A"].total_orders == 2 and leaky["B"].recency_days == 9999


def test_as_of_features_ignore_later_rows(spark):
    orders = spark.createDataFrame([("O1", "A", dt.date(2025, 9, 1), 10.0)],
                                   "order_id string, customer_id string, order_date date, gross_amount double")
    later = spark.createDataFrame([("O9", "A", dt.date(2025, 10, 1), 50.0), ("O8", "Z", dt.date(2025, 12, 1), 5.0)],
                                  "order_id string, customer_id string, order_date date, gross_amount double")
    tickets = spark.createDataFrame([], "ticket_id string, customer_id string, ticket_date date")
    a = feat.customer_features(orders, tickets, as_of="2025-09-30").collect()
    b = feat.customer_features(orders.unionByName(later), tickets, as_of="2025-09-30").collect()
    assert sorted(a) == sorted(b)


@pytest.mark.parametrize("days,label", [(0, 1), (1, 0), (60, 0), (61, 1)])
def test_churn_label_window(spark, days, label):
    customers = spark.createDataFrame([("A",)], "customer_id string")
    orders = spark.createDataFrame([("A", dt.date(2025, 9, 30) + dt.timedelta(days=days))], "customer_id string, order_date date")
    assert feat.churn_labels_from_orders(customers, orders).first().churn_next_60d == label


def _sides(spark, b, r):
    rows = [("baseline", float(x)) for x in b] + [("recent", float(x)) for x in r]
    return spark.createDataFrame(rows, "side string, value double").withColumn("feature", F.lit("f"))


@pytest.mark.parametrize("b,r,d", [([1, 2, 2, 3], [2, 3, 3, 4], 0.5), ([1, 2, 3], [1, 2, 3], 0.0), ([1, 2], [5, 6], 1.0)])
def test_ks_statistic(spark, b, r, d):
    got = dr.ks_statistics(_sides(spark, b, r)).first()
    assert abs(got.ks_stat - d) < 1e-12
    back = dr.ks_statistics(_sides(spark, r, b)).first()
    assert abs(back.ks_stat - got.ks_stat) < 1e-12


def test_ks_empty_side_is_null(spark):
    got = dr.ks_statistics(_sides(spark, [1, 2], [])).first()
    assert got.ks_stat is None and got.p_value is None and got.recent_rows == 0


def test_ks_pvalue_matches_published_series():
    # D·n·m numerators with n = 1728, m = 672 and the series values they give.
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    from churnwise.functions.stats import ks_pvalue
    cases = [(21696, 0.994814), (37632, 0.677274), (33408, 0.806991), (33024, 0.817900), (3168, 1.0)]
    df = spark.createDataFrame([(c / (1728 * 672),) for c, _ in cases], "d double")
    got = [r[0] for r in df.select(ks_pvalue(F.col("d"), F.lit(1728), F.lit(672))).collect()]
    for g, (_, exp) in zip(got, cases):
        assert abs(g - exp) < 2e-6


def test_ks_against_reference_equals_pairwise(spark):
    ref = spark.createDataFrame([("f", float(x)) for x in [1, 2, 2, 3, 7]], "feature string, value double")
    samples = spark.createDataFrame(
        [("f", "w1", float(x)) for x in [2, 3, 3, 4]] + [("f", "w2", float(x)) for x in [0, 9]],
        "feature string, wk string, value double")
    got = {r.wk: r.ks_stat for r in dr.ks_against_reference(ref, samples, ["feature"], ["wk"]).collect()}
    for wk in ("w1", "w2"):
        pair = ref.withColumn("side", F.lit("baseline")).unionByName(
            samples.where(F.col("wk") == wk).drop("wk").withColumn("side", F.lit("recent")))
        assert abs(got[wk] - dr.ks_statistics(pair).first().ks_stat) < 1e-12


def test_auc_ties_and_single_class(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "label int, churn_probability double")
    assert abs(ev.roc_auc(df).first().roc_auc - 0.875) < 1e-12
    one = spark.createDataFrame([(1, 0.1), (1, 0.4)], "label int, churn_probability double")
    assert ev.roc_auc(one).first().roc_auc is None
    squashed = df.withColumn("churn_probability", F.exp(F.col("churn_probability") * 3))
    assert abs(ev.roc_auc(squashed).first().roc_auc - 0.875) < 1e-12


def test_average_precision(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.8), (1, 0.7), (0, 0.1)], "label int, churn_probability double")
    assert abs(ev.pr_auc(df).first().average_precision - (0.5 * 1.0 + 0.5 * 2 / 3)) < 1e-12
    none = spark.createDataFrame([(0, 0.2)], "label int, churn_probability double")
    assert ev.pr_auc(none).first().average_precision is None


def test_metrics_without_positive_predictions(spark):
    df = spark.createDataFrame([(1, 0), (0, 0)], "label int, predicted_class int")
    r = ev.confusion_metrics(df).first()
    assert r.precision == 0.0 and r.f1_score == 0.0 and r.accuracy == 0.5


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_exact_ranks_do_not_depend_on_buckets_or_partitions(spark, buckets):
    rows = [("g", float(v % 17)) for v in range(500)] + [("h", float(v)) for v in range(7)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for key, value in zip(before, (buckets, False)):
            spark.conf.set(key, value)
        got = {r.k: (r.p50, r.p95) for r in ranks.exact_percentiles(
            df, ["k"], "v", [0.5, 0.95], ["p50", "p95"]).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    import numpy as np
    g = np.array([v % 17 for v in range(500)], dtype=float)
    assert abs(got["g"][0] - np.quantile(g, 0.5)) < 1e-12 and abs(got["g"][1] - np.quantile(g, 0.95)) < 1e-12
    assert abs(got["h"][1] - np.quantile(np.arange(7.0), 0.95)) < 1e-12


def test_campaign_outcomes_unknown_keys_and_negative_lift(spark):
    ts = dt.datetime(2025, 7, 1)
    rows = [(1, ts, ts, "", "high", 1, True, 10.0, -0.02), (2, ts, ts, None, "high", None, False, None, 0.0),
            (3, ts, ts, "C", "high", 2, None, 1.0, 0.1), (1, ts, ts + dt.timedelta(hours=1), "", "high", 1, True, 10.0, -0.02)]
    df = spark.createDataFrame(rows, "event_id long, event_time timestamp, ingested_at timestamp, campaign_id string, "
                                     "risk_level string, interaction_count long, conversion boolean, "
                                     "revenue_retention double, churn_lift double")
    out = ru.campaign_outcomes(df).collect()
    assert len(out) == 1 and out[0].campaign_id == "unknown" and out[0].events == 2
    assert out[0].lift_min == -0.02 and out[0].lift_count == 2 and out[0].interactions == 1


@pytest.mark.parametrize("weeks,expected", [([1, 2], False), ([1, 2, 4], False), ([1, 2, 3], True)])
def test_drift_alerts_persisting_three_weeks(spark, weeks, expected):
    monday = dt.datetime(2025, 1, 6, 6)
    rows = [(w, monday + dt.timedelta(weeks=w - 1), "f", True) for w in weeks]
    alerts = spark.createDataFrame(rows, "run_id long, run_at timestamp, feature string, alert boolean")
    persisted = mon.drift_persistence(alerts).collect()
    assert (len(persisted) > 0) == expected


def test_score_batch_keeps_duplicates_and_order(spark):
    feats = spark.createDataFrame([("A", 1, 10.0, 10.0, 5.0, 0), ("A", 1, 10.0, 10.0, 5.0, 0)],
                                  "customer_id string, total_orders long, total_amount double, avg_order_value double, "
                                  "recency_days double, support_ticket_count long")
    assert sc.score_batch(feats).count() == 2
    assert sc.score_batch(feats.limit(0)).count() == 0


def test_campaign_uplift_by_type_and_tier(spark):
    ts = dt.datetime(2025, 7, 1)
    later = ts + dt.timedelta(hours=2)
    schema = ("event_id long, event_time timestamp, ingested_at timestamp, campaign_id string, risk_level string, "
              "interaction_count long, conversion boolean, revenue_retention double, is_control boolean, "
              "churned boolean")
    rows = [
        (1, ts, ts, "CMP-1", " High", 1, True, 10.0, False, False),
        (1, ts, later, "CMP-1", " High", 1, True, 10.0, False, False),   # redelivery: counted once
        (2, ts, ts, "CMP-1 ", "high", 1, False, 30.0, False, True),       # padded id still matches
        (3, ts, ts, "CMP-1", "high", 1, False, 20.0, True, None),         # control, churn not yet known
        (4, ts, ts, "CMP-1", "high", 1, True, 5.0, True, True),
        (5, ts, ts, "CMP-1", "high", -1, True, 5.0, False, False),        # invalid: negative count
        (6, ts, ts, "", None, 0, False, 0.0, False, None),                # empty campaign, no tier
        (7, ts, ts, "CMP-X", "low", 0, True, 1.0, False, False),          # never sent
    ]
    events = spark.createDataFrame(rows, schema)
    sends = spark.createDataFrame([(1, "CMP-1", "welcome_offer"), (2, "CMP-1", "welcome_offer")],
                                  "send_id long, campaign_id string, campaign_type string")
    out = {(r.campaign_type, r.risk_level): r for r in mon.campaign_uplift(events, sends).collect()}
    assert set(out) == {("welcome_offer", "high"), ("unknown", "unknown"), ("unknown", "low")}
    hi = out[("welcome_offer", "high")]
    assert (hi.treated_events, hi.control_events) == (2, 2)
    assert hi.treated_conversion_rate == 0.5 and hi.control_conversion_rate == 0.5 and hi.conversion_uplift == 0.0
    assert hi.treated_churn_rate == 0.5 and hi.control_churn_rate == 1.0 and hi.churn_reduction == 0.5
    assert hi.treated_mean_revenue == 20.0 and hi.control_mean_revenue == 12.5
    assert abs(hi.revenue_lift - 0.6) < 1e-12
    unk = out[("unknown", "unknown")]
    assert unk.treated_events == 1 and unk.control_events == 0 and unk.control_conversion_rate is None


def test_score_drift_by_segment_matches_pairwise_and_keeps_unknown_ids(spark):
    profiles = spark.createDataFrame(
        [("CUST1", " Tier 1", "Gold"), ("CUST2", "tier 1", "Gold"), ("CUST3", "Tier 2", None)],
        "customer_id string, city_tier string, loyalty_tier string")
    jul, aug = dt.datetime(2025, 7, 5), dt.datetime(2025, 8, 5)
    rows = [("CUST1", jul, 0.1), ("cust2 ", jul, 0.2), ("CUST1", jul, 0.3),
            ("CUST2", aug, 0.25), ("CUST1", aug, 0.9), ("CUST1", aug, 0.9),
            ("CUST3", aug, 0.5),                      # segment without baseline predictions
            ("99", jul, 0.4), ("99", aug, 0.6)]       # id with no profile
    preds = spark.createDataFrame(rows, "customer_id string, predicted_at timestamp, churn_probability double")
    out = {(r.city_tier, r.loyalty_tier): r for r in mon.score_drift_by_segment(preds, profiles).collect()}
    assert set(out) == {("tier 1", "Gold"), ("tier 2", "none"), ("unknown", "unknown")}
    gold = out[("tier 1", "Gold")]
    assert gold.month == dt.date(2025, 8, 1) and gold.predictions == 3 and gold.baseline_predictions == 3
    pair = spark.createDataFrame([("f", "baseline", v) for v in (0.1, 0.2, 0.3)]
                                 + [("f", "recent", v) for v in (0.25, 0.9, 0.9)],
                                 "feature string, side string, value double")
    assert abs(gold.ks_stat - dr.ks_statistics(pair).first().ks_stat) < 1e-12
    none = out[("tier 2", "none")]
    assert none.ks_stat is None and none.baseline_predictions == 0 and none.ks_alert is False
    assert out[("unknown", "unknown")].ks_stat == 1.0


def test_weighted_percentiles_equal_percentiles_of_expanded_rows(spark):
    counted = [("h1", 10.0, 3), ("h1", 2.0, 1), ("h1", 7.5, 2), ("h2", 1.0, 1), ("h2", None, 4)]
    weighted = spark.createDataFrame(counted, "k string, v double, n long")
    expanded = spark.createDataFrame([(k, v) for k, v, n in counted for _ in range(n)], "k string, v double")
    qs, names = [0.0, 0.5, 0.95, 1.0], ["p0", "p50", "p95", "p100"]
    got = {r.k: r for r in ranks.exact_percentiles(weighted, ["k"], "v", qs, names, weight="n").collect()}
    exp = {r.k: r for r in ranks.exact_percentiles(expanded, ["k"], "v", qs, names).collect()}
    assert got == exp
    assert got["h1"].p50 == 8.75 and got["h2"].p100 == 1.0  # position 2.5 of 2, 7.5, 7.5, 10, 10, 10


def test_first_deliveries_with_columns_keeps_the_first_copy(spark):
    t0 = dt.datetime(2025, 7, 1)
    rows = [(1, t0 + dt.timedelta(hours=2), "late", "x" * 500), (1, t0, "early", "y"), (2, t0, "only", None)]
    df = spark.createDataFrame(rows, "event_id long, ingested_at timestamp, kind string, url_path string")
    got = ru.first_deliveries(df, columns=["kind"])
    assert got.columns == ["event_id", "ingested_at", "kind"]
    full = ru.first_deliveries(df).select(*got.columns)
    assert sorted(got.collect()) == sorted(full.collect())
    assert {r.event_id: r.kind for r in got.collect()} == {1: "early", 2: "only"}
