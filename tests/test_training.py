"""Training: split exactness and repeatability, the fit against a Newton solver, persistence."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise import config
from churnwise.operators import training as tr
from churnwise.plans import training as pt
from churnwise.plans.features import training_set
from churnwise.plans.reference_sql import load
from churnwise.sources.models import load_model, save_model
from tests.compare import assert_same, duckdb_result


def newton_logistic(x, y01, iters=50):
    """Minimise ½‖w‖² + Σ log(1 + exp(−y(b + x·w))) with an unpenalised intercept."""
    n, k = x.shape
    xb = np.hstack([np.ones((n, 1)), x])
    theta = np.zeros(k + 1)
    reg = np.diag([0.0] + [1.0] * k)
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-(xb @ theta)))
        grad = xb.T @ (p - y01) + reg @ theta
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + reg
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return theta


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_counts_match_reference_sql(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    assert_same(pt.stratified_split(spark, base), duckdb_result(base, load("split_class_counts")))


def test_standardization_matches_reference_sql(spark, sf001):
    assert_same(pt.standardize_features(spark, sf001), duckdb_result(sf001, load("training_standardization")))


def test_split_is_exact_disjoint_and_partition_independent(spark):
    rows = [(f"C{i:04d}", 1 if i < 40 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "customer_id string, label int")
    a = tr.stratified_split(df)
    b = tr.stratified_split(df.repartition(7))
    counts = {r["label"]: r["n"] for r in a.where("holdout = 'test'").groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert counts == {0: 12, 1: 8}
    assert a.count() == 100 and a.select("customer_id").distinct().count() == 100
    left = {(r.customer_id, r.holdout) for r in a.collect()}
    right = {(r.customer_id, r.holdout) for r in b.collect()}
    assert left == right


def test_split_rejects_single_row_class(spark):
    df = spark.createDataFrame([("a", 1)] + [(f"b{i}", 0) for i in range(30)], "customer_id string, label int")
    with pytest.raises(ValueError):
        tr.stratified_split(df)


def test_quota_largest_remainder():
    assert tr.test_quotas({0: 60, 1: 40}) == {0: 12, 1: 8}
    q = tr.test_quotas({0: 5, 1: 3, 2: 3})
    assert sum(q.values()) == 3


def test_fit_matches_newton(spark, sf001):
    train = training_set(spark, sf001).where("split = 'train'")
    model = tr.fit_logistic(train)
    got = dict(tr.coefficients(model))
    pdf = train.toPandas()
    x = pdf[list(config.FEATURES)].astype(float).to_numpy()
    mean, std = x.mean(axis=0), x.std(axis=0)
    scale = np.where(std == 0, 1.0, std)
    theta = newton_logistic((x - mean) / scale, pdf["label"].to_numpy().astype(float))
    assert abs(got["intercept"] - theta[0]) < 1e-4
    for i, f in enumerate(config.FEATURES):
        assert abs(got[f] - theta[i + 1]) < 1e-4, f
    assert got["recency_days"] == 0.0


def test_fit_recovers_planted_coefficients(spark):
    # Made-up training rows with a known churn signal.
    rng = np.random.default_rng(7)
    n = 4000
    x = rng.normal(size=(n, 5))
    z = 0.5 + x @ np.array([-1.0, 0.5, 0.0, 0.8, 1.5])
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-z))).astype(int)
    rows = [(f"C{i}", *map(float, x[i]), int(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id string, " + ", ".join(f"{f} double" for f in config.FEATURES) + ", label int")
    got = dict(tr.coefficients(tr.fit_logistic(df)))
    theta = newton_logistic((x - x.mean(0)) / x.std(0), y.astype(float))
    assert abs(got["support_ticket_count"] - theta[5]) < 1e-4
    assert got["support_ticket_count"] > 1.0


def test_fit_needs_both_classes(spark):
    df = spark.createDataFrame([(f"C{i}", 1.0, 0) for i in range(30)], "customer_id string, total_orders double, label int")
    with pytest.raises(ValueError):
        tr.fit_logistic(df, features=["total_orders"])


def test_training_set_needs_twenty_rows(spark, sf001):
    from churnwise.operators import features as feat

    labels = spark.createDataFrame([(f"C{i}", 1, "train") for i in range(19)], "customer_id string, churn_next_60d int, split string")
    feats = spark.createDataFrame([], "customer_id string, total_orders long, total_amount double, avg_order_value double, recency_days int, support_ticket_count long")
    with pytest.raises(ValueError):
        feat.training_set(labels, feats)
    labels20 = spark.createDataFrame([(f"C{i}", None if i == 0 else 1, "train") for i in range(20)],
                                     "customer_id string, churn_next_60d int, split string")
    out = feat.training_set(labels20, feats)
    assert out.count() == 20 and out.where("label = 0").count() == 1


def test_reloaded_model_scores_identically(spark, sf001, scratch):
    train = training_set(spark, sf001).where("split = 'train'")
    model = tr.fit_logistic(train)
    version = save_model(spark, model, scratch, version="v-test")
    loaded = load_model(spark, scratch)
    assert loaded.version == "v-test" and not loaded.fallback
    a = model.transform(train).select("customer_id", tr.model_probability(model.transform(train)).alias("p"))
    b = loaded.model.transform(train)
    b = b.select("customer_id", tr.model_probability(b).alias("p"))
    diff = a.join(b, "customer_id").where(F.abs(a.p - b.p) > 1e-12).count()
    assert version == "v-test" and diff == 0


def test_fallback_only_on_request_and_flagged(spark, scratch):
    one_class = spark.createDataFrame([(f"C{i}", 1.0, 0.0, 0.0, 0.0, 0.0, 0, "train" if i < 25 else "test") for i in range(30)],
                                      "customer_id string, total_orders double, total_amount double, avg_order_value double, "
                                      "recency_days double, support_ticket_count double, label int, holdout string")
    with pytest.raises(ValueError):
        pt.run_training(spark, one_class, scratch + "/strict", "holdout")
    report = pt.run_training(spark, one_class, scratch + "/lenient", "holdout", fallback=True).collect()[0]
    assert report["fallback"] is True
    assert load_model(spark, scratch + "/lenient").fallback


def test_failed_training_saves_a_fallback_on_request(spark, sf001, scratch):
    for name in ("order_lines", "support_tickets", "churn_labels"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(15).write.parquet(f"{scratch}/{name}.parquet")
    with pytest.raises(ValueError):  # too few rows
        pt.train_churn_model(spark, scratch)
    assert pt.train_churn_model(spark, scratch, fallback=True, model_dir=f"{scratch}/model").count() == 0
    loaded = load_model(spark, f"{scratch}/model")
    assert loaded.fallback
    rows = loaded.model.transform(training_set(spark, sf001))
    assert rows.select(F.max(tr.model_probability(rows))).first()[0] == 0


def test_missing_model_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        load_model(spark, scratch + "/nothing-here")


def test_train_churn_model_report(spark, sf001):
    r = pt.train_churn_model(spark, sf001).collect()[0]
    assert r["n_test"] == -(-r["n_rows"] * 2 // 10) and r["n_train"] + r["n_test"] == r["n_rows"]
    for k in ("accuracy", "precision", "recall", "f1_score", "roc_auc"):
        assert 0.0 <= r[k] <= 1.0
    p, rec = r["precision"], r["recall"]
    assert abs(r["f1_score"] - (0 if p + rec == 0 else 2 * p * rec / (p + rec))) < 1e-12


def test_margin_model_is_near_the_optimum(spark, sf001):
    from churnwise.plans.evaluation import labelled_as_of

    train = labelled_as_of(spark, sf001, "train")
    fitted = tr.fit_margin(train).stages[-1]
    pdf = train.toPandas()
    x = pdf[list(config.FEATURES)].astype(float).to_numpy()
    std = x.std(axis=0)
    x = np.hstack([(x - x.mean(axis=0)) / np.where(std == 0, 1.0, std), np.ones((len(x), 1))])
    y = np.where(pdf["label"] > 0, 1.0, -1.0)
    cost = lambda w: 0.5 * w[:-1] @ w[:-1] + np.maximum(0, 1 - y * (x @ w)).sum()
    # Newton's method on a hinge with a rounded corner, sharper step by step.
    w, penalty = np.zeros(x.shape[1]), np.diag([1.0] * (x.shape[1] - 1) + [1e-9])
    for sharp in (2, 10, 50, 200):
        for _ in range(60):
            p = 1 / (1 + np.exp(-np.clip(sharp * (1 - y * (x @ w)), -50, 50)))
            step = np.linalg.solve(penalty + (x * (sharp * p * (1 - p))[:, None]).T @ x + 1e-8 * np.eye(len(w)), penalty @ w - x.T @ (y * p))
            t = 1.0
            while t > 1e-6 and cost(w - t * step) > cost(w) + 1.0 / sharp:
                t /= 2
            w = w - t * step
    assert cost(np.append(fitted.coefficients.toArray(), fitted.intercept)) <= 1.05 * cost(w)


def test_margin_scores_follow_the_decision(spark, sf001):
    rows = pt.score_with_margin_model(spark, sf001).collect()
    assert rows and all((r.decision_score >= 0) == (r.predicted_class == 1) for r in rows)


def test_training_from_csv_needs_labels_and_falls_back_on_request(spark, scratch):
    with pytest.raises(Exception):
        pt.train_from_csv(spark, scratch)
    assert pt.train_from_csv(spark, scratch, fallback=True).count() == 0
