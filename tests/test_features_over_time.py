"""Features on many days at once, and the jobs that compare models and requests with them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwise import config
from churnwise.operators import evaluation as ev
from churnwise.operators import features as feat
from churnwise.operators import training as tr
from churnwise.operators.monitoring import serving_feature_skew
from churnwise.plans import training as pt
from churnwise.sources.tables import read_table
from tests.compare import assert_same


def _tables(spark, base):
    return read_table(spark, base, "order_lines"), read_table(spark, base, "support_tickets")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_features_on_each_day_equal_those_built_for_that_day_alone(spark, data_root, scale):
    orders, tickets = _tables(spark, f"{data_root}/{scale}")
    days = [dt.date(2024, 12, 31), dt.date(2025, 9, 30)]
    together = feat.labelled_features_on(days, orders, tickets)
    for day in days:
        alone = feat.customer_features(orders, tickets, as_of=day)
        labels = feat.churn_labels_from_orders(alone, orders, day).withColumnRenamed("churn_next_60d", "label")
        assert_same(together.where(F.col("day") == day).drop("day"), alone.join(labels, "customer_id").toPandas(), digits=8)


def test_backtest_uses_only_what_was_known(spark, sf001):
    orders, tickets = _tables(spark, sf001)
    report = {r["test_date"]: r for r in pt.churn_backtest(spark, sf001).collect()}
    assert sorted(report) == list(pt.QUARTER_ENDS[1:])

    known, tested = pt.QUARTER_ENDS[1:3]
    cut = orders.where(F.col("order_date") <= F.date_add(F.lit(tested), 60)), tickets.where(F.col("ticket_date") <= F.lit(tested))
    rows = feat.labelled_features_on([known, tested], *cut)
    train, test = rows.where(F.col("day") == known), rows.where(F.col("day") == tested)
    scored = tr.fit_logistic(train).transform(test)
    auc = ev.roc_auc(scored.select("label", tr.model_probability(scored).alias("churn_probability"))).first()["roc_auc"]
    got = report[tested]
    assert (got["n_train"], got["n_test"], got["is_fallback"]) == (train.count(), test.count(), False)
    assert got["roc_auc"] == pytest.approx(auc, abs=1e-6)


def test_backtest_goes_on_after_a_day_without_enough_customers(spark, sf001):
    days = (dt.date(2000, 1, 1), dt.date(2000, 4, 1), dt.date(2025, 6, 30))
    first, second = sorted(pt.churn_backtest(spark, sf001, days).collect(), key=lambda r: r["test_date"])
    assert (first["n_train"], first["n_test"], first["is_fallback"], first["label_rate"]) == (0, 0, True, None)
    assert second["is_fallback"] and second["n_test"] > 0 and second["roc_auc"] == 0.5


def test_serving_skew_is_empty_without_requests(spark, sf0001):
    orders, tickets = _tables(spark, sf0001)
    assert serving_feature_skew(read_table(spark, sf0001, "api_requests").where("false"), orders, tickets).isEmpty()
