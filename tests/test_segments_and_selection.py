"""Customer segments, and the choice of a churn model on the wide snapshot."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import evaluation as ev
from churnwise.operators.segments import BEHAVIOUR, customer_segments
from churnwise.plans import snapshot as pn
from churnwise.plans import training as pt
from churnwise.sources.models import load_model


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customers_are_nearest_to_their_own_segment(spark, data_root, scale):
    found = pn.customer_segments(spark, f"{data_root}/{scale}").toPandas()
    wide = pn.modeling_snapshot(spark, f"{data_root}/{scale}").toPandas().set_index("customer_id").loc[found.customer_id]
    assert np.allclose(found[list(BEHAVIOUR)].astype(float), wide[list(BEHAVIOUR)].astype(float).fillna(0))

    x = np.log1p(found[list(BEHAVIOUR)].astype(float).clip(lower=0).to_numpy())
    x = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 1e-9, x.std(axis=0), 1)
    segment = found.segment.to_numpy()
    assert set(segment) == set(range(5))
    centres = np.array([x[segment == s].mean(axis=0) for s in range(5)])
    nearest = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest != segment).mean() <= 0.01
    assert found.groupby("segment").monetary_180d.mean().is_monotonic_decreasing


def test_segments_of_few_different_customers(spark):
    features = "customer_id string, " + ", ".join(f"{n} {t}" for n, t in BEHAVIOUR.items())
    rows = [(f"c{i}", i % 5, 0, float(10 ** (i % 5)), 0.0, 0, 0) for i in range(200)]
    assert customer_segments(spark.createDataFrame(rows, features)).select("segment").distinct().count() == 5
    assert customer_segments(spark.createDataFrame(rows[:1], features)).first()["segment"] == 0
    assert customer_segments(spark.createDataFrame([], features)).isEmpty()


def test_best_threshold_against_all_thresholds(spark):
    rng = np.random.default_rng(3)
    rows = [("m", int(y), round(float(p), 2)) for y, p in zip(rng.integers(0, 2, 300), rng.random(300))]

    def f1(t):
        tp = sum(y for _, y, p in rows if p >= t)
        return 2 * tp / (sum(p >= t for *_, p in rows) + sum(y for _, y, _ in rows))

    df = spark.createDataFrame(rows, "model string, label int, churn_probability double")
    assert ev.best_f1_threshold(df, ["model"]).first()["threshold"] == max({p for *_, p in rows}, key=lambda t: (f1(t), t))


def test_test_labels_do_not_touch_the_choice(spark, sf001, scratch):
    snapshot = pn.modeling_snapshot(spark, sf001)
    unseen = F.when(F.col("split") == "test", "somewhere new").otherwise(F.col("city_tier"))
    flipped = F.when(F.col("split") == "test", 1 - F.col("churn_next_60d")).otherwise(F.col("churn_next_60d"))
    snapshot = snapshot.withColumn("city_tier", unseen)
    first = pt.select_snapshot_model(spark, snapshot, f"{scratch}/model").orderBy("model").toPandas()
    assert load_model(spark, f"{scratch}/model").threshold == first.threshold[first.selected].item()
    second = pt.select_snapshot_model(spark, snapshot.withColumn("churn_next_60d", flipped)).orderBy("model").toPandas()
    assert first.model.tolist() == ["boosted_trees", "logistic"] and first.selected.sum() == 1
    kept = [c for c in first.columns if not c.startswith("test_")]
    assert first[kept].equals(second[kept])
    assert np.allclose(first.test_auc, 1 - second.test_auc)
    assert first.selected.tolist() == [first.validation_auc[0] > first.validation_auc[1], first.validation_auc[0] <= first.validation_auc[1]]
