"""Customer segments by buying, support and web behaviour."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise import config
from churnwise.operators import snapshot as sn

BEHAVIOUR = {
    "recency_days": "int", "frequency_180d": "long", "monetary_180d": "double", "return_rate_180d": "double",
    "ticket_count_90d": "long", "sessions_30d": "long",
}


def behaviour(customers: DataFrame, orders: DataFrame, tickets: DataFrame, events: DataFrame,
              snapshot: _dt.date = config.DEFAULT_SNAPSHOT) -> DataFrame:
    """The features that segments are built on, one row per customer. Missing values are 0."""
    known = (
        customers.select("customer_id").join(sn.rfm_aggregates(orders, snapshot), "customer_id", "left")
        .join(sn.support_aggregates(tickets, snapshot), "customer_id", "left")
        .join(sn.web_aggregates(events, snapshot), "customer_id", "left")
        .select("customer_id", *sn.rfm_columns(snapshot), *sn.support_columns(), *sn.web_columns(snapshot))
    )
    return known.select("customer_id", *[F.coalesce(name, F.lit(0)).cast(kind).alias(name) for name, kind in BEHAVIOUR.items()])


def _fit(points: DataFrame, k: int, attempts: int = 10) -> KMeansModel:
    """K-means from the first start that leaves no segment empty, or else from the one that leaves the fewest."""
    best, filled = None, -1
    for seed in range(attempts):
        model = KMeans(k=k, seed=seed, initSteps=5, maxIter=500, tol=1e-9).fit(points)
        used = sum(n > 0 for n in model.summary.clusterSizes)
        if used > filled:
            best, filled = model, used
        if filled == k:
            break
    return best


def customer_segments(features: DataFrame, k: int = 5) -> DataFrame:
    """Add ``segment`` to a stored table of :func:`behaviour`: k-means groups, numbered from 0 by falling mean spend.

    Features are compared on a logarithmic scale, each with mean 0 and deviation 1. With fewer than ``k``
    different customers there are fewer segments; an empty table gives an empty result.
    """
    logs = {f: F.log1p(F.greatest(F.col(f).cast("double"), F.lit(0.0))) for f in BEHAVIOUR}
    stats = features.agg(*[
        F.struct(F.avg(x).alias("mean"), F.stddev_pop(x).alias("deviation")).alias(f) for f, x in logs.items()
    ]).first()
    k = features.select(*BEHAVIOUR).distinct().limit(k).count()
    if k < 2:
        return features.withColumn("segment", F.lit(0))
    # A constant feature can show a deviation of rounding errors only.
    scaled = [((x - stats[f]["mean"]) / (stats[f]["deviation"] if stats[f]["deviation"] > 1e-9 else float("inf"))).alias(f"z_{f}")
              for f, x in logs.items()]
    points = VectorAssembler(inputCols=[f"z_{f}" for f in BEHAVIOUR], outputCol="features").transform(
        features.select("*", *scaled)).select(*features.columns, "features").persist()
    grouped = _fit(points, k).transform(points)
    spend = grouped.groupBy("prediction").agg(F.avg("monetary_180d").alias("spend")).collect()
    order = sorted(spend, key=lambda r: (-r["spend"], r["prediction"]))
    points.unpersist()
    number = F.create_map(*[F.lit(x) for i, r in enumerate(order) for x in (r["prediction"], i)])
    return grouped.select(*features.columns, number[F.col("prediction")].alias("segment"))


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Size and mean features of each segment."""
    return segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), *[F.avg(f).alias(f) for f in BEHAVIOUR])
