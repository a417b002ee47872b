"""Exact running totals, ranks and order statistics without a global sort in one task.

A window partitioned only by a small key (a feature, a class, a week) would put
every row of that key into one task. Instead rows are first dealt into order-preserving
buckets (sorted ranges of key and value, as many as the session has shuffle
partitions, or a hash prefix), per-bucket totals are summed on a tiny table and turned into offsets, and the
running sum is finished by a window partitioned by ``(key, bucket)``. Bucket
bounds only affect balance, never the answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import materialize

def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sum in ``order_cols`` order) and ``total_<c>`` per ``keys``.

    Rows should be unique in ``keys + order_cols`` (collapse ties first); the
    running sum is then a rank-free, exact cumulative total. ``bucket`` may
    supply a bucket expression that is non-decreasing in the order; by default
    each bucket is one range of the keys and the first order column, stored once so that
    its bounds stay the same for all uses.
    """
    keys = list(keys)
    order_cols = list(order_cols)
    if not keys:
        # A constant key keeps one code path; the per-key tables then hold one group.
        return running_totals(
            df.withColumn("_all", F.lit(0)), ["_all"], order_cols, value_cols, bucket
        ).drop("_all")
    # The tagged rows feed the per-bucket totals and the final window.
    if bucket is not None:
        tagged = materialize(df.withColumn("_bucket", bucket))
    else:
        tagged = materialize(df.repartitionByRange(*keys, order_cols[0]).withColumn("_bucket", F.spark_partition_id()))

    per_bucket = tagged.groupBy(*keys, "_bucket").agg(*[F.sum(c).alias(f"_b_{c}") for c in value_cols])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = per_bucket.select(
        *keys,
        "_bucket",
        *[F.coalesce(F.sum(f"_b_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in value_cols],
        *[F.sum(f"_b_{c}").over(whole).alias(f"total_{c}") for c in value_cols],
    )
    within = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = tagged.join(offsets, keys + ["_bucket"], "inner")
    return joined.select(
        *[c for c in tagged.columns if c != "_bucket"],
        *[(F.col(f"_off_{c}") + F.sum(c).over(within)).alias(f"cum_{c}") for c in value_cols],
        *[F.col(f"total_{c}") for c in value_cols],
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Exact percentiles per ``keys`` by linear interpolation at 0-based position ``q·(n − 1)``.

    Rows are collapsed to counts per distinct value, ranked with
    :func:`running_totals`, and the two order statistics around each position
    are picked in one aggregation. Nulls in ``value_col`` are ignored.
    ``weight`` names a column of row counts when the input is already counted
    per value (each row then stands for that many observations).
    """
    keys = list(keys)
    if not keys:
        return exact_percentiles(
            df.withColumn("_all", F.lit(0)), ["_all"], value_col, quantiles, names, weight
        ).drop("_all")
    count = F.count(F.lit(1)) if weight is None else F.sum(weight).cast("long")
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).agg(count.alias("_c"))
    ranked = running_totals(counts, keys, [value_col], ["_c"])
    first = F.col("cum__c") - F.col("_c")  # 0-based index of the value's first copy
    last = F.col("cum__c")  # one past the value's last copy
    aggs = []
    for q, name in zip(quantiles, names):
        pos = F.lit(float(q)) * (F.col("total__c") - 1).cast("double")
        lo = F.floor(pos)
        hi = F.ceil(pos)
        aggs.append(F.min(F.when((first <= lo) & (lo < last), F.col(value_col))).alias(f"_{name}_lo"))
        aggs.append(F.min(F.when((first <= hi) & (hi < last), F.col(value_col))).alias(f"_{name}_hi"))
        aggs.append(F.max(pos - lo).alias(f"_{name}_frac"))
    picked = ranked.groupBy(*keys).agg(*aggs)
    return picked.select(
        *keys,
        *[
            (F.col(f"_{n}_lo") + F.col(f"_{n}_frac") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))).alias(n)
            for n in names
        ],
    )
