"""Distribution drift: exact two-sample KS statistics, p-values and mean shifts per feature.

All features share one plan. The two sides are unpivoted into one long frame
``(group…, side, value)``, collapsed to counts per distinct value, and turned
into exact empirical distribution functions with bucketed running totals
(:mod:`churnwise.operators.ranks`), so no task ever holds a whole feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise import config
from churnwise.functions.stats import ks_pvalue
from churnwise.operators.ranks import running_totals
from churnwise.session import materialize

BASELINE = "baseline"
RECENT = "recent"


def long_values(df: DataFrame, features: Sequence[str], side: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``features`` into ``(keep…, [side,] feature, value)`` rows, dropping null values."""
    present = [f for f in features if f in df.columns]
    base = df.select(*keep, *[F.col(f).cast("double").alias(f) for f in present])
    long = base.unpivot(list(keep), present, "feature", "value") if keep else base.unpivot([], present, "feature", "value")
    if side is not None:
        long = long.withColumn("side", F.lit(side))
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def ks_statistics(long: DataFrame, keys: Sequence[str] = ("feature",)) -> DataFrame:
    """Per ``keys``: ``ks_stat``, ``p_value``, side sizes ``baseline_rows``/``recent_rows`` and means.

    ``long`` has ``keys…, side ('baseline' | 'recent'), value``. The statistic is
    ``max |F_b(x) − F_r(x)|`` over all values, evaluated after ties are grouped;
    its numerator ``|CB·m − CR·n|`` is computed exactly in decimal.
    """
    keys = list(keys)
    counts = long.groupBy(*keys, "value").agg(
        F.count_if(F.col("side") == BASELINE).alias("cb"),
        F.count_if(F.col("side") == RECENT).alias("cr"),
        F.sum(F.when(F.col("side") == BASELINE, F.col("value"))).alias("sb"),
        F.sum(F.when(F.col("side") == RECENT, F.col("value"))).alias("sr"),
    )
    ranked = running_totals(counts, keys, ["value"], ["cb", "cr"])
    gap = F.abs(
        F.col("cum_cb").cast("decimal(38,0)") * F.col("total_cr").cast("decimal(38,0)")
        - F.col("cum_cr").cast("decimal(38,0)") * F.col("total_cb").cast("decimal(38,0)")
    )
    per_key = ranked.groupBy(*keys).agg(
        F.max(gap).alias("_gap"),
        F.max("total_cb").alias("baseline_rows"),
        F.max("total_cr").alias("recent_rows"),
        F.sum("sb").alias("_sb"),
        F.sum("sr").alias("_sr"),
    )
    n, m = F.col("baseline_rows"), F.col("recent_rows")
    empty = (n == 0) | (m == 0)
    d = F.when(~empty, (F.col("_gap").cast("double") / (n.cast("double") * m.cast("double"))))
    return per_key.select(
        *keys,
        d.alias("ks_stat"),
        ks_pvalue(d, n, m).alias("p_value"),
        F.try_divide(F.col("_sb"), n.cast("double")).alias("baseline_mean"),
        F.try_divide(F.col("_sr"), m.cast("double")).alias("recent_mean"),
        n.cast("long").alias("baseline_rows"),
        m.cast("long").alias("recent_rows"),
    )


def drift_report(baseline: DataFrame, recent: DataFrame, features: Sequence[str] = config.FEATURES) -> DataFrame:
    """KS statistic, p-value, means and absolute mean shift for each feature present on both sides."""
    shared = [f for f in features if f in baseline.columns and f in recent.columns]
    long = long_values(baseline, shared, BASELINE).unionByName(long_values(recent, shared, RECENT))
    stats = ks_statistics(long)
    return stats.select(
        "feature",
        "ks_stat",
        "p_value",
        "baseline_mean",
        "recent_mean",
        F.abs(F.col("recent_mean") - F.col("baseline_mean")).alias("mean_shift"),
        "baseline_rows",
        "recent_rows",
    )


def cohort_drift_report(tagged: DataFrame, features: Sequence[str] = config.FEATURES) -> DataFrame:
    """:func:`drift_report` over one frame whose ``cohort`` column says baseline or recent."""
    return drift_report(
        tagged.where(F.col("cohort") == BASELINE), tagged.where(F.col("cohort") == RECENT), features
    )


def ks_approx(tagged: DataFrame, features: Sequence[str] = config.FEATURES, accuracy: int = 2000) -> DataFrame:
    """Approximate KS per feature from fixed-size quantile sketches of each side.

    Each side of each feature is summarised by ``percentile_approx`` at a grid of
    probabilities (a mergeable sketch, computed with partial aggregation); the two
    empirical CDFs are then compared at every sketched point of both sides. With
    ``accuracy`` a, every sketched rank is within n/a of the truth, and the grid
    step bounds the interpolation error, so the statistic is within about
    ``1/grid + 2/a`` of the exact one.
    """
    grid = 400
    probs = [i / grid for i in range(1, grid)] + [1.0]
    long = long_values(tagged, features, keep=["cohort"]).withColumnRenamed("cohort", "side")
    sketches = long.groupBy("feature", "side").agg(
        F.percentile_approx("value", probs, accuracy).alias("q"),
        F.count(F.lit(1)).alias("n"),
    )
    b = sketches.where(F.col("side") == BASELINE).select("feature", F.col("q").alias("qb"), F.col("n").alias("nb"))
    r = sketches.where(F.col("side") == RECENT).select("feature", F.col("q").alias("qr"), F.col("n").alias("nr"))
    both = b.join(r, "feature", "full")
    p_grid = F.array(*[F.lit(p) for p in probs])

    def cdf(qs, x):
        # Share of the side at or below x: the largest grid probability whose quantile is <= x.
        hits = F.filter(F.arrays_zip(qs.alias("v"), p_grid.alias("p")), lambda e: e["v"] <= x)
        return F.coalesce(F.aggregate(hits, F.lit(0.0), lambda acc, e: F.greatest(acc, e["p"])), F.lit(0.0))

    points = F.concat(F.col("qb"), F.col("qr"))
    stat = F.aggregate(
        points, F.lit(0.0), lambda acc, x: F.greatest(acc, F.abs(cdf(F.col("qb"), x) - cdf(F.col("qr"), x)))
    )
    nb = F.coalesce(F.col("nb"), F.lit(0))
    nr = F.coalesce(F.col("nr"), F.lit(0))
    return both.select(
        "feature",
        F.when((nb > 0) & (nr > 0), F.least(F.greatest(stat, F.lit(0.0)), F.lit(1.0))).alias("ks_stat_approx"),
        nb.cast("long").alias("baseline_rows"),
        nr.cast("long").alias("recent_rows"),
    )


def ks_against_reference(
    reference: DataFrame,
    samples: DataFrame,
    ref_keys: Sequence[str],
    group_keys: Sequence[str],
) -> DataFrame:
    """Exact two-sample KS of many sample groups against one shared reference.

    ``reference`` has ``ref_keys…, value``; ``samples`` has ``ref_keys…,
    group_keys…, value`` (nulls already removed). Copying the reference into
    every group would multiply it by the number of groups; instead one sweep
    over the union of reference and sample points (ordered by value within
    ``ref_keys``) gives the reference CDF at every sample point. Between two
    consecutive points of a group its CDF is flat while the reference CDF rises,
    so ``sup |F_ref − F_grp|`` is attained at a group point or just before one.

    Returns ``ref_keys…, group_keys…, ks_stat, p_value, reference_rows,
    sample_rows, reference_mean, sample_mean``.
    """
    ref_keys, group_keys = list(ref_keys), list(group_keys)
    all_keys = ref_keys + group_keys
    ref_counts = materialize(reference.groupBy(*ref_keys, "value").agg(F.count(F.lit(1)).alias("rc")))
    grp_counts = materialize(samples.groupBy(*all_keys, "value").agg(F.count(F.lit(1)).alias("gc")))

    # Reference CDF at each sample point: running reference count over the union,
    # reference rows ordered before sample rows of the same value (inclusive CDF).
    union = ref_counts.select(
        *ref_keys, "value", F.lit(0).alias("_kind"), "rc", *[F.lit(None).cast(samples.schema[k].dataType).alias(k) for k in group_keys]
    ).unionByName(
        grp_counts.select(*ref_keys, "value", F.lit(1).alias("_kind"), F.lit(0).cast("long").alias("rc"), *group_keys)
    )
    # Sample rows add 0 to the sum, so ties among them do not change any running value.
    swept = running_totals(union, ref_keys, ["value", "_kind"], ["rc"])
    at_points = swept.where(F.col("_kind") == 1).select(
        *all_keys, "value", F.col("cum_rc").alias("ref_le"), F.col("total_rc").alias("ref_n")
    )
    # Reference count at exactly the value gives the left limit F_ref(x−).
    at_points = at_points.join(ref_counts, ref_keys + ["value"], "left").withColumn(
        "ref_lt", F.col("ref_le") - F.coalesce(F.col("rc"), F.lit(0))
    )
    grp_ranked = running_totals(grp_counts, all_keys, ["value"], ["gc"])
    pts = grp_ranked.join(at_points, all_keys + ["value"], "inner")
    n = F.col("ref_n").cast("decimal(38,0)")
    m = F.col("total_gc").cast("decimal(38,0)")
    le = F.col("ref_le").cast("decimal(38,0)")
    lt = F.col("ref_lt").cast("decimal(38,0)")
    g_le = F.col("cum_gc").cast("decimal(38,0)")
    g_lt = (F.col("cum_gc") - F.col("gc")).cast("decimal(38,0)")
    gap = F.greatest(F.abs(le * m - g_le * n), F.abs(lt * m - g_lt * n))
    per_group = pts.groupBy(*all_keys).agg(
        F.max(gap).alias("_gap"),
        F.max("ref_n").alias("reference_rows"),
        F.max("total_gc").alias("sample_rows"),
    )
    ref_stats = ref_counts.groupBy(*ref_keys).agg(
        (F.sum(F.col("value") * F.col("rc")) / F.sum("rc")).alias("reference_mean"), F.sum("rc").alias("_rn")
    )
    grp_means = grp_counts.groupBy(*all_keys).agg((F.sum(F.col("value") * F.col("gc")) / F.sum("gc")).alias("sample_mean"))
    out = grp_means.join(per_group, all_keys, "left").join(ref_stats, ref_keys, "left")
    rn = F.coalesce(F.col("_rn"), F.lit(0))
    sn = F.col("sample_rows")
    d = F.when((rn > 0) & (sn > 0), F.col("_gap").cast("double") / (rn.cast("double") * sn.cast("double")))
    return out.select(
        *all_keys,
        d.alias("ks_stat"),
        ks_pvalue(d, rn, sn).alias("p_value"),
        rn.cast("long").alias("reference_rows"),
        sn.cast("long").alias("sample_rows"),
        "reference_mean",
        "sample_mean",
    )
