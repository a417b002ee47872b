"""Statistical expressions evaluated inside Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ks_pvalue(d: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Asymptotic two-sided two-sample Kolmogorov–Smirnov p-value with a small-sample correction.

    With ``e = n·m/(n+m)``, ``s = √e·D`` and ``λ = s + 1/(6√e) + (s − 1)/(4e)``
    (Vrbik 2018), ``p = 2·Σ_{k=1..terms} (−1)^(k−1)·exp(−2k²λ²)`` clamped to
    [0, 1], and 1 when ``λ < 0.2``. Null when a side is empty.
    """
    e = (n.cast("double") * m.cast("double")) / (n + m).cast("double")
    s = F.sqrt(e) * d
    lam = s + F.lit(1.0) / (F.lit(6.0) * F.sqrt(e)) + (s - F.lit(1.0)) / (F.lit(4.0) * e)
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, k: acc
        + F.when(k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.exp(F.lit(-2.0) * (k * k).cast("double") * lam * lam),
    )
    p = F.least(F.greatest(F.lit(2.0) * series, F.lit(0.0)), F.lit(1.0))
    return F.when((n == 0) | (m == 0) | n.isNull() | m.isNull() | d.isNull(), F.lit(None).cast("double")).when(
        lam < F.lit(0.2), F.lit(1.0)
    ).otherwise(p)


def safe_ratio(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    """``num / den`` with ``zero`` (default 0) when the denominator is 0 or null."""
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    return ratio if zero is None else F.coalesce(ratio, F.lit(zero))
