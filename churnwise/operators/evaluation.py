"""Binary classification quality: confusion metrics, exact ROC AUC, average precision, per-class report.

ROC AUC and average precision are rank statistics. Scores are collapsed to
label counts per distinct score and ranked with bucketed running totals, so the
exact values are computed without sorting all scores in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.stats import safe_ratio
from churnwise.operators.ranks import running_totals


def confusion_metrics(scored: DataFrame, label: str = "label", prediction: str = "predicted_class") -> DataFrame:
    """One row: tp, fp, fn, tn, accuracy, precision, recall and f1_score of class 1 (zero denominators give 0)."""
    y, p = F.col(label), F.col(prediction)
    counts = scored.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        "tp", "fp", "fn", "tn",
        safe_ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1_score"),
    )


def _score_counts(scored: DataFrame, keys: Sequence[str], label: str, score: str) -> DataFrame:
    return (
        scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(*keys, F.col(score).alias("_s"))
        .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    )


def rank_metrics(
    scored: DataFrame, keys: Sequence[str] = (), label: str = "label", score: str = "churn_probability"
) -> DataFrame:
    """Per ``keys``: positives, negatives, exact ROC AUC (ties ½) and step-wise average precision.

    AUC = Σ pos·(negatives below + ½·negatives tied) / (P·N), null when a class is
    missing. AP = Σ_k (R_k − R_{k−1})·P_k over descending distinct thresholds,
    null without positives.
    """
    keys = list(keys)
    counts = _score_counts(scored, keys, label, score)
    ranked = running_totals(counts, keys, ["_s"], ["pos", "neg"])
    neg_below = F.col("cum_neg") - F.col("neg")
    tp_at = F.col("total_pos") - F.col("cum_pos") + F.col("pos")  # positives scoring >= this threshold
    fp_at = F.col("total_neg") - F.col("cum_neg") + F.col("neg")
    terms = ranked.select(
        *keys,
        "total_pos",
        "total_neg",
        (F.col("pos").cast("double") * (neg_below.cast("double") + F.col("neg").cast("double") / 2.0)).alias("_auc"),
        (F.col("pos").cast("double") * tp_at.cast("double") / (tp_at + fp_at).cast("double")).alias("_ap"),
    )
    agg = [
        F.max("total_pos").alias("positives"),
        F.max("total_neg").alias("negatives"),
        F.sum("_auc").alias("_auc"),
        F.sum("_ap").alias("_ap"),
    ]
    per_key = terms.groupBy(*keys).agg(*agg) if keys else terms.agg(*agg)
    pos, neg = F.coalesce(F.col("positives"), F.lit(0)), F.coalesce(F.col("negatives"), F.lit(0))
    return per_key.select(
        *keys,
        pos.cast("long").alias("positives"),
        neg.cast("long").alias("negatives"),
        F.when((pos > 0) & (neg > 0), F.col("_auc") / (pos.cast("double") * neg.cast("double"))).alias("roc_auc"),
        F.when(pos > 0, F.col("_ap") / pos.cast("double")).alias("average_precision"),
    )


def best_f1_threshold(scored: DataFrame, keys: Sequence[str], label: str = "label", score: str = "churn_probability") -> DataFrame:
    """Per ``keys``: the score at or above which predicting class 1 gives the highest F1 (the highest such score on a tie)."""
    ranked = running_totals(_score_counts(scored, keys, label, score), keys, ["_s"], ["pos", "neg"])
    tp = F.col("total_pos") - F.col("cum_pos") + F.col("pos")
    fp = F.col("total_neg") - F.col("cum_neg") + F.col("neg")
    f1 = 2 * tp / (tp + fp + F.col("total_pos"))
    return ranked.groupBy(*keys).agg(F.max_by("_s", F.struct(f1, "_s")).alias("threshold"))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "churn_probability") -> DataFrame:
    """One row: positives, negatives, roc_auc."""
    return rank_metrics(scored, (), label, score).select("positives", "negatives", "roc_auc")


def pr_auc(scored: DataFrame, label: str = "label", score: str = "churn_probability") -> DataFrame:
    """One row: positives, average_precision."""
    return rank_metrics(scored, (), label, score).select("positives", "average_precision")


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "predicted_class") -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg' with precision, recall, f1_score, support."""
    y, p = F.col(label), F.col(prediction)
    c = scored.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))

    def cls_row(name, t_pos, f_pos, f_neg, support):
        prec = safe_ratio(t_pos, t_pos + f_pos)
        rec = safe_ratio(t_pos, t_pos + f_neg)
        f1 = safe_ratio(F.lit(2) * t_pos, F.lit(2) * t_pos + f_pos + f_neg)
        return F.struct(F.lit(name).alias("row_label"), prec.alias("precision"), rec.alias("recall"),
                        f1.alias("f1_score"), support.cast("long").alias("support"))

    one = cls_row("1", tp, fp, fn, tp + fn)
    zero = cls_row("0", tn, fn, fp, tn + fp)
    total = (tp + fp + fn + tn).cast("long")
    acc = F.struct(F.lit("accuracy").alias("row_label"), F.lit(None).cast("double").alias("precision"),
                   F.lit(None).cast("double").alias("recall"), safe_ratio(tp + tn, total).alias("f1_score"),
                   total.alias("support"))

    def avg_row(name, w0, w1):
        den = w0 + w1

        def mean(field):
            return safe_ratio(zero[field] * w0 + one[field] * w1, den)

        return F.struct(F.lit(name).alias("row_label"), mean("precision").alias("precision"),
                        mean("recall").alias("recall"), mean("f1_score").alias("f1_score"), total.alias("support"))

    macro = avg_row("macro avg", F.lit(1.0), F.lit(1.0))
    weighted = avg_row("weighted avg", zero["support"].cast("double"), one["support"].cast("double"))
    rows = c.select(F.explode(F.array(zero, one, acc, macro, weighted)).alias("r"))
    return rows.select("r.*")
