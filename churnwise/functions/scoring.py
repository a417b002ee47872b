"""Churn scoring expressions: logit, probability, class, risk tier and reasons."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwise import config


def number(x: Column) -> Column:
    """``x`` as a double, with NaN taken as missing."""
    return F.nanvl(x.cast("double"), F.lit(None).cast("double"))


def linear_score(weights: Mapping[str, float], intercept: float, features: Mapping[str, Column] | None = None) -> Column:
    """``intercept + Σ w_f · x_f`` with nulls taken as 0 (the model never sees a null)."""
    z = F.lit(float(intercept))
    for name, weight in weights.items():
        x = features[name] if features is not None else F.col(name)
        z = z + F.lit(float(weight)) * F.coalesce(number(x), F.lit(0.0))
    return z


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def fixed_model_probability(features: Mapping[str, Column] | None = None) -> Column:
    """Unrounded churn probability of the fixed model on raw features."""
    return sigmoid(linear_score(config.FIXED_MODEL_WEIGHTS, config.FIXED_MODEL_INTERCEPT, features))


def rounded_probability(p: Column, digits: int = 4) -> Column:
    """Probability rounded half-up for display; decisions use the unrounded value."""
    return F.round(p, digits)


def predicted_class(p: Column, threshold: float = config.CLASS_THRESHOLD, inclusive: bool = True) -> Column:
    """Service rule: class 1 when ``p >= threshold``; evaluation rule (inclusive=False): ``p > threshold``."""
    hit = p >= F.lit(threshold) if inclusive else p > F.lit(threshold)
    return F.when(hit, F.lit(1)).otherwise(F.lit(0)).cast("int")


def risk_level(p: Column, high: float = config.HIGH_RISK, medium: float = config.MEDIUM_RISK) -> Column:
    return (
        F.when(p >= F.lit(high), F.lit("high"))
        .when(p >= F.lit(medium), F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def risk_explanation(recency_days: Column, total_orders: Column, support_ticket_count: Column, cls: Column) -> Column:
    """Reasons joined by '; ' in rule order; a null input fires no rule.

    With no rule fired the text depends on the predicted class.
    """
    reasons = F.concat_ws(
        "; ",
        F.when(number(recency_days) > F.lit(config.RECENCY_REASON_DAYS), F.lit(config.REASON_RECENCY)),
        F.when(number(total_orders) <= F.lit(config.FREQUENCY_REASON_ORDERS), F.lit(config.REASON_FREQUENCY)),
        F.when(number(support_ticket_count) > F.lit(config.TICKET_REASON_COUNT), F.lit(config.REASON_TICKETS)),
    )
    fallback = F.when(cls == F.lit(1), F.lit(config.REASON_MODEL_RISK)).otherwise(F.lit(config.REASON_NONE))
    return F.coalesce(F.nullif(reasons, F.lit("")), fallback)
