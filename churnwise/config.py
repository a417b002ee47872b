"""Names, defaults and thresholds shared by the operators."""

from __future__ import annotations

import datetime as _dt

# The five model features, in model order.
FEATURES = (
    "total_orders",
    "total_amount",
    "avg_order_value",
    "recency_days",
    "support_ticket_count",
)

# Count-valued features (whole numbers in validated records).
COUNT_FEATURES = ("total_orders", "support_ticket_count")

# Value a feature takes when a scoring record omits it.
FEATURE_DEFAULTS = {
    "total_orders": 0,
    "total_amount": 0.0,
    "avg_order_value": 0.0,
    "recency_days": 9999.0,
    "support_ticket_count": 0,
}

# Recency of a customer without any order.
NO_ORDER_RECENCY = 9999

# Default snapshot of the retail tables and the churn-label horizon in days.
DEFAULT_SNAPSHOT = _dt.date(2025, 9, 30)
LABEL_HORIZON_DAYS = 60

# Decision thresholds on the churn probability.
CLASS_THRESHOLD = 0.5
HIGH_RISK = 0.7
MEDIUM_RISK = 0.4

# Reason texts of the explanation, in output order, and the two fallbacks.
REASON_RECENCY = "Long time since last purchase"
REASON_FREQUENCY = "Low purchase frequency"
REASON_TICKETS = "Multiple support tickets"
REASON_MODEL_RISK = "Model indicates elevated churn risk"
REASON_NONE = "No immediate risk signals"

# Rule limits behind the reasons.
RECENCY_REASON_DAYS = 180
FREQUENCY_REASON_ORDERS = 1
TICKET_REASON_COUNT = 2

# Fixed scoring model on raw features: intercept and one weight per feature.
FIXED_MODEL_INTERCEPT = 0.3
FIXED_MODEL_WEIGHTS = {
    "total_orders": -0.15,
    "total_amount": -1e-7,
    "avg_order_value": 1e-6,
    "recency_days": 0.003,
    "support_ticket_count": 0.25,
}

# Latency histogram bucket bounds in milliseconds (upper-inclusive buckets),
# the default explicit-bucket boundaries of the OpenTelemetry SDK.
LATENCY_BOUNDS_MS = (0, 5, 10, 25, 50, 75, 100, 250, 500, 750, 1000, 2500, 5000, 7500, 10000)

# Monitoring rules.
DRIFT_KS_ALERT = 0.2
DRIFT_MEAN_ALERT = 0.2
ERROR_5XX_ALERT = 0.01
P95_LATENCY_ALERT_MS = 500.0
LABEL_SHIFT_ALERT = 0.1
METRIC_DROP_ALERT = 0.05
DRIFT_PERSIST_WEEKS = 3

# Training defaults.
SPLIT_SEED = 42
TEST_FRACTION = 0.2
MIN_TRAINING_ROWS = 20
INVERSE_REGULARIZATION = 1.0
