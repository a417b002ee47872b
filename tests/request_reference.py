"""Plain-Python statement of the request validation and scoring rules, for brute-force checks."""

from __future__ import annotations

import json
import math
import re

FEATURES = ("total_orders", "total_amount", "avg_order_value", "recency_days", "support_ticket_count")
COUNTS = ("total_orders", "support_ticket_count")
DEFAULTS = {"total_orders": 0, "total_amount": 0.0, "avg_order_value": 0.0, "recency_days": 9999.0,
            "support_ticket_count": 0}
WEIGHTS = {"total_orders": -0.15, "total_amount": -1e-7, "avg_order_value": 1e-6, "recency_days": 0.003,
           "support_ticket_count": 0.25}


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _whole(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return True
    if isinstance(v, float):
        return math.isfinite(v) and v.is_integer()
    return isinstance(v, str) and re.fullmatch(r"[0-9]+", v) is not None


def feature_record(rec: dict):
    errors = []
    if not isinstance(rec.get("customer_id"), str):
        errors.append("customer_id")
    typed = {}
    for f in FEATURES:
        if f not in rec:
            typed[f] = DEFAULTS[f]
            continue
        v = rec[f]
        if v is None:
            typed[f] = None
            continue
        if f in COUNTS:
            ok = _whole(v)
            value = None if not ok else int(float(v)) if isinstance(v, float) else int(v)
        else:
            ok = _is_number(v)
            value = float(v) if ok else None
        if not ok or value < 0:
            errors.append(f)
        typed[f] = value
    cid = rec.get("customer_id") if isinstance(rec.get("customer_id"), str) else None
    if errors:
        typed = {f: None for f in FEATURES}
    return cid, not errors, errors, typed


def parse(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def feature_records(request_id, path, body):
    """Rows (request_id, position, customer_id, is_valid, errors, typed) of one request."""
    v = parse(body)
    if path == "/predict":
        recs = [v] if isinstance(v, dict) else None
    else:
        recs = v if isinstance(v, list) and all(isinstance(r, dict) for r in v) else None
    if recs is None:
        return [(request_id, None, None, False, ["body"], {f: None for f in FEATURES})]
    out = []
    for i, r in enumerate(recs):
        cid, ok, errs, typed = feature_record(r)
        out.append((request_id, i, cid, ok, errs, typed))
    return out


def probability(typed):
    z = 0.3 + sum(WEIGHTS[f] * (typed[f] or 0) for f in FEATURES)
    return 1.0 / (1.0 + math.exp(-z))


def reasons(typed, cls):
    out = []
    if typed["recency_days"] is not None and typed["recency_days"] > 180:
        out.append("Long time since last purchase")
    if typed["total_orders"] is not None and typed["total_orders"] <= 1:
        out.append("Low purchase frequency")
    if typed["support_ticket_count"] is not None and typed["support_ticket_count"] > 2:
        out.append("Multiple support tickets")
    if not out:
        return "Model indicates elevated churn risk" if cls == 1 else "No immediate risk signals"
    return "; ".join(out)


def tier(p):
    return "high" if p >= 0.7 else "medium" if p >= 0.4 else "low"


OUTCOME_FIELDS = ("customer_id", "campaign_id", "interaction_count", "conversion", "revenue_retention",
                  "churn_lift", "risk_level")


def outcome_record(request_id, body):
    v = parse(body)
    if not isinstance(v, dict):
        return (request_id, None, None, None, None, None, None, None, False, ["body"])
    errs = []
    for f in ("customer_id", "campaign_id"):
        if v.get(f) is not None and not isinstance(v[f], str):
            errs.append(f)
    ic = v.get("interaction_count")
    if ic is not None and (not _whole(ic) or int(float(ic)) < 0):
        errs.append("interaction_count")
    if "conversion" in v and not isinstance(v["conversion"], bool):
        errs.append("conversion")
    rr = v.get("revenue_retention")
    if rr is not None and (not _is_number(rr) or rr < 0):
        errs.append("revenue_retention")
    cl = v.get("churn_lift")
    if cl is not None and not _is_number(cl):
        errs.append("churn_lift")
    if v.get("risk_level") is not None and not isinstance(v["risk_level"], str):
        errs.append("risk_level")
    if errs:
        return (request_id, None, None, None, None, None, None, None, False, errs)
    return (request_id, v.get("customer_id"), v.get("campaign_id"),
            None if ic is None else int(float(ic)), v.get("conversion", False),
            None if rr is None else float(rr), None if cl is None else float(cl), v.get("risk_level"), True, [])
