"""Point-in-time customer features for a modelling snapshot.

Every feature is computed from rows dated on or before the snapshot, aggregated
per customer, and attached to the customer universe by left joins on one key;
the aggregates are hash-partitioned on ``customer_id`` so the chain of joins
shuffles each input once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise import config
from churnwise.functions import time as T
from churnwise.functions.stats import safe_ratio
from churnwise.operators.ranks import exact_percentiles
from churnwise.operators.sessions import assign_sessions, clean_events


def _day_after(snapshot: _dt.date, days: int = 1) -> Column:
    return T.midnight(snapshot + _dt.timedelta(days=days))


def rfm_aggregates(orders: DataFrame, snapshot: _dt.date = config.DEFAULT_SNAPSHOT, days: int = 180) -> DataFrame:
    """Per customer with orders up to the snapshot: last order date and the window aggregates."""
    snap = F.lit(snapshot)
    upto = orders.where((F.col("order_date") <= snap) & F.col("customer_id").isNotNull())
    inw = F.col("order_date") > F.date_sub(snap, days)
    return upto.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count_if(inw).alias("frequency_180d"),
        F.sum(F.when(inw, F.col("gross_amount"))).alias("_money"),
        F.avg(F.when(inw, F.col("returned").cast("double"))).alias("return_rate_180d"),
        F.avg(F.when(inw, F.col("discount_pct"))).alias("avg_discount_pct_180d"),
        F.avg(F.when(inw, F.col("rating").cast("double"))).alias("avg_rating_180d"),
        F.count_distinct(F.when(inw, F.col("category"))).alias("category_diversity_180d"),
    )


def rfm_columns(snapshot: _dt.date = config.DEFAULT_SNAPSHOT) -> list:
    """Final RFM columns (with defaults) over a customer frame left-joined to :func:`rfm_aggregates`."""
    return [
        F.coalesce(F.datediff(F.lit(snapshot), F.col("_last")), F.lit(config.NO_ORDER_RECENCY)).cast("int")
        .alias("recency_days"),
        F.coalesce(F.col("frequency_180d"), F.lit(0)).cast("long").alias("frequency_180d"),
        F.coalesce(F.col("_money"), F.lit(0.0)).alias("monetary_180d"),
        F.col("return_rate_180d"),
        F.col("avg_discount_pct_180d"),
        F.col("avg_rating_180d"),
        F.coalesce(F.col("category_diversity_180d"), F.lit(0)).cast("long").alias("category_diversity_180d"),
    ]


def rfm_features(customers: DataFrame, orders: DataFrame, snapshot: _dt.date = config.DEFAULT_SNAPSHOT,
                 days: int = 180) -> DataFrame:
    """Recency and, over ``(snapshot − days, snapshot]``, frequency, spend, return rate, discount, rating, categories."""
    j = customers.select("customer_id").join(rfm_aggregates(orders, snapshot, days), "customer_id", "left")
    return j.select("customer_id", *rfm_columns(snapshot))


def support_aggregates(tickets: DataFrame, snapshot: _dt.date = config.DEFAULT_SNAPSHOT, days: int = 90) -> DataFrame:
    snap = F.lit(snapshot)
    win = tickets.where((F.col("ticket_date") <= snap) & (F.col("ticket_date") > F.date_sub(snap, days)))
    return win.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("ticket_count_90d"),
        F.count_if(F.col("sentiment_score") < 0).alias("_neg"),
        F.count(F.col("sentiment_score")).alias("_known"),
        F.avg("resolution_hours").alias("_res"),
    )


def support_columns() -> list:
    return [
        F.coalesce(F.col("ticket_count_90d"), F.lit(0)).cast("long").alias("ticket_count_90d"),
        safe_ratio(F.col("_neg"), F.col("_known")).alias("negative_ticket_rate_90d"),
        F.coalesce(F.col("_res"), F.lit(0.0)).alias("avg_resolution_hours_90d"),
    ]


def support_features(customers: DataFrame, tickets: DataFrame, snapshot: _dt.date = config.DEFAULT_SNAPSHOT,
                     days: int = 90) -> DataFrame:
    """Over ``(snapshot − days, snapshot]``: ticket count, negative-sentiment share, mean resolution hours."""
    j = customers.select("customer_id").join(support_aggregates(tickets, snapshot, days), "customer_id", "left")
    return j.select("customer_id", *support_columns())


WEB_COUNTS = {
    "product_views_30d": "product_view",
    "cart_adds_30d": "cart_add",
    "wishlist_adds_30d": "wishlist_add",
    "email_opens_30d": "email_open",
    "campaign_clicks_30d": "campaign_click",
}
WEB_COLUMNS = ("sessions_30d", "product_views_30d", "cart_adds_30d", "wishlist_adds_30d", "abandoned_carts_30d",
               "email_opens_30d", "campaign_clicks_30d")


def web_aggregates(events: DataFrame, snapshot: _dt.date = config.DEFAULT_SNAPSHOT, days: int = 30) -> DataFrame:
    """Per customer: sessions, activity counts and abandoned carts in the window, and the last visit.

    Events before the end of the snapshot day are de-duplicated once; the window
    slice yields sessions and counts (counts are summed from per-session counts)
    and the whole set yields the last visit.
    """
    end, start = _day_after(snapshot), _day_after(snapshot, 1 - days)
    clean = clean_events(events.where(F.col("event_time") < end))
    tagged = assign_sessions(clean.where(F.col("event_time") >= start))
    t = F.col("event_type")
    kinds = dict(WEB_COUNTS, _purchases="purchase")
    per_session = tagged.groupBy("customer_id", "session_no").agg(
        *[F.count_if(t == kind).alias(name) for name, kind in kinds.items()]
    )
    activity = per_session.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sessions_30d"),
        F.count_if((F.col("cart_adds_30d") > 0) & (F.col("_purchases") == 0)).alias("abandoned_carts_30d"),
        *[F.sum(name).alias(name) for name in WEB_COUNTS],
    )
    last = clean.groupBy("customer_id").agg(F.max("event_time").alias("_last_visit"))
    return last.join(activity, "customer_id", "left")


def web_columns(snapshot: _dt.date = config.DEFAULT_SNAPSHOT) -> list:
    zero = F.lit(0).cast("long")
    return [F.coalesce(F.col(n), zero).alias(n) for n in WEB_COLUMNS] + [
        F.coalesce(F.datediff(F.lit(snapshot), T.utc_date(F.col("_last_visit"))), F.lit(config.NO_ORDER_RECENCY))
        .cast("int")
        .alias("last_visit_days_ago")
    ]


def web_activity(customers: DataFrame, events: DataFrame, snapshot: _dt.date = config.DEFAULT_SNAPSHOT,
                 days: int = 30) -> DataFrame:
    """Sessions, activity counts, abandoned carts and days since last visit over the days ending on the snapshot."""
    j = customers.select("customer_id").join(web_aggregates(events, snapshot, days), "customer_id", "left")
    return j.select("customer_id", *web_columns(snapshot))


def last_intervention(customers: DataFrame, sends: DataFrame, snapshot: _dt.date = config.DEFAULT_SNAPSHOT) -> DataFrame:
    """Latest campaign sent on or before the snapshot (ties to the highest send id) and its cost."""
    before = sends.where(F.col("sent_at") < _day_after(snapshot))
    latest = before.groupBy("customer_id").agg(
        F.max_by(F.struct("campaign_type", "cost"), F.struct("sent_at", "send_id")).alias("_s")
    )
    j = customers.select("customer_id").join(latest, "customer_id", "left")
    return j.select(
        "customer_id",
        F.coalesce(F.col("_s.campaign_type"), F.lit("none")).alias("last_campaign_received"),
        F.coalesce(F.col("_s.cost"), F.lit(0)).cast("int").alias("last_campaign_cost"),
    )


PROFILE_COLUMNS = ("city_tier", "age_group", "acquisition_channel", "loyalty_tier", "preferred_category",
                   "marketing_consent")


def modeling_snapshot(customers: DataFrame, orders: DataFrame, tickets: DataFrame, events: DataFrame,
                      labels: DataFrame, snapshot: _dt.date = config.DEFAULT_SNAPSHOT) -> DataFrame:
    """One wide row per customer: profile, tenure, RFM, support and web features, label and split.

    Each feature family is aggregated per customer and joined to the customer
    universe once; all sides are hash-partitioned on ``customer_id``.
    """
    lab = labels.select("customer_id", F.col("churn_next_60d").cast("int").alias("churn_next_60d"), "split")
    j = (
        customers.join(rfm_aggregates(orders, snapshot), "customer_id", "left")
        .join(support_aggregates(tickets, snapshot), "customer_id", "left")
        .join(web_aggregates(events, snapshot), "customer_id", "left")
        .join(lab, "customer_id", "left")
    )
    return j.select(
        "customer_id", F.lit(snapshot).alias("snapshot_date"), *PROFILE_COLUMNS,
        *rfm_columns(snapshot),
        *support_columns(),
        F.datediff(F.lit(snapshot), F.col("signup_date")).cast("int").alias("days_since_signup"),
        *web_columns(snapshot),
        "churn_next_60d", "split",
    )


def outlier_limit(orders: DataFrame) -> Column:
    """Scalar subquery: amounts above the third quartile plus 1.5 times the quartile range are suspicious."""
    quart = exact_percentiles(orders, [], "gross_amount", [0.25, 0.75], ["q1", "q3"])
    return quart.select(F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).scalar()


def order_quality(orders: DataFrame, customers: DataFrame, snapshot: _dt.date = config.DEFAULT_SNAPSHOT) -> DataFrame:
    """Counts of the known order and customer defects, as one row."""
    c = F.col
    basic = orders.agg(
        F.count(F.lit(1)).alias("rows"),
        # Rows that share an order id are copies of one row.
        (F.count(F.lit(1)) - F.count_distinct("order_id")).alias("repeated_rows"),
        F.count_if(c("order_id").endswith("_DUP")).alias("dup_suffix_rows"),
        F.count_if(c("customer_id").isNull()).alias("null_customer_rows"),
        F.count_if(c("rating").isNull()).alias("missing_rating_rows"),
        F.count_if(c("gross_amount").isNull()).alias("null_amount_rows"),
        F.count_if(c("order_date") > F.lit(snapshot)).alias("post_snapshot_rows"),
    )
    unknown = (
        orders.where(c("customer_id").isNotNull()).groupBy("customer_id").count()
        .join(customers.select("customer_id"), "customer_id", "left_anti")
        .agg(F.coalesce(F.sum("count"), F.lit(0)))
        .scalar()
    )
    outliers = orders.agg(F.count_if(c("gross_amount") > outlier_limit(orders))).scalar()
    missing = customers.agg(F.struct(
        F.count_if(c("loyalty_tier").isNull()).alias("loyalty"), F.count_if(c("skin_type").isNull()).alias("skin_type"),
    )).scalar()
    one = basic.select(
        "*",
        unknown.alias("unknown_customer_rows"),
        outliers.alias("outlier_amount_rows"),
        missing["loyalty"].alias("customers_missing_loyalty"),
        missing["skin_type"].alias("customers_missing_skin_type"),
    )
    return one.select(
        "rows", "dup_suffix_rows", "repeated_rows", "null_customer_rows", "unknown_customer_rows",
        "missing_rating_rows", "null_amount_rows", "outlier_amount_rows", "post_snapshot_rows",
        "customers_missing_loyalty", "customers_missing_skin_type",
    )
