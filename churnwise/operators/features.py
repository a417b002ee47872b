"""Per-customer features from orders and support tickets.

Each input is aggregated to one row per customer *before* any join (joining raw
orders to raw tickets would multiply rows). The aggregations run partial on the
map side, so a customer holding a large share of all rows costs one combined row
per input partition, not a hot reducer. The two aggregates are hash-partitioned
by ``customer_id`` already, so the full outer join reuses that partitioning.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise import config


def _date(value: _dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value)))


def as_of_filter(df: DataFrame, date_col: str, snapshot: _dt.date | str | None) -> DataFrame:
    """Rows dated on or before ``snapshot``; all rows when it is None. Pushed into the scan."""
    if snapshot is None:
        return df
    return df.where(F.col(date_col) <= _date(snapshot))


def order_aggregates(orders: DataFrame, count_col: str | None = None) -> DataFrame:
    """Per customer: order count, spend, mean order value and last order date.

    ``count_col`` None counts rows; otherwise non-null values of that column.
    Rows without a customer are dropped; an all-null amount sums to 0.
    """
    counted = F.count(F.lit(1)) if count_col is None else F.count(F.col(count_col))
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            counted.alias("total_orders"),
            F.coalesce(F.sum("gross_amount"), F.lit(0.0)).alias("total_amount"),
            F.coalesce(F.avg("gross_amount"), F.lit(0.0)).alias("avg_order_value"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def ticket_counts(tickets: DataFrame) -> DataFrame:
    """Ticket rows per customer; rows without a customer are dropped."""
    return (
        tickets.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("support_ticket_count"))
    )


def latest_order_date(orders: DataFrame) -> Column:
    """Scalar subquery: the latest order date over all orders."""
    return orders.agg(F.max("order_date")).scalar()


def recency_days(last_order_date: Column, snapshot: Column) -> Column:
    """Whole days from the last order to the snapshot; 9999 without orders."""
    return F.coalesce(F.datediff(snapshot, last_order_date), F.lit(config.NO_ORDER_RECENCY)).cast("int")


def order_recency(orders: DataFrame, tickets: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Days since each customer's last order, measured to ``as_of`` or to the latest order overall.

    One row per customer present in either input.
    """
    aggs = order_aggregates(orders).select("customer_id", "last_order_date")
    ids = tickets.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    people = aggs.join(ids, "customer_id", "full")
    snapshot = latest_order_date(orders) if as_of is None else _date(as_of)
    people = people.withColumn("snapshot_date", snapshot)
    return people.select(
        "customer_id",
        "last_order_date",
        "snapshot_date",
        recency_days(F.col("last_order_date"), F.col("snapshot_date")).alias("recency_days"),
    )


def _combine(order_aggs: DataFrame, ticket_aggs: DataFrame, recency: Column) -> DataFrame:
    joined = order_aggs.join(ticket_aggs, "customer_id", "full")
    return joined.select(
        "customer_id",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.col("total_amount"), F.lit(0.0)).alias("total_amount"),
        F.coalesce(F.col("avg_order_value"), F.lit(0.0)).alias("avg_order_value"),
        recency.alias("recency_days"),
        F.coalesce(F.col("support_ticket_count"), F.lit(0)).cast("long").alias("support_ticket_count"),
    )


def customer_features(
    orders: DataFrame,
    tickets: DataFrame,
    as_of: _dt.date | str | None = None,
    ids: DataFrame | None = None,
) -> DataFrame:
    """The five model features per customer active in orders or tickets.

    With ``as_of``, only rows dated on or before it count and recency is measured
    to it; without, every row counts and recency is measured to the latest order
    date over all customers (taken before any ``ids`` restriction).
    """
    o = as_of_filter(orders, "order_date", as_of)
    t = as_of_filter(tickets, "ticket_date", as_of)
    order_aggs = order_aggregates(o)
    snapshot = latest_order_date(orders) if as_of is None else _date(as_of)
    features = _combine(order_aggs, ticket_counts(t), recency_days(F.col("last_order_date"), snapshot))
    return restrict_to_cohort(features, ids)


def customer_features_on(wanted: DataFrame, orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """The five model features for each distinct (customer_id, day) of ``wanted``, as known at the end of that day.

    The same values as :func:`customer_features` with ``as_of`` that day, for any number of days in one
    pass: orders and tickets are reduced to one row per customer and day, then summed up over the days.
    Customers without orders or tickets up to the day are left out.
    """
    c, one = F.col, F.lit(1).cast("long")
    days = (
        orders.select("customer_id", c("order_date").alias("day"), one.alias("orders"), "gross_amount")
        .unionByName(tickets.select("customer_id", c("ticket_date").alias("day"), one.alias("tickets")), True)
        .unionByName(wanted.select("customer_id", "day", F.lit(True).alias("wanted")), True)
        .where("customer_id IS NOT NULL AND day IS NOT NULL")
        .groupBy("customer_id", "day")
        .agg(F.sum("orders").alias("orders"), F.sum("gross_amount").alias("amount"), F.count("gross_amount").alias("priced"),
             F.sum("tickets").alias("tickets"), F.max("wanted").alias("wanted"))
    )
    past = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)

    def so_far(name: str) -> Column:
        return F.coalesce(F.sum(name).over(past), F.lit(0))

    known = days.select(
        "customer_id", "day", "wanted",
        so_far("orders").alias("total_orders"),
        so_far("amount").alias("total_amount"),
        so_far("priced").alias("priced"),
        F.max(F.when(c("orders") > 0, c("day"))).over(past).alias("last_order_date"),
        so_far("tickets").alias("support_ticket_count"),
    )
    return known.where("wanted AND total_orders + support_ticket_count > 0").select(
        "customer_id", "day", "total_orders", "total_amount",
        F.coalesce(F.try_divide("total_amount", "priced"), F.lit(0.0)).alias("avg_order_value"),
        recency_days(c("last_order_date"), c("day")).alias("recency_days"),
        "support_ticket_count",
    )


def labelled_features_on(days: Sequence[_dt.date], orders: DataFrame, tickets: DataFrame,
                         horizon_days: int = config.LABEL_HORIZON_DAYS) -> DataFrame:
    """Features of every active customer on each of ``days``, and ``label``: 1 without an order in the horizon after it."""
    all_days = F.array(*[F.lit(d) for d in days])
    people = orders.select("customer_id").union(tickets.select("customer_id")).distinct()
    features = customer_features_on(people.select("customer_id", F.explode(all_days).alias("day")), orders, tickets)
    bought = F.col("order_date")
    before = F.filter(all_days, lambda d: (bought > d) & (bought <= F.date_add(d, horizon_days)))
    kept = orders.select("customer_id", F.explode(before).alias("day")).distinct().withColumn("_kept", F.lit(0))
    return features.join(kept, ["customer_id", "day"], "left").select(
        *features.columns, F.coalesce("_kept", F.lit(1)).alias("label"))


def training_features(orders: DataFrame | None, tickets: DataFrame | None) -> DataFrame:
    """Order and ticket aggregates over all history; recency is fixed at 0.

    Either input may be absent (None); its features are then 0.
    """
    if orders is None and tickets is None:
        raise ValueError("training features need orders or tickets")
    if orders is None:
        t = ticket_counts(tickets)
        order_aggs = t.select("customer_id").where(F.lit(False)).select(
            "customer_id",
            F.lit(0).cast("long").alias("total_orders"),
            F.lit(0.0).alias("total_amount"),
            F.lit(0.0).alias("avg_order_value"),
        )
        return _combine(order_aggs, t, F.lit(0))
    order_aggs = order_aggregates(orders).drop("last_order_date")
    if tickets is None:
        t = order_aggs.select("customer_id").where(F.lit(False)).withColumn("support_ticket_count", F.lit(0).cast("long"))
    else:
        t = ticket_counts(tickets)
    return _combine(order_aggs, t, F.lit(0))


def restrict_to_cohort(features: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Feature rows whose customer is in ``ids`` (a semi join); all rows without ids."""
    if ids is None:
        return features
    return features.join(ids.select("customer_id").distinct(), "customer_id", "left_semi")


def training_set(labels: DataFrame, features: DataFrame, min_rows: int = config.MIN_TRAINING_ROWS) -> DataFrame:
    """Labels left join features; every null becomes 0. Fails below ``min_rows`` labelled rows."""
    if labels.limit(min_rows).count() < min_rows:
        raise ValueError(f"training set needs at least {min_rows} labelled rows")
    joined = labels.join(features, "customer_id", "left")
    return joined.select(
        "customer_id",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.col("total_amount"), F.lit(0.0)).alias("total_amount"),
        F.coalesce(F.col("avg_order_value"), F.lit(0.0)).alias("avg_order_value"),
        F.coalesce(F.col("recency_days"), F.lit(0)).cast("int").alias("recency_days"),
        F.coalesce(F.col("support_ticket_count"), F.lit(0)).cast("long").alias("support_ticket_count"),
        F.coalesce(F.col("churn_next_60d"), F.lit(0)).cast("int").alias("label"),
        "split",
    )


BASELINE_SPLITS = ("train",)
RECENT_SPLITS = ("validation", "test")


def cohort_ids(
    labels: DataFrame,
    baseline_splits: Sequence[str] = BASELINE_SPLITS,
    recent_splits: Sequence[str] = RECENT_SPLITS,
) -> DataFrame:
    """Distinct ``(customer_id, cohort)``: 'baseline' for training splits, 'recent' for the others listed."""
    cohort = (
        F.when(F.col("split").isin(*baseline_splits), F.lit("baseline"))
        .when(F.col("split").isin(*recent_splits), F.lit("recent"))
    )
    return (
        labels.where(F.col("customer_id").isNotNull())
        .select("customer_id", cohort.alias("cohort"))
        .where(F.col("cohort").isNotNull())
        .distinct()
    )


def cohort_features(features: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Feature rows tagged with each cohort their customer belongs to (inner join)."""
    return cohorts.join(features, "customer_id", "inner").select("cohort", *features.columns)


def drift_cohort_features(orders: DataFrame, tickets: DataFrame, labels: DataFrame) -> DataFrame:
    """Features over all history, built once, for the baseline and recent cohorts."""
    return cohort_features(customer_features(orders, tickets), cohort_ids(labels))


def churn_labels_from_orders(
    customers: DataFrame,
    orders: DataFrame,
    snapshot: _dt.date | str = config.DEFAULT_SNAPSHOT,
    horizon_days: int = config.LABEL_HORIZON_DAYS,
) -> DataFrame:
    """1 when the customer has no order in ``(snapshot, snapshot + horizon]``, else 0."""
    start = _date(snapshot)
    active = (
        orders.where((F.col("order_date") > start) & (F.col("order_date") <= F.date_add(start, horizon_days)))
        .where(F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .withColumn("_active", F.lit(True))
    )
    return customers.select("customer_id").join(active, "customer_id", "left").select(
        "customer_id", F.when(F.col("_active"), F.lit(0)).otherwise(F.lit(1)).cast("int").alias("churn_next_60d")
    )


def resolve_roles(
    columns: Sequence[str],
    customer: str | None = None,
    amount: str | None = None,
    label: str | None = None,
) -> dict[str, str | None]:
    """Column roles by name: explicit names win, else the first lower-cased match, else a fallback.

    customer: contains 'customer' and 'id', else the first column. amount: contains
    'amount', 'price' or 'total', else none. label: contains 'churn' or 'label',
    else the last column.
    """
    lowered = [(c, c.lower()) for c in columns]

    def first(pred, fallback):
        return next((c for c, low in lowered if pred(low)), fallback)

    return {
        "customer": customer or first(lambda s: "customer" in s and "id" in s, columns[0] if columns else None),
        "amount": amount or first(lambda s: any(k in s for k in ("amount", "price", "total")), None),
        "label": label or first(lambda s: "churn" in s or "label" in s, columns[-1] if columns else None),
    }


def select_roles(df: DataFrame, customer: str | None = None, amount: str | None = None, label: str | None = None) -> DataFrame:
    """Only the resolved role columns, renamed to ``label``, ``gross_amount`` and ``customer_id``.

    A column that plays two roles takes the later name of these. ``split`` stays where there is one.
    """
    roles = resolve_roles(df.columns, customer, amount, label)
    renames = {roles["label"]: "label"}
    if roles["amount"]:
        renames[roles["amount"]] = "gross_amount"
    renames[roles["customer"]] = "customer_id"
    df = df.select(*[c for c in df.columns if c in renames or c == "split"])
    return df.withColumnsRenamed({k: v for k, v in renames.items() if k != v})
