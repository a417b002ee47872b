"""Ranking customers by the effect of a campaign."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.plans import training as pt
from churnwise.sources.tables import read_table

TABLES = ("outcome_events", "customer_profiles", "order_lines", "support_tickets")


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [read_table(spark, f"{data_root}/odd", name) for name in TABLES]


@pytest.fixture(scope="module")
def reacting(spark, tables):
    """Outcomes made up for the test: only customers of the first loyalty tier react to a campaign."""
    outcomes, customers, orders, tickets = tables
    tier = customers.where("loyalty_tier IS NOT NULL").agg(F.min("loyalty_tier")).first()[0]
    reacts = customers.select("customer_id", (F.col("loyalty_tier") == tier).alias("reacts"))
    chance = F.when(F.col("reacts") & ~F.col("is_control"), 90).otherwise(20)
    made_up = outcomes.join(reacts, "customer_id").withColumn("conversion", F.pmod(F.xxhash64("event_id"), F.lit(100)) < chance)
    return tier, made_up.select(outcomes.columns)


def test_customers_who_react_rank_first(spark, tables, reacting, scratch):
    tier, outcomes = reacting
    found = pt.rank_by_uplift(outcomes, *tables[1:], f"{scratch}/targeting").toPandas().sort_values("uplift_rank")
    assert found.uplift_rank.tolist() == list(range(1, tables[1].count() + 1))
    assert found.predicted_uplift.between(-1, 1).all() and found.predicted_uplift.is_monotonic_decreasing
    tiers = tables[1].select("customer_id", "loyalty_tier").toPandas().set_index("customer_id").loyalty_tier
    effect = found.groupby(found.customer_id.map(tiers) == tier).predicted_uplift.mean()
    assert abs(effect[True] - 0.7) < 0.15 and abs(effect[False]) < 0.15, effect
    curve = spark.read.parquet(f"{scratch}/targeting/gain_curve").toPandas().set_index("top_tenths").gain
    assert sorted(curve.index) == list(range(1, 11)) and curve[1] > curve[10]


def test_own_outcomes_and_later_rows_change_nothing(tables, scratch):
    outcomes, customers, orders, tickets = tables
    known = outcomes.where("event_time < '2025-10-01' AND conversion").join(customers, "customer_id", "left_semi")
    own = known.agg(F.min("customer_id")).first()[0]

    def uplift(name, *changed):
        ranked = pt.rank_by_uplift(*changed, f"{scratch}/{name}").toPandas()
        return ranked.set_index("customer_id").predicted_uplift.sort_index()

    first = uplift("first", *tables)
    after = F.lit(dt.date(2025, 9, 30))
    flipped = outcomes.withColumn("conversion", F.when(F.col("customer_id") == own, ~F.col("conversion")).otherwise(F.col("conversion")))
    second = uplift("second", flipped, customers, orders, tickets)
    assert np.isclose(first[own], second[own], atol=1e-9) and not np.allclose(first, second, atol=1e-9)
    third = uplift("third", outcomes.where("event_time < '2025-10-01'"), customers,
                   orders.where(F.col("order_date") <= after), tickets.where(F.col("ticket_date") <= after))
    assert np.allclose(first, third, atol=1e-9)


def test_without_control_events_no_effect_is_known(tables, scratch):
    found = pt.rank_by_uplift(tables[0].where("NOT is_control"), *tables[1:], f"{scratch}/targeting").toPandas()
    assert found.predicted_uplift.isna().all()
    assert found.sort_values("customer_id").uplift_rank.is_monotonic_increasing
