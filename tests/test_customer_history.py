"""Activity counts from summaries, waits between orders, and the feature table that grows by deliveries."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from churnwise.operators import refresh, visitors, waits
from churnwise.plans import customer_history as ch
from churnwise.plans.reference_sql import load
from churnwise.sources import versions
from tests.compare import assert_same, duckdb_result


@pytest.fixture(params=["sf0.01", "odd"])
def src(request, data_root):
    return os.path.join(data_root, request.param)


def _assert_close(got, exact):
    found = {(r.period, str(r.period_start), r.channel): r.active_customers for r in got.collect()}
    expected = {(r.period, str(r.period_start)[:10], r.channel): r.active_customers for r in exact.itertuples()}
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in expected.items())


def test_active_customers_are_close(spark, src):
    _assert_close(ch.active_customers_by_period(spark, src), duckdb_result(src, load("active_customers_exact")))


def test_late_events_join_stored_summaries(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    events, customers = (spark.read.parquet(os.path.join(src, f"{t}.parquet")) for t in ("web_events", "customer_profiles"))
    late = F.col("event_id") % 5 == 0
    early, rest = (visitors.visitor_sketches(events.where(x), customers) for x in (~late, late))
    exact = duckdb_result(src, load("active_customers_exact"))
    _assert_close(visitors.active_customers(early.union(rest).union(rest)), exact)  # the late ones came twice


def test_waiting_curves(spark, src):
    assert_same(ch.time_to_next_order(spark, src), duckdb_result(src, load("time_to_next_order")))


def test_chance_follows_from_the_wait_so_far(spark):
    day = dt.date(2025, 1, 1)
    after = lambda n: day + dt.timedelta(days=n)
    orders = spark.createDataFrame(
        [("a", after(0)), ("a", after(10)), ("a", after(10)), ("b", after(0)), ("b", after(40)), ("c", after(70)), ("c", after(200)),
         (None, after(3))], "customer_id string, order_date date")
    customers = spark.createDataFrame([("a", None), ("b", None), ("c", "Gold")], "customer_id string, loyalty_tier string")
    found = waits.order_waits(orders, customers, after(100))
    curves = waits.waiting_curves(found)
    # Waits of tier 'none': 10 and 40 days that ended, 90 (a) and 60 (b) that go on.
    assert [(r.days, r.at_risk, r.reorders, r.still_waiting) for r in curves.orderBy("days").collect()] == [
        (10, 4, 1, 0.75), (40, 3, 1, pytest.approx(0.5))]
    chance = {r.customer_id: (r.days_waiting, r.reorder_chance) for r in waits.reorder_chances(found, curves, 60).collect()}
    assert chance == {"a": (90, 0), "b": (60, 0), "c": (30, 0)}
    short = waits.reorder_chances(waits.order_waits(orders, customers, after(25)), curves, 60)
    assert {r.customer_id: r.reorder_chance for r in short.collect()} == {"a": pytest.approx(1 / 3), "b": pytest.approx(1 / 3)}


def test_refreshed_features_equal_a_rebuild(spark, src):
    assert_same(ch.customer_features_refresh(spark, src), duckdb_result(src, load("customer_features_refresh")))


def test_deliveries_apply_once_and_whole(spark, scratch):
    path, days = f"{scratch}/table", [dt.date(2025, 1, d) for d in (1, 8, 15)]
    orders = spark.createDataFrame(
        [(0, "a", 10.0, days[0]), (0, "a", None, days[0]), (1, "a", 5.0, days[1]), (1, "b", None, days[1]), (2, "b", 2.0, days[0])],
        "delivery int, customer_id string, gross_amount double, order_date date")
    tickets = spark.createDataFrame([(0, "c"), (2, "a"), (2, None)], "delivery int, customer_id string")
    changes = refresh.delivery_changes(orders, tickets)
    apply = lambda n: refresh.apply_delivery(spark, path, n, changes.where(F.col("delivery") == n), days[n])
    assert versions.latest_version(spark, path) is None
    apply(0)
    reader = refresh.refreshed_features(spark, path)
    os.makedirs(f"{path}/00000001-stopped")  # files of an update that never ended
    assert versions.latest_version(spark, path) == 0
    apply(1)
    apply(1)
    apply(0)
    apply(2)
    got = sorted(map(tuple, refresh.refreshed_features(spark, path).collect()))
    assert got == [
        ("a", 3, 15.0, 7.5, 1, days[1], days[2]), ("b", 2, 2.0, 2.0, 0, days[1], days[2]), ("c", 0, 0.0, 0.0, 1, None, days[0])]
    assert sorted(r.customer_id for r in reader.collect()) == ["a", "c"]  # still its own version
