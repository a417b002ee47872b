"""What customers do in the two days after a campaign was sent to them, for tables and streams alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_HOURS = 48
LATENESS_HOURS = 72
_DAY = 86_400_000_000  # in microseconds


def _once(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One of the rows that agree in ``keys``. On a stream, copies share their event time, so ids expire with it."""
    return rows.dropDuplicatesWithinWatermark(keys) if rows.isStreaming else rows.dropDuplicates(keys)


def _day(time: str):
    return F.floor(F.unix_micros(time) / _DAY)


def campaign_responses(sends: DataFrame, events: DataFrame, hours: int = RESPONSE_HOURS,
                       lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Each send with its opens and clicks, the first of them, and its customer's purchases within ``hours``.

    Events that arrived more than ``lateness_hours`` after they happened are dropped. Both sides meet
    per customer and day, which spreads a customer with very many events over all days. On streams the
    join keeps sends and events only as long as the other side can still match, and a send is returned
    once its time and the allowance have passed.
    """
    kind = F.lower(F.trim(F.col("event_type")))
    used = events.where(F.col("customer_id").isNotNull() & kind.isin("email_open", "campaign_click", "purchase")).where(
        F.col("ingested_at") <= F.col("event_time") + F.expr(f"INTERVAL {lateness_hours} HOURS"))
    sends = sends.select("send_id", "customer_id", "campaign_id", "sent_at")
    if events.isStreaming:
        used = used.withWatermark("event_time", f"{lateness_hours} hours")
        sends = sends.withWatermark("sent_at", "1 hour")
    used = _once(used, [c for c in events.columns if c != "ingested_at"]).select(
        F.col("customer_id").alias("visitor"), F.col("campaign_id").alias("event_campaign"), kind.alias("kind"),
        "event_time", _day("event_time").alias("event_day"))
    days = -(-hours // 24) + 1
    spread = _once(sends, ["send_id"]).withColumn("day", F.explode(F.sequence(_day("sent_at"), _day("sent_at") + days - 1)))
    met = spread.join(used, F.expr(f"""
        customer_id = visitor AND day = event_day
        AND event_time >= sent_at AND event_time <= sent_at + INTERVAL {hours} HOURS"""), "left")
    own = F.col("event_campaign") == F.col("campaign_id")
    opened, clicked = own & (F.col("kind") == "email_open"), own & (F.col("kind") == "campaign_click")
    return met.groupBy("send_id", "customer_id", "campaign_id", "sent_at").agg(
        F.count_if(opened).alias("opens"), F.count_if(clicked).alias("clicks"),
        F.min(F.when(opened | clicked, F.col("event_time"))).alias("first_response_at"),
        F.count_if(F.col("kind") == "purchase").alias("purchases"))
