"""Whether an air alert was running when an event began, and for how long.

Alerts are context: they never add events, and days that the alert source does not cover stay unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _merged(spans: DataFrame, *within: Column | str) -> DataFrame:
    """Join spans of a region that overlap or touch, apart for each value of ``within``."""
    earlier = Window.partitionBy("region", *within).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("region", *within).orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    fresh = F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(True))
    parts = spans.withColumn("fresh", fresh.cast("int")).withColumn("part", F.sum("fresh").over(upto))
    return parts.groupBy("region", *within, "part").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("part")


def continuous_alerts(alerts: DataFrame) -> DataFrame:
    """Spans (region, start, end) in which an alert ran without a break.

    ``alerts`` has ``region``, ``started_at`` and ``minutes``; one with no or 0 minutes never ran.  Alerts are merged
    within each month first, in as many tasks as there are regions and months; the few spans left are then
    merged across months.
    """
    spans = alerts.where("minutes > 0").select(
        "region", F.col("started_at").alias("start"),
        F.timestamp_micros(F.unix_micros("started_at") + F.round(F.col("minutes") * 60_000_000).cast("long")).alias("end"))
    return _merged(_merged(spans.withColumn("month", F.trunc("start", "month")), "month"))


def warning_times(linked: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per event and linked region: was it alerted, since when, and how many minutes before.

    An alert's start belongs to it, its end does not.  ``alerted`` is NULL for events on days outside the alert
    source's first to last day.
    """
    first, last = (alerts.select(f(F.to_date("started_at"))).scalar() for f in (F.min, F.max))
    spans = continuous_alerts(alerts).withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))))
    events = linked.select("event_id", "region", "started_at", F.to_date("started_at").alias("day")).alias("e")
    running = ((F.col("e.region") == F.col("a.region")) & (F.col("e.day") == F.col("a.day"))
               & (F.col("started_at") >= F.col("start")) & (F.col("started_at") < F.col("end")))
    found = events.join(spans.alias("a"), running, "left")
    covered = F.coalesce(F.col("e.day").between(first, last), F.lit(False))
    return found.select(
        "event_id", "e.region", "started_at", F.when(covered, F.col("start").isNotNull()).alias("alerted"),
        F.when(covered, F.col("start")).alias("alert_started_at"),
        F.when(covered, (F.unix_micros("started_at") - F.unix_micros("start")) / 60_000_000.0).alias("lead_minutes"))
