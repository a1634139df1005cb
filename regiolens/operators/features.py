"""Leakage-safe daily features and labels for region-level models.

The panel is dense: every linked region times every day between the first
and last linked day.  Its size is regions x days, bounded by the calendar,
not by event volume, so per-region windows over it stay small.  Every
feature of day d uses only days before d; labels are three-state (1 event
day, 0 certified quiet day, NULL unknown) because a day without a record is
not a negative.

Sub-day trailing counts run on events and must survive a region holding a
third of all events: events are first reduced to (region, instant) counts
and the window is partitioned by region *and* time bucket, each bucket
carrying a copy of the preceding bucket as look-back context.

The panel meets counts and certificates in merge joins: both grow with it, yet their files
are so small that Spark would otherwise send all of their rows through the driver to every executor.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiolens.operators.quality import valid_certificates
from regiolens.session import guard

TRAILING_HOURS = (6, 24, 168)
WARMUP_DAYS = 30
HOUR_US = 3_600_000_000


def calendar_features(events: DataFrame) -> DataFrame:
    e = events.where(F.col("started_at").isNotNull())
    return e.select("event_id", F.hour("started_at").cast("int").alias("hour"),
                    F.weekday("started_at").cast("int").alias("weekday"),
                    F.month("started_at").cast("int").alias("month"))


def trailing_event_counts(events: DataFrame, hours: Sequence[int] = TRAILING_HOURS) -> DataFrame:
    """Per event: same-region events in [t - h, t) for each h (NULL region is one group)."""
    e = events.where(F.col("started_at").isNotNull()).select(
        "event_id", "region", F.unix_micros(F.col("started_at").cast("timestamp")).alias("_t"))
    span = max(hours) * HOUR_US
    per_instant = e.groupBy("region", "_t").agg(F.count(F.lit(1)).alias("_n"))
    bucket = F.floor(F.col("_t") / span)
    own = per_instant.withColumn("_b", bucket).withColumn("_ctx", F.lit(False))
    ctx = per_instant.withColumn("_b", bucket + 1).withColumn("_ctx", F.lit(True))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        """Differences of running totals: each instant costs the same, however many lie in its windows."""
        rows = rows.sort_values("_t")
        times, totals = rows["_t"].to_numpy(), np.concatenate([[0], rows["_n"].cumsum()])
        own = rows[~rows["_ctx"]]
        at = own["_t"].to_numpy()
        before = totals[np.searchsorted(times, at)]
        return own[["region", "_t"]].assign(**{
            f"prev_{h}h": before - totals[np.searchsorted(times, at - h * HOUR_US)] for h in hours})

    counted = own.unionByName(ctx).groupBy("region", "_b").applyInPandas(
        count, f"region string, _t bigint, {', '.join(f'prev_{h}h bigint' for h in hours)}")
    ev, ct = e.alias("ev"), counted.alias("ct")
    cond = F.col("ev.region").eqNullSafe(F.col("ct.region")) & (F.col("ev._t") == F.col("ct._t"))
    return ev.join(ct, cond, "inner").select(
        F.col("ev.event_id"), F.col("ev.region"), *[F.col(f"ct.prev_{h}h") for h in hours])


def dense_panel(linked: DataFrame) -> DataFrame:
    """(region, day, event_count) for linked regions x all days between first and last link.

    ``linked`` has one row per event and region with the event's ``started_at``.
    Fails when no dated event is linked.
    """
    counts = (linked.where(F.col("region").isNotNull() & F.col("started_at").isNotNull())
              .groupBy("region", F.to_date("started_at").alias("day")).agg(F.count(F.lit(1)).alias("_n")))
    span = counts.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    # one row even without links, and an outer join, so that the check always runs
    span = span.join(counts.select("region").distinct(), how="left")
    span = guard(span, F.col("first").isNull(), "no linked event: the panel would be empty")
    spine = span.select("region", F.explode(F.sequence("first", "last")).alias("day"))
    return (spine.join(counts.hint("merge"), ["region", "day"], "left")
            .select("region", "day", F.coalesce("_n", F.lit(0)).cast("bigint").alias("event_count")))


def certified_labels(panel: DataFrame, certificates: DataFrame) -> DataFrame:
    ok = valid_certificates(certificates).withColumn("_cert", F.lit(True))
    j = panel.join(ok.hint("merge"), ["region", "day"], "left")
    label = (F.when(F.col("event_count") > 0, F.lit(1))
             .when((F.col("event_count") == 0) & F.coalesce(F.col("_cert"), F.lit(False)), F.lit(0)))
    return j.select("region", "day", "event_count", label.cast("tinyint").alias("label"))


def _day_window():
    return Window.partitionBy("region").orderBy(F.unix_date("day"))


def lagged_daily_counts(panel: DataFrame) -> DataFrame:
    w = _day_window()

    def prev(k: int):
        return F.coalesce(F.sum("event_count").over(w.rangeBetween(-k, -1)), F.lit(0)).cast("bigint")

    return panel.select("region", "day", prev(1).alias("prev_1d"), prev(7).alias("prev_7d"),
                        prev(30).alias("prev_30d"))


def days_since_last_event(panel: DataFrame) -> DataFrame:
    w = _day_window().rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("event_count") > 0, F.col("day"))).over(w)
    return panel.select("region", "day", F.datediff("day", last).cast("int").alias("days_since_last"))


def panel_features(panel: DataFrame, certificates: DataFrame) -> DataFrame:
    """Every panel row with its label, its past-only features and its ``rank`` among the region's days."""
    labelled = certified_labels(panel, certificates)
    w = _day_window()
    return labelled.select(
        "region", "day", "event_count", "label",
        F.weekday("day").cast("int").alias("weekday"), F.month("day").cast("int").alias("month"),
        *[F.coalesce(F.sum("event_count").over(w.rangeBetween(-k, -1)), F.lit(0)).cast("bigint")
          .alias(f"prev_{k}d") for k in (1, 7, 30)],
        F.datediff("day", F.max(F.when(F.col("event_count") > 0, F.col("day")))
                   .over(w.rowsBetween(Window.unboundedPreceding, -1))).cast("int").alias("days_since_last"),
        F.row_number().over(w).alias("rank"))


def training_panel(panel: DataFrame, certificates: DataFrame,
                   warmup_days: int = WARMUP_DAYS) -> DataFrame:
    """Labels and past-only features on the full panel, then warm-up and newest day dropped."""
    newest = panel.select(F.max("day")).scalar()
    return panel_features(panel, certificates).where((F.col("rank") > warmup_days) & (F.col("day") < newest)).drop("rank")
