"""The overview of chosen periods, nationally and for every region, from daily marts.

All marts are small next to the facts they sum up.  Their rows are tagged with the periods that they
fall into and added up in one aggregate, beside a row of zeros for each period and scope.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiolens.functions.categories import CATEGORIES
from regiolens.operators.periods import overlaps

NATIONAL = "national"
SUMS = ("events", "previous_events", *(f"{c}_events" for c in CATEGORIES), "incidents", "uav_incidents", "airstrike_incidents",
        "alerts", "alert_minutes", "cards", "media")


def period_overview(marts: dict[str, DataFrame], cards: DataFrame, periods: Sequence[tuple[date, date]]) -> DataFrame:
    """One row for each period (both ends included) and scope, ``national`` or a region of ``region_universe``.

    ``marts`` holds ``daily_totals``, ``region_daily``, ``incident_daily``, ``interval_daily``, ``source_coverage`` and
    ``region_universe``; ``cards`` is the rolling feed of verified cards, which counts whatever the period.  Events are compared with the
    equally long period just before.  Incident figures are NULL where their source does not overlap the
    period, other figures 0 where nothing matches.
    """
    spans = F.array(*[F.struct(F.lit(a).alias("start_day"), F.lit(b).alias("end_day"),
                               F.lit(a - (b - a) - timedelta(days=1)).alias("previous_day")) for a, b in periods])

    def within(rows: DataFrame, first: str = "start_day") -> DataFrame:
        """The rows of each period, from its ``first`` day on."""
        fits = F.filter(spans, lambda p: (F.col("day") >= p[first]) & (F.col("day") <= p["end_day"]))
        return rows.withColumn("period", F.explode(fits))

    def events(mart: DataFrame, region: Column) -> DataFrame:
        now = F.col("day") >= F.col("period.start_day")
        return within(mart, "previous_day").select(
            "period", region.alias("region"), F.when(~now, F.col("events")).alias("previous_events"),
            *[F.when(now, F.col(c)).alias(c) for c in ("events", *(f"{c}_events" for c in CATEGORIES))])

    everywhere = F.explode(F.array(F.lit(None).cast("string"), F.col("region"))).alias("region")  # NULL: national
    parts = [
        marts["region_universe"].select("region").union(cards.sparkSession.createDataFrame([(None,)], "region string")).select(
            F.explode(spans).alias("period"), "region", F.lit(True).alias("listed")),
        events(marts["daily_totals"], F.lit(None).cast("string")),
        events(marts["region_daily"], F.col("region")),
        within(marts["incident_daily"]).select("period", everywhere, "incidents", "uav_incidents", "airstrike_incidents"),
        within(marts["interval_daily"]).select("period", everywhere, F.col("alert_count").alias("alerts"), "alert_minutes",
                                               F.when(F.col("alert_count") > 0, F.col("day")).alias("alert_day")),
        cards.where("oblast is not null").select(F.col("oblast").alias("region"), "media").union(
            cards.select(F.lit(None).cast("string"), "media")).select(F.explode(spans).alias("period"), "region", "media",
                                                                      F.lit(1).alias("cards")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    found = rows.groupBy("period", "region").agg(
        F.bool_or("listed").alias("listed"), F.count_distinct("alert_day").alias("alert_days"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SUMS]).where("listed")
    seen = marts["source_coverage"].where("source = 'incidents'").first()
    known = overlaps(F.col("period.start_day"), F.col("period.end_day"), F.lit(seen["first_day"]), F.lit(seen["last_day"]))
    days = F.datediff("period.end_day", "period.start_day") + 1
    whole = lambda c: F.col(c).cast("bigint").alias(c)
    return found.select(
        "period.start_day", "period.end_day", F.coalesce("region", F.lit(NATIONAL)).alias("scope"), whole("events"), whole("previous_events"),
        F.when(F.col("previous_events") > 0, 100.0 * (F.col("events") - F.col("previous_events")) / F.col("previous_events")).alias("change_pct"),
        *[whole(f"{c}_events") for c in CATEGORIES],
        *[F.when(known, F.col(c)).cast("bigint").alias(c) for c in ("incidents", "uav_incidents", "airstrike_incidents")],
        whole("alerts"), (F.col("alert_minutes") / 60.0).alias("alert_hours"), whole("alert_days"),
        F.least(F.lit(100.0), 100.0 * F.col("alert_days") / days).alias("alert_day_rate"), whole("cards"), whole("media"))
