"""Region-level views across sources: universe, consensus, profiles, index, boards.

Counts from different sources are never added together.  Each evidence
source contributes its *share* per region, and shares are averaged over the
sources that have any data.  Alerts are carried along as context only.
Totals over all regions are single values (scalar subqueries).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Recency index parts and weights: (part, weight).
INDEX_WEIGHTS = (("events_30d", 0.45), ("events_90d", 0.25), ("recency", 0.10), ("alerts_14d", 0.20))
RECENCY_SCALE_DAYS = 30.0
NEVER_DAYS = 365
# Right-closed band limits on index_pct: (upper limit, band); above the last is 'highest'.
BANDS = ((2.5, "lower"), (5.0, "moderate"), (8.0, "elevated"))
TOP_INDEX, TOP_CONSENSUS = 10, 15


def region_universe(polygon_names: DataFrame, regional: DataFrame, incidents: DataFrame,
                    alerts: DataFrame) -> DataFrame:
    """Every region name known to any source, with total events, incidents and alerts."""
    zero = F.lit(0).cast("bigint")
    rows = (polygon_names.select(F.col("name").alias("region"), zero.alias("events"),
                                 zero.alias("incidents"), zero.alias("alerts"))
            .unionByName(regional.select("region", F.col("events").cast("bigint").alias("events"),
                                         zero.alias("incidents"), zero.alias("alerts")))
            .unionByName(incidents.select("region", zero.alias("events"),
                                          F.col("incidents").cast("bigint").alias("incidents"),
                                          zero.alias("alerts")))
            .unionByName(alerts.select("region", zero.alias("events"), zero.alias("incidents"),
                                       F.col("alert_count").cast("bigint").alias("alerts"))))
    return (rows.where(F.col("region").isNotNull()).groupBy("region")
            .agg(F.sum("events").alias("events"), F.sum("incidents").alias("incidents"),
                 F.sum("alerts").alias("alerts")))


def _share(col: str, total: Column) -> Column:
    return F.when(total > 0, 100.0 * F.col(col) / total).otherwise(F.lit(0.0))


def source_consensus(universe: DataFrame, alerts: DataFrame) -> DataFrame:
    ev_total = universe.select(F.sum("events")).scalar()
    inc_total = universe.select(F.sum("incidents")).scalar()
    minutes = alerts.groupBy("region").agg(F.sum("alert_minutes").alias("_min"))
    active = (F.when(ev_total > 0, 1).otherwise(0) + F.when(inc_total > 0, 1).otherwise(0))
    df = universe.join(minutes, "region", "left").select(
        "region", "events", "incidents", "alerts",
        F.coalesce("_min", F.lit(0.0)).alias("alert_minutes"),
        _share("events", ev_total).alias("event_share_pct"),
        _share("incidents", inc_total).alias("incident_share_pct"),
        active.cast("int").alias("active_sources"))
    mean = F.try_divide(
        F.when(ev_total > 0, F.col("event_share_pct")).otherwise(0.0)
        + F.when(inc_total > 0, F.col("incident_share_pct")).otherwise(0.0),
        F.col("active_sources").cast("double"))
    return (df.withColumn("consensus_share_pct", F.coalesce(mean, F.lit(0.0)))
            .withColumn("evidence_sources", ((F.col("events") > 0).cast("int")
                                             + (F.col("incidents") > 0).cast("int")))
            .select("region", "events", "incidents", "alerts", "alert_minutes",
                    "event_share_pct", "incident_share_pct", "consensus_share_pct",
                    "evidence_sources", "active_sources")
            .orderBy(F.desc("consensus_share_pct"), F.asc("region")))


def region_comparison(consensus: DataFrame, regional: DataFrame, alerts: DataFrame) -> DataFrame:
    prof = regional.groupBy("region").agg(
        F.count_distinct(F.when(F.col("events") > 0, F.col("day"))).alias("_days"),
        F.sum("uav_events").alias("_u"), F.sum("guided_bomb_events").alias("_g"),
        F.sum("missile_events").alias("_m"))
    all_alerts = alerts.select(F.sum("alert_count")).scalar()
    per_alerts = alerts.groupBy("region").agg(F.sum("alert_count").alias("_a"))
    df = consensus.select("region", "consensus_share_pct") \
        .join(prof, "region", "left").join(per_alerts, "region", "left")
    return df.select(
        "region", "consensus_share_pct",
        F.coalesce("_days", F.lit(0)).cast("bigint").alias("active_days"),
        F.coalesce("_u", F.lit(0)).cast("bigint").alias("uav_events"),
        F.coalesce("_g", F.lit(0)).cast("bigint").alias("guided_bomb_events"),
        F.coalesce("_m", F.lit(0)).cast("bigint").alias("missile_events"),
        F.when(all_alerts > 0, 100.0 * F.coalesce("_a", F.lit(0)) / all_alerts)
        .otherwise(F.lit(0.0)).alias("alert_share_pct"))


def _band(pct: Column) -> Column:
    expr = None
    for limit, name in BANDS:
        expr = F.when(pct <= limit, name) if expr is None else expr.when(pct <= limit, name)
    return expr.otherwise("highest")


def recency_weighted_index(universe: DataFrame, regional: DataFrame, alerts: DataFrame) -> DataFrame:
    e_last = regional.select(F.max("day")).scalar()
    a_last = alerts.select(F.max("day")).scalar()
    ev = regional.groupBy("region").agg(
        F.sum(F.when(F.col("day") >= F.date_sub(e_last, 29), F.col("events"))).alias("events_30d"),
        F.sum(F.when(F.col("day") >= F.date_sub(e_last, 89), F.col("events"))).alias("events_90d"),
        F.max(F.when(F.col("events") > 0, F.col("day"))).alias("_last"))
    al = alerts.groupBy("region").agg(
        F.sum(F.when(F.col("day") >= F.date_sub(a_last, 13), F.col("alert_count"))).alias("alerts_14d"))
    days = F.coalesce(F.datediff(e_last, F.col("_last")), F.lit(NEVER_DAYS))
    parts = (universe.select("region").join(ev, "region", "left").join(al, "region", "left")
             .select("region",
                     *[F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)).alias(c)
                       for c in ("events_30d", "events_90d", "alerts_14d")],
                     F.greatest(F.exp(-days / RECENCY_SCALE_DAYS), F.lit(0.0)).alias("recency")))
    totals = {p: parts.select(F.sum(p)).scalar() for p, _ in INDEX_WEIGHTS}
    weight_sum = None
    for p, w in INDEX_WEIGHTS:
        term = F.when(totals[p] > 0, F.lit(w)).otherwise(F.lit(0.0))
        weight_sum = term if weight_sum is None else weight_sum + term
    score = None
    for p, w in INDEX_WEIGHTS:
        term = F.when(totals[p] > 0, F.lit(w) * F.col(p) / totals[p]).otherwise(F.lit(0.0))
        score = term if score is None else score + term
    pct = F.when(weight_sum > 0, 100.0 * score / weight_sum).otherwise(F.lit(0.0))
    return parts.select("region", pct.alias("index_pct")).withColumn("band", _band(F.col("index_pct")))


def _board(df: DataFrame, board: str, value: str, k: int) -> DataFrame:
    order = [F.desc(value), F.asc("region")]
    top = df.orderBy(*order).limit(k)
    return top.select(F.lit(board).alias("board"),
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("place"),
                      "region", F.col(value).cast("double").alias("value"))


def region_leaderboard(index: DataFrame, consensus: DataFrame) -> DataFrame:
    return (_board(index, "index", "index_pct", TOP_INDEX)
            .unionByName(_board(consensus, "consensus", "consensus_share_pct", TOP_CONSENSUS)))


def region_day_context(regional: DataFrame, incidents: DataFrame, alerts: DataFrame,
                       coverage: DataFrame) -> DataFrame:
    """(day, region) rows of any source; 0 inside a source's covered days, NULL outside."""
    z = F.lit(None)
    rows = (regional.select("day", "region", F.col("events").cast("bigint").alias("events"),
                            z.cast("bigint").alias("incidents"), z.cast("bigint").alias("alert_count"),
                            z.cast("double").alias("alert_minutes"))
            .unionByName(incidents.select("day", "region", z.cast("bigint").alias("events"),
                                          F.col("incidents").cast("bigint").alias("incidents"),
                                          z.cast("bigint").alias("alert_count"),
                                          z.cast("double").alias("alert_minutes")))
            .unionByName(alerts.select("day", "region", z.cast("bigint").alias("events"),
                                       z.cast("bigint").alias("incidents"),
                                       F.col("alert_count").cast("bigint").alias("alert_count"),
                                       F.col("alert_minutes").cast("double").alias("alert_minutes"))))
    merged = rows.groupBy("day", "region").agg(
        F.sum("events").alias("events"), F.sum("incidents").alias("incidents"),
        F.sum("alert_count").alias("alert_count"), F.sum("alert_minutes").alias("alert_minutes"))

    def bound(source: str, col: str) -> Column:
        return coverage.where(F.col("source") == source).select(F.max(col)).scalar()

    def fill(col: str, source: str, zero) -> Column:
        inside = (F.col("day") >= bound(source, "first_day")) & (F.col("day") <= bound(source, "last_day"))
        return F.when(F.col(col).isNotNull(), F.col(col)).when(F.coalesce(inside, F.lit(False)), zero)

    return merged.select(
        "day", "region",
        fill("events", "events", F.lit(0).cast("bigint")).alias("events"),
        fill("incidents", "incidents", F.lit(0).cast("bigint")).alias("incidents"),
        fill("alert_count", "alerts", F.lit(0).cast("bigint")).alias("alert_count"),
        fill("alert_minutes", "alerts", F.lit(0.0)).alias("alert_minutes"))
