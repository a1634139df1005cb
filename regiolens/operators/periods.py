"""Source status, period selection and period-level figures.

Periods are anchored on the newest day of the primary daily rollup and
clamped to the earliest day any mart covers.  Bounds are single values
computed by Spark as scalar subqueries, so no fact table is joined to a
bounds table.  A source that does not overlap a period reports NULL, not 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Preset periods: name and look-back in days before the end day (None = everything).
PRESETS: tuple[tuple[str, int | None], ...] = (("all", None), ("last_30", 29), ("last_90", 89))
LAG_DAYS = 30


def _coverage_row(mart: DataFrame, source: str, role: str) -> DataFrame:
    return mart.agg(F.count(F.lit(1)).alias("rows"), F.min("day").alias("first_day"),
                    F.max("day").alias("last_day")).select(
        F.lit(source).alias("source"), F.lit(role).alias("role"),
        (F.col("rows") > 0).alias("active"), "rows", "first_day", "last_day")


def source_coverage(daily: DataFrame, incidents: DataFrame, alerts: DataFrame) -> DataFrame:
    """Role, activity, rows, first and last day of each source; lagging vs the primary."""
    rows = (_coverage_row(daily, "events", "primary")
            .unionByName(_coverage_row(incidents, "incidents", "evidence"))
            .unionByName(_coverage_row(alerts, "alerts", "context")))
    primary_last = daily.select(F.max("day")).scalar()
    return rows.withColumn("lagging", F.coalesce(
        F.datediff(primary_last, F.col("last_day")) > LAG_DAYS, F.lit(False)))


def overlaps(start: Column, end: Column, first_day: Column, last_day: Column) -> Column:
    """A source overlaps [start, end] when start <= its last day and end > its first day."""
    return F.coalesce((start <= last_day) & (end > first_day), F.lit(False))


class Period:
    """Day bounds of a preset, as scalar columns over the marts."""

    def __init__(self, daily: DataFrame, marts: Sequence[DataFrame], lookback: int | None):
        self.end = daily.select(F.max("day")).scalar()
        firsts = [m.select(F.min("day")).scalar() for m in marts]
        self.earliest = F.least(*firsts) if len(firsts) > 1 else firsts[0]
        if lookback is None:
            self.start = self.earliest
        else:
            self.start = F.greatest(F.date_sub(self.end, lookback), self.earliest)

    def contains(self, day: Column) -> Column:
        return (day >= self.start) & (day <= self.end)

    def days(self) -> Column:
        return F.datediff(self.end, self.start) + 1


def period_slice(spark: SparkSession, daily: DataFrame, incidents: DataFrame,
                 alerts: DataFrame) -> DataFrame:
    marts = {"daily_rows": daily, "incident_rows": incidents, "alert_rows": alerts}
    periods = {name: Period(daily, list(marts.values()), back) for name, back in PRESETS}

    def start_of(p: Column) -> Column:
        expr = None
        for name, per in periods.items():
            expr = F.when(p == name, per.start) if expr is None else expr.when(p == name, per.start)
        return expr

    end = next(iter(periods.values())).end
    tagged = None
    for mart_name, mart in marts.items():
        member = F.array(*[F.when(per.contains(F.col("day")), F.lit(name))
                           for name, per in periods.items()])
        t = (mart.select(F.lit(mart_name).alias("mart"), F.explode(member).alias("preset"))
             .where(F.col("preset").isNotNull()))
        tagged = t if tagged is None else tagged.unionByName(t)
    counts = tagged.groupBy("preset").pivot("mart", list(marts)).count()
    presets = spark.createDataFrame([(n,) for n in periods], "preset string")
    out = presets.join(counts, "preset", "left")
    for m in marts:
        out = out.withColumn(m, F.coalesce(F.col(m), F.lit(0)).cast("bigint"))
    return out.select("preset", start_of(F.col("preset")).alias("start_day"),
                      end.alias("end_day"), *marts)


def period_kpis(daily: DataFrame, regional: DataFrame, incidents: DataFrame,
                alerts: DataFrame, lookback: int = 29) -> DataFrame:
    per = Period(daily, [daily, regional, incidents, alerts], lookback)
    inc_first = incidents.select(F.min("day")).scalar()
    inc_last = incidents.select(F.max("day")).scalar()
    incident_sum = incidents.where(per.contains(F.col("day"))).select(
        F.coalesce(F.sum("incidents"), F.lit(0))).scalar()
    a = alerts.where(per.contains(F.col("day")))
    alert_figures = a.agg(
        F.coalesce(F.sum("alert_count"), F.lit(0)).cast("bigint").alias("alerts"),
        (F.coalesce(F.sum("alert_minutes"), F.lit(0.0)) / 60.0).alias("alert_hours"),
        F.count_distinct(F.when(F.col("alert_count") > 0, F.col("day"))).alias("alert_days"))
    events = daily.where(per.contains(F.col("day"))).select(
        F.coalesce(F.sum("events"), F.lit(0))).scalar()
    return alert_figures.select(
        events.cast("bigint").alias("events"),
        F.when(overlaps(per.start, per.end, inc_first, inc_last), incident_sum)
        .cast("bigint").alias("incidents"),
        "alerts", "alert_hours", "alert_days",
        F.least(F.lit(100.0), 100.0 * F.col("alert_days") / per.days()).alias("alert_day_rate"))


def period_comparison(daily: DataFrame, regional: DataFrame, incidents: DataFrame,
                      alerts: DataFrame, lookback: int = 29) -> DataFrame:
    per = Period(daily, [daily, regional, incidents, alerts], lookback)
    n = per.days()
    prev_start, prev_end = F.date_sub(per.start, n), F.date_sub(per.start, 1)

    def in_prev(day: Column) -> Column:
        return (day >= prev_start) & (day <= prev_end)

    cur_events = daily.where(per.contains(F.col("day"))).select(F.sum("events")).scalar()
    prev_events = daily.where(in_prev(F.col("day"))).select(F.sum("events")).scalar()
    wide = alerts.agg(
        F.count_distinct(F.when(per.contains(F.col("day")) & (F.col("alert_count") > 0),
                                F.col("day"))).alias("cur_alert_days"),
        F.count_distinct(F.when(in_prev(F.col("day")) & (F.col("alert_count") > 0),
                                F.col("day"))).alias("prev_alert_days"),
        F.sum(F.when(per.contains(F.col("day")), F.col("alert_count"))).alias("cur_alerts"),
        F.sum(F.when(in_prev(F.col("day")), F.col("alert_count"))).alias("prev_alerts"),
    ).select(F.coalesce(cur_events, F.lit(0)).cast("bigint").alias("cur_events"),
             F.coalesce(prev_events, F.lit(0)).cast("bigint").alias("prev_events"),
             "cur_alert_days", "prev_alert_days",
             F.coalesce("cur_alerts", F.lit(0)).cast("bigint").alias("cur_alerts"),
             F.coalesce("prev_alerts", F.lit(0)).cast("bigint").alias("prev_alerts"))
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"cur_{m}").cast("bigint").alias("current"),
                 F.col(f"prev_{m}").cast("bigint").alias("previous"))
        for m in ("events", "alert_days", "alerts")])).alias("r")).select("r.*")
    return long.withColumn("change_pct", F.when(
        F.col("previous") > 0,
        100.0 * (F.col("current") - F.col("previous")) / F.col("previous")))


def bin_of(day: Column, span: Column) -> Column:
    """Adaptive bin: month start when span > 180 days, Monday ending the
    Tuesday-to-Monday week when span > 45, else the day itself."""
    return (F.when(span > 180, F.trunc(day, "month"))
            .when(span > 45, F.next_day(F.date_sub(day, 1), "Mon"))
            .otherwise(day))


def adaptive_resample(daily: DataFrame, value: str = "events", lookback: int = 89) -> DataFrame:
    end = daily.select(F.max("day")).scalar()
    start = F.date_sub(end, lookback)
    span = F.datediff(end, start)
    spine = (daily.agg(F.max("day").alias("_e"))
             .select(F.explode(F.sequence(F.date_sub("_e", lookback), F.col("_e"))).alias("day"))
             .select(bin_of(F.col("day"), span).alias("bin")).distinct())
    sums = (daily.where((F.col("day") >= start) & (F.col("day") <= end))
            .groupBy(bin_of(F.col("day"), span).alias("bin"))
            .agg(F.sum(value).alias("_v")))
    return spine.join(sums, "bin", "left").select(
        "bin", F.coalesce("_v", F.lit(0)).cast("bigint").alias(value)).orderBy("bin")


def activity_calendar(daily: DataFrame, marts: Sequence[DataFrame], alerts: DataFrame,
                      days: int = 90) -> DataFrame:
    """Dense day grid of the last ``days`` days of the whole period, with alert totals."""
    per = Period(daily, list(marts), None)
    start = F.greatest(per.start, F.date_sub(per.end, days - 1))
    per_day = (alerts.where((F.col("day") >= start) & (F.col("day") <= per.end))
               .groupBy("day").agg(F.sum("alert_count").alias("_a"),
                                   F.sum("alert_minutes").alias("_m")))
    spine = daily.agg(F.max("day").alias("_e")).select(
        F.explode(F.sequence(start, F.col("_e"))).alias("day"))
    return (spine.join(per_day, "day", "left").select(
        "day", F.trunc("day", "week").alias("week_start"),
        F.weekday("day").cast("int").alias("weekday"),
        F.coalesce("_a", F.lit(0)).cast("bigint").alias("alerts"),
        (F.coalesce("_m", F.lit(0.0)) / 60.0).alias("alert_hours"))
        .withColumn("active", F.col("alerts") > 0).orderBy("day"))
