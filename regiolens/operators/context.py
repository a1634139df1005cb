"""Context sources: point incidents and air alert intervals, rolled up per region-day.

Incidents are a second, independent evidence source; alerts are context and
never count as events.  Both roll up to (day, region) marts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolens.functions.parsing import clean_double, parse_instant
from regiolens.operators.aliases import AliasDictionary
from regiolens.operators.spatial import point_in_region

# Incident tags that make a report aerial (exact, case-sensitive items of the pipe list).
AERIAL_TAGS = ("uav", "airstrike")
INCIDENT_KEY = ("occurred_at", "lon", "lat", "event_type", "headline")
MINUTES_PER_DAY = 1440.0


def aerial_incidents(points: DataFrame, tags: Sequence[str] = AERIAL_TAGS) -> DataFrame:
    """Aerial incidents with a valid time and coordinates, one row per distinct report.

    The same report re-published in a later monthly file collapses to one row.
    """
    items = F.split(F.coalesce(F.col("event_type"), F.lit("")), r"\|")
    wanted = F.array(*[F.lit(t) for t in tags])
    df = points.select(
        parse_instant(F.col("datetime")).alias("occurred_at"),
        clean_double(F.col("lon")).alias("lon"), clean_double(F.col("lat")).alias("lat"),
        "event_type", "headline", items.alias("_items"))
    df = df.where(F.arrays_overlap("_items", wanted) & F.col("occurred_at").isNotNull()
                  & F.col("lon").isNotNull() & F.col("lat").isNotNull())
    flags = [F.array_contains("_items", t).cast("int").alias(t) for t in tags]
    return df.select(*INCIDENT_KEY, *flags).dropDuplicates(list(INCIDENT_KEY))


def incident_regions(incidents: DataFrame, polygons: DataFrame) -> DataFrame:
    """Aerial incidents assigned to every province polygon that strictly contains them."""
    return point_in_region(incidents, polygons).select(*INCIDENT_KEY, "region", *AERIAL_TAGS)


def incident_daily(located: DataFrame) -> DataFrame:
    return (located.groupBy(F.to_date("occurred_at").alias("day"), "region")
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.sum("uav").cast("bigint").alias("uav_incidents"),
                 F.sum("airstrike").cast("bigint").alias("airstrike_incidents")))


def alert_rows(alerts: DataFrame, aliases: DataFrame | AliasDictionary) -> DataFrame:
    """Distinct alerts with resolved region, start and clipped minutes.

    Rows repeating an ``alert_id`` are copies and collapse to one; rows without
    region or a parsable start are dropped; minutes are clipped to one day and
    stay NULL when the end is unknown.
    """
    distinct = (alerts.select("alert_id", "region", "started_at", "finished_at")
                .where(F.col("region").isNotNull()).dropDuplicates(["alert_id"]))
    parsed = distinct.select(
        "alert_id", "region",
        parse_instant(F.col("started_at")).alias("started_at"),
        parse_instant(F.col("finished_at")).alias("finished_at"))
    parsed = parsed.where(F.col("started_at").isNotNull())
    dictionary = aliases if isinstance(aliases, AliasDictionary) else AliasDictionary(aliases)
    resolved = dictionary.resolve(parsed, "region", out="resolved", flag=None)
    minutes = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 60_000_000.0
    return resolved.select(
        "alert_id", F.col("resolved").alias("region"), "started_at",
        F.to_date("started_at").alias("day"),
        F.when(F.col("finished_at").isNotNull(),
               F.least(F.greatest(minutes, F.lit(0.0)), F.lit(MINUTES_PER_DAY))).alias("minutes"))


def interval_daily(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("day", "region")
            .agg(F.count(F.lit(1)).alias("alert_count"),
                 F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("alert_minutes")))


def _sql_instant(col: str) -> str:
    from regiolens.operators.feed import SQL_EDGE_SPACE
    t = f"regexp_replace({col}, {SQL_EDGE_SPACE}, '', 'g')"
    pattern = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?$"
    return (f"CASE WHEN regexp_full_match({t}, '{pattern}') "
            f"THEN timezone('UTC', try_cast(replace({t}, 'T', ' ') AS TIMESTAMPTZ)) END")


# DuckDB statement computing interval_daily over the alert_intervals and region_aliases views.
INTERVAL_DAILY_SQL = f"""
WITH aliases AS (
  SELECT lower(regexp_replace(alias, '^\\s+|\\s+$', '', 'g')) AS k, min(region) AS region
  FROM region_aliases GROUP BY 1),
alerts AS (
  SELECT alert_id, region, {_sql_instant('started_at')} AS s, {_sql_instant('finished_at')} AS f
  FROM (SELECT DISTINCT alert_id, region, started_at, finished_at FROM alert_intervals
        WHERE region IS NOT NULL)),
resolved AS (
  SELECT coalesce(a.region, regexp_replace(x.region, '^[\\s\\p{{Z}}\\x{{85}}\\x{{1c}}-\\x{{1f}}]+|[\\s\\p{{Z}}\\x{{85}}\\x{{1c}}-\\x{{1f}}]+$', '', 'g')) AS region,
         CAST(x.s AS DATE) AS day,
         CASE WHEN x.f IS NOT NULL THEN least(greatest((epoch_us(x.f) - epoch_us(x.s)) / 60000000.0, 0.0), 1440.0) END AS minutes
  FROM alerts x LEFT JOIN aliases a
    ON a.k = lower(regexp_replace(x.region, '^[\\s\\p{{Z}}\\x{{85}}\\x{{1c}}-\\x{{1f}}]+|[\\s\\p{{Z}}\\x{{85}}\\x{{1c}}-\\x{{1f}}]+$', '', 'g'))
  WHERE x.s IS NOT NULL)
SELECT day, region, count(*) AS alert_count, coalesce(sum(minutes), 0.0) AS alert_minutes
FROM resolved GROUP BY day, region
"""


# DuckDB statement computing aerial_incidents over the incident_points view.
AERIAL_INCIDENTS_SQL = f"""
WITH tagged AS (
  SELECT {_sql_instant('datetime')} AS occurred_at,
         CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
         CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
         event_type, headline,
         CAST(list_contains(string_split(coalesce(event_type, ''), '|'), 'uav') AS INTEGER) AS uav,
         CAST(list_contains(string_split(coalesce(event_type, ''), '|'), 'airstrike') AS INTEGER) AS airstrike
  FROM incident_points)
SELECT DISTINCT occurred_at, lon, lat, event_type, headline, uav, airstrike
FROM tagged
WHERE (uav = 1 OR airstrike = 1) AND occurred_at IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
"""
