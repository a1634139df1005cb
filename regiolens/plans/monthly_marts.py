"""Stored daily marts that are brought up to date by the rows that arrive.

A mart's day depends only on rows that start on it, so an update builds anew only the days on which new rows start.
Marts are stored by calendar month.  A month is written again only if one of its days changed; an
index written last names the current folder of every month.  Older folders stay as they are, so readers
are never disturbed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolens.functions.parsing import parse_instant
from regiolens.plans.workspace import Workspace
from regiolens.sources import sinks

#: Source table -> the column that says when a row starts, and the marts that it feeds.
SOURCES = {
    "strike_feed": ("time_start", ("daily_totals", "resolution_daily", "region_daily")),
    "incident_points": ("datetime", ("incident_daily",)),
    "alert_intervals": ("started_at", ("interval_daily",)),
}
MONTHS = "mart string, month date, path string, rows bigint"
REPORT = "mart string, month date, rows bigint, changed_days bigint, rewritten boolean"
MICROSECONDS = 60_000_000  # of a minute: sums of minutes are compared as whole ones


class MonthlyStore:
    """Marts under one root, by month."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def months(self) -> DataFrame:
        """Mart, month, folder and number of rows of what is current."""
        latest = sinks.latest_snapshot(self.spark, f"{self.root}/index")
        return self.spark.createDataFrame([], MONTHS) if latest is None else sinks.read_snapshot_table(self.spark, latest, "months")

    def read(self, mart: str, like: DataFrame) -> DataFrame:
        """The current rows of a mart with the columns of ``like``; none before the first update."""
        paths = [r["path"] for r in self.months().where(F.col("mart") == mart).select("path").collect()]
        return self.spark.read.schema(like.schema).parquet(*paths) if paths else like.limit(0)

    def replace(self, changed: dict[str, DataFrame]) -> None:
        """Write the given months of each mart to new folders, then an index that names them."""
        version, kept = sinks.new_version(), self.months()
        for mart, rows in changed.items():
            folder = f"{self.root}/{mart}/{version}"
            rows.withColumn("month", F.trunc("day", "month")).repartition("month").write.partitionBy("month").parquet(folder)
            months = rows.groupBy(F.trunc("day", "month").alias("month")).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(mart).alias("mart"), "month", F.concat(F.lit(f"{folder}/month="), F.col("month").cast("string")).alias("path"), "rows")
            kept = kept.join(months.select("mart", "month"), ["mart", "month"], "left_anti").select("mart", "month", "path", "rows").union(months)
        if changed:
            sinks.publish({"months": kept}, self.spark.range(1).select(F.lit(version).alias("version")), f"{self.root}/index")


def _comparable(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.round(F.col(c) * MICROSECONDS).cast("long").alias(c) if kind == "double" else F.col(c) for c, kind in rows.dtypes])


def update_marts(ws: Workspace, arrived: dict[str, DataFrame], root: str) -> DataFrame:
    """Bring the marts under ``root`` up to date with the tables of ``ws``, which hold the ``arrived`` rows already.

    ``arrived`` has the new rows of any source table; whole tables build the marts for the first time.  Returns one row per
    mart and month: its rows, the days on which a mart row is new, gone or has other values than before, and whether the month was
    written again.  Rows that alter no mart row rewrite nothing, and neither does a repeated update.
    """
    store, changed, days = MonthlyStore(ws.spark, root), {}, [ws.spark.createDataFrame([], "mart string, month date, changed_days bigint")]
    for source, rows in arrived.items():
        start, marts = SOURCES[source]
        day = F.to_date(parse_instant(F.col(start)))
        touched = ws.keep(rows.select(day.alias("day")).distinct(), "touched-days")
        # rows without a readable start stay in, so that the checks of the feed see them
        affected = ws.table(source).withColumn("_day", day).join(touched, F.col("_day").eqNullSafe(F.col("day")), "left_semi").drop("_day")
        part = Workspace(ws.spark, ws.folder, tables=ws.tables | {source: affected})
        for mart in marts:
            fresh = ws.keep(getattr(part, mart), mart)
            stored = store.read(mart, fresh)
            before = stored.join(touched, "day", "left_semi").select(fresh.columns)
            a, b = _comparable(fresh), _comparable(before)
            differing = ws.keep(a.exceptAll(b).union(b.exceptAll(a)).select("day").distinct(), "changed-days")
            months = differing.groupBy(F.trunc("day", "month").alias("month")).agg(F.count(F.lit(1)).alias("changed_days"))
            days.append(months.select(F.lit(mart).alias("mart"), "month", "changed_days"))
            if not differing.isEmpty():
                whole = stored.join(touched, "day", "left_anti").select(fresh.columns).union(fresh)
                changed[mart] = ws.keep(whole.join(months, F.trunc("day", "month") == F.col("month"), "left_semi"), f"{mart}-months")
    store.replace(changed)
    found = store.months().join(reduce(DataFrame.union, days), ["mart", "month"], "left")
    return ws.keep(found.select("mart", "month", "rows", F.coalesce("changed_days", F.lit(0)).alias("changed_days"),
                                F.col("changed_days").isNotNull().alias("rewritten")), "mart-update")
