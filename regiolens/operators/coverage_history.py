"""What each past weekly run would have found: label coverage and the age of every source.

Events are counted by the first run that could see them, and by the first run whose recent window they have left, so
two passes serve all runs.  One row for each run reaches the driver, where running totals are taken.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolens.operators.quality import MAX_LAG_DAYS, MIN_COVERAGE, RECENT_HOURS

WEEK = timedelta(days=7)
SCHEMA = ("as_of timestamp, event_rows bigint, coverage double, recent_coverage double, lag_days bigint, ready boolean, "
          "events_age_days int, incidents_age_days int, alerts_age_days int")


def _latest(values: list) -> list:
    """The largest value up to each place, None where there is none."""
    return list(accumulate(values, lambda a, b: a if b is None else b if a is None else max(a, b)))


def coverage_history(flagged: DataFrame, marts: dict[str, DataFrame], first: datetime, last: datetime) -> DataFrame:
    """One row for each weekly run from ``first`` to ``last`` (UTC), also where no event precedes it.

    ``flagged`` has one row per event: ``started_at`` and whether it is ``linked`` to a region.  ``marts`` holds the daily
    marts ``events``, ``incidents`` and ``alerts``.  Nothing that happened from a run's instant on counts in its row.
    """
    spark = flagged.sparkSession
    runs = [first + i * WEEK for i in range((last - first) // WEEK + 1)]
    n, epoch = len(runs), datetime(1970, 1, 1)
    micros = [(run - epoch) // timedelta(microseconds=1) for run in runs]
    events = flagged.select(F.unix_micros(F.col("started_at").cast("timestamp")).alias("at"), "linked")
    counts = [F.count(F.lit(1)).alias("n"), F.count_if("linked").alias("linked")]

    def by_run(rows: DataFrame, run, *figures) -> dict:
        return {r["run"]: r for r in rows.groupBy(run.cast("int").alias("run")).agg(*figures).where(F.col("run") < n).collect()}

    week = WEEK // timedelta(microseconds=1)
    seen = by_run(events, F.greatest(F.floor((F.col("at") - micros[0]) / week) + 1, F.lit(0)), *counts,
                  F.max("at").alias("latest"), F.max(F.when(F.col("linked"), F.col("at"))).alias("latest_linked"))
    total, linked = ([*accumulate(seen[i][c] if i in seen else 0 for i in range(n))] for c in ("n", "linked"))
    newest, newest_linked = (_latest([seen[i][c] if i in seen else None for i in range(n)]) for c in ("latest", "latest_linked"))

    # events before a run's recent window: the starts of the windows never go back
    hours = RECENT_HOURS * 3_600_000_000
    starts = [at - hours if at is not None else -(1 << 62) for at in newest]
    left = by_run(events, F.size(F.filter(F.array(*map(F.lit, starts)), lambda start: start <= F.col("at"))), *counts)
    old, old_linked = ([*accumulate(left[i][c] if i in left else 0 for i in range(n))] for c in ("n", "linked"))

    ages = []
    for name in ("events", "incidents", "alerts"):
        run = F.greatest(F.floor(F.datediff("day", F.lit(first.date())) / 7) + 1, F.lit(0))
        days = by_run(marts[name], run, F.max("day").alias("day"))
        ages.append([day and (at.date() - day).days for at, day in zip(runs, _latest([days[i]["day"] if i in days else None for i in range(n)]))])

    found = []
    for i in range(n):
        recent = total[i] - old[i]
        coverage = linked[i] / total[i] if total[i] else 0.0
        lately = (linked[i] - old_linked[i]) / recent if recent else 0.0
        lag = None if newest_linked[i] is None else (newest[i] - newest_linked[i]) // 86_400_000_000
        ready = coverage >= MIN_COVERAGE and lately >= MIN_COVERAGE and lag is not None and lag <= MAX_LAG_DAYS
        found.append((micros[i], total[i], coverage, lately, lag, ready, *(age[i] for age in ages)))
    rows = spark.createDataFrame(found, SCHEMA.replace("as_of timestamp", "as_of bigint"))
    return rows.withColumn("as_of", F.timestamp_micros("as_of"))
