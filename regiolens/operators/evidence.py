"""Which sources support an event, and how far that raises its confidence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolens.functions.urls import host

SALTS = 16  # tasks that share the events of one hour, category and region
PROBABLE_SOURCES = 2


def event_evidence(linked: DataFrame, provenance: DataFrame) -> DataFrame:
    """Every event's supporting source hosts, their number and its confidence.

    ``linked`` has one row per event and region with the event's ``started_at`` and ``category``; ``provenance`` names each
    event's ``source_reference``.  A host supports an event that it reported, and every other one of the
    same UTC hour and category that shares a region with an event it reported.  Support is not passed on.

    The hosts are gathered once for each hour, category and region, from rows already reduced to distinct hosts;
    no two events are ever compared.  The events of a busy hour look them up in ``SALTS`` separate groups.
    """
    own = provenance.select("event_id", host(F.col("source_reference")).alias("host"))
    place = ["hour", "category", "region"]
    reports = linked.select("event_id", F.date_trunc("hour", "started_at").alias("hour"), "category", "region")
    index = (reports.join(own, "event_id").where("host is not null").select(*place, "host").distinct()
             .groupBy(*place).agg(F.collect_set("host").alias("hosts"))
             .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    supported = reports.withColumn("salt", F.pmod("event_id", F.lit(SALTS)).cast("int")).join(index, [*place, "salt"]).select("event_id", "hosts")
    hosts = F.array_sort(F.array_distinct(F.flatten(F.collect_list("hosts"))))
    found = own.select("event_id", F.array_compact(F.array("host")).alias("hosts")).union(supported).groupBy("event_id").agg(hosts.alias("hosts"))
    return found.select("event_id", "hosts", F.size("hosts").alias("sources"),
                        F.when(F.size("hosts") >= PROBABLE_SOURCES, "probable").otherwise("reported").alias("confidence"))
