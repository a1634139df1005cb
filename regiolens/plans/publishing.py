"""Published outputs: the normalized feed, quality reports, mart snapshots and the run history.

Everything is written to a new version whose manifest comes last, so readers keep the
previous version until the new one is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolens.operators import quality, rollups
from regiolens.operators.history import upsert_history
from regiolens.plans import learning_run
from regiolens.plans.workspace import Workspace
from regiolens.sources import sinks

MANIFEST = ("generated_at timestamp, event_rows bigint, link_rows bigint, measure_rows bigint, latest_event_at timestamp, "
            "gate_passed boolean, score bigint, model_ready boolean, sources bigint")


def publish_feed(ws: Workspace, root: str) -> str:
    """Write the events and their five companion tables; returns the snapshot folder."""
    return sinks.publish(ws.feed.as_dict(), ws.feed.events.agg(F.count(F.lit(1)).alias("events")), root)


def publish_report(ws: Workspace, root: str) -> DataFrame:
    """Write the quality report and return the written row."""
    snapshot = sinks.publish({"quality_report": ws.report}, ws.report.select("blocking", "gate_passed"), root)
    return sinks.read_snapshot_table(ws.spark, snapshot, "quality_report")


def score(ws: Workspace, learning: DataFrame, as_of: str) -> DataFrame:
    """The readiness score, given the learning report of the run."""
    beats = learning.select(F.max(F.col("beats_baseline").cast("int")) == 1).scalar()
    return quality.readiness_score(ws.report, beats, F.to_timestamp(F.lit(as_of)))


def marts(ws: Workspace) -> dict[str, DataFrame]:
    """Every table of a snapshot."""
    return {
        "daily_totals": ws.daily_totals, "resolution_daily": ws.resolution_daily,
        "pair_coverage": rollups.pair_coverage(ws.feed.facts),
        "region_daily": ws.region_daily,
        "region_summary": rollups.region_summary(ws.feed.linked),
        "category_summary": rollups.category_summary(ws.feed.events),
        "incident_daily": ws.incident_daily, "interval_daily": ws.interval_daily,
        "source_coverage": ws.coverage, "region_universe": ws.universe,
    }


def read_manifest(ws: Workspace, snapshot: str) -> DataFrame:
    return ws.spark.read.json(f"{snapshot}/{sinks.MANIFEST}", schema=MANIFEST)


def read_history(ws: Workspace, root: str) -> DataFrame | None:
    """The newest history under ``root``; None before the first run."""
    latest = sinks.latest_snapshot(ws.spark, root)
    return None if latest is None else sinks.read_snapshot_table(ws.spark, latest, "history")


def publish_snapshot(ws: Workspace, generated_at: str, root: str, history_root: str,
                     learning: DataFrame | None = None) -> DataFrame:
    """Publish the marts and a manifest, then append the run to the history; returns the manifest row.

    The run joins the newest history under ``history_root``, or starts one.  ``learning`` is the learning
    report of the run, computed here when it is not given.
    """
    learning = ws.keep(learning_run.learning_report(ws), "learning-report") if learning is None else learning
    learned = learning.first()
    points = score(ws, learning, generated_at).first()["score"]
    at = F.to_timestamp(F.lit(generated_at))
    manifest = ws.report.select(
        at.alias("generated_at"), "event_rows", "link_rows", "measure_rows", "latest_event_at", "gate_passed",
        F.lit(points).cast("bigint").alias("score"), F.lit(learned["model_ready"]).cast("boolean").alias("model_ready"),
        F.lit(ws.coverage.count()).cast("bigint").alias("sources"))
    snapshot = sinks.publish(marts(ws), manifest, root)
    run = ws.report.select(
        F.date_format(at, "yyyy-MM-dd'T'HH:mm:ssXXX").alias("generated_at"),
        F.date_format("latest_event_at", "yyyy-MM-dd'T'HH:mm:ssXXX").alias("latest_source_event_at"),
        F.lit(points).cast("bigint").alias("technical_readiness_score"),
        F.col("coverage").alias("region_coverage_rate"),
        F.col("recent_coverage").alias("recent_region_coverage_90d"),
        F.lit(learned["candidate_ap"]).cast("double").alias("candidate_average_precision"),
        F.lit(learned["candidate_brier"]).cast("double").alias("candidate_brier_score"),
        F.lit(learned["model_ready"]).cast("boolean").alias("model_ready_for_serving"),
        "warnings", F.lit(1).cast("bigint").alias("_seq"))
    history = read_history(ws, history_root)
    history = ws.spark.createDataFrame([], run.schema) if history is None else history.withColumnRenamed("seq", "_seq")
    sinks.publish({"history": upsert_history(history, run)}, run.select("generated_at"), history_root)
    return read_manifest(ws, snapshot)
