"""The periodic refresh: one run from a new raw feed to a published snapshot.

A run normalizes the feed, reports its quality, applies the gate, learns, publishes and joins the
history.  A run that fails on the way leaves the last snapshot and the history as they were.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolens.plans import learning_run, publishing
from regiolens.plans.workspace import Workspace
from regiolens.session import is_failed_check
from regiolens.sources import sinks

STATUS = ("generated_at timestamp, status string, blocking bigint, warnings bigint, snapshot_at timestamp, event_rows bigint, "
          "latest_event_at timestamp, history_runs bigint")


def _learn(ws: Workspace, registry: str) -> DataFrame:
    """The learning report; blocked, without figures, when the data may not be used for training."""
    try:
        return learning_run.run_cycle(ws, registry)
    except (PySparkException, RuntimeError, ValueError) as error:
        if not is_failed_check(error):
            raise
        return ws.spark.createDataFrame([("blocked", *[None] * 6, False, False)], learning_run.REPORT)


def refresh(spark: SparkSession, folder: str, feed: DataFrame, generated_at: str, root: str) -> DataFrame:
    """One run over ``feed`` and the other tables of ``folder``; returns its status as one row.

    ``root`` keeps the outputs of all runs in sub-folders: ``feed``, ``quality``, ``learning``, ``champions``,
    ``snapshots`` and ``history``.  The status is ``feed_failed`` when the feed breaks a check of normalization (a bad start time,
    a missing column), ``gate_failed`` when the quality report has blocking errors, else ``published``.  Any other
    failure, such as a full disk, is raised.  Blocked learning stops nothing.  The other columns say what
    readers find after the run.
    """
    ws = Workspace(spark, folder, tables={"strike_feed": feed})
    status, quality = "published", None
    try:
        publishing.publish_feed(ws, f"{root}/feed")
    except (PySparkException, ValueError) as error:
        if not is_failed_check(error):
            raise
        status = "feed_failed"
    if status != "feed_failed":
        quality = publishing.publish_report(ws, f"{root}/quality").first()
        if quality["blocking"] > 0:
            status = "gate_failed"
    if status == "published":
        learned = _learn(ws, f"{root}/champions")
        sinks.publish({"learning_report": learned}, learned.select("status"), f"{root}/learning")
        publishing.publish_snapshot(ws, generated_at, f"{root}/snapshots", f"{root}/history", learned)
    snapshot = sinks.latest_snapshot(ws.spark, f"{root}/snapshots")
    current = publishing.read_manifest(ws, snapshot).first() if snapshot else None
    history = publishing.read_history(ws, f"{root}/history")
    seen = [current and current[c] for c in ("generated_at", "event_rows", "latest_event_at")]
    at = ws.spark.range(1).select(F.to_timestamp(F.lit(generated_at))).first()[0]
    return ws.spark.createDataFrame([(at, status, quality and quality["blocking"], quality and quality["warnings"], *seen,
                                      history.count() if history is not None else 0)], STATUS)
