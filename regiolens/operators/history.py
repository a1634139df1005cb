"""Run history of published snapshots: upsert by run time, bounded retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RETAINED_RUNS = 104
HISTORY_COLUMNS = ("generated_at", "latest_source_event_at", "technical_readiness_score",
                   "region_coverage_rate", "recent_region_coverage_90d",
                   "candidate_average_precision", "candidate_brier_score",
                   "model_ready_for_serving", "warnings")


def upsert_history(history: DataFrame, new_runs: DataFrame, keep: int = RETAINED_RUNS,
                   order: str = "_seq") -> DataFrame:
    """Append ``new_runs`` after ``history`` (both carry an append order column ``order``).

    For each ``generated_at`` the last row wins; runs are then ordered by the
    first appearance of their ``generated_at`` and only the newest ``keep``
    are retained.  ``seq`` numbers the kept runs from 1.
    """
    h = history.select(F.lit(0).alias("_src"), order, *HISTORY_COLUMNS)
    n = new_runs.select(F.lit(1).alias("_src"), order, *HISTORY_COLUMNS)
    allr = h.unionByName(n)
    w = Window.partitionBy("generated_at")
    ranked = (allr.withColumn("_first", F.min(F.struct("_src", order)).over(w))
              .withColumn("_last", F.max(F.struct("_src", order)).over(w))
              .where(F.struct("_src", order) == F.col("_last")))
    keep_order = Window.orderBy(F.desc("_first"))
    kept = ranked.withColumn("_k", F.row_number().over(keep_order)).where(F.col("_k") <= keep)
    return kept.select(F.row_number().over(Window.orderBy("_first")).cast("int").alias("seq"),
                       *HISTORY_COLUMNS)
