"""Learning over the districts of a monitoring network in which every day is certified.

Each run trains a candidate, compares it with the prevalence baseline and with the stored champion on the
same holdout, and replaces the champion only on promotion.  A backtest refits the model for
past quarters, and the forecast applies the champion to the newest day.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from regiolens.operators import features, learning, quality
from regiolens.plans.learning_run import Champion, fit_candidate
from regiolens.plans.workspace import Workspace
from regiolens.session import work_dir
from regiolens.sources import sinks

SECOND_HALF = "2024-07-01"
QUARTERS = ("2024-01-01", "2024-04-01", "2024-07-01", "2024-10-01", "2025-01-01")
REPORT = ("run int, status string, train_rows bigint, test_rows bigint, holdout_start date, candidate_brier double, "
          "candidate_ap double, baseline_brier double, baseline_ap double, champion_brier double, champion_ap double, "
          "promoted boolean, model_ready boolean")
BACKTEST = ("holdout_start date, train_rows bigint, test_rows bigint, positives bigint, candidate_brier double, "
            "candidate_ap double, candidate_auc double, baseline_brier double, baseline_ap double, beats_baseline boolean")


class DistrictWorkspace(Workspace):
    """The panel of the districts, from the events started before a day."""

    def __init__(self, spark: SparkSession, folder: str, before: str | None = None):
        super().__init__(spark, folder)
        self.before = before

    @cached_property
    def events(self) -> DataFrame:
        rows = self.table("district_events")
        return rows if self.before is None else rows.where(F.col("started_at") < F.to_timestamp(F.lit(self.before)))

    @cached_property
    def panel(self) -> DataFrame:
        days = self.events.where("region is not null").select("region", "event_id", F.to_date("started_at").alias("started_at"))
        return self.keep(features.dense_panel(days.distinct()), "panel")

    @cached_property
    def certificates(self) -> DataFrame:
        return self.table("district_days")

    def ready(self) -> bool:
        """Whether enough events have a region, also lately."""
        events = self.events.groupBy("event_id").agg(F.min("started_at").alias("started_at"),
                                                     F.bool_or(F.col("region").isNotNull()).alias("linked"))
        return quality.serving_readiness(quality.label_coverage(events, events.where("linked"))).first()["ready"]

    def has_unknown_labels(self) -> bool:
        return not self.training_panel.where("label is null").isEmpty()


def _metrics(scored: DataFrame) -> tuple[Row, learning.Metrics]:
    row = learning.classifier_metrics(scored).first()
    return row, learning.Metrics(*(F.lit(row[c]).cast("double") for c in ("brier_score", "average_precision")))


def _decide(ws: Workspace, **columns) -> Row:
    return ws.spark.range(1).select(*(c.alias(name) for name, c in columns.items())).first()


def learning_run(ws: DistrictWorkspace, registry: str, number: int = 1) -> DataFrame:
    """Train, compare and promote or keep; returns the written one-row report.

    A run with an unknown label is blocked and trains nothing.  The champion is the last candidate
    promoted in ``registry``; it is compared only if its training ended before the holdout, and a champion that reached
    into it is never replaced by this run.
    """
    report = dict.fromkeys(x.split()[0] for x in REPORT.split(", ")) | {"run": number, "promoted": False, "model_ready": False}
    if ws.has_unknown_labels():
        report["status"] = "blocked"
        return ws.keep(ws.spark.createDataFrame([tuple(report.values())], REPORT), "learning-report")
    candidate = fit_candidate(ws)
    test = candidate.split.where("part = 'test'")
    start = test.select(F.min("day")).first()[0]
    own, own_metrics = _metrics(candidate.scores)
    base, base_metrics = _metrics(learning.prevalence_scores(candidate.split))
    champion = Champion.current(ws.spark, registry)
    clean = champion is None or champion.trained_until < start
    rival, rival_metrics = _metrics(ws.keep(champion.score(test).select("label", "probability"), "champion-scores")) if champion and clean else (None, None)
    ready = ws.ready()
    decision = learning.promotion_decision(
        ws.spark.range(1), own_metrics, base_metrics, rival_metrics, F.lit(champion.trained_until if champion else None),
        F.lit(start), F.lit(ready)).first() if clean else None
    beats = _decide(ws, beats=learning.beats(own_metrics, base_metrics))["beats"]
    report |= {"status": "trained", "train_rows": candidate.split.where("part = 'train'").count(), "test_rows": own["rows"],
               "holdout_start": start, "candidate_brier": own["brier_score"], "candidate_ap": own["average_precision"],
               "baseline_brier": base["brier_score"], "baseline_ap": base["average_precision"],
               "champion_brier": rival and rival["brier_score"], "champion_ap": rival and rival["average_precision"],
               "promoted": bool(decision and decision["promote"]), "model_ready": ready and beats and clean}
    written = ws.keep(ws.spark.createDataFrame([tuple(report.values())], REPORT), "learning-report")
    if report["promoted"]:
        sinks.publish({}, ws.spark.createDataFrame([(candidate.model_path,)], "model_path string"), registry)
    return written


def successive_runs(spark: SparkSession, folder: str, registry: str) -> tuple[DistrictWorkspace, DataFrame]:
    """A run over the events before the second half of 2024, then one over all; the latter's tables and both reports."""
    first = learning_run(DistrictWorkspace(spark, folder, SECOND_HALF), registry, 1)
    ws = DistrictWorkspace(spark, folder)
    return ws, first.union(learning_run(ws, registry, 2))


def trained_learning_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """The reports of two successive learning runs that start without a champion."""
    return successive_runs(spark, folder, work_dir(spark, "champions"))[1]


def holdout_backtest(spark: SparkSession, folder: str, starts: tuple[str, ...] = QUARTERS) -> DataFrame:
    """Model and baseline in each past period, both fitted on the days before it alone.

    A period ends where the next one of ``starts`` begins; one without rows is left out.  Fails on an unknown label and
    when the days before a period may not be used for training.
    """
    ws = DistrictWorkspace(spark, folder)
    if ws.has_unknown_labels():
        raise ValueError("a backtest needs known labels on every day")
    found = []
    for start, end in zip(starts, starts[1:]):
        split = ws.training_panel.where(F.col("day") < F.lit(end).cast("date")).withColumn(
            "part", F.when(F.col("day") < F.lit(start).cast("date"), "train").otherwise("test"))
        if split.where("part = 'test'").isEmpty():
            continue
        fitted = fit_candidate(ws, save=False, split=split)
        own, own_metrics = _metrics(fitted.scores)
        base, base_metrics = _metrics(learning.prevalence_scores(fitted.split))
        found.append((date.fromisoformat(start), fitted.split.where("part = 'train'").count(), own["rows"], own["positives"],
                      own["brier_score"], own["average_precision"], own["roc_auc"], base["brier_score"], base["average_precision"],
                      _decide(ws, beats=learning.beats(own_metrics, base_metrics))["beats"]))
    return ws.spark.createDataFrame(found, BACKTEST)


def forecast(ws: DistrictWorkspace, champion: Champion) -> DataFrame:
    """The champion's probability of an event in each district on the newest day of the panel.

    That day may be incomplete: its own events enter neither the features nor the model.
    """
    newest = ws.panel.select(F.max("day")).scalar()
    rows = features.panel_features(ws.panel, ws.certificates).where(F.col("day") == newest).withColumn("part", F.lit("newest"))
    return champion.score(rows).select("region", "day", "probability", F.lit(champion.trained_until).alias("trained_until"))


def district_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast of the champion that two successive learning runs leave; no rows unless the model is ready."""
    registry = work_dir(spark, "champions")
    ws, reports = successive_runs(spark, folder, registry)
    champion = Champion.current(ws.spark, registry)
    if champion is None or not reports.where("run = 2").first()["model_ready"]:
        return ws.spark.createDataFrame([], "region string, day date, probability double, trained_until date")
    return forecast(ws, champion)
