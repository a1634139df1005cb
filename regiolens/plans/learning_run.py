"""The learning run: panel -> label gate -> split -> fit -> evaluate -> decide.

Fitting is the one eager step (Spark ML); everything around it is lazy
DataFrame code.  A run with any unknown label is blocked rather than
treating unknown days as negatives; so is one whose panel fails the training gate.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date
from hashlib import sha256

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolens.operators import learning, quality
from regiolens.plans.workspace import Workspace
from regiolens.session import FailedCheck, shared_root, work_dir
from regiolens.sources import sinks


@dataclass
class FittedCandidate:
    split: DataFrame
    encoded: DataFrame
    encoding: learning.Encoding
    model: LogisticRegressionModel
    scores: DataFrame  # region, day, label, probability over test rows
    model_path: str


def _check_gate(rows: DataFrame) -> None:
    failed = [r["check"] for r in learning.training_gate(rows).collect()]
    if failed:
        raise FailedCheck(f"training gate failed: {failed}")


def save_model(model: LogisticRegressionModel, encoding: learning.Encoding, split: DataFrame, path: str) -> None:
    """Save the model and, beside it, its encoding, training end day and day ranges."""
    model.write().overwrite().save(f"{path}/model")
    split.sparkSession.createDataFrame([(json.dumps(asdict(encoding)),)], "value string").coalesce(1).write.text(
        f"{path}/encoding")
    ranges = split.groupBy("part").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    ranges.coalesce(1).write.json(f"{path}/ranges")


@dataclass
class Champion:
    """A stored model with the encoding of its own training."""

    model: LogisticRegressionModel
    encoding: learning.Encoding
    trained_until: date

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Champion:
        encoding = learning.Encoding(**json.loads(spark.read.text(f"{path}/encoding").first()["value"]))
        last = spark.read.json(f"{path}/ranges").where("part = 'train'").select(F.to_date("last_day")).first()[0]
        return cls(LogisticRegressionModel.load(f"{path}/model"), encoding, last)

    @classmethod
    def current(cls, spark: SparkSession, registry: str) -> Champion | None:
        """The last promoted candidate of a registry."""
        latest = sinks.latest_snapshot(spark, registry)
        return None if latest is None else cls.load(spark, spark.read.json(f"{latest}/{sinks.MANIFEST}").first()["model_path"])

    def score(self, rows: DataFrame) -> DataFrame:
        return learning.score(self.model, learning.encode(rows, self.encoding))


def fit_candidate(ws: Workspace, save: bool = True, split: DataFrame | None = None) -> FittedCandidate:
    """Fit on the train rows of ``split``, by default the chronological one, and score its test rows."""
    split = ws.keep(learning.chronological_split(ws.training_panel) if split is None else split, "split")
    train_rows = split.where(F.col("part") == "train")
    _check_gate(train_rows)
    encoding = learning.fit_encoding(train_rows)
    encoded = ws.keep(learning.encode(split, encoding), "encoded")
    train = encoded.where(F.col("part") == "train")
    model = learning.fit_logistic(train)
    test = encoded.where(F.col("part") == "test")
    scores = ws.keep(learning.score(model, test).select(
        "region", "day", F.col("label").cast("tinyint").alias("label"), "probability"), "scores")
    path = work_dir(ws.spark, "candidate")
    if save:
        save_model(model, encoding, split, path)
    return FittedCandidate(split, encoded, encoding, model, scores, path)


def logistic_scores(spark, folder: str) -> DataFrame:
    """Candidate model probabilities for every test row (fails when the gate fails)."""
    return fit_candidate(Workspace(spark, folder)).scores


def serving_ready(ws: Workspace) -> Column:
    feed = ws.feed
    report = quality.quality_report(feed.flagged, feed.links, feed.measures, feed.unmapped,
                                     feed.duplicates)
    return quality.serving_readiness(report).select(F.max(F.col("ready").cast("int")) == 1).scalar()


def promotion_with_champion(ws: Workspace,
                            champion_rows: Callable[[DataFrame, Column], DataFrame] | None) -> DataFrame:
    """Decide promotion; ``champion_rows(train, holdout_start)`` picks the champion's train rows."""
    cand = fit_candidate(ws)
    test_start = cand.split.where(F.col("part") == "test").select(F.min("day")).scalar()
    cand_m = learning.metric_scalars(learning.classifier_metrics(cand.scores))
    base_m = learning.metric_scalars(learning.classifier_metrics(learning.prevalence_scores(cand.split)))
    champ_m, champ_end = None, None
    if champion_rows is not None:
        ch_train = champion_rows(cand.split.where(F.col("part") == "train"), test_start)
        ch_encoding = learning.fit_encoding(ch_train)
        ch_model = learning.fit_logistic(learning.encode(ch_train, ch_encoding))
        ch_scores = learning.score(ch_model, learning.encode(cand.split.where(F.col("part") == "test"), ch_encoding))
        champ_m = learning.metric_scalars(learning.classifier_metrics(ch_scores))
        champ_end = ch_train.select(F.max("day")).scalar()
    anchor = cand.scores.agg(F.count(F.lit(1)).alias("_n"))
    return learning.promotion_decision(anchor, cand_m, base_m, champ_m, champ_end, test_start,
                                       serving_ready(ws))


def promotion_decision(spark, folder: str) -> DataFrame:
    """Promotion of the candidate when no champion model exists yet."""
    return promotion_with_champion(Workspace(spark, folder), None)


REPORT = ("status string, verified_rows bigint, unknown_rows bigint, candidate_brier double, candidate_ap double, baseline_brier double, "
          "baseline_ap double, beats_baseline boolean, model_ready boolean")


def learning_report(ws: Workspace, champion_path: str | None = None) -> DataFrame:
    """One-row learning report: trained and compared, or blocked.

    Unknown labels block a run, and so does a panel that has too few days to split or fails the training gate: it has no
    model, but whatever needs the report, such as a snapshot, goes on.
    """
    panel = ws.training_panel
    counts = panel.agg(F.count_if(F.col("label").isNotNull()).alias("verified_rows"),
                       F.count_if(F.col("label").isNull()).alias("unknown_rows"), F.count_distinct("day").alias("days"))
    cand, found = None, counts.first()
    if found["unknown_rows"] == 0 and found["days"] >= learning.MIN_DAYS:
        try:
            cand = fit_candidate(ws)
        except FailedCheck:
            pass  # the training gate refused the panel
    if cand is None:
        null_d = F.lit(None).cast("double")
        return counts.select(
            F.lit("blocked").alias("status"),
            F.col("verified_rows").cast("bigint"), F.col("unknown_rows").cast("bigint"),
            null_d.alias("candidate_brier"), null_d.alias("candidate_ap"),
            null_d.alias("baseline_brier"), null_d.alias("baseline_ap"),
            F.lit(False).alias("beats_baseline"), F.lit(False).alias("model_ready"),
            F.lit(False).alias("_promote"), F.lit(None).cast("string").alias("_candidate_path"))
    test_start = cand.split.where(F.col("part") == "test").select(F.min("day")).scalar()
    cm = learning.metric_scalars(ws.keep(learning.classifier_metrics(cand.scores), "metrics"))
    bm = learning.metric_scalars(ws.keep(learning.classifier_metrics(learning.prevalence_scores(cand.split)), "metrics"))
    clean = F.lit(True)
    champ_m, champ_end = None, None
    if champion_path is not None:
        champion = Champion.load(ws.spark, champion_path)
        champ_end = F.lit(champion.trained_until)
        scored = champion.score(cand.split.where(F.col("part") == "test"))
        champ_m = learning.metric_scalars(ws.keep(learning.classifier_metrics(scored), "metrics"))
        clean = F.coalesce(champ_end < test_start, F.lit(False))
    feed = ws.feed
    report = quality.quality_report(feed.flagged, feed.links, feed.measures, feed.unmapped, feed.duplicates)
    gate = report.select(F.max(F.col("gate_passed").cast("int")) == 1).scalar()
    beats = learning.beats(cm, bm)
    ready = serving_ready(ws)
    out = counts.select(
        F.lit("trained").alias("status"),
        F.col("verified_rows").cast("bigint"), F.col("unknown_rows").cast("bigint"),
        cm.brier.alias("candidate_brier"), cm.ap.alias("candidate_ap"),
        bm.brier.alias("baseline_brier"), bm.ap.alias("baseline_ap"),
        beats.alias("beats_baseline"),
        F.coalesce(ready & beats & clean & gate, F.lit(False)).alias("model_ready"))
    decision = learning.promotion_decision(counts, cm, bm, champ_m, champ_end, test_start, ready)
    champion_brier = F.lit(None).cast("double") if champ_m is None else champ_m.brier
    return out.withColumn("_champion_brier", champion_brier).withColumn("_promote", decision.select(F.max(F.col("promote").cast("int"))).scalar() == 1) \
        .withColumn("_candidate_path", F.lit(cand.model_path))


def run_cycle(ws: Workspace, registry: str) -> DataFrame:
    """Learn, compare with the champion of ``registry`` and replace it on promotion; returns the written report."""
    latest = sinks.latest_snapshot(ws.spark, registry)
    champion = None if latest is None else ws.spark.read.json(f"{latest}/{sinks.MANIFEST}").first()["model_path"]
    rep = ws.keep(learning_report(ws, champion), "learning-report")
    row = rep.first()
    if row["status"] == "trained" and row["_promote"]:
        sinks.publish({}, rep.select(F.col("_candidate_path").alias("model_path")), registry)
    return rep.drop(*[c for c in rep.columns if c.startswith("_")])


def learning_cycle(spark, folder: str, registry_root: str | None = None) -> DataFrame:
    """The weekly learning run over the table folder.

    The panel is written (materialized) by the workspace and the report is
    written to the shared folder.  The current champion is the newest published entry of
    ``registry_root``, by default a registry of this table folder in the shared one.  A promoted
    candidate is published there as the new champion; the previous entry is never touched.
    """
    ws = Workspace(spark, folder)
    return run_cycle(ws, registry_root or f"{shared_root(ws.spark)}/regiolens/champions-{sha256(folder.encode()).hexdigest()[:12]}")
