"""The learning run end to end over small invented tables whose labels are all known."""

import datetime as dt
import random
import tempfile

import pytest

from regiolens.plans import jobs, learning_run
from regiolens.session import FailedCheck

REGIONS = ["Amber Province", "Basalt Province", "Cobalt Province", "Dune Province"]
START = dt.date(2026, 1, 1)
DAYS = 260


def _tables(spark, rates=(0.05, 0.3, 0.55, 0.8), days=DAYS):
    """The rates are so unlike that a model beats the plain share."""
    rnd = random.Random(21)
    folder = tempfile.mkdtemp(prefix="regiolens-learning-")
    feed, certs = [], []
    for r_i, region in enumerate(REGIONS):
        rate = rates[r_i]
        for d in range(days):
            day = START + dt.timedelta(days=d)
            certs.append((region, dt.datetime.combine(day, dt.time()), True, f"ref-{r_i}-{d}"))
            if rnd.random() < rate:
                # feed rows invented for the test; the URL is a placeholder
                feed.append((f"{day} {rnd.randint(0, 23):02d}:00", None, "Shahed", "3", "1",
                             f"['{region}']", None, None, None, f"https://posts.example/{r_i}/{d}", None))
    cols = ("time_start string, time_end string, model string, launched string, destroyed string, "
            "affected_region string, target_main string, launch_place string, carrier string, "
            "source string, note string")
    spark.createDataFrame(feed, cols).write.parquet(f"{folder}/strike_feed.parquet")
    spark.createDataFrame([(r.lower(), r, "canonical") for r in REGIONS],
                          "alias string, region string, kind string").write.parquet(f"{folder}/region_aliases.parquet")
    spark.createDataFrame(certs, "region string, day timestamp, observed_complete boolean, "
                                 "source_reference string").write.parquet(f"{folder}/observation_days.parquet")
    return folder


def test_refused_panel_blocks_learning_and_nothing_that_needs_its_report(spark):
    folder = _tables(spark, (1.0, 1.0, 1.0, 0.95))  # events on nearly every day: too many for training
    report = learning_run.learning_cycle(spark, folder, registry_root=tempfile.mkdtemp(prefix="regiolens-registry-")).first()
    assert (report.status, report.unknown_rows, report.beats_baseline, report.model_ready) == ("blocked", 0, False, False)
    assert report.verified_rows > 0 and report.candidate_brier is None
    assert jobs.readiness_score(spark, folder).first().score > 0
    rules = {r.rule for r in jobs.quality_advice(spark, folder).collect()}
    assert "baseline_not_beaten" in rules and "unverified_outcomes" not in rules
    with pytest.raises(FailedCheck, match="prevalence_out_of_range"):
        learning_run.logistic_scores(spark, folder)


def test_short_panel_blocks_learning_and_gives_score_and_advice(spark):
    folder = _tables(spark, (1.0, 1.0, 1.0, 1.0), 38)
    assert jobs.readiness_score(spark, folder).first().score > 0
    assert "baseline_not_beaten" in {r.rule for r in jobs.quality_advice(spark, folder).collect()}


@pytest.mark.parametrize("days", [DAYS, 38])
def test_snapshot_is_published_without_a_model(spark, days):
    """Events on nearly every day, or a panel of too few days to split."""
    folder = _tables(spark, (1.0, 1.0, 1.0, 0.95), days)
    # made-up alert, incident and province
    spark.createDataFrame([(1, "Amber Province", "2026-01-02 10:00", "2026-01-02 11:00")], jobs.ALERT_SCHEMA).write.parquet(
        f"{folder}/alert_intervals.parquet")
    spark.createDataFrame([(1, "a.csv", "2026-01-02 10:00", 0.5, 0.5, "Birchton", "uav", "report")], jobs.INCIDENT_SCHEMA).write.parquet(
        f"{folder}/incident_points.parquet")
    spark.createDataFrame([(1, "Amber Province", "4", '{"type": "Polygon", "coordinates": [[[0, 0], [0, 1], [1, 1], [1, 0], [0, 0]]]}')],
                          "feature_id long, name string, admin_level string, geometry string").write.parquet(f"{folder}/region_shapes.parquet")
    manifest = jobs.snapshot_publish(spark, folder).first()
    assert manifest.gate_passed and not manifest.model_ready and manifest.score > 0 and manifest.sources == 3
