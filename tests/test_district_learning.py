"""Successive learning runs, backtest and forecast over a small invented district network."""

import datetime as dt
import random
import tempfile

import pytest
from regiolens.plans import district_learning
from regiolens.plans.district_learning import DistrictWorkspace, learning_run
from regiolens.plans.learning_run import Champion
from regiolens.session import work_dir

START = dt.datetime(2024, 1, 1)
DISTRICTS = {"Alder": 0.05, "Birch": 0.3, "Cedar": 0.6, "Dogwood": 0.15, "Elder": 0.4}


def _folder(spark, more=(), days=300, unknown=None):
    """Spells of events: a day is likelier to have one after a day with one."""
    pick, folder, events, certificates = random.Random(9), tempfile.mkdtemp(prefix="regiolens-districts-"), [], []
    for district, rate in DISTRICTS.items():
        active = False
        for day in range(days):
            at = START + dt.timedelta(days=day)
            active = pick.random() < rate * (1.6 if active else 0.6) or day in (0, days - 1)
            if active:
                events += [(len(events), at + dt.timedelta(hours=pick.randrange(24)), district)] * pick.choice([1, 1, 2])
            if (district, day) != unknown:
                certificates.append((district, at, True, "made-up reference"))
    events += [(10_000 + i, START + dt.timedelta(days=day), district) for i, (day, district) in enumerate(more)]
    spark.createDataFrame(events, "event_id long, started_at timestamp, region string").write.parquet(f"{folder}/district_events.parquet")
    spark.createDataFrame(certificates, "region string, day timestamp, observed_complete boolean, source_reference string").write.parquet(
        f"{folder}/district_days.parquet")
    return folder


def test_champion_that_has_seen_the_holdout_is_no_rival_and_stays(spark):
    folder, registry = _folder(spark), work_dir(spark, "test-champions")
    assert learning_run(DistrictWorkspace(spark, folder), registry, 1).first().promoted
    champion = Champion.current(spark, registry)
    report = learning_run(DistrictWorkspace(spark, folder, "2024-08-01"), registry, 2).first()
    assert champion.trained_until >= report.holdout_start
    assert report.champion_brier is None and not report.promoted and not report.model_ready
    assert Champion.current(spark, registry).trained_until == champion.trained_until


def test_unknown_label_blocks_the_run(spark):
    folder = _folder(spark)
    ws = DistrictWorkspace(spark, folder)
    quiet = ws.training_panel.where("label = 0").first()
    blocked = _folder(spark, unknown=(quiet.region, (quiet.day - START.date()).days))
    report = learning_run(DistrictWorkspace(spark, blocked), work_dir(spark, "test-champions")).first()
    assert (report.status, report.promoted, report.model_ready, report.train_rows) == ("blocked", False, False, None)
    with pytest.raises(ValueError, match="known labels"):
        district_learning.holdout_backtest(spark, blocked)


def test_later_events_change_no_earlier_window(spark):
    starts = ("2024-07-15", "2024-08-15", "2024-09-15", "2025-01-01")
    before = district_learning.holdout_backtest(spark, _folder(spark), starts).collect()
    more = [(day, "Alder") for day in range(230, 300)]
    after = district_learning.holdout_backtest(spark, _folder(spark, more), starts).collect()
    assert len(before) == len(after) == 3
    assert before[0] == after[0] and before[2].positives < after[2].positives


def test_forecast_ignores_events_of_its_own_day(spark):
    registry = work_dir(spark, "test-champions")
    folder = _folder(spark)
    learning_run(DistrictWorkspace(spark, folder), registry)
    champion = Champion.current(spark, registry)
    rows = {r.region: r for r in district_learning.forecast(DistrictWorkspace(spark, folder), champion).collect()}
    again = _folder(spark, [(299, d) for d in DISTRICTS] * 5)
    assert set(rows) == set(DISTRICTS) and {r.day for r in rows.values()} == {dt.date(2024, 10, 26)}
    assert rows == {r.region: r for r in district_learning.forecast(DistrictWorkspace(spark, again), champion).collect()}
