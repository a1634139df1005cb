import pytest
from pyspark.sql import functions as F

from regiolens.operators import rollups

# Five invented events over two days; event 13 lies in three regions and 15 has no start.
EVENTS = [(11, "2025-03-07 04:30:00", "uav"), (12, "2025-03-07 21:05:00", "guided_bomb"), (13, "2025-03-08 00:00:00", "uav"),
          (14, "2025-03-08 17:45:00", None), (15, None, "missile")]
MEASURES = [(11, "uav", 7, 7), (12, "guided_bomb", 4, None), (13, "uav", 21, 6), (14, "missile", 2, 5), (15, "missile", 90, 1)]
LINKS = [(11, "North"), (13, "North"), (13, "East"), (13, "West"), (13, "West"), (12, None), (15, "East")]


@pytest.fixture
def events(spark):
    return spark.createDataFrame(EVENTS, "event_id long, started_at string, category string").withColumn(
        "started_at", F.to_timestamp("started_at"))


@pytest.fixture
def measures(spark):
    return spark.createDataFrame(MEASURES, "event_id long, category string, total long, resolved long")


@pytest.fixture
def linked(spark, events):
    return rollups.linked_facts(events, spark.createDataFrame(LINKS, "event_id long, region string"))


def test_daily_totals_count_each_event_once(events, measures):
    got = {r.day.day: tuple(r)[1:] for r in rollups.daily_totals(rollups.event_facts(events, measures)).collect()}
    # events, total, resolved, then events per category: uav, guided_bomb, missile
    assert got == {7: (2, 11, 7, 1, 1, 0), 8: (2, 23, 11, 1, 0, 1)}


def test_repeated_events_or_measures_fail(events, measures):
    with pytest.raises(Exception, match="not unique on the right"):
        rollups.daily_totals(rollups.event_facts(events.union(events.limit(1)), measures)).collect()
    with pytest.raises(Exception, match="not unique on the left"):
        rollups.daily_totals(rollups.event_facts(events, measures.union(measures.limit(1)))).collect()


def test_region_rollups_count_links(linked):
    daily = {(r.day.day, r.region): (r.events, r.uav_events) for r in rollups.region_daily(linked).collect()}
    assert daily == {(7, "North"): (1, 1), (8, "North"): (1, 1), (8, "East"): (1, 1), (8, "West"): (1, 1)}
    summary = [(r.region, r.events, r.active_days, r.first_day.day, r.last_day.day) for r in rollups.region_summary(linked).collect()]
    assert summary == [("North", 2, 2, 7, 8), ("East", 1, 1, 8, 8), ("West", 1, 1, 8, 8)]


def test_resolution_needs_both_figures_in_order(events, measures):
    facts = rollups.event_facts(events, measures)
    daily = rollups.resolution_daily(facts)
    assert {(r.day.day, r.category): (r.total, r.resolved, r.difference) for r in daily.collect()} == {
        (7, "uav"): (7, 7, 0), (8, "uav"): (21, 6, 15)}
    coverage = rollups.pair_coverage(facts).first()
    assert (coverage.measure_rows, coverage.comparable_rows, coverage.excluded_rows) == (4, 2, 2)
    assert {r.category: r.rate for r in rollups.resolution_rates(daily).collect()} == {None: 13 / 28, "uav": 13 / 28}


def test_category_mix_is_relative_to_its_scope(events, measures, linked):
    mix = {(r.scope, r.category): (r.value, round(r.share_pct, 3))
           for r in rollups.category_mix(rollups.event_facts(events, measures), linked).collect()}
    assert mix == {("national", "uav"): (28, 82.353), ("national", "guided_bomb"): (4, 11.765), ("national", "missile"): (2, 5.882),
                   ("North", "uav"): (2, 100.0), ("East", "uav"): (1, 100.0), ("West", "uav"): (1, 100.0)}


def test_period_mix_covers_chosen_days_and_regions(events, measures, linked):
    facts = rollups.event_facts(events, measures)
    one_day = rollups.period_region_mix(facts, linked, "2025-03-08", "2025-03-08", "East")
    # value, share, per missile, then the national resolution figures
    assert {(r.scope, r.category): tuple(r)[2:] for r in one_day.collect()} == {
        ("national", "uav"): (21, 2100 / 23, 10.5, 21, 6, 6 / 21), ("national", "missile"): (2, 200 / 23, 1.0, None, None, None),
        ("national", "all"): (23, 100.0, 11.5, 21, 6, 6 / 21),
        ("East", "uav"): (1, 100.0, None, 21, 6, 6 / 21), ("East", "all"): (1, 100.0, None, 21, 6, 6 / 21)}
    everything = rollups.period_region_mix(facts, linked, "2025-01-01", "2025-12-31").where("category != 'all'")
    assert sorted(everything.select("scope", "category", "value", "share_pct").collect()) == sorted(
        rollups.category_mix(facts, linked).collect())


def test_plans_of_stored_feeds_neither_join_nor_expand(spark, data_dir):
    import os

    from regiolens.plans.workspace import Workspace

    ws = Workspace(spark, os.path.join(data_dir, "sf0.001"))
    for frame in (rollups.daily_totals(ws.feed.facts), rollups.region_daily(ws.feed.linked)):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and "Expand" not in plan
