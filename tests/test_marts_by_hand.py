"""Figures over small random marts, each compared with a plain count."""

import datetime as dt
import math
import random

import pytest

from regiolens.operators import periods, quality, regions

END = dt.date(2024, 6, 12)
REGIONS = ["Ash", "Bay", "Cove", "Dale"]


@pytest.fixture(scope="module")
def rows():
    """Random rows by mart; the last region never has an event, and incidents stop early."""
    pick = random.Random(12)
    back = lambda n: END - dt.timedelta(days=n)
    regional = [(back(n), r, *c, sum(c)) for n in range(130) for r in REGIONS[:3] if n == 0 and r == "Ash" or pick.random() < 0.4
                for c in [[pick.randrange(1, 4), pick.randrange(3), pick.randrange(3)]]]
    incidents = [(back(n), r, pick.randrange(1, 5)) for n in range(95, 150) for r in REGIONS if pick.random() < 0.3]
    alerts = [(back(n), r, pick.randrange(1, 4), pick.randrange(90) / 4) for n in range(-3, 140) for r in [*REGIONS, "elsewhere"] if pick.random() < 0.25]
    return regional, incidents, alerts


@pytest.fixture(scope="module")
def marts(spark, rows):
    regional = spark.createDataFrame(rows[0], "day date, region string, uav_events long, guided_bomb_events long, missile_events long, events long")
    return (regional, spark.createDataFrame(rows[1], "day date, region string, incidents long"),
            spark.createDataFrame(rows[2], "day date, region string, alert_count long, alert_minutes double"),
            regional.groupBy("day").sum("events").withColumnRenamed("sum(events)", "events"))


def test_period_slice(spark, rows, marts):
    regional, incidents, alerts, daily = marts
    first = min(r[0] for part in rows for r in part)
    for row in periods.period_slice(spark, daily, incidents, alerts).collect():
        start = {"all": first, "last_30": END - dt.timedelta(days=29), "last_90": END - dt.timedelta(days=89)}[row.preset]
        within = lambda days: sum(start <= d <= END for d in days)
        assert tuple(row)[1:] == (start, END, within({r[0] for r in rows[0]}), within(r[0] for r in rows[1]), within(r[0] for r in rows[2]))


def test_activity_calendar(rows, marts):
    regional, incidents, alerts, daily = marts
    found = periods.activity_calendar(daily, [daily, incidents, alerts], alerts).collect()
    assert [r.day for r in found] == [END - dt.timedelta(days=n) for n in reversed(range(90))]
    for row in found:
        own = [r for r in rows[2] if r[0] == row.day]
        assert (row.week_start, row.weekday) == (row.day - dt.timedelta(days=row.day.weekday()), row.day.weekday())
        assert (row.alerts, row.active) == (sum(r[2] for r in own), bool(own))
        assert math.isclose(row.alert_hours, sum(r[3] for r in own) / 60)


def test_region_comparison(spark, rows, marts):
    regional, _, alerts, _ = marts
    consensus = spark.createDataFrame([(r, float(i)) for i, r in enumerate(REGIONS)], "region string, consensus_share_pct double")
    everywhere = sum(r[2] for r in rows[2])
    for row in regions.region_comparison(consensus, regional, alerts).collect():
        own = [r for r in rows[0] if r[1] == row.region]
        assert tuple(row)[1:6] == (float(REGIONS.index(row.region)), len(own), *(sum(r[k] for r in own) for k in (2, 3, 4)))
        assert math.isclose(row.alert_share_pct, 100 * sum(r[2] for r in rows[2] if r[1] == row.region) / everywhere)


def test_recency_weighted_index(spark, rows, marts):
    regional, _, alerts, _ = marts
    last = max(r[0] for r in rows[2])
    since = lambda part, region, end, days, k: sum(r[k] for r in rows[part] if r[1] == region and r[0] > end - dt.timedelta(days=days))
    parts = {region: (since(0, region, END, 30, 5), since(0, region, END, 90, 5),
                      math.exp(-min([(END - r[0]).days for r in rows[0] if r[1] == region], default=365) / 30), since(2, region, last, 14, 2))
             for region in REGIONS}
    totals = [sum(p[k] for p in parts.values()) for k in range(4)]
    found = {r.region: r for r in regions.recency_weighted_index(spark.createDataFrame([(r,) for r in REGIONS], "region string"), regional, alerts).collect()}
    for region, part in parts.items():
        value = 100 * sum(w * p / t for w, p, t in zip((0.45, 0.25, 0.10, 0.20), part, totals))
        assert math.isclose(found[region].index_pct, value)
        assert found[region].band == ("lower" if value <= 2.5 else "moderate" if value <= 5 else "elevated" if value <= 8 else "highest")


def test_unmapped_spellings_are_ranked_by_events(spark):
    at = lambda n: dt.datetime(2024, 1, n)
    events = spark.createDataFrame([(i, at(i)) for i in range(1, 6)], "event_id long, started_at timestamp")
    tokens = spark.createDataFrame([(1, "the coast"), (4, "the coast"), (4, "the coast"), (2, "Coast"), (3, "upriver")], "event_id long, raw_region string")
    assert [tuple(r) for r in quality.unmapped_token_counts(tokens, events).collect()] == [
        ("the coast", 2, at(1), at(4)), ("Coast", 1, at(2), at(2)), ("upriver", 1, at(3), at(3))]
