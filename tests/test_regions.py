import datetime as dt

from pyspark.sql import functions as F

from regiolens.operators import periods, regions

D = dt.date(2026, 1, 1)


def _marts(spark):
    """Invented marts: 3 regions with 12, 4 and 0 events, 2, 0 and 6 incidents; one more region is silent."""
    regional = spark.createDataFrame([(D, "Hill", 12, 9, 3, 0), (D, "Lake", 4, 0, 0, 4)],
                                     "day date, region string, events long, uav_events long, "
                                     "guided_bomb_events long, missile_events long")
    incidents = spark.createDataFrame([(D, "Hill", 2), (D, "Moor", 6)], "day date, region string, incidents long")
    alerts = spark.createDataFrame([(D, "Lake", 7, 45.5)], "day date, region string, alert_count long, alert_minutes double")
    names = spark.createDataFrame([("Hill",), ("Lake",), ("Moor",), ("Vale",)], "name string")
    return names, regional, incidents, alerts


def test_consensus_averages_shares_not_counts(spark):
    names, regional, incidents, alerts = _marts(spark)
    uni = regions.region_universe(names, regional, incidents, alerts)
    rows = {r.region: r for r in regions.source_consensus(uni, alerts).collect()}
    # event shares 75, 25, 0, 0 and incident shares 25, 0, 75, 0
    assert {k: r.consensus_share_pct for k, r in rows.items()} == {"Hill": 50.0, "Lake": 12.5, "Moor": 37.5, "Vale": 0.0}
    assert {k: r.evidence_sources for k, r in rows.items()} == {"Hill": 2, "Lake": 1, "Moor": 1, "Vale": 0}
    assert rows["Lake"].alerts == 7 and rows["Lake"].alert_minutes == 45.5


def test_index_sums_to_100_and_bands(spark):
    names, regional, incidents, alerts = _marts(spark)
    uni = regions.region_universe(names, regional, incidents, alerts)
    idx = regions.recency_weighted_index(uni, regional, alerts).collect()
    assert abs(sum(r.index_pct for r in idx) - 100) < 1e-9
    assert {r.band for r in idx} <= {"lower", "moderate", "elevated", "highest"}
    board = regions.region_leaderboard(regions.recency_weighted_index(uni, regional, alerts),
                                       regions.source_consensus(uni, alerts)).collect()
    places = [(r.board, r.place, r.region) for r in board if r.board == "consensus"]
    assert places == [("consensus", 1, "Hill"), ("consensus", 2, "Moor"), ("consensus", 3, "Lake"), ("consensus", 4, "Vale")]


def test_weekly_bins_end_on_monday(spark):
    days = [D + dt.timedelta(days=i) for i in range(0, 90, 3)]
    daily = spark.createDataFrame([(d, 1) for d in days], "day date, events long")
    bins = periods.adaptive_resample(daily).collect()
    assert all(b.bin.weekday() == 0 for b in bins)
    assert sum(b.events for b in bins) == len([d for d in days if d >= days[-1] - dt.timedelta(days=89)])
    assert [b.bin for b in bins] == sorted(b.bin for b in bins)
    assert bins[0].bin == D + dt.timedelta(days=(7 - D.weekday()) % 7)  # 2026-01-05 is a Monday


def test_bin_rule(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 6),)], "d date")
    r = df.select(periods.bin_of(F.col("d"), F.lit(200)).alias("m"), periods.bin_of(F.col("d"), F.lit(60)).alias("w"),
                  periods.bin_of(F.col("d"), F.lit(10)).alias("x")).first()
    assert r.m == dt.date(2026, 1, 1) and r.w == dt.date(2026, 1, 12) and r.x == dt.date(2026, 1, 6)


def test_kpis_unknown_incidents_are_null(spark):
    daily = spark.createDataFrame([(D + dt.timedelta(days=i), 2) for i in range(100)], "day date, events long")
    incidents = spark.createDataFrame([(D, "A", 4)], "day date, region string, incidents long")
    alerts = spark.createDataFrame([(D + dt.timedelta(days=99), "A", 3, 120.0)],
                                   "day date, region string, alert_count long, alert_minutes double")
    k = periods.period_kpis(daily, daily, incidents, alerts).first()
    assert k.events == 60 and k.incidents is None and k.alerts == 3 and k.alert_hours == 2.0
    assert k.alert_days == 1 and abs(k.alert_day_rate - 100 / 30) < 1e-9
    comp = {r.metric: r for r in periods.period_comparison(daily, daily, incidents, alerts).collect()}
    assert comp["events"].current == 60 and comp["events"].previous == 60 and comp["events"].change_pct == 0
    assert comp["alerts"].change_pct is None


def test_region_day_context_keeps_unknown_apart_from_zero(spark):
    d1, d2, d3 = D, D + dt.timedelta(days=1), D + dt.timedelta(days=2)
    regional = spark.createDataFrame([(d1, "A", 2, 2, 0, 0), (d3, "A", 1, 1, 0, 0)],
                                     "day date, region string, events long, uav_events long, "
                                     "guided_bomb_events long, missile_events long")
    incidents = spark.createDataFrame([(d1, "A", 4), (d2, "B", 1)], "day date, region string, incidents long")
    alerts = spark.createDataFrame([(d2, "A", 1, 30.0)], "day date, region string, alert_count long, alert_minutes double")
    daily = regional.select("day", "events")
    coverage = periods.source_coverage(daily, incidents, alerts)
    got = {(r.day, r.region): r for r in regions.region_day_context(regional, incidents, alerts, coverage).collect()}
    assert got[(d2, "B")].events == 0            # inside the primary source's days, no event
    assert got[(d3, "A")].incidents is None      # after the incident source's last day: unknown
    assert got[(d2, "A")].incidents == 0 and got[(d2, "A")].alert_count == 1
    assert got[(d1, "A")].alert_count is None    # before the alert source's first day
    assert got[(d3, "A")].alert_minutes is None
