import datetime as dt

import pytest
from pyspark.sql import functions as F

from regiolens.operators import features


def _events(spark, rows):
    return spark.createDataFrame(rows, "event_id long, region string, started_at string").withColumn(
        "started_at", F.to_timestamp("started_at"))


def test_trailing_windows_are_closed_below_and_open_above(spark):
    # One invented region: an event exactly 6 h, 24 h and 168 h before the last one, and one a second earlier each.
    times = ["2024-05-13 12:00:00", "2024-05-13 06:00:00", "2024-05-13 05:59:59", "2024-05-12 12:00:00", "2024-05-12 11:59:59",
             "2024-05-06 12:00:00", "2024-05-06 11:59:59"]
    events = _events(spark, [(i, "Fjord", t) for i, t in enumerate(times)] + [(99, "Fjord", times[0])])
    got = {r.event_id: (r.prev_6h, r.prev_24h, r.prev_168h) for r in features.trailing_event_counts(events).collect()}
    assert got[0] == got[99] == (1, 3, 5) and got[6] == (0, 0, 0)


def test_trailing_counts_match_brute_force(spark):
    import random
    rnd = random.Random(3)
    base = dt.datetime(2026, 1, 1)
    rows = [(i, rnd.choice(["A", "A", "A", "B", None]),
             (base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 40))).strftime("%Y-%m-%d %H:%M:%S"))
            for i in range(600)]
    got = {r.event_id: (r.prev_6h, r.prev_24h, r.prev_168h)
           for r in features.trailing_event_counts(_events(spark, rows)).collect()}
    parsed = [(i, g, dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")) for i, g, t in rows]
    for i, g, t in parsed:
        exp = tuple(sum(1 for _, g2, t2 in parsed if g2 == g and t - dt.timedelta(hours=h) <= t2 < t)
                    for h in (6, 24, 168))
        assert got[i] == exp


def _linked(spark, days, region="Fjord"):
    return spark.createDataFrame([(i, region, dt.datetime.fromisoformat(f"{d}T18:20:00")) for i, d in enumerate(days)],
                                 "event_id long, region string, started_at timestamp")


def _certificates(spark, rows):
    return spark.createDataFrame(rows, "region string, day timestamp, observed_complete boolean, source_reference string")


def test_lags_look_back_from_each_day(spark):
    panel = features.dense_panel(_linked(spark, ["2024-02-27", "2024-02-27", "2024-02-29", "2024-03-06"]))
    rows = {r.day: r for r in features.training_panel(panel, _certificates(spark, []), warmup_days=1).collect()}
    assert min(rows) == dt.date(2024, 2, 28) and max(rows) == dt.date(2024, 3, 5)
    leap, last = rows[dt.date(2024, 2, 29)], rows[dt.date(2024, 3, 5)]
    assert (leap.label, leap.prev_1d, leap.prev_7d, leap.days_since_last) == (1, 0, 2, 2)
    assert (last.label, last.prev_1d, last.prev_7d, last.prev_30d, last.days_since_last) == (None, 0, 3, 3, 5)


def test_only_valid_certificates_make_quiet_days(spark):
    days = [dt.datetime(2024, 7, d) for d in range(1, 7)]
    certificates = _certificates(spark, [
        ("Fjord", days[1], True, "log 1"), ("Fjord", days[2], True, "\t"), ("Fjord", days[3], None, "log 3"),
        ("Fjord", days[4].replace(hour=7), True, "log 4"), ("Fjord", days[5], True, "log 5"), ("Other", days[2], True, "log 6")])
    panel = features.dense_panel(_linked(spark, ["2024-07-01", "2024-07-06"]))
    labels = {r.day.day: r.label for r in features.certified_labels(panel, certificates).collect()}
    assert labels == {1: 1, 2: 0, 3: None, 4: None, 5: None, 6: 1}


def test_counts_and_certificates_do_not_pass_through_the_driver(spark, capsys, tmp_path):
    # read from files, whose small size would let Spark broadcast them
    _linked(spark, ["2024-07-01", "2024-07-06"]).write.parquet(f"{tmp_path}/linked")
    _certificates(spark, [("Fjord", dt.datetime(2024, 7, 2), True, "log 1")]).write.parquet(f"{tmp_path}/certificates")
    linked, certificates = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("linked", "certificates"))
    features.certified_labels(features.dense_panel(linked), certificates).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin [region") == 2 and "BroadcastHashJoin" not in plan


def test_panel_without_links_fails(spark):
    for linked in (_linked(spark, []), _linked(spark, ["2024-07-01"], region=None)):
        with pytest.raises(Exception, match="no linked event"):
            features.dense_panel(linked).collect()


def test_features_ignore_later_events(spark):
    days = ["2024-04-02", "2024-04-05", "2024-04-11", "2024-04-30"]
    columns = ["region", "day", "prev_1d", "prev_7d", "prev_30d", "days_since_last", "weekday", "month"]
    before, after = (features.training_panel(features.dense_panel(_linked(spark, x)), _certificates(spark, []), 0)
                     .where("day <= '2024-04-20'").select(columns).collect() for x in (days, days + ["2024-04-20", "2024-04-25"]))
    assert sorted(before) == sorted(after)


def test_trailing_counts_of_a_region_with_an_event_every_second(spark):
    events = spark.range(100_000).selectExpr("id as event_id", "'Amber Province' as region", "timestamp_seconds(1700000000 + id) as started_at")
    wrong = features.trailing_event_counts(events).where(
        "prev_6h != least(event_id, 21600) or prev_24h != least(event_id, 86400) or prev_168h != event_id")
    assert wrong.isEmpty()
