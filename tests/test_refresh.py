import datetime as dt
import os

from pyspark.sql import functions as F

from regiolens.operators.overview import period_overview


def test_overview_of_a_period_by_hand(spark):
    day = lambda n: dt.date(2024, 3, n)
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    counts = "uav_events long, guided_bomb_events long, missile_events long"
    marts = {
        "daily_totals": frame([(day(2), 9, 9, 0, 0), (day(8), 4, 1, 0, 3), (day(11), 5, 5, 0, 0), (day(20), 2, 0, 2, 0)], f"day date, events long, {counts}"),
        "region_daily": frame([(day(11), "A", 5, 5, 0, 0)], f"day date, region string, events long, {counts}"),
        "incident_daily": frame([(day(12), "A", 3, 2, 1), (day(12), "B", 1, 1, 0)], "day date, region string, incidents long, uav_incidents long, airstrike_incidents long"),
        "interval_daily": frame([(day(11), "A", 2, 90.0), (day(11), "B", 1, 30.0), (day(15), "B", 1, 0.0), (day(16), "B", 7, 7.0)],
                                "day date, region string, alert_count long, alert_minutes double"),
        "source_coverage": frame([("incidents", day(10), day(12))], "source string, first_day date, last_day date"),
        "region_universe": frame([("A",), ("B",), ("C",)], "region string"),
    }
    cards = frame([("A", 2), ("a", 1), (None, 4)], "oblast string, media int")
    found = {(r.start_day.day, r.scope): r for r in period_overview(marts, cards, [(day(11), day(15)), (day(16), day(20))]).collect()}
    assert len(found) == 8
    whole = found[11, "national"]
    assert (whole.events, whole.previous_events, whole.change_pct, whole.uav_events, whole.missile_events) == (5, 4, 25.0, 5, 0)
    assert (whole.incidents, whole.uav_incidents, whole.alerts, whole.alert_hours, whole.alert_days, whole.alert_day_rate) == (4, 3, 4, 2.0, 2, 40.0)
    assert (whole.cards, whole.media, found[11, "A"].cards, found[11, "A"].media, found[11, "C"].cards) == (3, 7, 1, 2, 0)
    assert (found[11, "A"].events, found[11, "A"].change_pct, found[11, "C"].incidents, found[11, "C"].alert_hours) == (5, None, 0, 0.0)
    assert found[16, "national"].incidents is found[16, "A"].uav_incidents is None
    assert (found[16, "national"].previous_events, found[16, "A"].previous_events, found[16, "A"].change_pct) == (5, 5, -100.0)
