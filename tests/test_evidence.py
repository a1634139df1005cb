import datetime as dt
import random

from pyspark.sql import functions as F

from regiolens.operators.alert_spans import continuous_alerts, warning_times
from regiolens.operators.evidence import event_evidence

START = dt.datetime(2024, 1, 30, 20)


def test_evidence_equals_comparing_all_pairs(spark):
    pick = random.Random(2)
    events = [(i, START + dt.timedelta(minutes=pick.randrange(300)), pick.choice(["uav", "missile"]),
               set(pick.sample("ABC", pick.choice([0, 1, 1, 2]))), pick.choice([None, "a.test", "b.test", "c.test"])) for i in range(120)]
    linked = spark.createDataFrame([(i, t, c, r) for i, t, c, regions, _ in events for r in regions],
                                   "event_id long, started_at timestamp, category string, region string")
    source = spark.createDataFrame([(i, h and f"https://{h.upper()}/post") for i, *_, h in events], "event_id long, source_reference string")
    hour = lambda t: t.replace(minute=0)
    expected = {i: sorted({h} | {h2 for _, t2, c2, r2, h2 in events if (hour(t), c) == (hour(t2), c2) and r & r2} - {None} - {h} | {h} - {None})
                if h else sorted({h2 for _, t2, c2, r2, h2 in events if (hour(t), c) == (hour(t2), c2) and r & r2} - {None})
                for i, t, c, r, h in events}
    expected = {i: [h for h in hosts if h] for i, hosts in expected.items()}
    found = {r.event_id: r for r in event_evidence(linked, source).collect()}
    assert {i: r.hosts for i, r in found.items()} == expected
    assert all((r.sources, r.confidence) == (len(r.hosts), "probable" if len(r.hosts) > 1 else "reported") for r in found.values())


def test_busy_hour_is_looked_up_in_several_groups(spark):
    linked = spark.range(3000).select(F.col("id").alias("event_id"), F.lit(START).alias("started_at"), F.lit("uav").alias("category"),
                                      F.lit("A").alias("region"))
    source = spark.range(3000).select(F.col("id").alias("event_id"), F.concat(F.lit("https://h"), F.col("id") % 3, F.lit(".test/")).alias("source_reference"))
    found = event_evidence(linked, source)
    assert found.where("sources = 3").count() == 3000
    assert "salt" in found._jdf.queryExecution().optimizedPlan().toString()


def test_warning_times_equal_a_minute_by_minute_check(spark):
    pick = random.Random(4)
    at = lambda minute: START + dt.timedelta(minutes=minute)
    alerts = [(pick.choice("AB"), pick.randrange(4000), pick.choice([None, 0, 7, 30, 30, 1440 if i % 20 == 0 else 12])) for i in range(150)]
    alerts += [("A", 5000, 10), ("A", 5010, 10), ("A", 5021, 1), ("B", 9000, None)]
    running = {(r, m) for r, start, minutes in alerts for m in range(start, start + (minutes or 0))}
    events = [(i, pick.choice("ABC"), pick.randrange(-1500, 9000)) for i in range(400)] + [(900, "A", 5019), (901, "A", 5020), (902, "A", 5000)]
    linked = spark.createDataFrame([(i, r, at(m)) for i, r, m in events], "event_id long, region string, started_at timestamp")
    table = spark.createDataFrame([(r, at(m), float(n) if n is not None else None) for r, m, n in alerts],
                                  "region string, started_at timestamp, minutes double")
    found = {r.event_id: r for r in warning_times(linked, table).collect()}
    assert len(found) == len(events)
    first = at(min(m for _, m, _ in alerts)).date()
    for i, region, minute in events:
        row, since = found[i], minute
        while (region, since - 1) in running:
            since -= 1
        if at(minute).date() < first:
            assert row.alerted is None and row.lead_minutes is None
        elif (region, minute) in running:
            assert row.alerted and row.alert_started_at == at(since) and row.lead_minutes == minute - since
        else:
            assert row.alerted is False and row.alert_started_at is None
    assert continuous_alerts(table.limit(0)).count() == 0
