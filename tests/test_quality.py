import datetime as dt

import pytest
from pyspark.sql import functions as F

from regiolens.operators import quality


def _ev(spark, rows):
    return spark.createDataFrame(rows, "event_id long, started_at string, category string, confidence string") \
        .withColumn("started_at", F.to_timestamp("started_at"))


def _links(spark, rows):
    return spark.createDataFrame(rows, "event_id long, region string")


def _measures(spark, rows):
    return spark.createDataFrame(rows, "event_id long, category string, total long, resolved long")


def _empty(spark, schema):
    return spark.createDataFrame([], schema)


def _report(spark, ev, ln, ms, unmapped=None, dups=None):
    unmapped = unmapped if unmapped is not None else _empty(spark, "event_id long, raw_region string")
    dups = dups if dups is not None else _empty(spark, "record_hash string, source string")
    return quality.quality_report(ev, ln, ms, unmapped, dups).first()


def test_every_surplus_row_of_an_id_blocks(spark):
    ids = [7, 7, 7, 8, 9, 9]
    events = _ev(spark, [(i, f"2023-11-0{day} 06:30:00", "guided_bomb", "confirmed") for day, i in enumerate(ids, 1)])
    report = _report(spark, events, _links(spark, [(i, "Fjord") for i in (7, 8, 9)]), _measures(spark, []))
    assert (report.event_rows, report.blocking, report.gate_passed) == (6, 3, False)


def test_each_kind_of_warning_counts_and_none_blocks(spark):
    events = _ev(spark, [(1, "2023-02-01 00:00:00", "uav", None)] + [(i, "2023-03-20 12:00:00", "missile", "probable") for i in range(2, 8)])
    unmapped = spark.createDataFrame([(4, "upriver"), (4, "the coast"), (5, "upriver")], "event_id long, raw_region string")
    repeated = spark.createDataFrame([("f00", "https://a.example/3")], "record_hash string, source string")
    report = _report(spark, events, _links(spark, [(1, "Fjord")]), _measures(spark, [(2, "missile", 3, 4), (3, "missile", 4, 4)]), unmapped, repeated)
    # 3 spellings, 1 repeated row, 1 surplus of resolved ones, links 47 days behind, few of them lately
    assert (report.warnings, report.lag_days, report.blocking, report.gate_passed) == (7, 47, 0, True)


def _readiness(spark, starts, linked):
    """Report and readiness for invented events at the given starts, some of them linked."""
    events = _ev(spark, [(i, t, "missile", "reported") for i, t in enumerate(starts)])
    report = quality.quality_report(events, _links(spark, [(i, "Fjord") for i in linked]), _measures(spark, []),
                                    _empty(spark, "event_id long, raw_region string"), _empty(spark, "record_hash string, source string"))
    return report.first(), quality.serving_readiness(report).first()


def test_readiness_names_old_and_unknown_links(spark):
    starts = ["2024-06-01 00:00:00", "2024-06-15 00:00:00", "2024-06-15 23:59:59", "2024-06-16 00:00:00"]
    report, ready = _readiness(spark, starts, linked=[0])
    assert report.lag_days == 15 and ready.reasons == ["lag_over_14_days"]
    report, ready = _readiness(spark, starts[:3], linked=[0])
    assert report.lag_days == 14 and ready.ready and ready.reasons == []
    report, ready = _readiness(spark, starts, linked=[])
    assert report.lag_days is None and ready.reasons == ["low_coverage", "low_recent_coverage", "lag_unknown"]


def test_sources_without_host_form_one_row(spark):
    events = _ev(spark, [(i, "2024-06-01 00:00:00", "uav", "reported") for i in range(3)])
    provenance = spark.createDataFrame([(0, "https://a.example/1"), (1, "no host"), (2, None)], "event_id long, source_reference string")
    repeated = spark.createDataFrame([("h", "no host")], "record_hash string, source string")
    got = {r.host: (r.events, r.linked_events, r.negative_quantities, r.duplicate_groups) for r in quality.quality_by_source(
        events, _links(spark, [(1, "Fjord")]), _measures(spark, [(2, "uav", -4, 0)]),
        _empty(spark, "event_id long, raw_region string"), repeated, provenance).collect()}
    assert len(got) == 2 and got["a.example"] == (1, 0, 0, 0) and got[None] == (2, 1, 1, 1)


def test_integrity_counts(spark):
    ev = _ev(spark, [(1, "2026-04-01 10:00:00", "uav", "reported"), (2, None, None, "guess")])
    ln = _links(spark, [(1, "A"), (3, "A"), (None, "B")])
    ms = _measures(spark, [(1, "uav", -1, 0), (2, "uav", 5, 7), (2, "uav", None, 7)])
    r = quality.integrity_checks(ev, ln, ms).first()
    assert (r.duplicate_event_ids, r.invalid_event_dates, r.missing_categories, r.orphan_links,
            r.negative_quantities, r.resolved_above_total, r.blocking) == (0, 1, 1, 2, 1, 2, 5)
    checks = {(x.check, x.event_id) for x in quality.validate_events(ev).collect()}
    assert checks == {("null_start", 2), ("bad_confidence", 2)}


def _summary(spark, coverage, recent, blocking=0, unmapped=0, warnings=0, latest="2026-10-17 00:00:00"):
    return spark.createDataFrame(
        [(coverage, recent, blocking, unmapped, warnings, dt.datetime.fromisoformat(latest), 0)],
        "coverage double, recent_coverage double, blocking long, unmapped_rows long, warnings long, "
        "latest_event_at timestamp, lag_days long")


def test_score_adds_up_its_parts(spark):
    def points(coverage, recent, blocking, latest, beats):
        report = _summary(spark, coverage, recent, blocking=blocking, latest=latest)
        return quality.readiness_score(report, F.lit(beats), F.to_timestamp(F.lit("2023-06-10 12:00:00"))).first()

    # 30 + 25 * 0.2 / 0.4 + 20 * 0.1 / 0.4 + 15 * 0.75, then without the first part
    assert tuple(points(0.2, 0.1, 0, "2023-06-05 11:00:00", False)) == (5, 0.75, 59)
    assert points(0.2, 0.1, 3, "2023-06-05 11:00:00", False).score == 29
    # full marks need no more than 40 % coverage; the oldest feed keeps a tenth of its part
    assert points(0.4, 0.9, 0, "2023-06-10 12:00:00", True).score == 100
    assert points(0.0, 0.0, 1, "2022-01-01 00:00:00", None).score == 2


def test_advice_priorities(spark):
    rep = _summary(spark, 0.11, 0.31, unmapped=8, warnings=9)
    learning = spark.createDataFrame([("blocked", False, None, None)],
                                     "status string, beats_baseline boolean, candidate_ap double, baseline_ap double")
    readiness = spark.createDataFrame([(False,)], "ready boolean")
    got = [r.priority for r in quality.quality_advice(rep, learning, readiness, F.lit(2)).collect()]
    assert got == [99, 95, 90, 88, 75, 55]


def test_advice_all_clear(spark):
    rep = _summary(spark, 0.9, 0.9)
    learning = spark.createDataFrame([("trained", True, 0.6, 0.1)],
                                     "status string, beats_baseline boolean, candidate_ap double, baseline_ap double")
    readiness = spark.createDataFrame([(True,)], "ready boolean")
    got = [(r.rule, r.priority) for r in quality.quality_advice(rep, learning, readiness, F.lit(1)).collect()]
    assert got == [("strong_candidate", 25)]


def test_certificate_defects(spark):
    rows = [("A", dt.datetime(2026, 1, 1), True, "ref"), ("A", dt.datetime(2026, 1, 1), True, "ref"),
            ("A", dt.datetime(2026, 1, 2, 6), None, " "), ("B", dt.datetime(2026, 1, 1), False, None)]
    days = spark.createDataFrame(rows, "region string, day timestamp, observed_complete boolean, source_reference string")
    got = sorted((r.check, r.region) for r in quality.certificate_defects(days).collect())
    assert got == [("blank_reference", "A"), ("blank_reference", "B"), ("duplicate_key", "A"),
                   ("not_complete", "A"), ("not_complete", "B"), ("not_midnight", "A")]
    assert quality.valid_certificates(days).count() == 1


def test_parse_failures_counts(spark):
    feed = spark.createDataFrame([("2026-01-01", None), ("bad", " "), (" ", "2026-01-01 10:00")],
                                 "time_start string, time_end string")
    alerts = spark.createDataFrame([("2026-01-01", "x")], "started_at string, finished_at string")
    inc = spark.createDataFrame([("2026-01-01", 1.0, float("nan")), (None, None, 1.0)],
                                "datetime string, lon double, lat double")
    got = {(r.table_name, r.column_name): (r.rows, r.missing, r.unparsable)
           for r in quality.parse_failures(feed, alerts, inc).collect()}
    assert got[("strike_feed", "time_start")] == (3, 1, 1)
    assert got[("strike_feed", "time_end")] == (3, 2, 0)
    assert got[("alert_intervals", "finished_at")] == (1, 0, 1)
    assert got[("incident_points", "datetime")] == (2, 1, 0)
    assert got[("incident_points", "lat")] == (2, 1, 0)
    assert got[("incident_points", "lon")] == (2, 1, 0)


def test_gate_raises_after_report(spark):
    rep = spark.createDataFrame([(2,)], "blocking long")
    with pytest.raises(RuntimeError):
        quality.assert_gate(rep)
