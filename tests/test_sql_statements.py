"""Jobs against DuckDB statements of the same results over the sf0.01 tables."""

import math
import os

import duckdb
import pytest

from regiolens.operators import context, feed, quality, verified
from regiolens.plans import jobs

CASES = [
    ("record_fingerprint", feed.RECORD_FINGERPRINT_SQL, ["strike_feed"]),
    ("feed_duplicate_audit", feed.FEED_DUPLICATE_AUDIT_SQL, ["strike_feed"]),
    ("category_rules", feed.CATEGORY_RULES_SQL, ["strike_feed"]),
    ("certificate_audit", quality.CERTIFICATE_AUDIT_SQL, ["observation_days"]),
    ("verified_feed", verified.VERIFIED_FEED_SQL, ["verified_cards"]),
    ("verified_feed_summary", verified.VERIFIED_FEED_SUMMARY_SQL, ["verified_cards"]),
    ("explode_media", verified.EXPLODE_MEDIA_SQL, ["verified_cards"]),
    ("interval_daily", context.INTERVAL_DAILY_SQL, ["alert_intervals", "region_aliases"]),
    ("parse_failures", quality.PARSE_FAILURES_SQL, ["strike_feed", "alert_intervals", "incident_points"]),
    ("aerial_incidents", context.AERIAL_INCIDENTS_SQL, ["incident_points"]),
    ("category_summary", feed.CATEGORY_SUMMARY_SQL, ["strike_feed"]),
    ("feed_measures", feed.FEED_MEASURES_SQL, ["strike_feed"]),
    ("daily_totals", feed.DAILY_TOTALS_SQL, ["strike_feed"]),
    ("resolution_daily", feed.RESOLUTION_DAILY_SQL, ["strike_feed"]),
    ("pair_coverage", feed.PAIR_COVERAGE_SQL, ["strike_feed"]),
    ("calendar_features", feed.CALENDAR_FEATURES_SQL, ["strike_feed"]),
    ("feed_provenance", feed.FEED_PROVENANCE_SQL, ["strike_feed"]),
    ("latest_per_region", verified.LATEST_PER_REGION_SQL, ["verified_cards"]),
]


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


@pytest.mark.parametrize("name,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, name, sql, tables):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)
    got = sorted((tuple(_norm(v) for v in row) for row in getattr(jobs, name)(spark, folder).collect()), key=repr)
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
            else:
                assert x == y
