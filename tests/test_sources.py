import tempfile

import pytest

from regiolens.sources.tables import csv_contract_scan, feed_csv_scan, incident_file_union, multi_file_scan

REQUIRED = ("time_start", "model", "launched", "destroyed", "source")


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_contract_scan_renames_and_checks(spark):
    d = tempfile.mkdtemp(prefix="regiolens-csv-")
    # rows invented for the test
    _write(f"{d}/feed.csv", ' time_start ,model,launched,destroyed,affected region,source\n'
                            '2026-01-01 10:00,Shahed,5,3,"[\'Amber\', \'Basalt\']",https://posts.example/1\n')
    df = csv_contract_scan(spark, f"{d}/feed.csv", REQUIRED, {"affected region": "affected_region"})
    row = df.first()
    assert "affected_region" in df.columns and row.affected_region == "['Amber', 'Basalt']"
    assert row.launched == "5"
    _write(f"{d}/bad.csv", "time_start,model,source\n2026-01-01,x,y\n")
    with pytest.raises(ValueError, match=r"\['destroyed', 'launched'\]"):
        csv_contract_scan(spark, f"{d}/bad.csv", REQUIRED)


def test_multi_file_scan_unions_by_name(spark):
    d = tempfile.mkdtemp(prefix="regiolens-multi-")
    # rows invented for the test
    _write(f"{d}/a.csv", "datetime,lon,lat,event_type\n2026-01-01,1.0,2.0,uav\n")
    _write(f"{d}/b.csv", "lat,datetime,headline\n3.0,2026-02-01,h\n")
    cols = ["datetime", "lon", "lat", "event_type", "headline"]
    rows = sorted(multi_file_scan(spark, [f"{d}/a.csv", f"{d}/b.csv"], cols).collect())
    assert [tuple(r) for r in rows] == [("2026-01-01", "1.0", "2.0", "uav", None),
                                        ("2026-02-01", None, "3.0", None, "h")]
    empty = multi_file_scan(spark, [], cols)
    assert empty.count() == 0 and empty.columns == cols


def test_feed_text_comes_back_exactly(spark):
    d = tempfile.mkdtemp(prefix="regiolens-csv-")
    # deliberately awkward text, invented for the test: padding, quotes, backslash, line breaks
    _write(f"{d}/feed.csv", 'time_start,model,launched,destroyed,source,note\n'
                            '2026-01-01," a ""b"", ",12.0,"","x\\","one\r\ntwo\n"\n')
    row = feed_csv_scan(spark, f"{d}/feed.csv").first()
    assert (row.model, row.launched, row.destroyed, row.source, row.note) == (' a "b", ', "12.0", None, "x\\", "one\r\ntwo\n")
    assert row.affected_region is None and len(row) == 11


def test_incident_files_keep_names_and_numbers(spark):
    d = tempfile.mkdtemp(prefix="regiolens-months-")
    # rows invented for the test
    _write(f"{d}/incidents_2026_01.csv", "datetime,lon,lat,headline\n2026-01-01,1.5,NaN,h\n2026-01-01,1.5,NaN,h\n")
    _write(f"{d}/incidents_2026_02.csv", "lat,datetime,language\n3,2026-02-01,en\n")
    rows = [(r.src_file, r.datetime, r.lon, r.lat, r.headline) for r in incident_file_union(spark, d).collect()]
    assert sorted(rows, key=str) == [("incidents_2026_01.csv", "2026-01-01", 1.5, None, "h")] * 2 + [
        ("incidents_2026_02.csv", "2026-02-01", None, 3.0, None)]
    absent = incident_file_union(spark, f"{d}/absent")
    assert absent.count() == 0 and absent.dtypes == incident_file_union(spark, d).dtypes
