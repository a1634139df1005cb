import pytest
from pyspark.sql import functions as F

from regiolens.operators.feed import alias_resolution, duplicate_audit, normalize_feed
from tests.conftest import alias_frame, feed_frame

# Feed rows below are invented for the tests; the URLs are placeholders.
SRC = "https://posts.example/1"


def _tables(spark, rows):
    return normalize_feed(feed_frame(spark, rows), alias_frame(spark))


def test_links_and_quantities_stay_apart(spark):
    t = _tables(spark, [
        {"time_start": "2024-08-30T23:15:00Z", "model": "KAB-500", "launched": "6.0", "destroyed": "n/a",
         "affected_region": "Basalt\u00a0and Kobalt, Birchton", "source": SRC},
        {"time_start": "2024-09-02 06:40", "model": "Shahed", "launched": "9007199254740993", "destroyed": "0",
         "affected_region": '["amber", "Atlantis"]', "source": SRC},
    ])
    events = {r.category: r for r in t.events.collect()}
    assert events["guided_bomb"].region is None and events["uav"].region == "Amber Province"
    assert sorted(r.region for r in t.links.collect()) == ["Amber Province", "Amber Province", "Basalt Province", "Cobalt Province"]
    assert sorted((r.total, r.resolved) for r in t.measures.collect()) == [(6, None), (9007199254740993, 0)]
    assert [r.raw_region for r in t.unmapped.collect()] == ["Atlantis"]


def test_mixed_dates_ids_and_duplicates(spark):
    base = {"model": "Shahed", "launched": "5", "source": SRC, "affected_region": "Amber"}
    t = _tables(spark, [
        dict(base, time_start="2026-01-01 20:00"),
        dict(base, time_start="2026-01-03"),
        dict(base, time_start="2026-01-04 08:00", destroyed="1"),
        dict(base, time_start="2026-01-04 08:00", destroyed="2"),
        dict(base, time_start="2026-01-05 08:00"),
        dict(base, time_start="2026-01-05 08:00 "),
    ])
    assert t.events.count() == 5
    assert t.events.where(F.col("started_at").isNull()).count() == 0
    dup = t.duplicates.collect()
    assert len(dup) == 1 and dup[0].duplicate_count == 2


def test_regions_come_from_both_columns(spark):
    t = _tables(spark, [{"time_start": "2024-02-11 01:20", "model": "Kh-59", "launched": "2", "source": SRC,
                         "affected_region": "Cobalt", "target_main": "birchton"}])
    assert sorted(r.region for r in t.links.collect()) == ["Amber Province", "Cobalt Province"]
    assert t.events.first().region is None


def test_repeated_tokens_link_once_and_unmapped_keep_case(spark):
    t = _tables(spark, [{"time_start": "2026-01-01", "model": "x", "launched": "1", "source": SRC,
                         "affected_region": "amber, AMBER, Nowhere, nowhere, Nowhere"}])
    assert t.links.count() == 1
    assert t.events.first().region == "Amber Province"
    assert sorted(r.raw_region for r in t.unmapped.collect()) == ["Nowhere", "nowhere"]


def test_unparsable_start_fails(spark):
    t = _tables(spark, [{"time_start": "yesterday", "model": "x", "launched": "1", "source": SRC}])
    with pytest.raises(Exception, match="unparsable time_start"):
        t.events.collect()


def test_duplicate_audit_counts_rows_that_normalization_rejects(spark):
    # made-up rows; the first repeats with other padding and a bad start time
    rows = [{"time_start": t, "model": "Geran ", "source": "https://a.example/9", "note": n} for t, n in (
        ("soon", "x"), (" soon", "x"), ("soon", "x "), ("soon", "y"), ("2024-01-01", None))]
    found = [(r.time_start.strip(), r.model.strip(), r.duplicate_count) for r in duplicate_audit(feed_frame(spark, rows)).collect()]
    assert found == [("soon", "Geran", 3)]


def test_missing_required_column_fails(spark):
    raw = feed_frame(spark, [{"time_start": "2026-01-01", "source": SRC}]).drop("launched")
    with pytest.raises(ValueError, match="launched"):
        normalize_feed(raw, alias_frame(spark))


def test_alias_resolution_ignores_case_and_padding(spark):
    raw = feed_frame(spark, [{"time_start": "2026-01-01", "source": SRC, "affected_region": " AMBER \t"},
                             {"time_start": "2026-01-01", "source": SRC, "affected_region": "Birchton, Zed"}])
    alerts = spark.createDataFrame([(1, "amber"), (2, " Kobalt "), (3, None)], "alert_id long, region string")
    got = {r.raw: r for r in alias_resolution(raw, alerts, alias_frame(spark)).collect()}
    assert got["AMBER"].canonical == "Amber Province" and got["AMBER"].recognized
    assert got["amber"].canonical == "Amber Province"
    assert got[" Kobalt "].canonical == "Cobalt Province"
    assert got["Birchton"].canonical == "Amber Province"
    assert got["Zed"].canonical == "Zed" and not got["Zed"].recognized
    assert got["AMBER"].occurrences == 1


def test_join_path_equals_in_row_path(spark, data_dir):
    import os

    from regiolens.operators.aliases import AliasDictionary
    from regiolens.operators.feed import collapse, feed_tables, joined_feed_tables, parse_events
    from regiolens.sources.tables import read_table

    folder = os.path.join(data_dir, "sf0.001")
    parsed = parse_events(collapse(read_table(spark, folder, "strike_feed")))
    aliases = AliasDictionary(read_table(spark, folder, "region_aliases"))
    a, b = feed_tables(parsed, aliases), joined_feed_tables(parsed, aliases)
    for name in ("events", "event_regions", "unmapped_regions", "measures"):
        x, y = a.as_dict()[name], b.as_dict()[name]
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_large_dictionary_path(spark, data_dir, monkeypatch):
    import os

    from regiolens.operators import aliases as alias_module
    from regiolens.operators.feed import normalize_feed
    from regiolens.sources.tables import read_table

    folder = os.path.join(data_dir, "sf0.001")
    raw, al = read_table(spark, folder, "strike_feed"), read_table(spark, folder, "region_aliases")
    small = normalize_feed(raw, al).as_dict()
    monkeypatch.setattr(alias_module, "MAP_ENTRY_LIMIT", 5)
    large = normalize_feed(raw, al).as_dict()
    for name in ("events", "event_regions", "unmapped_regions"):
        assert small[name].exceptAll(large[name]).count() == 0
        assert large[name].exceptAll(small[name]).count() == 0


def test_merge_compares_the_events_once_for_all_tables(spark, capsys):
    from regiolens.operators.merge import EVENT_TABLES, merge_tables

    # made-up feed: one stored row, one new one
    row = {"time_start": "2024-05-01 10:00", "model": "Shahed", "launched": "3", "destroyed": "1", "source": "https://a.example/1",
           "affected_region": "Amber and Nowhere"}
    rows = [row, row | {"launched": "4"}]
    stored = normalize_feed(feed_frame(spark, rows[:1]), alias_frame(spark)).as_dict()
    merged = merge_tables(stored, normalize_feed(feed_frame(spark, rows), alias_frame(spark)))
    assert sorted(r.status for r in merged["events"].collect()) == ["inserted", "kept"]
    for name in EVENT_TABLES:
        assert merged[name].count() == 2
        merged[name].explain()
        assert "LeftAnti" not in capsys.readouterr().out


def test_each_alias_is_found_inside_the_rows(spark):
    from regiolens.operators.aliases import AliasDictionary

    aliases = AliasDictionary(alias_frame(spark))
    found = aliases.resolve(alias_frame(spark).select("alias", "region"), "alias")
    assert found.where("recognized and canonical = region").count() == found.count() == 9
    assert aliases.resolve(spark.createDataFrame([("ambex",), (None,)], "alias string"), "alias").where("recognized").count() == 0
