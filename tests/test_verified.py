import datetime as dt

from pyspark.sql import functions as F

from regiolens.operators import history, verified
from regiolens.operators.ranking import number_rows

COLS = ("event_id string, date date, oblast string, title string, attack_types string, summary string, "
        "damage string, casualties string, source_name string, source_url string, image_urls string, "
        "image_alts string, image_license string, is_verified boolean")


def _card(eid, day, oblast, urls, alts, url="https://amber.gov.example/news/1", verified_flag=True,
          title="t", summary="s", source="Amber office"):
    return (eid, day if isinstance(day, dt.date) else dt.date(2026, 3, day), oblast, title, "uav", summary, None, None, source, url, urls, alts,
            None, verified_flag)


def _cards(spark):
    # Curated cards invented for the tests; hosts use the reserved example domain.
    rows = [
        _card("e1", 30, "Amber", "assets/events/1.jpg | https://media.amber.gov.example/2.jpg|", "one|two"),
        _card("e1", 30, "Amber", "assets/events/1.jpg | https://media.amber.gov.example/2.jpg|", "one|two"),
        _card("e2", 29, "Amber", "http://elsewhere.example/x.jpg", "", url="http://amber.gov.example/a"),
        _card("e3", 28, "Basalt", "", None, source="Basalt office", summary=" "),
        _card("e4", 27, "Basalt", "a|b|c|d", "x", url="amber.gov.example/no-scheme"),
        _card("e5", 1, "Cobalt", "assets/events/5.jpg", "five"),
        _card("e6", 29, "Cobalt", "assets/events/6.jpg", "six", verified_flag=False),
        _card("e7", dt.date(2026, 2, 28), "Cobalt", "assets/events/7.jpg", "seven"),
    ]
    return spark.createDataFrame(rows, COLS)


def test_feed_window_order_and_media(spark):
    feed = verified.verified_feed(_cards(spark)).collect()
    assert [(r.place, r.event_id, r.media) for r in feed] == [
        (1, "e1", 2), (2, "e2", 1), (3, "e3", 0), (4, "e4", 4), (5, "e5", 1)]
    assert [(r.place, r.event_id) for r in verified.verified_feed(_cards(spark), region="Basalt").collect()] == [(1, "e3"), (2, "e4")]
    s = verified.verified_feed_summary(verified.verified_feed(_cards(spark))).first()
    assert (s.cards, s.sources, s.media_shown) == (5, 2, 7)
    featured = verified.latest_per_region(verified.verified_feed(_cards(spark))).collect()
    assert [(r.place, r.oblast) for r in featured] == [(1, "Amber"), (4, "Basalt"), (5, "Cobalt")]


def test_media_rows(spark):
    m = sorted((r.event_id, r.position, r.caption, r.kind) for r in verified.explode_media(_cards(spark)).collect())
    assert ("e1", 0, "one", "repository") in m and ("e1", 1, "two", "remote") in m
    assert [x for x in m if x[0] == "e4"] == [("e4", 0, "x", "remote"), ("e4", 1, "Event photo", "remote"),
                                              ("e4", 2, "Event photo", "remote")]
    assert not [x for x in m if x[0] == "e3"]


def test_audit(spark):
    got = {(r.check, r.event_id) for r in verified.feed_audit(_cards(spark)).collect()}
    assert ("duplicate_id", "e1") in got
    assert ("bad_source", "e2") in got and ("bad_media", "e2") in got
    assert ("bad_source", "e4") in got and ("caption_mismatch", "e4") in got
    assert ("empty_text", "e3") in got and ("unverified", "e6") in got
    assert ("caption_mismatch", "e2") in got
    assert not [c for c in got if c[1] in ("e5", "e7")]


def test_history_last_row_wins_and_retention(spark):
    cols = ", ".join(f"{c} string" for c in history.HISTORY_COLUMNS)
    rows = [(str(i % 5),) + (None,) * 8 + (i,) for i in range(12)]
    df = spark.createDataFrame(rows, cols + ", _seq long")
    new = spark.createDataFrame([("new",) + (None,) * 8 + (0,)], cols + ", _seq long")
    out = history.upsert_history(df, new, keep=4).orderBy("seq").collect()
    assert [r.generated_at for r in out] == ["2", "3", "4", "new"]
    assert [r.seq for r in out] == [1, 2, 3, 4]


def test_places_are_gapless_over_many_partitions(spark):
    rows = spark.range(20_000).selectExpr("id", "id % 7 as x")
    found = number_rows(rows.repartition(9), [F.desc("x"), F.asc("id")]).orderBy("place").collect()
    assert [r.place for r in found] == list(range(1, 20_001))
    assert [(r.x, r.id) for r in found] == sorted(((r.x, r.id) for r in found), key=lambda r: (-r[0], r[1]))
    assert number_rows(rows.limit(0), [F.asc("id")]).count() == 0
