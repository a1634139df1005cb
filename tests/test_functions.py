import datetime as dt

from pyspark.sql import functions as F

from regiolens.functions.categories import classify
from regiolens.functions.hashing import id_from_hash, record_hash
from regiolens.functions.parsing import parse_instant, parse_integer
from regiolens.functions.text import region_tokens


def _one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_instant_forms(spark):
    got = _one(spark, [
        "2024-03-05 21:30", "2024-03-05 21:30:00", "2024-03-05T21:30:00Z",
        "2024-03-05T23:30:00+02:00", " 2024-03-05 21:30:00.123456 ", "2024-03-05",
        "2024-13-45 10:00", "not recorded", "", None, "05/03/2024", "2024-02-30",
        "2024-03-05 21:30:00.1234567-01:30"], parse_instant)
    base = dt.datetime(2024, 3, 5, 21, 30)
    assert got[:4] == [base] * 4
    assert got[4] == base.replace(microsecond=123456)
    assert got[5] == dt.datetime(2024, 3, 5)
    assert got[6:12] == [None] * 6
    assert got[12] == dt.datetime(2024, 3, 5, 23, 0, 0, 123456)


def test_instants_with_a_zone_and_no_seconds(spark):
    got = _one(spark, ["2024-03-05 21:30Z", "2024-03-05T23:30+02:00", "2024-03-05 24:00Z", "2024-03-05Z"], parse_instant)
    assert got == [dt.datetime(2024, 3, 5, 21, 30)] * 2 + [None] * 2


def test_integer_text(spark):
    got = _one(spark, ["12", " 12.0 ", "\t7\t", "", "n/a", None, "12.5", "-1", "3e1"], parse_integer)
    assert got == [12, 12, 7, None, None, None, None, -1, 30]


def test_region_token_lists(spark):
    cases = {
        "['A', 'B']": ["A", "B"],
        '["A", "B"]': ["A", "B"],
        "['A', 'B',]": ["A", "B"],
        "['A', 'B'": ["['A'", "'B'"],
        "A and B": ["A", "B"],
        "A, B and C": ["A", "B", "C"],
        "[' a ', 'A', 'a']": ["a", "A", "a"],
        "  ": [], "[]": [], "{}": [], "South": ["South"],
        "Andover": ["Andover"],
    }
    got = _one(spark, list(cases) + [None], region_tokens)
    assert got[:-1] == list(cases.values())
    assert got[-1] == []


def test_fingerprint_laws(spark):
    cols = ["a", "b"]
    df = spark.createDataFrame([("x", None), ("x ", None), ("X", None), ("x", None)], "a string, b string")
    rows = df.select(record_hash(cols).alias("h")).withColumn("id", id_from_hash(F.col("h"))).collect()
    assert rows[0].h == rows[1].h == rows[3].h
    assert rows[0].h != rows[2].h
    assert all(0 < r.id < 2 ** 60 for r in rows)
    import hashlib
    payload = "a=x\\x1fb="
    assert rows[0].h == hashlib.sha256(payload.encode()).hexdigest()
    assert rows[0].id == int(rows[0].h[:15], 16)


def test_category_rules(spark):
    got = _one(spark, ["Shahed-136", "KAB-500 guided bomb", "Kh-101 missile", None,
                       "Drone with KAB", "Iskander", "GERBERA decoy"], classify)
    assert got == ["uav", "guided_bomb", "missile", "missile", "uav", "missile", "uav"]
