from pyspark.sql import functions as F

from regiolens.operators.dedup import possible_duplicates
from tests.conftest import alias_frame


def test_groups_share_hour_region_and_category(spark):
    # Invented events: three spellings of one province at 23 h, and rows that differ in one respect each.
    events = spark.createDataFrame([
        (31, "2024-11-19 23:59:59", "KOBALT", "missile"), (32, "2024-11-19 23:00:00", "Cobalt", "Missile"),
        (33, "2024-11-19 23:31:00", "cobalt province", "missile"), (34, "2024-11-20 00:00:00", "Cobalt", "missile"),
        (35, "2024-11-19 23:10:00", "Basalt", "missile"), (36, "2024-11-19 23:10:00", "Cobalt", "uav"),
        (37, "2024-11-19 23:10:00", None, "missile"), (38, "2024-11-19 23:10:00", "Cobalt", None)],
        "event_id long, started_at string, region string, category string").withColumn(
        "started_at", F.to_timestamp("started_at"))
    got = {r.event_id: (r.group_size, r.region, r.category) for r in possible_duplicates(events, alias_frame(spark)).collect()}
    assert got == dict.fromkeys((31, 32, 33), (3, "Cobalt Province", "missile"))
