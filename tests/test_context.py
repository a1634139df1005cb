import json
import math
import random

from pyspark.sql import functions as F

from regiolens.operators import context
from regiolens.operators.spatial import point_in_region, polygon_cells
from regiolens.sources.geojson import polygon_summary, region_polygons

# Shapes invented for the tests: a square with a square hole, a triangle, and
# a two-part multipolygon.
SQUARE_WITH_HOLE = {"type": "Polygon", "coordinates": [
    [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]]}
HOLE_FILL = {"type": "Polygon", "coordinates": [[[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]]}
ISLANDS = {"type": "MultiPolygon", "coordinates": [
    [[[10, 10], [11, 10], [11, 11], [10, 11], [10, 10]]],
    [[[12, 12], [13, 12], [12.5, 13], [12, 12]]]]}


def _shapes(spark):
    rows = [(1, "Outer", "4", json.dumps(SQUARE_WITH_HOLE)), (2, "Enclave", "4", json.dumps(HOLE_FILL)),
            (3, "Islands", "4", json.dumps(ISLANDS)), (4, None, "4", json.dumps(HOLE_FILL)),
            (5, "District", "6", json.dumps(HOLE_FILL)), (6, "Broken", "4", None),
            (7, "Garbled", "4", "{not json")]
    return spark.createDataFrame(rows, "feature_id long, name string, admin_level string, geometry string")


def test_polygons_kept_and_summarized(spark):
    got = {r.name: r for r in polygon_summary(region_polygons(_shapes(spark))).collect()}
    assert set(got) == {"Outer", "Enclave", "Islands"}
    assert (got["Outer"].parts, got["Outer"].holes) == (1, 1)
    assert (got["Islands"].parts, got["Islands"].min_lon, got["Islands"].max_lat) == (2, 10.0, 13.0)


def test_point_in_region_holes_boundaries_and_parts(spark):
    pts = spark.createDataFrame([
        (1, 0.5, 0.5), (2, 1.5, 1.5), (3, 4.0, 2.0), (4, 1.0, 1.0), (5, 10.5, 10.5),
        (6, 12.5, 12.4), (7, 20.0, 20.0), (8, 3.0, 0.0), (9, 1.5, 1.0)], "id long, lon double, lat double")
    got = point_in_region(pts, region_polygons(_shapes(spark)), cell=0.7)
    pairs = sorted((r.id, r.region) for r in got.collect())
    assert pairs == [(1, "Outer"), (2, "Enclave"), (5, "Islands"), (6, "Islands")]


def _brute_force(points, polygons):
    """Brute-force even-odd test in plain Python."""
    def on_seg(px, py, a, b):
        cross = (px - a[0]) * (b[1] - a[1]) - (py - a[1]) * (b[0] - a[0])
        return cross == 0 and min(a[0], b[0]) <= px <= max(a[0], b[0]) and min(a[1], b[1]) <= py <= max(a[1], b[1])

    def crossings(px, py, ring):
        n = 0
        for a, b in zip(ring, ring[1:] + ring[:1]):
            if (a[1] > py) != (b[1] > py) and px < (b[0] - a[0]) * (py - a[1]) / (b[1] - a[1]) + a[0]:
                n += 1
        return n

    out = set()
    for pid, px, py in points:
        for name, parts in polygons:
            rings = [r for p in parts for r in p]
            if any(on_seg(px, py, a, b) for r in rings for a, b in zip(r, r[1:] + r[:1])):
                continue
            if any(crossings(px, py, p[0]) % 2 == 1 and not any(crossings(px, py, h) % 2 == 1 for h in p[1:])
                   for p in parts):
                out.add((pid, name))
    return out


def test_point_in_region_matches_brute_force(spark):
    rnd = random.Random(7)
    points = [(i, round(rnd.uniform(-1, 14), 2), round(rnd.uniform(-1, 14), 2)) for i in range(400)]
    points += [(1000, 2.0, 2.0), (1001, 4.0, 4.0), (1002, 12.5, 13.0)]
    pdf = spark.createDataFrame(points, "id long, lon double, lat double")
    polys = region_polygons(_shapes(spark))
    got = {(r.id, r.region) for r in point_in_region(pdf, polys).collect()}
    shapes = [("Outer", [SQUARE_WITH_HOLE["coordinates"]]), ("Enclave", [HOLE_FILL["coordinates"]]),
              ("Islands", ISLANDS["coordinates"])]
    norm = [(n, [[[tuple(map(float, v)) for v in ring[:-1]] for ring in part] for part in parts])
            for n, parts in shapes]
    assert got == _brute_force(points, norm)


def test_detailed_polygon_is_cut_by_cell(spark):
    pick = random.Random(3)
    # an invented star with a hole, both of many corners
    ring = lambda size: [[math.cos(a / 50) * r, math.sin(a / 50) * r] for a in range(314) for r in [size * pick.uniform(0.8, 1)]]
    star = [[ring(3), ring(0.9)]]
    shapes = spark.createDataFrame([(1, "Star", "4", json.dumps({"type": "Polygon", "coordinates": star[0]}))],
                                   "feature_id long, name string, admin_level string, geometry string")
    points = [(i, pick.uniform(-3, 3), pick.uniform(-3, 3)) for i in range(600)] + [(700 + i, *star[0][0][i]) for i in range(50)]
    points += [(800 + i, i / 4 - 3, 0.5) for i in range(25)]
    frame = spark.createDataFrame(points, "id long, lon double, lat double")
    expected = _brute_force(points, [("Star", [[[tuple(v) for v in r] for r in star[0]]])])
    polygons = region_polygons(shapes)
    assert {(r.id, r.region) for r in point_in_region(frame, polygons, cell=0.25).collect()} == expected
    edges = [sum(len(r.edges) for p in row.cell_parts for r in p) for row in polygon_cells(polygons, 0.25).collect()]
    assert min(edges) == 0 and max(edges) < 200


def test_aerial_incidents_tags_and_copies(spark):
    # Incident rows invented for the tests.
    rows = [(1, "f1", "2026-01-01 10:00", 1.0, 1.0, "uav|raid", "h"),
            (1, "f2", "2026-01-01 10:00", 1.0, 1.0, "uav|raid", "h"),
            (2, "f1", "2026-01-01 11:00", 1.0, 1.0, "UAV", "h"),
            (3, "f1", "2026-01-01 12:00", 1.0, 1.0, "airstrike ", "h"),
            (4, "f1", "2026-01-01 13:00", 1.0, float("nan"), "airstrike", "h"),
            (5, "f1", "bad", 1.0, 1.0, "airstrike", "h"),
            (6, "f1", "2026-01-01 14:00", 1.0, 1.0, "airstrike|uav", "h")]
    df = spark.createDataFrame(rows, "incident_id long, src_file string, datetime string, lon double, "
                                     "lat double, event_type string, headline string")
    got = context.aerial_incidents(df).orderBy("occurred_at").collect()
    assert [(r.uav, r.airstrike) for r in got] == [(1, 0), (1, 1)]


def test_alert_minutes_clipped_and_open_alerts_counted(spark):
    aliases = spark.createDataFrame([("amber", "Amber Province", "short")], "alias string, region string, kind string")
    rows = [(1, "Amber", "2026-01-01 10:00", "2026-01-01 11:30"),
            (1, "Amber", "2026-01-01 10:00", "2026-01-01 11:30"),
            (2, " amber ", "2026-01-01 23:00", "2026-01-03 10:00"),
            (3, "AMBER", "2026-01-01 12:00", None),
            (4, "Amber", "2026-01-01 12:00", "2026-01-01 11:00"),
            (5, "Nowhere ", "2026-01-01 12:00", "2026-01-01 12:30"),
            (6, None, "2026-01-01 12:00", "2026-01-01 12:30"),
            (7, "Amber", "not recorded", "2026-01-01 12:30")]
    alerts = spark.createDataFrame(rows, "alert_id long, region string, started_at string, finished_at string")
    got = {r.region: r for r in context.interval_daily(context.alert_rows(alerts, aliases)).collect()}
    assert got["Amber Province"].alert_count == 4
    assert got["Amber Province"].alert_minutes == 90 + 1440 + 0
    assert got["Nowhere"].alert_minutes == 30
    assert len(got) == 2
