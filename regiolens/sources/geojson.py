"""Boundaries from GeoJSON geometry text.

Each feature's geometry (Polygon or MultiPolygon, lon/lat) is parsed with
``from_json`` into ``parts: array<array<array<array<double>>>>`` (parts ->
rings -> vertices -> [lon, lat]); the first ring of a part is its outer ring,
the others are holes.  Only administrative level '4' features with a name
and a parsable geometry are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POLYGON = "struct<type:string, coordinates:array<array<array<double>>>>"
MULTI_POLYGON = "struct<type:string, coordinates:array<array<array<array<double>>>>>"
PROVINCE_LEVEL = "4"


def parse_parts(geometry_text):
    kind = F.get_json_object(geometry_text, "$.type")
    poly = F.from_json(geometry_text, POLYGON).getField("coordinates")
    multi = F.from_json(geometry_text, MULTI_POLYGON).getField("coordinates")
    return (F.when(kind == "Polygon", F.when(poly.isNotNull(), F.array(poly)))
            .when(kind == "MultiPolygon", multi))


def _valid_parts(parts):
    # every part has an outer ring with at least three vertices of two coordinates
    return F.coalesce(
        (F.size(parts) > 0) & F.forall(parts, lambda p: (F.size(p) > 0) & F.forall(
            p, lambda r: (F.size(r) >= 3) & F.forall(r, lambda v: (F.size(v) >= 2) & v[0].isNotNull() & v[1].isNotNull()))),
        F.lit(False))


def region_polygons(shapes: DataFrame, level: str | None = PROVINCE_LEVEL) -> DataFrame:
    """feature_id, name, parts (the nested rings), and a bounding box of outer rings."""
    df = shapes
    if level is not None and "admin_level" in df.columns:
        df = df.where(F.col("admin_level") == level)
    df = df.where(F.col("name").isNotNull() & F.col("geometry").isNotNull())
    df = df.withColumn("parts", parse_parts(F.col("geometry"))).where(_valid_parts(F.col("parts")))
    outer = F.flatten(F.transform("parts", lambda p: p[0]))
    return df.select(
        "feature_id", "name", "parts",
        F.array_min(F.transform(outer, lambda v: v[0])).alias("min_lon"),
        F.array_min(F.transform(outer, lambda v: v[1])).alias("min_lat"),
        F.array_max(F.transform(outer, lambda v: v[0])).alias("max_lon"),
        F.array_max(F.transform(outer, lambda v: v[1])).alias("max_lat"),
    )


def polygon_summary(polygons: DataFrame) -> DataFrame:
    return polygons.select(
        "feature_id", "name",
        F.size("parts").alias("parts"),
        F.aggregate(F.col("parts"), F.lit(0), lambda acc, p: acc + F.size(p) - 1).alias("holes"),
        "min_lon", "min_lat", "max_lon", "max_lat",
    )
