"""Point-in-polygon assignment as a grid equi-join plus an exact test.

Polygons are few and points many, so every polygon is cut into grid cells and
points join on their own cell.  A cell keeps the edges that pass through it, and for one corner of it the
number of edges that a ray to +lon crosses.  From a point, a path right to the cell's border and along it
to that corner meets only edges of the cell: so a cell far from any boundary holds no edge at all, however
detailed the polygon.  The test runs inside one expression:

* a point on any edge or vertex (outer ring or hole) is on the boundary and
  is not inside;
* otherwise it is inside a part when path and ray together cross the part's outer
  ring an odd number of times and none of its holes an odd number of
  times (even-odd rule); inside the feature when inside any part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CELL_DEGREES = 0.5
#: How far a cell's border for paths lies outside the cell: so odd that neither vertices nor points lie on it.
BESIDE = 0.0000123456789


def _edges(ring: Column) -> Column:
    """Consecutive vertex pairs of a ring, closing it when the last vertex differs."""
    closed = F.when(
        (F.element_at(ring, 1)[0] == F.element_at(ring, -1)[0]) &
        (F.element_at(ring, 1)[1] == F.element_at(ring, -1)[1]), ring
    ).otherwise(F.concat(ring, F.array(F.element_at(ring, 1))))
    return F.transform(
        F.slice(closed, 1, F.size(closed) - 1),
        lambda v, i: F.struct(
            v[0].alias("x1"), v[1].alias("y1"),
            closed[i + 1][0].alias("x2"), closed[i + 1][1].alias("y2")),
    )


def polygon_edges(polygons: DataFrame) -> DataFrame:
    """Replace ``parts`` (vertex rings) by edge rings."""
    return polygons.withColumn(
        "edge_parts", F.transform("parts", lambda p: F.transform(p, _edges))).drop("parts")


def _on_edge(e: Column, x: Column, y: Column) -> Column:
    cross = (x - e.x1) * (e.y2 - e.y1) - (y - e.y1) * (e.x2 - e.x1)
    return ((cross == 0) &
            (x >= F.least(e.x1, e.x2)) & (x <= F.greatest(e.x1, e.x2)) &
            (y >= F.least(e.y1, e.y2)) & (y <= F.greatest(e.y1, e.y2)))


def _border(cx: Column, cy: Column, cell: float) -> tuple[Column, Column]:
    """The corner of a cell where paths end: its right border and its lower one."""
    return (cx + 1) * cell + BESIDE, cy * cell - BESIDE


def _right_of(e: Column, x: Column, y: Column) -> Column:
    """Whether an edge crosses the ray from a point to +lon, and where."""
    return F.when((e.y1 > y) != (e.y2 > y), F.try_divide((e.x2 - e.x1) * (y - e.y1), e.y2 - e.y1) + e.x1)


def _cut(ring: Column, right: Column, low: Column, cell: float) -> Column:
    """A ring's edges that pass through a cell, and how many the ray from its corner crosses."""
    left, top = right - (cell + 2 * BESIDE), low + (cell + 2 * BESIDE)
    crossed = F.filter(ring, lambda e: F.coalesce(right < _right_of(e, right, low), F.lit(False)))
    near = F.filter(ring, lambda e: (F.greatest(e.x1, e.x2) >= left) & (F.least(e.x1, e.x2) <= right) &
                    (F.greatest(e.y1, e.y2) >= low) & (F.least(e.y1, e.y2) <= top))
    return F.struct(F.size(crossed).alias("crossed"), near.alias("edges"))


def _crossings(ring: Column, x: Column, y: Column, right: Column, low: Column) -> Column:
    across = F.filter(ring.edges, lambda e: F.coalesce(_right_of(e, x, y).between(x, right) & (_right_of(e, x, y) > x), F.lit(False)))
    along = F.filter(ring.edges, lambda e: F.coalesce(F.when(
        (e.x1 > right) != (e.x2 > right), F.try_divide((e.y2 - e.y1) * (right - e.x1), e.x2 - e.x1) + e.y1).between(low, y), F.lit(False)))
    return ring.crossed + F.size(across) + F.size(along)


def strictly_inside(parts: Column, x: Column, y: Column, right: Column, low: Column) -> Column:
    """Whether a point lies inside, given the parts of a polygon as cut for the point's cell and the cell's corner."""
    on_boundary = F.exists(parts, lambda p: F.exists(p, lambda ring: F.exists(ring.edges, lambda e: _on_edge(e, x, y))))
    odd = lambda ring: _crossings(ring, x, y, right, low) % 2 == 1
    inside = F.exists(parts, lambda p: odd(p[0]) & ~F.exists(F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0))), odd))
    return ~on_boundary & inside


def polygon_cells(polygons: DataFrame, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """(cx, cy) grid cells that a polygon may cover, with its parts as cut for the cell."""
    cells = (polygon_edges(polygons)
             .withColumn("cx", F.explode(F.sequence(F.floor(F.col("min_lon") / cell),
                                                    F.floor(F.col("max_lon") / cell))))
             .withColumn("cy", F.explode(F.sequence(F.floor(F.col("min_lat") / cell),
                                                    F.floor(F.col("max_lat") / cell)))))
    corner = _border(F.col("cx"), F.col("cy"), cell)
    parts = F.transform("edge_parts", lambda p: F.transform(p, lambda ring: _cut(ring, *corner, cell)))
    return cells.select("cx", "cy", F.col("name").alias("region"), "feature_id", parts.alias("cell_parts"))


def point_in_region(points: DataFrame, polygons: DataFrame, lon: str = "lon", lat: str = "lat",
                    cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """One row per (point, feature) with the point strictly inside the feature.

    ``points`` must have non-null, non-NaN coordinates; ``polygons`` comes from
    ``region_polygons``.  Adds ``region`` (the feature name) and ``feature_id``.
    """
    x, y = F.col(lon), F.col(lat)
    keyed = points.withColumn("_cx", F.floor(x / cell)).withColumn("_cy", F.floor(y / cell))
    joined = keyed.join(polygon_cells(polygons, cell), (F.col("_cx") == F.col("cx")) & (F.col("_cy") == F.col("cy")))
    return joined.where(strictly_inside(F.col("cell_parts"), x, y, *_border(F.col("cx"), F.col("cy"), cell))).drop("_cx", "_cy", "cx", "cy", "cell_parts")
