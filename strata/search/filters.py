"""Filters and rescoring on document tables: point regions, related tables and
function scores.  All are column expressions or joins, so they push down and
combine with the matchers in ``scoring``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def in_box(x: Column, y: Column, x_min: float, x_max: float, y_min: float, y_max: float) -> Column:
    return x.between(x_min, x_max) & y.between(y_min, y_max)


def within_distance(x: Column, y: Column, cx: float, cy: float, radius: float) -> Column:
    """Planar distance test (no square root: compares squared distances)."""
    return (x - F.lit(cx)) * (x - F.lit(cx)) + (y - F.lit(cy)) * (y - F.lit(cy)) <= F.lit(radius * radius)


def within_km(lat: Column, lon: Column, clat: float, clon: float, km: float) -> Column:
    """Great-circle (haversine) distance test for latitude/longitude points."""
    dlat = F.radians(lat - F.lit(clat))
    dlon = F.radians(lon - F.lit(clon))
    a = F.sin(dlat / 2) ** 2 + F.cos(F.radians(F.lit(clat))) * F.cos(F.radians(lat)) * F.sin(dlon / 2) ** 2
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a)) <= F.lit(km)


def in_polygon(x: Column, y: Column, vertices: Sequence[tuple[float, float]]) -> Column:
    """Even-odd ray casting against a fixed polygon, unrolled into one boolean expression."""
    inside = F.lit(False)
    n = len(vertices)
    for i in range(n):
        (x1, y1), (x2, y2) = vertices[i], vertices[(i + 1) % n]
        if y1 == y2:
            continue
        crosses = ((F.lit(y1) > y) != (F.lit(y2) > y)) & (x < F.lit((x2 - x1)) * (y - F.lit(y1)) / F.lit(y2 - y1) + F.lit(x1))
        inside = F.when(crosses, ~inside).otherwise(inside)
    return inside


def has_related(parents: DataFrame, children: DataFrame, key: str, condition: Column) -> DataFrame:
    """Parents with at least one related child meeting ``condition`` (has-child)."""
    return parents.join(children.where(condition).select(key).distinct(), key, "left_semi")


def with_parent(children: DataFrame, parents: DataFrame, key: str, condition: Column) -> DataFrame:
    """Children whose parent meets ``condition`` (has-parent)."""
    return children.join(parents.where(condition).select(key), key, "left_semi")


def rescore(hits: DataFrame, docs: DataFrame, id_col: str, factor: Column, pinned: Sequence = ()) -> DataFrame:
    """Multiply hit scores by a document function; pinned ids rank first, in the given order."""
    scored = hits.join(docs, id_col).withColumn("score", F.col("score") * factor)
    if not pinned:
        return scored.withColumn("pinned", F.lit(None).cast("int"))
    order = F.array_position(F.array(*[F.lit(p) for p in pinned]), F.col(id_col))
    return scored.withColumn("pinned", F.when(order > 0, order.cast("int")))
