"""Nearest-centroid assignment and Lloyd k-means over coordinate columns.

Assignment is a pure column expression (centroids inlined as literals), so it
runs inside whole-stage code generation with no shuffle.  Each round then needs
one partial-aggregated ``groupBy(cluster)``; only ``k`` centroids ever reach the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel


def squared_distances(coords: Sequence[str], centroids: Sequence[Sequence[float]]) -> list[Column]:
    out = []
    for c in centroids:
        terms = [(F.col(a) - F.lit(float(v))) * (F.col(a) - F.lit(float(v))) for a, v in zip(coords, c)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        out.append(total)
    return out


def assign_clusters(
    df: DataFrame, coords: Sequence[str], centroids: Sequence[Sequence[float]], cluster_col: str = "cluster",
    dist_col: str = "sqdist",
) -> DataFrame:
    """Index of the nearest centroid by squared distance (lowest index on ties) and that distance."""
    d = squared_distances(coords, centroids)
    best = F.least(*d) if len(d) > 1 else d[0]
    idx = None
    for i in reversed(range(len(d))):
        idx = F.when(d[i] == F.col("_best"), F.lit(i)).otherwise(idx if idx is not None else F.lit(None))
    return (
        df.withColumn("_best", best)
        .withColumn(cluster_col, idx.cast("int"))
        .withColumnRenamed("_best", dist_col)
    )


def kmeans(
    points: DataFrame,
    coords: Sequence[str],
    init: Sequence[Sequence[float]],
    tol: float = 0.1,
    max_iter: int = 20,
    cache: bool = True,
) -> tuple[list[list[float]], list[int], int]:
    """Lloyd iterations from given centroids.

    Stops after the first round whose summed squared centroid movement is at
    most ``tol`` or after ``max_iter`` rounds; a centroid with no points stays
    put.  Returns (centroids, points per centroid in the last round, rounds).
    ``cache`` keeps the projected points in memory (spilling to disk) across
    rounds instead of rescanning the source each round.
    """
    pts = points.select(*coords)
    if cache:
        pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
    centroids = [list(map(float, c)) for c in init]
    k = len(centroids)
    counts = [0] * k
    rounds = 0
    try:
        while rounds < max_iter:
            rounds += 1
            assigned = assign_clusters(pts, coords, centroids)
            stats = assigned.groupBy("cluster").agg(
                F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m_{c}") for c in coords]
            ).collect()
            by_idx = {r["cluster"]: r for r in stats}
            moved = 0.0
            new = []
            for i in range(k):
                r = by_idx.get(i)
                if r is None:
                    new.append(centroids[i])
                    counts[i] = 0
                else:
                    nc = [float(r[f"m_{c}"]) for c in coords]
                    moved += sum((a - b) ** 2 for a, b in zip(nc, centroids[i]))
                    new.append(nc)
                    counts[i] = int(r["n"])
            centroids = new
            if moved <= tol:
                break
    finally:
        if cache:
            pts.unpersist()
    return centroids, counts, rounds
