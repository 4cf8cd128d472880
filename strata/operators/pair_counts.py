"""Count close pairs of points by distance, without making the pairs.

Space is cut into cells as wide as the largest distance, so that a point's
partners lie in its own cell or a neighbouring one.  The points of a cell are
packed into chunks of bounded size: a crowded cell gives many chunks, compared
two at a time by many tasks.  Points at the same place are one point with a weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root

CHUNK = 256
#: Each pair of neighbouring cells is met from one side only; the cell itself comes first.
FORWARD = [o for o in product((-1, 0, 1), repeat=3) if o >= (0, 0, 0)]


def _pack(batches: Iterator[pd.DataFrame], group: str) -> Iterator[pd.DataFrame]:
    cell = [group, "cx", "cy", "cz"]
    for batch in batches:
        rows = []
        for key, points in batch.groupby(cell, sort=False):
            values = points[["x", "y", "z", "w"]].to_numpy("<f8")
            rows += [(*key, values[i : i + CHUNK].tobytes()) for i in range(0, len(values), CHUNK)]
        yield pd.DataFrame(rows, columns=[*cell, "points"])


def _count(batches: Iterator[pd.DataFrame], group: str, edges: np.ndarray) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found: dict[tuple[float, int], int] = {}
        for key, same, left, right in zip(batch[group], batch["same"], batch["points"], batch["others"]):
            a, b = (np.frombuffer(x, "<f8").reshape(-1, 4) for x in (left, right))
            apart = np.sqrt(sum((a[:, None, k] - b[None, :, k]) ** 2 for k in range(3)))
            near = apart < edges[-1]
            if same:
                near = np.triu(near, 1)
            i, j = np.nonzero(near)
            bins = np.searchsorted(edges, apart[i, j], "right") - 1
            counts = np.zeros(len(edges) - 1, np.int64)
            np.add.at(counts, bins, a[i, 3].astype(np.int64) * b[j, 3].astype(np.int64))
            for k in np.flatnonzero(counts):
                found[key, int(k)] = found.get((key, int(k)), 0) + int(counts[k])
        yield pd.DataFrame([(key, k, n) for (key, k), n in found.items()], columns=[group, "bin", "n"])


def count_pairs(points: DataFrame, group: str, width: float, bins: int) -> DataFrame:
    """``group, bin, n_pairs``: pairs of points (x, y, z) of one group by distance, in ``bins`` bins of ``width`` from 0.

    ``group`` is a column of doubles.  Bins hold their lower edge, not their
    upper one; bins without pairs have no row.  Rows with a null or non-finite
    coordinate, or without a group, are in no pair.
    """
    spark = points.sparkSession
    checkpoint_root(spark)
    reach = width * bins
    finite = " AND ".join(f"abs({c}) < double('infinity')" for c in "xyz")
    places = points.where(f"`{group}` IS NOT NULL AND {finite}").groupBy(group, "x", "y", "z").agg(F.count(F.lit(1)).alias("w"))
    cells = places.select("*", *[F.floor(F.col(c) / reach).alias(f"c{c}") for c in "xyz"])
    cell = [group, "cx", "cy", "cz"]
    key_type = points.schema[group].dataType.simpleString()
    ordered = cells.repartitionByRange(*cell, "x", "y", "z").sortWithinPartitions(*cell)
    packed = ordered.mapInPandas(lambda b: _pack(b, group), f"`{group}` {key_type}, cx bigint, cy bigint, cz bigint, points binary")
    chunks = packed.withColumn("chunk", F.monotonically_increasing_id()).checkpoint()

    steps = F.array(*[F.struct(*[F.lit(d).alias(f"d{c}") for c, d in zip("xyz", o)]) for o in FORWARD])
    towards = chunks.select(group, "cx", "cy", "cz", "points", "chunk", F.inline(steps)).select(
        group, *[(F.col(f"c{c}") + F.col(f"d{c}")).alias(f"c{c}") for c in "xyz"], "points", "chunk", F.expr("dx = 0 AND dy = 0 AND dz = 0").alias("own")
    )
    others = chunks.select(*cell, F.col("points").alias("others"), F.col("chunk").alias("other"))
    meetings = towards.join(others, cell).where("NOT own OR chunk <= other").select(group, (F.col("chunk") == F.col("other")).alias("same"), "points", "others")
    edges = np.arange(bins + 1) * width
    counted = meetings.mapInPandas(lambda b: _count(b, group, edges), f"`{group}` {key_type}, bin int, n bigint")
    at_one_place = places.where("w > 1").select(group, F.lit(0).alias("bin"), F.expr("w * (w - 1) div 2").alias("n"))
    return counted.unionByName(at_one_place).groupBy(group, "bin").agg(F.sum("n").alias("n_pairs"))
