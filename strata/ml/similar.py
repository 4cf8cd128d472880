"""The nearest neighbours of every vector by angle, in blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root

BLOCK = 2048
RUN = 512


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        vectors = np.stack(batch["vector"]).astype("<f8") if len(batch) else np.zeros((0, 1))
        length = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
        units = np.divide(vectors, length, out=np.zeros_like(vectors), where=length > 0)
        ids = batch["id"].to_numpy("<i8")
        starts = range(0, len(ids), BLOCK)
        yield pd.DataFrame({"ids": [ids[i : i + BLOCK].tobytes() for i in starts], "units": [units[i : i + BLOCK].tobytes() for i in starts]})


def _improve(ids: np.ndarray, units: np.ndarray, best: np.ndarray, near: np.ndarray, other_ids: np.ndarray, other_units: np.ndarray) -> None:
    """Take the vectors of another block into the highest scores ``best`` of each row and their ids ``near``.

    Single precision tells which pairs can matter, with room for its error; those are scored in full.
    """
    k, n = best.shape[1], len(other_ids)
    rough = units.astype("<f4") @ other_units.astype("<f4").T
    room = (units.shape[1] + 4) * 2.0**-22
    floor = best[:, -1] - room
    if n > k + 1 and np.isneginf(floor).any():
        # One more than k, as a vector may meet itself.
        floor = np.maximum(floor, np.partition(rough, n - k - 1, axis=1)[:, n - k - 1] - room)
    row, col = np.divmod(np.flatnonzero(rough >= floor.astype("<f4")[:, None]), n)
    # Added up one component after the other, so that both directions of a pair give the very same number.
    score = np.zeros(len(row))
    for c in range(units.shape[1]):
        score += units[row, c] * other_units[col, c]
    score, other = np.clip(score, -1, 1), other_ids[col]
    last, last_id = best[row, -1], near[row, -1]
    better = (ids[row] != other) & ((score > last) | ((score == last) & (other < last_id)))
    rows = np.unique(row[better])
    row = np.concatenate([row[better], np.repeat(rows, k)])
    score = np.concatenate([score[better], best[rows].ravel()])
    other = np.concatenate([other[better], near[rows].ravel()])
    order = np.lexsort((other, -score, row))
    row = row[order]
    order = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
    best[rows], near[rows] = score[order].reshape(-1, k), other[order].reshape(-1, k)


def _nearest(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The best of each block over all the blocks that follow one another beside it."""

    def found() -> pd.DataFrame:
        rows = pd.DataFrame({"id": np.repeat(a, k), "other": near.ravel(), "similarity": best.ravel()})
        return rows[rows["similarity"] > -np.inf]

    current = None
    for batch in batches:
        for ids, units, other_ids, other_units in batch.itertuples(index=False):
            if ids != current:
                if current is not None:
                    yield found()
                current, a = ids, np.frombuffer(ids, "<i8")
                u = np.frombuffer(units, "<f8").reshape(len(a), -1)
                best, near = np.full((len(a), k), -np.inf), np.zeros((len(a), k), "<i8")
            b = np.frombuffer(other_ids, "<i8")
            _improve(a, u, best, near, b, np.frombuffer(other_units, "<f8").reshape(len(b), -1))
    if current is not None:
        yield found()


def most_similar(vectors: DataFrame, k: int) -> DataFrame:
    """``id, rank, other, similarity``: the ``k`` vectors at the smallest angle to each, by cosine.

    ``vectors`` has a distinct long ``id`` and a ``vector`` of numbers, all of one
    length.  All are compared with all, a block with a block at a time; only the
    best ``k`` of each vector leave a task.  A vector of zeros has similarity 0.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    blocks = vectors.select("id", "vector").mapInPandas(_blocks, "ids binary, units binary").checkpoint()
    # A task meets up to RUN blocks with each of its own, so that its results stay few and its memory bounded.
    others = blocks.coalesce(1 + blocks.count() // RUN).toDF("other_ids", "other_units")
    found = blocks.repartition(4 * spark.sparkContext.defaultParallelism).crossJoin(others).mapInPandas(lambda b: _nearest(b, k), "id bigint, other bigint, similarity double")
    order = Window.partitionBy("id").orderBy(F.col("similarity").desc(), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("id", "rank", "other", "similarity")
