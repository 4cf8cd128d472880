"""Top-k, per-group top-k and paging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of a total order (planned as a bounded top-k, not a full sort)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_buckets: int = 16,
) -> DataFrame:
    """Rows ranked 1..k within each group by a total order.

    Two stages keep a hot group from landing whole in one task: first the top
    ``k`` of each (group, salt) slice, then the top ``k`` of those at most
    ``k * salt_buckets`` survivors per group.
    """
    salt = (F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % salt_buckets).cast("int")
    salted = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*groups, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*groups).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)


def page(df: DataFrame, order: Sequence[Column], offset: int, size: int, pos_col: str = "pos") -> DataFrame:
    """Rows ``offset+1 .. offset+size`` of a total order, with their 1-based position.

    Only the first ``offset + size`` rows are kept by a bounded top-k before
    positions are numbered, so deep corpora are never sorted on one task.
    """
    head = df.orderBy(*order).limit(offset + size)
    w = Window.orderBy(*order)
    return head.withColumn(pos_col, F.row_number().over(w).cast("bigint")).where(F.col(pos_col) > offset)
