"""Column profiles: summaries, exact and approximate quantiles, null and cast checks."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from strata.operators.positions import rows_at


def _rank(p: float, n: int) -> int:
    """1-based rank of the smallest value with at least a share ``p`` of values <= it."""
    return max(1, math.ceil(Fraction(str(p)) * n))


def values_at(df: DataFrame, cols: Sequence[str], places: Callable[[int], Sequence[int]], counts: dict[str, int] | None = None) -> dict[str, dict[int, float]]:
    """The values at ``places(number of values)`` of each column in ascending order, counted from 0; nulls are left out.

    All columns are sorted together by range, and only the values asked for reach
    the driver.  ``counts`` (non-null values per column) saves a pass when known.
    """
    if counts is None:
        row = df.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(cols)]).first()
        counts = {c: row[f"n{i}"] for i, c in enumerate(cols)}
    first = dict(zip(cols, accumulate((counts[c] for c in cols), initial=0)))
    wanted = {first[c] + k: (c, k) for c in cols for k in places(counts[c])}
    if not wanted:
        return {c: {} for c in cols}
    pairs = F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).cast("double").alias("x")) for i, c in enumerate(cols)])
    values = df.select(F.inline(pairs)).where(F.col("x").isNotNull())
    found: dict[str, dict[int, float]] = {c: {} for c in cols}
    for row in rows_at(values, ["column", "x"], lambda n: list(wanted)).collect():
        c, k = wanted[row["place"]]
        found[c][k] = row["x"]
    return found


def exact_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], counts: dict[str, int] | None = None
) -> dict[str, dict[float, float | None]]:
    """Discrete quantiles: for each p the smallest value v with share >= p of values <= v; null without values.

    Nulls and NaN are left out.  ``counts`` (the other values per column) saves a
    pass when known.
    """
    numbers = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in cols])
    if counts is None:
        row = numbers.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(cols)]).first()
        counts = {c: row[f"n{i}"] for i, c in enumerate(cols)}
    found = values_at(numbers, cols, lambda n: [_rank(p, n) - 1 for p in probs] if n else [], counts)
    return {c: {p: found[c][_rank(p, counts[c]) - 1] if counts[c] else None for p in probs} for c in cols}


def exact_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Median of each column, the mean of the two middle values of an even number; null without values."""
    found = values_at(df, cols, lambda n: [(n - 1) // 2, n // 2] if n else [])
    return {c: (min(v.values()) + max(v.values())) / 2 if v else None for c, v in found.items()}


SUMMARY_SCHEMA = StructType(
    [
        StructField("column", StringType()),
        StructField("n", LongType()),
        StructField("mean", DoubleType()),
        StructField("stddev", DoubleType()),
        StructField("min", DoubleType()),
        StructField("q25", DoubleType()),
        StructField("q50", DoubleType()),
        StructField("q75", DoubleType()),
        StructField("max", DoubleType()),
    ]
)


def summarize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each column, one row per column.

    Moments come from one aggregate pass; quartiles from ``exact_quantiles``.
    Only the per-column summary (a handful of numbers) reaches the driver.
    """
    spark = df.sparkSession
    exprs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        exprs += [
            F.count(x).alias(f"n{i}"),
            F.count_if(F.isnan(x)).alias(f"nan{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    moments = df.agg(*exprs).first()
    counts = {c: moments[f"n{i}"] - moments[f"nan{i}"] for i, c in enumerate(cols)}
    quart = exact_quantiles(df, cols, [0.25, 0.5, 0.75], counts=counts)
    rows = []
    for i, c in enumerate(cols):
        q = quart[c]
        rows.append(
            (
                c,
                moments[f"n{i}"],
                moments[f"mean{i}"],
                moments[f"sd{i}"],
                moments[f"min{i}"],
                q[0.25],
                q[0.5],
                q[0.75],
                moments[f"max{i}"],
            )
        )
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def null_profile(df: DataFrame) -> DataFrame:
    """Null count of every column, one pass, one row per column."""
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    return wide.unpivot([], df.columns, "column", "n_null")


INT32_TEXT = r"^[+-]?[0-9]+$"


def cast_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per text column: nulls, and the count and sorted distinct list of values that are not 32-bit integers.

    A value converts when, after trimming spaces, it is an optional sign and
    decimal digits within the 32-bit range.
    """
    parts = []
    for c in cols:
        v = F.col(c)
        t = F.trim(v)
        ok = t.rlike(INT32_TEXT) & t.try_cast("int").isNotNull()
        bad = v.isNotNull() & ~ok
        parts.append(
            df.agg(
                F.lit(c).alias("column"),
                F.count_if(v.isNull()).alias("n_null"),
                F.count_if(bad).alias("n_bad"),
                F.array_sort(F.collect_set(F.when(bad, v))).alias("bad_values"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_quantiles_by(
    df: DataFrame, group: str, col: str, probs: Sequence[float], rel_error: float
) -> DataFrame:
    """Per group, values of ``col`` whose rank is within ``rel_error * n`` of each quantile's rank.

    One pass with mergeable quantile summaries (partial aggregation), so a
    hot group never has to be held on one task.
    """
    accuracy = int(math.ceil(1.0 / rel_error))
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    agg = df.where(F.col(col).isNotNull()).groupBy(group).agg(
        F.percentile_approx(F.col(col), probs_arr, accuracy).alias("_q")
    )
    return agg.select(
        group,
        F.posexplode(F.arrays_zip(probs_arr.alias("prob"), F.col("_q").alias("q"))).alias("_i", "_z"),
    ).select(group, F.col("_z.prob").alias("prob"), F.col("_z.q").alias(f"{col}_q"))


def medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Interpolated median of each column (mean of the two middle values for even counts)."""
    return df.agg(*[F.median(F.col(c)).alias(f"median_{c}") for c in cols])


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per physical partition, to diagnose skew before and after repartitioning."""
    return df.groupBy(F.spark_partition_id().alias("partition")).count()


def empty_summary(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SUMMARY_SCHEMA)
