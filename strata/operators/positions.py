"""Rows at given places of a sorted table, without sorting it in one task."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def rows_at(df: DataFrame, order: Sequence[str], places: Callable[[int], Sequence[int]], out: str = "place") -> DataFrame:
    """The rows at ``places(number of rows)``, counted from 0 in ascending order of ``order``.

    Rows are dealt to tasks by sorted ranges and stored; only the number of rows
    of each range reaches the driver.  Then just the ranges with a wanted place
    are sorted.  Rows that ``order`` does not tell apart may be spread over
    ranges.  A place asked for twice gives one row.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    tie = df.withColumn("_tie", F.monotonically_increasing_id())
    ranges = tie.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order, "_tie").withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = dict(ranges.groupBy("_range").count().collect())
    names = sorted(sizes)
    ends = list(accumulate(sizes[r] for r in names))
    wanted = []
    for place in sorted(set(places(ends[-1] if ends else 0))):
        k = bisect_right(ends, place)
        wanted.append((names[k], place - (ends[k - 1] if k else 0) + 1, place))
    asked = spark.createDataFrame(wanted, f"_range int, _n int, `{out}` bigint")
    some = ranges.where(F.col("_range").isin(sorted({r for r, _, _ in wanted})))
    numbered = some.withColumn("_n", F.row_number().over(Window.partitionBy("_range").orderBy(*order, "_tie")))
    return numbered.join(F.broadcast(asked), ["_range", "_n"]).drop("_range", "_n", "_tie")
