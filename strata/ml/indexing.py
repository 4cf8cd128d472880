"""Dense integer ids for estimators that need them (ALS takes 32-bit user and item ids).

The distinct ids are checkpointed to the shared checkpoint folder so that the
partition layout is fixed, partition sizes are counted (one small row per
partition reaches the driver), and each partition numbers its rows from its
offset.  No global sort and no single-task window is involved.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from strata.session import checkpoint_root


def dense_index(values: DataFrame, col: str, idx_col: str) -> DataFrame:
    """(col, idx_col) with idx_col = 0..n-1 over the distinct non-null values of ``col``."""
    checkpoint_root(values.sparkSession)
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct().sortWithinPartitions(col).checkpoint(eager=True)
    sizes = {r["p"]: r["n"] for r in distinct.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = {}, 0
    for p in sorted(sizes):
        offsets[p] = running
        running += sizes[p]
    if running >= 2**31:
        raise ValueError(f"{running} distinct values do not fit 32-bit ids")
    out_schema = StructType(list(distinct.schema.fields) + [StructField(idx_col, IntegerType(), False)])

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = offsets.get(TaskContext.get().partitionId(), 0)
        for b in batches:
            b[idx_col] = range(start, start + len(b))
            b[idx_col] = b[idx_col].astype("int32")
            start += len(b)
            yield b

    return distinct.mapInPandas(number, out_schema)
