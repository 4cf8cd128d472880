"""Per-key ordered scans that stay parallel when one key holds most of the rows.

``previous_non_null`` gives every row the last non-null value among the earlier
rows of its key.  A window partitioned by the key would put a hot key on one
task; instead rows are range-partitioned and sorted by (key, order), so a hot
key spans many tasks.  Each partition reports, for its last key, the last
non-null value it holds (one small row per partition reaches the driver); the
driver turns those into a carry-in value per partition, and a second pass
fills each partition with that carry.  The sorted rows are checkpointed to the
shared checkpoint folder so both passes see the same partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata.session import checkpoint_root


def previous_non_null(df: DataFrame, key: str, order: Sequence[str], value: str, out: str, partitions: int | None = None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, key, *order).sortWithinPartitions(key, *order).checkpoint(eager=True)

    # Pass 1: first key, last key and the last non-null value of the last key, per partition.
    pid = F.spark_partition_id().alias("p")
    ends = (
        ordered.select(pid, F.col(key).alias("k"), F.col(value).alias("v"), F.struct(*[F.col(c) for c in order]).alias("o"))
        .groupBy("p")
        .agg(
            F.min_by("k", F.struct("k", "o")).alias("first_key"),
            F.max_by("k", F.struct("k", "o")).alias("last_key"),
            F.max_by("v", F.when(F.col("v").isNotNull(), F.struct("k", "o"))).alias("last_v"),
            F.max(F.when(F.col("v").isNotNull(), F.col("k"))).alias("last_v_key"),
        )
        .collect()
    )
    info = {r["p"]: r for r in ends}
    carry: dict[int, object] = {}
    running_key, running_val = None, None
    for p in sorted(info):
        r = info[p]
        carry[p] = running_val if running_key == r["first_key"] else None
        if r["last_v_key"] is not None and r["last_v_key"] == r["last_key"]:
            running_key, running_val = r["last_key"], r["last_v"]
        elif r["first_key"] == r["last_key"] and running_key == r["last_key"]:
            pass  # the whole partition is one key without a value: the carry passes through
        else:
            running_key, running_val = r["last_key"], None

    field = df.schema[value]
    out_schema = StructType(list(ordered.schema.fields) + [StructField(out, field.dataType, True)])

    # Pass 2: fill each partition, starting from its carry-in.
    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = TaskContext.get().partitionId()
        last_key, last_val = (info[p]["first_key"], carry.get(p)) if p in info else (None, None)
        for b in batches:
            keys, vals = b[key], b[value].astype(object).where(b[value].notna(), None)
            prev = vals.groupby(keys, sort=False).shift(1)
            prev = prev.groupby(keys, sort=False).ffill().astype(object)
            continuing = keys == last_key
            prev = prev.where(prev.notna() | ~continuing, last_val)
            prev = prev.where(prev.notna(), None)
            tail_key = keys.iloc[-1] if len(b) else last_key
            tail_vals = vals[keys == tail_key].dropna()
            if len(tail_vals):
                last_val = tail_vals.iloc[-1]
            elif tail_key != last_key:
                last_val = None
            last_key = tail_key
            b[out] = prev
            yield b

    return ordered.mapInPandas(fill, out_schema)


def largest_before(df: DataFrame, order: Sequence[str], value: str, out: str = "largest_before") -> DataFrame:
    """Give every row the largest ``value`` (a long) among all rows before it in ascending ``order``; null if there is none.

    ``order`` should tell rows apart.  Sorted ranges are stored, one maximum of
    each reaches the driver, and every range then goes on from the maximum of
    those before it, so that no task sees more than its range.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    highest = dict(ordered.groupBy(F.spark_partition_id()).agg(F.max(value)).collect())
    carry, so_far = {}, None
    for p in sorted(highest):
        carry[p] = so_far
        so_far = max((x for x in (so_far, highest[p]) if x is not None), default=None)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = carry.get(TaskContext.get().partitionId())
        for batch in batches:
            values = pa.concat_arrays([pa.array([last], pa.int64()), batch.column(value).cast(pa.int64())])
            running = pc.fill_null_forward(pc.cumulative_max(values, skip_nulls=True))
            last = running[-1].as_py()
            yield pa.RecordBatch.from_arrays([*batch.columns, running[:-1]], [*batch.schema.names, out])

    return ordered.mapInArrow(fill, StructType([*ordered.schema.fields, StructField(out, LongType())]))
