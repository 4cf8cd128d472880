"""The user-function surface: scalar functions, SQL registration, row mapping and
piping partitions through a command.

Built-in column functions are always preferred; these wrappers keep the slow
path batched: scalar functions run as Arrow-batched pandas functions, row
mappers as ``mapInPandas`` over partition batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def vectorized(f: Callable[[pd.Series], pd.Series], return_type: DataType | str) -> Callable[..., Column]:
    """A scalar function applied to Arrow batches (one pandas Series per batch)."""
    return F.pandas_udf(f, return_type)


def register_sql_function(spark: SparkSession, name: str, f: Callable[[pd.Series], pd.Series], return_type: DataType | str) -> None:
    """Make a batched scalar function callable from SQL text."""
    spark.udf.register(name, F.pandas_udf(f, return_type))


def map_rows(df: DataFrame, f: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str) -> DataFrame:
    """Apply ``f`` to each batch of rows; it may return any number of rows per input row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield f(b)

    return df.mapInPandas(run, schema)


def pipe_lines(df: DataFrame, col: str, command: str) -> DataFrame:
    """Pass each partition's lines through an external command (line in, line out)."""
    spark = df.sparkSession
    out = df.select(F.col(col).cast("string")).rdd.map(lambda r: r[0] if r[0] is not None else "").pipe(command)
    return spark.createDataFrame(out.map(lambda line: (line,)), "line string")
