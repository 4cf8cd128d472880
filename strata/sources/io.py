"""Readers and writers for text, binary, delimited and columnar files.

Plain Spark readers are used directly where they already do the job
(``spark.read.parquet/json/csv``, ``df.write``); the functions here add the
behaviour those calls lack: whole files with their paths, fixed-length binary
records, field picking from delimited lines, evenly sized partitioned layouts
and declared-type CSV reads.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line of one or many files (globs allowed), with the file it came from."""
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def read_whole_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One (path, content) row per file; for files of bounded size."""
    return spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def parse_delimited(df: DataFrame, col: str, sep: str, fields: dict[str, tuple[int, str]]) -> DataFrame:
    """Pick fields by 0-based index from separated text; values that do not convert become null.

    ``sep`` is a regular expression (``","`` or ``" +"``); ``fields`` maps an
    output name to (index, Spark type).
    """
    parts = F.split(F.col(col), sep)
    return df.select("*", *[F.get(parts, i).try_cast(t).alias(name) for name, (i, t) in fields.items()])


# struct format characters: unsigned integers are widened to the next signed type.
_BINARY_TYPES = {"B": "short", "H": "int", "I": "bigint", "b": "tinyint", "h": "short", "i": "int", "q": "bigint", "f": "float", "d": "double"}


def read_binary_records(
    spark: SparkSession, path: str, layout: Sequence[tuple[str, str]], little_endian: bool = True
) -> DataFrame:
    """Fixed-length binary records as typed columns.

    ``layout`` lists (name, struct format char).  Records are read with the
    splittable fixed-length record reader, so large files spread over tasks;
    each task decodes its records with ``struct`` (a per-record helper).
    """
    order = "<" if little_endian else ">"
    fmt = order + "".join(c for _, c in layout)
    size = struct.calcsize(fmt)
    rdd = spark.sparkContext.binaryRecords(path, size).map(lambda b: tuple(struct.unpack(fmt, bytes(b))))
    schema = ", ".join(f"{n} {_BINARY_TYPES[c]}" for n, c in layout)
    return spark.createDataFrame(rdd, schema)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None, header: bool = True, timestamp_format: str | None = None
) -> DataFrame:
    """CSV with a header and declared types (inference only when no schema is given)."""
    reader = spark.read.option("header", header)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", **options) -> None:
    """Write Parquet, JSON, CSV (``header=True``), ORC or text output."""
    df.write.format(fmt).mode(mode).options(**{k: str(v) for k, v in options.items()}).save(path)


def write_lines(df: DataFrame, path: str, cols: Sequence[str | Column], sep: str = " ") -> None:
    """Text output, one line per row and one file per task."""
    df.select(F.concat_ws(sep, *[F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols]).alias("value")).write.mode(
        "overwrite"
    ).text(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], rows_per_file: int, sort_within: Sequence[str] = ()) -> None:
    """Partitioned layout in evenly sized files of at most ``rows_per_file`` rows.

    A range shuffle on the partition columns (then ``sort_within``) gives
    tasks of even size that each cover few partition values, so no task
    writes many small files and a dominant value is spread over many tasks.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *by, *sort_within) if sort_within or by else df
    ranged.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).partitionBy(*by).parquet(path)
