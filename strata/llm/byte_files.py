"""Binary files through Spark's own writers and readers, so that any shared storage works."""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_bytes(records: DataFrame, path: str, end: str, records_per_file: int = 0) -> None:
    """Write the binary column ``bytes`` in row order, ``end`` behind each record; a file per partition at least."""
    records.select(F.col("bytes").cast("string")).write.option("lineSep", end).option("maxRecordsPerFile", records_per_file).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``path, content`` of each file."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def read_range(path: str, offset: int, length: int) -> bytes:
    """A part of one file, without reading the rest."""
    sc = SparkContext.getOrCreate()
    file = sc._jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(sc._jsc.hadoopConfiguration()).open(file)
    try:
        stream.seek(offset)
        return bytes(sc._jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length))
    finally:
        stream.close()
