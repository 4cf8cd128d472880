"""Process accounting: binary records of ended processes, and machine use."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import read_table, work_dir
from strata.sources.records import cut_files, decode_records

#: One ended process: little-endian, 64 bytes.
PROCESS = np.dtype(
    [
        ("flag", "u1"), ("version", "u1"), ("tty", "<u2"), ("exitcode", "<u4"), ("uid", "<u4"), ("gid", "<u4"), ("pid", "<u4"), ("ppid", "<u4"),
        ("btime", "<u4"), ("etime", "<f4"), ("utime", "<u2"), ("stime", "<u2"), ("mem", "<u2"), ("io", "<u2"), ("rw", "<u2"), ("minflt", "<u2"),
        ("majflt", "<u2"), ("swaps", "<u2"), ("command", "S16"),
    ]
)


def binary_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ended process; files that end in part of a record are listed in a report beside it."""
    files = read_table(spark, base_dir, "process_files")
    cut_files(files, PROCESS).write.parquet(f"{work_dir(spark, 'binary_records')}/cut_files")
    return decode_records(files, PROCESS)


def usage(processes: DataFrame) -> DataFrame:
    """Processes, failures, elapsed time and first and last start per user and command."""
    started = F.timestamp_seconds("btime")
    return processes.groupBy("uid", "command").agg(
        F.count(F.lit(1)).alias("n_processes"), F.count_if(F.col("exitcode") != 0).alias("n_failed"), F.sum(F.col("etime").cast("double")).alias("elapsed"),
        F.min(started).alias("first_start"), F.max(started).alias("last_start"),
    )


def process_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Machine use per user and command."""
    return usage(decode_records(read_table(spark, base_dir, "process_files"), PROCESS))
