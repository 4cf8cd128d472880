"""Catalog tables: save, list and describe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_table(df: DataFrame, name: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def list_tables(spark: SparkSession, like: str = "*") -> DataFrame:
    return spark.sql("SHOW TABLES LIKE :pattern", args={"pattern": like})


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Column names, types and comments of a catalog table."""
    return spark.sql("DESCRIBE TABLE IDENTIFIER(:name)", args={"name": name})
