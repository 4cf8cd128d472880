"""Station weather jobs: per-file extremes, daily means and a typed readings table.

Input is raw export lines (path, line_no, line).  All parsing is column
expressions on the scan, so filters and projections stay in whole-stage code
and the only shuffles are the final per-file / per-day aggregations, which are
partially aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import read_table, use_utc, work_dir
from strata.sources.fixed_width import parse_station_lines

MEAN_TEMPERATURE = "Temperatura media "


def readings_of(lines: DataFrame, parameter_prefix: str) -> DataFrame:
    parsed = parse_station_lines(lines.select("path", "line_no", "line"))
    return parsed.where(F.col("parameter").startswith(parameter_prefix))


def reading_extremes(lines: DataFrame, parameter_prefix: str = MEAN_TEMPERATURE) -> DataFrame:
    """Per file: readings of one quantity, valid readings, and the valid maximum and minimum."""
    r = readings_of(lines, parameter_prefix)
    valid_value = F.when(F.col("valid"), F.col("value"))
    return r.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("valid")).alias("n_valid"),
        F.max(valid_value).alias("max_value"),
        F.min(valid_value).alias("min_value"),
    )


def daily_means(lines: DataFrame, parameter_prefix: str = MEAN_TEMPERATURE) -> DataFrame:
    """Mean valid reading per (file, calendar day), ordered by file then day."""
    r = readings_of(lines, parameter_prefix).where(F.col("valid") & F.col("day").isNotNull())
    return (
        r.groupBy("path", "day")
        .agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("n_valid"))
        .orderBy("path", "day")
    )


READINGS_COLUMNS = ["path", "line_no", "code", "reading_ts", "parameter", "value", "valid"]


def load_readings(spark: SparkSession, lines: DataFrame, target: str) -> tuple[DataFrame, dict]:
    """Write one typed row per data line as Parquet partitioned by parameter.

    Returns the table read back and side metrics (lines whose code or time
    did not parse), counted on the written columns rather than the raw text.
    """
    parsed = parse_station_lines(lines.select("path", "line_no", "line")).select(*READINGS_COLUMNS)
    parsed.write.mode("overwrite").partitionBy("parameter").parquet(target)
    back = (
        spark.read.schema(parsed.schema)
        .option("basePath", target)
        .parquet(target)
        .select(*READINGS_COLUMNS)
    )
    m = back.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("code").isNull()).alias("n_bad_code"),
        F.count_if(F.col("reading_ts").isNull()).alias("n_bad_time"),
    ).first()
    return back, m.asDict()


# ---- queries over the table folder -------------------------------------------------


def weather_reading_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return reading_extremes(read_table(spark, base_dir, "weather_lines"))


def weather_daily_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_means(read_table(spark, base_dir, "weather_lines"))


def weather_readings_load(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    back, _ = load_readings(spark, read_table(spark, base_dir, "weather_lines"), work_dir(spark, "weather_readings"))
    return back


DAILY_MEANS_SQL = """
WITH data AS (
  SELECT path,
         trim(substr(line, 1, 17)) AS code_text,
         trim(substr(line, 18, 23)) AS stamp,
         trim(substr(line, 41, 42)) AS parameter,
         TRY_CAST(replace(trim(substr(line, 83)), ',', '.') AS DOUBLE) AS v
  FROM weather_lines
  WHERE starts_with(line, '      ')
)
SELECT path, TRY_CAST(split_part(stamp, ' ', 1) AS DATE) AS day,
       avg(v) AS mean_value, count(*) AS n_valid
FROM data
WHERE starts_with(parameter, 'Temperatura media ')
  AND TRY_CAST(code_text AS INTEGER) = 1
  AND v IS NOT NULL AND v <> -9999
  AND TRY_CAST(split_part(stamp, ' ', 1) AS DATE) IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
"""

READING_EXTREMES_SQL = """
WITH data AS (
  SELECT path,
         TRY_CAST(trim(substr(line, 1, 17)) AS INTEGER) AS code,
         trim(substr(line, 41, 42)) AS parameter,
         TRY_CAST(replace(trim(substr(line, 83)), ',', '.') AS DOUBLE) AS v
  FROM weather_lines
  WHERE starts_with(line, '      ')
), r AS (
  SELECT path, (code = 1 AND v IS NOT NULL AND v <> -9999) AS ok, v
  FROM data WHERE starts_with(parameter, 'Temperatura media ')
)
SELECT path, count(*) AS n_readings, count(*) FILTER (WHERE ok) AS n_valid,
       max(v) FILTER (WHERE ok) AS max_value, min(v) FILTER (WHERE ok) AS min_value
FROM r GROUP BY path
"""


def daily_means_sql(spark: SparkSession, lines: DataFrame, parameter_prefix: str = MEAN_TEMPERATURE) -> DataFrame:
    """The daily means written in Spark SQL over a temporary view of the parsed readings."""
    import uuid

    view = f"readings_{uuid.uuid4().hex}"
    parse_station_lines(lines.select("path", "line_no", "line")).createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT path, day, avg(value) AS mean_value, count(*) AS n_valid
        FROM {view}
        WHERE startswith(parameter, :prefix) AND valid AND day IS NOT NULL
        GROUP BY path, day
        ORDER BY path, day
        """,
        args={"prefix": parameter_prefix},
    )


def weather_daily_means_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_means_sql(spark, read_table(spark, base_dir, "weather_lines"))

READINGS_LOAD_SQL = r"""
WITH d AS (
  SELECT path, line_no, trim(substr(line, 1, 17)) AS code_text, trim(substr(line, 18, 23)) AS stamp,
         trim(substr(line, 41, 42)) AS parameter, TRY_CAST(replace(trim(substr(line, 83)), ',', '.') AS DOUBLE) AS raw
  FROM weather_lines WHERE starts_with(line, '      ')
)
SELECT path, line_no,
       CASE WHEN regexp_full_match(code_text, '[+-]?[0-9]+') THEN TRY_CAST(code_text AS INTEGER) END AS code,
       TRY_STRPTIME(stamp, '%Y-%m-%d %H:%M:%S') AS reading_ts, parameter,
       CASE WHEN raw <> -9999 THEN raw END AS value,
       coalesce(CASE WHEN regexp_full_match(code_text, '[+-]?[0-9]+') THEN TRY_CAST(code_text AS INTEGER) END = 1
                AND raw IS NOT NULL AND raw <> -9999, false) AS valid
FROM d
"""
