"""Hourly page-view dumps: parsing and ranking per file, and interval loads into a
table partitioned by hour that can be rerun and backfilled safely.

A load covers a half-open hour interval [start, end).  It overwrites exactly
the hour partitions it writes (dynamic partition overwrite), so reloading an
hour replaces it and leaves every other hour untouched, and a backfill is one
job over all missing hours instead of one job per hour.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.ranking import top_k_per_group
from strata.session import read_table, use_utc, work_dir

HOUR_IN_PATH = r"pageviews-(\d{8})-(\d{2})0000"
COUNT_TEXT = r"^[0-9]+$"
TABLE_COLUMNS = ["hour", "domain_code", "page_title", "views", "n_lines"]


def hour_of_path(path: Column) -> Column:
    stamp = F.concat(F.regexp_extract(path, HOUR_IN_PATH, 1), F.regexp_extract(path, HOUR_IN_PATH, 2))
    return F.try_to_timestamp(F.when(F.length(stamp) == 10, stamp), F.lit("yyyyMMddHH"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split on runs of spaces; valid lines have four fields and non-negative integer counts."""
    f = F.split(F.col("line"), " +")
    views, size = F.get(f, 2), F.get(f, 3)
    valid = F.coalesce((F.size(f) == 4) & views.rlike(COUNT_TEXT) & size.rlike(COUNT_TEXT), F.lit(False))
    return lines.select(
        "path",
        hour_of_path(F.col("path")).alias("hour"),
        valid.alias("valid"),
        F.get(f, 0).alias("domain_code"),
        F.get(f, 1).alias("page_title"),
        F.when(valid, views.try_cast("bigint")).alias("count_views"),
        F.when(valid, size.try_cast("bigint")).alias("total_response_size"),
    ).withColumn("valid", F.col("valid") & F.col("count_views").isNotNull() & F.col("total_response_size").isNotNull())


def rank_order() -> list[Column]:
    """Views descending, then domain, title and response size ascending."""
    return [
        F.col("count_views").desc(),
        F.col("domain_code").asc(),
        F.col("page_title").asc(),
        F.col("total_response_size").asc(),
    ]
RANK_COLUMNS = ["path", "domain_code", "page_title", "count_views", "total_response_size"]


def top_per_file(parsed: DataFrame, k: int) -> DataFrame:
    """The ``k`` most viewed valid lines of each file (salted two-stage top-k, so a huge file is not one task)."""
    valid = parsed.where("valid").select(*RANK_COLUMNS)
    ranked = top_k_per_group(valid, ["path"], rank_order(), k)
    return ranked.select("path", F.col("rank").cast("int"), *RANK_COLUMNS[1:])


def write_full_ranking(parsed: DataFrame, target: str) -> None:
    """Every valid line of every file as text, in (path, rank) order.

    A global range-partitioned sort spreads even a dominant file over many
    tasks; output files hold contiguous stretches of the order, so a file's
    ranking is its lines in file-name order (the rank is the position).
    """
    line = F.concat_ws(
        " ",
        "path",
        "domain_code",
        "page_title",
        F.col("count_views").cast("string"),
        F.col("total_response_size").cast("string"),
    )
    parsed.where("valid").orderBy(F.col("path").asc(), *rank_order()).select(line.alias("value")).write.mode(
        "overwrite"
    ).text(target)


def hourly_aggregate(parsed: DataFrame) -> DataFrame:
    return parsed.where("valid").groupBy("hour", "domain_code", "page_title").agg(
        F.sum("count_views").cast("bigint").alias("views"), F.count(F.lit(1)).alias("n_lines")
    )


def load_interval(lines: DataFrame, start: datetime, end: datetime, table: str) -> None:
    """Load the hours in [start, end) into ``table``, replacing only those hours.

    Give times with a zone; the host's zone is used for times without one.  An
    hour without valid lines replaces what was loaded before by nothing.
    """
    parsed = parse_lines(lines).where((F.col("hour") >= F.lit(start)) & (F.col("hour") < F.lit(end)))
    _replace_hours(hourly_aggregate(parsed), span_hours(lines.sparkSession, start, end), table)


def _replace_hours(counts: DataFrame, hours: DataFrame, table: str) -> None:
    # A row without lines marks each hour as loaded, so that an hour left empty is overwritten too.
    nothing = hours.select("hour", F.lit(None).cast("string").alias("domain_code"), F.lit(None).cast("string").alias("page_title"), F.lit(0).cast("bigint").alias("views"), F.lit(0).cast("bigint").alias("n_lines"))
    (
        counts.unionByName(nothing)
        .withColumn("hour_key", F.date_format("hour", "yyyyMMddHH"))
        .hint("rebalance", "hour_key")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("hour_key")
        .parquet(table)
    )


def read_loaded(spark: SparkSession, table: str) -> DataFrame:
    schema = "hour timestamp, domain_code string, page_title string, views bigint, n_lines bigint, hour_key string"
    try:
        return spark.read.schema(schema).parquet(table).where("n_lines > 0").select(*TABLE_COLUMNS)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).select(*TABLE_COLUMNS)


def span_hours(spark: SparkSession, start: datetime, end: datetime) -> DataFrame:
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(start), F.lit(end) - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
        ).alias("hour")
    )


def backfill(spark: SparkSession, lines: DataFrame, start: datetime, end: datetime, table: str) -> DataFrame:
    """Load every hour of [start, end) that is not in ``table`` yet, in one job; report every hour."""
    hours = span_hours(spark, start, end)
    loaded = read_loaded(spark, table).select("hour").distinct()
    missing = hours.join(loaded, "hour", "left_anti")
    parsed = parse_lines(lines)
    # At most one row per hour of the requested span.
    todo = parsed.join(F.broadcast(missing), "hour", "left_semi")
    _replace_hours(hourly_aggregate(todo), missing, table)
    per_hour = parsed.groupBy("hour").agg(
        F.count_if("valid").alias("n_valid_lines"), F.count_if(~F.col("valid")).alias("n_rejected_lines")
    )
    return hours.join(per_hour, "hour", "left").select(
        "hour",
        F.col("n_valid_lines").isNotNull().alias("has_input"),
        F.coalesce("n_valid_lines", F.lit(0)).alias("n_valid_lines"),
        F.coalesce("n_rejected_lines", F.lit(0)).alias("n_rejected_lines"),
    )


def daily_views(parsed: DataFrame) -> DataFrame:
    """Views of every page on every day."""
    return parsed.where("valid AND hour IS NOT NULL").groupBy(F.to_date("hour").alias("day"), "domain_code", "page_title").agg(
        F.sum("count_views").cast("bigint").alias("views")
    )


def daily_risers(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pages of each day that gained most views over the day before; both days must have data.

    Each count also goes to the day after it, so one aggregation sets both
    days side by side without joining the table to itself.
    """
    same = F.struct("day", "views", F.lit(0).cast("bigint").alias("views_before"))
    after = F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("bigint").alias("views"), F.col("views").alias("views_before"))
    sides = daily.select("domain_code", "page_title", F.inline(F.array(same, after)))
    compared = sides.groupBy("day", "domain_code", "page_title").agg(F.sum("views").alias("views"), F.sum("views_before").alias("views_before"))
    rose = compared.withColumn("rise", F.col("views") - F.col("views_before")).where("rise > 0")
    top = top_k_per_group(rose, ["day"], [F.col("rise").desc(), F.col("domain_code").asc(), F.col("page_title").asc()], k)
    days_after = daily.select(F.date_add("day", 1).alias("day")).distinct()
    return top.join(days_after, "day", "left_semi").select("day", F.col("rank").cast("int"), "domain_code", "page_title", "views", "views_before", "rise")


# ---- queries over the table folder -------------------------------------------------

SPAN_START = datetime(2024, 3, 1, tzinfo=timezone.utc)
SPAN_END = datetime(2024, 3, 29, tzinfo=timezone.utc)


def _lines(spark, base_dir):
    use_utc(spark)
    return read_table(spark, base_dir, "pageview_lines")


def pageview_ranking(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """Rank every file, save the full ranking as text lines, return each file's top entries."""
    parsed = parse_lines(_lines(spark, base_dir))
    target = work_dir(spark, "pageview_ranking")
    write_full_ranking(parsed, f"{target}/ranking")
    parsed.groupBy("path").agg(
        F.count_if("valid").alias("n_valid"), F.count_if(~F.col("valid")).alias("n_rejected")
    ).write.mode("overwrite").parquet(f"{target}/line_counts")
    return top_per_file(parsed, top)


def pageview_hourly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the span week by week in reverse order, then reload one week: the result is unchanged by repeats."""
    lines = _lines(spark, base_dir)
    table = work_dir(spark, "pageview_hours")
    weeks = [(SPAN_START + timedelta(7 * i), SPAN_START + timedelta(7 * i + 7)) for i in range(4)]
    for start, end in reversed(weeks):
        load_interval(lines, start, end, table)
    load_interval(lines, *weeks[1], table)
    return read_loaded(spark, table)


def pageview_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    table = work_dir(spark, "pageview_backfill")
    report = backfill(spark, _lines(spark, base_dir), SPAN_START, SPAN_END, table)
    return report


def pageview_daily_risers(spark: SparkSession, base_dir: str) -> DataFrame:
    target = work_dir(spark, "pageview_days")
    daily_views(parse_lines(_lines(spark, base_dir))).write.parquet(target)
    return daily_risers(spark.read.parquet(target))


_PARSED = r"""
WITH p AS (
  SELECT path, string_split_regex(line, ' +') AS f,
         strptime(regexp_extract(path, 'pageviews-(\d{8})-(\d{2})0000', 1) || regexp_extract(path, 'pageviews-(\d{8})-(\d{2})0000', 2), '%Y%m%d%H') AS hour
  FROM pageview_lines
), v AS (
  SELECT path, hour, f[1] AS domain_code, f[2] AS page_title, TRY_CAST(f[3] AS BIGINT) AS count_views,
         TRY_CAST(f[4] AS BIGINT) AS total_response_size,
         coalesce(len(f) = 4 AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL, false) AS valid
  FROM p
)
"""

RANKING_SQL = _PARSED + """
SELECT path, CAST(rank AS INTEGER) AS rank, domain_code, page_title, count_views, total_response_size FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY count_views DESC, domain_code, page_title, total_response_size) AS rank
  FROM v WHERE valid
) WHERE rank <= 10
"""

HOURLY_LOAD_SQL = _PARSED + """
SELECT hour, domain_code, page_title, CAST(sum(count_views) AS BIGINT) AS views, count(*) AS n_lines
FROM v WHERE valid AND hour >= TIMESTAMP '2024-03-01' AND hour < TIMESTAMP '2024-03-29'
GROUP BY 1, 2, 3
"""

BACKFILL_SQL = _PARSED + """
, h AS (SELECT unnest(generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-28 23:00:00', INTERVAL 1 HOUR)) AS hour),
c AS (SELECT hour, count(*) FILTER (WHERE valid) AS nv, count(*) FILTER (WHERE NOT valid) AS nr FROM v GROUP BY hour)
SELECT h.hour, c.hour IS NOT NULL AS has_input, coalesce(c.nv, 0) AS n_valid_lines, coalesce(c.nr, 0) AS n_rejected_lines
FROM h LEFT JOIN c ON c.hour = h.hour
"""

DAILY_RISERS_SQL = _PARSED + """
, d AS (SELECT CAST(hour AS DATE) AS day, domain_code, page_title, CAST(sum(count_views) AS BIGINT) AS views FROM v WHERE valid GROUP BY 1, 2, 3),
r AS (
  SELECT d.day, d.domain_code, d.page_title, d.views, coalesce(b.views, 0) AS views_before, d.views - coalesce(b.views, 0) AS rise
  FROM d LEFT JOIN d b ON b.day = d.day - 1 AND b.domain_code = d.domain_code AND b.page_title = d.page_title
  WHERE d.day - 1 IN (SELECT day FROM d)
)
SELECT day, CAST(rank AS INTEGER) AS rank, domain_code, page_title, views, views_before, rise FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY rise DESC, domain_code, page_title) AS rank FROM r WHERE rise > 0
) WHERE rank <= 10
"""
