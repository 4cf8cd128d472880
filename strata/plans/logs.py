"""Shipped log lines: structured events, error histograms, service buckets, instance
traces, shipper metadata profiling and login-failure analyses.

Every job starts from the same column-expression parse of the raw records
(UTF-8 decode with replacement, regex field extraction), which stays inside
whole-stage code generation.  Grouped results are partially aggregated before
the shuffle, so the hot gateway host does not concentrate raw rows in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.json_text import json_leaves, json_object_texts
from strata.functions.text import decode_utf8
from strata.functions.times import epoch_millis_or
from strata.operators.ranking import top_k
from strata.operators.scan import previous_non_null
from strata.session import read_table, use_utc, work_dir

SERVICE_LINE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3} \d+ (\S+)"
SERVICE_NAME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3} \d+ \S+ (\S+)"
REQUEST_ID = r"req-[0-9a-fA-F-]{36}"
INSTANCE_ID = r"\[instance: ([^\]]*)\]"
FAILED_SOURCE = r"Failed password for .* from ([0-9.]+) port"
ACCEPTED = r"Accepted password for (.*) from ([0-9.]+) port"


def nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def event_time(records: DataFrame) -> Column:
    """headers['timestamp'] as epoch milliseconds, else the collector time."""
    return epoch_millis_or(F.try_element_at(F.col("headers"), F.lit("timestamp")), F.col("received_at"))


def events(records: DataFrame) -> DataFrame:
    """One structured event per record: time, host, source, level, request id, message, day."""
    msg = decode_utf8(F.col("body"))
    e = records.select(
        event_time(records).alias("event_ts"),
        F.try_element_at(F.col("headers"), F.lit("host")).alias("host"),
        F.try_element_at(F.col("headers"), F.lit("source")).alias("source"),
        msg.alias("message"),
        "received_at",
        "shipper",
    )
    return e.withColumns(
        {
            "level": nonempty(F.regexp_extract("message", SERVICE_LINE, 1)),
            "request_id": nonempty(F.regexp_extract("message", REQUEST_ID, 0)),
            "day": F.to_date("event_ts"),
        }
    )


def failures(records: DataFrame) -> DataFrame:
    """Failed password attempts with their source address ('UNKNOWN' when not IPv4)."""
    e = events(records).where(F.col("message").contains("Failed password"))
    return e.withColumn("src", F.coalesce(nonempty(F.regexp_extract("message", FAILED_SOURCE, 1)), F.lit("UNKNOWN")))


def failure_targets(records: DataFrame) -> DataFrame:
    f = failures(records)
    return f.groupBy(F.col("src").alias("source")).agg(
        F.count(F.lit(1)).alias("n_failures"),
        F.count_distinct("host").alias("n_targets"),
        F.array_sort(F.collect_set("host")).alias("targets"),
    )


def burst_alerts(failed: DataFrame, size_s: int = 600, slide_s: int = 30, threshold: int = 10) -> DataFrame:
    """(window, source) pairs with at least ``threshold`` failures in sliding windows.

    Failures are first counted per (source, slide-sized slot); each slot count
    is then added to the ``size_s / slide_s`` windows covering it.  This keeps
    the per-window fan-out on pre-aggregated counts instead of copying every
    raw row into every overlapping window.
    """
    per_slot = failed.groupBy(
        "src", (F.floor(F.unix_micros("event_ts") / F.lit(slide_s * 1_000_000))).alias("slot")
    ).agg(F.count(F.lit(1)).alias("n"))
    k = size_s // slide_s
    windows = per_slot.select(
        "src", "n", F.explode(F.sequence(F.col("slot") - F.lit(k - 1), F.col("slot"))).alias("wslot")
    )
    counts = windows.groupBy("src", "wslot").agg(F.sum("n").alias("n_failures"))
    start_us = F.col("wslot") * F.lit(slide_s * 1_000_000)
    return counts.where(F.col("n_failures") >= threshold).select(
        F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(start_us + F.lit(size_s * 1_000_000)).alias("window_end"),
        F.col("src").alias("source"),
        F.col("n_failures").cast("bigint"),
    )


def write_by_day(ev: DataFrame, target: str) -> None:
    """Store events partitioned by day; only the days present in ``ev`` are replaced."""
    (
        ev.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(target)
    )


EVENT_COLUMNS = ["event_ts", "host", "source", "level", "request_id", "message", "day"]


def error_histogram(ev: DataFrame, span_start: str = "2024-03-01", span_end: str = "2024-03-28") -> DataFrame:
    errors = ev.where(F.col("level") == "ERROR")
    counts = errors.where(F.col("host").isNotNull()).groupBy("day", "host").agg(F.count(F.lit(1)).alias("n_errors"))
    # Distinct error days and hosts are bounded by the calendar and the fleet.
    extra_days = [r["day"] for r in errors.where(F.col("day").isNotNull()).select("day").distinct().collect()]
    hosts = errors.where(F.col("host").isNotNull()).select("host").distinct()
    span = F.sequence(F.to_date(F.lit(span_start)), F.to_date(F.lit(span_end)))
    all_days = F.array_sort(F.array_distinct(F.concat(span, F.array(*[F.lit(d) for d in extra_days]).cast("array<date>"))))
    grid = hosts.select("host", F.explode(all_days).alias("day"))
    return grid.join(counts, ["day", "host"], "left").select(
        "day", "host", F.coalesce("n_errors", F.lit(0)).cast("bigint").alias("n_errors")
    )


def service_buckets(ev: DataFrame, size: int = 10) -> DataFrame:
    e = ev.where(F.col("level").isin("WARNING", "ERROR")).withColumn(
        "service", nonempty(F.regexp_extract("message", SERVICE_NAME, 1))
    )
    per = e.groupBy("service", "level").agg(F.count(F.lit(1)).alias("n_events"))
    totals = per.groupBy("service").agg(F.sum("n_events").alias("_total"))
    top = top_k(totals, [F.col("_total").desc(), F.col("service").asc_nulls_last()], size).select(
        F.col("service").alias("_svc")
    )
    return per.join(top, per["service"].eqNullSafe(top["_svc"]), "left_semi")


def instance_timeline(ev: DataFrame, level: str | None = None) -> DataFrame:
    """Timeline of the most-logged instance, widened to every request that touched it."""
    e = ev.withColumn("instance", nonempty(F.regexp_extract("message", INSTANCE_ID, 1)))
    top = top_k(
        e.where(F.col("instance").isNotNull()).groupBy("instance").agg(F.count(F.lit(1)).alias("n")),
        [F.col("n").desc(), F.col("instance").asc()],
        1,
    ).collect()
    if not top:
        return ev.sparkSession.createDataFrame(
            [], "event_ts timestamp, host string, level string, request_id string, message string, via string, gap_s double"
        )
    inst = top[0]["instance"]
    named = F.col("instance") == F.lit(inst)
    requests = e.where(named & F.col("request_id").isNotNull()).select("request_id").distinct()
    by_request = e.join(requests.withColumn("_r", F.lit(True)), "request_id", "left")
    timeline = by_request.where(named | F.col("_r").isNotNull()).select(
        "event_ts",
        "host",
        "level",
        "request_id",
        "message",
        F.when(named, "instance").otherwise("request").alias("via"),
    )
    if level is not None:
        timeline = timeline.where(F.col("level") == level)
    # The previous timeline row comes from a range-partitioned scan, not a single-task window:
    # the traced instance is by construction the busiest one.
    keyed = timeline.withColumn("_t", F.lit(1)).withColumn("_us", F.unix_micros("event_ts"))
    scanned = previous_non_null(keyed, "_t", ["event_ts", "host", "message"], "_us", "_prev_us")
    return scanned.select(
        "event_ts", "host", "level", "request_id", "message", "via",
        ((F.col("_us") - F.col("_prev_us").cast("bigint")).cast("double") / 1_000_000.0).alias("gap_s"),
    ).orderBy("event_ts", "host", "message")


def field_counts(records: DataFrame) -> DataFrame:
    """(day, path, type, n): how many shipper documents of a day hold a leaf of that path and type."""
    leaves = records.select(F.to_date(event_time(records)).alias("day"), F.inline(json_leaves("shipper")))
    return leaves.groupBy("day", "path", "type").agg(F.count(F.lit(1)).alias("n"))


def field_profile(counts: DataFrame) -> DataFrame:
    """(path, type, n_docs, first_day) over all days."""
    return counts.groupBy("path", "type").agg(F.sum("n").alias("n_docs"), F.min("day").alias("first_day"))


def field_growth(counts: DataFrame) -> DataFrame:
    """(day, n_paths): distinct paths in the documents of each day."""
    return counts.groupBy("day").agg(F.count_distinct("path").alias("n_paths"))


def labels_map(records: DataFrame) -> DataFrame:
    """The labels of each shipper document that has an object of them."""
    labels = F.map_from_entries(json_object_texts("shipper", F.lit("labels")))
    return records.select(
        "received_at", F.try_element_at(F.col("headers"), F.lit("host")).alias("host"), labels.alias("labels")
    ).where(F.col("labels").isNotNull())


# ---- queries over the table folder -------------------------------------------------


def _records(spark, base_dir):
    use_utc(spark)
    return read_table(spark, base_dir, "log_records")


def failed_login_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return failure_targets(_records(spark, base_dir))


def login_burst_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    alerts = burst_alerts(failures(_records(spark, base_dir)))
    target = work_dir(spark, "login_alerts")
    alerts.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def log_ingest_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    target = work_dir(spark, "log_events")
    write_by_day(events(_records(spark, base_dir)).select(*EVENT_COLUMNS), target)
    return spark.read.parquet(target).select(*EVENT_COLUMNS)


def log_error_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return error_histogram(events(_records(spark, base_dir)))


def log_service_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    return service_buckets(events(_records(spark, base_dir)))


def instance_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    return instance_timeline(events(_records(spark, base_dir)))


def shipper_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    target = work_dir(spark, "shipper_fields")
    field_counts(_records(spark, base_dir)).write.parquet(f"{target}/counts")
    counts = spark.read.parquet(f"{target}/counts")
    field_growth(counts).write.parquet(f"{target}/growth")
    return field_profile(counts)


def shipper_labels_to_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels_map(_records(spark, base_dir))


EVENTS_SQL = r"""
WITH e AS (
  SELECT coalesce(
           CASE WHEN regexp_full_match(headers['timestamp'], '[+-]?[0-9]+')
                THEN make_timestamp(TRY_CAST(headers['timestamp'] AS BIGINT) * 1000) END,
           received_at AT TIME ZONE 'UTC') AS event_ts,
         headers['host'] AS host,
         coalesce(try(decode(body)), CAST(body AS VARCHAR)) AS message
  FROM log_records
), f AS (
  SELECT *, coalesce(nullif(regexp_extract(message, 'Failed password for .* from ([0-9.]+) port', 1), ''), 'UNKNOWN') AS src
  FROM e WHERE contains(message, 'Failed password')
), lv AS (
  SELECT *, nullif(regexp_extract(message, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3} \d+ (\S+)', 1), '') AS level,
         CAST(event_ts AS DATE) AS day
  FROM e
)
"""

FAILED_TARGETS_SQL = EVENTS_SQL + """
SELECT src AS source, count(*) AS n_failures, count(DISTINCT host) AS n_targets,
       coalesce(list_sort(list(DISTINCT host) FILTER (WHERE host IS NOT NULL)), []) AS targets
FROM f GROUP BY src
"""

BURST_ALERTS_SQL = EVENTS_SQL + """
, slots AS (SELECT src, CAST(floor(epoch_us(event_ts) / 30000000) AS BIGINT) AS slot FROM f)
, w AS (SELECT src, slot - i AS ws FROM slots, range(0, 20) t(i))
SELECT make_timestamp(ws * 30000000) AS window_start, make_timestamp(ws * 30000000 + 600000000) AS window_end,
       src AS source, count(*) AS n_failures
FROM w GROUP BY ws, src HAVING count(*) >= 10
"""

ERROR_HISTOGRAM_SQL = EVENTS_SQL + """
, err AS (SELECT * FROM lv WHERE level = 'ERROR')
, days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-28', INTERVAL 1 DAY) t(d)
  UNION SELECT day FROM err WHERE day IS NOT NULL
)
, hosts AS (SELECT DISTINCT host FROM err WHERE host IS NOT NULL)
, c AS (SELECT day, host, count(*) AS n FROM err WHERE host IS NOT NULL GROUP BY 1, 2)
SELECT days.day, hosts.host, coalesce(c.n, 0) AS n_errors
FROM days CROSS JOIN hosts LEFT JOIN c ON c.day = days.day AND c.host = hosts.host
"""

SERVICE_BUCKETS_SQL = EVENTS_SQL + r"""
, sv AS (
  SELECT level, nullif(regexp_extract(message, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3} \d+ \S+ (\S+)', 1), '') AS service
  FROM lv WHERE level IN ('WARNING', 'ERROR')
)
, per AS (SELECT service, level, count(*) AS n FROM sv GROUP BY 1, 2)
, top AS (SELECT service FROM per GROUP BY service ORDER BY sum(n) DESC, service NULLS LAST LIMIT 10)
SELECT per.service, per.level, per.n AS n_events FROM per
WHERE EXISTS (SELECT 1 FROM top WHERE top.service IS NOT DISTINCT FROM per.service)
"""

LABELS_MAP_SQL = """
WITH l AS (
  SELECT received_at AT TIME ZONE 'UTC' AS received_at, headers['host'] AS host, json_extract(shipper, '$.labels') AS lab
  FROM log_records WHERE json_valid(shipper) AND json_type(shipper, '$.labels') = 'OBJECT'
)
SELECT received_at, host, map_from_entries(list_transform(json_keys(lab), lambda k: {'k': k, 'v': json_extract_string(lab, '$."' || k || '"')})) AS labels
FROM l
"""

INSTANCE_TRACE_SQL = EVENTS_SQL + r"""
, ev AS (
  SELECT event_ts, host, level, nullif(regexp_extract(message, 'req-[0-9a-fA-F-]{36}', 0), '') AS request_id, message,
         nullif(regexp_extract(message, '\[instance: ([^\]]*)\]', 1), '') AS instance
  FROM lv
)
, top AS (SELECT instance FROM ev WHERE instance IS NOT NULL GROUP BY instance ORDER BY count(*) DESC, instance LIMIT 1)
, reqs AS (SELECT DISTINCT request_id FROM ev WHERE instance = (SELECT instance FROM top) AND request_id IS NOT NULL)
, tl AS (
  SELECT event_ts, host, level, request_id, message,
         CASE WHEN instance IS NOT DISTINCT FROM (SELECT instance FROM top) THEN 'instance' ELSE 'request' END AS via
  FROM ev WHERE instance = (SELECT instance FROM top) OR request_id IN (SELECT request_id FROM reqs)
)
SELECT event_ts, host, level, request_id, message, via,
       CAST(epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (ORDER BY event_ts, host NULLS FIRST, message NULLS FIRST)) AS DOUBLE) / 1000000.0 AS gap_s
FROM tl
"""
