"""What the logs say about trouble: kinds of errors, root causes per instance, and attacks.

A busy host, source or request may hold a large share of all records, so every
job first adds records up within small keys (a time slot, a request on a host)
and only then looks at whole sources or instances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.logs import ACCEPTED, EVENTS_SQL, FAILED_SOURCE, INSTANCE_ID, events, nonempty
from strata.session import read_table, use_utc

#: Service and text of a line whose level is already known.
AFTER_LEVEL = r"(?s)^\S+ \S+ \d+ \S+\s*(\S*)(.*)$"
LEADING_BRACKETS = r"^(?:\[[^\]]*\] *)+"
#: A whole run of letters, digits and hyphens with a digit in it.
VARIABLE_PART = r"(?<![A-Za-z0-9-])[A-Za-z-]*+[0-9][A-Za-z0-9-]*+"


def error_signatures(ev: DataFrame) -> DataFrame:
    """Errors that differ only in ids and numbers, with their events, hosts and first and last time."""
    line = F.substring_index("message", "\n", 1)
    text = F.regexp_replace(F.btrim(F.regexp_extract(line, AFTER_LEVEL, 2), F.lit(" ")), LEADING_BRACKETS, "")
    errors = ev.where(F.col("level") == "ERROR").select(
        F.regexp_extract(line, AFTER_LEVEL, 1).alias("service"),
        F.regexp_replace(text, VARIABLE_PART, "#").alias("signature"),
        "host",
        "event_ts",
    )
    per_host = errors.groupBy("service", "signature", "host").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_ts").alias("first"), F.max("event_ts").alias("last")
    )
    return per_host.groupBy("service", "signature").agg(
        F.sum("n").alias("n_events"),
        F.count("host").alias("n_hosts"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def root_causes(ev: DataFrame) -> DataFrame:
    """The first error among all requests that touched an instance, for every instance that met errors.

    An error that belongs to a request counts for each instance the request
    touched, whether or not it names the instance itself; an error outside any
    request counts for the instance it names.  Errors are added up per request
    and host before they meet the instances.
    """
    e = ev.withColumn("instance", nonempty(F.regexp_extract("message", INSTANCE_ID, 1)))
    errors = e.where(F.col("level") == "ERROR")
    first = F.min(F.struct("event_ts", "host", "message", "request_id")).alias("first")
    n = F.count(F.lit(1)).alias("n")
    touched = e.where("instance IS NOT NULL AND request_id IS NOT NULL").select("request_id", "instance").distinct()
    by_request = errors.where("request_id IS NOT NULL").groupBy("request_id", "host").agg(n, first)
    alone = errors.where("request_id IS NULL AND instance IS NOT NULL").groupBy("instance", "host").agg(n, first)
    met = by_request.join(touched, "request_id").select("instance", "host", "n", "first").unionByName(alone)
    per_host = met.groupBy("instance", "host").agg(F.sum("n").alias("n"), F.min("first").alias("first"))
    found = per_host.groupBy("instance").agg(
        F.sum("n").alias("n_errors"), F.count("host").alias("n_hosts"), F.min("first").alias("root")
    )
    return found.select(
        "instance",
        "n_errors",
        "n_hosts",
        F.col("root.event_ts").alias("root_ts"),
        F.col("root.host").alias("root_host"),
        F.col("root.request_id").alias("root_request"),
        F.col("root.message").alias("root_message"),
    )


def attack_incidents(ev: DataFrame, gap_s: int = 600) -> DataFrame:
    """Runs of failed logins from one source, none more than ``gap_s`` after the one before, and whether one got in.

    Logins are added up in slots as long as the gap.  All failures of a slot
    belong to one incident, so whole incidents are found among the slots: their
    number depends on the time covered, not on how often a source tries.
    """
    gap = gap_s * 1_000_000
    source_of_failure = nonempty(F.regexp_extract("message", FAILED_SOURCE, 1))
    source_of_success = nonempty(F.regexp_extract("message", ACCEPTED, 2))
    us = F.unix_micros("event_ts")
    logins = ev.where(F.col("message").contains("Failed password") | F.col("message").contains("Accepted password")).select(
        "host",
        us.alias("us"),
        (us - F.pmod(us, F.lit(gap))).alias("slot"),
        F.inline(
            F.array(
                F.struct(source_of_failure.alias("source"), F.lit(True).alias("failed")),
                F.struct(source_of_success.alias("source"), F.lit(False).alias("failed")),
            )
        ),
    )
    failed = F.col("failed")
    slots = logins.where("source IS NOT NULL").groupBy("source", "slot").agg(
        F.count_if(failed).alias("n"),
        F.min(F.when(failed, F.col("us"))).alias("first"),
        F.max(F.when(failed, F.col("us"))).alias("last"),
        F.collect_set(F.when(failed, F.col("host"))).alias("hosts"),
        F.min(F.when(~failed, F.col("us"))).alias("first_in"),
        F.max(F.when(~failed, F.col("us"))).alias("last_in"),
    )
    in_order = Window.partitionBy("source").orderBy("slot")
    following = F.lead(F.struct("slot", "first_in")).over(in_order)
    slots = slots.withColumn("next_in", F.when(following["slot"] == F.col("slot") + gap, following["first_in"]))
    tried = slots.where("n > 0")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    numbered = tried.withColumn("begins", begins.cast("int")).withColumn("incident", F.sum("begins").over(in_order))
    incidents = numbered.groupBy("source", "incident").agg(
        F.min("first").alias("start"),
        F.max("last").alias("end"),
        F.sum("n").alias("n_failures"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("hosts")))).alias("hosts"),
        F.max("last_in").alias("last_in"),
        F.min("next_in").alias("next_in"),
    )
    # A success in a slot with failures is late enough if it is not before the first of them; one in the
    # slot after the last failure must still be within the gap.
    broken_in = F.coalesce(F.col("last_in") >= F.col("start"), F.lit(False)) | F.coalesce(F.col("next_in") <= F.col("end") + gap, F.lit(False))
    return incidents.select(
        "source",
        F.timestamp_micros("start").alias("started_at"),
        F.timestamp_micros("end").alias("ended_at"),
        "n_failures",
        "hosts",
        broken_in.alias("broken_in"),
    )


# ---- queries over the table folder -------------------------------------------------


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return events(read_table(spark, base_dir, "log_records"))


def log_error_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    return error_signatures(_events(spark, base_dir))


def instance_failure_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    return root_causes(_events(spark, base_dir))


def login_attack_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return attack_incidents(_events(spark, base_dir))


ERROR_SIGNATURES_SQL = EVENTS_SQL + r"""
, err AS (
  SELECT host, event_ts, regexp_extract(split_part(message, chr(10), 1), '^\S+ \S+ \d+ \S+\s*(\S*)(.*)$', ['service', 'rest']) AS p
  FROM lv WHERE level = 'ERROR'
)
SELECT p.service AS service,
       regexp_replace(regexp_replace(trim(p.rest), '^(\[[^\]]*\] *)+', ''), '[A-Za-z-]*[0-9][A-Za-z0-9-]*', '#', 'g') AS signature,
       count(*) AS n_events, count(DISTINCT host) AS n_hosts, min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM err GROUP BY 1, 2
"""

FAILURE_CAUSES_SQL = EVENTS_SQL + r"""
, ev AS (
  SELECT row_number() OVER () AS rid, event_ts, host, level, message,
         nullif(regexp_extract(message, 'req-[0-9a-fA-F-]{36}', 0), '') AS request_id,
         nullif(regexp_extract(message, '\[instance: ([^\]]*)\]', 1), '') AS instance
  FROM lv
), timeline AS (
  SELECT instance, rid FROM ev WHERE instance IS NOT NULL
  UNION
  SELECT a.instance, b.rid FROM ev a JOIN ev b ON a.request_id = b.request_id WHERE a.instance IS NOT NULL
), ranked AS (
  SELECT t.instance, ev.*, row_number() OVER (PARTITION BY t.instance ORDER BY event_ts, host NULLS FIRST, message) AS rn
  FROM timeline t JOIN ev ON ev.rid = t.rid WHERE level = 'ERROR'
)
SELECT instance, count(*) AS n_errors, count(DISTINCT host) AS n_hosts, min(event_ts) AS root_ts,
       max(host) FILTER (WHERE rn = 1) AS root_host, max(request_id) FILTER (WHERE rn = 1) AS root_request,
       max(message) FILTER (WHERE rn = 1) AS root_message
FROM ranked GROUP BY instance
"""

ATTACK_INCIDENTS_SQL = EVENTS_SQL + """
, marked AS (
  SELECT src, host, event_ts,
         coalesce(event_ts - lag(event_ts) OVER (PARTITION BY src ORDER BY event_ts) > INTERVAL 10 MINUTE, true) AS begins
  FROM f WHERE src <> 'UNKNOWN'
), numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY src ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS incident FROM marked
), i AS (
  SELECT src, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS n_failures,
         coalesce(list_sort(list(DISTINCT host) FILTER (WHERE host IS NOT NULL)), []) AS hosts
  FROM numbered GROUP BY src, incident
), ok AS (
  SELECT regexp_extract(message, 'Accepted password for (.*) from ([0-9.]+) port', 2) AS src, event_ts FROM e
  WHERE regexp_matches(message, 'Accepted password for (.*) from ([0-9.]+) port')
)
SELECT src AS source, started_at, ended_at, n_failures, hosts,
       EXISTS (SELECT 1 FROM ok WHERE ok.src = i.src AND ok.event_ts BETWEEN i.started_at AND i.ended_at + INTERVAL 10 MINUTE) AS broken_in
FROM i
"""
