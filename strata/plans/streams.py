"""Live-feed jobs: the log, post and rating tables consumed as streams.

Each job reads its table as a file stream, runs until everything available is
processed (``availableNow``) and can be restarted from its checkpoint to pick
up only new files.  Aggregates go through idempotent per-batch upserts;
row-level outputs go through Spark's exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.functions.text import analyzed_terms, words
from strata.plans.logs import ACCEPTED, EVENTS_SQL, events, failures
from strata.session import read_table, use_utc, work_dir
from strata.streaming.core import read_upserts, run_available, table_stream, upsert_sink

TOTALS_SCHEMA = StructType([StructField("source", StringType()), StructField("n_failures", LongType())])
WORDS_SCHEMA = StructType([StructField("word", StringType()), StructField("n", LongType())])


def running_failure_totals(spark: SparkSession, records: DataFrame, folder: str) -> DataFrame:
    totals = failures(records).groupBy(F.col("src").alias("source")).agg(F.count(F.lit(1)).alias("n_failures"))
    run_available(
        totals.writeStream.outputMode("update").foreachBatch(upsert_sink(f"{folder}/table")), f"{folder}/checkpoint"
    )
    return read_upserts(spark, f"{folder}/table", ["source"], TOTALS_SCHEMA)


def running_word_counts(spark: SparkSession, posts: DataFrame, folder: str) -> DataFrame:
    counts = posts.select(F.explode(words(F.col("text"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    run_available(
        counts.writeStream.outputMode("update").foreachBatch(upsert_sink(f"{folder}/table")), f"{folder}/checkpoint"
    )
    return read_upserts(spark, f"{folder}/table", ["word"], WORDS_SCHEMA)


def append_to_files(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Append rows to a Parquet folder through the exactly-once file sink, then read it back."""
    run_available(stream.writeStream.format("parquet").option("path", f"{folder}/out"), f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/out")


def keyword_posts(posts: DataFrame, keywords, langs) -> DataFrame:
    kw = F.array(*[F.lit(k) for k in keywords])
    return posts.where(F.col("lang").isin(*langs) & F.arrays_overlap(analyzed_terms(F.col("text")), kw)).select(
        "post_id", "created_at", "lang", "text"
    )


def enrich_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return ratings.join(movies.select("movie_id", "title", "genres"), "movie_id", "left").select(
        "user_id", "movie_id", "rating", F.timestamp_seconds("rated_at").alias("event_ts"), "title", "genres"
    )


def success_failure_pairs(
    spark: SparkSession, failed: DataFrame, successes: DataFrame, folder: str, within: str = "10 minutes"
) -> DataFrame:
    """Time-bounded stream-stream join: each success with the failures from its address on its host shortly before."""
    f = failed.where(F.col("host").isNotNull()).select(
        F.col("host").alias("f_host"), F.col("src").alias("f_src"), F.col("event_ts").alias("f_ts")
    ).withWatermark("f_ts", within)
    s = successes.withWatermark("success_ts", within)
    joined = s.join(
        f,
        (F.col("f_host") == F.col("host"))
        & (F.col("f_src") == F.col("source"))
        & (F.col("f_ts") >= F.col("success_ts") - F.expr(f"INTERVAL {within}"))
        & (F.col("f_ts") < F.col("success_ts")),
        "inner",
    ).select("host", "user", "source", "success_ts", "f_ts")
    return append_to_files(spark, joined, folder)


def successes_of(records: DataFrame) -> DataFrame:
    e = events(records).where(F.col("message").rlike(ACCEPTED) & F.col("host").isNotNull())
    return e.select(
        "host",
        F.regexp_extract("message", ACCEPTED, 1).alias("user"),
        F.regexp_extract("message", ACCEPTED, 2).alias("source"),
        F.col("event_ts").alias("success_ts"),
    )


def flag_successes(pairs: DataFrame, successes: DataFrame) -> DataFrame:
    """One row per success record with at least one matching failure.

    Identical success records are indistinguishable, so pairs are counted per
    distinct success and divided by that success's multiplicity, and the row is
    then repeated once per record.
    """
    keys = ["host", "user", "source", "success_ts"]
    per = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("_pairs"))
    mult = successes.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    both = per.join(mult, keys)
    return both.select(
        *keys,
        (F.col("_pairs") / F.col("_m")).cast("bigint").alias("n_failures_before"),
        F.explode(F.sequence(F.lit(1), F.col("_m"))).alias("_copy"),
    ).drop("_copy")


# ---- queries over the table folder -------------------------------------------------


def failed_login_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return running_failure_totals(spark, table_stream(spark, base_dir, "log_records"), work_dir(spark, "failed_logins"))


def login_success_after_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    failed = failures(table_stream(spark, base_dir, "log_records"))
    succ_stream = successes_of(table_stream(spark, base_dir, "log_records"))
    pairs = success_failure_pairs(spark, failed, succ_stream, work_dir(spark, "login_pairs"))
    return flag_successes(pairs, successes_of(read_table(spark, base_dir, "log_records")))


def post_word_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_word_counts(spark, table_stream(spark, base_dir, "posts"), work_dir(spark, "post_words"))


def post_keyword_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    kept = keyword_posts(table_stream(spark, base_dir, "posts"), ["spark", "bigdata", "datos"], ["en", "es"])
    return append_to_files(spark, kept, work_dir(spark, "post_keywords"))


def rating_stream_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    movies = read_table(spark, base_dir, "movies")
    enriched = enrich_ratings(table_stream(spark, base_dir, "ratings"), movies)
    return append_to_files(spark, enriched, work_dir(spark, "rating_stream"))


KEYWORD_FILTER_SQL = r"""
SELECT post_id, created_at, lang, text FROM posts
WHERE lang IN ('en', 'es')
  AND list_has_any(regexp_extract_all(lower(text), '[\pL\pN]+'), ['spark', 'bigdata', 'datos'])
"""

WORD_COUNTS_STREAM_SQL = r"""
SELECT word, count(*) AS n FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f\v]+')) AS word FROM posts)
WHERE word <> '' GROUP BY word
"""

STREAM_ENRICH_SQL = """
SELECT r.user_id, r.movie_id, r.rating, to_timestamp(r.rated_at) AT TIME ZONE 'UTC' AS event_ts, m.title, m.genres
FROM ratings r LEFT JOIN movies m ON m.movie_id = r.movie_id
"""


FAILED_TOTALS_SQL = EVENTS_SQL + "SELECT src AS source, count(*) AS n_failures FROM f GROUP BY src\n"

SUCCESS_AFTER_FAILURES_SQL = EVENTS_SQL + """
, s AS (
  SELECT host, regexp_extract(message, 'Accepted password for (.*) from ([0-9.]+) port', 1) AS "user",
         regexp_extract(message, 'Accepted password for (.*) from ([0-9.]+) port', 2) AS source,
         event_ts AS success_ts, row_number() OVER () AS rid
  FROM e WHERE regexp_matches(message, 'Accepted password for (.*) from ([0-9.]+) port') AND host IS NOT NULL
)
SELECT s.host, s."user", s.source, s.success_ts, count(*) AS n_failures_before
FROM s JOIN f ON f.host = s.host AND f.src = s.source
             AND f.event_ts >= s.success_ts - INTERVAL 10 MINUTE AND f.event_ts < s.success_ts
GROUP BY s.rid, s.host, s."user", s.source, s.success_ts
"""
