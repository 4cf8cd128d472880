"""Questions about the order log: how late messages come, and what is bought together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.scan import largest_before
from strata.plans.orders import decode_orders, order_key
from strata.session import read_table, use_utc, work_dir


def lateness_profile(decoded: DataFrame, limits: Sequence[int] = (0, 10, 30, 60, 120)) -> DataFrame:
    """How many records each lateness limit, in minutes, would put at risk.

    Records arrive in order of append time, partition and offset.  A record is
    late by the time between its own event time and the largest one before it.
    """
    timed = decoded.where("ok AND created_ts IS NOT NULL").select("timestamp", "partition", "offset", F.unix_micros("created_ts").alias("us"))
    late = F.col("largest_before") - F.col("us")
    minute = 60_000_000
    counted = largest_before(timed, ["timestamp", "partition", "offset"], "us").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.count_if(F.greatest(late, F.lit(0)) > m * minute) for m in limits]).alias("late")
    )
    per_limit = counted.select("n", F.inline(F.arrays_zip(F.array(*[F.lit(m) for m in limits]).alias("limit_minutes"), F.col("late").alias("n_late"))))
    return per_limit.select("limit_minutes", "n_late", F.try_divide(F.col("n_late").cast("double"), "n").alias("share_late"))


def baskets(decoded: DataFrame) -> DataFrame:
    """Sorted distinct products of current orders, and how many orders hold exactly these; orders without products are left out."""
    ids = F.transform("order.products", lambda p: p["product_id"])
    products = F.array_sort(F.array_distinct(F.filter(ids, lambda x: x.isNotNull())))
    current = decoded.groupBy("partition", order_key().alias("okey")).agg(
        F.max_by(F.when(F.col("ok"), products), F.col("offset")).alias("products")
    )
    return current.where(F.size("products") > 0).groupBy("products").agg(F.count(F.lit(1)).alias("n"))


def product_pairs(baskets: DataFrame) -> DataFrame:
    """Pairs of products that orders hold together, and how far that exceeds chance.

    Equal baskets are one row, so a common basket is taken apart only once, and
    its pairs are made product by product rather than as one array.
    """
    single = baskets.select(F.explode("products").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("n"))
    total = baskets.agg(F.sum("n")).first()[0] or 0
    first = baskets.select(F.posexplode("products").alias("i", "product_a"), "products", "n")
    both = first.select("product_a", F.explode(F.slice("products", F.col("i") + 2, F.size("products"))).alias("product_b"), "n")
    pairs = both.groupBy("product_a", "product_b").agg(F.sum("n").alias("n_orders"))
    a = single.select(F.col("product").alias("product_a"), F.col("n").cast("double").alias("n_a"))
    b = single.select(F.col("product").alias("product_b"), F.col("n").cast("double").alias("n_b"))
    lift = F.col("n_orders") * F.lit(float(total)) / (F.col("n_a") * F.col("n_b"))
    return pairs.join(a, "product_a").join(b, "product_b").select("product_a", "product_b", "n_orders", lift.alias("lift"))


# ---- queries over the table folder -------------------------------------------------


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return decode_orders(read_table(spark, base_dir, "order_log"))


def order_lateness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness_profile(_orders(spark, base_dir))


def order_product_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    target = work_dir(spark, "order_baskets")
    baskets(_orders(spark, base_dir)).write.parquet(target)
    return product_pairs(spark.read.parquet(target))


_VALID = """
WITH d AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN json(decode(value)) END AS j
  FROM order_log
)
"""

LATENESS_SQL = _VALID + """
, t AS (
  SELECT "timestamp", "partition", "offset", TRY_CAST(TRY_STRPTIME(j->>'$.created_at', '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts FROM d
), l AS (
  SELECT coalesce(max(ts) OVER (ORDER BY "timestamp", "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts, INTERVAL 0 MINUTE) AS late
  FROM t WHERE ts IS NOT NULL
)
SELECT m AS limit_minutes, count(*) FILTER (WHERE late > to_minutes(m)) AS n_late,
       count(*) FILTER (WHERE late > to_minutes(m)) / nullif(count(*), 0) AS share_late
FROM (SELECT unnest([0, 10, 30, 60, 120]) AS m) LEFT JOIN l ON true GROUP BY m
"""

PRODUCT_PAIRS_SQL = _VALID + """
, cur AS (
  SELECT *, row_number() OVER (PARTITION BY "partition", coalesce(hex(key), '@' || CAST("offset" AS VARCHAR)) ORDER BY "offset" DESC) AS rn FROM d
), p AS (
  SELECT DISTINCT "partition", "offset", TRY_CAST(e->>'$.product_id' AS BIGINT) AS product
  FROM (SELECT "partition", "offset", unnest(from_json(j->'$.products', '["json"]')) AS e FROM cur WHERE rn = 1 AND j IS NOT NULL)
), q AS (SELECT * FROM p WHERE product IS NOT NULL),
s AS (SELECT product, count(*) AS n FROM q GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS n_orders
  FROM q a JOIN q b ON a."partition" = b."partition" AND a."offset" = b."offset" AND a.product < b.product GROUP BY 1, 2
)
SELECT product_a, product_b, n_orders,
       n_orders * (SELECT CAST(count(DISTINCT ("partition", "offset")) AS DOUBLE) FROM q) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN s a ON a.product = product_a JOIN s b ON b.product = product_b
"""
