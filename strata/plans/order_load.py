"""Load of the order log into a typed table, counted while it runs.

Messages are judged strictly: what is no complete JSON object, or has a field of
another kind, is set aside with the reason.  The counts are metrics of the
writing job, so the log is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.json_text import object_list, parse_object, whole_number
from strata.plans.orders import CREATED_FORMAT, ORDER_SCHEMA
from strata.session import read_table, use_utc, work_dir

OUTCOMES = ["tombstone", "not_json", "bad_field", "loaded"]
CREATED = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"


@F.udf(returnType=ORDER_SCHEMA, useArrow=True)
def order_fields(value):
    """Fields of an order message, each null if missing or of another kind; null if the message is no JSON object."""
    order = parse_object(value)
    if order is None:
        return None
    products = object_list(order.get("products"))
    if products is not None:
        products = [(whole_number(p.get("product_id")), whole_number(p.get("count"))) for p in products]
        if any(None in p for p in products):
            products = None
    created = order.get("created_at")
    created = created if type(created) is str and created.isascii() else None
    return whole_number(order.get("order_id")), created, products, whole_number(order.get("customer_id"))


def judged_orders(log: DataFrame) -> DataFrame:
    """Outcome of every message with its place in the log, its typed fields if it is ``loaded``, else its value."""
    read = log.select("partition", "offset", "value", order_fields("value").alias("o"))
    created = F.when(F.col("o.created_at").rlike(CREATED), F.try_to_timestamp(F.col("o.created_at"), F.lit(CREATED_FORMAT)))
    read = read.select("partition", "offset", "value", F.col("o").isNotNull().alias("is_json"), "o.order_id", "o.customer_id", created.alias("created_at"), "o.products")
    complete = F.col("order_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("created_at").isNotNull() & F.col("products").isNotNull()
    outcome = F.when(F.col("value").isNull(), "tombstone").when(~F.col("is_json"), "not_json").when(~complete, "bad_field").otherwise("loaded")
    judged = read.withColumn("outcome", outcome).drop("is_json")
    return judged.withColumn("value", F.when(F.col("outcome") != "loaded", F.col("value")))


def load_orders(log: DataFrame, path: str) -> dict[str, tuple[int, int]]:
    """Write the messages under ``path``, by outcome, and return records and ordered units of each outcome.

    ``stored_orders`` and ``rejected_messages`` read them back.
    """
    units = F.aggregate("products", F.lit(0).cast("bigint"), lambda total, p: total + p["count"])
    metrics = Observation("order load")
    counts = [F.count_if(F.col("outcome") == x).alias(x) for x in OUTCOMES]
    judged_orders(log).observe(metrics, *counts, F.sum(F.when(F.col("outcome") == "loaded", units)).alias("units")).write.partitionBy("outcome").parquet(path)
    found = metrics.get
    return {x: (found[x], (found["units"] or 0) if x == "loaded" else 0) for x in OUTCOMES}


def _stored(spark: SparkSession, path: str) -> DataFrame:
    products = ORDER_SCHEMA["products"].dataType.simpleString()
    schema = f"partition int, offset bigint, value binary, order_id bigint, customer_id bigint, created_at timestamp, products {products}, outcome string"
    return spark.read.schema(schema).parquet(path)


def stored_orders(spark: SparkSession, path: str) -> DataFrame:
    """Typed orders of a load."""
    return _stored(spark, path).where("outcome = 'loaded'").select("order_id", "customer_id", "created_at", "products", "partition", "offset")


def rejected_messages(spark: SparkSession, path: str) -> DataFrame:
    """Messages that a load set aside, and why."""
    return _stored(spark, path).where("outcome != 'loaded'").select("outcome", "partition", "offset", "value")


def order_log_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and units of each outcome of a load of the whole order log."""
    # Observed jobs keep to a session of their own: models fitted later in the same one would fail.
    session = spark.newSession()
    use_utc(session)
    found = load_orders(read_table(session, base_dir, "order_log"), work_dir(spark, "order_log_load"))
    return spark.createDataFrame([(x, *found[x]) for x in OUTCOMES], "outcome string, n_records bigint, n_units bigint")
