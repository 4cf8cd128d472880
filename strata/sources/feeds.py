"""Items of news feeds: XML to rows without markup, stored by day."""

from __future__ import annotations

from typing import NamedTuple
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.functions.times import parse_iso_instant

FIELDS = ["title", "link", "description", "author", "published"]
#: A zone is needed, with a colon between hours and minutes.
PUBLISHED = r"T.*(Z|[+-]\d{2}:\d{2})$"
#: Files that the items of one day are spread over.
FILES_PER_DAY = 4


class Feed(NamedTuple):
    """Stored ``items``, and the ``rejected`` ones as they came."""

    items: DataFrame
    rejected: DataFrame


@F.udf(returnType=StructType([StructField(name, StringType()) for name in FIELDS]), useArrow=True)
def item_fields(item):
    """Texts of an item's elements, null where one is missing or blank; null for an item that is not well-formed."""
    try:
        root = ElementTree.fromstring(item or "")
    except (ElementTree.ParseError, ValueError):
        return None
    texts = {child.tag: "".join(child.itertext()).strip(" \t\r\n") for child in root}
    return tuple(texts.get(name) or None for name in FIELDS)


def without_tags(text: Column) -> Column:
    """Text without its tags, on one line; a ``<`` without a later ``>`` stays."""
    return F.translate(F.regexp_replace(text, "<[^>]*+>", ""), "\n\t", "  ")


def parse_items(feed: DataFrame) -> DataFrame:
    """``item_id, feed``, the raw ``item`` where it is not well-formed, else its fields."""
    parsed = feed.select("item_id", "feed", "item", item_fields("item").alias("x"))
    return parsed.select(
        "item_id", "feed", "x.title", "x.link", F.col("x.description").alias("blog_html"), without_tags(F.col("x.description")).alias("blog_text"),
        F.when(F.col("x.published").rlike(PUBLISHED), parse_iso_instant(F.col("x.published"))).alias("event_ts"),
        F.when(F.col("x").isNull(), F.coalesce("item", F.lit(""))).alias("item"), F.col("x").isNotNull().alias("readable"),
    )


def load_feed(feed: DataFrame, path: str) -> Feed:
    """Write items under ``path`` by day of their event time, in one pass; unreadable ones go to a partition of their own.

    Items without an event time share the partition of no day.  Days follow the
    session's time zone.
    """
    parsed = parse_items(feed).withColumn("day", F.to_date("event_ts"))
    spread = parsed.repartition("readable", "day", F.pmod(F.xxhash64("item_id"), F.lit(FILES_PER_DAY)))
    spread.write.partitionBy("readable", "day").parquet(path)
    stored = feed.sparkSession.read.schema(parsed.schema).parquet(path)
    return Feed(stored.where("readable").drop("readable", "day", "item"), stored.where("not readable").select("item_id", "feed", "item"))
