"""Web pages and news feeds: markup to searchable text and typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.html import page_text
from strata.functions.text import analyzed_terms
from strata.plans.posts import STOP_WORDS
from strata.session import read_table, use_utc, work_dir
from strata.sources.feeds import load_feed


def page_terms(pages: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """How often each term occurs in the text of each page, without stop words.

    Terms are counted per page before they are shuffled, so a term that every
    page has is no hot key.
    """
    terms = pages.select("page_id", F.explode(analyzed_terms(page_text("html"))).alias("term"))
    return terms.where(~F.col("term").isin(list(stop_words))).groupBy("page_id", "term").agg(F.count(F.lit(1)).alias("n_occurrences"))


def page_search_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search terms of every web page."""
    return page_terms(read_table(spark, base_dir, "pages"))


def feed_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """News items as plain rows, stored by day; unreadable ones are set aside."""
    use_utc(spark)
    return load_feed(read_table(spark, base_dir, "feed_items"), work_dir(spark, "feed_cleanup")).items
