"""Recurring lines of documents, found with a tree of line templates.

Like a log parser's, the tree has a fixed depth: a line goes down by its number
of tokens and its leading tokens, and the leaf holds its template.  Tokens with
digits (dates, counters, prices) are variable fields.  From some length on any
other field may vary too: the two halves of a line are templates of their own,
each with the other half left open, so a changed name or title does not hide the
rest.

Long lines, which may be whole documents, hold more than one text.  They have
templates of token runs, which start where the least token hash of a window
lies.  Equal passages have equal runs, whatever stands around them, and only the
runs are cut out: the line's own words stay.

A template that occurs in several documents is kept in the first of them, by
id, and dropped from the others.  Lines of a few tokens may be equal by chance:
they are templates as they stand, digits included, and recur once several
documents of the whole table hold them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import work_dir

#: Shorter lines recur only if SHORT_DOCS documents hold them; longer ones also match by halves.
MIN_TOKENS, LEADING, HALVES_FROM = 5, 2, 16
SHORT_DOCS = 5
#: A copy shares at least this part of the tokens that it and its source have together.
COPY = 0.8
#: A run starts in any WINDOW places in a row, so equal passages of RUN + WINDOW - 1 tokens share one, and less than WINDOW tokens of a passage stay at either end.
RUN, WINDOW = 20, 16
LONG = RUN + WINDOW - 1

#: A token with a digit; looked for at the start of tokens only and without backtracking.
VARIABLE = r"(?<!\S)[^\s\d]*+\d\S*"
#: A line of one token or more, but fewer than MIN_TOKENS.
FEW_TOKENS = rf"^\s*+\S++(?:\s++\S++){{0,{MIN_TOKENS - 2}}}+\s*+$"
#: Place of a template that stands for its whole line.
WHOLE = -1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _template(at: Column, size: Column, key: Column, short: bool = False) -> Column:
    """Where a template lies in its line, how many tokens it counts for, its key, and whether the line is one of a few tokens."""
    return F.struct(at.cast("int").alias("at"), size.cast("int").alias("size"), key.alias("template"), F.lit(short).alias("short"))


def _runs(hashes: Column) -> Column:
    """Templates of the token runs that start at the least hash of each window, given the hashes of all tokens."""
    # The low bits hold the place, so the first of equal tokens is the least.
    least = F.transform(F.slice(hashes, F.lit(1), F.size(hashes) - RUN + 1), lambda x, i: x.bitwiseAND(F.lit(-(1 << 31))) + i)
    widen = lambda width: lambda x: F.zip_with(x, F.slice(x, F.lit(width + 1), F.size(x)), lambda a, b: F.least(a, b))
    for k in range(WINDOW.bit_length() - 1):
        least = _let(least, widen(1 << k))
    full = F.slice(least, F.lit(1), F.size(hashes) - LONG + 1)
    places = F.transform(F.array_distinct(full), lambda x: x.bitwiseAND(F.lit((1 << 31) - 1)).cast("int"))
    return F.transform(places, lambda at: _template(at, F.lit(WINDOW // 2), F.xxhash64(F.slice(hashes, at + 1, F.lit(RUN)))))


def _templates(line: Column) -> Column:
    """Templates that a line belongs to; null for a blank line."""
    masked = F.when(line.rlike(r"\d"), F.regexp_replace(line, VARIABLE, "<*>")).otherwise(line)

    def leaves(tokens: Column) -> Column:
        n = F.size(tokens)
        half = F.floor(n / 2).cast("int")
        leaf = lambda side, part, size=n: _template(F.lit(WHOLE), size, F.xxhash64(n, F.slice(tokens, 1, LEADING), F.lit(side), part))
        halves = F.array(leaf(1, F.slice(tokens, F.lit(1), half)), leaf(2, F.slice(tokens, half + 1, n)))
        # The runs of a long line count for its tokens already.
        long = _let(F.transform(tokens, lambda token: F.xxhash64(token)), lambda hashes: F.concat(F.array(leaf(0, hashes, F.lit(0))), _runs(hashes)))
        return F.when(n >= LONG, long).when(n >= HALVES_FROM, halves).when(n >= MIN_TOKENS, F.array(leaf(0, tokens)))

    short = _template(F.lit(WHOLE), F.lit(1), F.xxhash64(F.regexp_replace(F.trim(line), r"\s+", " ")), short=True)
    return F.when(line.rlike(FEW_TOKENS), F.array(short)).otherwise(_let(F.split(F.trim(masked), r"\s+"), leaves))


def recurring_parts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", spare_copies: bool = False) -> DataFrame:
    """``(id, parts)``: ``line`` and ``at`` of what an earlier document has too.

    ``at`` is the first token of a run, or ``WHOLE`` for the line as a whole; lines
    and tokens count from 0.  With ``spare_copies``, what a copy has from its source
    is left out.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "line_templates")
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("line", "text"))
    # Stored, as making the templates is most of the work and each is looked at twice.
    lines.select("id", "line", F.inline(_templates(F.col("text")))).write.parquet(f"{path}/all")
    keyed = spark.read.parquet(f"{path}/all")
    first = keyed.where("not short").groupBy("template").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    held = keyed.where("short").select("id", "template").distinct().groupBy("template")
    common = held.agg(F.min("id").alias("first"), F.count("id").alias("held")).where(F.col("held") >= SHORT_DOCS).drop("held")
    # Stored as well: Spark can only split a frequent template over tasks if neither side of the join is an aggregate.
    first.unionByName(common).write.parquet(f"{path}/recurring")
    met = keyed.join(spark.read.parquet(f"{path}/recurring"), "template").where("id > first")
    if not spare_copies:
        return met.groupBy("id").agg(F.collect_set(F.struct("line", "at")).alias("parts"))

    size = lambda parts: F.aggregate(parts, F.lit(0).cast("bigint"), lambda total, x: total + x["size"])
    by_source = met.groupBy("id", "first").agg(F.collect_set(F.struct("line", "at", "size")).alias("taken"))
    sources = by_source.select("id", "taken", F.struct(size("taken").alias("size"), "first", "taken").alias("source"))
    found = sources.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("taken"))).alias("taken"), F.max("source").alias("source"))
    # The halves of a line have equal places, and count once.
    whole = keyed.where(F.col("id").isNotNull()).groupBy("id", "line", "at").agg(F.max("size").alias("size")).groupBy("id").agg(F.sum("size").alias("size"))
    own = whole.join(found, "id", "left").withColumn("own", F.col("size") - F.coalesce(size("taken"), F.lit(0)))
    of_source = own.select(F.col("id").alias("first"), F.col("own").alias("own_first"))
    judged = own.where("taken is not null").join(of_source, F.col("source.first") == F.col("first"))
    # What both have from third documents is dropped from both and does not count.
    is_copy = F.col("source.size") >= COPY * (F.col("own") + F.col("own_first"))
    dropped = F.when(is_copy, F.array_except("taken", "source.taken")).otherwise(F.col("taken"))
    return judged.select("id", F.transform(dropped, lambda x: F.struct(x["line"].alias("line"), x["at"].alias("at"))).alias("parts"))


def _without_runs(line: Column, starts: Column) -> Column:
    """A line without the ``RUN`` tokens from each of the sorted ``starts``."""
    def kept(tokens: Column) -> Column:
        first = F.concat(F.array(F.lit(0)), F.transform(starts, lambda at: at + RUN))
        last = F.concat(starts, F.array(F.size(tokens)))
        between = F.zip_with(first, last, lambda a, b: F.slice(tokens, a + 1, F.greatest(b - a, F.lit(0))))
        return F.array_join(F.flatten(between), " ")

    return _let(F.split(F.trim(line), r"\s+"), kept)


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", count_col: str | None = None, spare_copies: bool = False) -> DataFrame:
    """``docs`` without the lines and long passages that an earlier document has too; all columns stay.

    A long line loses only the passages, its other tokens are joined by single
    spaces.  ``count_col`` names an added column with the number of lines dropped
    or cut.  With ``spare_copies`` a near copy of one earlier document keeps what it
    has from there, so that near-duplicate removal finds it by its text; what both
    have from other documents goes.  A document all of whose lines recur ends with
    an empty text.  Null and empty texts, and rows without an id, stay as they are.
    Lines repeated within one document only, and rows that share an id, do not
    count as recurring.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    parts = recurring_parts(docs, id_col, text_col, spare_copies).select("id", F.explode("parts").alias("part"))
    by_line = parts.groupBy("id", "part.line").agg(F.array_sort(F.collect_list("part.at")).alias("starts"))
    found = by_line.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("line", "starts"))).alias("cuts"))
    met = whole.join(found, F.col("doc")[id_col] == F.col("id"), "left")

    def cut(line: Column, i: Column) -> Column:
        starts = F.try_element_at("cuts", i)
        return F.when(starts.isNull(), line).when(F.get(starts, F.lit(0)) != WHOLE, F.nullif(_without_runs(line, starts), F.lit("")))

    lines = F.filter(F.transform(F.split(F.col("doc")[text_col], "\n"), cut), lambda line: line.isNotNull())
    text = F.when(F.col("cuts").isNull(), F.col("doc")[text_col]).otherwise(F.array_join(lines, "\n"))
    out = [text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns]
    return met.select(*out, *([F.when(F.col("cuts").isNull(), 0).otherwise(F.size("cuts")).alias(count_col)] if count_col else []))
