"""Allow and block rules for urls, applied by a sort-merge range join.

A host is written with its labels reversed (``org.example.www.``), so a rule for
a host covers one interval of the sorted keys: the host and all its subdomains.
Urls and rules are dealt out by ranges of that key and sorted; one sweep over
each range keeps a stack of the rules whose intervals are open, which are nested,
and picks the longest one whose path fits.  Urls of one host may be spread over
several ranges; each range gets the rules whose intervals touch it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LAST = "\U0010ffff"
#: Sampled keys for each range; they only decide how evenly urls are dealt out.
SAMPLED = 64


def url_host(url: Column) -> Column:
    """Host between the first ``://`` and the path, with A-Z in lower case; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Path behind the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _deal(batches: Iterator[pa.RecordBatch], bounds: list[tuple[str, int]]) -> Iterator[pa.RecordBatch]:
    """Give each url its range, and each rule every range that its interval touches."""
    for batch in batches:
        rows, ranges = [], []
        for i, (key, tie) in enumerate(zip(batch.column("key").to_pylist(), batch.column("tie").to_pylist())):
            if tie is None:
                touched = range(bisect_right(bounds, (key, -(1 << 63))), bisect_right(bounds, (key + _LAST, 0)) + 1)
            else:
                touched = (bisect_right(bounds, (key, tie)),)
            rows.extend([i] * len(touched))
            ranges.extend(touched)
        dealt = batch.take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(ranges, pa.int32()), *dealt.columns], ["range", *dealt.schema.names])


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, stack = None, []  # open rules: (key, {path: (rule, verdict)}, lengths of the paths)
    for batch in batches:
        rows, rules, verdicts = [], [], []
        columns = [batch.column(c).to_pylist() for c in ("range", "key", "tie", "path", "rule", "verdict")]
        for i, (part, key, tie, path, rule, verdict) in enumerate(zip(*columns)):
            if part != current:
                current, stack = part, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if tie is None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}, set()))
                stack[-1][1][path] = (rule, verdict)
                stack[-1][2].add(len(path))
                continue
            fits = (paths[path[:n]] for _, paths, lengths in stack for n in lengths if n <= len(path) and path[:n] in paths)
            best = max(enumerate(fits), key=lambda x: (len(x[1][0]), x[0]), default=(0, (None, None)))[1]
            rows.append(i)
            rules.append(best[0])
            verdicts.append(best[1])
        urls = batch.select(["id", "host", "path"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*urls.columns, pa.array(rules, pa.string()), pa.array(verdicts, pa.string())], ["id", "host", "path", "rule", "verdict"])


def apply_url_rules(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per page: ``id_col, host, path, rule, verdict``.

    ``rules`` holds ``host, path, verdict``.  A rule fits its host and all
    subdomains if the url's path starts with the rule's; the rule that is
    longest as text wins, and of equally long ones that with the longer host.
    Of equal rules a blocking one holds.  A url that is null or has no ``://``
    has an empty host and path; where no rule fits, ``rule`` is null and
    ``default`` holds.  Rules without a host fit nothing, those without a path
    fit any.  Repeated pages each get their row; other columns are ignored.
    """
    spark = pages.sparkSession
    id_type = pages.schema[id_col].dataType.simpleString()
    urls = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"), F.xxhash64(id_col, url_col).alias("tie"))
    urls = urls.select("id", "host", "path", "tie", host_key(F.col("host")).alias("key"), F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    path = F.coalesce("path", F.lit(""))
    unique = rules.where("host != ''").groupBy(F.lower("host").alias("host"), path.alias("path")).agg(F.max("verdict").alias("verdict"))
    nested = unique.select(
        F.lit(None).cast(id_type).alias("id"), "host", "path", F.lit(None).cast("bigint").alias("tie"), host_key(F.col("host")).alias("key"), F.concat("host", "path").alias("rule"), "verdict"
    )
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = sorted((r["key"], r["tie"]) for r in urls.select("key", "tie").orderBy("tie").limit(SAMPLED * ranges).collect())
    bounds = sample[SAMPLED - 1 :: SAMPLED][:-1]
    schema = f"range int, id {id_type}, host string, path string, tie bigint, key string, rule string, verdict string"
    dealt = urls.unionByName(nested).mapInArrow(lambda b: _deal(b, bounds), schema)
    swept = dealt.repartition("range").sortWithinPartitions("range", "key", F.col("tie").asc_nulls_first()).mapInArrow(_sweep, f"id {id_type}, host string, path string, rule string, verdict string")
    return swept.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
