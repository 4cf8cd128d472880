"""Streams against batch results, restarts from checkpoints, replays, and repeatable loads."""

import datetime as dt
import os


from strata.plans.logs import failure_targets
from strata.plans.pageviews import backfill, load_interval, read_loaded
from strata.plans.streams import running_failure_totals
from strata.session import table_path
from strata.sources.documents import read_bulk_pairs


def split_into_files(df, folder, n):
    """Write a table as ``n`` parquet files that arrive one by one."""
    parts = df.randomSplit([1.0] * n, seed=11)
    for i, p in enumerate(parts):
        p.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(n)]


def test_failure_totals_survive_restart(spark, sf001, scratch):
    records = spark.read.parquet(table_path(sf001, "log_records"))
    inbox = os.path.join(scratch, "inbox")
    state = os.path.join(scratch, "state")
    for i, part in enumerate(records.randomSplit([1.0, 1.0, 1.0], seed=11)):
        # One more file arrives in the watched folder, then the query restarts from its checkpoint.
        part.coalesce(1).write.parquet(os.path.join(inbox, f"part{i}"))
        stream = spark.readStream.schema(records.schema).option("recursiveFileLookup", "true").parquet(inbox)
        got = running_failure_totals(spark, stream, state)
    want = failure_targets(records).select("source", "n_failures")
    assert sorted(got.collect()) == sorted(want.collect())


def test_bulk_pairs_reject_odd_files(spark, scratch):
    good = os.path.join(scratch, "bulk", "good.txt")
    bad = os.path.join(scratch, "bulk", "bad.txt")
    os.makedirs(os.path.dirname(good))
    with open(good, "w") as f:
        f.write('{"create":{"_id":1}}\n{"movieId":1}\n{"create":{"_id":2}}\n{"movieId":2}\n')
    with open(bad, "w") as f:
        f.write('{"create":{"_id":3}}\n{"movieId":3}\n{"create":{"_id":4}}\n')
    pairs, rejected = read_bulk_pairs(spark, os.path.dirname(good))
    assert sorted(r["pair"] for r in pairs.collect()) == [0, 1]
    assert [os.path.basename(r["file"]) for r in rejected.collect()] == ["bad.txt"]


def test_hour_loads_are_repeatable(spark, sf001, scratch):
    lines = spark.read.parquet(table_path(sf001, "pageview_lines"))
    table = os.path.join(scratch, "pv")
    load_interval(lines, dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 3), table)
    once = sorted(read_loaded(spark, table).collect())
    load_interval(lines, dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 3), table)
    assert sorted(read_loaded(spark, table).collect()) == once
    assert all(dt.datetime(2024, 3, 1) <= r["hour"] < dt.datetime(2024, 3, 3) for r in once)
    report1 = sorted(backfill(spark, lines, dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 5), table).collect())
    after = sorted(read_loaded(spark, table).collect())
    report2 = sorted(backfill(spark, lines, dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 5), table).collect())
    assert report1 == report2 and sorted(read_loaded(spark, table).collect()) == after
    assert len(report1) == 96
