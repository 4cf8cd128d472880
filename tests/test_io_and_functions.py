"""Readers and writers round trips, the user-function surface, point filters and SQL views."""

import os
import struct

from pyspark.sql import functions as F

from strata.functions.hashing import hash_draw, hash_split
from strata.functions.times import epoch_millis_or, parse_iso_instant
from strata.functions.udfs import map_rows, pipe_lines, register_sql_function, vectorized
from strata.search.filters import in_box, in_polygon, within_distance, within_km
from strata.sources.io import (
    parse_delimited,
    read_binary_records,
    read_csv,
    read_lines,
    read_whole_files,
    write_lines,
    write_partitioned,
    write_table,
)


def test_text_readers_and_writers_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "a b"), (2, "c"), (3, None)], "id int, s string")
    write_lines(df, os.path.join(scratch, "lines"), ["id", "s"])
    lines = read_lines(spark, os.path.join(scratch, "lines"))
    assert sorted(r["line"] for r in lines.collect()) == ["1 a b", "2 c", "3"]
    whole = read_whole_files(spark, os.path.join(scratch, "lines"))
    assert sum(r["content"].count("\n") for r in whole.collect()) == 3


def test_delimited_fields_with_bad_values(spark):
    df = spark.createDataFrame([("1.5,2,x",), ("oops",), ("3,4,5",)], "line string")
    rows = parse_delimited(df, "line", ",", {"a": (0, "double"), "b": (1, "int")}).orderBy("line").collect()
    assert [(r["a"], r["b"]) for r in rows] == [(1.5, 2), (3.0, 4), (None, None)]


def test_binary_records(spark, scratch):
    path = os.path.join(scratch, "rec.bin")
    recs = [(1, 65535, 2.5), (7, 0, -1.0), (255, 300, 0.0)]
    with open(path, "wb") as f:
        for r in recs:
            f.write(struct.pack("<BHd", *r))
    df = read_binary_records(spark, path, [("a", "B"), ("b", "H"), ("c", "d")])
    assert sorted(tuple(r) for r in df.collect()) == sorted(recs)


def test_csv_json_parquet_round_trips(spark, scratch):
    df = spark.createDataFrame([(1, "x", 2.5), (2, None, None)], "id int, s string, v double")
    for fmt, opts in [("parquet", {}), ("json", {}), ("csv", {"header": True}), ("orc", {})]:
        out = os.path.join(scratch, fmt)
        write_table(df, out, fmt, **opts)
        if fmt == "csv":
            back = read_csv(spark, out, "id int, s string, v double")
        else:
            back = spark.read.schema(df.schema).format(fmt).load(out)
        assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])


def test_partitioned_layout_caps_rows_per_file(spark, scratch):
    df = spark.range(0, 1000).withColumn("g", (F.col("id") % 3).cast("int"))
    out = os.path.join(scratch, "layout")
    write_partitioned(df, out, ["g"], rows_per_file=100, sort_within=["id"])
    back = spark.read.parquet(out)
    assert back.count() == 1000
    per_file = back.groupBy(F.col("_metadata.file_path")).count().collect()
    assert max(r["count"] for r in per_file) <= 100


def test_user_functions(spark):
    df = spark.createDataFrame([(1, "ab"), (2, "c")], "id int, s string")
    double_len = vectorized(lambda s: s.str.len() * 2, "long")
    assert sorted(r[0] for r in df.select(double_len("s")).collect()) == [2, 4]
    register_sql_function(spark, "strata_test_upper", lambda s: s.str.upper(), "string")
    df.createOrReplaceTempView("strata_test_view")
    assert sorted(r[0] for r in spark.sql("SELECT strata_test_upper(s) FROM strata_test_view").collect()) == ["AB", "C"]

    def explode_chars(b):
        rows = [(i, ch) for i, s in zip(b["id"], b["s"]) for ch in s]
        import pandas as pd

        return pd.DataFrame(rows, columns=["id", "ch"])

    assert sorted(tuple(r) for r in map_rows(df, explode_chars, "id int, ch string").collect()) == [(1, "a"), (1, "b"), (2, "c")]
    assert sorted(r["line"] for r in pipe_lines(df, "s", "tr a-z A-Z").collect()) == ["AB", "C"]


def test_point_filters(spark):
    pts = spark.createDataFrame([(0.5, 0.5), (2.0, 2.0), (0.9, 0.1), (-1.0, 0.0)], "x double, y double")
    square = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)]
    got = pts.select(
        in_polygon(F.col("x"), F.col("y"), square).alias("p"),
        in_box(F.col("x"), F.col("y"), 0, 1, 0, 1).alias("b"),
        within_distance(F.col("x"), F.col("y"), 0.0, 0.0, 1.0).alias("d"),
    ).collect()
    assert [tuple(r) for r in got] == [(True, True, True), (False, False, False), (True, True, True), (False, False, True)]
    cities = spark.createDataFrame([(48.8566, 2.3522), (51.5074, -0.1278)], "lat double, lon double")
    near = cities.where(within_km(F.col("lat"), F.col("lon"), 48.8566, 2.3522, 400.0)).count()
    assert near == 2 and cities.where(within_km(F.col("lat"), F.col("lon"), 48.8566, 2.3522, 300.0)).count() == 1


def test_keyed_hash_split_is_stable_and_nested(spark):
    df = spark.range(0, 2000).select(F.col("id").cast("string").alias("k"))
    a = df.select("k", hash_draw(F.col("k")).alias("h"), hash_split(F.col("k")).alias("s"))
    rows = a.collect()
    assert all(0 <= r["h"] < 1 for r in rows)
    assert 0.75 < sum(r["s"] == "train" for r in rows) / len(rows) < 0.85
    small = {r["k"] for r in rows if r["h"] < 0.01}
    large = {r["k"] for r in rows if r["h"] < 0.05}
    assert small <= large


def test_time_parsing(spark):
    df = spark.createDataFrame(
        [("2024-03-01T00:48:58.341+0000", None), ("2024-03-01T01:20:32Z", "1709338613517"), ("Fri Mar 01 08:34:15 +0000 2024", "x1")],
        "t string, ms string",
    )
    rows = df.select(parse_iso_instant(F.col("t")).alias("ts"), epoch_millis_or(F.col("ms"), F.lit(None).cast("timestamp")).alias("e")).collect()
    assert str(rows[0]["ts"]) == "2024-03-01 00:48:58.341000" and str(rows[1]["ts"]) == "2024-03-01 01:20:32"
    assert rows[2]["ts"] is None and rows[2]["e"] is None and rows[1]["e"] is not None


def test_fixed_width_cleaning_and_grouping(spark):
    from strata.operators.cleaning import clean_missing, group_values
    from strata.sources.fixed_width import slice_fields

    # Made-up fixed-width rows for the test.
    lines = spark.createDataFrame([("  A  12  3,5",), ("# header",), ("  B  xx  -9999",)], "l string")
    out = slice_fields(lines, "l", {"code": (3, 3, "string"), "n": (4, 7, "int"), "v": (8, None, "string")}, prefix="  ")
    rows = out.orderBy("code").collect()
    assert [(r["code"], r["n"], r["v"]) for r in rows] == [("A", 12, "3,5"), ("B", None, "-9999")]
    cleaned = clean_missing(out, sentinels={"v": ["-9999"]}, fill={"n": 0}).orderBy("code").collect()
    assert [(r["n"], r["v"]) for r in cleaned] == [(12, "3,5"), (0, None)]
    g = group_values(spark.createDataFrame([(1, "b"), (1, "a"), (2, "c")], "k int, v string"), ["k"], "v").orderBy("k").collect()
    assert [r["values"] for r in g] == [["a", "b"], ["c"]]
