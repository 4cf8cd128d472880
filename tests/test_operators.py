"""Operators checked against brute-force versions on small inputs built here, odd rows included."""

import math
import random
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from strata.functions.text import analyzed_terms, words
from strata.operators.changes import apply_changes
from strata.operators.kmeans import assign_clusters, kmeans
from strata.operators.profile import cast_profile, exact_medians, exact_quantiles, null_profile
from strata.operators.ranking import page, top_k_per_group
from strata.search.scoring import phrase_matches, phrase_prefix_matches, span_near, wildcard_regex
from strata.sources.fixed_width import parse_station_lines


def brute_quantile(values, p):
    xs = sorted(values)
    k = max(1, math.ceil(Fraction(str(p)) * len(xs)))
    return xs[k - 1]


def test_exact_quantiles_match_sorting(spark):
    rng = random.Random(7)
    # Heavy duplicates and a hot value make rank brackets uneven.
    vals = [rng.choice([1.0, 2.0, 2.0, 3.5]) if i % 3 == 0 else rng.gauss(0, 10) for i in range(5000)]
    vals += [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    probs = [0.0001, 0.025, 0.25, 0.5, 0.75, 0.975, 1.0]
    got = exact_quantiles(df, ["x"], probs)["x"]
    clean = [v for v in vals if v is not None and not math.isnan(v)]
    for p in probs:
        assert got[p] == brute_quantile(clean, p), p


def test_exact_medians_of_several_columns(spark):
    """Odd, even, tied, single and missing values."""
    rows = [(1.0, 5.0, 2.0, None, None), (4.0, 5.0, None, None, 3.0), (2.0, 5.0, 1.0, None, None), (None, 7.0, None, None, None), (9.5, 1.0, None, None, None)]
    got = exact_medians(spark.createDataFrame(rows, "a double, b double, c double, d double, e double"), list("abcde"))
    assert got == {"a": 3.0, "b": 5.0, "c": 1.5, "d": None, "e": 3.0}


def test_exact_quantiles_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert exact_quantiles(df, ["x"], [0.5])["x"][0.5] is None


def test_null_and_cast_profiles(spark):
    df = spark.createDataFrame(
        [(1, "2"), (2, "NA"), (3, None), (4, " 7 "), (5, "99999999999"), (6, "1.5"), (7, "NA"), (8, "+3")],
        "id int, cars string",
    )
    nulls = {r["column"]: r["n_null"] for r in null_profile(df).collect()}
    assert nulls == {"id": 0, "cars": 1}
    row = cast_profile(df, ["cars"]).first()
    assert (row["n_null"], row["n_bad"]) == (1, 4)
    assert row["bad_values"] == ["1.5", "99999999999", "NA"]


def test_station_line_parsing_keeps_only_valid_data_lines(spark):
    def data(code, stamp, name, value):
        return f"{code:>17}  {stamp}  {name:<42}{value}"

    lines = [
        "Station header line",
        "",
        data(1, "2023-01-01 07:00:00", "Temperatura media a 1,5m (ºC)", "7,67"),
        data(3, "2023-01-01 07:10:00", "Temperatura media a 1,5m (ºC)", "8,00"),
        data(1, "2023-01-01 07:20:00", "Temperatura media a 1,5m (ºC)", "-9999"),
        data(1, "2023-01-01 07:30:00", "Temperatura media a 1,5m (ºC)", ""),
        data(1, "2023-01-02 07:30:00", "Humidade relativa media (%)", "91,43"),
    ]
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "path string, line_no long, line string")
    rows = parse_station_lines(df).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [3, 4, 5, 6, 7]
    assert [r["valid"] for r in rows] == [True, False, False, False, True]
    assert rows[0]["value"] == 7.67 and rows[2]["value"] is None
    assert str(rows[0]["day"]) == "2023-01-01"


def brute_phrase(terms, phrase, slop):
    """All assignments of distinct positions; count distinct minimal offsets that match."""
    import itertools

    pos = [[i for i, t in enumerate(terms) if t == q] for q in phrase]
    anchors = set()
    for combo in itertools.product(*pos):
        if len(set(combo)) < len(combo):
            continue
        offs = [p - i for i, p in enumerate(combo)]
        if max(offs) - min(offs) <= slop:
            anchors.add(min(offs))
    return len(anchors)


def test_phrase_matches_agree_with_enumeration(spark):
    rng = random.Random(3)
    vocab = ["the", "river", "a", "light"]
    docs = [[rng.choice(vocab) for _ in range(rng.randint(0, 9))] for _ in range(150)]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "id int, terms array<string>")
    for phrase, slop in [(["the", "river"], 0), (["the", "river"], 1), (["river", "the"], 2), (["the", "the"], 1), (["a", "the", "a"], 2)]:
        got = {r["id"]: r["n"] for r in phrase_matches(df, "id", "terms", phrase, slop, "n").collect()}
        for i, d in enumerate(docs):
            assert (got.get(i, 0) > 0) == (brute_phrase(d, phrase, slop) > 0), (d, phrase, slop)


def test_analysis_and_words(spark):
    # Made-up text for the test.
    df = spark.createDataFrame([("Sci-Fi  #Spark,\tÁrbol 2024!",), (None,), ("",)], "t string")
    rows = df.select(analyzed_terms("t").alias("a"), words("t").alias("w")).collect()
    assert rows[0]["a"] == ["sci", "fi", "spark", "árbol", "2024"]
    assert rows[0]["w"] == ["Sci-Fi", "#Spark,", "Árbol", "2024!"]
    assert rows[1]["a"] == [] and rows[2]["w"] == []


def test_wildcard_regex_is_literal_except_wildcards(spark):
    df = spark.createDataFrame([("bar",), ("b_r",), ("br",), ("bxrzz",), ("b%r",), ("abar",)], "t string")
    rx = wildcard_regex("b?r*")
    assert sorted(r["t"] for r in df.where(F.col("t").rlike(rx)).collect()) == ["b%r", "b_r", "bar", "bxrzz"]
    rx2 = wildcard_regex("b_r")
    assert [r["t"] for r in df.where(F.col("t").rlike(rx2)).collect()] == ["b_r"]


def test_assign_clusters_lowest_index_on_ties(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 5.0, 0.0), (3, 10.0, 0.0)], "id int, x double, y double")
    rows = {r["id"]: r for r in assign_clusters(df, ["x", "y"], [(0.0, 0.0), (10.0, 0.0)]).collect()}
    assert rows[2]["cluster"] == 0 and rows[2]["sqdist"] == 25.0
    assert rows[3]["cluster"] == 1


def test_kmeans_matches_numpy_lloyd(spark):
    rng = np.random.default_rng(5)
    pts = np.vstack([rng.normal(c, 1.0, size=(60, 2)) for c in [(0, 0), (10, 0), (0, 10)]])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "x double, y double")
    init = [tuple(pts[0]), tuple(pts[1]), tuple(pts[2])]
    cents, counts, rounds = kmeans(df, ["x", "y"], init, tol=0.1, max_iter=20)
    c = np.array(init, dtype=float)
    for r in range(1, 21):
        d = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        lab = d.argmin(1)
        new = np.array([pts[lab == i].mean(0) if (lab == i).any() else c[i] for i in range(3)])
        moved = ((new - c) ** 2).sum()
        c = new
        if moved <= 0.1:
            break
    assert rounds == r
    assert np.allclose(np.array(cents), c)
    assert counts == [int((lab == i).sum()) for i in range(3)]


def test_top_k_per_group_with_hot_group(spark):
    rows = [("hot", i, i % 7) for i in range(400)] + [("cold", i, 1) for i in range(2)]
    df = spark.createDataFrame(rows, "g string, id int, n int")
    got = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("id").asc()], 3, salt_buckets=8).collect()
    hot = [r["id"] for r in sorted((r for r in got if r["g"] == "hot"), key=lambda r: r["rank"])]
    want = [t[1] for t in sorted(rows[:400], key=lambda t: (-t[2], t[1]))[:3]]
    assert hot == want
    assert len([r for r in got if r["g"] == "cold"]) == 2


def test_page_positions(spark):
    df = spark.createDataFrame([(i, None if i % 4 == 0 else i % 5) for i in range(1, 41)], "id int, year int")
    got = page(df, [F.col("year").desc_nulls_last(), F.col("id").asc()], 5, 4).collect()
    full = sorted(range(1, 41), key=lambda i: (i % 4 == 0, -(i % 5) if i % 4 else 0, i))
    assert [r["id"] for r in got] == full[5:9] and [r["pos"] for r in got] == [6, 7, 8, 9]


def test_apply_changes_fold(spark):
    fields = ["title", "year", "genres", "tags"]
    base = spark.createDataFrame([("1", "A", 1990, ["X"], None), ("2", "B", 2000, None, None)],
                                 "id string, title string, year int, genres array<string>, tags array<string>")
    schema = ("id string, ts timestamp, seq long, op string, doc_ok boolean, keys array<string>, "
              "title string, year int, genres array<string>, tags array<string>")
    import datetime as dt

    t = dt.datetime(2024, 3, 1)
    changes = spark.createDataFrame([
        ("1", t, 1, "update", True, ["tags"], None, None, None, ["new"]),        # patch: version 2
        ("1", t, 2, "update", True, ["year"], None, None, None, None),           # explicit null year: version 3
        ("2", t, 3, "delete", True, [], None, None, None, None),                 # delete 2
        ("2", t, 4, "update", True, ["title"], "Z", None, None, None),           # rejected: missing
        ("3", t, 5, "create", True, ["title"], "C", None, None, None),           # insert 3
        ("3", t, 6, "create", True, ["title"], "D", None, None, None),           # rejected: exists
        ("1", t, 7, "index", False, [], None, None, None, None),                 # rejected: bad document
        ("3", t, 8, "index", True, ["title", "year"], "E", 2001, None, None),    # replace 3: version 2
    ], schema)
    snap, rejected = apply_changes(base, changes, fields)
    got = {r["id"]: r for r in snap.collect()}
    assert set(got) == {"1", "3"}
    assert got["1"]["version"] == 3 and got["1"]["year"] is None and got["1"]["tags"] == ["new"] and got["1"]["title"] == "A"
    assert got["3"]["version"] == 2 and got["3"]["title"] == "E" and got["3"]["year"] == 2001
    assert sorted(r["seq"] for r in rejected.collect()) == [4, 6, 7]


def test_phrase_prefix_and_span_near_agree_with_scans(spark):
    rng = random.Random(9)
    vocab = ["the", "river", "rivers", "riv", "book", "a", "x"]
    docs = [[rng.choice(vocab) for _ in range(rng.randint(0, 12))] for _ in range(200)]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "id int, terms array<string>")
    pre = {r["id"]: r["n"] for r in phrase_prefix_matches(df, "id", "terms", ["the", "riv"], "n").collect()}
    near = {r["id"]: r["min_gap"] for r in span_near(df, "id", "terms", "the", "book", 3).collect()}
    for i, d in enumerate(docs):
        n = sum(1 for p in range(len(d) - 1) if d[p] == "the" and d[p + 1].startswith("riv"))
        assert pre.get(i, 0) == n, d
        gaps = [j - p - 1 for p in range(len(d)) for j in range(len(d)) if d[p] == "the" and d[j] == "book" and 0 < j - p <= 4]
        assert near.get(i) == (min(gaps) if gaps else None), d


def test_previous_non_null_spreads_a_hot_key(spark):
    from strata.operators.scan import previous_non_null

    rng = random.Random(1)
    rows = [("hot" if rng.random() < 0.6 else f"k{rng.randint(0, 40)}", i, rng.choice([None, None, True, False])) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, o long, v boolean")
    got = {(r["k"], r["o"]): r["prev"] for r in previous_non_null(df, "k", ["o"], "v", "prev", partitions=7).collect()}
    last = {}
    for k, o, v in sorted(rows, key=lambda r: (r[0], r[1])):
        assert got[(k, o)] == last.get(k), (k, o)
        if v is not None:
            last[k] = v


def test_instance_trace_gaps_follow_the_timeline(spark, sf001):
    from strata.plans.logs import instance_trace

    rows = sorted(instance_trace(spark, sf001).collect(), key=lambda r: (r["event_ts"], r["host"], r["message"]))
    assert rows and rows[0]["gap_s"] is None
    for a, b in zip(rows, rows[1:]):
        assert abs(b["gap_s"] - (b["event_ts"] - a["event_ts"]).total_seconds()) < 1e-6
    assert {r["via"] for r in rows} <= {"instance", "request"}
