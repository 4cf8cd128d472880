"""Pair counts and similar vectors against brute force."""

import itertools
import math

import numpy as np
import pandas as pd

from strata.ml.similar import _blocks, _nearest, most_similar
from strata.operators.pair_counts import CHUNK, count_pairs


def brute_pairs(rows, width, bins):
    found = {}
    for a, b in itertools.combinations([r for r in rows if None not in r and not any(math.isnan(x) for x in r)], 2):
        k = int(math.dist(a[1:], b[1:]) // width)
        if a[0] == b[0] and k < bins:
            found[a[0], k] = found.get((a[0], k), 0) + 1
    return found


def counted(spark, rows, width, bins):
    points = spark.createDataFrame(rows, "g double, x double, y double, z double")
    return {(r["g"], r["bin"]): r["n_pairs"] for r in count_pairs(points, "g", width, bins).collect()}


def test_pairs_equal_brute_force_in_crowded_and_empty_space(spark):
    draw = np.random.default_rng(3)
    crowd = [(0.0, *p) for p in draw.uniform(-1, 1, (CHUNK + 150, 3)).tolist()]
    wide = [(1.0, *p) for p in draw.integers(-9, 9, (200, 3)).astype(float).tolist()]
    odd = [(1.0, 3.0, 3.0, 3.0)] * 5 + [(None, 0.0, 0.0, 0.0), (1.0, None, 0.0, 0.0), (1.0, float("nan"), 0.0, 0.0)]
    rows = crowd + wide + odd
    found = counted(spark, rows, 0.5, 6)
    assert found == brute_pairs(rows, 0.5, 6)
    assert counted(spark, [], 0.5, 6) == {}


def test_shifted_points_have_the_same_pairs(spark):
    points = np.random.default_rng(4).integers(0, 30, (150, 3)).astype(float)
    rows = lambda shift: [(0.0, *p) for p in (points + shift).tolist()]
    assert counted(spark, rows(0), 1.0, 20) == counted(spark, rows(np.array([-17.0, 5.0, 1000.0])), 1.0, 20)


def test_similar_vectors_equal_brute_force(spark):
    vectors = np.random.default_rng(5).normal(size=(60, 4))
    vectors[3] = 0
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "id bigint, vector array<double>").repartition(3)
    found = {}
    for r in most_similar(table, 5).collect():
        found.setdefault(r["id"], {})[r["rank"]] = (r["other"], r["similarity"])
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    units = vectors / np.where(length > 0, length, 1)
    cosine = units @ units.T
    np.fill_diagonal(cosine, -np.inf)
    for i in range(60):
        got = [found[i][rank] for rank in range(1, 6)]
        assert len({o for o, _ in got}) == 5 and i not in {o for o, _ in got}
        assert np.allclose([s for _, s in got], np.sort(cosine[i])[::-1][:5])
        assert np.allclose([s for _, s in got], [cosine[i][o] for o, _ in got])
    pairs = {(i, o): s for i, ranks in found.items() for o, s in ranks.values()}
    assert all(s == pairs[o, i] for (i, o), s in pairs.items() if (o, i) in pairs)
    assert most_similar(table.where("id = 1"), 5).count() == 0


def test_only_the_best_of_all_blocks_leave_a_task():
    """Small whole numbers give many equal angles; of those the smallest ids stay."""
    vectors = np.random.default_rng(6).integers(-2, 3, (300, 3)).astype(float)
    parts = [pd.DataFrame({"id": np.arange(i, 300, 6), "vector": [*vectors[i::6]]}) for i in range(6)]
    blocks = pd.concat(_blocks(iter(parts)))
    pairs = blocks.merge(blocks, how="cross")
    found = pd.concat(_nearest(iter([pairs[:9], pairs[9:]]), 4))
    assert len(found) == 300 * 4
    every = pd.concat(_nearest(iter([pairs]), 299))
    assert len(every) == 300 * 299
    best = every.sort_values(["id", "similarity", "other"], ascending=[True, False, True]).groupby("id").head(4)
    assert [*found.sort_values(["id", "similarity", "other"], ascending=[True, False, True]).itertuples(index=False)] == [*best.itertuples(index=False)]
