"""Laws of the model jobs on the sf0.01 tables: held-out quality, exact counts and complete scoring."""

import math

from pyspark.sql import functions as F

from strata.plans import models
from strata.session import read_table


def metrics(df):
    return {r["metric"]: r["value"] for r in df.collect()}


def test_sentiment_and_recommender_beat_baselines(spark, sf001):
    m = metrics(models.review_sentiment_train(spark, sf001))
    assert m["n_test"] >= 50 and m["auc_test"] >= 0.8
    r = metrics(models.recommender_fit_eval(spark, sf001))
    assert r["rmse_test"] < r["rmse_baseline"]


def test_passenger_scores_cover_every_unlabelled_row(spark, sf001):
    scored = models.passenger_survival_scores_csv(spark, sf001)
    p = read_table(spark, sf001, "passengers")
    want = sorted(r["passenger_id"] for r in p.where(F.col("survived").isNull()).collect())
    got = scored.collect()
    assert sorted(r["passenger_id"] for r in got) == want
    joined = scored.join(p.select("passenger_id", "sex", "pclass"), "passenger_id")
    rate = {
        (r["sex"], r["pclass"]): r["s"]
        for r in joined.groupBy("sex", "pclass").agg(F.avg("survived").alias("s")).collect()
    }
    assert rate.get(("female", 1), 1.0) > rate.get(("male", 3), 0.0)


def test_house_scores_are_finite_and_complete(spark, sf001):
    scored = models.house_price_scores_csv(spark, sf001).collect()
    h = read_table(spark, sf001, "houses")
    assert sorted(r["Id"] for r in scored) == sorted(r["house_id"] for r in h.where(F.col("sale_price").isNull()).collect())
    assert all(r["SalePrice"] is not None and math.isfinite(r["SalePrice"]) for r in scored)


def test_recommendations_are_ranked_and_distinct(spark, sf001):
    recs = models.recommend_top_movies_all_users(spark, sf001).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: r["rank"])
        assert len({r["movie_id"] for r in rows}) == len(rows) <= 10
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
    new = models.recommend_for_new_user(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in new] == list(range(1, 11)) and len({r["movie_id"] for r in new}) == 10


def test_users_are_ranked_for_each_movie(spark, sf001):
    rows = models.recommend_top_users_all_movies(spark, sf001).orderBy("movie_id", "rank").collect()
    per_movie = {}
    for r in rows:
        per_movie.setdefault(r["movie_id"], []).append(r)
    assert max(per_movie) > 2**31
    for found in per_movie.values():
        assert [r["rank"] for r in found] == [1, 2, 3, 4, 5]
        assert len({r["user_id"] for r in found}) == 5
        assert all(a["score"] >= b["score"] for a, b in zip(found, found[1:]))


def test_topics_have_ranked_terms(spark, sf001):
    rows = models.review_topics(spark, sf001, topics=3, terms=4).orderBy("topic", "rank").collect()
    assert [(r["topic"], r["rank"]) for r in rows] == [(t, k) for t in range(3) for k in range(1, 5)]
    assert all(a["weight"] >= b["weight"] for a, b in zip(rows, rows[1:]) if a["topic"] == b["topic"])
