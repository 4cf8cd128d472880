"""Review jobs: repeatable draws, star ratings learned from the text, and words used alike."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RegexTokenizer, Word2Vec
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.hashing import hash_split
from strata.ml.stages import text_stages
from strata.operators.positions import rows_at
from strata.plans.models import METRIC_SCHEMA, review_key
from strata.session import read_table, work_dir

REVIEW_ORDER = ["reviewerID", "asin", "unixReviewTime", "overall"]


def drawn_place(draw: int, n: int, seed: int = 42) -> int:
    """Row that a draw takes of ``n``; the same for the same draw, seed and number of rows."""
    return int(hashlib.md5(f"{seed}:{draw}".encode()).hexdigest()[:8], 16) * n >> 32


def draw_rows(df: DataFrame, order: Sequence[str], draws: int, seed: int = 42) -> DataFrame:
    """``draws`` rows drawn with replacement, numbered from 1; none of an empty table.

    A row drawn twice is returned twice, and more draws keep the earlier ones.
    """
    chosen: dict[int, list[int]] = {}

    def places(n: int) -> list[int]:
        for i in range(1, draws + 1 if n else 1):
            chosen.setdefault(drawn_place(i, n, seed), []).append(i)
        return list(chosen)

    found = rows_at(df, order, places)
    which = df.sparkSession.createDataFrame([(i, p) for p, drawn in chosen.items() for i in drawn], "draw int, place bigint")
    return F.broadcast(which).join(found, "place").drop("place")


def review_draws(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Ten reviews drawn with replacement."""
    return draw_rows(read_table(spark, base_dir, "reviews").select(REVIEW_ORDER), REVIEW_ORDER, n)


DRAWS_SQL = """
SELECT CAST(i AS INTEGER) AS draw, reviewerID, asin, unixReviewTime, overall
FROM (SELECT *, row_number() OVER (ORDER BY reviewerID NULLS FIRST, asin NULLS FIRST, unixReviewTime NULLS FIRST, overall NULLS FIRST) - 1 AS place FROM reviews) r
JOIN (SELECT i, CAST('0x' || substr(md5('42:' || i), 1, 8) AS BIGINT) AS h FROM range(1, 11) t(i)) d
ON r.place = d.h * (SELECT count(*) FROM reviews) // 4294967296
"""


def class_scores(confusion: dict[tuple[float, float], int]) -> tuple[float, float]:
    """Accuracy, and F1 averaged over the true classes by their size, from how often ``(true, predicted)`` occurs."""
    total, actual, predicted = sum(confusion.values()), Counter(), Counter()
    for (label, guess), n in confusion.items():
        actual[label] += n
        predicted[guess] += n
    hits = {c: confusion.get((c, c), 0) for c in actual}
    return sum(hits.values()) / total, sum(2 * hits[c] / (actual[c] + predicted[c]) * actual[c] / total for c in actual)


def train_stars(reviews: DataFrame, model_dir: str) -> dict[str, float | None]:
    """Fit and save a model of the stars of a review, and score it on the held-out reviews."""
    kept = reviews.where((F.col("reviewText") != "") & F.col("overall").isin(1.0, 2.0, 3.0, 4.0, 5.0))
    rows = kept.select(F.col("reviewText").alias("text"), F.col("overall").alias("label"), hash_split(review_key(kept)).alias("split")).cache()
    try:
        sizes = {(r["split"], r["label"]): r["count"] for r in rows.groupBy("split", "label").count().collect()}
        seen, held_out = ({c: n for (s, c), n in sizes.items() if s == split} for split in ("train", "test"))
        found = {"accuracy_test": None, "f1_test": None, "f1_baseline": None, "n_train": float(sum(seen.values())), "n_test": float(sum(held_out.values()))}
        if seen and held_out:
            stages = [*text_stages("text"), LogisticRegression(maxIter=30, regParam=0.01, standardization=False)]
            model = Pipeline(stages=stages).fit(rows.where("split = 'train'"))
            model.write().overwrite().save(model_dir)
            guessed = model.transform(rows.where("split = 'test'")).groupBy("label", "prediction").count().collect()
            found["accuracy_test"], found["f1_test"] = class_scores({(r["label"], r["prediction"]): r["count"] for r in guessed})
            usual = min(seen, key=lambda c: (-seen[c], c))
            found["f1_baseline"] = class_scores({(c, usual): n for c, n in held_out.items()})[1]
        return found
    finally:
        rows.unpersist()


def review_star_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the stars of a review can be told from its text."""
    found = train_stars(read_table(spark, base_dir, "reviews"), work_dir(spark, "star_model"))
    return spark.createDataFrame(list(found.items()), METRIC_SCHEMA)


def similar_words(texts: DataFrame, words: Sequence[str], k: int, least: int = 5) -> DataFrame:
    """The ``k`` words whose surroundings in the column ``text`` are most like those of each of ``words``.

    Returns ``word, rank, similar_word, similarity`` (a cosine).  Words that occur
    fewer than ``least`` times have no vector and give no rows.
    """
    split = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\p{L}\p{N}]+", gaps=False)
    parts = texts.sparkSession.sparkContext.defaultParallelism
    vectors = Word2Vec(inputCol="words", outputCol="vector", vectorSize=50, minCount=least, maxIter=10, stepSize=0.05, seed=42, numPartitions=parts)
    model = Pipeline(stages=[split, vectors]).fit(texts.where("text is not null")).stages[-1]
    known = {r["word"] for r in model.getVectors().where(F.col("word").isin(list(words))).select("word").collect()}
    found = [(w, rank, other, float(x)) for w in words if w in known for rank, (other, x) in enumerate(model.findSynonymsArray(w, k), 1)]
    return texts.sparkSession.createDataFrame(found, "word string, rank int, similar_word string, similarity double")


def review_similar_words(spark: SparkSession, base_dir: str, words: Sequence[str] = ("superb", "boring", "music", "house"), k: int = 10) -> DataFrame:
    """Words that reviewers use like the given ones."""
    return similar_words(read_table(spark, base_dir, "reviews").select(F.col("reviewText").alias("text")), words, k)
