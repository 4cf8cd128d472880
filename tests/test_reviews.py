"""Draws, star ratings and similar words of reviews, made up where not given."""

import random

import pytest

from strata.plans import reviews


def test_draws_repeat_and_grow(spark):
    df = spark.createDataFrame([("a", "x", 1, 5.0), ("b", "x", 1, 4.0), ("b", "x", 1, 4.0)], "reviewerID string, asin string, unixReviewTime long, overall double")
    few, many = ({r.draw: tuple(r)[1:] for r in reviews.draw_rows(df, reviews.REVIEW_ORDER, n).collect()} for n in (4, 40))
    assert sorted(many) == list(range(1, 41)) and few == {i: many[i] for i in few} and len(few) == 4
    assert len(set(many.values())) == 2
    assert reviews.draw_rows(df.limit(0), reviews.REVIEW_ORDER, 5).count() == 0


def test_scores_of_a_confusion_table():
    accuracy, f1 = reviews.class_scores({(1.0, 1.0): 3, (1.0, 2.0): 1, (2.0, 1.0): 2, (2.0, 2.0): 4})
    assert accuracy == pytest.approx(0.7) and f1 == pytest.approx(0.4 * 6 / 9 + 0.6 * 8 / 11)


def test_stars_are_learned(spark, sf001, scratch):
    found = {r.metric: r.value for r in reviews.review_star_classifier(spark, sf001).collect()}
    assert set(found) == {"accuracy_test", "f1_test", "f1_baseline", "n_train", "n_test"}
    assert found["f1_test"] > found["f1_baseline"] and found["n_train"] > found["n_test"] > 0
    empty = spark.read.parquet(f"{sf001}/reviews.parquet").limit(0)
    assert reviews.train_stars(empty, scratch + "/m") == {"accuracy_test": None, "f1_test": None, "f1_baseline": None, "n_train": 0.0, "n_test": 0.0}


def test_words_used_alike_are_similar(spark):
    """Two made-up words stand in the same sentences, each in half of them."""
    pick, texts = random.Random(1), []
    for i in range(3000):
        subject = pick.choice(["sun", "moon", "star"])
        texts.append(f"the {subject} {pick.choice(['glows', 'shines'])} over {pick.choice(['hill', 'lake'])} at night" if i % 2 else f"we {pick.choice(['cook', 'bake'])} {pick.choice(['bread', 'soup'])} with salt")
    df = spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string")
    found = reviews.similar_words(df, ["glows", "nowhere", "cook"], 1).collect()
    assert [(r.word, r.rank, r.similar_word) for r in found] == [("glows", 1, "shines"), ("cook", 1, "bake")]
