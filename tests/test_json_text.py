"""Shipper documents of odd shapes, made up for the tests."""

import datetime as dt
import json

from strata.plans import logs

SCHEMA = "received_at timestamp, headers map<string,string>, shipper string"


def records(spark, *documents):
    day = dt.datetime(2024, 3, 1, 12)
    return spark.createDataFrame([(day + dt.timedelta(days=k), {"host": "a"}, d) for k, d in documents], SCHEMA)


def test_profile_reaches_every_leaf(spark):
    deep = 1
    for _ in range(40):
        deep = {"a": deep}
    counts = logs.field_counts(records(
        spark, (0, json.dumps(deep)), (0, '{"k": 1, "k": 2, "K": "x"}'), (1, '{"k": 1.5, "e": {}, "n": null, "l": [{"k": 1}]}'),
        (1, '{"k": NaN}'), (1, "[1]"), (1, None), (1, ""), (1, '{"half \\ud800": true}'),
    )).cache()
    found = {(r["path"], r["type"]): (r["n_docs"], r["first_day"].day) for r in logs.field_profile(counts).collect()}
    assert found == {
        (".".join("a" * 40), "number"): (1, 1), ("k", "number"): (2, 1), ("K", "string"): (1, 1), ("n", "null"): (1, 2),
        ("l", "array"): (1, 2), ("half ?", "boolean"): (1, 2),
    }
    assert {r["day"].day: r["n_paths"] for r in logs.field_growth(counts).collect()} == {1: 3, 2: 4}


def test_labels_keep_their_text(spark):
    texts = '{"labels": {"price": 1.50, "none": null, "s": "a\\"b", "o": {"x": 1.0, "y": [true, "é"]}, "twice": 1, "twice": 2}}'
    found = logs.labels_map(records(spark, (0, texts), (0, '{"labels": {}}'), (0, '{"labels": 5}'), (0, "{}"), (0, None), (0, "{bad"))).collect()
    assert sorted((r["labels"] for r in found), key=len) == [
        {}, {"price": "1.50", "none": "null", "s": 'a"b', "o": '{"x":1.0,"y":[true,"é"]}', "twice": "2"},
    ]
