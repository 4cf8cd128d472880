"""Catalog helpers, test streams, feed cleanup and schema evolution."""


from strata.search.scoring import count_hits, ids, match_all
from strata.sources.catalog import describe_table, list_tables, save_table
from strata.sources.documents import clean_feed, evolve


def test_save_list_describe(spark):
    save_table(spark.createDataFrame([(1, "a")], "id int, s string"), "strata_catalog_test")
    assert [r["tableName"] for r in list_tables(spark, "strata_catalog_*").collect()] == ["strata_catalog_test"]
    assert [r["col_name"] for r in describe_table(spark, "strata_catalog_test").collect()][:2] == ["id", "s"]
    assert spark.table("strata_catalog_test").count() == 1


def test_clean_feed(spark):
    # Made-up feed items for the test.
    xml = [
        "<item><title>Spark <b>4</b>\nreleased</title><description>New <i>features</i></description>"
        "<link>http://example.org/a</link><pubDate>Fri, 01 Mar 2024 08:34:15 +0000</pubDate></item>",
        "<item><title>No date</title></item>",
    ]
    rows = clean_feed(spark.createDataFrame([(x,) for x in xml], "xml string")).collect()
    assert rows[0]["title"] == "Spark 4 released" and rows[0]["description"] == "New features"
    assert str(rows[0]["published"]) == "2024-03-01 08:34:15" and rows[1]["published"] is None


def test_evolve_and_simple_matchers(spark):
    a = spark.createDataFrame([(1, "x")], "id int, title string")
    b = spark.createDataFrame([(2, "y", "1999")], "id int, title string, year string")
    out = evolve(a, b, types={"year": "int"})
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x", None), (2, "y", 1999)]
    assert count_hits(match_all(out, "id")) == 2
    assert [r["id"] for r in ids(out, "id", [2, 5]).collect()] == [2]
