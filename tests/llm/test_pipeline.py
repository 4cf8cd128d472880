"""The corpus pipeline on the smallest tables."""

import os

import corpus_pipeline


def test_pipeline_keeps_one_of_each_group(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    got = corpus_pipeline.run(spark, tables)
    assert 0 < got.count() <= docs.select("text").distinct().count()
    assert got.select("doc_id").distinct().count() == got.count()


def test_documents_of_similarity_above_four_fifths_are_near_duplicates(spark):
    """Of 196 made-up shingles a text, 177 are shared: 0.82 of the union."""
    words = [f"w{i}" for i in range(200)]
    other = [*words[:181], *(f"v{i}" for i in range(19))]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()] == [1]
