"""From raw documents to token ids: the stages of a training corpus, in order.

``run`` applies them to the ``documents`` table of a folder.  Each stage reads
what its predecessor kept from a Parquet table, so a lost executor never costs
more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import find_benchmark_passages
from strata.llm.language_id import UNDETERMINED, identify_language
from strata.llm.line_dedup import drop_recurring_lines
from strata.llm.near_dedup import near_duplicates
from strata.llm.sentence_pieces import encode_pieces
from strata.session import read_table, work_dir


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is listed; those without an id stay."""
    ids = ids.select(F.col("doc_id").alias("listed"))
    return docs.where("doc_id is not null").join(ids, F.col("doc_id") == F.col("listed"), "left_semi").unionByName(docs.where("doc_id is null"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that have no language: without text or without letters."""
    found = identify_language(docs, docs)
    return _only(docs, found.where(F.col("lang_pred") != UNDETERMINED))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop lines that an earlier document has too, and documents of nothing else; copies of one document are left to the next stage."""
    cleaned = drop_recurring_lines(docs, count_col="lines_dropped", spare_copies=True).where((F.col("lines_dropped") == 0) | F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group that links of a similarity of 0.8 or more hold together."""
    return _only(docs, near_duplicates(docs, percent=80).where("kept"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    found = find_benchmark_passages(docs, read_table(spark, tables, "benchmark"))
    return _only(docs, found.where(F.size("spans") == 0))


def to_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """SentencePiece ids of every document that is left."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).select("doc_id", "pieces")


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_documents),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that pass every stage."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
