"""Corpus jobs over a folder of Parquet tables: each applies one operator to its whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import find_benchmark_passages
from strata.llm.language_id import identify_language
from strata.llm.language_model import score_texts
from strata.llm.line_dedup import drop_recurring_lines
from strata.llm.near_dedup import near_duplicates
from strata.llm.packing import Capacity, pack_documents
from strata.llm.phrases import collocations
from strata.llm.sentence_pieces import encode_pieces
from strata.llm.token_files import read_token_index, write_tokens
from strata.llm.url_rules import apply_url_rules
from strata.llm.vector_search import search
from strata.llm.warc import read_captures, write_archive
from strata.session import read_table, work_dir


def _bucket(id_col: str, n: int) -> Column:
    """Repeatable fold of a row, from the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % n


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Component of near-equal documents for every document."""
    return near_duplicates(read_table(spark, tables, "documents"))


def document_benchmark_hits(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = find_benchmark_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["past"] - s["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    held_out = _bucket("doc_id", 4) == 2
    found = identify_language(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that an earlier one has too."""
    cleaned = drop_recurring_lines(read_table(spark, tables, "documents").select("doc_id", "text"), count_col="lines_dropped")
    return cleaned.select("doc_id", "lines_dropped", "text")


def document_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs = read_table(spark, tables, "documents")
    held_out = _bucket("doc_id", 7) == 2
    found = score_texts(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


#: Hosts with a path, and what holds for their urls.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's url is allowed, and by which rule."""
    return apply_url_rules(read_table(spark, tables, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten closest vectors, by inner product, of every hundredth embedding."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    vectors = read_table(spark, tables, "embeddings").where(finite).select("vec_id", scaled.alias("vector"))
    return search(vectors, vectors.where("vec_id % 100 = 0"))


def document_token_files(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of every document, read the files back and report where each document lies."""
    definition = Path(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    path = work_dir(spark, "document_token_files")
    write_tokens(read_table(spark, tables, "documents"), path, definition, end_id=2)
    return read_token_index(spark, path).withColumnRenamed("id", "doc_id")


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Write a web archive of every page, read it back and report each page's record."""
    path = work_dir(spark, "page_archive")
    write_archive(read_table(spark, tables, "pages"), path)
    return read_captures(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_pieces(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and the text decoded from them."""
    model = Path(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(read_table(spark, tables, "documents"), str(model))


def document_packing(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Place of every document, or of its pieces, in training sequences of 4096 tokens."""
    definition = Path(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    return pack_documents(read_table(spark, tables, "documents"), definition, 1, Capacity(4096)).withColumnRenamed("id", "doc_id")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than chance has it."""
    return collocations(read_table(spark, tables, "documents"), least=100, top=2000)
