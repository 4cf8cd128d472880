"""Language identification by prediction by partial matching.

For each language a tree of byte contexts, up to three bytes deep, is counted
over labelled texts and then frozen.  A byte costs the code length of its
probability in the deepest context that was seen with it; each step to a
shorter context costs an escape, whose probability grows with the number of
different bytes seen in the context.  The language whose tree codes the whole
text in the fewest bits wins.

Bytes that are rare in the labelled texts share one code, so that all contexts
of a language fit a table of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import pieces, text_bytes

DEPTH, CODES = 3, 40
UNDETERMINED = "und"


def _cells(texts: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell (context and byte) of every byte of a batch, and where each text starts."""
    data, starts = text_bytes(texts)
    code = codes[data]
    cells = code.astype(np.int32)
    for back in range(1, DEPTH + 1):
        before = np.zeros(len(code), np.int32)
        before[back:] = code[: len(code) - back]
        for k in range(back):  # texts begin as if after a gap
            edge = starts[:-1] + k
            before[edge[edge < starts[1:]]] = 0
        cells += before * np.int32(CODES**back)
    return cells, starts


def _byte_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(256, np.int64)
    for part in pieces(batches, "text"):
        total += np.bincount(text_bytes(part.column("text"))[0], minlength=256)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(256, dtype=np.int32)), pa.array(total)], ["byte", "n"])


def _cell_counts(batches: Iterator[pa.RecordBatch], codes: np.ndarray) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for part in pieces(batches, "text"):
        cells, starts = _cells(part.column("text"), codes)
        labels = np.array(part.column("lang").to_pylist(), object)
        for lang in set(labels):
            own = np.repeat(labels == lang, np.diff(starts))
            total.setdefault(lang, np.zeros(CODES ** (DEPTH + 1), np.int32))
            total[lang] += np.bincount(cells[own], minlength=CODES ** (DEPTH + 1)).astype(np.int32)
    for lang, counts in total.items():
        at = np.flatnonzero(counts).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(counts[at].astype(np.int64))], ["lang", "cell", "n"])


def _code_lengths(counts: np.ndarray) -> np.ndarray:
    """Cost in nats of each byte code in each full context, from the counts of one language."""
    deep = counts.reshape((CODES,) * (DEPTH + 1))
    chance = np.full(CODES, 1.0 / CODES)
    for depth in range(DEPTH + 1):
        seen = deep.sum(axis=tuple(range(DEPTH - depth))).astype(float)
        kinds = (seen > 0).sum(axis=-1, keepdims=True)
        total = seen.sum(axis=-1, keepdims=True) + kinds
        escape = np.where(total > 0, kinds / np.maximum(total, 1), 1.0)
        chance = np.where(seen > 0, seen / np.maximum(total, 1), escape * chance)
    return -np.log(chance).astype(np.float32).ravel()


def _judge(batches: Iterator[pa.RecordBatch], codes: np.ndarray, langs: list[str], costs: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part in pieces(batches, "text"):
        cells, starts = _cells(part.column("text"), codes)
        full = np.flatnonzero(np.diff(starts))
        bits = np.zeros((part.num_rows, len(langs)))
        for k in range(len(langs)):
            if len(full):
                bits[full, k] = np.add.reduceat(costs[k][cells], starts[:-1][full], dtype=np.float64)
        best = bits.argmin(axis=1)
        share = 1 / np.exp(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        yield pa.RecordBatch.from_arrays([part.column("id"), part.column("letters"), pa.array([langs[k] for k in best], pa.string()), pa.array(share)], ["id", "letters", "lang", "share"])


def identify_language(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_docs: int = 3000) -> DataFrame:
    """One row per document: ``id_col, lang_pred, score``.

    ``labelled`` gives texts with their language; about ``sample_docs`` texts of
    each language, chosen by a hash of the text, are learned whole.  ``score``
    is the share of the best language in the probability that all languages
    together give the text.  A text that is null or has no letter is ``und``
    with score 0, as is every text if nothing is labelled.  Repeated rows each
    get their row; of languages that tie the first by name wins; other columns
    are ignored.
    """
    spark = docs.sparkSession
    known = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    judged = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if not sizes:
        return judged.select(F.col("id").alias(id_col), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    chance = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_docs / n))])[F.col("lang")]
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < chance * (1 << 30))
    by_byte = sample.select("text").mapInArrow(_byte_counts, "byte int, n bigint").groupBy("byte").agg(F.sum("n").alias("n")).toPandas()
    lower = np.arange(256)
    lower[65:91] += 32
    frequency = np.bincount(lower[by_byte["byte"]], weights=by_byte["n"], minlength=256)
    frequency[np.frombuffer(b"\t\n\v\f\r ", np.uint8)] = 0  # white space is code 0
    codes = np.full(256, CODES - 1, np.uint8)
    common = np.argsort(-frequency, kind="stable")[: CODES - 2]
    codes[common] = np.where(frequency[common] > 0, np.arange(1, CODES - 1), CODES - 1)
    codes[np.frombuffer(b"\t\n\v\f\r ", np.uint8)] = 0
    codes = codes[lower]

    cells = sample.mapInArrow(lambda b: _cell_counts(b, codes), "lang string, cell int, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(sizes)
    costs = np.stack([_code_lengths(np.bincount(own["cell"], weights=own["n"], minlength=CODES ** (DEPTH + 1))) for own in (cells[cells["lang"] == lang] for lang in langs)])
    model = spark.sparkContext.broadcast(costs)
    kind = judged.schema["id"].dataType.simpleString()
    out = judged.mapInArrow(lambda b: _judge(b, codes, langs, model.value), f"id {kind}, letters boolean, lang string, share double")
    return out.select(F.col("id").alias(id_col), F.when(F.col("letters"), F.col("lang")).otherwise(UNDETERMINED).alias("lang_pred"), F.when(F.col("letters"), F.col("share")).otherwise(0.0).alias("score"))
