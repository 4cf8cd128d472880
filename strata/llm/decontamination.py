"""Benchmark passages inside documents, found by winnowing.

A benchmark item is cut into windows of ten consecutive words (an item with
fewer words is one window).  A document word is hit if it lies inside any
occurrence of a window.  Of every five neighbouring 6-word grams, winnowing
keeps the one with the least hash, so any ten words shared by a document and
an item have a kept gram in common.  Only places whose kept gram may occur in
the benchmark are extended to the full windows around them, and those windows
are joined with the benchmark's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.bit_filter import FILTER_BITS, bit_filter
from strata.llm.words import LETTERS_DIGITS, hashed_words, mix, pieces, runs, signed

WINDOW, GRAM = 10, 6


def _least_of_neighbours(grams: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Indexes of the grams that are the least of some ``WINDOW - GRAM + 1`` neighbours within one text."""
    span = WINDOW - GRAM + 1
    if len(grams) < span:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, span)
    unbroken = at[span - 1 :] - at[: len(at) - span + 1] == span - 1
    first = np.flatnonzero(unbroken)
    return np.unique(first + views[first].argmin(axis=1))


def _sized(hashes: np.ndarray, n: int) -> np.ndarray:
    return mix(hashes + np.uint64(n))


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of every item, and the kept grams (an item that is shorter than a window is its own gram)."""
    for part in pieces(batches, "text"):
        words, _, starts = hashed_words(part.column("text"), LETTERS_DIGITS)
        rows, keys, grams, sizes = [], [], [], []
        for i in range(part.num_rows):
            own = words[starts[i] : starts[i + 1]]
            n = min(WINDOW, len(own))
            if not n:
                continue
            whole = np.array([0, len(own)])
            windows = _sized(runs(own, whole, n)[0], n)
            kept = windows if n < WINDOW else (lambda g, at: g[_least_of_neighbours(g, at)])(*runs(own, whole, GRAM))
            for values, is_gram in ((windows, False), (kept, True)):
                rows.append(np.full(len(values), i))
                keys.append(values)
                grams.append(np.full(len(values), is_gram))
                sizes.append(np.full(len(values), n))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [part.column("item").take(pa.array(np.concatenate(rows))), signed(np.concatenate(keys)), pa.array(np.concatenate(grams)), pa.array(np.concatenate(sizes), pa.int32())],
                ["item", "key", "is_gram", "size"],
            )


def _document_windows(batches: Iterator[pa.RecordBatch], known: np.ndarray, short: list[int]) -> Iterator[pa.RecordBatch]:
    """One row per document with its number of words, and the windows around grams that may be in the benchmark."""
    shift, reach = np.uint64(64 - FILTER_BITS), WINDOW - GRAM
    for part in pieces(batches, "text"):
        words, _, starts = hashed_words(part.column("text"), LETTERS_DIGITS)
        found = []
        grams, at = runs(words, starts, GRAM)
        kept = _least_of_neighbours(grams, at)
        kept = at[kept[known[grams[kept] >> shift]]]
        if len(kept):
            windows, first = runs(words, starts, WINDOW)
            near = np.unique((kept[:, None] - np.arange(reach + 1)).ravel())
            pick = np.flatnonzero(np.isin(first, near))
            found.append((first[pick], _sized(windows[pick], WINDOW), WINDOW))
        for n in short:
            own, first = runs(words, starts, n)
            own = _sized(own, n)
            pick = np.flatnonzero(known[own >> shift])
            found.append((first[pick], own[pick], n))
        place = np.concatenate([np.zeros(0, np.int64), *[x[0] for x in found]])
        doc = np.searchsorted(starts, place, "right") - 1
        every = np.arange(part.num_rows)
        rows = np.concatenate([every, doc])
        # Rows that stand for documents meet no window; their random keys spread them over the join.
        keys = np.concatenate([mix(every + starts[:-1].astype(np.uint64) * np.uint64(7919)), *[x[1] for x in found]])
        spare = len(place)
        columns = [part.column(c).take(pa.array(rows)) for c in ("id", "mark")]
        columns += [signed(keys), pa.array(np.concatenate([np.diff(starts), np.zeros(spare, np.int64)])), pa.array(np.concatenate([np.full(len(every), -1), place - starts[doc]]))]
        columns.append(pa.array(np.concatenate([np.zeros(len(every), np.int32), *[np.full(len(x[0]), x[2], np.int32) for x in found]])))
        yield pa.RecordBatch.from_arrays(columns, ["id", "mark", "key", "n_words", "place", "size"])


#: Joins windows, in order of their first word, into stretches that do not touch.
_SPANS = """
aggregate(windows, cast(array() as array<struct<first: bigint, past: bigint>>), (s, w) -> cast(
  if(w.place <= try_element_at(s, -1).past,
     concat(slice(s, 1, size(s) - 1), array(named_struct('first', try_element_at(s, -1).first, 'past', greatest(try_element_at(s, -1).past, w.place + w.size)))),
     concat(s, array(named_struct('first', w.place, 'past', w.place + w.size))))
  as array<struct<first: bigint, past: bigint>>))
"""


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col, n_words, spans, items``.

    ``spans`` lists the hit stretches as ``(first, past)``, the places of the
    first word and of the one behind the last, in order and without overlap; ``items`` lists the ids, as sorted strings, of the
    items with a window in the document.  Null or wordless texts have no words
    and no hits, null or wordless items no windows; items without an id count
    as one item with an empty id.  Repeated documents each get their row, and
    repeated items count once.  Either table may be empty; other columns are
    ignored.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).alias("text"))
    windows = items.mapInArrow(_item_windows, "item string, key bigint, is_gram boolean, size int")
    known = docs.sparkSession.sparkContext.broadcast(bit_filter(windows.where("is_gram")))
    short = [r[0] for r in windows.where(F.col("size") < WINDOW).select("size").distinct().collect()]
    named = windows.where("not is_gram").select("key", "item").distinct()

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("mark"))
    kind = docs.schema["id"].dataType.simpleString()
    places = docs.mapInArrow(lambda b: _document_windows(b, known.value, short), f"id {kind}, mark bigint, key bigint, n_words bigint, place bigint, size int")
    met = places.join(named, "key", "left").where("item is not null or place < 0")
    hit = F.col("item").isNotNull() & (F.col("place") >= 0)
    found = met.groupBy("id", "mark").agg(
        F.sum((F.col("place") < 0).cast("int")).alias("copies"),
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_set(F.when(hit, F.struct("place", "size")))).alias("windows"),
        F.sort_array(F.collect_set(F.when(hit, F.col("item")))).alias("items"),
    )
    return found.select(F.col("id").alias(id_col), "n_words", F.expr(_SPANS).alias("spans"), "items", F.explode(F.expr("array_repeat(0, cast(copies as int))"))).drop("col")
