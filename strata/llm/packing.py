"""Packing of documents into training sequences of bounded length.

A sequence is a bin with three capacities: tokens, documents, and the cost of
attention within its documents (the sum of their squared lengths).  All three
needs of a piece follow from its length, so a table of how many pieces there are
of each length describes the whole problem, at any number of documents.  Bins
are filled from that table by vector best fit; equal fillings are made at once,
so there are about as many different ones as there are lengths.  The pieces are
then dealt to their places by their number among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.token_files import word_encoder
from strata.llm.words import pieces
from strata.session import checkpoint_root

_SLICE = 1 << 23


class Capacity(NamedTuple):
    """What a sequence may hold; ``documents`` and ``attention`` bind only where ``tokens`` does not already."""

    tokens: int
    documents: int | None = None
    attention: int | None = None

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.int64)


def fill_bins(counts: np.ndarray, capacity: Capacity, rule: str = "norm") -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """``times, [(length, how many), ...]`` of the bins that take ``counts[length]`` pieces of each length.

    The next piece of a bin fits under every capacity and leaves the least
    weighted norm of what remains (``norm``), or has the greatest weighted
    product with it (``dot``).  Weights are the shares of the capacities that
    all pieces need together.  Ties go to the longer piece.
    """
    counts, limits = counts.astype(np.int64), capacity.limits()
    lengths = np.flatnonzero(counts)[::-1]
    needs = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
    if len(lengths) and (needs > limits).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    left = counts[lengths]
    weights = (needs * left[:, None]).sum(0) / limits
    weights = weights / max(weights.sum(), 1e-300)
    shares = needs / limits
    while len(lengths):
        free, filling, used = limits.copy(), [], np.zeros(len(lengths), np.int64)
        while True:
            fits = np.flatnonzero((needs <= free).all(1) & (left > used))
            if not len(fits):
                break
            rest = free / limits
            worth = shares[fits] @ (weights * rest) if rule == "dot" else -(((rest - shares[fits]) ** 2) @ weights)
            best = fits[np.argmax(worth)]
            n = int(min(left[best] - used[best], (free // needs[best]).min())) if lengths[best] * 2 <= free[0] else 1
            filling.append((int(lengths[best]), n))
            used[best] += n
            free -= n * needs[best]
        taken = used > 0
        times = int((left[taken] // used[taken]).min())
        yield times, filling
        left = left - times * used
        keep = left > 0
        lengths, needs, shares, left = lengths[keep], needs[keep], shares[keep], left[keep]


def _places(counts: np.ndarray, capacity: Capacity) -> dict[int, np.ndarray]:
    """For each length, rows of ``first piece, pieces a bin, first bin, first offset``; by the rule that needs fewer bins."""
    plans = [list(fill_bins(counts, capacity, rule)) for rule in ("norm", "dot")]
    plan = min(plans, key=lambda p: sum(times for times, _ in p))
    places, dealt, bins = {}, np.zeros(len(counts), np.int64), 0
    for times, filling in plan:
        offset = 0
        for length, n in filling:
            places.setdefault(length, []).append((dealt[length], n, bins, offset))
            dealt[length] += times * n
            offset += length * n
        bins += times
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


_CUT = "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, number bigint"


def _cut(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, size: int) -> Iterator[pa.RecordBatch]:
    """Encode texts, cut them into pieces, and number the pieces of each length within the task."""
    encoder, _ = word_encoder(definition, end_id)
    part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
    for batch in pieces(batches, "text", _SLICE):
        ids, bounds = encoder.encode(batch.column("text").to_pylist())
        n_pieces = -(-np.diff(bounds) // size)
        doc = np.repeat(np.arange(len(n_pieces)), n_pieces)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
        first = bounds[doc] + piece * size
        length = np.minimum(first + size, bounds[doc + 1]) - first
        wide = ids.astype("<u4")
        checks = [zlib.crc32(wide[a : a + n]) for a, n in zip(first, length)]
        order = np.argsort(length, kind="stable")
        ranked = length[order]
        number = np.empty(len(doc), np.int64)
        number[order] = seen[ranked] + np.arange(len(doc)) - np.searchsorted(ranked, ranked)
        seen += np.bincount(length, minlength=size + 1)
        columns = [batch.column("id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * size), pa.array(length), pa.array(checks, pa.int64()), pa.array(np.full(len(doc), part), pa.int32()), pa.array(number)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32", "part", "number"])


def _deal(batches: Iterator[pa.RecordBatch], places: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
        order = np.argsort(length, kind="stable")
        sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
        for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
            n = length[rows[0]]
            table = places[n]
            first, per_bin, bins, begin = table[np.searchsorted(table[:, 0], number[rows], "right") - 1].T
            at = number[rows] - first
            sequence[rows], offset[rows] = bins + at // per_bin, begin + at % per_bin * n
        columns = [*batch.select(["id", "piece", "start", "length", "ids_crc32"]).columns, pa.array(sequence), pa.array(offset)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, definition: str, end_id: int, capacity: Capacity, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts and pack them into as few sequences as best fit finds.

    ``definition`` is the text of a tokenizer's JSON file.  Each document ends
    with ``end_id``, so null and empty texts have one token.  A document longer
    than ``capacity.tokens`` is cut into pieces of that length, the last one may be
    shorter; no other is cut.  Returns ``id, piece, start, length, ids_crc32,
    sequence_id, offset`` per piece; pieces fill a sequence from 0 without gaps.
    Rows without an id or with a repeated one are documents like any other.
    Sequence numbers start at 0 and have no gaps.  An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    cut = texts.mapInArrow(lambda b: _cut(b, definition, end_id, capacity.tokens), _CUT).checkpoint()
    # At most one row per length and task; the driver sees one per length.
    sizes = cut.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    counts = np.zeros(capacity.tokens + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    places = _places(counts, capacity)
    numbered = cut.join(sizes.select("length", "part", before.alias("before")), ["length", "part"]).withColumn("number", F.col("number") + F.col("before"))
    return numbered.select("id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(lambda b: _deal(b, places), "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
