"""Near-duplicate documents by min-max hashing.

A document is its set of distinct 5-word shingles (the whole word sequence, if
it has fewer words).  Each hash function gives two signature values, the least
and the greatest hash of the set, so half as many functions are evaluated as
with plain MinHash.  Bands of least values or of greatest values put likely
duplicates into common buckets; every link is confirmed on the full sets.

No bucket is expanded into all its pairs.  Each member is first compared with one
pivot of its bucket, and what has joined one component needs no further
comparison.  Only buckets whose members are still apart are compared in full, by
blocks of bounded size that return confirmed links alone; signatures rule out
most comparisons there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.bit_filter import bit_filter, filter_cell
from strata.llm.components import connected_components
from strata.llm.words import hashed_words, mix, pieces, runs, signed
from strata.session import checkpoint_root

#: 28 bands of 6 values miss a pair of similarity 0.85 about twice in a million.
BANDS, ROWS, SHINGLE = 28, 6, 5
#: Members of a large bucket that are compared with each other at a time.
BLOCK = 512


def _sets(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text in a row, and where each text's begin."""
    hashes, at = runs(words, starts, SHINGLE)
    cuts = np.searchsorted(at, starts)
    count, sets = np.diff(starts), []
    for i in range(len(count)):
        if count[i] >= SHINGLE:
            sets.append(np.unique(hashes[cuts[i] : cuts[i + 1]]))
        elif count[i]:
            short = words[starts[i] : starts[i + 1]]
            sets.append(runs(short, np.array([0, len(short)]), len(short))[0] ^ np.uint64(count[i]))
        else:
            sets.append(words[:0])
    return np.concatenate([words[:0], *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def _signatures(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys, and one byte of each signature value, one row per non-empty set."""
    seeds = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
    keys, marks = np.zeros((len(starts), BANDS), np.uint64), np.zeros((len(starts), BANDS * ROWS), np.uint8)
    for i in range(BANDS * ROWS // 2):
        turned = (hashes ^ seeds[2 * i]) * (seeds[2 * i + 1] | np.uint64(1))
        band = 2 * (i // ROWS)
        for side, pick in enumerate((np.minimum, np.maximum)):
            value = mix(pick.reduceat(turned, starts))
            marks[:, 2 * i + side] = value.astype(np.uint8)
            keys[:, band + side] = mix(keys[:, band + side] * np.uint64(31) + value + np.uint64(band + side))
    return keys, marks


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in pieces(batches, "text"):
        words, _, starts = hashed_words(part.column("text"))
        hashes, at = _sets(words, starts)
        full = np.flatnonzero(np.diff(at))
        sums, keys, marks = np.zeros((2, part.num_rows), np.uint64), np.zeros((0, BANDS), np.uint64), np.zeros((0, BANDS * ROWS), np.uint8)
        if len(full):
            keys, marks = _signatures(hashes, at[:-1][full])
            for k in range(2):
                sums[k, full] = np.add.reduceat(mix(hashes + np.uint64(k)), at[:-1][full])
        filled = np.concatenate([[0], np.cumsum(np.diff(at) > 0)])
        bands = pa.ListArray.from_arrays(pa.array(filled * BANDS, pa.int32()), signed(keys.ravel()))
        whole = marks.tobytes()
        signature = [whole[a * BANDS * ROWS : b * BANDS * ROWS] for a, b in zip(filled[:-1], filled[1:])]
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(at)), signed(sums[0]), signed(sums[1]), bands, pa.array(signature, pa.binary())], ["id", "n_shingles", "set1", "set2", "bands", "signature"])


def _full_sets(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Shingles of the documents whose cell is wanted."""
    for batch in batches:
        some = batch.filter(pa.array(wanted[batch.column("cell").to_numpy()]))
        for part in pieces([some], "text"):
            words, _, starts = hashed_words(part.column("text"))
            hashes, at = _sets(words, starts)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(pa.array(at, pa.int32()), signed(hashes))], ["id", "shingles"])


def _linked(members: pa.Table, percent: int) -> pa.Table:
    """Confirmed links between members of one or two blocks that are in different components."""
    members = members.combine_chunks()
    names = members.column("node").to_numpy()
    _, roots = np.unique(members.column("root").to_numpy(), return_inverse=True)
    bands = members.column("bands").combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    marks = np.frombuffer(b"".join(members.column("signature").to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
    shingles = members.column("shingles").combine_chunks()
    edges, flat = shingles.offsets.to_numpy(), shingles.values.to_numpy().view(np.uint64)
    sizes, block, band = np.diff(edges), members.column("block").to_numpy(), members.column("band")[0].as_py()
    two_blocks = block.min() < block.max()
    share = percent / 100
    # Five deviations below the matches expected of a pair that is just similar enough.
    least = BANDS * ROWS * share - 5 * (BANDS * ROWS * share * (1 - share)) ** 0.5
    left, right = [], []
    for i in range(len(names)):
        others = np.flatnonzero((roots[i + 1 :] != roots[i]) & ((block[i + 1 :] != block[i]) | (not two_blocks))) + i + 1
        small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[100 * small >= percent * large]
        others = others[(marks[others] == marks[i]).sum(axis=1) >= least]
        if len(others):
            # A pair that shares several buckets is compared in the first of them.
            others = others[bands[i][(bands[others] == bands[i]).argmax(axis=1)] == band]
        own = flat[edges[i] : edges[i + 1]]
        for j in others:
            both = len(np.intersect1d(own, flat[edges[j] : edges[j + 1]], assume_unique=True))
            if both * (100 + percent) >= percent * (sizes[i] + sizes[j]):
                left.append(i)
                right.append(j)
    return pa.table([pa.array(names[left]), pa.array(names[right])], ["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """One row per document: ``id_col, n_shingles, component_id, kept``.

    Documents are linked if their sets share at least ``percent`` hundredths of
    their union; ``component_id`` is the smallest id that links lead to and
    ``kept`` marks the document that carries it.  A null, empty or blank text
    has no shingles and links with nothing.  Rows that share an id count as one
    document with several texts.  A row without an id links with nothing, has
    no ``component_id`` and is kept.  An empty table gives an empty result;
    other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    sketches = docs.mapInArrow(_sketch, f"id {kind}, n_shingles bigint, set1 bigint, set2 bigint, bands array<bigint>, signature binary").checkpoint()

    # Equal sets are one node, named by their smallest id.
    named = sketches.where("n_shingles > 0 and id is not null")
    nodes = named.groupBy("set1", "set2").agg(F.min("id").alias("node"))
    members = named.select("id", "set1", "set2").join(nodes, ["set1", "set2"]).select("id", "node")
    first = nodes.select(F.struct(F.col("node").alias("id"), "set1", "set2").alias("key"))
    rows = named.join(first, F.struct("id", "set1", "set2") == F.col("key"), "left_semi").dropDuplicates(["id"]).withColumnRenamed("id", "node")
    entries = rows.select("node", "n_shingles", F.explode("bands").alias("band"))
    order = F.struct(F.xxhash64("node").alias("hash"), "node", "n_shingles")
    shared = entries.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.min(order).alias("pivot")).where("size > 1")
    buckets = entries.join(shared, "band").checkpoint()

    wanted = buckets.select(F.xxhash64("node").alias("key")).distinct()
    known = spark.sparkContext.broadcast(bit_filter(wanted))
    cells = docs.where("id is not null").select("id", "text", filter_cell(F.xxhash64("id")).alias("cell"))
    sets = cells.mapInArrow(lambda b: _full_sets(b, known.value), f"id {kind}, shingles array<bigint>").checkpoint()

    # First each member with the pivot of its bucket.
    near = 100 * F.least("n_shingles", "pivot.n_shingles") >= percent * F.greatest("n_shingles", "pivot.n_shingles")
    pairs = buckets.where((F.col("node") != F.col("pivot.node")) & near).select(F.col("node").alias("a"), F.col("pivot.node").alias("b")).distinct()
    left, right = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"in_{c}")) for c in ("a", "b"))
    both = F.size(F.array_intersect("in_a", "in_b"))
    links = pairs.join(right, "b").join(left, "a").where(both * (100 + percent) >= percent * (F.size("in_a") + F.size("in_b"))).select("a", "b").checkpoint()

    # Then all members of the buckets that are still in several components.
    roots = connected_components(links).withColumnRenamed("node", "linked")
    placed = buckets.join(roots, F.col("node") == F.col("linked"), "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    apart = placed.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.min("root").alias("r1"), F.max("root").alias("r2")).where("r1 < r2")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = placed.join(apart.select("band", blocks.alias("blocks")), "band").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
    full = dealt.join(rows.select("node", "bands", "signature"), "node").join(sets.withColumnRenamed("id", "node"), "node")
    more = full.select("band", "i", "j", "block", "node", "root", "bands", "signature", "shingles").groupBy("band", "i", "j").applyInArrow(lambda t: _linked(t, percent), f"a {kind}, b {kind}")
    roots = connected_components(links.unionByName(more))

    members = members.join(roots, "node", "left").groupBy("id").agg(F.min(F.coalesce("root", "node")).alias("component_id"))
    component = F.coalesce("component_id", "id")
    return sketches.join(members, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )
