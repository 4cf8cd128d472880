"""Exact top-k search by inner product with MaxScore.

Each vector component is a term: a query's terms are its components, and a
posting list holds the candidates' values of one component.  Within a shard the
largest value a component can add bounds its score.  The terms whose bounds
together cannot reach the current k-th score are non-essential: the essential
postings are traversed for all candidates, the others are probed only for
candidates that can still enter the result.  Shards are merged by Spark.

Queries and candidates meet in a grid of blocks, so neither side is held whole
by a task or the driver, at any size of either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.ranking import top_k_per_group

QUERY_BLOCK, SHARD, PROBE = 2048, 32768, 8


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; missing components are 0."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _max_score(query: np.ndarray, postings: np.ndarray, highest: np.ndarray, lowest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidates that may be among the ``k`` best of this shard, with their full scores."""
    bound = np.maximum(query * highest, query * lowest)
    order = np.argsort(-bound, kind="stable")
    rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0)
    first = query @ postings[:, : 8 * k]
    if len(first) < k:
        return np.arange(len(first)), first
    least = np.partition(first, len(first) - k)[len(first) - k]
    terms = max(1, int(np.argmax(rest <= least)))
    alive = np.arange(postings.shape[1])
    score = query[order[:terms]] @ postings[order[:terms]]
    while True:
        keep = score + rest[terms] >= least
        alive, score = alive[keep], score[keep]
        if terms == len(query):
            return alive, score
        more = order[terms : terms + PROBE]
        score = score + query[more] @ postings[np.ix_(more, alive)]
        terms += len(more)


def _search(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    out: list[list[np.ndarray]] = [[], [], []]
    if queries.num_rows and shard.num_rows:
        width = max(pa.compute.max(pa.compute.list_value_length(t.column("vector"))).as_py() for t in (queries, shard))
        asked, postings = _matrix(queries.column("vector"), width), np.ascontiguousarray(_matrix(shard.column("vector"), width).T)
        # Sums below 2**53 are exact in floating point, which is faster.
        if width * float(np.abs(asked).max(initial=0)) * float(np.abs(postings).max(initial=0)) < 2**53:
            asked, postings = asked.astype(np.float64), postings.astype(np.float64)
        ids, highest, lowest = shard.column("id").to_numpy(), postings.max(axis=1, initial=0), postings.min(axis=1, initial=0)
        spare = len(ids) - len(np.unique(ids))  # ids may repeat, and the query itself does not count
        for query_id, query in zip(queries.column("id").to_numpy(), asked):
            at, score = _max_score(query, postings, highest, lowest, k + 1 + spare)
            at, score = at[ids[at] != query_id], score[ids[at] != query_id]
            best = np.lexsort((ids[at], -score))[: k + spare]
            for column, values in zip(out, (np.full(len(best), query_id), ids[at[best]], score[best].astype(np.int64))):
                column.append(values)
    return pa.table([pa.array(np.concatenate([np.zeros(0, np.int64), *c])) for c in out], ["query_id", "vec_id", "score"])


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id, rank, vec_id, score``.

    Both tables hold integer ids and lists of integers.  A query does not find
    rows with its own id; ties go to the smaller id; fewer candidates than ``k``
    are all returned.  Rows without an id or vector, or with a null component,
    take no part; missing components count as 0.  Rows that share an id are one
    entry that scores as its best row.  Other columns are ignored.
    """
    clean = lambda df: df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector")).where("id is not null and forall(vector, x -> x is not null)")
    vectors, queries = clean(vectors), clean(queries)
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    shards = max(2 * partitions, -(-vectors.count() // SHARD))
    hashed = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("block", hashed(blocks)).withColumn("shard", every(shards))
    held = vectors.withColumn("shard", hashed(shards)).withColumn("block", every(blocks))
    found = asked.groupBy("block", "shard").cogroup(held.groupBy("block", "shard")).applyInArrow(lambda q, s: _search(q, s, k), "query_id bigint, vec_id bigint, score bigint")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return top_k_per_group(best, ["query_id"], [F.desc("score"), F.col("vec_id")], k).select("query_id", "rank", "vec_id", "score")
