"""Trie of the turns that conversations start with.

A node stands for a distinct sequence of first turns; conversations that share
it could share its tokens in a training batch or a cache.  Sums over subtrees
are rolled up in bands of a few levels.  A node sends its values to its
ancestors within its band only.  The nodes on the lower edge of the bands form
a trie of their own, with as many levels as there are bands, which is rolled up
in the same way.  So a node makes ``BAND`` rows at most, and the number of rounds
grows with the logarithm of the longest conversation.

Nodes are told apart by 128 bits of hashes, one of each turn at its place,
combined by exclusive or.  That can be put together from parts, so a very long
conversation is spread over tasks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root

BAND, BLOCK = 8, 1024


class Trie(NamedTuple):
    """``nodes``, each named by its first conversation and its depth, and the node where each conversation ``ends``."""

    nodes: DataFrame
    ends: DataFrame


def number_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, number, role, text)``: turns numbered from 1 within their conversation, as a stored table.

    Turns are in the order of ``turn``, nulls first, then of role and text.  Null
    roles and texts are empty.  Rows without a conversation are left out.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    filled = turns.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    # Sorted ranges, so that one conversation may fill many of them.
    ranges = filled.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "conv_id", "turn", "role")
    ranges = ranges.withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = ranges.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("conv_id").orderBy("part")) - F.col("n")
    place = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text"))
    placed = ranges.withColumn("place", place).join(sizes.select("conv_id", "part", before.alias("before")), ["conv_id", "part"])
    return placed.select("conv_id", (F.col("before") + F.col("place")).alias("number"), "role", "text").checkpoint()


def _node(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def _root() -> Column:
    return _node(F.lit(0).cast("bigint"), F.lit(0).cast("bigint"))


def _steps(turns: DataFrame) -> DataFrame:
    """Node and parent of every conversation at every depth, with the words of the last turn."""
    hashed = turns.select(
        "conv_id", F.col("number").alias("depth"), ((F.col("number") - 1) / BLOCK).cast("bigint").alias("block"),
        F.xxhash64("number", "role", "text").alias("a"), F.xxhash64("text", "number", "role").alias("b"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    within = Window.partitionBy("conv_id", "block").orderBy("depth")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = hashed.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    blocks = blocks.select("conv_id", "block", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"))
    both = hashed.select("*", *(F.bit_xor(c).over(within).alias(f"{c}_within") for c in "ab")).join(blocks, ["conv_id", "block"])
    whole = [F.col(f"{c}_before").bitwiseXOR(F.col(f"{c}_within")) for c in "ab"]
    parent = [x.bitwiseXOR(F.col(c)) for x, c in zip(whole, "ab")]
    return both.select("conv_id", "depth", _node(*whole).alias("node"), _node(*parent).alias("parent"), "words")


def _roll_up(steps: DataFrame, values: DataFrame, sums: list[str], deepest: int) -> DataFrame:
    """``node`` and the ``sums`` of ``values`` over its subtree, the node included.

    ``steps`` has the node and parent of each conversation at each depth from 1;
    ``values`` has one row a node, with one of its conversations.
    """
    band = Window.partitionBy("conv_id", "band").orderBy("depth")
    placed = steps.withColumn("band", ((F.col("depth") - 1) / BAND).cast("bigint"))
    # The edge is the ancestor just above the band.
    placed = placed.join(values, ["conv_id", "node"], "left").withColumn("path", F.collect_list("node").over(band)).withColumn("edge", F.first("parent").over(band)).checkpoint()
    own = placed.where(F.col(sums[0]).isNotNull())
    if deepest > BAND:
        lowest = F.col("depth") % BAND == 0
        below = own.groupBy("edge").agg(*(F.sum(c).alias(f"{c}_below") for c in sums)).withColumnRenamed("edge", "node")
        edges = own.where(lowest).select("conv_id", "node").join(below, "node", "left").select("conv_id", "node", *(F.coalesce(f"{c}_below", F.lit(0)).alias(c) for c in sums))
        upper = placed.where(lowest).select("conv_id", (F.col("depth") / BAND).cast("bigint").alias("depth"), "node", F.col("edge").alias("parent"))
        done = _roll_up(upper, edges, sums, deepest // BAND).select("node", *(F.col(c).alias(f"{c}_below") for c in sums))
        own = own.join(done, "node", "left").select("path", *((F.col(c) + F.coalesce(f"{c}_below", F.lit(0))).alias(c) for c in sums))
    return own.select(F.explode("path").alias("node"), *sums).groupBy("node").agg(*(F.sum(c).alias(c) for c in sums)).checkpoint()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Every distinct sequence of first turns, from the textless root down.

    ``turns`` has ``conv_id, turn, role, text``; see ``number_turns`` for their order
    and for nulls.  ``conversations`` may list more ids, of conversations without
    turns.  Members of a node are the conversations that start with it.

    ``nodes``: ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id`` (null
    for the root), ``role`` and ``text`` of the last turn, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes in the subtree, itself included),
    ``saved_tokens`` (over the subtree: words of the last turn for every member but
    one).  ``ends``: ``conv_id``, and ``node_conv_id`` and ``depth`` of its last node.
    Without conversations there is no node.
    """
    numbered = number_turns(turns)
    steps = _steps(numbered).checkpoint()
    ids = numbered.select("conv_id")
    ids = (ids if conversations is None else ids.unionByName(conversations.where("conv_id is not null").select("conv_id"))).distinct()

    grouped = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("words").alias("words"), F.count(F.lit(1)).alias("n_convs"),
        F.first("parent.a").alias("a"), F.first("parent.b").alias("b"),
    )
    found = grouped.select("node", _node(F.col("a"), F.col("b")).alias("parent"), "conv_id", "depth", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")).checkpoint()
    children = found.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children")).checkpoint()
    families = found.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    values = families.select("conv_id", "node", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"), "saved_tokens")
    deepest = steps.agg(F.max("depth")).first()[0] or 0
    sums = _roll_up(steps, values, ["n_leaves", "saved_tokens"], deepest)

    whole = values.agg(F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"))
    top = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").withColumn("node", _root())
    root = top.join(children, "node", "left").crossJoin(whole).select("node", F.lit(None).cast(found.schema["parent"].dataType).alias("parent"), "conv_id", F.lit(0).cast("bigint").alias("depth"), "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens")
    nodes = families.drop("saved_tokens").join(sums, "node").select(root.columns).unionByName(root).checkpoint()

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    last = numbered.withColumnRenamed("number", "depth")
    named = nodes.join(parents, "parent", "left").join(last, ["conv_id", "depth"], "left")
    final = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last"))
    ends = ids.join(final, "conv_id", "left").select("conv_id", F.coalesce("last.node", _root()).alias("node"))
    ends = ends.join(nodes.select("node", F.col("conv_id").alias("node_conv_id"), "depth"), "node").select("conv_id", "node_conv_id", "depth")
    return Trie(named.select("conv_id", "depth", "parent_conv_id", "role", "text", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends)
