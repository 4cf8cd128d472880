"""Ordered document changes: insert, replace, patch and delete by id.

The fold over each id's ordered changes is expressed with a segmented scan and
aggregates instead of a per-document loop (and without windows partitioned by
id, so one document receiving most of the changes is still spread over tasks):

* whether the document exists before a change is the last preceding
  existence-setting change (index/create set it, delete clears it);
* that decides each change's fate (insert, replace, patch, delete or reject);
* the surviving document is the last full write (insert or replace) with the
  later patches applied field by field, where an explicit null in a patch
  overrides and an absent field does not;
* the version is 1 at the last insert plus one per later replace or patch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.scan import previous_non_null


def apply_changes(base: DataFrame, changes: DataFrame, fields: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Fold ordered changes into a base snapshot.

    ``base``: id (string) and one column per field; every row is version 1.
    ``changes``: id (string), ts, seq (tie-break), op (index, create, update,
    delete), doc_ok (the document is a JSON object), keys (array of field names
    present in the document) and one column per field with the parsed value.

    Returns (snapshot: id, fields..., version; rejected changes with a reason).
    """
    base_ev = base.select(
        "id",
        F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp").alias("ts"),
        F.lit(None).cast("bigint").alias("seq"),
        F.lit("base").alias("op"),
        F.lit(True).alias("doc_ok"),
        F.array(*[F.lit(f) for f in fields]).alias("keys"),
        *fields,
    )
    change_ev = changes.select(
        "id", F.lit(1).alias("_src"), "ts", "seq", "op", "doc_ok", "keys", *fields
    )
    ev = base_ev.unionByName(change_ev).withColumn("_ord", F.struct("_src", "ts", "seq"))

    op, ok = F.col("op"), F.col("doc_ok")
    sets_present = (
        F.when(op == "base", True)
        .when(op.isin("index", "create") & ok, True)
        .when(op == "delete", False)
    )
    ev = ev.withColumn("_sets", sets_present)
    slim = ev.select("id", "_src", "seq", "ts", "_sets")
    scanned = previous_non_null(slim, "id", ["_src", "ts", "seq"], "_sets", "_prev").select(
        "id", "_src", "seq", F.coalesce(F.col("_prev").cast("boolean"), F.lit(False)).alias("_exists_before")
    )
    # (id, source, sequence) names one change; base rows have no sequence number.
    row_key = F.coalesce(F.col("seq"), F.lit(-1)).alias("_seqk")
    ev = (
        ev.withColumn("_seqk", row_key)
        .join(scanned.withColumn("_seqk", row_key).drop("seq"), ["id", "_src", "_seqk"], "left")
        .drop("_seqk")
    )
    before = F.col("_exists_before")
    kind = (
        F.when(op == "base", "insert")
        .when(op.isin("index", "create", "update") & ~ok, "reject:document is not a JSON object")
        .when(op == "index", F.when(before, "replace").otherwise("insert"))
        .when(op == "create", F.when(before, "reject:id exists").otherwise("insert"))
        .when(op == "update", F.when(before, "patch").otherwise("reject:id missing"))
        .when(op == "delete", F.when(before, "delete").otherwise("reject:id missing"))
        .otherwise("reject:unknown operation")
    )
    ev = ev.withColumn("_kind", kind)
    full = F.col("_kind").isin("insert", "replace")
    # One row per id, joined back on the id: aggregates combine map-side and the join can be split for skew.
    per_id = ev.groupBy("id").agg(
        F.max(F.when(full, F.col("_ord"))).alias("_last_full"),
        F.max(F.when(F.col("_kind") == "insert", F.col("_ord"))).alias("_last_insert"),
        F.max_by(F.col("_sets"), F.when(F.col("_sets").isNotNull(), F.col("_ord"))).alias("_live"),
    )
    ev = ev.join(per_id, "id")

    aggs = [
        F.count_if(F.col("_kind").isin("replace", "patch") & (F.col("_ord") > F.col("_last_insert"))).alias("_bumps"),
        F.first("_live").alias("_live"),
    ]
    for f in fields:
        takes = (F.col("_ord") == F.col("_last_full")) | (
            (F.col("_kind") == "patch") & (F.col("_ord") > F.col("_last_full")) & F.array_contains("keys", f)
        )
        aggs.append(F.max_by(F.col(f), F.when(takes, F.col("_ord"))).alias(f))
    folded = ev.groupBy("id").agg(*aggs)
    snapshot = folded.where(F.col("_live")).select(
        "id", *fields, (F.col("_bumps") + 1).cast("int").alias("version")
    )
    rejected = ev.where(F.col("_kind").startswith("reject:")).select(
        "id", "ts", "seq", "op", F.substring_index(F.col("_kind"), ":", -1).alias("reason")
    )
    return snapshot, rejected
