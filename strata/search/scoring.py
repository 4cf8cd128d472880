"""Ranked matching over document tables.

A document table has an id column and analysed term arrays.  Matchers return
(id, score) rows so that they combine through joins.

BM25 (k1 = 1.2, b = 0.75, idf = ln(1 + (N - n + 0.5) / (n + 0.5))) is computed
without building a full inverted index: query terms are few, so each
document's term frequencies for them are array expressions on the scan, and
corpus statistics (N, mean length, document frequency per query term) come
from one global aggregate whose single row is inlined as literals.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K1 = 1.2
B = 0.75


def term_count(terms: Column, term: str) -> Column:
    return F.size(F.filter(terms, lambda t: t == F.lit(term)))


def bm25(docs: DataFrame, id_col: str, terms_col: str, query_terms: Sequence[str], k1: float = K1, b: float = B) -> DataFrame:
    """(id, score) for documents holding at least one query term; statistics over all of ``docs``."""
    q = list(dict.fromkeys(query_terms))
    terms = F.col(terms_col)
    tf_cols = {f"_tf{i}": term_count(terms, t) for i, t in enumerate(q)}
    scored = docs.select(F.col(id_col), F.size(terms).alias("_dl"), *[c.alias(n) for n, c in tf_cols.items()])
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_dl").alias("avgdl"),
        *[F.count_if(F.col(n) > 0).alias(f"df{i}") for i, n in enumerate(tf_cols)],
    ).first()
    n_docs = stats["n"]
    avgdl = stats["avgdl"] or 0.0
    score = F.lit(0.0)
    any_hit = F.lit(False)
    for i, name in enumerate(tf_cols):
        df_t = stats[f"df{i}"]
        idf = math.log(1.0 + (n_docs - df_t + 0.5) / (df_t + 0.5))
        tf = F.col(name).cast("double")
        norm = F.lit(1.0 - b) + F.lit(b) * F.col("_dl") / F.lit(avgdl) if avgdl > 0 else F.lit(1.0)
        part = F.lit(idf) * tf * F.lit(k1 + 1.0) / (tf + F.lit(k1) * norm)
        score = score + F.when(F.col(name) > 0, part).otherwise(F.lit(0.0))
        any_hit = any_hit | (F.col(name) > 0)
    return scored.where(any_hit).select(F.col(id_col), score.alias("score"))


def best_field(per_field: dict[str, DataFrame], id_col: str, tie_breaker: float | None = None) -> DataFrame:
    """Combine per-field (id, score) hits: best field score, plus ``tie_breaker`` times the others.

    Returns id, score and best_field (first field in the given order on ties).
    """
    parts = [
        df.select(id_col, "score", F.lit(name).alias("field"), F.lit(i).alias("_fi")) for i, (name, df) in enumerate(per_field.items())
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    g = u.groupBy(id_col).agg(
        F.max("score").alias("_best"),
        F.sum("score").alias("_sum"),
        F.min_by(F.col("field"), F.struct(-F.col("score"), F.col("_fi"))).alias("best_field"),
    )
    if tie_breaker is None:
        score = F.col("_best")
    else:
        score = F.col("_best") + F.lit(tie_breaker) * (F.col("_sum") - F.col("_best"))
    return g.select(id_col, score.alias("score"), "best_field")


def wildcard_regex(pattern: str) -> str:
    """Java regex for a whole-term wildcard: ? one character, * any run, all else literal."""
    out = []
    for ch in pattern:
        if ch == "?":
            out.append(".")
        elif ch == "*":
            out.append(".*")
        elif ch.isalnum():
            out.append(ch)
        else:
            out.append("\\" + ch if ord(ch) < 128 else ch)
    return "(?s)^" + "".join(out) + "$"


def levenshtein_budget(term: str) -> int:
    """Allowed edits chosen by term length: 0 up to 2 characters, 1 up to 5, else 2."""
    n = len(term)
    return 0 if n <= 2 else 1 if n <= 5 else 2


def query_term_positions(df: DataFrame, id_col: str, terms_col: str, terms: Sequence[str]) -> DataFrame:
    """(id, _pos0.._posN): sorted positions of each distinct query term, for documents holding any of them.

    Only occurrences of the query terms leave the (code-generated) explode,
    so the shuffle carries a small fraction of the text.
    """
    distinct = list(dict.fromkeys(terms))
    occ = df.select(F.col(id_col), F.posexplode(terms_col).alias("_p", "_t")).where(F.col("_t").isin(distinct))
    return occ.groupBy(id_col).agg(
        *[F.array_sort(F.collect_list(F.when(F.col("_t") == t, F.col("_p")))).alias(f"_pos{i}") for i, t in enumerate(distinct)]
    )


def phrase_matches(df: DataFrame, id_col: str, terms_col: str, phrase: Sequence[str], slop: int, out: str = "n_matches") -> DataFrame:
    """(id, out): the number of anchors at which the phrase matches within ``slop`` position moves.

    With query term i at position p_i, a match needs pairwise distinct
    positions with max(p_i - i) - min(p_i - i) <= slop.  Every candidate anchor
    a (an offset p - i of some query-term occurrence) is tested: each term i
    needs an unused position in [a + i, a + i + slop].  Terms are assigned in
    query order to the earliest free position, which is optimal for these
    equal-length, start-ordered intervals, so repeated query terms are
    handled exactly.  Each anchor probes only ``slop + 1`` positions per term.
    Documents without any query term are not returned.
    """
    distinct = list(dict.fromkeys(phrase))
    slot = {t: F.col(f"_pos{distinct.index(t)}") for t in distinct}
    pos = [slot[t] for t in phrase]
    window = F.sequence(F.lit(0), F.lit(slop))

    def shifted(i: int):
        return lambda p: p - F.lit(i)

    def probe(a: Column, i: int):
        return lambda d: a + F.lit(i) + d

    def free(i: int, used: Column):
        return lambda p: F.array_contains(pos[i], p) & ~F.array_contains(used, p)

    def matches_at(a: Column) -> Column:
        used = F.array().cast("array<int>")
        ok = F.lit(True)
        for i in range(len(phrase)):
            pick = F.array_min(F.filter(F.transform(window, probe(a, i)), free(i, used)))
            ok = ok & pick.isNotNull()
            used = F.array_union(used, F.array(pick))
        return ok

    anchors = F.array_distinct(F.flatten(F.array(*[F.transform(pos[i], shifted(i)) for i in range(len(phrase))])))
    positions = query_term_positions(df, id_col, terms_col, phrase)
    return positions.select(F.col(id_col), F.size(F.filter(anchors, matches_at)).alias(out))


def term_positions(df: DataFrame, id_col: str, terms_col: str, tests: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """(id, name...): sorted positions of the terms passing each named test, for documents with any."""
    occ = df.select(F.col(id_col), F.posexplode(terms_col).alias("_p", "_t"))
    hit = None
    for t in tests.values():
        hit = t(F.col("_t")) if hit is None else hit | t(F.col("_t"))
    return occ.where(hit).groupBy(id_col).agg(
        *[F.array_sort(F.collect_list(F.when(t(F.col("_t")), F.col("_p")))).alias(n) for n, t in tests.items()]
    )


def phrase_prefix_matches(df: DataFrame, id_col: str, terms_col: str, phrase: Sequence[str], out: str = "n_matches") -> DataFrame:
    """(id, out): start positions where all but the last term match exactly and the last is a prefix."""
    def equals(q: str):
        return lambda t: t == F.lit(q)

    tests = {f"_q{i}": equals(q) for i, q in enumerate(phrase[:-1])}
    tests["_last"] = lambda t: t.startswith(phrase[-1])
    pos = term_positions(df, id_col, terms_col, tests)
    first = F.col("_q0") if len(phrase) > 1 else F.col("_last")
    k = len(phrase)

    def at(p0: Column) -> Column:
        cond = F.lit(True)
        for i in range(1, k - 1):
            cond = cond & F.array_contains(F.col(f"_q{i}"), p0 + F.lit(i))
        if k > 1:
            cond = cond & F.array_contains(F.col("_last"), p0 + F.lit(k - 1))
        return cond

    return pos.select(F.col(id_col), F.size(F.filter(first, at)).alias(out))


def span_near(df: DataFrame, id_col: str, terms_col: str, first: str, second: str, max_gap: int) -> DataFrame:
    """(id, min_gap): ``second`` after ``first`` with at most ``max_gap`` terms between, least gap found."""
    pos = term_positions(df, id_col, terms_col, {"_a": lambda t: t == F.lit(first), "_b": lambda t: t == F.lit(second)})
    steps = F.sequence(F.lit(1), F.lit(max_gap + 1))

    def gaps_before(j: Column) -> Column:
        return F.filter(
            F.transform(steps, lambda d: F.when(F.array_contains(F.col("_a"), j - d), d - 1)), lambda g: g.isNotNull()
        )

    best = F.array_min(F.flatten(F.transform(F.col("_b"), gaps_before)))
    return pos.select(F.col(id_col), best.cast("int").alias("min_gap")).where(F.col("min_gap").isNotNull())


def match_all(docs: DataFrame, id_col: str) -> DataFrame:
    """Every document with score 1."""
    return docs.select(F.col(id_col), F.lit(1.0).alias("score"))


def count_hits(hits: DataFrame) -> int:
    return hits.count()


def ids(docs: DataFrame, id_col: str, values) -> DataFrame:
    """Documents looked up by id, score 1."""
    return docs.where(F.col(id_col).isin(list(values))).select(F.col(id_col), F.lit(1.0).alias("score"))
