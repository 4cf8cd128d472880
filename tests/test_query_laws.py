"""Jobs without a SQL form, checked against brute-force computations on the collected sf0.01 tables."""

import json
import math
import re
from collections import Counter

import numpy as np

from strata.plans import logs, movies, posts
from strata.session import read_table


def test_partition_skew_accounts_for_every_rating(spark, sf001):
    n = read_table(spark, sf001, "ratings").count()
    got = movies.rating_partition_skew(spark, sf001).collect()
    for scheme in ("user_id", "user_movie"):
        assert sum(r["n_rows"] for r in got if r["scheme"] == scheme) == n


def test_more_like_this_matches_brute_force(spark, data_root):
    # At sf0.01 no post shares three key terms with the seed, so the larger tables are used.
    sf01 = f"{data_root}/sf0.1"
    docs = {}
    for r in read_table(spark, sf01, "posts").select("post_id", "text").collect():
        docs.setdefault(r["post_id"], r["text"])
    terms = {k: ([m.group(0) for m in re.finditer(r"[^\W_]+", v.lower())] if v else []) for k, v in docs.items()}
    n = sum(1 for v in docs.values() if v is not None)
    df = Counter(t for k, ts in terms.items() if docs[k] is not None for t in set(ts))
    seed = min(k for k, ts in terms.items() if len(ts) >= 20)
    tf = Counter(terms[seed])
    w = {t: c / len(terms[seed]) * math.log(n / df[t]) for t, c in tf.items()}
    key = sorted(w, key=lambda t: (-w[t], t))[:10]
    want = {k: len(set(ts) & set(key)) for k, ts in terms.items() if k != seed and len(set(ts) & set(key)) >= 3}
    got = {r["post_id"]: r["n_shared"] for r in posts.search_more_like_this(spark, sf01).collect()}
    assert want and got == want


def leaves(obj, path=""):
    for k, v in obj.items():
        p = f"{path}.{k}" if path else k
        if isinstance(v, dict):
            yield from leaves(v, p)
        else:
            t = "null" if v is None else "boolean" if isinstance(v, bool) else "number" if isinstance(v, (int, float)) else "string" if isinstance(v, str) else "array"
            yield p, t


def test_shipper_field_profile_matches_brute_force(spark, sf001):
    want = Counter()
    for r in read_table(spark, sf001, "log_records").select("shipper").collect():
        try:
            doc = json.loads(r["shipper"])
        except (TypeError, ValueError):
            continue
        if isinstance(doc, dict):
            want.update(set(leaves(doc)))
    got = {(r["path"], r["type"]): r["n_docs"] for r in logs.shipper_field_profile(spark, sf001).collect()}
    assert got == dict(want)
