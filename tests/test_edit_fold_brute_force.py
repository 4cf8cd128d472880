"""The edit fold against a sequential, one-edit-at-a-time replay of the same requests."""

import json

from strata.plans.movies import movie_edit_apply, movie_title_parse
from strata.session import read_table

FIELDS = ["title", "year", "genres", "tags"]


def typed(doc: dict) -> dict:
    out = {}
    for k in FIELDS:
        if k not in doc:
            continue
        v = doc[k]
        if k == "title":
            v = v if isinstance(v, str) else None
        elif k == "year":
            v = v if isinstance(v, int) and not isinstance(v, bool) else None
        else:
            v = v if isinstance(v, list) and all(isinstance(x, str) for x in v) else None
        out[k] = v
    return out


def replay(movies, edits):
    docs = {str(m["movie_id"]): ({"title": m["name"], "year": m["year"], "genres": m["genres"], "tags": None}, 1) for m in movies}
    for e in sorted(edits, key=lambda e: (e["edit_ts"], e["edit_id"])):
        target = str(e["movie_id"]) if e["movie_id"] is not None else f"new-{e['edit_id']}"
        op = e["op"]
        doc = None
        if e["doc"] is not None:
            try:
                doc = json.loads(e["doc"])
            except ValueError:
                doc = None
        if op in ("index", "create", "update") and not isinstance(doc, dict):
            continue
        present = target in docs
        if op == "index":
            fields = {k: None for k in FIELDS} | typed(doc)
            docs[target] = (fields, docs[target][1] + 1 if present else 1)
        elif op == "create" and not present:
            docs[target] = ({k: None for k in FIELDS} | typed(doc), 1)
        elif op == "update" and present:
            fields, version = docs[target]
            docs[target] = (fields | typed(doc), version + 1)
        elif op == "delete" and present:
            del docs[target]
    return {k: tuple(f[x] for x in FIELDS) + (v,) for k, (f, v) in docs.items()}


def test_edit_fold_equals_sequential_replay(spark, sf001):
    movies = movie_title_parse(spark, sf001).collect()
    edits = read_table(spark, sf001, "movie_edits").collect()
    want = replay(movies, edits)
    got = {r["id"]: (r["title"], r["year"], r["genres"], r["tags"], r["version"]) for r in movie_edit_apply(spark, sf001).collect()}
    assert got == want


def test_has_field_uses_the_replayed_snapshot(spark, sf001):
    from strata.plans.movies import search_has_field

    snapshot = replay(movie_title_parse(spark, sf001).collect(), read_table(spark, sf001, "movie_edits").collect())
    want = sorted(k for k, v in snapshot.items() if v[3])
    got = sorted(r["id"] for r in search_has_field(spark, sf001).collect())
    assert got == want
