"""Collocations against a plain count of every phrase, on made-up texts with odd rows."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest

from strata.llm import phrases
from strata.llm.phrases import collocations

ODD = [None, "", " \t", "...", "One two.three\x0bfour", "one  two\tONE two one two", "É é É É é É", "a\x00b c\x1fd a\x00b c\x1fd"]


def texts():
    pick, out = random.Random(7), list(ODD)
    words = ["sun", "Moon", "star", "sky", "rain", "snow", "new york city"]
    for i in range(120):
        out.append("".join(pick.choice(words) + pick.choice([" ", " ", " ", " ", "  ", "\t", ", ", "\n"]) for _ in range(i % 40)))
    return [*out, out[-1], "sun moon " * 30_000]


def count(text, longest=5):
    """Every phrase of a text, with repeats."""
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
        words = re.findall(r"[^ \t]+", piece)
        for n in range(1, longest + 1):
            yield from (tuple(words[i : i + n]) for i in range(len(words) - n + 1))


def expected(rows, least, top):
    found = {}
    for lang, text in rows:
        found.setdefault(lang or "und", Counter()).update(count(text))
    for lang, f in found.items():
        n, ranked = sum(c for p, c in f.items() if len(p) == 1), []
        frequent = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        for p, a in frequent.items():
            if any(c >= a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) for q, c in frequent.items()):
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]], n))
        for rank, (score, a, p, left, right, n) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, p.decode(), -a, left, right, n, -score


@pytest.mark.parametrize("least, top", [(1, 50), (6, 1000)])
def test_collocations_equal_a_plain_count(spark, least, top):
    rows = [([None, "und", "en", "de"][i % 4 if i < 128 else 2], t) for i, t in enumerate(texts())]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, score int").repartition(3)
    assert sorted(map(tuple, collocations(docs, least, top).collect())) == sorted(expected(rows, least, top))


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string"), 1, 5).count() == 0


def test_a_small_trie_bursts_and_spills_without_loss(monkeypatch):
    """The runs that leave a trie add up to the same counts, whatever its size."""
    for name, value in {"FULL": 300, "BURST": 5, "WINDOW": 200}.items():
        monkeypatch.setattr(phrases, name, value)
    everything = np.ones(1 << phrases.FILTER_BITS, bool)
    rows = texts()[:100]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(rows), "text": rows})
    found, runs = Counter(), 0
    for words, pairs in [(None, None), (everything, everything)]:
        for run in phrases._runs(iter([batch]), words, pairs, 5):
            runs += 1
            texts_of_run = run.column("phrase").to_pylist()
            assert texts_of_run == sorted(texts_of_run, key=str.encode)
            for phrase, n in zip(texts_of_run, run.column("n").to_pylist()):
                found[phrase] += n
    want = Counter(" ".join(p) for t in rows for p in count(t))
    assert found == want and runs > 12


def test_pairs_are_counted_by_their_hashes(monkeypatch):
    monkeypatch.setattr(phrases, "FULL", 50)
    rows = texts()[:100]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(rows), "text": rows})
    found = Counter()
    for part in phrases._pair_counts(iter([batch]), np.ones(1 << phrases.FILTER_BITS, bool)):
        for key, n in zip(part.column("key").to_pylist(), part.column("n").to_pylist()):
            found[key] += n
    want = Counter(p for t in rows for p in count(t) if len(p) == 2)
    assert sorted(found.values()) == sorted(want.values())


def test_pairs_travel_in_few_bytes():
    """Runs of several tasks add up to the frequent pairs, and take far less than a row for each pair."""
    rng = np.random.default_rng(1)
    total, packed, size = Counter(), [], 0
    for _ in range(3):
        keys, counts = np.unique(rng.integers(0, 1 << 32, 300_000, np.uint64) >> np.uint64(13) << np.uint64(13), return_counts=True)
        total.update(dict(zip(keys.tolist(), counts.tolist())))
        batch = pa.RecordBatch.from_arrays([pa.array((keys << np.uint64(32)).view(np.int64)), pa.array(counts)], ["key", "n"])
        packed += phrases._packed(iter([batch, batch.slice(0, 0)]))
        size += len(keys)
    table = pa.Table.from_batches(packed)
    assert sum(map(len, table.column("pairs").to_pylist())) < 3 * size
    found = []
    for part in set(table.column("range").to_pylist()):
        rows = table.filter(pa.compute.equal(table.column("range"), part))
        for keys in phrases._frequent(iter(rows.to_batches()), 4):
            found += (keys.column("key").to_numpy().view(np.uint64) >> np.uint64(32)).tolist()
    assert sorted(found) == sorted(k for k, n in total.items() if n >= 4) and found
