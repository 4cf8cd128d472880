"""Packing of documents: every capacity holds, nothing is lost, and few sequences are used."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from strata.llm.packing import Capacity, fill_bins, pack_documents


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def packed(spark, definition, rows, capacity):
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, id string").repartition(3)
    found = defaultdict(list)
    for r in pack_documents(docs, definition, 1, capacity).collect():
        found[r.sequence_id].append(r)
    assert sorted(found) == list(range(len(found)))
    return found


def test_pieces_hold_every_token_once(spark, definition):
    from tokenizers import Tokenizer

    pick = random.Random(4)
    texts = [None, "", " \n", "naïve <|endoftext|> 12 x", "word " * 500, *(" ".join(pick.choices(["sun", "moon", "Rain", "ice"], k=pick.randrange(1, 90))) for _ in range(80))]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(7, texts[7], 1, "x"), (None, "no id", 1, "x")]
    sequences = packed(spark, definition, rows, Capacity(64))
    encode = Tokenizer.from_str(definition).encode
    want = []
    for i, text, *_ in rows:
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        want += [(i is None, i, k, 64 * k, len(ids[64 * k :][:64]), zlib.crc32(np.array(ids[64 * k :][:64], "<u4"))) for k in range(-(-len(ids) // 64))]
    got = [(r.id is None, r.id, r.piece, r.start, r.length, r.ids_crc32) for s in sequences.values() for r in s]
    key = lambda x: (x[0], x[1] or 0, *x[2:])
    assert sorted(got, key=key) == sorted(want, key=key)
    for s in sequences.values():
        at = 0
        for r in sorted(s, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert len(sequences) <= 1.02 * sum(x[4] for x in want) / 64 + 1


def test_every_capacity_binds(spark, definition):
    rows = [(i, "sun " * (i % 25), 1, "x") for i in range(200)]
    for s in packed(spark, definition, rows, Capacity(40, documents=3, attention=700)).values():
        assert len(s) <= 3 and sum(r.length for r in s) <= 40 and sum(r.length**2 for r in s) <= 700


def test_no_documents(spark, definition):
    assert packed(spark, definition, [], Capacity(64)) == {}


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_fillings_use_each_piece_once(rule):
    for seed in range(5):
        counts = np.bincount(np.random.default_rng(seed).integers(1, 101, 3000), minlength=101)
        used, bins = np.zeros(101, int), 0
        for times, filling in fill_bins(counts, Capacity(100, documents=8), rule):
            assert sum(length * n for length, n in filling) <= 100 and sum(n for _, n in filling) <= 8
            bins += times
            for length, n in filling:
                used[length] += times * n
        assert (used == counts).all()
        assert bins <= 1.03 * (counts @ np.arange(101)) / 100 + 1


def test_a_piece_beyond_a_capacity_is_an_error():
    with pytest.raises(ValueError):
        list(fill_bins(np.bincount([50]), Capacity(100, attention=100)))
