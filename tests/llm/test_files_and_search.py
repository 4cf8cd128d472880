"""Archives, token files, url rules and vector search: exact round trips and brute force on made-up rows."""

import glob
import hashlib
import os
import random
import shutil
import zlib

import numpy as np
import pytest

from strata.llm import word_memory
from strata.llm.components import connected_components
from strata.llm.elias_fano import EliasFano
from strata.llm.token_files import WordTokens, read_token_index, word_encoder, word_splitter, write_tokens
from strata.llm.url_rules import apply_url_rules
from strata.llm.vector_search import search
from strata.llm.warc import Archive, read_captures, write_archive


@pytest.mark.parametrize("values", [[], [0], [7], [0, 0, 0], [0, 1, 2, 3], [5, 5, 1000, 10**12], list(range(0, 30_000, 7))])
def test_elias_fano_round_trip(values):
    whole = b"xx" + EliasFano.of(np.array(values, np.int64)).to_bytes()
    read, end = EliasFano.read(memoryview(whole), 2)
    assert end == len(whole) and read.values().tolist() == values
    assert [read.select(i) for i in range(0, len(values), 97)] == values[::97]


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    rows = [(9, "It's RAINING  cats\nand dogs"), (2, None), (4, ""), (7, "naïve <|endoftext|> 12 x"), (None, "no id"), (3, "word " * 20_000), (9, "again")]
    write_tokens(spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, id int"), scratch + "/t", definition, 2)
    got = {(r.id, r.n_tokens): r for r in read_token_index(spark, scratch + "/t").collect()}
    want = {(i, len(ids)): ids for i, t in rows for ids in [[*Tokenizer.from_str(definition).encode(t or "", add_special_tokens=False).ids, 2]]}
    assert {k: r.ids_crc32 for k, r in got.items()} == {k: zlib.crc32(np.array(v, "<u4")) for k, v in want.items()}
    at = 0
    for r in sorted(got.values(), key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    assert [r.id for r in sorted(got.values(), key=lambda r: r.start)] == [None, 2, 3, 4, 7, 9, 9]


def test_archive_round_trip(spark, scratch):
    page = "<p>" + "é\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(3, "http://b.example.com/x?q=1", page), (1, "https://a.example.com/", page), (2, None, None), (5, "http://b.example.com/x?q=1", "short"), (6, "http://c.org", "short"), (None, "http://d.org/", page)]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch + "/w")
    got = {r.page_id: r for r in read_captures(spark, scratch + "/w").collect()}
    assert len(got) == len(rows)
    for i, _, html in rows:
        whole = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(whole), hashlib.sha256(whole).hexdigest())
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if r.record_type == "revisit"} == {3: ("revisit", 1)}
    archive = Archive(spark, scratch + "/w")
    assert sorted(c["page_id"] for c in archive.find("http://b.example.com/x?q=1")) == [3, 5]
    assert archive.payload(archive.find("https://a.example.com/")[0]) == page.encode()
    assert archive.find("http://nowhere.net/") == []


def test_url_rules_equal_a_scan(spark):
    pick = random.Random(3)
    hosts = ["org", "example.org", "www.example.org", "a.b.example.org", "notexample.org", "com", "x.com", "example.org.com"]
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("b.example.org", "", "block"), ("www.example.org", "/", "allow"), ("com", "/a/bb", "block"), ("x.com", "/a", "allow"), ("x.com", "/a", "block"), (None, "/", "block")]
    urls = [f"http://{pick.choice(hosts)}{pick.choice(['', '/', '/es/1', '/a/bb?x', '/a#y', '?/es/'])}" for _ in range(300)] + [None, "", "no scheme", "HTTP://X.COM/a", "ftp://"]

    def judge(url):
        host, path = "", ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
            host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, max(fits)[3], max(fits)[2]) if fits else (host, path, None, "allow")

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = apply_url_rules(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert {r.page_id: tuple(r)[1:] for r in got.collect()} == {i: judge(u) for i, u in enumerate(urls)}


def test_vector_search_equals_all_products(spark):
    pick = np.random.default_rng(1)
    vectors = pick.integers(-50, 50, (400, 12)).tolist()
    vectors[7] = vectors[8] = vectors[9]  # ties
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None]), (None, [1]), (902, []), (903, [10**15] * 12)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = search(df, df.where("vec_id % 50 = 7"), 5).collect()
    usable = {i: np.array(v + [0] * (12 - len(v)), object) for i, v in rows if i is not None and v is not None and None not in v}
    for q in range(7, 400, 50):
        want = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == [(i, -s) for s, i in want]
    assert search(df, df.limit(0)).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 200), (200, 150), (7, 7), (None, 3), (60, 61)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 200: 100, 150: 100, 61: 60}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_token_files_are_in_order_beyond_five_digits(spark, scratch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    docs = spark.createDataFrame([(i, "word " * i) for i in range(40)], "doc_id long, text string")
    write_tokens(docs, scratch + "/few", definition, 2)
    os.makedirs(scratch + "/many")
    for path in glob.glob(scratch + "/few/part-*"):
        number, rest = os.path.basename(path)[5:].split("-", 1)
        shutil.copy(path, f"{scratch}/many/part-{int(number) + 99_997:05d}-{rest}")
    found = sorted(map(tuple, read_token_index(spark, scratch + "/many").collect()))
    assert found == sorted(map(tuple, read_token_index(spark, scratch + "/few").collect()))
    at = 0
    for _, start, n_tokens, _ in found:
        assert start == at
        at += n_tokens


def test_words_are_encoded_together():
    """The words are made up for the test; one of them is the character that parts the others."""
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = Tokenizer.from_str(file.read())
    encoder = WordTokens(tokenizer)
    plain, calls = encoder._encode, []
    encoder._encode = lambda texts: calls.append(len(texts)) or plain(texts)
    words = [f"Wörd{i}, it's".split()[i % 2] + "!" * (i % 3) for i in range(1200)]
    for extra, most in (([], 3), ([encoder.between.strip()], 603)):
        calls.clear()
        ids, sizes = encoder([w.encode() for w in words + extra])
        want = [tokenizer.encode(w, add_special_tokens=False).ids for w in words + extra]
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == want and sum(calls) <= most


def test_words_that_differ_in_case_or_a_sign_are_encoded_once(monkeypatch):
    """Texts are made up for the test, with the names of special tokens and accents that join in lower case only."""
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    split = word_splitter(definition)
    assert set(split("Word word, WORD. word!\nword")) == {b"word", b",", b".", b"!"}
    assert word_splitter(definition.replace("Lowercase", "NFKC"))("Word, a") == [b"Word,", b"a"]
    texts = ["Été, it's. x.. X., y .", "H\u0331. A", "<|EndOfText|> A.", "a <|endoftext|>. B!", "", None, "A\xa0B.\x1c ²! “Q.”", "word " * 30]
    tokenizer = Tokenizer.from_str(definition)
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    for window in (word_memory.WINDOW, 7):
        monkeypatch.setattr(word_memory, "WINDOW", window)
        word_encoder.cache_clear()
        ids, starts = word_encoder(definition, 2)[0].encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])] == want
