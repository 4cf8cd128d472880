"""Operators on documents against brute force, on small made-up rows with odd cases."""

import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from strata.llm.decontamination import find_benchmark_passages
from strata.llm.language_id import identify_language
from strata.llm.language_model import score_texts
from strata.llm.line_dedup import drop_recurring_lines
from strata.llm.near_dedup import near_duplicates
from strata.llm.sentence_pieces import PieceSearch, encode_pieces

WORDS = "sun moon star sky rain Wind snow ice fire Éa sand rock 7 river lake hill".split()


def prose(seed, n, words=WORDS):
    pick = random.Random(seed)
    return " ".join(pick.choice(words) for _ in range(n))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: copies, near copies, blanks, a very long one, a repeated row, a row without an id."""
    base = prose(1, 300)
    changed = base.split()
    changed[150] = "other"
    rows = [(i, prose(100 + i, 60)) for i in range(20)]
    rows += [(30, base), (31, base.upper()), (32, " ".join(changed)), (33, prose(5, 30_000)), (34, None), (35, ""), (36, " \n\t"), (37, "one two"), (38, "ONE two"), (39, "12 34!")]
    rows += [(5, rows[5][1]), (None, base)]
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, id int, node string")


def test_near_duplicates_equal_all_pairs(documents):
    sets, names = {}, set()
    for r in documents.where("doc_id is not null").collect():
        w = re.findall(r"[^\t-\r ]+", lower(r.text))
        names.add(r.doc_id)
        sets[r.doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in names}
    for _ in names:
        for a in names:
            for b in names:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if component[32] == 30:
            break
    got = near_duplicates(documents).collect()
    assert len(got) == documents.count()
    for r in got:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), component[r.doc_id], component[r.doc_id] == r.doc_id)
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]


def test_near_duplicates_in_a_large_group(spark):
    """Made-up copies with one to forty changed words each: a chain of links that no single pivot sees."""
    base, rows = prose(1, 400), []
    for i in range(150):
        words, pick = base.split(), random.Random(i)
        for k in pick.sample(range(400), 1 + i % 14):
            words[k] = f"w{i}"
        rows.append((i, " ".join(words)))
    sets = [{tuple(w[i : i + 5]) for i in range(396)} for w in (t.split() for _, t in rows)]
    root = list(range(150))
    changed = True
    while changed:
        changed = False
        for a in range(150):
            for b in range(a):
                if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(enumerate(root))


def test_benchmark_windows_equal_a_scan(spark, documents):
    passage = prose(7, 40)
    items = [("a", passage), ("b", passage), ("c", "one-two"), ("d", None), ("e", "?!"), (None, prose(103, 12)), ("f", prose(1, 300)[50:120])]
    docs = documents.select("doc_id", "text", "node").unionByName(spark.createDataFrame([(50, f"x {passage[20:]} y ONE, two z"), (51, passage)], "doc_id long, text string").withColumn("node", F.lit("z")))
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = {}
    for name, text in items:
        w = cut(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(name or "")
    want = []
    for r in docs.collect():
        w, hit, names = cut(r.text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    names |= found
        want.append((r.doc_id, len(w), len(hit), sorted(names)))
    got = find_benchmark_passages(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    key = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted(((r.doc_id, r.n_words, sum(s.past - s.first for s in r.spans), r.items) for r in got), key=key) == sorted(want, key=key)
    assert any(x[2] for x in want)


def test_no_benchmark_hits_nothing(spark, documents):
    empty = spark.createDataFrame([], "item_id string, text string")
    assert find_benchmark_passages(documents, empty).where("size(spans) > 0 or size(items) > 0").count() == 0


def test_languages_of_held_out_texts(spark):
    """Two made-up languages that share a few words."""
    one, two = "the house and tree over ring sing thing".split(), "der haus und baum über schlag singt ring".split()
    train = spark.createDataFrame([(prose(i, 40, w), n) for i in range(30) for w, n in ((one, "en"), (two, "de"))] + [(None, "en"), ("x", None)], "text string, lang string")
    tests = [(i, prose(900 + i, 15, one if i % 2 else two)) for i in range(40)] + [(98, None), (99, "12 ?!"), (97, "")]
    got = {r.doc_id: r for r in identify_language(spark.createDataFrame(tests, "doc_id long, text string"), train).collect()}
    assert all(got[i].lang_pred == ("en" if i % 2 else "de") and got[i].score > 0.9 for i in range(40))
    assert {(got[i].lang_pred, got[i].score) for i in (97, 98, 99)} == {("und", 0.0)}
    nothing = identify_language(spark.createDataFrame(tests, "doc_id long, text string"), train.limit(0))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_model_scores(documents):
    """Word counts are exact, and the model beats word frequencies on texts whose order it can learn."""
    from collections import Counter
    from math import log10

    rows = [(r.doc_id, re.findall(r"[^\t-\r ]+", lower(r.text)) + [None]) for r in documents.collect()]
    learned = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 != 2
    counts = Counter(w for i, ws in rows if learned(i) for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((i is None, i or 0, len(ws), sum(counts[w] > 0 for w in ws), total, round(sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in ws), 3)) for i, ws in rows)
    learn = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2, F.lit(False))
    got = score_texts(documents, learn).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in got) == want
    assert all(r.score < 0 for r in got)


def test_model_learns_order(spark):
    phrases = ["red apple falls down", "blue whale swims away", "old clock ticks on"]
    docs = spark.createDataFrame([(i, " ".join(random.Random(i).choice(phrases) for _ in range(30))) for i in range(60)], "doc_id long, text string")
    got = score_texts(docs, F.col("doc_id") < 50).where("doc_id >= 50").collect()
    assert all(r.score > 0.7 * r.base_score for r in got)


def test_recurring_lines(spark):
    long = "Subscribe to our letter, dear reader {}, and get the best stories of the week by mail every single morning"
    rows = [
        (1, f"first text of its own kind\n{long.format('Ann')}\nshort line\nPage 3 of 9 in all"),
        (2, f"{long.format('Bob')}\nsecond text that stands alone here\nshort line\nPage 4 of 9 in all"),
        (3, "first text of its own kind"), (4, "twice in one text only\ntwice in one text only"), (5, None), (6, ""), (None, "first text of its own kind"),
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, lines int")
    got = {r.doc_id: (r.text, r.dropped) for r in drop_recurring_lines(docs, count_col="dropped").collect()}
    want = dict(rows)
    assert got == {1: (want[1], 0), 2: ("second text that stands alone here\nshort line", 2), 3: ("", 1), 4: (want[4], 0), 5: (None, 0), 6: ("", 0), None: (want[None], 0)}
    assert drop_recurring_lines(docs).columns == docs.columns
    spared = {r.doc_id: r.text for r in drop_recurring_lines(docs, spare_copies=True).collect()}
    assert spared == {i: t for i, (t, _) in got.items()}  # half of the lines of 2 and all of 3 recur, but neither is a copy


def test_only_copies_of_one_document_keep_recurring_lines(spark):
    notice = "all of this may be read by anyone"
    body = [prose(60 + i, 12) for i in range(10)]
    page = f"{notice}\nsomething short of its own here\n{notice}"
    rows = [(1, f"{notice}\n{prose(80, 30)}"), (2, "\n".join([*body, notice])), (3, "\n".join([*body[:9], "one line was changed", notice])), (4, page), (5, "\n".join(body[:3]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs, spare_copies=True).collect()}
    assert got == {1: rows[0][1], 2: "\n".join(body), 3: "\n".join([*body[:9], "one line was changed"]), 4: "something short of its own here", 5: ""}


def test_passages_of_more_than_fifty_words_recur(spark):
    """Lines of different lengths around the same made-up passage lose it, but none of their own words."""
    own = lambda i, n: " ".join(f"w{chr(97 + i)}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(n))
    passages = [prose(40 + i, 51, [w for w in WORDS if w != "7"]) for i in range(12)]
    rows = [(i, f"{own(i, 3 + i)} {p} {own(i, 9)}") for i, p in enumerate(passages)]
    rows += [(100 + i, f"line {i}\n{own(12 + i, 40 - 3 * i)} {p} {own(12 + i, 2 * i)}") for i, p in enumerate(passages)]
    rows += [(200, own(25, 120))]
    got = {r.doc_id: r for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), count_col="dropped").collect()}
    assert {i: r.dropped for i, r in got.items()} == {i: int(100 <= i < 200) for i, _ in rows}
    for i, text in rows:
        mine = lambda t: [w for w in t.split() if w not in WORDS]
        assert mine(got[i].text) == mine(text)
        if 100 <= i < 200:
            assert len(got[i].text.split()) - len(mine(text)) <= 31


def test_shared_passages_are_cut_like_by_hand(spark):
    """Made-up texts of one line each: every run of tokens that recurs is in an earlier text, and all other words stay in order."""
    pick, rows = random.Random(8), []
    passages = [[f"p{k}x{chr(97 + pick.randrange(26))}{chr(97 + j % 26)}".replace(str(k), chr(97 + k)) for j in range(60 + 30 * k)] for k in range(4)]
    for i in range(40):
        words = []
        for part in range(pick.randrange(1, 5)):
            words += [f"o{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + part)}{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(pick.randrange(60))]
            words += pick.choice(passages) if pick.random() < 0.6 else []
        rows.append((i, " ".join(words)))
    seen = set()
    got = {r.doc_id: r.text.split() for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        words = text.split()
        recurs = [False] * len(words)
        runs = {tuple(words[k : k + 20]): k for k in range(len(words) - 19)}
        for k in range(len(words) - 19):
            if tuple(words[k : k + 20]) in seen:
                recurs[k : k + 20] = [True] * 20
        seen |= runs.keys()
        kept, at = got[i], 0
        for word, again in zip(words, recurs):
            if at < len(kept) and kept[at] == word:
                at += 1
            else:
                assert again, (i, word)
        assert at == len(kept)
        # Less than a window stays at either end of each passage.
        assert len(kept) <= recurs.count(False) + 2 * 15 * 4


def test_short_lines_recur_in_several_documents(spark):
    """A short line goes once five documents hold it; repeats in one document and other numbers do not count."""
    rows = [(i, f"own{i}\nRead more.\n\npage {i}\n  Read  more. ") for i in range(5)] + [(i, f"Go on.\nGo on.\nitem {i}") for i in range(10, 14)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: t if i in (0, 10, 11, 12, 13) else f"own{i}\n\npage {i}" for i, t in rows}


def test_pieces_equal_the_library(documents, spark):
    import os

    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    odd = ["  two  spaces\n\n and   three ", " ", "中文 🙂 é", "a" * 60, "x\ty", "   中"]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    library = SentencePieceProcessor(model_file=model)
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    got = encode_pieces(docs, model).collect()
    assert len(got) == docs.count()
    assert all(r.pieces == library.encode(text[r.doc_id]) and r.decoded == text[r.doc_id] for r in got)


def test_piece_tables_leave_the_workers_with_their_job(documents, spark):
    import os

    def left(batches):
        import gc

        import pyarrow as pa

        for batch in batches:
            found = sum(type(x).__name__ == "PieceSearch" for x in gc.get_objects())
            yield pa.RecordBatch.from_pydict({"n": pa.array([found] * batch.num_rows, pa.int64())})

    encode_pieces(documents, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    assert {r.n for r in spark.range(0, 8, 1, 8).mapInArrow(left, "n long").collect()} == {0}


def test_probability_pieces_equal_all_segmentations():
    """Made-up vocabulary of probabilities: the search must find the best of all ways to cut a word."""
    pieces = ["▁", "a", "b", "c", "ab", "bc", "abc", "▁a", "▁ab", "ca", "cab"]
    scores = [-3.0, -2.0, -2.5, -2.2, -3.1, -3.3, -4.0, -2.9, -4.2, -3.0, -5.5]
    value = dict(zip(pieces, scores))

    def best(word):
        return max((value[word[:k]] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in value), default=float("-inf")) if word else 0.0

    search = PieceSearch(pieces, scores, list(range(100, 356)), merges=False)
    words = [" " + "".join(random.Random(i).choices("abc", k=1 + i % 9)) for i in range(60)]
    for word, ids in zip(words, search.encode_words(words)):
        assert "".join(pieces[i] for i in ids) == "▁" + word[1:]
        assert sum(scores[i] for i in ids) == pytest.approx(best("▁" + word[1:]))
