"""Phrases whose words stand together more often than chance has it.

A phrase can only be frequent if the words and pairs in it are.  So one pass
over the texts counts the words, a second one pairs of frequent words, by their
hashes only, and the third one phrases of such pairs.  What a pass found is sent
to the next one's tasks as a bit filter of fixed size; when that fills up, more
phrases are counted, with the same result.

Within a task, phrases are counted in a trie over word numbers.  Its top level
has a node for each first word; a node holds the rest of its phrases in a hash
container, which bursts into one container for each next word when it grows.
When the trie is full, its largest subtrees leave it as sorted runs, and Spark
adds up the runs of all tasks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.bit_filter import FILTER_BITS, bit_filter
from strata.llm.elias_fano import EliasFano
from strata.llm.words import mix, pieces
from strata.operators.ranking import top_k_per_group
from strata.session import checkpoint_root

LONGEST = 5
#: Entries of a trie, of a container, and bytes of text looked at together.
FULL, BURST, WINDOW = 1_000_000, 20_000, 1 << 21
#: Keys of pairs have 32 bits; those that differ in the last ones only are counted together.
_RANGE_BITS = 22

_BREAK = b"\xff"  # never part of UTF-8
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 10)
_U = np.uint64
_RUN = "lang string, phrase string, n bigint"


def _word_hash(lang: str, word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word, seed=xxhash.xxh32_intdigest(lang))


def _pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * _U(0x9E3779B97F4A7C15) + second)


class PhraseTrie:
    """Counts phrases of words of one language, given as arrays of word numbers."""

    def __init__(self, lang: str, known: np.ndarray | None):
        self.lang, self.known = lang, known
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[bytes, int] = {_BREAK: 0}
        self.words, self.hashes = [_BREAK], [0]
        self.single = np.zeros(1, np.int64)
        self.nodes: dict[int, Counter | dict[bytes, Counter]] = defaultdict(Counter)
        self.sizes: Counter = Counter()

    @property
    def size(self) -> int:
        return len(self.numbers) + self.sizes.total()

    def number(self, words: list[bytes]) -> np.ndarray:
        """Numbers of words; breaks and words known to be rare have 0."""
        for word in set(words) - self.numbers.keys():
            h = _word_hash(self.lang, word)
            if self.known is not None and not self.known[h >> (64 - FILTER_BITS)]:
                self.numbers[word] = 0
                continue
            self.numbers[word] = len(self.words)
            self.words.append(word)
            self.hashes.append(h)
        return np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words))

    def add_words(self, numbers: np.ndarray) -> None:
        found = np.bincount(numbers, minlength=len(self.words))
        found[: len(self.single)] += self.single
        self.single = found

    def add_phrases(self, numbers: np.ndarray, starts: np.ndarray, n: int) -> None:
        """Count the ``n`` words from each of ``starts``."""
        starts = starts[np.argsort(numbers[starts], kind="stable")]
        first, raw = numbers[starts], numbers.tobytes()
        cuts = np.flatnonzero(np.diff(first)) + 1
        tails = [raw[4 * i + 4 : 4 * (i + n)] for i in starts.tolist()]
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(tails)]):
            if a < b:
                self._count(int(first[a]), tails[a:b])

    def _count(self, word: int, tails: list[bytes]) -> None:
        node = self.nodes[word]
        if isinstance(node, Counter):
            node.update(tails)
            self.sizes[word] = len(node)
            if len(node) > BURST:
                split = defaultdict(Counter)
                for tail, times in node.items():
                    split[tail[:4]][tail[4:]] = times
                self.nodes[word] = split
        else:
            for tail in tails:
                node[tail[:4]][tail[4:]] += 1
            self.sizes[word] = sum(map(len, node.values()))

    def spill(self, share: float) -> Iterator[pa.RecordBatch]:
        """Remove the largest subtrees, ``share`` of all entries at least, as one sorted run each batch."""
        target, gone, phrases = share * self.sizes.total(), 0, []
        for word, size in self.sizes.most_common():
            if gone >= target or not size:
                break
            node = self.nodes.pop(word)
            flat = node.items() if isinstance(node, Counter) else ((k + tail, n) for k, part in node.items() for tail, n in part.items())
            phrases += [(self.text(word, tail), n) for tail, n in flat]
            gone += self.sizes.pop(word)
            if len(phrases) > 100_000:
                yield self.run(phrases)
                phrases = []
        if phrases:
            yield self.run(phrases)

    def text(self, word: int, tail: bytes) -> bytes:
        return b" ".join([self.words[word], *map(self.words.__getitem__, memoryview(tail).cast("i"))])

    def run(self, phrases: list[tuple[bytes, int]]) -> pa.RecordBatch:
        phrases.sort()
        texts, counts = zip(*phrases)
        return pa.RecordBatch.from_arrays([pa.array([self.lang] * len(texts)), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], ["lang", "phrase", "n"])

    def all(self) -> Iterator[pa.RecordBatch]:
        """Everything that is left; the trie is empty then."""
        yield from self.spill(1.0)
        found = [(self.words[i], int(self.single[i])) for i in np.flatnonzero(self.single[1:]) + 1]
        for at in range(0, len(found), 100_000):
            yield self.run(found[at : at + 100_000])
        self.forget()


def _windows(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Words of plain texts, with breaks between pieces; a long text is cut at breaks."""
    whole, at = _BREAK.join(texts).translate(_PLAIN), 0
    while at < len(whole):
        end = at + WINDOW
        if end < len(whole):
            cut = whole.rfind(_BREAK, at, end)
            cut = cut if cut > at else whole.find(_BREAK, end)
            end = cut if cut >= 0 else len(whole)
        yield whole[at:end].replace(_BREAK, b" \xff ").split()
        at = end


def _numbered(batches: Iterator[pa.RecordBatch], words: np.ndarray | None) -> Iterator[tuple[dict[str, PhraseTrie], PhraseTrie, np.ndarray]]:
    """All tries of a task, and for each window of text its language's trie and the numbers of its words."""
    tries: dict[str, PhraseTrie] = {}
    for batch in pieces(batches, "text", WINDOW):
        by_lang = defaultdict(list)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            by_lang[lang].append(text or b"")
        for lang, texts in by_lang.items():
            trie = tries.setdefault(lang, PhraseTrie(lang, words))
            for found in _windows(texts):
                yield tries, trie, trie.number(found)


def _pairs_at(trie: PhraseTrie, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two words in a row may be frequent, and the hash of that pair."""
    at = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
    hashes = np.array(trie.hashes, _U)
    return at, _pair_hash(hashes[numbers[at]], hashes[numbers[at + 1]])


def _pair_counts(batches: Iterator[pa.RecordBatch], words: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count pairs by the leading half of their hashes; pairs that share it count together."""
    keys, counts = np.zeros(0, _U), np.zeros(0, np.int64)
    batch = lambda: pa.RecordBatch.from_arrays([pa.array((keys << _U(32)).view(np.int64)), pa.array(counts)], ["key", "n"])
    waiting = []
    for tries, trie, numbers in _numbered(batches, words):
        waiting.append(_pairs_at(trie, numbers)[1] >> _U(32))
        if sum(map(len, waiting)) > FULL:
            keys, counts = _merged(keys, counts, waiting)
            waiting = []
            if len(keys) > 4 * FULL:
                yield batch()
                keys, counts = keys[:0], counts[:0]
        if len(trie.numbers) > FULL:
            trie.forget()
    keys, counts = _merged(keys, counts, waiting)
    yield batch()


def _merged(keys: np.ndarray, counts: np.ndarray, more: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    new, times = np.unique(np.concatenate([keys[:0], *more]), return_counts=True)
    return _summed(np.concatenate([keys, new]), np.concatenate([counts, times]))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + keys.dtype.type(1)))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair counts as one row for each range of keys: ascending lists of the keys and of the running count, about two bytes a pair."""
    for batch in batches:
        keys = batch.column("key").to_numpy().view(_U) >> _U(32)
        ranges, keys = (keys >> _U(_RANGE_BITS)).astype(np.int32), (keys & _U((1 << _RANGE_BITS) - 1)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(ranges)) + 1
        parts = zip(np.split(keys, cuts), np.split(batch.column("n").to_numpy(), cuts)) if len(keys) else []
        rows = [EliasFano.of(k).to_bytes() + EliasFano.of(np.cumsum(n)).to_bytes() for k, n in parts]
        yield pa.RecordBatch.from_arrays([pa.array(ranges[np.concatenate([[0], cuts])] if rows else ranges), pa.array(rows, pa.binary())], ["range", "pairs"])


def _frequent(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Keys of one range that all tasks together counted ``least`` times."""
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    start = 0
    for batch in batches:
        waiting = [(keys, counts)]
        for row in batch.column("pairs"):
            data = row.as_buffer()
            found, at = EliasFano.read(data, 0)
            waiting.append((found.values(), np.diff(EliasFano.read(data, at)[0].values(), prepend=0)))
        keys, counts = _summed(*map(np.concatenate, zip(*waiting)))
        start = batch.column("range")[0].as_py() << _RANGE_BITS
    keys = (keys[counts >= least] + start).astype(_U) << _U(32)
    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["key"])


def _frequent_pairs(texts: DataFrame, words: np.ndarray, least: int) -> DataFrame:
    """``key`` of the pairs of known words that occur ``least`` times."""

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _frequent(batches, least)

    counted = texts.mapInArrow(lambda b: _packed(_pair_counts(b, words)), "range int, pairs binary")
    return counted.groupBy("range").applyInArrow(frequent, "key bigint")


def _runs(batches: Iterator[pa.RecordBatch], words: np.ndarray | None, pairs: np.ndarray | None, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of single words; or, given filters of frequent words and pairs, of phrases."""
    tries: dict[str, PhraseTrie] = {}
    for tries, trie, numbers in _numbered(batches, words):
        if pairs is None:
            trie.add_words(numbers)
        else:
            at, hashes = _pairs_at(trie, numbers)
            joined = np.zeros(len(numbers), bool)
            joined[at] = pairs[(hashes >> _U(64 - FILTER_BITS)).astype(np.int64)]
            run = joined
            for n in range(2, longest + 1):
                trie.add_phrases(numbers, np.flatnonzero(run), n)
                run = run[:-1] & joined[n - 1 :]
        if sum(t.size for t in tries.values()) > FULL:
            fullest = max(tries.values(), key=lambda t: t.size)
            # Once the words themselves take the room, they are given up too.
            yield from fullest.all() if len(fullest.numbers) > FULL // 4 else fullest.spill(0.5)
    for trie in tries.values():
        yield from trie.all()


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of words, as the filter of the next pass looks them up."""
    for batch in batches:
        keys = [_word_hash(lang, word.encode()) for lang, word in zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist())]
        yield pa.RecordBatch.from_arrays([pa.array(np.array(keys, _U).view(np.int64))], ["key"])


def count_phrases(texts: DataFrame, least: int, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, n)`` of all phrases of one to ``longest`` words with ``n >= least``; and ``(lang, n_words)``, all words of a language.

    ``texts`` has the columns ``lang`` and ``text``.
    """
    texts = texts.select("lang", "text")
    checkpoint_root(texts.sparkSession)
    enough, total = F.col("n") >= least, F.sum("n").alias("n")
    every_word = texts.mapInArrow(lambda b: _runs(b, None, None, longest), _RUN).groupBy("lang", "phrase").agg(total).checkpoint()
    single = every_word.where(enough)
    words = bit_filter(single.select("lang", "phrase").mapInArrow(_hashed, "key bigint"))
    pairs = bit_filter(_frequent_pairs(texts, words, least))
    phrases = texts.mapInArrow(lambda b: _runs(b, words, pairs, longest), _RUN).groupBy("lang", "phrase").agg(total)
    return single.unionByName(phrases.where(enough)).checkpoint(), every_word.groupBy("lang").agg(F.sum("n").alias("n_words"))


def collocations(docs: DataFrame, least: int, top: int, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of two to five words of each language, by how far they exceed chance.

    A-Z count as a-z.  Words are what spaces and tabs separate; a phrase does not
    reach over punctuation or a line end.  A phrase that occurs ``a`` times, at
    least ``least``, is cut in two parts, which occur ``l`` and ``r`` times among the
    language's ``n`` words: ``score = floor(1000 a n / (l r))`` of the cut where that
    is lowest, the first one of equals.  Phrases that only occur within one
    longer phrase are left out.

    Rows without a language form the language ``und``; null and empty texts have
    no words; repeated rows count each time; other columns are ignored.
    Returns ``lang, rank, phrase, a, l, r, n, score``.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts, totals = count_phrases(texts, least)
    phrases = counts.withColumnRenamed("n", "a").withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)

    # Occurrences of a longer phrase never outnumber those of a part, so one word more is enough to compare.
    size = F.size("words")
    inner = F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))
    covered = phrases.where(size > 2).select("lang", "a", F.explode(inner).alias("part")).select("lang", F.array_join("part", " ").alias("phrase"), "a").distinct()

    part = lambda first, length: F.array_join(F.slice("words", first, length), " ")
    cuts = phrases.join(covered, ["lang", "phrase", "a"], "left_anti").withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, size).alias("right"))
    known = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    met = cuts.join(known("left", "l"), ["lang", "left"]).join(known("right", "r"), ["lang", "right"]).join(totals, "lang")
    # Decimals of 38 digits hold the products exactly.
    score = F.expr("(cast(1000 as decimal(4,0)) * cast(a as decimal(16,0)) * cast(n_words as decimal(16,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    best = met.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r", "n_words")).alias("cut"))
    ranked = best.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("cut.n_words").alias("n"), "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return top_k_per_group(ranked, ["lang"], order, top).select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
