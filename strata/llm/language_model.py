"""A hashed maximum-entropy language model that scores whole texts.

The model gives each token a class first and then the token within the class.
The most frequent words are classes of their own, all others share classes by
their last two bytes.  The class follows a softmax over the weights of four
features of the context: a constant, the word before (bigram), the word before
that (skip) and both together (trigram), each hashed into one table of weights.
Within a class, words follow their smoothed counts, which is the maximum-entropy
solution when counts are all that is known.

Counts of words and of class sequences come from every training text.  The
weights are fitted by gradient updates that Spark computes over all contexts in
parallel.  Texts are scored in batches, with one softmax for each context that
occurs in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import hashed_words, mix, pieces, signed
from strata.session import checkpoint_root

SINGLE, CLASSES = 64, 128
#: Weight rows, and gradient updates with their step.
ROWS, UPDATES, STEP = 1 << 13, 12, 0.4
FIT_TASKS = 12
#: Words with at least this share of all tokens are looked up in every task; there are at most as many.
FREQUENT = 1 << 20
BATCH = 1 << 24
END = np.uint64(0x656E64)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and last bytes of the words and the end of every text, and where each text starts."""
    words, tails, starts = hashed_words(texts)
    return np.insert(words, starts[1:], END), np.insert(tails, starts[1:], 0), starts + np.arange(len(starts))


def _classes(tails: np.ndarray) -> np.ndarray:
    return (SINGLE + mix(tails) % np.uint64(CLASSES - SINGLE)).astype(np.int32)


def _features(context: np.ndarray) -> np.ndarray:
    """Weight rows of contexts, which number the two classes before a token."""
    before, skip = context % CLASSES, context // CLASSES
    kinds = [np.zeros_like(context), before + 1_000, skip + 2_000, context + 3_000]
    return np.stack([(mix(k) % np.uint64(ROWS)).astype(np.int64) for k in kinds], axis=1)


def _log_chances(weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    logits = weights[_features(context)].sum(axis=1)
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in pieces(batches, "text", BATCH):
        words, tails, _ = _tokens(part.column("text"))
        found, first, n = np.unique(words, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([signed(found), pa.array(tails[first].astype(np.int32)), pa.array(n.astype(np.int64))], ["word", "tail", "n"])


class _Vocabulary:
    """Counts of the frequent words, and the class of every word; its size is bounded."""

    def __init__(self, frequent, single: list[int], classes, total: int, distinct: int):
        words = frequent["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        self.words, self.counts = words[order], frequent["n"].to_numpy()[order]
        self.single = np.full(len(words) + 1, -1, np.int32)
        self.single[np.searchsorted(self.words, np.array(single, np.int64).view(np.uint64))] = np.arange(len(single))
        self.single[-1] = -1
        self.total, self.distinct = total, distinct
        # Smoothing gives each word of a class one more occurrence, and one to all unknown words together.
        self.mass = np.ones(CLASSES)
        self.mass[SINGLE:] += np.bincount(_classes(classes["tail"].to_numpy()) - SINGLE, weights=classes["n"] + classes["kinds"], minlength=CLASSES - SINGLE)

    def look_up(self, words: np.ndarray, tails: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1: not frequent) and class of words."""
        at = np.searchsorted(self.words, words)
        hit = at < len(self.words)
        hit[hit] = self.words[at[hit]] == words[hit]
        count = np.full(len(words), -1, np.int64)
        count[hit] = self.counts[at[hit]]
        single = self.single[np.where(hit, at, -1)]
        return count, np.where(single >= 0, single, _classes(tails))


def _sequence(texts: pa.Array, vocabulary: _Vocabulary):
    words, tails, starts = _tokens(texts)
    found, first, back = np.unique(words, return_index=True, return_inverse=True)
    count, kind = vocabulary.look_up(found, tails[first])
    kinds = kind[back]
    end = vocabulary.look_up(np.array([END]), np.zeros(1, np.uint16))[1][0]
    before = np.concatenate([[end], kinds[:-1]]).astype(np.int64)
    skip = np.concatenate([[end, end], kinds[:-2]])[: len(kinds)].astype(np.int64)
    skip[starts[:-1]] = end
    second = starts[:-1] + 1
    skip[second[second < starts[1:]]] = end
    return starts, found, back, count[back], kinds, skip * CLASSES + before


def _count_contexts(batches: Iterator[pa.RecordBatch], vocabulary: _Vocabulary) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES**3, np.int64)
    for part in pieces(batches, "text", BATCH):
        *_, kinds, context = _sequence(part.column("text"), vocabulary)
        total += np.bincount(context * CLASSES + kinds, minlength=CLASSES**3)
    cells = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array((cells // CLASSES).astype(np.int32)), pa.array((cells % CLASSES).astype(np.int32)), pa.array(total[cells])], ["context", "kind", "n"])


def _gradient(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Observed less expected counts, and expected ones, summed by weight row."""
    for part in batches:
        context = part.column("context").to_numpy().astype(np.int64)
        seen = part.column("seen")
        rows = np.repeat(np.arange(len(context)), np.diff(seen.offsets.to_numpy()))
        cells = seen.flatten()
        counts = np.zeros((len(context), CLASSES))
        counts[rows, cells.field("kind").to_numpy()] = cells.field("n").to_numpy()
        expected = np.exp(_log_chances(weights, context)) * counts.sum(axis=1, keepdims=True)
        features = _features(context)
        touched, at = np.unique(features, return_inverse=True)
        sums = np.zeros((2, len(touched), CLASSES))
        for k in range(features.shape[1]):
            np.add.at(sums[0], at.reshape(features.shape)[:, k], counts - expected)
            np.add.at(sums[1], at.reshape(features.shape)[:, k], expected)
        packed = [pa.array([x.astype(np.float32).tobytes() for x in s], pa.binary()) for s in sums]
        yield pa.RecordBatch.from_arrays([pa.array(touched), *packed], ["row", "slope", "expected"])


def _fit(contexts: DataFrame) -> np.ndarray:
    """Weights after all updates; a step is scaled by the expected count behind each weight."""
    weights = np.zeros((ROWS, CLASSES), np.float32)
    # There are at most CLASSES ** 2 contexts, at any size of the corpus.
    contexts = contexts.coalesce(FIT_TASKS)
    for _ in range(UPDATES):
        sums = np.zeros((2, ROWS, CLASSES), np.float32)
        now = contexts.sparkSession.sparkContext.broadcast(weights)
        for r in contexts.mapInArrow(lambda b, now=now: _gradient(b, now.value), "row bigint, slope binary, expected binary").collect():
            sums[0, r["row"]] += np.frombuffer(r["slope"], np.float32)
            sums[1, r["row"]] += np.frombuffer(r["expected"], np.float32)
        weights = weights + STEP * np.clip(sums[0] / (sums[1] + 1), -2, 2)
    return weights


def _score(batches: Iterator[pa.RecordBatch], vocabulary: _Vocabulary, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row per text with what frequent words add, and a row for each rarer word in it."""
    for part in pieces(batches, "text", BATCH):
        if not part.num_rows:
            continue
        starts, found, back, count, kinds, context = _sequence(part.column("text"), vocabulary)
        present = np.flatnonzero(np.bincount(context, minlength=CLASSES**2))
        place = np.zeros(CLASSES**2, np.int32)
        place[present] = np.arange(len(present))
        chance = _log_chances(weights, present)[place[context], kinds].astype(np.float64) / np.log(10)
        smoothed = np.where(count >= 0, np.log10(np.maximum(count, 0) + 1.0), 0.0)
        inner = np.where(kinds >= SINGLE, smoothed - np.log10(vocabulary.mass)[kinds], 0.0)
        n = np.diff(starts)
        per_text = lambda x: np.add.reduceat(x, starts[:-1])
        base = per_text(smoothed) - n * np.log10(vocabulary.total + vocabulary.distinct + 1)
        rare = np.flatnonzero(count < 0)
        pairs, times = np.unique((np.searchsorted(starts, rare, "right") - 1) * len(found) + back[rare], return_counts=True)
        rows = pa.array(np.concatenate([np.arange(len(n)), pairs // len(found)]))
        # A text's own row meets no word; its random key spreads such rows over the join.
        words = np.concatenate([mix(starts[:-1].astype(np.uint64) ^ found[0]), found[pairs % len(found)]])
        own = np.arange(len(words)) >= len(n)
        padded = lambda x, kind: pa.array(np.concatenate([x, np.zeros(len(pairs), x.dtype)]), kind, mask=own)
        yield pa.RecordBatch.from_arrays(
            [part.column("id").take(rows), part.column("mark").take(rows), signed(words), pa.array(np.concatenate([np.zeros(len(n), np.int64), times]), pa.int32()),
             padded(n, pa.int64()), padded(per_text((count > 0).astype(np.int64)), pa.int64()), padded(base, pa.float64()), padded(per_text(chance + inner), pa.float64())],
            ["id", "mark", "word", "times", "n_tokens", "n_known", "base", "score"],
        )


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from the documents where ``learn_from`` is true.  Tokens are
    the words of a text, with A-Z as a-z, and its end.  ``base_score`` is the
    log10 probability of the text under smoothed word frequencies and ``score``
    that under the model; ``n_known`` counts tokens seen in training.  A null or
    empty text has its end only.  Repeated rows each get their row.  Without
    training texts every token is unknown.  Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    train = docs.where(learn_from).select(F.col(text_col).alias("text"))
    counts = train.mapInArrow(_count_words, "word bigint, tail int, n bigint").groupBy("word").agg(F.max("tail").alias("tail"), F.sum("n").alias("n")).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    is_frequent = F.col("n") * FREQUENT >= total
    single = [r["word"] for r in counts.where(is_frequent).orderBy(F.desc("n"), "word").limit(SINGLE).collect()]
    others = counts.where(~F.col("word").isin(single)) if single else counts
    by_tail = others.groupBy("tail").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).toPandas()
    vocabulary = _Vocabulary(counts.where(is_frequent).select("word", "n").toPandas(), single, by_tail, total, distinct)
    shared = spark.sparkContext.broadcast(vocabulary)

    cells = train.mapInArrow(lambda b: _count_contexts(b, shared.value), "context int, kind int, n bigint").groupBy("context", "kind").agg(F.sum("n").alias("n"))
    weights = spark.sparkContext.broadcast(_fit(cells.groupBy("context").agg(F.collect_list(F.struct("kind", "n")).alias("seen")).checkpoint()))

    whole = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"), F.col(text_col).alias("text"))
    kind = whole.schema["id"].dataType.simpleString()
    parts = whole.mapInArrow(
        lambda b: _score(b, shared.value, weights.value), f"id {kind}, mark bigint, word bigint, times int, n_tokens bigint, n_known bigint, base double, score double"
    )
    met = parts.join(counts.where(~is_frequent).select("word", "n"), "word", "left")
    gain = F.sum(F.when(F.col("n").isNotNull(), F.col("times") * F.log10(F.col("n") + 1.0)).otherwise(0.0))
    known = F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0))
    copies = F.count("n_tokens")
    scored = met.groupBy("id", "mark").agg(
        copies.cast("int").alias("copies"),
        (F.sum("n_tokens") / copies).cast("bigint").alias("n_tokens"),
        ((F.sum("n_known") + known) / copies).cast("bigint").alias("n_known"),
        ((F.sum("base") + gain) / copies).alias("base_score"),
        ((F.sum("score") + gain) / copies).alias("score"),
    )
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score", F.explode(F.expr("array_repeat(0, copies)"))).drop("col")
