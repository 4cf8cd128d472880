"""SentencePiece encoding and decoding, with one search for all words that share a prefix.

Spaces become marks in front of words.  The distinct marked words of a batch are
sorted, which is the order of a depth-first walk through their trie: each word
keeps the forward states of the prefix it shares with the word before and only
computes the rest.

A forward state is the best last piece of a prefix.  For a vocabulary of
probabilities that is the piece with the highest total score (Viterbi).  For a
merge vocabulary the sum of scores means nothing; there the last piece is the one
that merging would leave next to the piece before it, of which every prefix has
exactly one, so the ids equal those of merging each word by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.word_memory import WordMemory, in_a_row
from strata.llm.words import pieces as small_batches

MARK = "▁"
#: A word with the spaces before it, or spaces at the end of a text.
_WORDS = re.compile(r" *[^ ]+| +")
#: The same with letters and other characters as words of their own, for vocabularies whose pieces never join them.
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_PARTS = re.compile(f" *[{_LATIN}]+| *[^ {_LATIN}]+| +")
_JOINED = re.compile(f"[{_LATIN}][^{_LATIN}]|[^{_LATIN}{MARK}][{_LATIN}]")
#: Pairs of pieces whose merging is remembered.
REMEMBERED = 1 << 20
#: Lengths that are tried at every character.
SHORT = (2, 1)


def read_vocabulary(model_path: str) -> tuple[tuple[str, ...], tuple[float, ...], tuple[int, ...]]:
    """Pieces and scores by id, and the ids of the 256 single bytes; pieces that text never becomes are empty."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
    return tuple("" if special(i) else model.id_to_piece(i) for i in ids), tuple(map(model.get_score, ids)), tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256))


class PieceSearch:
    """Ids of marked words under one vocabulary."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int], merges: bool = True):
        self.byte_ids, self.scores, self.merges = byte_ids, scores, merges
        self.ids = {p: i for i, p in enumerate(pieces) if p}
        self.rank = {p: -scores[i] for p, i in self.ids.items()}
        self.runs = {len(p) for p in self.ids if not p.strip(MARK)}
        self.text, self.unknown = pieces, min(scores, default=0.0) - 10
        self.apart: dict[tuple[int, int], bool] = {}
        if merges:
            self._find_splits()
        #: Lengths of the pieces that end with three characters, longest first.
        self.lengths: dict[str, tuple[int, ...]] = {}
        for piece in sorted((p for p in self.ids if len(p) > 2), key=len, reverse=True):
            if len(piece) not in (known := self.lengths.get(piece[-3:], ())):
                self.lengths[piece[-3:]] = (*known, len(piece))
        self.lengths = {tail: (*known, *SHORT) for tail, known in self.lengths.items()}

    def _find_splits(self) -> None:
        """For each piece, what stands at its left and right edge while it is merged, and until which rank."""
        self.left: dict[int, list[tuple[str, float]]] = {}
        self.right: dict[int, list[tuple[str, float]]] = {}
        never = float("inf")
        for piece in list(self.ids):
            parts, left, right = list(piece), [], []
            while len(parts) > 1:
                rank, at = min((self.rank.get(a + b, never), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == never:
                    break
                if at == 0:
                    left.append((parts[0], rank))
                if at == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if len(parts) > 1:
                del self.ids[piece]  # merging never makes it
                continue
            self.left[self.ids.get(piece)] = [*left, (piece, never)]
            self.right[self.ids.get(piece)] = [*right, (piece, never)]

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether merging the text of two pieces leaves just these two."""
        known = self.apart.get((a, b))
        if known is None:
            i = j = 0
            ends, begins = self.right[a], self.left[b]
            while True:
                (x, until_x), (y, until_y) = ends[i], begins[j]
                across = self.rank.get(x + y, float("inf"))
                if across < until_x and across <= until_y:
                    known = False
                    break
                if i == len(ends) - 1 and j == len(begins) - 1:
                    known = True
                    break
                if until_x <= until_y:
                    i += 1
                else:
                    j += 1
            if len(self.apart) >= REMEMBERED:
                self.apart.clear()
            self.apart[a, b] = known
        return known

    def _merge_on(self, word: str, last: list[int], start: list[int]) -> None:
        """Add the last piece, and where it starts, of each longer prefix of a word; -1: a character written as bytes."""
        ids, lengths, apart = self.ids, self.lengths, self.apart
        for end in range(len(last), len(word) + 1):
            chosen, begin = -1, end - 1
            for n in lengths.get(word[end - 3 : end], SHORT) if end > 2 else SHORT:
                at = end - n
                if at < 0 or (piece := ids.get(word[at:end])) is None:
                    continue
                before = last[at]
                if before < 0 or (known := apart.get((before, piece))) or (known is None and self._stay_apart(before, piece)):
                    chosen, begin = piece, at
                    break
            last.append(chosen)
            start.append(begin)

    def _score_on(self, word: str, last: list[int], start: list[int], best: list[float]) -> None:
        """The same for the pieces with the highest total score, which is kept in ``best``."""
        for end in range(len(last), len(word) + 1):
            chosen = (best[end - 1] + self.unknown, -1, end - 1)
            found = float("-inf")
            for n in self.lengths.get(word[end - 3 : end], SHORT) if end > 2 else SHORT:
                piece = self.ids.get(word[end - n : end]) if n <= end else None
                if piece is not None and best[end - n] + self.scores[piece] > found:
                    found = best[end - n] + self.scores[piece]
                    chosen = (found, piece, end - n)
            best.append(chosen[0])
            last.append(chosen[1])
            start.append(chosen[2])

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of words whose spaces are still spaces."""
        out: dict[str, list[int]] = {}
        marked = sorted({MARK + w.lstrip(" ") if w.startswith(" ") else w for w in words if w.strip(" ")})
        last, start, best, before = [-1], [0], [0.0], ""
        for word in marked:
            same = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                same += 1
            del last[same + 1 :], start[same + 1 :], best[same + 1 :]
            if self.merges:
                self._merge_on(word, last, start)
            else:
                self._score_on(word, last, start, best)
            ids, end = [], len(word)
            while end:
                at = start[end]
                if last[end] >= 0:
                    ids.append(last[end])
                else:
                    ids += [self.byte_ids[b] for b in reversed(word[at:end].encode("utf-8", "replace"))]
                end = at
            ids.reverse()
            out[word], before = ids, word
        return [self._with_spaces(w, out) for w in words]

    def _with_spaces(self, word: str, found: dict[str, list[int]]) -> list[int]:
        rest = word.lstrip(" ")
        spaces = len(word) - len(rest)
        if rest and spaces < 2:
            return found[MARK + rest if spaces else rest]
        ids = found[MARK + rest] if rest else []
        if ids and ids[0] == self.ids.get(MARK):
            ids = ids[1:]  # the last space belongs to the others
        elif ids:
            spaces -= 1
        marks = [1] * spaces
        while (at := next((k for k in range(len(marks) - 1) if marks[k] + marks[k + 1] in self.runs), None)) is not None:
            marks[at : at + 2] = [marks[at] + marks[at + 1]]
        return [self.ids[MARK * n] for n in marks] + ids

    def decoder(self) -> list[bytes]:
        """The bytes that each id stands for."""
        table = [p.replace(MARK, " ").encode() for p in self.text]
        for b, i in enumerate(self.byte_ids):
            table[i] = bytes([b])
        return table


def decode(ids: Iterable[int], table: list[bytes]) -> str:
    """The text of ids; bytes that are no UTF-8 become replacement characters."""
    return b"".join(map(table.__getitem__, ids))[1:].decode("utf-8", "replace")


class PieceCoder:
    """Encodes and decodes texts under one vocabulary.

    As the value of a broadcast variable, it serves all tasks of a job that a
    worker process runs.  Its tables are made there at the first text, and go
    with the variable when the process turns to another job.
    """

    def __init__(self, vocabulary: tuple, merges: bool = True):
        self.vocabulary, self.merges = vocabulary, merges

    @cached_property
    def search(self) -> PieceSearch:
        return PieceSearch(*self.vocabulary, merges=self.merges)

    @cached_property
    def memory(self) -> WordMemory:
        search = self.search
        words = _WORDS if any(map(_JOINED.search, search.text)) else _PARTS
        return WordMemory(lambda new: in_a_row(search.encode_words(new)), words.findall, [])

    @cached_property
    def table(self) -> list[bytes]:
        return self.search.decoder()


def _code(batches: Iterator[pa.RecordBatch], coder: PieceCoder) -> Iterator[pa.RecordBatch]:
    for part in small_batches(batches, "text"):
        # Every text but an empty one begins like a word behind a space.
        ids, starts = coder.memory.encode(" " + t if t else "" for t in part.column("text").to_pylist())
        texts = [decode(ids[a:b].tolist(), coder.table) for a, b in zip(starts[:-1], starts[1:])]
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32())), pa.array(texts, pa.string())], ["id", "pieces", "decoded"])


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", merges: bool = True) -> DataFrame:
    """One row per document: ``id_col, pieces, decoded``.

    ``pieces`` are the ids of the whole text and ``decoded`` is the text that they
    give back: the text itself, but for characters that are the space mark.
    ``merges`` tells whether the model file holds a merge vocabulary or one of
    probabilities.  Null and empty texts have no pieces.  Repeated rows each get
    their row; other columns are ignored.
    """
    coder = docs.sparkSession.sparkContext.broadcast(PieceCoder(read_vocabulary(model_path), merges))
    whole = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = whole.schema["id"].dataType.simpleString()
    return whole.mapInArrow(lambda b: _code(b, coder.value), f"id {kind}, pieces array<int>, decoded string").withColumnRenamed("id", id_col)
