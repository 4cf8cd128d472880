"""Encodes texts word by word and remembers the words seen."""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count, islice

import numpy as np

#: Words looked up together.
WINDOW = 200_000

class WordMemory:
    """``split`` gives the words of a text, ``encode_words`` the ids of a list of distinct words in a row and how many each has.

    ``end`` is put behind each text.  At most about ``limit`` words are
    remembered besides those looked up together.
    """

    def __init__(self, encode_words: Callable[[list], tuple[Iterable[int], Iterable[int]]], split: Callable[[str], list], end: list[int], limit: int = 400_000):
        self.encode_words, self.split, self.end, self.limit = encode_words, split, end, limit
        self._forget()

    def _forget(self) -> None:
        # A word that is looked up for the first time gets the next number.
        self.places = defaultdict(count(1).__next__, {None: 0})
        self.ids, self.starts = array("i", self.end), array("q", [0, len(self.end)])

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text starts."""
        ids, starts, total = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], 0
        for words in self._windows(texts):
            found, ends = self._encode(words)
            ids.append(found)
            starts.append(ends + total)
            total += len(found)
        return np.concatenate(ids), np.concatenate(starts)

    def _windows(self, texts: Iterable[str]) -> Iterator[list]:
        """Words of all texts, with None behind each text, in lists of bounded length."""
        words = []
        for text in texts:
            words += self.split(text or "")
            words.append(None)
            if len(words) >= WINDOW:
                yield from (words[at : at + WINDOW] for at in range(0, len(words), WINDOW))
                words = []
        if words:
            yield words

    def _encode(self, words: list) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words, and where the texts among them end."""
        if len(self.places) > self.limit:
            self._forget()
        known = len(self.places)
        place = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        new = list(islice(self.places, known, None)) if len(self.places) > known else []
        for at in range(0, len(new), 50_000):
            ids, sizes = self.encode_words(new[at : at + 50_000])
            self.starts.frombytes((self.starts[-1] + np.cumsum(sizes, dtype=np.int64)).tobytes())
            self.ids.frombytes(np.asarray(ids, np.int32).tobytes())
        starts, ids = np.frombuffer(self.starts, np.int64), np.frombuffer(self.ids, np.int32) if self.ids else np.zeros(0, np.int32)
        first = starts[place]
        sizes = starts[place + 1] - first
        until = np.cumsum(sizes)
        source = np.repeat(first - until + sizes, sizes) + np.arange(until[-1])
        return ids[source], until[place == 0]


def in_a_row(lists: list[list[int]]) -> tuple[list[int], list[int]]:
    """The ids of all lists, and how many each has."""
    return [i for ids in lists for i in ids], [len(ids) for ids in lists]
