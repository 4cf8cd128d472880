"""Words of whole text columns as 64-bit hashes, computed over Arrow buffers.

The bytes of a batch are hashed in windows of bounded size, so memory does not
follow the length of a text.  A-Z count as a-z.  Two different words share a
64-bit hash with a probability that is negligible even for billions of words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute

_U = np.uint64
_PRIME = 0x9E3779B97F4A7C15
_INVERSE = pow(_PRIME, -1, 1 << 64)
_WINDOW = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of splitmix64)."""
    x = x.astype(_U)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _bytes_except(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.ones(256, bool)
    for first, last in ranges:
        table[first : last + 1] = False
    return table


#: Words between ASCII white space.
SPACED = _bytes_except((0x09, 0x0D), (0x20, 0x20))
#: Words of letters and digits: every other ASCII character separates them.
LETTERS_DIGITS = _bytes_except((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

_BYTE = mix(np.arange(1, 257, dtype=_U) * _U(_PRIME))
_BYTE[65:91] = _BYTE[97:123]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_PRIME, _INVERSE):
        p = np.full(n, base, _U)
        p[0] = 1
        both.append(np.cumprod(p))
    return both[0], both[1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a batch in a row, and where each text starts (nulls are empty)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def hashed_words(column: pa.Array, letters: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and last two bytes of every word in text order, and where each text's words start.

    The third array has one entry more than there are texts.
    """
    data, offsets = text_bytes(column)
    hashes, tails, starts = [np.zeros(0, _U)], [np.zeros(0, np.uint16)], [np.zeros(0, np.int64)]
    at, size = 0, _WINDOW
    while at < len(data):
        part = data[at : at + size]
        inside = letters[part]
        if at + size < len(data):
            # A word that goes on behind the window belongs to the next one.
            gaps = np.flatnonzero(~inside[-4096:]) if len(part) > 4096 else np.zeros(0, int)
            gaps = gaps + len(part) - 4096 if len(gaps) else np.flatnonzero(~inside)
            if not len(gaps):
                size *= 2
                continue
            part, inside = part[: gaps[-1] + 1], inside[: gaps[-1] + 1]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        lo, hi = np.searchsorted(offsets, [at, at + len(part)])
        edges = offsets[lo:hi] - at
        begins[edges] = inside[edges]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | begins[1:]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        up, down = _powers(size)
        sums = np.concatenate([np.zeros(1, _U), np.cumsum(_BYTE[part] * up[: len(part)])])
        hashes.append(mix((sums[last + 1] - sums[first]) * down[first]))
        before = np.where(last > first, part[last - 1], 0).astype(np.uint16)
        tails.append(before << 8 | part[last])
        starts.append(first + at)
        at, size = at + len(part), _WINDOW
    return np.concatenate(hashes), np.concatenate(tails), np.searchsorted(np.concatenate(starts), offsets)


def runs(words: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words within one text, and the position of its first word."""
    m = len(words) - n + 1
    if m <= 0:
        return np.zeros(0, _U), np.zeros(0, np.int64)
    joined = np.zeros(m, _U)
    for i in range(n):
        joined = joined * _U(_PRIME) + words[i : i + m]
    whole = np.zeros(len(words) + 1, np.int64)
    for i in range(1, n):
        cut = starts[1:-1] - i
        whole[cut[cut >= 0]] = 1  # a run from here would reach into the next text
    # Texts shorter than the run let a cut fall into an earlier text, whose end is nearer still.
    keep = np.flatnonzero(whole[:m] == 0)
    return mix(joined[keep]), keep


def signed(x: np.ndarray) -> pa.Array:
    """64-bit hashes as a Spark ``bigint`` column."""
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def pieces(batches, column: str, limit: int = 1 << 21):
    """Cut Arrow batches into slices whose texts hold about ``limit`` bytes, one row at least."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        at, total = 0, np.cumsum(sizes, dtype=np.int64)
        while at < len(sizes):
            end = int(np.searchsorted(total, (total[at - 1] if at else 0) + limit, "right"))
            end = max(end, at + 1)
            yield batch.slice(at, end - at)
            at = end
