"""Keyed hashes for repeatable sampling and splitting.

A row's draw is the first 8 hexadecimal digits of MD5(seed ':' key) read as an
unsigned 32-bit integer and divided by 2^32.  The draw depends only on the key
and the seed, so it is the same on every run, engine and partitioning, and a
smaller fraction always selects a subset of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2**32)


def key_text(*parts: Column | str, sep: str = "|") -> Column:
    """Join key parts as text; a null part counts as empty text."""
    cols = [F.coalesce(F.col(p).cast("string") if isinstance(p, str) else p.cast("string"), F.lit("")) for p in parts]
    return F.concat_ws(sep, *cols)


def hash_draw(key: Column, seed: str | int = 42) -> Column:
    """Uniform draw in [0, 1) from MD5(seed ':' key)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return head.cast("double") / F.lit(TWO_POW_32)


def hash_split(key: Column, train_fraction: float = 0.8, seed: str | int = 42) -> Column:
    """'train' when the draw is below ``train_fraction``, else 'test'."""
    return F.when(hash_draw(key, seed) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))
