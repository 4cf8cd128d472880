"""Which of a fixed number of cells hold a key: one megabyte to send to every task, at any number of keys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 23


def filter_cell(key: Column) -> Column:
    """Cell of a 64-bit hash: its leading bits."""
    return F.shiftrightunsigned(key, 64 - FILTER_BITS)


def bit_filter(keys: DataFrame) -> np.ndarray:
    """True for each cell with one of the hashes in the column ``key``."""
    cells = keys.select(filter_cell(F.col("key")).alias("cell"))
    by_word = cells.selectExpr("cast(cell div 32 as int) as at", "shiftleft(1L, cast(cell % 32 as int)) as bit")
    words = by_word.groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    table[words["at"]] = words["bits"]
    return np.unpackbits(table.view(np.uint8), bitorder="little").astype(bool)
