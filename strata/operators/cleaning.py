"""Missing-value cleaning and grouped value lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_missing(
    df: DataFrame,
    sentinels: dict[str, Sequence] | None = None,
    fill: dict[str, object] | None = None,
    types: dict[str, str] | None = None,
) -> DataFrame:
    """Sentinel values to null, then retyping (bad values become null), then defaults for nulls."""
    out = df
    for col, values in (sentinels or {}).items():
        out = out.withColumn(col, F.when(~F.col(col).isin(list(values)), F.col(col)))
    for col, typ in (types or {}).items():
        out = out.withColumn(col, F.col(col).try_cast(typ))
    if fill:
        out = out.fillna(fill)
    return out


def group_values(df: DataFrame, keys: Sequence[str], col: str, out: str = "values") -> DataFrame:
    """All values of each key as a sorted list (for groups of bounded size)."""
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(col)).alias(out))
