"""Time parsing as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})$"


def parse_pattern(text: Column, pattern: str) -> Column:
    """Timestamp from text in a datetime pattern; null when it does not parse."""
    return F.try_to_timestamp(text, F.lit(pattern))


def parse_iso_instant(text: Column) -> Column:
    """ISO 8601 ``yyyy-MM-ddTHH:mm:ss[.fraction]`` with ``Z``, ``+hh:mm`` or ``+hhmm``.

    Any other form gives null.
    """
    normalized = F.regexp_replace(text, r"([+-]\d{2})(\d{2})$", "$1:$2")
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(normalized))


def epoch_millis_or(text_millis: Column, fallback: Column) -> Column:
    """Milliseconds since 1970 given as text, else ``fallback`` when absent or not an integer."""
    millis = F.when(text_millis.rlike(r"^[+-]?\d+$"), text_millis.try_cast("bigint"))
    return F.coalesce(F.timestamp_millis(millis), fallback)
