"""Fixed-width station exports: keep data lines, slice fields by position, type them.

A data line starts with six spaces.  Fields by 1-based character position:
validity code 1-17, date and time 18-40, parameter name 41-82, value 83 to the
end of the line with a decimal comma.  Values of -9999 mean "missing".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECIMAL = r"^[+-]?(\d+([.,]\d*)?|[.,]\d+)$"
DATA_PREFIX = "      "
MISSING_VALUE = -9999.0


def parse_decimal_comma(text: Column) -> Column:
    """'21,55' -> 21.55; empty or non-numeric text -> null."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL), F.translate(t, ",", ".").try_cast("double"))


def slice_fields(lines: DataFrame, col: str, fields: dict[str, tuple[int, int | None, str]], prefix: str | None = None) -> DataFrame:
    """Keep lines starting with ``prefix`` and cut typed fields by 1-based inclusive character positions.

    ``fields`` maps a name to (first, last or None for end of line, Spark type);
    text is trimmed, and values that do not convert become null.
    """
    line = F.col(col)
    kept = lines.where(line.startswith(prefix)) if prefix else lines
    out = {}
    for name, (first, last, typ) in fields.items():
        text = F.trim(F.substring(line, first, last - first + 1) if last else F.substr(line, F.lit(first)))
        out[name] = text if typ == "string" else text.try_cast(typ)
    return kept.withColumns(out)


def is_data_line(line: Column) -> Column:
    return line.startswith(DATA_PREFIX)


def parse_station_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed readings for every data line; other lines are dropped.

    Adds: code (int or null), stamp_text, day (date of the first word),
    reading_ts (UTC, null if unparsable), parameter (trimmed), raw_value (the
    number, -9999 included), value (null when missing) and valid.
    """
    line = F.col(line_col)
    code_text = F.trim(F.substring(line, 1, 17))
    stamp = F.trim(F.substring(line, 18, 23))
    raw_value = parse_decimal_comma(F.substr(line, F.lit(83)))
    value = F.when(raw_value != F.lit(MISSING_VALUE), raw_value)
    code = F.when(code_text.rlike(r"^[+-]?\d+$"), code_text.try_cast("int"))
    return (
        lines.where(is_data_line(line))
        .withColumn("code", code)
        .withColumn("stamp_text", stamp)
        .withColumn("day", F.try_to_date(F.split(stamp, " ").getItem(0), "yyyy-MM-dd"))
        .withColumn("reading_ts", F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss")))
        .withColumn("parameter", F.trim(F.substring(line, 41, 42)))
        .withColumn("value", value)
        .withColumn("valid", F.coalesce(F.col("code") == 1, F.lit(False)) & F.col("value").isNotNull())
    )
