"""Binary files of fixed-length records, decoded as typed arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Column type by numpy kind and size; unsigned numbers take the next wider signed type.
_SPARK = {"u1": "smallint", "u2": "int", "u4": "bigint", "i1": "tinyint", "i2": "smallint", "i4": "int", "i8": "bigint", "f4": "float", "f8": "double"}
_ARROW = {"smallint": pa.int16(), "int": pa.int32(), "bigint": pa.int64(), "tinyint": pa.int8(), "float": pa.float32(), "double": pa.float64(), "string": pa.string()}
#: Records turned into columns at once.
_CHUNK = 1 << 17


def _types(layout: np.dtype) -> dict[str, str]:
    return {name: "string" if layout[name].kind == "S" else _SPARK[layout[name].str[1:]] for name in layout.names}


def _texts(values: np.ndarray) -> pa.Array:
    """Bytes up to the first zero as text; few different ones are expected."""
    distinct, place = np.unique(values, return_inverse=True)
    return pa.array([v.partition(b"\0")[0].decode("utf-8", "replace") for v in distinct.tolist()], pa.string()).take(pa.array(place))


def decode_records(files: DataFrame, layout: np.dtype, content_col: str = "content") -> DataFrame:
    """One row per whole record of every file, with the fields of ``layout`` (a numpy record type).

    ``S`` fields are texts that end at their first zero byte; invalid UTF-8 becomes
    U+FFFD.  Bytes after a file's last whole record are skipped; see ``cut_files``.
    """
    types = _types(layout)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0).drop_null():
                data = content.as_buffer()
                records = np.frombuffer(data, layout, len(data) // layout.itemsize)
                for at in range(0, len(records), _CHUNK):
                    part = records[at : at + _CHUNK]
                    columns = [_texts(part[n]) if t == "string" else pa.array(part[n].astype(part[n].dtype.newbyteorder("=")), _ARROW[t]) for n, t in types.items()]
                    yield pa.RecordBatch.from_arrays(columns, list(types))

    return files.select(content_col).mapInArrow(decode, ", ".join(f"`{n}` {t}" for n, t in types.items()))


def cut_files(files: DataFrame, layout: np.dtype, content_col: str = "content") -> DataFrame:
    """``path, n_records, extra_bytes`` of files that end in part of a record."""
    size, length = F.octet_length(content_col), layout.itemsize
    return files.where(size % length != 0).select("path", F.floor(size / length).alias("n_records"), (size % length).alias("extra_bytes"))
