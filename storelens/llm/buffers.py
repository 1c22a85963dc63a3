"""Texts of an Arrow batch as one byte array, so that numpy works on many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8(text: Column) -> Column:
    """UTF-8 bytes of a text column; null counts as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, data): text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""
    wide = pa.types.is_large_binary(column.type)
    raw = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = raw[column.offset : column.offset + len(column) + 1].astype(np.int64)
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]
