"""Report writers.

Every writer takes the output path, the save mode and, for Parquet, the codec per call, so no
session-wide setting is changed. ``single_file`` gathers the result into one part file, which
serialises the last stage: use it only for small report results, never for row-level tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from storelens.functions.text import csv_line


def _one_partition(df: DataFrame, single_file: bool) -> DataFrame:
    # coalesce keeps a prior global sort: the sorted partitions are concatenated in order.
    return df.coalesce(1) if single_file else df


def sink_text_lines(
    df: DataFrame, path: str, column: str = "line", mode: str = "overwrite",
    single_file: bool = False,
) -> None:
    """Write one string column as text, one value per line ending in ``\\n``."""
    _one_partition(df.select(column), single_file).write.mode(mode).option(
        "lineSep", "\n"
    ).text(path)


def sink_delimited(
    df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False
) -> None:
    """Headerless comma-delimited text: null as an empty field, fields quoted only when they
    hold a comma, a double quote or a line break (inner quotes doubled); blanks kept."""
    lines = df.select(csv_line(*df.columns).alias("line"))
    sink_text_lines(lines, path, "line", mode, single_file)


def sink_parquet(
    df: DataFrame, path: str, compression: str = "snappy", mode: str = "overwrite",
    single_file: bool = False,
) -> None:
    """Parquet with the given codec (``snappy``, ``gzip``, ``zstd``...)."""
    _one_partition(df, single_file).write.mode(mode).option(
        "compression", compression
    ).parquet(path)


def text_to_lines(df: DataFrame) -> DataFrame:
    """The comma-delimited rendering of ``df`` as a single ``line`` column."""
    return df.select(csv_line(*df.columns).alias("line"))


__all__ = ["sink_delimited", "sink_parquet", "sink_text_lines", "text_to_lines"]
