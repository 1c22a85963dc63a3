"""Plain-text sources: files as lines, and directory trees of files as numbered lines."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text file at ``path`` or of all files below it, column ``value``.

    Lines end at ``\\n`` only; a carriage return before it stays part of the line.
    """
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)


# The split table is broadcast to the lines when it has at most this many rows (one per file
# split, a few tens of MB); beyond it the lines are joined to it by a shuffle.
MAX_BROADCAST_SPLITS = 500_000


def number_lines(raw: DataFrame) -> DataFrame:
    """Number the lines of a text scan ``(_path, _block, line)`` 1-based within each file.

    ``raw`` must come straight from a text file scan (or a micro-batch of a text file
    stream), before any filter or shuffle, so that rows of one split are consecutive within a
    partition. Returns ``(_path, line_no, line)``.

    The per-split offsets (one row per split) are computed first and written to the shared
    checkpoint folder. Their count is exact, and when it is small enough the table is broadcast,
    so the lines themselves are never shuffled.
    """
    from storelens.workspace import shared_dir

    raw = raw.withColumn("_rid", F.monotonically_increasing_id())
    splits = raw.groupBy("_path", "_block").agg(
        F.min("_rid").alias("_first_rid"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shared_dir(raw.sparkSession)
    offsets = splits.select(
        "_path",
        "_block",
        "_first_rid",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
    ).checkpoint(eager=True)
    if offsets.count() <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    return raw.join(offsets, ["_path", "_block"]).select(
        "_path",
        (F.col("_offset") + F.col("_rid") - F.col("_first_rid") + 1).alias("line_no"),
        "line",
    )


SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def relative_path(path: Column, root: str) -> Column:
    """The part of a file URI below ``root``, decoded and starting with ``/`` (the whole decoded
    path when not below)."""
    prefix = re.sub(SCHEME, "", root).rstrip("/")
    # Decoding would read a plus sign as a blank.
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    decoded = F.regexp_replace(decoded, SCHEME, "")
    below = F.substring(decoded, len(prefix) + 1, 1 << 30)
    return F.when(decoded.startswith(prefix + "/"), below).otherwise(decoded)


def scan_text_tree(
    spark: SparkSession, root: str, path_glob: str | None = None, relative: bool = True
) -> DataFrame:
    """Every file below ``root``, at any depth, as ``(file, line_no, line)``.

    ``line_no`` is the 1-based position of the line in its file. Spark reads a large file as
    several splits in parallel, so positions are rebuilt without ever pulling a whole file into
    one task: each row gets ``monotonically_increasing_id()`` straight off the scan (ids are
    consecutive within a split), the rows of every split are counted, the counts are
    prefix-summed per file in split order, and each row's position is its split's offset plus
    its distance from the split's first id. Only the split table (one row per split) is
    shuffled, and it is broadcast back when small enough. The files must not change while
    the job runs, since they are read twice.

    With ``relative`` the file column is the path below ``root``, starting with ``/``;
    otherwise it is the full URI Spark reports. Names starting with ``.`` or ``_`` are skipped,
    as everywhere in Spark.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    numbered = number_lines(
        reader.text(root).select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("value").alias("line"),
        )
    )
    if relative:
        file_col = relative_path(F.col("_path"), root)
    else:
        file_col = F.col("_path")
    return numbered.select(file_col.alias("file"), "line_no", "line")
