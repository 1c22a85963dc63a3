"""Log search over a tree of log files, given as rows ``(file, line_no, line)``.

Rules of the search, per file in line order:

* A line containing the needle (a case-sensitive literal, or a pattern if it is a ``Regex``) is a
  *hit*, once per line.
* A hit that also looks like an exception report (``error`` then ``exception``, any ASCII
  case) *opens a block*. The body starts on the next line and ends, inclusively, at the
  earliest of its ``max_body``-th line, the file's last line, or its ``rules_to_close``-th
  *rule line* (``rule_width`` consecutive ``*``).
* Body lines are consumed: they are neither hits nor openers, whatever they contain.

Whether a candidate opens a block depends on where the previous block ended, which looks like
a sequential scan. It is computed without one:

1. Only candidate and rule lines are kept, a small share of the input, in one scan.
2. Every bound in the rules is at most ``max_body`` lines long. A window looking
   ``max_body`` lines ahead gives each candidate its block end (and rule count) on its own.
   A window looking back gives the greatest earlier end: a candidate past it whose next
   candidate lies beyond its own end opens a block outright.
   Both windows run per ``(file, line bucket)`` with a halo of ``max_body`` lines copied from
   the neighbouring bucket, so a file holding much of the data never sits in one task.
3. The remaining candidates form chains that may be as long as the file. A block reaches at
   most ``max_body`` lines into the next line bucket, so each bucket can be entered in only
   ``max_body + 1`` ways. Every bucket works out where each of them leads, these short answers
   are chained per file, and every bucket then marks its openers (``chained_blocks``).
4. Lines are joined back to the blocks through an index keyed by ``(file, 256-line bucket)``.
   It is broadcast when the candidate count bounds it small enough, so the log lines are not
   shuffled. Beyond that a bitmap of fixed size drops most lines far from any block first.

Line numbers are taken to be consecutive positions within a file (as ``scan_text_tree``
produces them); the ``max_body``-th body line is ``start + max_body``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.logs import (
    directory_prefixes,
    exception_type,
    has_needle,
    highlight,
    is_rule_line,
    looks_like_exception,
    record_level,
    record_message,
    record_timestamp,
    stamp_to_ms,
    without_numbers,
)
from storelens.functions.text import parsed_once
from storelens.operators.ordered import DEFAULT_BUCKET, following_value, running_aggregate
from storelens.workspace import shared_dir

LINE_COLUMNS = ["file", "line_no", "line"]


def log_grep(lines: DataFrame, needle: str) -> DataFrame:
    """Every line containing the needle, whatever block it lies in."""
    return lines.filter(has_needle("line", needle)).select(*LINE_COLUMNS)


def log_highlight(lines: DataFrame, needle: str, before: str = "[", after: str = "]"):
    """Needle lines with a right-trimmed display copy marking each occurrence."""
    return log_grep(lines, needle).withColumn(
        "highlighted", highlight("line", needle, before, after)
    )


def candidate_flag(needle: str):
    """Column: the line contains the needle and looks like an exception report. The cheap
    substring test runs first; the regex only on needle lines."""
    return has_needle("line", needle) & looks_like_exception("line")


def log_exception_candidates(lines: DataFrame, needle: str) -> DataFrame:
    """Needle lines that look like exception reports; block bodies are not considered."""
    return lines.filter(candidate_flag(needle)).select(*LINE_COLUMNS)


def _with_halo(df: DataFrame, order_col: str, width: int, reach: int) -> DataFrame:
    """Assign rows to ``(file, _part)`` partitions of ``width`` lines. Each row within
    ``reach`` lines of a partition edge is also copied into the neighbouring partition as a
    ``_halo`` row. Windows whose frames reach ``reach`` lines ahead or behind then see every
    row they need, without partitioning by the whole file."""
    home = F.floor(F.col(order_col) / F.lit(width))
    offset = F.col(order_col) - home * F.lit(width)
    # Rows near a bucket's start are looked ahead at from the previous bucket; rows near its
    # end are looked back at from the next one.
    copies = F.array(
        home,
        F.when(offset < reach, home - 1),
        F.when(offset >= width - reach, home + 1),
    )
    parts = F.filter(copies, lambda p: p.isNotNull())
    return df.select("*", F.explode(parts).alias("_part")).withColumn(
        "_halo", F.col("_part") != home
    )


def log_exception_blocks(lines: DataFrame, needle: str, **block_options) -> DataFrame:
    """Non-overlapping exception blocks: ``file, start_line, end_line, body_lines,
    rule_lines`` (an empty body has ``end_line = start_line``). See ``_exception_blocks``."""
    return _exception_blocks(lines, needle, **block_options)[0]


def _exception_blocks(
    lines: DataFrame,
    needle: str,
    max_body: int = 200,
    rules_to_close: int = 4,
    rule_width: int = 29,
    bucket: int = 1 << 16,
    clip_to_file: bool = True,
) -> tuple[DataFrame, int]:
    """The blocks and the number of candidate lines (an upper bound on the blocks).

    Non-overlapping exception blocks: ``file, start_line, end_line, body_lines,
    rule_lines`` (an empty body has ``end_line = start_line``).

    Every bound in the rules is at most ``max_body`` lines long, so all per-candidate facts
    come from windows with bounded range frames, partitioned by ``(file, bucket)`` with a
    ``max_body``-line halo from the neighbouring bucket:

    * looking ahead ``max_body`` lines: the ``rules_to_close``-th rule line (the block's
      closing line), the number of rule lines, and the next candidate;
    * looking back ``max_body`` lines over candidates: the greatest earlier end. A candidate
      past it whose next candidate lies beyond its own end opens a block outright.

    The other candidates go to ``chained_blocks``. The classified candidates are checkpointed
    (eagerly) so the lines are scanned once.
    Without ``clip_to_file`` a body may be reported past the file's last line (callers that
    join bodies back to the lines do not need the clipping and save a pass over the input).
    """
    if bucket <= max_body:
        raise ValueError("bucket must be wider than max_body")
    flagged = lines.select(
        "file",
        "line_no",
        candidate_flag(needle).alias("_cand"),
        is_rule_line("line", rule_width).alias("_rule"),
    ).filter(F.col("_cand") | F.col("_rule"))

    # One partitioning serves both windows. A row's end needs rows up to max_body lines
    # ahead; the look-back needs the ends of candidates up to max_body lines behind, whose own
    # look-ahead stays within the bucket and its halo.
    order = Window.partitionBy("file", "_part").orderBy("line_no")
    ahead = order.rangeBetween(1, max_body)
    behind = order.rangeBetween(-max_body, -1)
    rule_at = F.when(F.col("_rule"), F.col("line_no"))
    # The file's end is applied at the very end: no candidate lies beyond it, so ignoring it
    # here changes no decision about which candidates open blocks.
    end_line = F.when(
        F.col("_cand"),
        F.least(
            F.col("line_no") + F.lit(max_body),
            F.nth_value(rule_at, rules_to_close, True).over(ahead),
        ),
    )
    looked = _with_halo(flagged, "line_no", bucket, max_body).select(
        "file",
        "_part",
        "line_no",
        "_cand",
        "_halo",
        end_line.alias("end_line"),
        # Within max_body lines, fewer than rules_to_close rules means none closed the body.
        F.least(F.count(rule_at).over(ahead), F.lit(rules_to_close)).alias("rule_lines"),
        F.min(F.when(F.col("_cand"), F.col("line_no"))).over(ahead).alias("_next_cand"),
    )
    classified = looked.select(
        "file",
        F.col("line_no").alias("start_line"),
        "end_line",
        "rule_lines",
        "_next_cand",
        "_cand",
        "_halo",
        F.max("end_line").over(behind).alias("_prev_end"),
    ).filter(F.col("_cand") & ~F.col("_halo"))
    head = F.col("_prev_end").isNull() | (F.col("start_line") > F.col("_prev_end"))
    alone = F.col("_next_cand").isNull() | (F.col("_next_cand") > F.col("end_line"))
    # Written once to the shared checkpoint folder: the branches below all start here, and
    # without the cut each of them would scan and test the log lines again.
    shared_dir(lines.sparkSession)
    classified = (
        classified.withColumn("_alone", head & alone)
        .drop("_halo", "_prev_end", "_cand")
        .checkpoint(eager=True)
    )
    candidates = classified.count()

    cols = ["file", "start_line", "end_line", "rule_lines"]
    single = classified.filter(F.col("_alone")).select(*cols)

    crowded = classified.filter(~F.col("_alone")).select(*cols)
    # Bodies never run past the file's last line.
    blocks = single.unionByName(chained_blocks(crowded, max_body, bucket))
    if clip_to_file:
        last_line = lines.groupBy("file").agg(F.max("line_no").alias("_last"))
        blocks = blocks.join(last_line, "file").withColumn(
            "end_line", F.least(F.col("end_line"), F.col("_last"))
        )
    result = blocks.select(
        "file",
        "start_line",
        "end_line",
        (F.col("end_line") - F.col("start_line")).alias("body_lines"),
        "rule_lines",
    )
    return result, candidates


def chained_blocks(candidates: DataFrame, max_body: int, bucket: int) -> DataFrame:
    """Those ``candidates`` (``file, start_line, end_line, rule_lines``) that open a block when
    each file is read in line order: a candidate opens one unless an earlier block covers it.

    A task holds the candidates of one ``bucket`` of lines, or one short row for each bucket of
    a file: how many lines of the next bucket are covered, for 0 to ``max_body`` covered lines at
    its own start. Only buckets with candidates in the next one need such a row, so files of a
    single bucket, however many, are just read in order."""

    columns = candidates.columns

    def leads(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("start_line", kind="stable")
        starts = pdf["start_line"].to_numpy()
        after = np.searchsorted(starts, pdf["end_line"].to_numpy(), "right")
        part = int(pdf["_part"].iat[0])
        last = np.append(pdf["end_line"].to_numpy(), 0)
        for i in range(len(starts) - 1, -1, -1):
            if after[i] < len(starts):
                last[i] = last[after[i]]
        covered = part * bucket - 1 + np.arange(max_body + 1)
        over = last[np.searchsorted(starts, covered, "right")] - ((part + 1) * bucket - 1)
        return pd.DataFrame(
            {"file": pdf["file"].iloc[:1], "_part": part, "_leads": [np.maximum(over, 0)]}
        )

    def entries(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_part")
        covered, before = [], None
        for part, lead in zip(pdf["_part"], pdf["_leads"], strict=True):
            covered.append(int(lead[covered[-1] if before == part - 1 else 0]))
            before = part
        return pd.DataFrame({"file": pdf["file"], "_part": pdf["_part"] + 1, "_covered": covered})

    def openers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, end = None, 0
        for pdf in batches:
            kept = []
            rows = zip(*(pdf[c] for c in ("file", "_part", "start_line", "end_line", "_covered")), strict=True)
            for i, (file, part, start, stop, covered) in enumerate(rows):
                if here != (file, part):
                    here, end = (file, part), part * bucket - 1 + covered
                if start > end:
                    kept.append(i)
                    end = stop
            yield pdf.iloc[kept][columns]

    parts = candidates.withColumn("_part", F.floor(F.col("start_line") / F.lit(bucket)))
    followed = parts.select("file", (F.col("_part") - 1).alias("_part")).distinct()
    entered = (
        parts.join(followed, ["file", "_part"], "left_semi")
        .groupBy("file", "_part")
        .applyInPandas(leads, "file string, _part bigint, _leads array<bigint>")
        .groupBy("file")
        .applyInPandas(entries, "file string, _part bigint, _covered bigint")
    )
    return (
        parts.join(entered, ["file", "_part"], "left")
        .fillna(0, ["_covered"])
        .repartition("file", "_part")
        .sortWithinPartitions("file", "_part", "start_line")
        .mapInPandas(openers, candidates.schema)
    )


# Blocks are broadcast to the lines when there are at most this many (two index rows each, a
# few tens of MB); beyond it the join falls back to a shuffle on (file, line bucket).
MAX_BROADCAST_BLOCKS = 200_000
# Width of the line buckets the block index is keyed by; a block spans at most two.
INDEX_BUCKET = 256


# Bits of the map that tells lines far from any block when the index is not broadcast (16 MB).
NEAR_BITS = 1 << 27


def block_index(blocks: DataFrame, candidates: int) -> DataFrame:
    """``blocks`` keyed by ``(_ifile, _ibucket)`` for joining back to lines.

    The number of ``candidates`` bounds the number of blocks and decides whether the index is
    broadcast: then the lines are never shuffled to find their block.
    """
    width = F.lit(INDEX_BUCKET)
    index = blocks.select(
        F.col("file").alias("_ifile"),
        F.col("start_line").alias("_istart"),
        F.col("end_line").alias("_iend"),
        F.explode(
            F.sequence(F.floor(F.col("start_line") / width), F.floor(F.col("end_line") / width))
        ).alias("_ibucket"),
    )
    return F.broadcast(index) if candidates <= MAX_BROADCAST_BLOCKS else index


def _near_blocks(lines: DataFrame, index: DataFrame, needle: str) -> DataFrame:
    """``lines`` without most of those that neither hold the needle nor share an index bucket with
    a block. Buckets are hashed into a bitmap of ``NEAR_BITS`` bits, whose size does not depend on
    the data, so it can be broadcast; lines that it keeps by chance find no block later."""

    def slot(file: str, bucket: Column) -> Column:
        return F.pmod(F.xxhash64(F.col(file), bucket), F.lit(NEAR_BITS)) + 1

    marked = index.select(slot("_ifile", F.col("_ibucket")).alias("_slot"))
    bits = marked.groupBy(F.bitmap_bucket_number("_slot").alias("_chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits")
    )
    bucket = F.floor(F.col("line_no") / F.lit(INDEX_BUCKET))
    spot = F.bitmap_bit_position(F.col("_slot"))
    byte = F.substring("_bits", (F.floor(spot / 8) + 1).cast("int"), F.lit(1))
    near = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (spot % 8).cast("int")) == 1
    return (
        lines.withColumn("_slot", slot("file", bucket))
        .join(F.broadcast(bits), F.bitmap_bucket_number("_slot") == F.col("_chunk"), "left")
        .filter(has_needle("line", needle) | near)
        .select(*lines.columns)
    )


def _in_block(lines: DataFrame, index: DataFrame, body_only: bool):
    bucket = F.floor(lines["line_no"] / F.lit(INDEX_BUCKET))
    first = index["_istart"] + 1 if body_only else index["_istart"]
    return (
        (lines["file"] == index["_ifile"])
        & (bucket == index["_ibucket"])
        & (lines["line_no"] >= first)
        & (lines["line_no"] <= index["_iend"])
    )


def log_search(lines: DataFrame, needle: str, **block_options) -> DataFrame:
    """Hits and body lines: ``file, line_no, kind ('hit' | 'body'), line``. Blocks do not overlap,
    so a line lies in at most one."""
    blocks, candidates = _exception_blocks(lines, needle, clip_to_file=False, **block_options)
    return found_in_blocks(lines, blocks, candidates, needle)


def found_in_blocks(lines: DataFrame, blocks: DataFrame, candidates: int, needle: str) -> DataFrame:
    """Hits and body lines, given the ``blocks`` (``file, start_line, end_line``), of which there are
    at most ``candidates``."""
    index = block_index(blocks, candidates)
    if candidates > MAX_BROADCAST_BLOCKS:
        lines = _near_blocks(lines, index, needle)
    joined = lines.join(index, _in_block(lines, index, body_only=True), "left")
    kind = F.when(F.col("_istart").isNotNull(), F.lit("body")).when(
        has_needle("line", needle), F.lit("hit")
    )
    return joined.select("file", "line_no", kind.alias("kind"), "line").filter(
        F.col("kind").isNotNull()
    )


def search_hits(lines: DataFrame, needle: str, **block_options) -> DataFrame:
    """Hit lines only (needle lines outside block bodies): ``file, line_no``."""
    index = block_index(
        *_exception_blocks(lines, needle, clip_to_file=False, **block_options)
    )
    needle_lines = lines.filter(has_needle("line", needle)).select("file", "line_no")
    return needle_lines.join(
        index, _in_block(needle_lines, index, body_only=True), "left_anti"
    ).select("file", "line_no")


def log_hits_by_file(lines: DataFrame, needle: str, **block_options) -> DataFrame:
    """Hits per file, for files with at least one."""
    return search_hits(lines, needle, **block_options).groupBy("file").agg(
        F.count(F.lit(1)).alias("hits")
    )


def log_hits_total(lines: DataFrame, needle: str, **block_options) -> DataFrame:
    """One row: the number of hits over all files (0 when none)."""
    return search_hits(lines, needle, **block_options).agg(
        F.count(F.lit(1)).alias("total_hits")
    )


def log_hits_by_directory(lines: DataFrame, needle: str, **block_options) -> DataFrame:
    """Hits rolled up from files to every directory above them."""
    per_file = log_hits_by_file(lines, needle, **block_options)
    return (
        per_file.select("hits", F.explode(directory_prefixes("file")).alias("directory"))
        .groupBy("directory")
        .agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("files"))
    )


def log_file_summary(lines: DataFrame, needle: str, **block_options) -> DataFrame:
    """Per file: lines, needle lines, hits, blocks, lines swallowed by bodies, last line.

    Lines are counted without their text, and only needle lines look for their block. Bodies
    count up to the file's last line."""
    blocks, candidates = _exception_blocks(lines, needle, clip_to_file=False, **block_options)
    blocks = blocks.checkpoint()
    index = block_index(blocks, candidates)
    totals = lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"), F.max("line_no").alias("max_line_no")
    )
    needle_lines = lines.filter(has_needle("line", needle)).select("file", "line_no")
    needles = (
        needle_lines.join(index, _in_block(needle_lines, index, body_only=True), "left")
        .groupBy("file")
        .agg(
            F.count(F.lit(1)).alias("needle_lines"),
            F.count_if(F.col("_istart").isNull()).alias("hits"),
        )
    )
    # Blocks do not overlap: only a file's last one can run past its end.
    bodies = blocks.groupBy("file").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.sum(F.col("end_line") - F.col("start_line")).alias("_body"),
        F.max("end_line").alias("_end"),
    )
    beyond = F.greatest(F.col("_end") - F.col("max_line_no"), F.lit(0))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return (
        totals.join(needles, "file", "left")
        .join(bodies, "file", "left")
        .select(
            "file",
            "lines",
            count(F.col("needle_lines")).alias("needle_lines"),
            count(F.col("hits")).alias("hits"),
            count(F.col("blocks")).alias("blocks"),
            count(F.col("_body") - beyond).alias("body_lines"),
            "max_line_no",
        )
    )


def exception_types_by_file(lines: DataFrame) -> DataFrame:
    """Per file and exception type (null when none is named), the error lines reporting it."""
    return (
        lines.filter(looks_like_exception("line"))
        .groupBy("file", exception_type("line").alias("exception_type"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def log_errors_per_hour(lines: DataFrame) -> DataFrame:
    """Error records per hour of their own time stamp, and how many files they come from."""
    level = record_level("line")
    return (
        lines.filter(F.upper(level) == "ERROR")
        .groupBy(F.substring("line", 1, 13).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("error_lines"),
            F.countDistinct("file").alias("files"),
        )
    )


def log_late_lines(lines: DataFrame, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Record lines stamped earlier than some earlier record of the same file, with the
    greatest earlier stamp and the lag in milliseconds."""
    records = lines.select("file", "line_no", record_timestamp("line").alias("ts")).filter(
        F.col("ts").isNotNull()
    )
    prior = running_aggregate(
        records, ["file"], "line_no", F.col("ts"), "max", "prior_max", False, bucket
    )
    return prior.filter(F.col("ts") < F.col("prior_max")).select(
        "file",
        "line_no",
        "ts",
        "prior_max",
        (stamp_to_ms("prior_max") - stamp_to_ms("ts")).alias("lag_ms"),
    )


def log_error_groups(lines: DataFrame, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Error records by what went wrong and where: ``message, frame, records, files, first_ts,
    last_ts``. ``frame`` is the first stack frame that follows a record before the next one, null
    if there is none. Numbers are masked in both, so one fault is one group whatever its ids.

    Only records and stack frames are put in order. A record's frame is then the row that follows
    it, which may lie in a later bucket of lines, so no task needs a whole file.
    """
    level = record_level("line")
    is_error, is_frame = F.upper(level) == "ERROR", F.col("line").startswith("\tat ")
    text = F.when(is_error, record_message("line")).when(is_frame, F.col("line"))
    rows = parsed_once(
        lines,
        "file",
        "line_no",
        level.alias("level"),
        is_frame.alias("is_frame"),
        without_numbers(text).alias("text"),
        F.when(is_error, record_timestamp("line")).alias("ts"),
    ).filter("level IS NOT NULL OR is_frame")
    frame = F.when(F.col("is_frame"), F.col("text"))
    followed = following_value(rows, ["file"], "line_no", frame, "frame", bucket)
    return (
        followed.filter("ts IS NOT NULL")
        .groupBy(F.col("text").alias("message"), "frame")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("file").alias("files"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
