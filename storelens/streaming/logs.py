"""Log search over streams: appended lines, newly landing files, and error-rate windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from storelens.functions.logs import is_rule_line, record_level, record_timestamp, stamp_to_ms
from storelens.operators.logs import candidate_flag, found_in_blocks, log_hits_by_file
from storelens.sources.text import number_lines, relative_path
from storelens.streaming.batches import (
    computed_once,
    read_batches,
    trigger_options,
    write_batch,
)

FOUND_SCHEMA = "file STRING, line_no BIGINT, kind STRING, line STRING"
STATE_SCHEMA = "open_until BIGINT, rules BIGINT, last_line BIGINT"
HITS_SCHEMA = "file STRING, hits BIGINT"
# What a line is to the blocks; it may be both.
CANDIDATE, RULE = 1, 2

# Text that one batch of newly landed files holds at most, unless a single file is larger.
BATCH_BYTES = 512 << 20


def _block_step(max_body: int, rules_to_close: int):
    """Finds the blocks that reach into the lines of one file in one micro-batch.

    State: the last body line of the open block (``open_until``, -1 when none), the rule lines seen
    in it, and the last line seen. Of the lines only numbers and marks come here, a chunk at a time,
    and only those of candidates and rule lines are kept.
    """

    def step(key, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        open_until, rules, last_line = state.get if state.exists else (-1, 0, 0)
        # A block left open goes on after the last line seen.
        blocks = [] if open_until < 0 else [[last_line, open_until]]
        marked = []
        for pdf in chunks:
            last_line = max(last_line, int(pdf["line_no"].max()))
            marked.append(pdf.loc[pdf["mark"] > 0, ["line_no", "mark"]].to_numpy(np.int64))
        marked = np.concatenate(marked)
        for line_no, mark in marked[np.argsort(marked[:, 0], kind="stable")].tolist():
            if line_no <= open_until:
                if mark & RULE:
                    rules += 1
                    if rules == rules_to_close:
                        open_until = blocks[-1][1] = line_no
            elif mark & CANDIDATE:
                open_until, rules = line_no + max_body, 0
                blocks.append([line_no, open_until])
        if open_until < last_line:
            open_until, rules = -1, 0
        state.update((open_until, rules, last_line))
        start, end = np.array(blocks, np.int64).reshape(-1, 2).T
        yield pd.DataFrame({"file": [key[0]] * len(blocks), "line_no": start, "end_line": end})

    return step


def start_log_search(
    lines: DataFrame,
    needle: str,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_body: int = 200,
    rules_to_close: int = 4,
    rule_width: int = 29,
) -> StreamingQuery:
    """Start searching a stream of ``(file, line_no, line)`` rows, each file's lines arriving
    in order. Per-file block state lives in the checkpointed state store, so a block open at
    the end of a batch continues in the next, also across restarts. Hit and body lines go to
    ``out_dir/found``; each batch's hit counts per file to ``out_dir/hit_counts``.

    The state needs a file's lines in one task, but not their text. The text stays where it was
    read and is joined to the blocks, as in the batch search."""
    mark = F.when(candidate_flag(needle), CANDIDATE).otherwise(0) + F.when(
        is_rule_line("line", rule_width), RULE
    ).otherwise(0)
    blocks = (
        lines.select("file", "line_no", mark.alias("mark"))
        .groupBy("file")
        .applyInPandasWithState(
            _block_step(max_body, rules_to_close),
            "file STRING, line_no BIGINT, end_line BIGINT",
            STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    text = lines.select("file", "line_no", "line")
    out = out_dir.rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch) as rows:
            blocks = rows.filter("end_line IS NOT NULL").select(
                "file", F.col("line_no").alias("start_line"), "end_line"
            )
            text = rows.filter("end_line IS NULL").drop("end_line")
            found = found_in_blocks(text, blocks, blocks.count(), needle)
            write_batch(found, f"{out}/found", batch_id)
        written = rows.sparkSession.read.schema(FOUND_SCHEMA).parquet(f"{out}/found/batch={batch_id}")
        hits = written.filter(F.col("kind") == "hit").groupBy("file").agg(
            F.count(F.lit(1)).alias("hits")
        )
        write_batch(hits, f"{out}/hit_counts", batch_id)

    return (
        text.unionByName(blocks, allowMissingColumns=True)
        .writeStream.outputMode("append")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options(trigger))
        .start()
    )


def start_incremental_log_search(
    spark: SparkSession,
    landing_dir: str,
    needle: str,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = BATCH_BYTES,
    **block_options,
) -> StreamingQuery:
    """Start searching log files as they land in ``landing_dir`` (any depth).

    The file source hands each new file to exactly one micro-batch, whole, and records it in
    the checkpoint. Each batch numbers its files' lines, runs the batch search on them and
    writes the hit counts per file to ``out_dir/hit_counts``.

    A batch takes new files up to ``max_bytes_per_trigger``, at least one. Every batch costs some
    seconds whatever it holds, so many small files should share one; ``max_files_per_trigger``
    counts files instead."""
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    raw = reader.text(landing_dir).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )
    out = out_dir.rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        numbered = number_lines(batch).select(
            relative_path(F.col("_path"), landing_dir).alias("file"), "line_no", "line"
        )
        with computed_once(numbered) as lines:
            hits = log_hits_by_file(lines, needle, **block_options)
            write_batch(hits, f"{out}/hit_counts", batch_id)

    return (
        raw.writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options(trigger))
        .start()
    )


def hits_by_file(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current hit counts per file, summed over the batches written so far."""
    counts = read_batches(spark, f"{out_dir.rstrip('/')}/hit_counts", HITS_SCHEMA)
    return counts.groupBy("file").agg(F.sum("hits").cast("bigint").alias("hits"))


def hits_total(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current total hit count (0 before any hit)."""
    counts = read_batches(spark, f"{out_dir.rstrip('/')}/hit_counts", HITS_SCHEMA)
    return counts.agg(F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("total_hits"))


def found_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Hit and body lines found so far by ``start_log_search``."""
    return read_batches(spark, f"{out_dir.rstrip('/')}/found", FOUND_SCHEMA)


def _on_time_step(allowed_lateness: str):
    """Keeps the records of one file that are not late. State: the file's latest stamp."""
    lateness = pd.Timedelta(allowed_lateness) // pd.Timedelta(milliseconds=1)

    def step(key, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(chunks), ignore_index=True).sort_values("line_no", kind="stable")
        stamps = pdf["ms"]
        latest = stamps.cummax()
        if state.exists:
            latest = latest.clip(lower=state.get[0])
        state.update((int(latest.iat[-1]),))
        yield pdf.loc[stamps >= latest - lateness, ["file", "ms"]]

    return step


def start_error_windows(
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    window: str = "10 minutes",
    allowed_lateness: str = "1 hour",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start counting error records per file in tumbling event-time windows.

    Event time is the record's own stamp (wall-clock, no zone). A record is late, and dropped,
    when an earlier error record of the same file is stamped more than ``allowed_lateness`` after
    it. Files are judged on their own, as one may be months behind another; Spark's watermark
    would hold for all of them. What each batch adds to its windows goes to ``out_dir/windows``,
    so windows can be read while they are still open."""
    stamp = record_timestamp("line")
    errors = lines.select(
        "file", "line_no", F.upper(record_level("line")).alias("level"), stamp_to_ms(stamp).alias("ms")
    ).filter((F.col("level") == "ERROR") & F.col("ms").isNotNull())
    on_time = errors.select("file", "line_no", "ms").groupBy("file").applyInPandasWithState(
        _on_time_step(allowed_lateness),
        "file STRING, ms BIGINT",
        "latest BIGINT",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    out = out_dir.rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The stamp's wall-clock time read as UTC: windows fall on the same stamps whatever
        # the session zone.
        counted = batch.groupBy("file", F.window(F.timestamp_millis("ms"), window).alias("w")).agg(
            F.count(F.lit(1)).alias("errors")
        )
        added = counted.select(
            "file", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "errors"
        )
        write_batch(added, f"{out}/windows", batch_id)

    return (
        on_time.writeStream.outputMode("append")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options(trigger))
        .start()
    )


def error_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Error records per file and window so far, open windows included."""
    added = read_batches(
        spark,
        f"{out_dir.rstrip('/')}/windows",
        "file STRING, window_start TIMESTAMP, window_end TIMESTAMP, errors BIGINT",
    )
    return added.groupBy("file", "window_start", "window_end").agg(F.sum("errors").alias("errors"))
