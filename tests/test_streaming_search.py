"""The streaming log search keeps per-file block state across micro-batches and restarts and
ends with the same hits and body lines as the line-by-line model."""

from __future__ import annotations

import os
import tempfile
import time
import weakref

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from storelens.sources.tables import SCHEMAS
from storelens.streaming.logs import (
    _block_step,
    found_lines,
    hits_by_file,
    start_incremental_log_search,
    start_log_search,
)
from tests.test_log_search import NEEDLE, model, random_files


def write_chunks(files, landing, chunk_lines):
    """Write each file's lines in runs of ``chunk_lines`` as Parquet files, one per run index,
    with increasing modification times so they are taken in order."""
    longest = max((len(v) for v in files.values()), default=0)
    paths = []
    tick = int(time.time()) - 10_000
    for k in range(0, longest, chunk_lines):
        rows = [
            (name, i + 1, lines[i])
            for name, lines in files.items()
            for i in range(k, min(k + chunk_lines, len(lines)))
        ]
        table = pa.table(
            {
                "file": [r[0] for r in rows],
                "line_no": pa.array([r[1] for r in rows], pa.int64()),
                "line": [r[2] for r in rows],
            }
        )
        path = os.path.join(landing, f"chunk-{k // chunk_lines:05d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (tick, tick))
        tick += 1
        paths.append(path)
    return paths


def test_streaming_search_matches_model_across_batches_and_restart(spark):
    files = random_files(23, count=6, max_len=900)
    staging = tempfile.mkdtemp(prefix="stage-")
    landing = tempfile.mkdtemp(prefix="land-")
    out, checkpoint = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="cp-")
    chunks = write_chunks(files, staging, chunk_lines=90)

    def run_until_idle():
        stream = (
            spark.readStream.schema(SCHEMAS["log_lines"])
            .option("maxFilesPerTrigger", 1)
            .parquet(landing)
        )
        query = start_log_search(stream, NEEDLE, out, checkpoint)
        query.awaitTermination()
        query.stop()

    half = len(chunks) // 2
    for group in (chunks[:half], chunks[half:]):
        for path in group:
            os.replace(path, os.path.join(landing, os.path.basename(path)))
        run_until_idle()

    expected, _ = model(files)
    got = sorted((r.file, r.line_no, r.kind) for r in found_lines(spark, out).collect())
    assert got == expected
    hits = {}
    for f, _, kind in expected:
        if kind == "hit":
            hits[f] = hits.get(f, 0) + 1
    assert {r.file: r.hits for r in hits_by_file(spark, out).collect()} == hits


def test_new_files_are_taken_up_to_a_number_of_bytes(spark, scratch_dir):
    landing = tempfile.mkdtemp(prefix="land-")
    for k in range(12):  # made-up log files of 100 bytes
        with open(os.path.join(landing, f"{k:02d}.log"), "w", encoding="utf-8") as f:
            f.write("payment".ljust(99) + "\n")

    query = start_incremental_log_search(
        spark, landing, "payment", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", max_bytes_per_trigger=600
    )
    query.awaitTermination()
    query.stop()

    assert {r.file: r.hits for r in hits_by_file(spark, f"{scratch_dir}/out").collect()} == {
        f"/{k:02d}.log": 1 for k in range(12)
    }
    assert sorted(n for n in os.listdir(f"{scratch_dir}/checkpoint/commits") if n.isdigit()) == ["0", "1"]


def test_lines_of_one_file_are_taken_a_chunk_at_a_time():
    class State:
        exists = False

        def update(self, value):
            self.value = value

    taken = []

    def chunks():
        for k in range(50):
            assert sum(ref() is not None for ref in taken) <= 1
            # Every hundredth line is a candidate, and nothing closes its block early.
            numbers = range(k * 100 + 1, k * 100 + 101)
            pdf = pd.DataFrame({"file": "/a", "line_no": numbers, "mark": [1] + [0] * 99})
            taken.append(weakref.ref(pdf))
            yield pdf
            del pdf

    state = State()
    [blocks] = _block_step(max_body=150, rules_to_close=4)(("/a",), chunks(), state)
    assert blocks["line_no"].tolist() == list(range(1, 5000, 200))
    assert (blocks["end_line"] - blocks["line_no"] == 150).all()
    assert state.value == (-1, 0, 5000)
