"""Log search against a line-by-line model of its rules, on hand-made and random files, with
the work split in several ways (small line buckets, many partitions, no broadcast)."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from storelens.operators import logs

NEEDLE = "payment"
RULE = "*" * 29
SCHEMA = "file string, line_no bigint, line string"


def model(files: dict[str, list[str]], needle: str = NEEDLE):
    """The search as a sequential scan, written straight from its rules."""
    found, blocks = [], []
    for name, lines in files.items():
        i, n = 0, len(lines)
        while i < n:
            if needle in lines[i]:
                found.append((name, i + 1, "hit"))
                if re.search(r"error.*exception", lines[i], re.I | re.S | re.A):
                    rules, j, end = 0, i + 1, i + 1
                    while j < n and j <= i + 200:
                        found.append((name, j + 1, "body"))
                        end = j + 1
                        if RULE in lines[j]:
                            rules += 1
                        if rules == 4:
                            break
                        j += 1
                    blocks.append((name, i + 1, end, end - i - 1, rules))
                    i = end
                    continue
            i += 1
    return sorted(found), sorted(blocks)


def to_rows(files):
    return [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]


def run(spark, files, partitions=None, **options):
    df = spark.createDataFrame(to_rows(files), SCHEMA)
    if partitions:
        df = df.repartition(partitions)
    found = sorted(
        (r.file, r.line_no, r.kind) for r in logs.log_search(df, NEEDLE, **options).collect()
    )
    blocks = sorted(tuple(r) for r in logs.log_exception_blocks(df, NEEDLE, **options).collect())
    return found, blocks


# A made-up log file covering each rule of the search.
HAND = {
    "/logs/app/a.log": [
        "INFO payment payment",
        "ERROR other Exception",
        "error payment NullException",
        "  at payment",
        RULE,
        "ERROR payment Exception",
        "*" * 28,
        RULE,
        "*" * 60,
        RULE,
        "INFO Payment",
        "exception then error payment",
        "ERROR payment exception",
    ]
}


def test_hand_fixture(spark):
    found, blocks = run(spark, HAND)
    hits = [r[1] for r in found if r[2] == "hit"]
    assert hits == [1, 3, 12, 13]
    assert [(b[1], b[2]) for b in blocks] == [(3, 10), (13, 13)]
    assert [b[4] for b in blocks] == [4, 0]
    assert (found, blocks) == model(HAND)


def test_cap_and_chain(spark):
    lines = ["INFO nothing"] * 500
    for at in (1, 150, 300):
        lines[at - 1] = "ERROR payment TimeoutException"
    files = {"/logs/long.log": lines}
    found, blocks = run(spark, files)
    assert [(b[1], b[2]) for b in blocks] == [(1, 201), (300, 500)]
    assert (found, blocks) == model(files)


def random_files(seed: int, count: int = 25, max_len: int = 1200):
    """Made-up log files drawn from a few line kinds, weighted so blocks overlap often."""
    rnd = random.Random(seed)
    kinds = [
        ("INFO all good", 30),
        ("INFO payment captured", 10),
        ("ERROR payment TimeoutException", 4),
        ("error payment x EXCEPTION\r", 2),
        ("WARN exception then error payment", 2),
        (RULE, 6),
        ("*" * 28, 2),
        ("ERROR payment Exception " + RULE, 1),
        ("\tat c.shop.Payment.charge", 5),
        ("", 2),
    ]
    population = [k for k, w in kinds for _ in range(w)]
    files = {}
    for i in range(count):
        n = rnd.randint(0, max_len)
        files[f"/var/log/h{i % 4}/svc-{i}.log"] = [rnd.choice(population) for _ in range(n)]
    # A dense file: every line a candidate, so islands are long chains.
    files["/var/log/h0/dense.log"] = ["ERROR payment E-exception"] * 900
    return files


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"bucket": 256},
        {"bucket": 201},
        {"bucket": 300, "partitions": 7},
    ],
    ids=["default", "small-buckets", "smallest-buckets", "repartitioned"],
)
def test_random_files_match_model(spark, options):
    files = random_files(7)
    options = dict(options)
    partitions = options.pop("partitions", None)
    assert run(spark, files, partitions, **options) == model(files)


def test_long_chain_spreads_over_buckets(spark):
    # A made-up outage: nearly every line of one file is a candidate, so one chain of
    # overlapping blocks is as long as the file.
    rnd = random.Random(5)
    lines = ["ERROR payment E-exception"] * 300_000
    for at in rnd.sample(range(len(lines)), 6_000):
        lines[at] = RULE
    files = {"/var/log/outage.log": lines}
    rules = spark.createDataFrame([(i,) for i, x in enumerate(lines) if x == RULE], "id long")
    text = F.when(F.col("rule"), F.lit(RULE)).otherwise(F.lit("ERROR payment E-exception"))
    df = (
        spark.range(len(lines))
        .join(rules.withColumn("rule", F.lit(True)), "id", "left")
        .select(F.lit("/var/log/outage.log").alias("file"), (F.col("id") + 1).alias("line_no"),
                text.alias("line"))
    )
    got = sorted(tuple(r) for r in logs.log_exception_blocks(df, NEEDLE, bucket=4096).collect())
    assert got == model(files)[1]


def test_search_without_broadcast_index(spark, monkeypatch):
    monkeypatch.setattr(logs, "MAX_BROADCAST_BLOCKS", 0)
    files = random_files(3, count=8)
    assert run(spark, files) == model(files)


def test_unbroadcast_search_drops_far_lines_before_the_shuffle(spark, monkeypatch):
    monkeypatch.setattr(logs, "MAX_BROADCAST_BLOCKS", 0)
    # Made-up log: one block at the start of a long quiet file.
    rows = [("/a.log", i, "ERROR payment exception" if i == 1 else "INFO ok") for i in range(1, 5001)]
    df = spark.createDataFrame(rows, SCHEMA)
    blocks, candidates = logs._exception_blocks(df, NEEDLE)
    near = logs._near_blocks(df, logs.block_index(blocks, candidates), NEEDLE)
    assert near.count() == 255  # lines 1 to 255 share the block's index bucket


def test_summary_and_counts_agree(spark):
    files = random_files(11, count=12, max_len=700)
    df = spark.createDataFrame(to_rows(files), SCHEMA)
    found, blocks = model(files)
    hits = {}
    for f, _, kind in found:
        if kind == "hit":
            hits[f] = hits.get(f, 0) + 1
    got = {r.file: r.hits for r in logs.log_hits_by_file(df, NEEDLE, bucket=256).collect()}
    assert got == hits
    total = logs.log_hits_total(df, NEEDLE).collect()[0].total_hits
    assert total == sum(hits.values())
    summary = {r.file: r for r in logs.log_file_summary(df, NEEDLE, bucket=256).collect()}
    assert set(summary) == set(files)
    for f, lines in files.items():
        s = summary[f]
        assert s.lines == len(lines) == s.max_line_no
        assert s.needle_lines == sum(NEEDLE in x for x in lines)
        assert s.hits == hits.get(f, 0) <= s.needle_lines
        assert s.blocks == sum(1 for b in blocks if b[0] == f)
        assert s.body_lines == sum(b[3] for b in blocks if b[0] == f)


def test_no_hits_gives_zero_total(spark):
    df = spark.createDataFrame([("/x.log", 1, "nothing here")], SCHEMA)
    assert logs.log_hits_total(df, NEEDLE).collect()[0].total_hits == 0
    assert logs.log_hits_by_file(df, NEEDLE).count() == 0


def test_literal_needle_and_highlight(spark):
    df = spark.createDataFrame(
        [("/x.log", 1, "axb a.b  \t\r"), ("/x.log", 2, "axb only"), ("/x.log", 3, "a.ba.b")], SCHEMA
    )
    rows = {r.line_no: r.highlighted for r in logs.log_highlight(df, "a.b").collect()}
    assert rows == {1: "axb [a.b]", 3: "[a.b][a.b]"}


def test_directory_rollup(spark):
    files = {
        "/var/log/a/x.log": ["payment"] * 2,
        "/var/log/a/b/y.log": ["payment"],
        "/var/log/c/z.log": ["nothing"],
    }
    df = spark.createDataFrame(to_rows(files), SCHEMA)
    got = {r.directory: (r.hits, r.files) for r in logs.log_hits_by_directory(df, NEEDLE).collect()}
    assert got == {
        "/var": (3, 2),
        "/var/log": (3, 2),
        "/var/log/a": (3, 2),
        "/var/log/a/b": (1, 1),
    }


# Made-up log line kinds for the property test.
LINE_KINDS = [
    "INFO ok",
    "payment ok",
    "ERROR payment BadException",
    "error payment x exception",
    "exception before error payment",
    RULE,
    "*" * 28,
    "ERROR payment Exception " + RULE,
    "",
]


def test_property_search_matches_model(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    file_lines = st.lists(st.sampled_from(LINE_KINDS), min_size=0, max_size=700)

    @settings(
        max_examples=4,
        deadline=None,
        suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
    )
    @given(st.lists(file_lines, min_size=1, max_size=6))
    def check(contents):
        files = {f"/logs/d{i % 2}/f{i}.log": lines for i, lines in enumerate(contents)}
        assert run(spark, files, bucket=256) == model(files)

    check()


def test_late_lines_and_impossible_stamps(spark):
    # Made-up records: one written late, one with an impossible month.
    rows = [
        ("/x.log", 1, "2014-07-25 10:12:01,123 INFO a"),
        ("/x.log", 2, "2014-07-25 10:15:00,000 INFO b"),
        ("/x.log", 3, "2014-07-25 10:13:00,500 ERROR c"),
        ("/x.log", 4, "\tat somewhere"),
        ("/x.log", 5, "2014-13-25 10:13:00,500 INFO d"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in logs.log_late_lines(df, bucket=2).orderBy("line_no").collect()]
    assert got[0] == ("/x.log", 3, "2014-07-25 10:13:00,500", "2014-07-25 10:15:00,000", 119500)
    assert [r[1] for r in got] == [3]
    from storelens.functions.logs import stamp_to_ms

    ms = df.orderBy("line_no").select(stamp_to_ms(F.substring("line", 1, 23)).alias("ms")).collect()
    assert ms[0].ms == 1406283121123 and ms[4].ms is None
