"""Grouped errors and searches by pattern. All log lines are made up for the tests."""

from __future__ import annotations

import pytest

from storelens.functions.logs import Regex, highlight
from storelens.operators.logs import log_error_groups, log_grep, log_search

TS = "2014-05-0{} 10:00:00,000"
LINES = [
    f"{TS.format(3)} ERROR [t1] a.B - order 17 failed \t",
    "Caused by: something",
    "\tat a.B.run(B.java:12)\r",
    "\tat a.B.main(B.java:99)",
    f"{TS.format(2)} error [t2] a.B - order 4 failed",
    "",
    "\tat a.B.run(B.java:7)",
    f"{TS.format(1)} ERROR without a dash",
    f"{TS.format(1)} INFO  [t1] a.B - fine",
    "\tat a.B.run(B.java:12)",
    f"{TS.format(4)} ERROR",
    f"{TS.format(4)} ERRORS - no error record",
    f"{TS.format(5)} ERROR - last - words 1.2",
]


def log(spark, files, lines=LINES):
    rows = [(f, i + 1, line) for f in files for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no long, line string")


@pytest.mark.parametrize("bucket", [1, 2, 5, 1 << 20])
def test_error_groups_at_any_split(spark, bucket):
    got = {tuple(r) for r in log_error_groups(log(spark, ["x", "y"]), bucket).collect()}
    at = TS.format
    assert got == {
        ("order # failed", "at a.B.run(B.java:#)", 4, 2, at(2), at(3)),
        ("without a dash", None, 2, 2, at(1), at(1)),
        ("", None, 2, 2, at(4), at(4)),
        ("last - words #.#", None, 2, 2, at(5), at(5)),
    }


def test_no_lines(spark):
    assert log_error_groups(log(spark, [])).count() == 0


def test_pattern_as_needle(spark):
    lines = ["a+b", "aab", "AAB error exception", "aab error x exception", "aab in body", "*" * 29]
    table = log(spark, ["f"], lines)
    assert [r.line for r in log_grep(table, "a+b").collect()] == ["a+b"]
    assert [r.line_no for r in log_grep(table, Regex("^a+b")).orderBy("line_no").collect()] == [2, 4, 5]
    found = {(r.line_no, r.kind) for r in log_search(table, Regex("^a+b")).collect()}
    assert found == {(2, "hit"), (4, "hit"), (5, "body"), (6, "body")}
    marked = table.select(highlight("line", Regex("a+"), "$", "\\")).collect()
    assert marked[1][0] == "$aa\\b" and marked[0][0] == "$a\\+b"
