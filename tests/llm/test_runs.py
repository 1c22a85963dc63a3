"""Runs against a comparison of every word with those at every distance."""

from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from storelens.llm.runs import collapsed, find_runs, run_digest, word_runs
from tests.llm.rows import documents, table


def by_distances(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            smaller = any(words[start : start + length - p] == words[start + p : start + length] for p in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                found.append([start, length, q])
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def without_repeats(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return b" ".join(w for i, w in enumerate(words) if i not in dropped)


block = st.tuples(st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=6), st.integers(1, 40))
texts = st.lists(block.map(lambda b: (b[0] * 40)[: b[1]]), max_size=6).map(lambda parts: sum(parts, []))


@settings(max_examples=2000, deadline=None)
@given(texts)
def test_matches_comparison_at_all_distances(words):
    runs = word_runs(words)
    assert runs.tolist() == by_distances(words)
    assert collapsed(words, runs) == without_repeats(words, runs.tolist())


def test_long_texts():
    words = [b"%d" % (i % 7_000) for i in range(30_000)] + [b"x"] * 50_000
    assert word_runs(words).tolist() == [[0, 30_000, 7_000], [30_000, 50_000, 1]]


def test_whole_table(spark):
    text = "\n A b\tA b A b  A b A c c c c c c\x0b"
    docs = documents(spark, [(1, text), (2, None), (3, ""), (4, "é é " * 6), (4, "é é " * 6), (None, "a a a a a A")], "runs")
    got = table(find_runs(docs))
    assert [tuple(r) for r in got[1]["runs"]] == [(0, 9, 2), (9, 6, 1)]
    assert got[1]["collapsed"] == "A b c" and got[2]["collapsed"] == got[3]["collapsed"] == ""
    assert got[4]["collapsed"] == "é é" and got[None]["runs"] == []
    assert find_runs(docs).count() == 6 and find_runs(documents(spark, [])).count() == 0


def test_digest(spark):
    docs = documents(spark, [(1, "a b a b a b a b c c c c c c c c"), (2, "a b"), (3, None)], "start")
    got = table(run_digest(docs))
    assert list(got[1])[:8] == [
        "doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"
    ]
    assert list(got[1].values())[1:6] == [2, 0, 8, 2, 4000]
    assert got[1]["runs_sha256"] == sha256(b"0,8,2\n8,8,1\n").hexdigest()
    assert got[1]["collapsed_sha256"] == sha256(b"a b c").hexdigest()
    assert list(got[2].values())[1:6] == list(got[3].values())[1:6] == [0, None, None, None, None]
    assert got[3]["runs_sha256"] == got[3]["collapsed_sha256"] == sha256(b"").hexdigest()
