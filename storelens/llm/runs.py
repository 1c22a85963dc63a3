"""Words that a text repeats periodically: ``a b a b a b a b`` is one run of period two.

Every run holds a Lyndon word, the least of its rotations, at its period's length. So the longest
Lyndon word at each position, for the words' order and for its reverse, yields a candidate, and a
candidate grows to a run by the longest common extensions of two positions to the right and to the
left. A suffix tree of the text and one of its reversal answer those in constant time: the extension
is as long as the lowest common ancestor of two leaves is deep.

Words that cannot lie in any run are found first, by counting, and no tree is built over them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.buffers import utf8

#: A run has at least this many words, and its period at least this many times.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Odd numbers that spread three neighbouring words over 64 bits.
_SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class Numbering(dict):
    """Numbers words from one, in order of first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) + 1
        return number


def repetitive_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the stretches that runs can lie in.

    Each three neighbouring words of a run occur in it three times or more, and a run has four such
    triples at least. Triples that are rarer within their stretch divide it, until none is left.
    Triples are counted by a hash: if two share one, a stretch may stay too long, never too short.
    """
    if len(words) < LEAST_WORDS:
        return []
    ids = words.astype(np.uint64)
    triples = ids[:-2] * _SPREAD[0] + ids[1:-1] * _SPREAD[1] + ids[2:] * _SPREAD[2]
    at = np.arange(len(triples))
    while len(at):
        opens = np.diff(at, prepend=-2) != 1
        stretch = np.cumsum(opens)
        _, same, count = np.unique(
            triples + stretch.astype(np.uint64) * _SPREAD[0], return_inverse=True, return_counts=True
        )
        fits = (count[same] >= 3) & (np.bincount(stretch)[stretch] >= LEAST_WORDS - 2)
        if fits.all():
            starts = at[opens]
            ends = at[np.append(np.flatnonzero(opens)[1:] - 1, len(at) - 1)] + 3
            return list(zip(starts.tolist(), ends.tolist(), strict=True))
        at, triples = at[fits], triples[fits]
    return []


class SuffixTree:
    """Ukkonen's suffix tree of a list of numbers from one, ended by a zero.

    Edges are keyed by node and first number. Leaves appear in the order of their suffixes.
    """

    def __init__(self, numbers: list[int]):
        s = [*numbers, 0]
        n = len(s)
        self.width = width = max(s) + 1
        self.start, self.stop, self.link = start, stop, link = [0], [0], [0]
        self.suffix = suffix = [-1]
        self.child = child = {}
        node = edge = matched = pending = made = 0
        for i, c in enumerate(s):
            pending += 1
            unlinked = 0
            while pending:
                if not matched:
                    edge = i
                key = node * width + s[edge]
                below = child.get(key)
                if below is not None:
                    first = start[below]
                    length = stop[below] - first
                    if matched >= length:
                        node, edge, matched = below, edge + length, matched - length
                        continue
                    if s[first + matched] == c:
                        matched += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    # The suffix leaves this edge half-way.
                    fork = len(start)
                    start.append(first)
                    stop.append(first + matched)
                    link.append(0)
                    suffix.append(-1)
                    child[key] = fork
                    start[below] = first + matched
                    child[fork * width + s[first + matched]] = below
                    parent = fork
                else:
                    parent = node
                child[parent * width + c] = len(start)
                start.append(i)
                stop.append(n)
                link.append(0)
                suffix.append(made)
                made += 1
                if unlinked:
                    link[unlinked] = parent
                unlinked = parent if below is not None else 0
                pending -= 1
                if node:
                    node = link[node]
                elif matched:
                    matched -= 1
                    edge = i - pending + 1

    def tour(self, backwards: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(suffixes in the order of an Euler tour, depth of the lowest node between neighbours).
        Branches are taken by number or, ``backwards``, by falling number after the end."""
        keys = np.fromiter(self.child, np.int64, len(self.child))
        below = np.fromiter(self.child.values(), np.int64, len(self.child))
        parent, number = keys // self.width, keys % self.width
        if backwards:
            number = np.where(number, self.width - number, 0)
        # The last branch pushed is the first one taken.
        order = np.lexsort([-number, parent])
        first = np.searchsorted(parent[order], np.arange(len(self.start) + 1)).tolist()
        below, start, stop, suffix = below[order].tolist(), self.start, self.stop, self.suffix
        depth = [0] * len(start)
        suffixes, lowest = [], []
        todo = [0]
        while todo:
            node = todo.pop()
            if suffix[node] >= 0:
                suffixes.append(suffix[node])
                if todo:
                    lowest.append(depth[todo[-1]])
                continue
            # Until it is visited, a node holds the depth of its parent.
            deep = depth[node] + stop[node] - start[node]
            for branch in below[first[node] : first[node + 1]]:
                depth[branch] = deep
                todo.append(branch)
        return np.array(suffixes), np.array(lowest, np.int32)


class Extensions:
    """How far two suffixes agree: the least depth on the tour between their leaves."""

    def __init__(self, suffixes: np.ndarray, lowest: np.ndarray):
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.least = [lowest]
        while len(self.least[-1]) > 1 << (len(self.least) - 1):
            step = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-step], self.least[-1][step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b), np.maximum(a, b)
        power = np.frexp(high - low)[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(power):
            here = power == k
            row = self.least[k]
            found[here] = np.minimum(row[low[here]], row[high[here] - (1 << int(k))])
        return found


def lyndon_lengths(suffixes: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word at each position, which ends where the next smaller
    suffix begins."""
    rank = np.empty(len(suffixes), np.int64)
    rank[suffixes] = np.arange(len(suffixes))
    rank, lengths, smaller = rank.tolist(), [0] * (len(rank) - 1), [len(rank) - 1]
    for i in range(len(rank) - 2, -1, -1):
        while rank[smaller[-1]] > rank[i]:
            smaller.pop()
        lengths[i] = smaller[-1] - i
        smaller.append(i)
    return np.array(lengths, np.int64)


def runs_in(words: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in an array of numbers from one."""
    n = len(words)
    tree = SuffixTree(words.tolist())
    tour = tree.tour()
    at = np.tile(np.arange(n), 2)
    period = np.concatenate([lyndon_lengths(tour[0]), lyndon_lengths(tree.tour(backwards=True)[0])])
    del tree
    short = period * LEAST_PERIODS <= n
    at, period = at[short], period[short]
    right = Extensions(*tour)(at, at + period)
    left = Extensions(*SuffixTree(words[::-1].tolist()).tour())(n - at, n - at - period)
    length = left + period + right
    runs = np.stack([at - left, length, period], 1)
    return np.unique(runs[length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)], axis=0)


def word_runs(words: list[bytes]) -> np.ndarray:
    """Rows (start, length, period) of all runs of a text, by start, then period."""
    numbers = np.fromiter(map(Numbering().__getitem__, words), np.int64, len(words))
    found = [np.zeros((0, 3), np.int64)]
    for start, end in repetitive_stretches(numbers):
        _, dense = np.unique(numbers[start:end], return_inverse=True)
        found.append(runs_in(dense + 1) + [start, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The text with each run cut to its first period; words are joined by one blank."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0))


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (array of ``start``, ``length``, ``period`` in words, by start, then
    period) and ``collapsed``, the text with each run cut to its first period.

    Words are separated by blanks (space, and tab to carriage return) and differ by case. A run is a
    stretch in which words ``period`` apart are equal, for no smaller period, which no neighbouring
    word extends; it has six words and four periods at least. Null and empty texts have no run and
    an empty ``collapsed``. Every row is judged by itself, other columns are ignored. The trees over
    the repetitive part of a text take about one kilobyte a word.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in batch.column(1):
                # For bytes, this splits at the same blanks.
                words = text.as_py().split()
                runs = word_runs(words)
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()])
                texts.append(collapsed(words, runs))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(run)), pa.array(texts, pa.binary())],
                ["doc_id", "runs", "collapsed"],
            )

    fields = f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed binary"
    found = docs.select("doc_id", utf8(F.col("text")).alias("text")).mapInArrow(search, fields)
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digest(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (the first of equals, then the one with the
    smallest period; null without runs), and hashes of all runs and of the collapsed text."""
    ranked = F.transform("runs", lambda r: F.struct((-r["length"]).alias("order"), r["start"], r["period"]))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    longest: Column = F.array_min(ranked)
    found = find_runs(docs).select("*", longest.alias("longest"))
    length, start, period = -F.col("longest.order"), F.col("longest.start"), F.col("longest.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
