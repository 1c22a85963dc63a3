"""How likely texts are under a word model of the corpus itself.

An interpolated, modified Kneser-Ney model over runs of up to three words, with discounts of its own
at every order for runs seen once, twice and more often. Runs are counted in Spark: tasks add up what
their texts hold and deal it over shards by hash, and each shard merges its part into arrays sorted
by hash in the session's shared folder. From the longest runs, each order passes on what the next
shorter one needs. Scoring tasks map these files into memory and look runs up by binary search, so
no process ever holds the model as a whole.

The shared folder has to be mounted on every machine under one path.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.buffers import bytes_of, utf8
from storelens.llm.shingles import mix, slices, word_hashes
from storelens.workspace import fresh_dir

#: Hash of the token that ends every text; it also stands before the first word.
END = np.uint64(0x1D8E4E27C47D124F)
#: Text whose runs share a shard.
BYTES_A_SHARD = 16 << 20
#: Ranges of hashes within a shard, whose bounds are stored beside it.
BUCKETS = 1 << 15
#: What is known of a run: how often it counts, then as the start of longer runs their counts in
#: total and how many of them count once, twice and more often.
FACTS = 5
#: Most different words that a run's 32-bit word numbers can tell apart.
MAX_WORDS = 2**32 - 1
_STEP = np.uint64(0x9E3779B97F4A7C15)


def save(path: str, array: np.ndarray) -> None:
    """Writes beside the target and renames, so a repeated task leaves one whole file."""
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as f:
        np.save(f, array)
    os.replace(part, path)


@lru_cache(maxsize=4096)
def mapped(path: str) -> dict[str, np.ndarray]:
    """The arrays of a shard; none if it has no runs."""
    if not os.path.exists(path):
        return {}
    held = np.load(path, mmap_mode="r")
    return {name: np.asarray(held[name][0]) for name in held.dtype.names}


def narrow(values: np.ndarray) -> np.ndarray:
    """The same numbers in the smallest type that holds them all."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def picked(rows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """``rows[:, order]``, a row at a time, which takes a fraction of the time."""
    out = np.empty((len(rows), len(order)), rows.dtype)
    for row, to in zip(rows, out, strict=True):
        to[:] = row[order]
    return out


def sorting(keys: np.ndarray) -> np.ndarray:
    """The order that sorts 64-bit hashes. Their places take the lowest bits while they are sorted,
    which is faster than ``argsort``; the few hashes that differ only there are put right after."""
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    places = keys & ~low
    places |= np.arange(len(keys), dtype=np.uint64)
    places.sort()
    places &= low
    order = places.view(np.int64)
    found = keys[order]
    return order[np.argsort(found, kind="stable")] if (found[1:] < found[:-1]).any() else order


def alike(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, and where in it each distinct key begins."""
    order = sorting(keys)
    keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return order, np.flatnonzero(new)


def packed(values: np.ndarray) -> bytes:
    """The width of a number, then bytes of equal weight side by side, compressed."""
    small = np.ascontiguousarray(narrow(values))
    planes = np.ascontiguousarray(small.view(np.uint8).reshape(-1, small.itemsize).T)
    return bytes([small.itemsize]) + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, rows: int, columns: int) -> np.ndarray:
    width = data[0]
    planes = pa.decompress(data[1:], rows * columns * width, codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(width, -1).T.copy().view(f"u{width}").reshape(rows, columns)


def packet(runs: np.ndarray, values: np.ndarray) -> tuple[bytes, bytes]:
    """Runs by their first words, each of which is told by its distance from the last: a third of
    the size that they have in the order of their hashes."""
    runs = runs.astype(np.uint64)
    order = np.argsort(runs[-1] << np.uint64(32) | runs[max(len(runs) - 2, 0)])
    runs = picked(runs, order)
    runs[-1, 1:] = np.diff(runs[-1])
    return packed(runs), packed(picked(values, order))


def opened(runs: bytes, values: bytes, words: int, columns: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    held = unpacked(runs, words, n).astype(np.uint32)
    held[-1] = np.cumsum(held[-1])
    return held, unpacked(values, columns, n)


def run_hashes(runs: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the last word, the last two words and so on. ``runs`` has a column for each run and
    its words from the last to the first."""
    held = np.zeros(runs.shape[1], np.uint64)
    for words in runs:
        held = mix(held + (words.astype(np.uint64) + np.uint64(1)) * _STEP)
        yield held


def summed(runs: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct runs, the runs, and the sums of their values."""
    for keys in run_hashes(runs):
        pass
    order, first = alike(keys)
    if len(first):
        # Sums are made as wide numbers, but held as narrow ones: nearly all of them are small.
        values = np.stack([narrow(np.add.reduceat(row[order], first, dtype=np.int64)) for row in values])
    first = order[first]
    return keys[first], picked(runs, first), values


def halves(words: np.ndarray) -> np.ndarray:
    """Word hashes as runs of two 32-bit numbers."""
    return np.ascontiguousarray(words).view(np.uint32).reshape(-1, 2).T


def tokens(offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some texts at a time their tokens, the end after each text's words, and the bounds."""
    for first, last in slices(offsets):
        part = offsets[first : last + 1]
        words, bounds = word_hashes(part - part[0], data[part[0] : part[-1]])
        yield np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def kneser_ney_discounts(seen: np.ndarray) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and 3 or more, from how many runs count 1 to 4."""
    usual = np.array([0.0, 0.5, 1.0, 1.5])
    if not seen.all():
        return usual
    y = seen[0] / (seen[0] + 2 * seen[1])
    found = np.array([0.0, *(k - (k + 1) * y * seen[k] / seen[k - 1] for k in (1, 2, 3))])
    return np.where((found > 0) & (found < np.arange(4)), found, usual)


@dataclass
class WordModel:
    folder: str
    order: int
    shards: int
    n_words: int = 0
    train_tokens: int = 0
    #: For each order the counts in total and how many runs count 1, 2, 3, 4, and 3 or more.
    seen: np.ndarray = field(default_factory=lambda: np.zeros((0, 6), np.int64))

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Shards hold ranges of hashes, so that frequent words burden none of them."""
        return ((keys >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)).astype(np.int64)

    def split(self, order: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A hash's bucket within its shard, and what is stored of it: for words all of it, for runs
        half. An unknown run passes for a known one about once in thirty million times."""
        bucket = ((keys >> np.uint64(32)) * np.uint64(self.shards) & np.uint64(2**32 - 1)) // np.uint64(2**32 // BUCKETS)
        return bucket.astype(np.int64), keys if order == 0 else keys.astype(np.uint32)

    def store(self, order: int, shard: int, keys: np.ndarray, facts: np.ndarray) -> None:
        """Sorted hashes with their ``facts``, a row for each kind; equal facts are stored once."""
        if not len(keys):
            return
        bucket, rest = self.split(order, keys)
        # The hashes are in order, and so are their buckets (15 bits); the stored halves are not.
        sort = sorting(bucket.astype(np.uint64) << np.uint64(49) | rest.astype(np.uint64) << np.uint64(17)) if order else slice(None)
        for sums in run_hashes(facts):
            pass
        by_facts, first = alike(sums)
        code = np.empty(len(keys), np.min_scalar_type(len(first) - 1))
        code[by_facts] = np.repeat(np.arange(len(first), dtype=code.dtype), np.diff(first, append=len(keys)))
        arrays = {
            "kinds": narrow(facts[:, by_facts[first]].T),
            "rest": rest[sort],
            "starts": np.searchsorted(bucket, np.arange(BUCKETS + 1)).astype(np.uint32),
            "code": code[sort],
        }
        table = np.empty(1, [(name, array.dtype, array.shape) for name, array in arrays.items()])
        for name, array in arrays.items():
            table[name][0] = array
        save(f"{self.folder}/runs-{order}-{shard}.npy", table)

    def facts(self, order: int, keys: np.ndarray, columns: int) -> np.ndarray:
        """The facts of each hash; zeros for unknown ones."""
        distinct, back = np.unique(keys, return_inverse=True)
        rows = np.zeros((len(distinct), columns), np.int64)
        edges = np.searchsorted(self.shard_of(distinct), np.arange(self.shards + 1))
        for s in np.flatnonzero(np.diff(edges)):
            if not (held := mapped(f"{self.folder}/runs-{order}-{s}.npy")):
                continue
            bucket, rest = self.split(order, distinct[edges[s] : edges[s + 1]])
            low, high = (held["starts"][bucket + k].astype(np.int64) for k in (0, 1))
            last = high - 1
            while (low < high).any():  # a binary search in every bucket at once
                middle = np.minimum((low + high) // 2, len(held["rest"]) - 1)
                below = (low < high) & (held["rest"][middle] < rest)
                low, high = np.where(below, middle + 1, low), np.where(below, high, np.minimum(middle, high))
            hit = np.flatnonzero((low <= last) & (held["rest"][np.minimum(low, len(held["rest"]) - 1)] == rest))
            rows[edges[s] + hit] = held["kinds"][held["code"][low[hit]]]
        return rows[back]

    def words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number in the vocabulary, ``MAX_WORDS`` for unknown ones, and its count."""
        *_, keys = run_hashes(halves(words))
        number, count = self.facts(0, keys, 2).T
        return np.where(count > 0, number, MAX_WORDS).astype(np.uint32), count

    def runs(self, number: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each token the run of ``order`` words that it ends; ends fill up before a text."""
        [end], _ = self.words(np.array([END]))
        rows = [number]
        while len(rows) < self.order:
            before = np.concatenate([[end], rows[-1][:-1]]).astype(np.uint32)
            before[ends[:-1]] = end
            rows.append(before)
        return np.stack(rows)

    def chances(self, words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token its count in training and its probability after the tokens before it."""
        number, counts = self.words(words)
        chance = np.full(len(words), 1 / (self.n_words + 1))
        if not self.train_tokens:
            return counts, chance
        blank = run_hashes(np.repeat(self.words(np.array([END]))[0], self.order)[:, None])
        total, once, twice, often = self.seen[0, [0, 1, 2, 5]]
        for k, keys in enumerate(run_hashes(self.runs(number, ends)), 1):
            d = kneser_ney_discounts(self.seen[k - 1, 1:5].astype(float))
            facts = self.facts(k, keys, FACTS if k < self.order else 1)
            n = facts[:, 0]
            rest = d[1] * once + d[2] * twice + d[3] * often
            chance = np.where(total > 0, (n - d[np.minimum(n, 3)] + rest * chance) / np.maximum(total, 1), chance)
            if k < self.order:  # what comes before a token is the run that the last one ended
                before = np.concatenate([facts[:1], facts[:-1]])
                before[ends[:-1]] = self.facts(k, next(blank), FACTS)
                total, once, twice, often = before[:, 1:].T
        return counts, chance


def shared_path(docs: DataFrame) -> str:
    """A new folder below the session's shared folder, as a path that tasks can open."""
    url = urlparse(fresh_dir(docs.sparkSession, "word-model"))
    if url.scheme not in ("", "file"):
        raise ValueError("the word model needs a shared folder that is mounted on every machine")
    return unquote(url.path)


def train_word_model(docs: DataFrame, order: int = 3) -> WordModel:
    """Counts words and runs of up to ``order`` words in all texts of ``docs`` (``text``; null counts
    as empty)."""
    texts = docs.select(utf8(F.col("text")).alias("text"))
    size = texts.agg(F.sum(F.length("text") + 8)).first()[0] or 0
    model = WordModel(shared_path(docs), order, shards=size // BYTES_A_SHARD + 1)
    os.makedirs(model.folder, exist_ok=True)
    packets = "shard long, n long, runs binary, vals binary, seen array<long>"
    nothing = [0] * 6 * order

    def dealt(keys: np.ndarray, runs: np.ndarray, values: np.ndarray, seen: list[int]) -> pa.RecordBatch:
        """A packet for each shard, and one with ``seen`` alone."""
        edges = np.searchsorted(model.shard_of(keys), np.arange(model.shards + 1))
        used = np.flatnonzero(np.diff(edges))
        parts = [packet(runs[:, edges[s] : edges[s + 1]], values[:, edges[s] : edges[s + 1]]) for s in used]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([*used.tolist(), 0], pa.int64()),
                pa.array([*np.diff(edges)[used].tolist(), 0], pa.int64()),
                pa.array([*(held for held, _ in parts), b""], pa.binary()),
                pa.array([*(held for _, held in parts), b""], pa.binary()),
                pa.array([*[nothing] * len(used), seen], pa.list_(pa.int64())),
            ],
            ["shard", "n", "runs", "vals", "seen"],
        )

    def once(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return runs, np.ones((1, runs.shape[1]), np.uint8)

    def counted(runs_of: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                held = [runs_of(words, ends) for words, ends in tokens(*bytes_of(batch.column(0)))]
                if held:
                    yield dealt(*summed(*(np.hstack(part) for part in zip(*held, strict=True))), nothing)

        return texts.mapInArrow(count, packets)

    def gathered(shard: pa.Table, words: int, columns: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        runs, values = [np.zeros((words, 0), np.uint32)], [np.zeros((columns, 0), np.uint8)]
        for n, run, value in zip(*(shard[c].to_pylist() for c in ("n", "runs", "vals")), strict=True):
            if n:
                held = opened(run, value, words, columns, n)
                runs.append(held[0])
                values.append(held[1])
        return summed(np.hstack(runs), np.hstack(values))

    def write_words(shard: pa.Table) -> pa.Table:
        s = shard["shard"][0].as_py()
        keys, _, counts = gathered(shard, 2, 1)
        # Frequent words get small numbers, so that runs of them pack well.
        rank = np.empty(len(keys), np.int64)
        rank[np.argsort(-counts[0].astype(np.int64))] = np.arange(len(keys))
        if len(keys) * model.shards >= MAX_WORDS:
            raise ValueError(f"the texts hold more than {MAX_WORDS} different words")
        model.store(0, s, keys, np.stack([rank * model.shards + s, counts[0]]))
        return pa.table({"n": [len(keys)], "tokens": [int(counts.sum())]})

    written = (
        counted(lambda words, ends: summed(*once(halves(words)))[1:])  # most words come again soon, most runs don't
        .groupBy("shard")
        .applyInArrow(write_words, "n long, tokens long")
        .agg(F.sum("n"), F.sum("tokens"))
        .first()
    )
    model.n_words, model.train_tokens = written[0] or 0, written[1] or 0

    def write_runs(k: int) -> Callable[[pa.Table], pa.Table]:
        def write(shard: pa.Table) -> pa.Table:
            keys, runs, values = gathered(shard, k, FACTS if k < order else 1)
            model.store(k, shard["shard"][0].as_py(), keys, values)
            n = values[0]
            seen = np.sum(shard["seen"].to_pylist(), axis=0).reshape(order, 6)
            seen[k - 1] = [n.sum(), *((n == c).sum() for c in (1, 2, 3, 4)), (n > 2).sum()]
            if k == 1:
                keys, runs, gives = keys[:0], runs[:, :0], values[:, :0]
            else:
                # The run without its first word follows one more word; that without its last goes on.
                runs, n = picked(runs, np.flatnonzero(n)), n[n > 0]
                gives = np.zeros((FACTS, 2 * len(n)), np.min_scalar_type(int(n.max(initial=1))))
                gives[0, : len(n)] = 1
                gives[1:, len(n) :] = n, n == 1, n == 2, n > 2
                keys, runs, gives = summed(np.hstack([runs[:-1], runs[1:]]), gives)
            return pa.Table.from_batches([dealt(keys, runs, gives, seen.ravel().tolist())])

        return write

    rows = counted(lambda words, ends: once(model.runs(model.words(words)[0], ends)))
    for k in range(order, 0, -1):
        rows = rows.groupBy("shard").applyInArrow(write_runs(k), packets)
    model.seen = np.sum([nothing, *(row["seen"] for row in rows.select("seen").collect())], axis=0).reshape(order, 6)
    return model


def score_texts(docs: DataFrame, model: WordModel) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``score`` (log10 probability of the text) and
    ``base_score`` (the same under word counts with one added). Null and empty texts are a lone
    end; other columns are ignored. Perplexity is ``10 ** (-score / n_tokens)``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        below = np.log10(model.train_tokens + model.n_words + 1)
        for batch in batches:
            parts = []
            for words, ends in tokens(*bytes_of(batch.column(1))):
                counts, chances = model.chances(words, ends)
                columns = (np.ones(len(words)), counts > 0, np.log10(chances), np.log10(counts + 1) - below)
                parts.append(np.stack([np.add.reduceat(c.astype(float), ends[:-1]) for c in columns]))
            sums = np.hstack(parts) if parts else np.zeros((4, 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(np.int64)),
                 pa.array(sums[2]), pa.array(sums[3])],
                ["doc_id", "n_tokens", "n_known", "score", "base_score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", utf8(F.col("text")).alias("text")).mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, score double, base_score double"
    )
