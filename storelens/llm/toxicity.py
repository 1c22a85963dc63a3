"""Insults in text, found by a support vector machine over a gapped string kernel.

Two strings are alike when they share subsequences of four characters, gaps allowed but
discounted, so ``m.o.r.o.n`` still resembles ``moron``. Short windows of labelled sentences train
the machine in the space that a set of landmark strings spans (Nystroem). As the kernel is a plain
sum over subsequences, the trained machine folds into one weight for each subsequence, and a
text is scored in one pass: the weights are summed over every window, and the worst window counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.buffers import bytes_of, utf8
from storelens.llm.tables import in_sample, sent_if_small, stored

#: Where the four characters lie: none, one, two or three gaps of one character each.
PATTERNS = ((1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4), (1, 3, 5), (2, 3, 5), (2, 4, 5), (2, 4, 6))
GAP_DISCOUNT = 0.7
DISCOUNTS = np.array([GAP_DISCOUNT ** (p[-1] - 3) for p in PATTERNS], np.float32)
SPAN = 6  # bytes that a subsequence may reach beyond its first
WINDOW = 12
LANDMARKS = 1_200
TRAINING_ROWS = 3_000
TRAINING_CHARS = 20_000
TOXIC_FROM = 0.7
SYMBOLS = 32
CHUNK = 1 << 18


def _symbols() -> np.ndarray:
    """Letters without case; one symbol each for blanks, other ASCII and the bytes of others."""
    table = np.full(256, 28, np.int32)
    for i in range(26):
        table[65 + i] = table[97 + i] = i + 1
    table[[32, *range(9, 14)]] = 27
    table[128:192] = 29
    table[192:] = 30
    return table


_SYMBOL = _symbols()


def subsequences(data: np.ndarray) -> np.ndarray:
    """(patterns, bytes): the subsequences that begin at each byte, as numbers below 32 ** 4.
    Beyond the end lie blanks."""
    s = np.concatenate([_SYMBOL[data], np.full(SPAN, 27, np.int32)])
    n = len(data)
    at = lambda k: s[k : n + k]
    return np.stack([((at(0) * 32 + at(a)) * 32 + at(b)) * 32 + at(c) for a, b, c in PATTERNS])


@dataclass
class ToxicityModel:
    weights: np.ndarray  # of each subsequence
    slope: float
    offset: float

    def window_sums(self, data: np.ndarray) -> np.ndarray:
        """For each byte the decision value of the window that begins there."""
        each = np.zeros(len(data), np.float64)
        for k, discount in enumerate(DISCOUNTS):
            each += discount * self.weights[subsequences_of(data, k)]
        sums = np.concatenate([[0.0], np.cumsum(each)])
        ends = np.minimum(np.arange(len(data)) + WINDOW, len(data))
        return sums[ends] - sums[:-1]

    def worst(self, text: np.ndarray) -> tuple[float, int]:
        """The highest decision value of any window of ``text``, and where it begins."""
        best = (0.0, 0)
        for i in range(0, max(len(text), 1), CHUNK):
            # What follows the chunk completes its last windows and begins none of its own.
            sums = self.window_sums(text[i : i + CHUNK + WINDOW + SPAN])[:CHUNK]
            if len(sums) and sums.max() > best[0]:
                best = (float(sums.max()), i + int(sums.argmax()))
        return best

    def chance(self, value: np.ndarray | float) -> np.ndarray | float:
        return 1 / (1 + np.exp(-np.clip(self.slope * value + self.offset, -50, 50)))


def subsequences_of(data: np.ndarray, k: int) -> np.ndarray:
    s = np.concatenate([_SYMBOL[data], np.full(SPAN, 27, np.int32)])
    n, (a, b, c) = len(data), PATTERNS[k]
    return ((s[:n] * 32 + s[a : n + a]) * 32 + s[b : n + b]) * 32 + s[c : n + c]


class Landmarks:
    """The kernel against a set of windows. Of all pairs of a subsequence and a landmark, only those
    that occur are held, by subsequence."""

    def __init__(self, windows: np.ndarray):
        self.count = len(windows)
        owner = np.repeat(np.arange(self.count), windows[0].size)
        values = np.tile(np.repeat(DISCOUNTS, windows.shape[2]), self.count)
        # A subsequence that a landmark repeats, such as blanks, is one pair.
        pairs, pair = np.unique(windows.reshape(-1) * np.int64(self.count) + owner, return_inverse=True)
        self.features, self.owner = pairs // self.count, pairs % self.count
        self.value = np.bincount(pair, values)
        self.first = np.searchsorted(self.features, np.arange(SYMBOLS**4 + 1)).astype(np.int32)

    def kernel(self, windows: np.ndarray, at_once: int = 8) -> np.ndarray:
        found = np.zeros((len(windows), self.count), np.float32)
        for i in range(0, len(windows), at_once):
            part = windows[i : i + at_once]
            asked = part.reshape(-1)
            first, times = self.first[asked], self.first[asked + 1] - self.first[asked]
            window = np.repeat(np.arange(len(asked)) // part[0].size, times)
            pair = np.arange(len(window)) + np.repeat(first - (np.cumsum(times) - times), times)
            discount = np.tile(np.repeat(DISCOUNTS, windows.shape[2]), len(part))
            sums = np.bincount(
                window * self.count + self.owner[pair],
                np.repeat(discount, times) * self.value[pair],
                len(part) * self.count,
            )
            found[i : i + at_once] = sums.reshape(len(part), -1)
        return found

    def folded(self, parts: np.ndarray) -> np.ndarray:
        """One weight for each subsequence, from the part that each landmark has."""
        sums = np.bincount(self.features, self.value * parts[self.owner], SYMBOLS**4)
        return sums.astype(np.float32)


def window_at(text: np.ndarray, start: int) -> np.ndarray:
    held = subsequences(text[start : start + WINDOW + SPAN])[:, :WINDOW]
    blank = subsequences(np.full(1, 32, np.uint8))
    return np.hstack([held, np.repeat(blank, WINDOW - held.shape[1], 1)])


def machine(kernel: np.ndarray, labels: np.ndarray, cost: float = 0.1) -> np.ndarray:
    """A linear support vector machine with squared hinge loss and no bias term but the last column,
    solved by Newton steps."""
    w = np.zeros(kernel.shape[1])
    share = np.where(labels > 0, 0.5 / max((labels > 0).sum(), 1), 0.5 / max((labels < 0).sum(), 1))
    share *= cost * len(labels)
    for _ in range(30):
        active = labels * (kernel @ w) < 1
        products, sums = np.eye(len(w)), np.zeros(len(w))
        for part in np.array_split(np.flatnonzero(active), len(kernel) // 1_000 + 1):
            rows, c = kernel[part], share[part]
            products += rows.T @ (c[:, None].astype(rows.dtype) * rows)
            sums += rows.T @ (c * labels[part])
        new = np.linalg.solve(products, sums)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def suspicious_starts(texts: list[np.ndarray], toxic: np.ndarray) -> list[np.ndarray]:
    """Where each toxic text holds a string that many toxic texts and hardly any clean one have: up
    to three places, the most telling first. Strings have six or eight bytes."""
    found: list[list[tuple[float, int]]] = [[] for _ in texts]
    for length in (6, 8):
        powers = np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, length + 1, dtype=np.uint64)
        hashes = []
        for text in texts:
            s = np.concatenate([[27], _SYMBOL[text], np.full(length, 27)]).astype(np.uint64) + np.uint64(1)
            mixed = sum(s[k : k + len(text)] * powers[k] for k in range(length))
            hashes.append((mixed >> np.uint64(42)).astype(np.int32))
        counts = np.zeros((2, 1 << 22), np.float32)
        for held, label in zip(hashes, toxic, strict=True):
            counts[int(label), np.unique(held)] += 1
        clean, bad = (counts[k] / float(max((toxic == k).sum(), 1)) for k in (0, 1))
        least = max(3 / max(toxic.sum(), 1), 0.01)
        odds, told = np.zeros_like(bad), bad >= least
        odds[told] = np.log((bad[told] + 1e-4) / (clean[told] + least / 8))
        for i in np.flatnonzero(toxic):
            value = odds[hashes[i]]
            for at in np.argsort(-value)[:12]:
                if value[at] > 1.5:
                    found[i].append((float(value[at]), max(int(at) - 1, 0)))
    starts = []
    for places in found:
        kept: list[int] = []
        for _, at in sorted(places, key=lambda p: -p[0]):
            if len(kept) < 3 and all(abs(at - k) >= WINDOW for k in kept):
                kept.append(at)
        starts.append(np.array(kept, int))
    return starts


def spread_out(text: np.ndarray, start: int, sign: int) -> np.ndarray:
    """The string at ``start`` with ``sign`` put between its characters, as a window."""
    held = text[start : start + WINDOW]
    return window_at(np.insert(held, np.arange(2, len(held)), sign), 0)


def fit(texts: list[np.ndarray], toxic: np.ndarray, rounds: int = 4) -> ToxicityModel:
    """Learns from windows: telling places of toxic texts against random places of clean ones, and
    then, with each new machine, against the worst places of clean ones as well."""
    rng = np.random.default_rng(11)
    seeds = suspicious_starts(texts, toxic)
    positives = [window_at(t, int(at)) for t, places in zip(texts, seeds, strict=True) for at in places]
    spread = [
        spread_out(t, int(at), ord(sign))
        for t, places in zip(texts, seeds, strict=True)
        for at, sign in zip(places, ". .", strict=False)
    ]
    positives += spread
    clean = np.flatnonzero(toxic == 0)
    negatives = [window_at(texts[i], int(rng.integers(max(len(texts[i]) - WINDOW, 1)))) for i in clean]
    model = ToxicityModel(np.zeros(SYMBOLS**4, np.float32), 0.0, 0.0)
    for _ in range(rounds if positives else 0):
        windows = np.array(positives + negatives)
        labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
        picked = np.concatenate([
            rng.permutation(len(positives))[: LANDMARKS // 2],
            len(positives) + np.arange(len(negatives))[-(LANDMARKS // 2) :],
        ])
        landmarks = Landmarks(windows[picked])
        sizes, vectors = np.linalg.eigh(landmarks.kernel(windows[picked]))
        root = vectors / np.sqrt(np.maximum(sizes, 1e-3 * sizes.max()))
        mapped = np.ones((len(windows), len(root) + 1), np.float32)
        np.matmul(landmarks.kernel(windows), root, out=mapped[:, :-1])
        w = machine(mapped, labels)
        model = ToxicityModel(landmarks.folded(root @ w[:-1]), 1.0, 0.0)
        del landmarks, mapped  # before the next round builds its own
        found = sorted(((*model.worst(texts[i]), i) for i in clean))
        negatives += [window_at(texts[i], at) for _, at, i in found[len(found) // 2 :]]
    values = [model.worst(t)[0] for t in texts]
    # Insults with inserted characters count too, or their lower values would seem harmless.
    values += [float(DISCOUNTS @ model.weights[window].sum(1)) for window in spread]
    model.slope, model.offset = logistic(np.array(values), np.append(toxic, np.ones(len(spread))))
    return model


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn decision values into chances; lightly held towards 0."""
    rows = np.stack([x, np.ones_like(x)], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -50, 50)))
        hessian = rows.T @ (rows * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        w -= np.linalg.solve(hessian, rows.T @ (p - y) + 1e-2 * w)
    return max(float(w[0]), 0.0), float(w[1])


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, max_chars: int = TRAINING_CHARS
) -> ToxicityModel | None:
    """A model from the texts of at most ``max_rows`` labelled documents, chosen by a hash of their
    id. ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other
    values are ignored). Of a text of more than ``max_chars`` characters a part of that length is
    read, from anywhere in it. None unless both labels occur."""
    known = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
    chosen = stored(known.filter(in_sample(F.col("doc_id"), known.count(), max_rows)), "labelled")
    beyond = F.greatest(F.length("text") - max_chars, F.lit(0))
    place = F.pmod(F.xxhash64("doc_id"), beyond + 1).cast("int") + 1
    rows = (
        docs.select("doc_id", "text").join(sent_if_small(chosen, chosen.count()), "doc_id")
        .filter("text != ''")
        .select(F.substring("text", place, F.lit(max_chars)).alias("text"), "toxic", F.xxhash64("doc_id").alias("at"))
        .orderBy("at", "text", "toxic")
        .limit(max_rows)
        .collect()
    )
    toxic = np.array([r["toxic"] for r in rows], int)
    if len(set(toxic)) < 2:
        return None
    return fit([np.frombuffer(r["text"].encode(), np.uint8) for r in rows], toxic)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.7) for every row of
    ``docs`` (``doc_id``, ``text``). Null and empty texts get the score of a text without any
    sign of an insult; without a model all scores are 0. Other columns are ignored."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            if model is not None and batch.num_rows:
                offsets, data = bytes_of(batch.column(1))
                worst = [model.worst(data[a:b])[0] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                scores = model.chance(np.array(worst))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    texts = docs.select("doc_id", utf8(F.col("text")).alias("text"))
    return texts.mapInArrow(score, f"doc_id {kind}, score double").withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )
