"""Language of a text, from a small convolutional network over its bytes.

Filters of several widths slide over windows of fixed length; each filter keeps its strongest
response in the window, and a softmax turns the responses into languages. A text is cut into
windows from end to end and gets the mean of their log-probabilities. Training is plain numpy on a
bounded number of labelled windows; scoring runs on Arrow batches inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.buffers import bytes_of, utf8
from storelens.llm.tables import in_sample

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
TRAINING_ROWS = 4_000
UNDETERMINED = "und"
#: Windows scored at once; their responses fit in the processor's cache.
CHUNK = 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def window_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, text of each) of windows that cover every byte of every text."""
    counts = -(-np.diff(offsets) // WINDOW)
    owner = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return offsets[owner] + nth * WINDOW, owner


def window_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row per window, in lower case, padded with blanks beyond the end of its text."""
    at = starts[:, None] + np.arange(WINDOW)
    held = _LOWER[data[np.minimum(at, len(data) - 1)]]
    return np.where(at < ends[:, None], held, np.uint8(32))


@dataclass
class LanguageModel:
    languages: list[str]
    taps: list[np.ndarray]  # for each width: (width, 256, filters)
    bias: np.ndarray  # (widths * filters,)
    out: np.ndarray  # (widths * filters, languages)
    out_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter in each window, and where it lies."""
        best, places = [], []
        for taps in self.taps:
            width = len(taps)
            n = WINDOW - width + 1
            total = taps[0].take(windows[:, :n], axis=0)
            for k in range(1, width):
                total += taps[k].take(windows[:, k : k + n], axis=0)
            places.append(total.argmax(axis=1))
            best.append(np.take_along_axis(total, places[-1][:, None], 1)[:, 0])
        return np.hstack(best) + self.bias, np.hstack(places)

    def strongest(self, windows: np.ndarray) -> np.ndarray:
        best = []
        for taps in self.taps:
            n = WINDOW - len(taps) + 1
            total = taps[0].take(windows[:, :n], axis=0)
            for k in range(1, len(taps)):
                total += taps[k].take(windows[:, k : k + n], axis=0)
            best.append(total.max(axis=1))
        return np.hstack(best) + self.bias

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        return log_softmax(np.maximum(self.strongest(windows), 0) @ self.out + self.out_bias)


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def fit(windows: np.ndarray, labels: list[str], epochs: int = 12, batch: int = 64) -> LanguageModel:
    """Minimises cross-entropy with Adam. Gradients reach only the bytes under each filter's
    strongest response."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(7)
    target = np.searchsorted(languages, labels)
    n_out = len(WIDTHS) * FILTERS
    model = LanguageModel(
        languages,
        [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(n_out, np.float32),
        rng.normal(0, 0.3, (n_out, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    params = [*model.taps, model.bias, model.out, model.out_bias]
    first = [np.zeros_like(p) for p in params]
    second = [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), batch):
            rows = order[i : i + batch]
            raw, places = model.responses(windows[rows])
            hidden = np.maximum(raw, 0)
            error = np.exp(log_softmax(hidden @ model.out + model.out_bias))
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = (error @ model.out.T) * (raw > 0)
            grads = []
            for k, taps in enumerate(model.taps):
                part = slice(k * FILTERS, (k + 1) * FILTERS)
                grad = np.zeros_like(taps)
                for j in range(len(taps)):
                    seen = np.take_along_axis(windows[rows], places[:, part] + j, 1)
                    np.add.at(grad[j], (seen, np.arange(FILTERS)), back[:, part])
                grads.append(grad)
            grads += [back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for p, g, m, v in zip(params, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def train_language_model(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """A model from at most ``max_rows`` rows of ``labelled`` (``doc_id``, ``text``, ``lang``), chosen
    by a hash, with one window from somewhere in each. A language on fewer than one row in
    ``max_rows`` may be missed. None without usable rows."""
    known = labelled.filter(F.col("lang").isNotNull())
    key = F.struct("doc_id", F.xxhash64("text"))
    spread = F.abs(F.xxhash64("text") % F.greatest(F.length("text") - WINDOW, F.lit(1)))
    rows = (
        known.filter(in_sample(key, known.count(), max_rows) & F.col("text").rlike(r"\p{L}"))
        .select("lang", F.substring("text", spread.cast("int") + 1, F.lit(WINDOW)).alias("part"), F.xxhash64(key).alias("at"))
        .orderBy("at", "lang")
        .limit(max_rows)
        .collect()
    )
    if not rows:
        return None
    parts = [r["part"].encode()[:WINDOW] for r in rows]
    offsets = np.cumsum([0, *map(len, parts)])
    windows = window_bytes(np.frombuffer(b"".join(parts), np.uint8), offsets[:-1], offsets[1:])
    return fit(windows, [r["lang"] for r in rows])


def text_chances(model: LanguageModel, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """For each text the probability of each language, over all of its windows."""
    starts, owner = window_starts(offsets)
    sums = np.zeros((len(offsets) - 1, len(model.languages)))
    for i in range(0, len(starts), CHUNK):
        part = slice(i, i + CHUNK)
        windows = window_bytes(data, starts[part], offsets[owner[part] + 1])
        np.add.at(sums, owner[part], model.log_probabilities(windows))
    counts = np.maximum(np.bincount(owner, minlength=len(sums)), 1)
    return np.exp(log_softmax(sums / counts[:, None]))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the probability of the language named. A text that is null or has no letter is
    ``und`` with score 0, as is every text when there is no model. Other columns are ignored,
    repeated rows each get their own row.
    """
    texts = docs.select(
        "doc_id",
        utf8(F.col("text")).alias("text"),
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letters"),
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.full(batch.num_rows, UNDETERMINED, object)
            scores = np.zeros(batch.num_rows)
            if model is not None and batch.num_rows:
                chances = text_chances(model, *bytes_of(batch.column(1)))
                known = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
                names[known] = np.array(model.languages, object)[chances.argmax(1)][known]
                scores[known] = chances.max(1)[known]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                ["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(score, f"doc_id {kind}, lang_pred string, score double")
