import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from storelens.llm import perplexity
from storelens.llm.perplexity import kneser_ney_discounts, score_texts, train_word_model
from tests.llm.rows import documents, table


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


class ByHand:
    """The model from plain counts; None is the end of a text and stands before it."""

    def __init__(self, texts, order):
        self.order, self.words, longest = order, Counter(), Counter()
        for text in texts:
            held = tokens(text)
            self.words.update(held)
            padded = [None] * (order - 1) + held
            longest.update(tuple(padded[i : i + order]) for i in range(len(held)))
        self.counts = {order: longest}
        for k in range(order - 1, 0, -1):
            self.counts[k] = Counter(run[1:] for run in self.counts[k + 1])
        self.after, self.discounts = defaultdict(list), {}
        for k, counts in self.counts.items():
            seen = Counter(counts.values())
            self.discounts[k] = kneser_ney_discounts(np.array([float(seen[c]) for c in (1, 2, 3, 4)]))
            for run, n in counts.items():
                self.after[run[:-1]].append(n)

    def chance(self, before, word):
        """The chance of ``word`` after the tuple ``before``, and so on down to no word before."""
        k = len(before) + 1
        lower = self.chance(before[1:], word) if before else 1 / (len(self.words) + 1)
        after, d = self.after[before], self.discounts[k]
        if not after:
            return lower
        n = self.counts[k][(*before, word)]
        return (n - d[min(n, 3)] + sum(d[min(c, 3)] for c in after) * lower) / sum(after)

    def score(self, held):
        padded = [None] * (self.order - 1) + held
        return sum(
            math.log10(self.chance(tuple(padded[i : i + self.order - 1]), w)) for i, w in enumerate(held)
        )


@pytest.mark.parametrize("order, shard_bytes", [(3, perplexity.BYTES_A_SHARD), (3, 1_000), (2, 1_000), (1, 1_000)])
def test_matches_a_model_counted_by_hand(spark, monkeypatch, order, shard_bytes):
    monkeypatch.setattr(perplexity, "BYTES_A_SHARD", shard_bytes)
    rng = random.Random(8)
    text = lambda: " ".join(rng.choice(["the", "The", f"w{int(rng.paretovariate(0.7)) % 500}", "é"]) for _ in range(rng.randrange(30)))
    train = [text() for _ in range(150)] + [None, "", " \t"]
    model, hand = train_word_model(documents(spark, list(enumerate(train))), order), ByHand(train, order)
    assert model.train_tokens == sum(hand.words.values()) and model.n_words == len(hand.words)
    before = ("the", "é")[: order - 1]
    assert sum(hand.chance(before, w) for w in [*hand.words, "never seen"]) == pytest.approx(1)
    held = [text() + " new" * (k % 3) for k in range(40)] + ["new the", "", None]
    got = table(score_texts(documents(spark, list(enumerate(held)), "score_"), model))
    for i, t in enumerate(held):
        seen = tokens(t)
        assert got[i]["n_tokens"] == len(seen) and got[i]["n_known"] == sum(hand.words[w] > 0 for w in seen)
        base = sum(math.log10((hand.words[w] + 1) / (model.train_tokens + len(hand.words) + 1)) for w in seen)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["score"] == pytest.approx(hand.score(seen))


def test_empty_tables_and_long_texts(spark):
    model = train_word_model(documents(spark, []))
    [row] = score_texts(documents(spark, [(None, "word " * 100_000)]), model).collect()
    assert row.n_tokens == 100_001 and row.n_known == 0 and row.score == row.base_score == 0
    assert score_texts(documents(spark, []), model).count() == 0


def test_adding_up_and_storing_runs_takes_little_memory(tmp_path):
    n = 400_000
    runs = np.random.default_rng(5).integers(0, n, (2, n), np.uint32)
    values = np.ones((perplexity.FACTS, n), np.uint8)
    tracemalloc.start()
    try:
        keys, _, sums = perplexity.summed(runs, values)
        perplexity.WordModel(str(tmp_path), order=3, shards=1).store(2, 0, keys, sums)
        assert tracemalloc.get_traced_memory()[1] < 100 * n
    finally:
        tracemalloc.stop()
    assert sums.sum() == values.size


def test_hashes_that_differ_only_in_their_lowest_bits_are_sorted():
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 40, 5_000, np.uint64) << np.uint64(40) | rng.integers(0, 9, 5_000, np.uint64)
    for held in (keys, keys[:1], keys[:0]):
        assert (held[perplexity.sorting(held)] == np.sort(held)).all()
