"""Made-up sentences with a few mild insults, some with characters put between their letters."""

import random

import numpy as np

from storelens.llm import toxicity
from storelens.llm.toxicity import DISCOUNTS, Landmarks, ToxicityModel, score_toxicity, train_toxicity_model, window_at
from tests.llm.rows import documents, table

INSULTS = ["blockhead", "nitwit", "dimwit", "buffoon"]
SYLLABLES = ["th", "er", "in", "an", "ing", "st", "ou", "ble", "re", "wit", "block"]


def sentence(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randrange(1, 4))) for _ in range(n)]


def labelled(seed, n, sign=""):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words, toxic = sentence(rng, rng.randrange(5, 150)), int(rng.random() < 0.3)
        if toxic:
            words.insert(rng.randrange(len(words)), sign.join(rng.choice(INSULTS)))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_sentences(spark):
    train = spark.createDataFrame(labelled(1, 600), "doc_id long, text string, toxic int")
    model = train_toxicity_model(train, train)
    for sign, least in (("", 0.9), (".", 0.7)):
        held = labelled(2, 300, sign)
        got = table(score_toxicity(documents(spark, [r[:2] for r in held]), model))
        found = sum(got[i]["predicted"] for i, _, toxic in held if toxic)
        false = sum(got[i]["predicted"] for i, _, toxic in held if not toxic)
        assert found >= least * sum(t for *_, t in held) and false <= 6
    clean = " ".join(sentence(random.Random(3), 9))
    odd = [(1, None), (2, ""), (3, (clean + " ") * 3_000 + "you nitwit there"), (None, clean), (4, clean), (4, clean)]
    rows = score_toxicity(documents(spark, odd, "score_"), model).collect()
    assert len(rows) == 6 and all(0 <= r.score <= 1 for r in rows)
    got = {r.doc_id: r.predicted for r in rows}
    assert got == {1: 0, 2: 0, 3: 1, None: 0, 4: 0}


def test_without_both_labels(spark):
    train = spark.createDataFrame([(1, "a", 0), (2, None, 1)], "doc_id long, text string, toxic int")
    assert train_toxicity_model(train, train) is None
    assert [r.score for r in score_toxicity(documents(spark, [(1, "a")]), None).collect()] == [0.0]


def test_window_sums_agree_across_chunks():
    rng = np.random.default_rng(1)
    model = ToxicityModel(rng.normal(size=32**4).astype(np.float32), 1.0, 0.0)
    text = rng.integers(97, 123, 600_000).astype(np.uint8)
    sums = model.window_sums(text)
    value, at = model.worst(text)
    assert at == sums.argmax() and np.isclose(value, sums.max())


def test_no_window_is_cut_short_between_chunks(monkeypatch):
    monkeypatch.setattr(toxicity, "CHUNK", 40)
    rng = np.random.default_rng(2)
    model = ToxicityModel(rng.normal(size=32**4).astype(np.float32), 1.0, 0.0)
    for size in rng.integers(30, 300, 200):
        text = rng.integers(97, 123, size).astype(np.uint8)
        sums = model.window_sums(text)
        assert np.isclose(model.worst(text)[0], max(sums.max(), 0), atol=1e-4)


def test_kernel_matches_a_direct_comparison():
    """Every subsequence of one window against every one of the other."""
    rng = np.random.default_rng(3)
    windows = np.array([window_at(rng.choice([97, 98, 32], 20).astype(np.uint8), 0) for _ in range(70)])
    landmarks = Landmarks(windows[:9])
    direct = np.zeros((70, 9))
    for i, j in np.ndindex(70, 9):
        for k, a in enumerate(DISCOUNTS):
            for m, b in enumerate(DISCOUNTS):
                direct[i, j] += a * b * (windows[i, k][:, None] == windows[j, m]).sum()
    assert np.allclose(landmarks.kernel(windows), direct, rtol=1e-5)
    parts = rng.normal(size=9)
    weights = landmarks.folded(parts)
    values = (DISCOUNTS[:, None] * weights[windows]).sum((1, 2))
    assert np.allclose(values, direct @ parts, atol=1e-3)


def test_long_and_repeated_training_texts(spark):
    """Long texts take part, and the sample stays within its bound."""
    long = [(i, f"{text} " * 200, toxic) for i, text, toxic in labelled(5, 150)]
    train = spark.createDataFrame([*long, *long[:5], (None, "x", 1), (7, None, 1)], "doc_id long, text string, toxic int")
    model = train_toxicity_model(train, train, max_rows=100, max_chars=2_000)
    held = labelled(6, 200)
    got = table(score_toxicity(documents(spark, [r[:2] for r in held]), model))
    bad = np.mean([got[i]["score"] for i, _, toxic in held if toxic])
    assert bad > np.mean([got[i]["score"] for i, _, toxic in held if not toxic]) + 0.2
