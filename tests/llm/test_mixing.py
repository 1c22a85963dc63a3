import math

import pytest

from storelens.llm.mixing import mix_sources, mixed_documents
from tests.llm.rows import documents


def corpus(spark):
    sizes = {"big": 400, "middle": 60, "small": 5, None: 20}
    texts = [(s, i) for s, n in sizes.items() for i in range(n)]
    return documents(spark, [(k, "w " * (i % 7 + 1), None, s) for k, (s, i) in enumerate(texts)], "copies")


def tokens_taken(rows):
    taken, there = {}, {}
    for r in rows:
        taken[r.source] = taken.get(r.source, 0) + r.tokens * r.copies
        there[r.source] = there.get(r.source, 0) + r.tokens
    return taken, there


def test_repetition_limit(spark):
    rows = mix_sources(corpus(spark), max_repeats=4, block_tokens=50).collect()
    taken, there = tokens_taken(rows)
    total = sum(taken.values())
    assert len(rows) == 485 and min(r.copies for r in rows) == 1
    assert max(taken[s] / there[s] for s in there) <= 4 + 1e-9
    assert taken["small"] / there["small"] > 3
    weights = {r.source: r.weight for r in rows}
    assert sum(weights.values()) == pytest.approx(1)
    for s in there:  # off by one document at most
        assert taken[s] / total == pytest.approx(weights[s], abs=10 / total * 2)


def test_target_entropy_and_budget(spark):
    rows = mix_sources(corpus(spark), target_entropy=1.0, token_budget=900, block_tokens=50).collect()
    weights = {r.source: r.weight for r in rows}
    assert -sum(w * math.log(w) for w in weights.values()) == pytest.approx(1.0, abs=1e-3)
    taken, _ = tokens_taken(rows)
    assert 900 - 8 * 4 <= sum(taken.values()) <= 900


def test_documents_keep_their_columns(spark):
    docs = corpus(spark)
    mixed = mixed_documents(docs)
    assert mixed.count() == docs.count()
    assert set(docs.columns) | {"block", "weight", "copies_"} == set(mixed.columns)


def test_odd_rows(spark):
    odd = documents(spark, [(1, None), (1, None), (None, "", None, "a"), (2, "x" * 100_000, None, "a")])
    assert sorted(r.copies for r in mix_sources(odd).collect()) == [1, 1, 1, 1]
    assert mixed_documents(odd).count() == 4
    assert mix_sources(documents(spark, [])).count() == 0
