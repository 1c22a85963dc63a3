"""What the corpus jobs hold out from their models, and the columns they return."""

import re
from zlib import crc32

from storelens.llm import jobs


def test_likelihoods_learn_from_documents_outside_the_held_out_fold(spark, sf0001):
    got = jobs.text_likelihoods(spark, sf0001)
    assert got.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rows = got.collect()
    words = {
        r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) + 1
        for r in jobs.documents(spark, sf0001).collect()
    }
    held = {i for i in words if crc32(str(i).encode()) % 7 == 2}
    assert {r.doc_id for r in rows if r.held_out} == held and len(rows) == len(words)
    assert {r.doc_id: r.n_tokens for r in rows} == words
    assert {r.train_tokens for r in rows} == {sum(n for i, n in words.items() if i not in held)}
    assert all(r.n_known == r.n_tokens for r in rows if not r.held_out)


def test_languages_hold_out_a_fifth(spark, sf0001):
    got = jobs.text_languages(spark, sf0001)
    assert got.columns == ["doc_id", "held_out", "lang_pred", "score"]
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) for r in got.collect())


def test_toxicity_holds_out_a_third(spark, sf0001):
    got = jobs.toxic_texts(spark, sf0001)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    for r in got.collect():
        assert r.held_out == (crc32(str(r.doc_id).encode()) % 3 == 1)
        assert r.predicted == (r.score >= 0.7)
