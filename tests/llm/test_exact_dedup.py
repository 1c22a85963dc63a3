import hashlib
import random
import re

from storelens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.rows import documents, table


def by_hand(texts):
    groups = {}
    for i, text, *_ in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    return {
        i: (min(members)[1], len(members), hashlib.sha256(bare.encode()).hexdigest())
        for bare, members in groups.items()
        for _, i in members
    }


def test_longest_then_smallest_id_stays(spark):
    rng = random.Random(1)
    words = ["a", "b", " ", "\t", "\n", "\x0b", " ", "é", "𝔘"]
    texts = [(i, "".join(rng.choices(words, k=rng.randrange(5)))) for i in range(300)]
    texts += [(300, None), (301, ""), (302, " \r\n"), (303, "word " * 40_000), (304, "word" * 40_000)]
    got = table(exact_duplicates(documents(spark, texts, "keep_id")))
    want = by_hand(texts)
    assert {i: (r["keep_id"], r["group_size"], r["text_sha256"]) for i, r in got.items()} == want
    assert all(r["kept"] == (r["keep_id"] == i) for i, r in got.items())


def test_repeated_rows_keep_one(spark):
    docs = documents(spark, [(1, "x y"), (1, "x y"), (1, "z"), (None, "xy"), (None, "n"), (2, "xy")])
    assert sum(r.kept for r in exact_duplicates(docs).collect()) == 3
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "n"), (1, "x y"), (1, "z")]


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
