import random

from storelens.llm import jaccard
from storelens.llm.jaccard import drop_near_duplicates, near_duplicates
from tests.llm.rows import documents


def shingle_set(text, n):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").split(" ") if w]
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def by_hand(texts, n, percent):
    sets = [(i, shingle_set(t, n)) for i, t, *_ in texts]
    root = {i: i for i, _ in sets}
    def find(i):
        return i if root[i] == i else find(root[i])
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets}


def edited(rng, words, most):
    words = list(words)
    for _ in range(rng.randrange(most + 1)):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return words


def test_components_match_all_pairs(spark):
    rng = random.Random(9)
    texts = []
    for size in [*range(1, 40), *rng.choices(range(40, 600), k=25)]:
        base = [f"W{rng.randrange(10**6)}" for _ in range(size)]
        for _ in range(rng.randrange(1, 9)):  # chains of edits as well as stars
            base = edited(rng, base, max(1, size // 60)) if rng.random() < 0.7 else base
            texts.append(" ".join(base if rng.random() < 0.9 else base[: rng.randrange(len(base)) + 1]))
    passage = " ".join(f"p{i}" for i in range(60))
    texts += [passage + "\t" + " ".join(f"q{rng.randrange(10**6)}" for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    rng.shuffle(texts)
    texts = [*enumerate(texts), (10_000, None), (10_001, ""), (10_002, " \t"), (10_003, "word " * 50_000)]
    docs = documents(spark, texts, "component_id")
    for n, percent in ((4, 85), (5, 80)):
        want = by_hand(texts, n, percent)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, n, percent).collect()}
        assert len({c for _, c in want.values()}) < len(texts) - 50
        assert got == want
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {c for _, c in want.values()}


def test_odd_rows(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "d e f"), (2, "d e f"), (None, "a b c"), (3, "a b c")]
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(documents(spark, rows)).collect())
    assert got == [(0, 0), (1, 1), (1, 1), (1, 1), (2, 1), (3, 1)]
    assert near_duplicates(documents(spark, [])).count() == 0
    assert drop_near_duplicates(documents(spark, rows)).count() == 4


def test_large_tiles_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 3)
    rng = random.Random(2)
    base = [f"w{i}" for i in range(120)]
    texts = [(k, " ".join(edited(rng, base, 12))) for k in range(80)]
    want = by_hand(texts, 4, 85)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, texts), 4, 85).collect()}
    assert got == want and 2 < len({c for _, c in want.values()}) < 80


def test_large_tiles_do_not_outgrow_a_task(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 5)
    monkeypatch.setattr(jaccard, "SHARD_ROWS", 10)
    apart = spark.range(1, 101).selectExpr(
        "7L as key", "id as doc_id", "id as component", "100L as sets", "cast(id as int) as place"
    )
    sets = spark.range(1, 101).selectExpr("id as doc_id", "50L as n_shingles", "cast('x' as binary) as bits")
    met = jaccard.blocks_met(apart, sets)
    sizes = [r["count"] for r in met.groupBy("shard").count().collect()]
    assert sum(sizes) == 100 * 20 and max(sizes) <= 10
    assert jaccard.pairs_apart(apart, sets, 80).count() == 100 * 99 // 2
