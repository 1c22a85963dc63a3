import random
import re

from storelens.llm.decontamination import contaminated, drop_contaminated
from tests.llm.rows import documents


def shingles(text, n=5):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def by_hand(docs, items):
    found = set()
    for i, text, *_ in docs:
        for k, item in items:
            want = shingles(item)
            n = min([5, *[len(s.split()) for s in want]])
            if want and len(want & shingles(text, n)) >= 0.8 * len(want):
                found.add((i, k))
    return found


def test_matches_a_comparison_of_everything(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "ß"]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(k, " ".join(words(rng.randrange(1, 40)))) for k in range(60)] + [(60, None), (61, ""), (62, "a b"), (62, "a b")]
    docs = []
    for i in range(200):
        held = rng.choice(items)[1] or ""
        cut = held.split()
        if cut and rng.random() < 0.5:  # one word changed, anywhere
            cut[rng.randrange(len(cut))] = "other"
        docs.append((i, ", ".join(words(rng.randrange(300)) + cut + words(rng.randrange(30)))))
    docs += [(200, None), (201, ""), (202, "A  b!"), (None, items[5][1])]
    df = documents(spark, docs, "item_id")
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = [(r.doc_id, r.item_id) for r in contaminated(df, tests).collect()]
    want = by_hand(docs, items)
    assert len(want) > 50 and sorted(got, key=str) == sorted(want, key=str)
    left = drop_contaminated(df, tests)
    assert left.columns == df.columns
    assert {r.doc_id for r in left.collect()} == {d[0] for d in docs} - {i for i, _ in want}


def test_empty_tables(spark):
    none, tests = documents(spark, []), spark.createDataFrame([], "item_id long, text string")
    assert contaminated(none, tests).count() == 0
    assert drop_contaminated(documents(spark, [(1, "a")]), tests).count() == 1


def test_short_items_in_long_documents(spark):
    tests = spark.createDataFrame([(1, "What is entropy?"), (2, "Yes"), (3, "two words")], "item_id long, text string")
    long = "filler word " * 5_000
    docs = documents(spark, [(1, f"{long} what IS  entropy {long}"), (2, f"{long} yes"), (3, "words two"), (4, "is entropy")])
    found = {(r.doc_id, r.item_id, r.containment) for r in contaminated(docs, tests).collect()}
    assert found == {(1, 1, 1.0), (2, 2, 1.0)}
