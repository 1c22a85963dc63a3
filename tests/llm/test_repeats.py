import hashlib
import random
from pathlib import Path

import pyarrow as pa

from storelens.llm import repeats
from storelens.llm.repeats import first_and_later, repeat_digest, without_repeats
from storelens.workspace import shared_dir
from tests.llm.rows import documents, table


def by_hand(texts, length=100):
    seen, result = set(), {}
    for i, text in sorted(texts, key=lambda t: (t[0] is None, t[0])):
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - length + 1):
            if data[p : p + length] in seen:
                gone[p : p + length] = [True] * length
            seen.add(data[p : p + length])
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        result[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return result


def test_matches_a_search_of_everything(spark):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passages = [text(n) for n in (60, 99, 100, 101, 130, 400, 900)]
    texts = []
    for i in range(250):
        parts = [text(rng.randrange(300)) for _ in range(3)]
        parts.insert(rng.randrange(4), rng.choice(passages)[rng.randrange(5) :])
        parts.insert(rng.randrange(4), rng.choice(passages))
        texts.append((i, "".join(parts)))
    texts += [(300 + k, texts[k][1]) for k in range(0, 60, 3)]  # whole copies
    texts += [(400, "for " * 300), (401, "x" + "for " * 80), (402, "a" * 99), (403, "a" * 100), (404, "a" * 101)]
    texts += [(405, None), (406, ""), (None, passages[-1]), (407, passages[5] * 3)]
    rng.shuffle(texts)
    got = {
        i: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"])
        for i, r in table(repeat_digest(documents(spark, texts, "kept"))).items()
    }
    assert got == by_hand(texts)


def test_odd_tables(spark):
    text = " ".join(map(str, range(60)))
    rows = documents(spark, [(1, text), (1, text), (2, text)])
    assert sorted(len(r.kept) for r in without_repeats(rows).collect()) == [0, len(text), len(text)]
    assert without_repeats(documents(spark, [])).count() == 0
    assert without_repeats(documents(spark, [(1, None)])).first().n_bytes == 0


def test_a_common_line_is_not_sorted_in_one_shard(spark, monkeypatch):
    bound = 8_000
    search = repeats.equal_strings

    def bounded(data, starts, length):
        assert len(data) <= 3 * bound
        return search(data, starts, length)

    monkeypatch.setattr(repeats, "SHARD_BYTES", bound)
    monkeypatch.setattr(repeats, "equal_strings", bounded)
    rng = random.Random(6)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    line, ends = text(80), [text(90) for _ in range(40)]
    texts = [(i, text(120) + line + (rng.choice(ends) if i % 3 else text(90))) for i in range(600)]
    texts += [(600 + k, "-" * (100 + k)) for k in range(150)]
    got = {
        i: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"])
        for i, r in table(repeat_digest(documents(spark, texts, "kept"))).items()
    }
    assert got == by_hand(texts)


def test_texts_that_share_an_id_are_searched_one_by_one(spark):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    known, other, short, passage = text(400), text(300), text(120), text(150)
    texts = [(1, known), (None, known), (None, other), (None, short), (None, text(50) + passage), (None, passage)]
    texts += [(5, known), (5, text(200)), (5, short + other), (6, text(130))]
    rows = without_repeats(documents(spark, texts)).collect()
    kept = sorted((r.doc_id or 0, r.n_bytes, len(r.kept)) for r in rows)
    passages = [k for k in kept if k[0] == 0 and k[1] in (150, 200)]
    assert passages in ([(0, 150, 0), (0, 200, 200)], [(0, 150, 150), (0, 200, 50)])
    assert [k for k in kept if k not in passages] == [
        (0, 120, 0), (0, 300, 0), (0, 400, 0), (1, 400, 400), (5, 200, 200), (5, 400, 0), (5, 420, 420), (6, 130, 130),
    ]
    assert {bytes(r.kept).decode() for r in rows if r.n_bytes in (420, 130)} == {short + other, texts[-1][1]}


def test_no_pieces_of_the_texts_stay_on_disk(spark):
    rng = random.Random(9)
    text = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    shared = [text(4000) for _ in range(100)]
    texts = [(i, text(49) + "AB"[i // 100] + shared[i % 100]) for i in range(200)]
    folder = Path(shared_dir(spark).removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*.parquet"))
    before = size()
    rows = without_repeats(documents(spark, texts)).collect()
    assert sum(len(r.kept) for r in rows) == 200 * 50 + 100 * 4000
    assert size() - before < 200 * 4050 / 4


def test_a_text_given_twice_is_no_copy_of_itself():
    rows = {"id": [2, 1, 1, 1], "row": [2, 1, 1, 1], "start": [0, 5, 5, 9], "piece": [b"a", b"a", b"a", b"b"]}
    first, later = first_and_later(pa.table(rows))
    assert first.to_pydict() == {"id": [1, 1], "row": [1, 1], "start": [5, 9], "piece": [b"a", b"b"]}
    assert later["row"].to_pylist() == [2]
