"""The manifest against a tree that is hashed anew for every changed document."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from storelens.llm.manifest import verified_manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree_root(nodes, at=None):
    """The root, and the siblings of the node ``at`` on the way up."""
    siblings = []
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        if at is not None:
            siblings += runs[at // 3][: at % 3] + runs[at // 3][at % 3 + 1 :]
            at //= 3
        nodes = [h(*run) for run in runs]
    return nodes[0], siblings


def by_rehashing(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append((row[0] is not None, row[0] or 0, leaf_of(row[:5]), leaf_of([*row[:4], row[5]])))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {name: [r[2] for r in sorted(sources[name])] for name in names}
    subroots = [tree_root(leaves[name])[0] for name in names]
    root = tree_root(subroots)[0]
    want = []
    for k, name in enumerate(names):
        for i, (known, doc_id, leaf, found) in enumerate(sorted(sources[name])):
            changed = [*leaves[name][:i], found, *leaves[name][i + 1 :]]
            folded = tree_root([*subroots[:k], tree_root(changed)[0], *subroots[k + 1 :]])[0]
            proof = tree_root(leaves[name], i)[1] + tree_root(subroots, k)[1]
            want.append((doc_id if known else None, leaf, subroots[k], root, h(*proof), folded, folded == root))
    return want


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, now string, position string, leaves long"


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_matches_rehashing_the_whole_tree(spark, levels):
    pick = random.Random(3)
    rows = [(i, pick.choice(["big", "big", "big", "é", "z", None, ""]), "en", i % 7, f"t\n{i}", f"t\n{i}" if i % 2 else f"t{i}") for i in range(150)]
    rows += [(200 + i, f"source {i}", None, None, None, None) for i in range(12)]
    rows += [(None, None, None, None, "x", ""), (None, "big", "", 0, "", None), (5, "big", "a", 1, "b", "b"), rows[0], rows[0]]
    rows += [(7, "long", "en", 1, "wörd " * 200_000, "word")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    got = verified_manifest(docs, "now", levels)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(by_rehashing(rows), key=str)


def test_single_and_no_document(spark):
    one = spark.createDataFrame([(1, "s", "en", 1, "a", "a", "", 0)], SCHEMA)
    (row,) = verified_manifest(one, "now").collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified
    assert row.proof_sha256 == h()
    assert verified_manifest(one.limit(0), "now").count() == 0
