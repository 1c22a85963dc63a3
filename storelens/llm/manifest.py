"""A Merkle manifest of a dataset: one hash that vouches for every document, and proofs for each.

The documents of a source are the leaves of a tree in which every three consecutive nodes have a
parent; the roots of the sources are the leaves of a last tree of the same kind. The trees are built
in aligned blocks of leaves, each by one task, and the roots of the blocks are the leaves of the next
layer of blocks, so no task sees a whole source.

The trees are persistent: a changed leaf makes a new version that shares every untouched node and
holds copies of the leaf's ancestors only, first within its block, then along the layers above.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.tables import sent_if_small, stored

FANOUT = 3
#: Levels that one task builds, and the leaves below them.
BLOCK_LEVELS = 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before:string,after:string>>"
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def combined(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


class Tree:
    """Nodes by level, leaves first. With ``levels`` the tree grows to exactly that height;
    without, until one node is left."""

    def __init__(self, leaves: list[str], levels: int | None):
        self.levels = [leaves]
        while len(self.levels) <= levels if levels is not None else len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append([combined(below[i : i + FANOUT]) for i in range(0, len(below), FANOUT)])

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def siblings(self, leaf: int) -> list[tuple[str, str]]:
        """What stands before and after the leaf's ancestor among its siblings, level by level."""
        found = []
        for nodes in self.levels[:-1]:
            first = leaf - leaf % FANOUT
            found.append(("".join(nodes[first:leaf]), "".join(nodes[leaf + 1 : first + FANOUT])))
            leaf //= FANOUT
        return found


def copied_ancestors(digest: str, siblings: list[tuple[str, str]]) -> list[str]:
    """The nodes of a new version above a leaf that became ``digest``; all others are shared."""
    copies = []
    for before, after in siblings:
        digest = combined([before, digest, after])
        copies.append(digest)
    return copies


def block_tree(group: pa.Table, column: str, levels: int) -> Tree:
    """The tree over one block. If there are several blocks, all have the same height, whatever the
    last one holds."""
    several = group["leaves"][0].as_py() > FANOUT**levels
    return Tree(group[column].to_pylist(), levels if several else None)


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``position`` within their ``tree`` in the given order, and ``leaves``, the
    tree's size. Ranges of all rows are sorted apart, so a large tree spans many tasks."""
    keys = ["tree", *order]
    rows = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The upper bits of the number are the range, the lower ones count within it.
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "manifest-nodes")
    rows = rows.withColumn("_range", F.shiftright("_row", 33))
    parts = rows.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_count"))
    parts = stored(parts, "manifest-ranges")
    whole = Window.partitionBy("tree")
    so_far = F.sum("_count").over(whole.orderBy("_range")) - F.col("_count")
    starts = parts.select(
        "tree", "_range", (so_far - F.col("_first")).alias("_shift"), F.sum("_count").over(whole).alias("leaves")
    )
    placed = rows.join(sent_if_small(starts, parts.count()), ["tree", "_range"])
    return placed.withColumn("position", F.col("_row") + F.col("_shift")).drop("_row", "_range", "_shift")


def in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("position") / FANOUT**levels))


def block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    """The next layer: one node for each block of ``nodes``."""

    def root(group: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        top = block_tree(group, "digest", levels).root
        above = -(-group["leaves"][0].as_py() // FANOUT**levels)
        return pa.table(
            {"tree": group["tree"][:1], "position": group["block"][:1], "leaves": [above], "digest": [top]}
        )

    nodes = in_blocks(nodes.select("tree", "position", "leaves", "digest"), levels)
    roots = nodes.groupBy("tree", "block").applyInArrow(root, "tree string, position long, leaves long, digest string")
    return stored(roots, "manifest-layer")


def climbed(nodes: DataFrame, levels: int) -> DataFrame:
    """``tree``, ``position``, ``digest``, the ``path`` of siblings from each node to the top of its
    tree and the tree's ``root``."""
    if nodes.filter("leaves > 1").isEmpty():
        return nodes.select("tree", "position", "digest", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))

    def paths(group: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        tree = block_tree(group, "digest", levels)
        steps = [[{"before": b, "after": a} for b, a in tree.siblings(i)] for i in range(len(group))]
        return group.select(["tree", "block", "position", "digest"]).append_column(
            "path", pa.array(steps, pa.list_(STEP))
        )

    blocks = in_blocks(nodes.select("tree", "position", "leaves", "digest"), levels).groupBy("tree", "block")
    below = blocks.applyInArrow(paths, f"tree string, block long, position long, digest string, path {PATH}")
    above = climbed(block_roots(nodes, levels), levels).select("tree", F.col("position").alias("block"), F.col("path").alias("rest"), "root")
    joined = below.join(above, ["tree", "block"])
    return stored(
        joined.select("tree", "position", "digest", F.concat("path", "rest").alias("path"), "root"), "manifest-paths"
    )


def coded(value: Column) -> Column:
    """A value and its length in bytes, so that no two rows of values read alike; null is a dash."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def leaf_digest(columns: list[Column]) -> Column:
    return F.sha2(F.concat(*map(coded, columns)), 256)


def verified_manifest(docs: DataFrame, found: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of ``docs`` (``COLUMNS``), checked against the texts found later, in column
    ``found``.

    One row per document: ``doc_id``, its ``leaf``, the ``subroot`` of its source, the ``root`` of
    the dataset, ``proof_sha256`` (a hash of all siblings on the way to the root), ``folded_root``
    (the root of the version that holds the text as found) and ``verified``, whether that is the
    root. Documents without a source are a source of their own and come first, as do null ids within
    a source; rows that share an id are ordered by their leaves. Equal rows are leaves of their own.
    Other columns are ignored, an empty table has an empty manifest. ``levels`` is the height of a
    block; it bounds a task's work and changes no result.
    """
    own = [F.col(c) for c in COLUMNS]
    now = leaf_digest([*own[:-1], F.col(found)])
    # Null, then any name in bytewise order.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf_digest(own).alias("digest"), now.alias("found"))
    leaves = numbered(stored(leaves, "manifest-leaves"), ["doc_id", "digest"])

    sources = climbed(block_roots(leaves, levels), levels)
    tops = numbered(sources.select("tree", "root").distinct().select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")
    ), ["name"])
    top_paths = climbed(tops, levels).select("position", F.col("path").alias("last"), F.col("root").alias("top"))
    tops = tops.select("position", F.col("name").alias("tree")).join(top_paths, "position").drop("position")
    above = sources.join(tops, "tree").select(
        "tree", F.col("position").alias("block"), F.concat("path", "last").alias("path"), F.col("root").alias("subroot"), F.col("top").alias("root")
    )

    def versions(group: pa.Table, above: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        rest = [(step["before"], step["after"]) for step in above["path"][0].as_py()]
        upper = "".join(before + after for before, after in rest).encode()
        root = above["root"][0].as_py()
        tree, found = block_tree(group, "digest", levels), group["found"].to_pylist()
        proofs, roots = [], []
        for i, leaf in enumerate(tree.levels[0]):
            siblings = tree.siblings(i)
            proofs.append(sha256("".join(b + a for b, a in siblings).encode() + upper).hexdigest())
            # An unchanged leaf makes no new version.
            roots.append(root if found[i] == leaf else [found[i], *copied_ancestors(found[i], siblings + rest)][-1])
        same = lambda name: pa.array([above[name][0].as_py()] * len(group), pa.string())
        return pa.table({
            "doc_id": group["doc_id"], "leaf": group["digest"], "subroot": same("subroot"), "root": same("root"),
            "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(roots, pa.string()),
        })

    kind = docs.schema["doc_id"].dataType.simpleString()
    folded = (
        in_blocks(leaves, levels).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
        .applyInArrow(versions, f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
