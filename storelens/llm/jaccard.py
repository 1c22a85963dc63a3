"""Documents linked by the share of word n-grams that they have in common, without loss.

Candidates come from size bands. Within the larger set's band, two sets above the threshold differ
in at most ``d`` n-grams. All n-grams are dealt over somewhat more than ``d`` tiles by hash, so two
such sets agree in a whole tile. Sets that agree in a tile are compared: bitmap signatures of their
hashes first, as bits that only one set has bound the overlap from above, then the sorted hashes.

Exact copies count as one set. Of the sets that agree in a tile, each is compared with the first.
Only in tiles whose sets are still in different components after that, all signatures are compared,
within a task and in blocks of bounded size, and only pairs that pass the bound leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storelens.llm.buffers import bytes_of, utf8
from storelens.llm.components import components
from storelens.llm.shingles import mix, shingle_sets
from storelens.llm.tables import distilled, free_name, sent_if_small, stored

#: Bits of a signature for each member of the set, and the fewest of any signature.
BITS_A_MEMBER = 4
LEAST_BITS = 256
#: Sets in a block of a tile. Two blocks at most are compared at once.
BLOCK_SETS = 2_000
#: Rows of tiles of a single block that are compared at once, on average.
SHARD_ROWS = 50_000


@cache
def band_starts(percent: int) -> np.ndarray:
    """Smallest set size of each band. Sets above the threshold lie in one band or in two adjacent
    ones."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(-(-starts[-1] * 100 // percent))
        starts[-1] = max(starts[-1], starts[-2] + 1)
    return np.array(starts)


def tile_keys(held: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the tiles of a sorted hash set. Two sets that share ``percent`` of their union have a
    key in common, unless they are equal."""
    n = len(held)
    if not n:
        return np.zeros(0, np.uint64)
    starts = band_starts(percent)
    own = int(np.searchsorted(starts, n, "right")) - 1
    keys = []
    for band in (own, own + 1):  # as the larger and as the smaller set of a pair
        most = int(starts[band + 1]) - 1
        differ = (100 - percent) * 2 * most // (100 + percent)
        if not differ:
            continue  # such sets are equal or apart
        tiles = differ + 2 + differ // 50
        tile = ((held >> np.uint64(32)) * np.uint64(tiles)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1]]))
        sums = np.add.reduceat(mix(held), first)
        keys.append(mix(sums + tile[first] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band)))
        if len(first) <= differ:
            # Too many tiles are empty for the argument to hold. Two such sets meet in one of
            # their smallest hashes instead: one more than a set above the threshold can lack.
            lacks = n - (-(-percent * n // 100))
            keys.append(mix(held[: lacks + 1] + np.uint64(band + (1 << 20))))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def signature(held: np.ndarray) -> np.ndarray:
    size = LEAST_BITS
    while size < BITS_A_MEMBER * len(held):
        size *= 2
    bits = np.zeros(size, np.uint8)
    bits[held & np.uint64(size - 1)] = 1
    return np.packbits(bits)


def folded(bits: np.ndarray, size: int) -> np.ndarray:
    """The signature that the set has with ``size`` bytes."""
    while len(bits) > size:
        bits = bits[: len(bits) // 2] | bits[len(bits) // 2 :]
    return bits


def may_link(n: int, bits: np.ndarray, others: np.ndarray, their_bits: np.ndarray, percent: int) -> np.ndarray:
    """Which of ``others`` (set sizes, with their signatures) could share ``percent`` of the union
    with a set of size ``n``. A bit that one side lacks stands for a member that it lacks."""
    only_here = np.bitwise_count(bits & ~their_bits).sum(axis=1, dtype=np.int64)
    only_there = np.bitwise_count(their_bits & ~bits).sum(axis=1, dtype=np.int64)
    most = np.minimum(n - only_here, others - only_there)
    return 100 * most >= percent * (n + others - most)


def linked(a: np.ndarray, b: np.ndarray, bits_a: np.ndarray, bits_b: np.ndarray, percent: int) -> bool:
    """Whether the sets share ``percent`` of their union."""
    size = min(len(bits_a), len(bits_b))
    there = folded(bits_b, size)[None]
    if not may_link(len(a), folded(bits_a, size), np.array([len(b)]), there, percent)[0]:
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def worth_comparing(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose signatures allow a link. Signatures are a sixteenth of
    the size of the sets, which only the remaining pairs fetch."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for n, m, x, y in zip(*(batch.column(k).to_pylist() for k in range(2, 6)), strict=True):
                size = min(len(x), len(y))
                here, there = (folded(np.frombuffer(bits, np.uint8), size) for bits in (x, y))
                kept.append(bool(may_link(n, here, np.array([m]), there[None], percent)[0]))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    side = lambda name: sets.select(
        F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("bits").alias(f"bits_{name}")
    )
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .select("a", "b", "n_a", "n_b", "bits_a", "bits_b")
        .mapInArrow(bound, "a long, b long")
        .distinct()
    )


def blocks_met(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``apart``, with ``n_shingles`` and ``bits``, once for each block that theirs
    meets (``low``, ``high``), and the ``shard`` that compares them. Two blocks of a large tile are
    a shard of their own; tiles of a single block share shards."""
    blocks = F.ceil(F.col("sets") / BLOCK_SETS)
    shards = apart.filter(F.col("sets") <= BLOCK_SETS).count() // SHARD_ROWS + 1
    return (
        apart.join(sets.select("doc_id", "n_shingles", "bits"), "doc_id")
        .withColumn("block", F.floor((F.col("place") - 1) / BLOCK_SETS))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .withColumn(
            "shard",
            F.when(blocks > 1, F.xxhash64("key", "low", "high")).otherwise(F.pmod(F.xxhash64("key"), F.lit(shards))),
        )
        .drop("other", "sets", "place")
    )


def pairs_apart(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(``a``, ``b``): sets of one tile and of different components that may be linked. ``apart``
    has ``key``, ``doc_id``, ``component``, ``sets``, the tile's size, and ``place``, the row's number
    in the tile; ``sets`` has ``n_shingles`` and ``bits`` of each ``doc_id``.

    A tile of many sets is cut into blocks, and every two blocks meet by themselves.
    """

    def compare(shard: pa.Table) -> pa.Table:
        shard = shard.combine_chunks().sort_by([("key", "ascending"), ("low", "ascending"), ("high", "ascending")])
        key, low, high, block, doc, component, n = (
            shard[c].to_numpy() for c in ("key", "low", "high", "block", "doc_id", "component", "n_shingles")
        )
        bits = shard["bits"].to_pylist()
        new = (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
        edges = np.concatenate([[0], np.flatnonzero(new) + 1, [len(key)]])
        found = [np.zeros((0, 2), np.int64)]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            size = min(map(len, bits[start:end]))
            signs = np.stack([folded(np.frombuffer(x, np.uint8), size) for x in bits[start:end]])
            for i in range(start, end - 1):
                rest = slice(i + 1, end)
                worth = component[rest] != component[i]
                if low[i] != high[i]:
                    worth &= block[rest] != block[i]
                at = np.flatnonzero(worth)
                at = at[may_link(n[i], signs[i - start], n[rest][at], signs[i + 1 - start :][at], percent)]
                pair = np.stack([np.full(len(at), doc[i]), doc[rest][at]], 1)
                found.append(np.sort(pair, axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0].copy(), "b": pairs[:, 1].copy()})

    return (
        blocks_met(apart, sets)
        .groupBy("shard")
        .applyInArrow(compare, "a long, b long")
        .distinct()
    )


def shingled(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per row: size, 128-bit hash and signature of the shingle set, and its tile keys."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hashes, keys, bits = [], [], [], []
            for held in shingle_sets(*bytes_of(batch.column(1)), n):
                sizes.append(len(held))
                hashes.append((mix(held).sum(), mix(held + np.uint64(1)).sum()))
                keys.append(tile_keys(held, percent).view(np.int64))
                bits.append(signature(held).tobytes())
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            pair = np.array(hashes, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(sizes, pa.int64()), pa.array(pair[:, 0].copy()),
                    pa.array(pair[:, 1].copy()), pa.array(bits, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ],
                ["doc_id", "n_shingles", "hash1", "hash2", "bits", "keys"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), utf8(F.col("text")).alias("text"))
    return texts.mapInArrow(
        sets, "doc_id long, n_shingles long, hash1 long, hash2 long, bits binary, keys array<long>"
    )


def verified(docs: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) of documents whose sets are linked."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = list(shingle_sets(*bytes_of(batch.column(1)), n))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in held], pa.binary()),
                 pa.array([signature(s).tobytes() for s in held], pa.binary())],
                ["doc_id", "held", "bits"],
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(k) for k in range(2, 6)]
            kept = [
                linked(
                    np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64),
                    np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8), percent,
                )
                for a, b, x, y in zip(*columns, strict=True)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    ids = stored(
        pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct(),
        "compared",
    )
    ids = sent_if_small(ids, ids.count())
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), utf8(F.col("text")).alias("text"))
    held = stored(
        texts.join(ids, "id", "left_semi").mapInArrow(sets, "doc_id long, held binary, bits binary"), "sets"
    )
    side = lambda name: held.select(
        F.col("doc_id").alias(name), F.col("held").alias(f"held_{name}"), F.col("bits").alias(f"bits_{name}")
    )
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .select("a", "b", "held_a", "held_b", "bits_a", "bits_b")
        .mapInArrow(compare, "a long, b long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``,
    ``text``). Two documents are linked when they share ``percent`` of the distinct ``n``-word
    shingles that either has; ``component_id`` is the smallest id that links lead to.

    A text of fewer than ``n`` words is one shingle. Null, empty and blank texts have none and are
    linked with nothing, as are rows without an id. Rows that share an id share its links.
    """
    sets = stored(shingled(docs, n, percent), "shingle-sets")
    groups = (
        sets.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("hash1", "hash2")
        .agg(F.min("doc_id").alias("first"))
    )
    copies = sets.select("doc_id", "n_shingles", "hash1", "hash2").join(groups, ["hash1", "hash2"])
    later = stored(copies.filter("doc_id > first").select("doc_id", "first").distinct(), "copies")
    single = sets.filter("doc_id is not null").join(
        sent_if_small(later.select("doc_id"), later.count()), "doc_id", "left_anti"
    )
    tile = Window.partitionBy("key")
    agreeing = stored(
        single.select("doc_id", F.explode("keys").alias("key"))
        .select("key", "doc_id", F.min("doc_id").over(tile).alias("first"), F.max("doc_id").over(tile).alias("last"))
        .filter("first < last"),
        "tiles",
    )
    pairs = stored(
        agreeing.filter("doc_id > first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct(),
        "pairs",
    )
    likely = stored(worth_comparing(pairs, sets, percent), "likely-pairs")
    links = distilled(lambda: verified(docs, likely, n, percent), "verified")
    # Rows that share an id connect the groups of copies that they belong to.
    links = links.unionByName(later.select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    found = distilled(lambda: components(links), "components")
    labels = found.select(F.col("node").alias("doc_id"), "component")
    apart = (
        agreeing.join(labels, "doc_id", "left")
        .select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
        .withColumn("differ", F.min("component").over(tile) < F.max("component").over(tile))
        .withColumn("sets", F.count(F.lit(1)).over(tile))
        .filter("differ and sets > 2")  # two sets have been compared
        .drop("differ")
        .withColumn("place", F.row_number().over(tile.orderBy("doc_id")))
    )
    apart = stored(apart, "apart")
    rest = stored(pairs_apart(apart, sets, percent).join(pairs, ["a", "b"], "left_anti"), "pairs")
    if not rest.isEmpty():
        more = distilled(lambda: verified(docs, rest, n, percent), "verified")
        if not more.isEmpty():
            found = distilled(lambda: components(links.unionByName(more)), "components")
    return sets.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the smallest id of each group of linked documents; columns unchanged."""
    name = free_name(docs, "_gone")
    gone = distilled(
        lambda: near_duplicates(docs, n, percent)
        .filter("doc_id > component_id")
        .select(F.col("doc_id").alias(name))
        .distinct(),
        "near-duplicates",
    )
    return docs.join(sent_if_small(gone, gone.count()), F.col("doc_id") == F.col(name), "left_anti")
