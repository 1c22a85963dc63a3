"""Long strings that occur earlier in the corpus, found with suffix arrays.

Equal strings are brought together first. Every string of the wanted length has an anchor, the
smallest hash of the shorter strings inside it, so equal strings have equal anchors. Consecutive
strings with one anchor form a piece of text. Pieces whose anchor occurs once are done. The others
are dealt to shards by anchor, copies within one batch of texts counting once, and each shard sorts
the suffixes of its different pieces: ranks by the first eight bytes, then by twice as many with each refinement, and only
for suffixes that still share a rank. The last refinement ends at the wanted length, so suffixes of
equal rank are equal strings and the earliest of them stays.

A common line with other text around it in every document gives one anchor more pieces than a shard
should hold. The strings of such pieces are dealt one by one, by a hash of the whole string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.buffers import bytes_of, utf8
from storelens.llm.shingles import mix, slices
from storelens.llm.tables import distilled, sent_if_small, stored

LENGTH = 100
ANCHOR_BYTES = 32
#: Bytes of pieces that a shard holds on average, and the most that may share an anchor in it.
SHARD_BYTES = 4 << 20
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
_STEP = 0x9E3779B97F4A7C15
_NO_ID = (1 << 63) - 1  # rows without an id come last


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's step and of its inverse, modulo 2 ** 64."""
    up = np.full(size, _STEP, np.uint64)
    down = np.full(size, pow(_STEP, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def string_hashes(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Hashes of all strings of each length, by where they begin."""
    size = 1 << max(20, int(len(data)).bit_length())
    up, down = powers(size)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * up[: len(data)])])
    return [mix((sums[n:] - sums[:-n]) * down[: len(sums) - n]) for n in lengths]


def pieces(offsets: np.ndarray, data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text (anchors, starts, strings, inner): runs of strings with one anchor, how many
    strings each run has, and the anchors of strings that the text itself repeats."""
    none = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for first, last in slices(offsets):
        part = offsets[first : last + 1] - offsets[first]
        held = data[offsets[first] : offsets[last]]
        if len(held) < length:
            yield from [none] * (last - first)
            continue
        smallest, whole = string_hashes(held, ANCHOR_BYTES, length)
        span, reach = length - ANCHOR_BYTES + 1, 1
        while reach * 2 <= span:
            smallest = np.minimum(smallest[:-reach], smallest[reach:])
            reach *= 2
        if span > reach:
            smallest = np.minimum(smallest[: reach - span], smallest[span - reach :])
        for a, b in zip(part[:-1], part[1:], strict=True):
            if b - a < length:
                yield none
                continue
            anchors, strings = smallest[a : b - length + 1], whole[a : b - length + 1]
            starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
            inner = anchors[:0]
            ordered = np.sort(strings)
            if len(again := ordered[1:][ordered[1:] == ordered[:-1]]):
                inner = np.unique(anchors[np.isin(strings, again)])
            yield anchors[starts], starts, np.diff(np.append(starts, len(anchors))), inner


def occurring_twice(values: np.ndarray) -> np.ndarray:
    """Where ``values`` holds a value that it holds more than once, in ascending order."""
    order = np.argsort(values)
    same = np.zeros(len(values) + 1, bool)  # as the one before
    same[1 : len(values)] = values[order[1:]] == values[order[:-1]]
    return np.sort(order[same[:-1] | same[1:]])


def equal_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A number for the ``length`` bytes at each of ``starts``: equal numbers, equal strings.

    Refines suffix ranks by doubling; suffixes that already differ from all others are left out, as
    are bytes outside the strings.
    """
    edges = np.zeros(len(data) + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    held = np.cumsum(edges[:-1]) > 0
    starts = (np.cumsum(held) - 1)[starts]
    size = int(held.sum())
    padded = np.concatenate([data[held], np.zeros(length + 8, np.uint8)])
    keys = np.zeros(size + length, np.uint64)
    for k in range(8):
        keys = (keys << np.uint64(8)) | padded[k : k + len(keys)]
    ranks = np.unique(keys, return_inverse=True)[1]
    depth = 8
    while depth * 2 <= length:
        ranks = refined(ranks, np.arange(len(ranks) - depth), depth)
        depth *= 2
    return refined(ranks, starts, length - depth)[starts]


def refined(ranks: np.ndarray, at: np.ndarray, ahead: int) -> np.ndarray:
    """Ranks that also tell apart by the rank ``ahead`` bytes further on."""
    open_ = at[np.bincount(ranks)[ranks[at]] > 1]
    pairs = ranks[open_].astype(np.uint64) << np.uint64(32) | ranks[open_ + ahead].astype(np.uint64)
    new = ranks.copy()
    new[open_] = ranks.max(initial=0) + 1 + np.unique(pairs, return_inverse=True)[1]
    return new


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def first_and_later(found: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The rows of ``found`` (``id``, ``row``, ``start``, ``piece``, ...) that hold a piece first, in the
    order of the corpus, and those that hold it again elsewhere."""
    found = found.sort_by([(c, "ascending") for c in ("id", "row", "start")])
    which = found["piece"].combine_chunks().dictionary_encode().indices.to_numpy()
    first = np.unique(which, return_index=True)[1]
    rows, starts = (found[c].to_numpy() for c in ("row", "start"))
    # A document that the corpus holds twice is no copy of itself.
    later = (rows != rows[first][which]) | (starts != starts[first][which])
    return found.take(pa.array(first)), found.filter(pa.array(later))


def repeated_strings(firsts: DataFrame, length: int) -> DataFrame:
    """(``row``, ``start``, ``end``): the strings in pieces (``id``, ``row``, ``start``, ``piece``)
    that an earlier one equals. Strings meet by their hash, so no task holds all pieces of an anchor."""
    codes = F.transform(
        F.sequence(F.lit(1), F.length("piece") - length + 1),
        lambda at: F.unhex(F.md5(F.substring("piece", at, F.lit(length)))),
    )
    strings = firsts.select("id", "row", "start", F.posexplode(codes).alias("at", "string")).select(
        "string", "id", "row", (F.col("start") + F.col("at")).alias("start")
    )
    strings = stored(strings, "strings")
    again = stored(
        strings.groupBy("string")
        .agg(F.min(F.struct("id", "row", "start")).alias("first"), F.count(F.lit(1)).alias("times"))
        .filter("times > 1")
        .drop("times"),
        "repeated-strings",
    )
    return (
        strings.join(sent_if_small(again, again.count()), "string")
        .filter(F.struct("id", "row", "start") > F.col("first"))
        .select("row", "start", (F.col("start") + 1).alias("end"))
    )


def repeated_runs(texts: DataFrame, length: int) -> DataFrame:
    """(``row``, ``start``, ``end``): where strings begin that also begin earlier. ``texts`` has
    ``row``, a key of each text, ``text``, and ``id``; the order is that of ``id``, then ``row``."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.concatenate([p[0], p[3]]) for p in pieces(*bytes_of(batch.column(1)), length)]
            anchors = np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64)
            rows = np.repeat(batch.column(0).to_numpy(), np.array([len(f) for f in found], np.int64))
            known = np.zeros(len(anchors), bool)
            known[occurring_twice(anchors)] = True
            # One row without a text tells other batches of an anchor that this one repeats.
            told = np.unique(anchors[known])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([anchors, told])),
                    pa.array(np.concatenate([rows, told]), mask=np.arange(len(rows) + len(told)) >= len(rows)),
                    pa.array(np.concatenate([known, np.zeros(len(told), bool)])),
                ],
                ["anchor", "row", "known"],
            )

    def cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [(c, pa.int64()) for c in ("anchor", "id", "row", "start", "end")]
        schema = pa.schema([*kinds, ("piece", pa.binary())])
        for batch in batches:
            offsets, data = bytes_of(batch.column(1))
            rows: list[tuple] = []
            for i, (anchors, starts, strings, _) in enumerate(pieces(offsets, data, length)):
                wanted = np.asarray(batch.column(2)[i].values).view(np.uint64)
                row, who = (batch.column(c)[i].as_py() for c in (0, 3))
                for k in np.flatnonzero(np.isin(anchors, wanted)):
                    start, end = int(starts[k]), int(starts[k] + strings[k])
                    text = data[offsets[i] + start : offsets[i] + end + length - 1].tobytes()
                    rows.append((int(anchors[k].view(np.int64)), who, row, start, end, text))
            columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
            cut = pa.table([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema)
            first, later = first_and_later(cut)
            yield from first.to_batches()
            yield from later.set_column(5, schema.field(5), pa.nulls(len(later), pa.binary())).to_batches()

    def sort_suffixes(shard: pa.Table) -> pa.Table:
        shard, copies = first_and_later(shard)
        ids, rows, first = (shard[c].to_numpy() for c in ("id", "row", "start"))
        text = np.cumsum(np.concatenate([[0], (ids[1:] != ids[:-1]) | (rows[1:] != rows[:-1])]))
        offsets, data = bytes_of(shard["piece"].combine_chunks())
        counts = np.diff(offsets) - length + 1
        owner = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        # Only strings whose hash another one shares can have an equal.
        some = occurring_twice(string_hashes(data, length)[0][offsets[owner] + within])
        strings = equal_strings(data, (offsets[owner] + within)[some], length)
        # Order of the corpus: pieces of one text may overlap, so their strings are ordered too.
        place = np.lexsort(((first[owner] + within)[some], text[owner[some]]))
        later = np.zeros(len(owner), bool)
        later[some] = True
        later[some[place[np.unique(strings[place], return_index=True)[1]]]] = False
        # A run ends with its piece at the latest.
        opens = later & ~np.concatenate([[False], later[:-1] & (within[1:] > 0)])
        closes = later & ~np.concatenate([later[1:] & (within[1:] > 0), [False]])
        begin, end = np.flatnonzero(opens), np.flatnonzero(closes)
        base = first[owner[begin]]
        inside = {"row": rows[owner[begin]], "start": base + within[begin], "end": base + within[end] + 1}
        return pa.concat_tables([pa.table(inside), copies.select(list(inside))])

    anchors = texts.select("row", "text").mapInArrow(find_anchors, "anchor long, row long, known boolean")
    # Known ones need not meet, so an anchor that all texts hold fills no task.
    meeting = Window.partitionBy("anchor", F.when(F.col("known"), F.col("row")))
    wanted = (
        anchors.withColumn("times", F.count(F.lit(1)).over(meeting))
        .filter("row is not null and (known or times > 1)")
        .groupBy("row")
        .agg(F.collect_set("anchor").alias("wanted"))
    )
    cut = stored(
        texts.join(wanted, "row")
        .select("row", "text", "wanted", "id")
        .mapInArrow(cut_pieces, "anchor long, id long, row long, start long, end long, piece binary"),
        "pieces",
    )
    copies = cut.filter("piece is null").select("row", "start", "end")
    firsts = cut.filter("piece is not null")
    sizes = firsts.groupBy("anchor").agg(F.sum(F.length("piece")).alias("size"))
    size, largest = (n or 0 for n in sizes.agg(F.sum("size"), F.max("size")).first())
    sorted_, dealt = firsts, None
    if largest > SHARD_BYTES:
        common = stored(sizes.filter(F.col("size") > SHARD_BYTES).select("anchor"), "common-anchors")
        common = sent_if_small(common, common.count())
        sorted_ = firsts.join(common, "anchor", "left_anti")
        dealt = repeated_strings(firsts.join(common, "anchor", "left_semi"), length)
    inside = (
        sorted_.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(size // SHARD_BYTES + 1)))
        .drop("anchor")
        .groupBy("shard")
        .applyInArrow(sort_suffixes, "row long, start long, end long")
    )
    found = inside.unionByName(copies)
    return found if dealt is None else found.unionByName(dealt)


def with_row_keys(rows: DataFrame, shared: DataFrame, n_shared: int, code: Column) -> DataFrame:
    """``rows`` with a key ``row``: the id, or a hash of id and text (``code``) for the ``n_shared``
    ids of ``shared``, which have different texts."""
    if not n_shared:
        return rows.withColumn("row", F.col("id"))
    key = F.when(F.col("is_shared"), F.xxhash64("id", code)).otherwise(F.col("id"))
    return rows.join(sent_if_small(shared, n_shared), "id", "left").withColumn("row", key).drop("is_shared")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``kept`` (the UTF-8 bytes that stay),
    ``n_bytes`` and ``spans`` (array of ``start``, ``end`` of the removed bytes, end exclusive).

    Removed is every byte of a string of ``length`` bytes that also begins earlier: in a document
    with a smaller id, or before in the same one. Null counts as empty. Rows without an id come
    last. Different texts that share an id, or have none, are ordered by a hash; equal ones count as
    one.
    """
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), utf8(F.col("text")).alias("text")
    )
    # All strings of a later copy begin earlier, in the first one. Only first ones are searched.
    prints = stored(
        texts.select("id", F.unhex(F.md5("text")).alias("hash"), F.length("text").alias("size")), "prints"
    )
    code = F.xxhash64("hash")
    shared = stored(
        prints.groupBy("id").agg((F.min(code) < F.max(code)).alias("is_shared")).filter("is_shared"), "shared-ids"
    )
    n_shared = shared.count()
    prints = with_row_keys(prints, shared, n_shared, code)
    texts = with_row_keys(texts, shared, n_shared, F.xxhash64(F.unhex(F.md5("text"))))
    first = prints.filter(F.col("size") >= length).groupBy("hash").agg(F.min("id").alias("first"))
    copied = stored(
        prints.join(first, "hash").filter("id > first").select("row", F.lit(0).alias("start"), (F.col("size") - length + 1).alias("end")).distinct(),
        "copied",
    )
    once = texts.join(sent_if_small(copied.select("row"), copied.count()), "row", "left_anti")
    found = distilled(lambda: repeated_runs(once, length).unionByName(copied), "repeated-runs")
    spans = found.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                text = np.frombuffer(text.as_buffer(), np.uint8)
                change = np.zeros(len(text) + 1, np.int64)
                if found.is_valid:
                    begin, end = (np.asarray(found.values.field(k)) for k in (0, 1))
                    np.add.at(change, begin, 1)
                    np.add.at(change, end + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                kept.append(text[~gone].tobytes())
                removed.append([{"start": s, "end": e} for s, e in zip(*runs(gone), strict=True)])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            size = pa.array([len(t.as_buffer()) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), size, pa.array(kept, pa.binary()), pa.array(removed, kind)],
                ["id", "n_bytes", "kept", "spans"],
            )

    return (
        texts.join(spans, "row", "left")
        .select("id", "text", "runs")
        .mapInArrow(cut, "id long, n_bytes long, kept binary, spans array<struct<start:long,end:long>>")
        .select(F.when(F.col("id") != _NO_ID, F.col("id")).alias("doc_id"), "n_bytes", "kept", "spans")
    )


def repeat_digest(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document how many bytes and spans are removed, and a hash of what stays."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(docs, length).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
