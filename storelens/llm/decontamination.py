"""Benchmark items inside documents, by the share of an item's word shingles a document holds.

A test item is far shorter than most documents, so the similarity of whole texts says little.
What counts is containment: how many of the item's shingles the document has. The search keeps
a MinHash sketch of each item, its smallest shingle hashes, and sizes the sketch by the item: a
document that holds the wanted share of ``n`` shingles misses at most ``n - ceil(share * n)`` of
them, so one hash more than that cannot all be missing. Documents that hold a sketched shingle
are then compared with the item shingle by shingle. An item shorter than a shingle is one of its own
length, and documents are searched for shingles of that length as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import MAX_BROADCAST_ROWS, distilled, free_name, sent_if_small, stored

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingle_starts(words: Column, n: int, least: int = 1) -> Column:
    """1-based starts of the shingles. Texts below ``n`` words are one shingle, those below ``least``
    words have none."""
    return F.when(
        F.size(words) >= least, F.sequence(F.lit(1), F.greatest(F.size(words) - n + 1, F.lit(1)))
    )


def shingles_of(words: Column, n: int, least: int = 1) -> Column:
    return F.array_distinct(
        F.transform(shingle_starts(words, n, least), lambda i: F.array_join(F.slice(words, i, n), " "))
    )


def item_sketches(items: DataFrame, min_containment: float) -> DataFrame:
    """(``item_id``, ``hash``): for each item as many of its smallest shingle hashes as a document
    above the threshold cannot miss together. ``items`` has ``item_id``, ``shingles``."""
    n = F.size("shingles")
    length = (n - F.ceil(n * F.lit(min_containment) - 1e-9) + 1).cast("int")
    hashes = F.array_sort(F.transform("shingles", lambda s: F.xxhash64(s)))
    return items.select("item_id", F.explode(F.slice(hashes, 1, length)).alias("hash"))


def contaminated(
    docs: DataFrame,
    items: DataFrame,
    n: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """One row for each document and test item where the document holds at least
    ``min_containment`` of the item's distinct ``n``-word shingles: ``doc_id``, ``item_id``,
    ``n_item_shingles``, ``n_shared``, ``containment``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are ignored. An item below ``n`` words is one shingle, its whole text. Null and empty texts match nothing. Rows that share an id are judged one by one and
    reported once, with the larger share; null ids are kept as an id of their own.
    """
    item_rows = items.select("item_id", words_of(F.col("text")).alias("words"))
    tests = stored(
        item_rows.select("item_id", shingles_of(F.col("words"), n).alias("shingles"))
        .filter(F.size("shingles") > 0)
        .distinct(),
        "test-items",
    )
    sketches = stored(item_sketches(tests, min_containment), "test-sketches")
    texts = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    # At most n - 1 lengths, and none but for items below n words.
    length = F.size(F.split(F.col("shingles")[0], " "))
    short = [r[0] for r in tests.select(length).distinct().collect() if r[0] < n]

    def shingle_hashes(n: int, least: int) -> DataFrame:
        starts = texts.select("doc_id", "words", F.explode(shingle_starts(F.col("words"), n, least)).alias("start"))
        return starts.select("doc_id", F.xxhash64(F.array_join(F.slice("words", F.col("start"), n), " ")).alias("hash"))

    grams = shingle_hashes(n, 1)
    for words in short:
        grams = grams.unionByName(shingle_hashes(words, words))
    # A set of test items of any size meets all documents, one bounded block at a time.
    blocks = max(1, -(-sketches.count() // MAX_BROADCAST_ROWS))
    found = None
    for block in range(blocks):
        part = sketches.filter(F.pmod("hash", F.lit(blocks)) == block)
        pairs = grams.join(F.broadcast(part), "hash").select("doc_id", "item_id").distinct()
        found = pairs if found is None else found.unionByName(pairs)
    found = stored(found.distinct(), "test-candidates")
    candidates = found.join(tests, found.item_id.eqNullSafe(tests.item_id)).select(
        F.col("doc_id").alias("found_id"), tests.item_id, "shingles"
    )
    rows = found.count()
    ids = sent_if_small(found.select(F.col("doc_id").alias("found_id")).distinct(), rows)
    holding = texts.join(ids, F.col("doc_id").eqNullSafe(F.col("found_id")), "left_semi")
    shared = F.size(F.array_intersect("shingles", "held"))
    held = [shingles_of(F.col("words"), n), *[shingles_of(F.col("words"), k, k) for k in short]]
    held = F.flatten(F.filter(F.array(*held), lambda s: s.isNotNull()))
    return (
        holding.select("doc_id", held.alias("held"))
        .join(candidates, F.col("doc_id").eqNullSafe(F.col("found_id")))
        .select("doc_id", "item_id", F.size("shingles").alias("n_item_shingles"), shared.alias("n_shared"))
        .filter(F.col("n_shared") >= F.col("n_item_shingles") * F.lit(min_containment) - 1e-9)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct(F.col("n_shared") / F.col("n_item_shingles"), "n_shared", "n_item_shingles")).alias("best"))
        .select("doc_id", "item_id", "best.n_item_shingles", "best.n_shared", F.col("best.col1").alias("containment"))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a test item; all columns unchanged."""
    name = free_name(docs, "_leak")
    leaks = distilled(
        lambda: contaminated(docs, items, **options).select(F.col("doc_id").alias(name)).distinct(),
        "contaminated",
    )
    leaks = sent_if_small(leaks, leaks.count())
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks[name]), "left_anti")
