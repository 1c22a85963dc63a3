"""Exact duplicates: texts that are equal once blanks are removed.

Rows are grouped by a 128-bit hash of the text without blanks. Inside groups of two or more,
the texts themselves are grouped, so two texts that merely share a hash stay apart. Of equal
texts the longest original stays, then the smallest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import distilled, free_name, sent_if_small, stored

#: Blanks that do not count when texts are compared: space, and tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def without_blanks(text: Column) -> Column:
    """``text`` without any blank; null counts as empty."""
    bare = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        bare = F.replace(bare, F.lit(blank), F.lit(""))
    return bare


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id`` (the row that stays for this text),
    ``group_size``, ``kept`` and ``text_sha256`` (hex, of the text without blanks).

    Null and empty texts are equal to each other. A null id is larger than every other id. Of
    rows that repeat the winning id and length, exactly one is kept. An empty table gives an
    empty result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    bare = rows.select("doc_id", "text", without_blanks(F.col("text")).alias("bare"))
    prints = stored(
        bare.select(
            "doc_id",
            F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
            F.unhex(F.md5("bare")).alias("hash"),
            F.unhex(F.sha2("bare", 256)).alias("sha"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "fingerprints",
    )
    shared = stored(prints.groupBy("hash").count().filter("count > 1").select("hash"), "shared-hashes")
    # Few groups of copies go to every task, so that texts and hot groups need no shuffle.
    shared = sent_if_small(shared, shared.count())
    # Grouping by the text as well compares the bytes, and combines copies before the shuffle.
    classes = (
        bare.select(F.unhex(F.md5("bare")).alias("hash"), "bare")
        .join(shared, "hash", "left_semi")
        .groupBy("hash", "bare")
        .count()
        .select("hash", F.unhex(F.sha2("bare", 256)).alias("sha"), F.col("count").alias("size"))
    )
    # The smallest (shortfall, id is null, id, row) names the row that stays.
    rank = F.struct(
        (-F.col("n_chars")).alias("shortfall"),
        F.col("doc_id").isNull().alias("no_id"),
        "doc_id",
        "row",
    )
    best = (
        prints.groupBy("hash", "sha")
        .agg(F.min(rank).alias("best"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("hash", "sha", "best")
        .join(classes, ["hash", "sha"])
    )
    best = stored(best, "copies-that-stay")
    return prints.join(sent_if_small(best, best.count()), ["hash", "sha"], "left").select(
        "doc_id",
        F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("best.row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text, all columns unchanged.

    Rows leave by id and text hash, so a repeated id with two texts keeps both. Where one id
    repeats the same text, one of its rows stays.
    """
    dropped = distilled(
        lambda: exact_duplicates(docs, id_col, text_col)
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
        .agg(F.sum(F.col("kept").cast("int")).alias("_kept"), F.count(F.lit(1)).alias("_rows"))
        .filter("_kept < _rows"),
        "dropped",
    )
    rows = dropped.count()
    doc_sha, drop_id, drop_sha = (free_name(docs, name) for name in ("_doc_sha", "_id", "_sha"))
    same = F.col(id_col).eqNullSafe(F.col(drop_id)) & (F.col(doc_sha) == F.col(drop_sha))
    named = lambda df: df.select(F.col("_id").alias(drop_id), F.col("_sha").alias(drop_sha))
    marked = docs.withColumn(doc_sha, F.sha2(without_blanks(F.col(text_col)), 256))
    gone = marked.join(sent_if_small(named(dropped), rows), same, "left_anti").drop(doc_sha)
    once = (
        marked.join(sent_if_small(named(dropped.filter("_kept = 1")), rows), same, "left_semi")
        .dropDuplicates([id_col, doc_sha])
        .drop(doc_sha)
    )
    return gone.unionByName(once)
