"""Mixing sources: shares raised to a power, then whole and partial passes over each source.

A source with token share ``p`` gets weight ``p ** a``, normalised. ``a = 1`` keeps the corpus as
it is, ``a = 0`` gives every source the same number of tokens. The exponent is the largest mix
towards equal shares that stays within a repetition limit, or the one that meets a target
entropy; both fall or rise steadily with ``a`` and are found by bisection.

The weights are then realised. Each source has its documents dealt over blocks by a hash, which
makes a random permutation. A source is repeated in whole passes, and what is left of its token
budget takes blocks in order and stops inside the last one.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storelens.llm.tables import free_name, stored

MAX_REPEATS = 4.0
BLOCK_TOKENS = 1_000_000


def bisect_exponent(too_flat: Callable[[float], bool], steps: int = 40) -> float:
    """The smallest exponent in [0, 1] that isn't too flat, where flatter means smaller."""
    low, high = 0.0, 1.0
    if not too_flat(low):
        return low
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def repeat_limit_exponent(sizes: DataFrame, max_repeats: float) -> float:
    """The flattest mix in which no source is repeated over ``max_repeats`` times as often as the
    least repeated one."""
    row = sizes.filter("tokens > 0").agg(F.min("tokens"), F.max("tokens")).first()
    if row is None or row[0] is None:
        return 1.0
    return bisect_exponent(lambda a: (row[1] / row[0]) ** (1 - a) > max_repeats)


def entropy_exponent(sizes: DataFrame, target: float) -> float:
    """The exponent whose weights have the entropy ``target`` (in nats), or the nearest in [0, 1]."""

    def too_flat(a: float) -> bool:
        power = F.pow("tokens", F.lit(a))
        total, logs = sizes.filter("tokens > 0").agg(
            F.sum(power), F.sum(power * F.log(power))
        ).first()
        return total is not None and math.log(total) - logs / total > target

    return bisect_exponent(too_flat, 20)


def mix_sources(
    docs: DataFrame,
    max_repeats: float = MAX_REPEATS,
    target_entropy: float | None = None,
    token_budget: int | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``source``, ``tokens``, ``weight`` (the source's
    share of the mix), ``block`` (the document's place in its source's permutation) and ``copies``
    (how often the mix holds it).

    Without ``token_budget`` the mix holds every document at least once. With it, documents
    beyond a source's share get 0 copies. A null source is a source of its own. Null and empty
    texts have 0 tokens and follow their source. Rows that repeat id and source share one fate.
    """
    rows = stored(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long").alias("tokens"),
        ),
        "source-tokens",
    )
    sizes = stored(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")), "source-sizes")
    exponent = (
        repeat_limit_exponent(sizes, max_repeats)
        if target_entropy is None
        else entropy_exponent(sizes, target_entropy)
    )
    largest = float(sizes.agg(F.max("tokens")).first()[0] or 1)
    # Passes over each source when the largest source is taken once.
    passes = F.when(F.col("tokens") > 0, F.pow(F.lit(largest) / F.col("tokens"), F.lit(1 - exponent))).otherwise(1.0)
    plan = sizes.withColumn("passes", passes)
    total = plan.agg(F.sum(F.col("tokens") * F.col("passes"))).first()[0] or 1.0
    scale = 1.0 if token_budget is None else token_budget / total
    plan = plan.select(
        F.col("source").alias("of"),
        (F.col("tokens") * F.col("passes") / total).alias("weight"),
        (F.col("passes") * scale).alias("passes"),
        F.ceil(F.greatest(F.col("tokens"), F.lit(1)) / block_tokens).alias("blocks"),
        F.col("tokens").alias("size"),
    )
    dealt = rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "blocks")
    )
    # Whole blocks are taken from their totals; only the block where the budget ends is ordered.
    ahead = Window.partitionBy("of").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        dealt.groupBy("of", "block")
        .agg(F.sum("tokens").alias("held"), F.first("passes").alias("p"), F.first("size").alias("s"))
        .withColumn("rest", (F.col("p") - F.floor("p")) * F.col("s") - F.coalesce(F.sum("held").over(ahead), F.lit(0)))
        .select(
            F.col("of").alias("block_of"),
            F.col("block").alias("block_no"),
            "rest",
            ((F.col("held") <= F.col("rest")) & (F.col("rest") > 0)).alias("whole"),
        )
    )
    placed = dealt.join(
        totals, F.col("of").eqNullSafe(F.col("block_of")) & (F.col("block") == F.col("block_no"))
    )
    cut = ~F.col("whole") & (F.col("rest") > 0)
    order = Window.partitionBy("of", "block").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    ended = placed.filter(cut).withColumn("extra", F.sum("tokens").over(order) <= F.col("rest"))
    decided = placed.filter(~cut).withColumn("extra", F.col("whole")).unionByName(ended)
    return decided.select(
        "doc_id",
        "source",
        "tokens",
        "weight",
        "block",
        (F.floor("passes") + F.col("extra").cast("int")).cast("int").alias("copies"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with how often the mix holds each document, ``copies``, and its ``block`` and
    ``weight``; documents with 0 copies go. The table holds each document once, so a reader repeats
    a row ``copies`` times. Where ``docs`` has a column of such a name, that one stays as it is and
    the new one gets an underscore at its end."""
    doc_id, source = free_name(docs, "_id"), free_name(docs, "_source")
    added = [F.col(c).alias(free_name(docs, c)) for c in ("copies", "block", "weight")]
    mix = (
        mix_sources(docs, **options)
        .filter("copies > 0")
        .select(F.col("doc_id").alias(doc_id), F.col("source").alias(source), *added)
        .distinct()
    )
    same = docs["doc_id"].eqNullSafe(mix[doc_id]) & docs["source"].eqNullSafe(mix[source])
    return docs.join(mix, same).drop(doc_id, source)
