"""Running aggregates along an ordered key, split so that no group lands in one task.

A plain ``Window.partitionBy(file).orderBy(line_no)`` puts every row of a file into one task;
one log file may hold a large share of all lines. Here the order key is cut into fixed-width
buckets: the running value inside a bucket is a window over ``(file, bucket)``, and what the
earlier buckets contribute (their carry) comes from a window over the per-bucket totals, which
are one row per bucket. The two are joined on ``(file, bucket)``. Work per task is bounded by
the bucket width, not by the file size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 1 << 20


def running_aggregate(
    df: DataFrame,
    partition_cols: list[str],
    order_col: str,
    value: Column,
    how: str,
    out: str,
    inclusive: bool = True,
    bucket: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``out``: the running ``sum`` or ``max`` of ``value`` over the rows of the same
    ``partition_cols`` with a smaller ``order_col`` (and the row itself when ``inclusive``).

    ``order_col`` must be unique within a partition. A running sum over no rows is 0, a
    running max over no rows is null.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    keys = [*partition_cols, "_bucket"]
    # One hash exchange on (partition, bucket) feeds both the per-bucket totals and the
    # in-bucket window, so the input is computed once and neither needs another shuffle.
    b = (
        df.withColumn("_v", value)
        .withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket)))
        .repartition(*keys)
    )
    per_bucket = b.groupBy(*keys).agg(agg("_v").alias("_bv"))
    earlier = Window.partitionBy(*partition_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = per_bucket.select(*keys, agg("_bv").over(earlier).alias("_carry"))
    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, end
    )
    within = b.withColumn("_within", agg("_v").over(inside))
    joined = within.join(carry, keys, "left")
    if how == "sum":
        result = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_within"), F.lit(0))
    else:
        result = F.greatest(F.col("_carry"), F.col("_within"))
    return joined.withColumn(out, result).drop("_v", "_bucket", "_within", "_carry")


def following_value(
    df: DataFrame,
    partition_cols: list[str],
    order_col: str,
    value: Column,
    out: str,
    bucket: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same ``partition_cols``, null after the last.

    ``order_col`` must be unique within a partition. The last row of a bucket gets the first value
    of the next bucket that holds any row, however far away that is.
    """
    keys = [*partition_cols, "_bucket"]
    # A struct tells a null value from a missing row.
    b = (
        df.withColumn("_v", F.struct(value.alias("v")))
        .withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket)))
        .repartition(*keys)
    )
    first = b.groupBy(*keys).agg(F.min_by("_v", order_col).alias("_first"))
    later = Window.partitionBy(*partition_cols).orderBy("_bucket")
    carry = first.select(*keys, F.lead("_first").over(later).alias("_carry"))
    inside = Window.partitionBy(*keys).orderBy(order_col)
    within = b.withColumn("_within", F.lead("_v").over(inside))
    return (
        within.join(carry, keys, "left")
        .withColumn(out, F.coalesce("_within", "_carry")["v"])
        .drop("_v", "_bucket", "_within", "_carry")
    )


def gap_sessions(
    events: DataFrame, keys: list[str], at: str, gap: int, measures: dict[str, Column]
) -> DataFrame:
    """Runs of events of the same ``keys`` in which none comes more than ``gap`` after the one
    before: ``keys``, ``started_at`` and ``ended_at`` (first and last ``at``) and ``measures``.

    A measure is an aggregate that can be taken in two steps, as ``sum``, ``count_if`` and ``max``
    can: numbers are added up, of anything else the greatest counts. Events without ``at`` are
    ignored.

    Events in one slot of length ``gap`` always belong together. They are combined before they are
    shuffled, so a key costs one row per slot in use, however many events it has.
    """
    slots = (
        events.filter(F.col(at).isNotNull())
        .groupBy(*keys, F.floor(F.col(at) / F.lit(gap)).alias("_slot"))
        .agg(
            F.min(at).alias("started_at"),
            F.max(at).alias("ended_at"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
    )
    line = Window.partitionBy(*keys).orderBy("_slot")
    apart = F.col("started_at") - F.lag("ended_at").over(line) > gap
    numbered = slots.withColumn("_new", apart.cast("int")).withColumn("_run", F.sum("_new").over(line))
    kinds = dict(slots.dtypes)
    again = [(F.sum if kinds[m] in ("bigint", "double") else F.max)(m).alias(m) for m in measures]
    return (
        numbered.withColumn("_run", F.coalesce("_run", F.lit(0)))
        .groupBy(*keys, "_run")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *again)
        .drop("_run")
    )


def counts_within(
    spans: DataFrame, keys: list[str], events: DataFrame, at: str, marked: Column, bucket: int
) -> DataFrame:
    """Per span (``keys``, ``started_at`` and ``ended_at``, both inclusive) the ``events`` whose
    ``at`` lies in it, and how many of them are ``marked``.

    No event is paired with a span. Both lie on one time line, cut into buckets, on which the
    events are counted up: a span holds the count at its end less the count before its start.
    Marked events have a time line of their own.
    """
    # Doubled times leave room for a span's ends beside the events of the same moment.
    points = events.filter(F.col(at).isNotNull()).select(
        F.coalesce(marked, F.lit(False)).alias("_marked"),
        (F.col(at) * 2).alias("_at"),
        F.lit(1).alias("_one"),
    )
    before, after = F.col("started_at") * 2 - 1, F.col("ended_at") * 2 + 1
    ends = F.array(*[
        F.struct(F.lit(m).alias("_marked"), edge.alias("_at"), F.lit(sign).alias("_sign"))
        for m in (True, False)
        for edge, sign in ((before, -1), (after, 1))
    ])
    edges = spans.select(*keys, "started_at", F.inline(ends))
    line = points.unionByName(edges, allowMissingColumns=True)
    counted = running_aggregate(
        line, ["_marked"], "_at", F.coalesce("_one", F.lit(0)), "sum", "_count", bucket=2 * bucket
    )
    change = F.col("_sign") * F.col("_count")
    return (
        counted.filter("_sign IS NOT NULL")
        .groupBy(*keys, "started_at")
        .agg(F.sum(change).alias("events"), F.sum(F.when(F.col("_marked"), change)).alias("marked"))
    )
