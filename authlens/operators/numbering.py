"""Skew-safe row numbering.

``row_number()`` over a window puts a whole partition (a hot source address,
or the whole table when there is no partition key) into one task.  Here rows
are first split into *buckets* whose order agrees with the requested order
(for example, the minute of the timestamp).  Bucket sizes are counted, a
running sum over the small count table gives each bucket's offset, and rows
are numbered inside their bucket.  No task ever holds more than one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authlens.session import checkpointed

MICROS_PER_MINUTE = 60_000_000
# Rows without a timestamp are bucketed by their sequence number instead.
SEQ_BUCKET = 1_000_000


def bucket_of(value: Column, width: int) -> Column:
    """Floor division of an integer column by ``width``, also for negative values."""
    return ((value - F.pmod(value, F.lit(width))) / F.lit(width)).cast("long")


def time_order_buckets(ts: str = "timestamp", seq: str = "seq",
                       width_us: int = MICROS_PER_MINUTE) -> list[Column]:
    """Bucket columns that agree with the order (ts ascending, nulls last, seq)."""
    t_us = F.unix_micros(F.col(ts))
    return [
        F.col(ts).isNull().cast("int"),
        F.when(F.col(ts).isNull(), bucket_of(F.col(seq), SEQ_BUCKET))
         .otherwise(bucket_of(t_us, width_us)),
    ]


def bucketed_row_number(df: DataFrame, name: str, partition_cols: Sequence[str],
                        bucket_exprs: Sequence[Column], order_cols: Sequence[Column],
                        keep_range: tuple[int, int] | None = None) -> DataFrame:
    """Add ``name`` = 1-based row number per ``partition_cols`` in ``order_cols`` order.

    ``bucket_exprs`` must be monotone in the order: sorting by the buckets and
    then by ``order_cols`` must equal sorting by ``order_cols``.  With
    ``keep_range=(first, last)`` only rows numbered in that range are kept,
    and only the buckets that can hold them are joined and sorted.
    """
    part = list(partition_cols)
    bnames = [f"_b{i}" for i in range(len(bucket_exprs))]
    with_b = df.select("*", *[b.alias(n) for b, n in zip(bucket_exprs, bnames)])
    counts = with_b.groupBy(*part, *bnames).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*part).orderBy(*bnames) if part else Window.orderBy(*bnames)
    offsets = counts.select(
        *part, *bnames, "_n",
        F.coalesce(F.sum("_n").over(before.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    if keep_range is not None:
        first, last = keep_range
        offsets = offsets.where((F.col("_off") < last) & (F.col("_off") + F.col("_n") >= first))
        if not part:
            # Non-empty buckets overlapping a range of L rows number at most
            # L + 1, so this side has a proven size bound.
            offsets = F.broadcast(offsets)
    offsets = offsets.drop("_n")
    joined = with_b.join(offsets, on=part + bnames, how="inner")
    inner = Window.partitionBy(*part, *bnames).orderBy(*order_cols)
    out = (joined.withColumn(name, (F.row_number().over(inner) + F.col("_off")).cast("long"))
           .drop("_off", *bnames))
    if keep_range is not None:
        out = out.where(F.col(name).between(keep_range[0], keep_range[1]))
    return out


def range_buckets(df: DataFrame, order_cols: Sequence[Column], ranges: int | None = None) -> DataFrame:
    """``df``, stored, with ``_range``: a bucket of about equal size that agrees with the order.

    The bounds are sampled over the whole sort key, so one value with most of
    the rows is cut at the columns after it.  Without ``ranges``, Spark chooses
    their number by the size of the data.
    """
    return checkpointed(df.repartitionByRange(*([ranges] if ranges else []), *order_cols).withColumn("_range", F.spark_partition_id()))


def ordered_row_number(df: DataFrame, name: str, order_cols: Sequence[Column],
                       keep_range: tuple[int, int] | None = None) -> DataFrame:
    """Add ``name`` = 1-based row number over all rows, in buckets from :func:`range_buckets`."""
    return bucketed_row_number(range_buckets(df, order_cols), name, [], [F.col("_range")],
                               order_cols, keep_range).drop("_range")


def bucketed_ranges(df: DataFrame, name: str, partition_cols: Sequence[str],
                    bucket_exprs: Sequence[Column], order_cols: Sequence[Column],
                    weight: str) -> DataFrame:
    """Like :func:`bucketed_row_number` for rows standing for ``weight`` identical rows each.

    Adds ``name``: the 1-based number of the first of a row's ``weight`` rows
    in the order; the row's numbers run from there to ``name + weight - 1``.
    """
    part = list(partition_cols)
    bnames = [f"_b{i}" for i in range(len(bucket_exprs))]
    with_b = df.select("*", *[b.alias(n) for b, n in zip(bucket_exprs, bnames)])
    counts = with_b.groupBy(*part, *bnames).agg(F.sum(weight).alias("_n"))
    before = Window.partitionBy(*part).orderBy(*bnames) if part else Window.orderBy(*bnames)
    offsets = counts.select(
        *part, *bnames,
        F.coalesce(F.sum("_n").over(before.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    joined = with_b.join(offsets, on=part + bnames, how="inner")
    inner = Window.partitionBy(*part, *bnames).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("_off") + F.coalesce(F.sum(weight).over(inner), F.lit(0)) + 1
    return joined.withColumn(name, first.cast("long")).drop("_off", *bnames)


def expand_weighted(df: DataFrame, weight: str, index: str, block: int = 1 << 20) -> DataFrame:
    """One row per unit of ``weight`` with ``index`` 0..weight-1, generated in blocks.

    A row standing for many copies first becomes one row per block of at
    most ``block`` copies, the blocks are spread over the cluster, and each
    block is expanded there, so no task or array holds a whole hot group.
    """
    blocks = df.select("*", F.explode(F.sequence(F.lit(0), F.ceil(F.col(weight) / block).cast("long") - 1))
                       .alias("_blk"))
    spread = blocks.repartition(F.col("_blk"), *[F.col(c) for c in df.columns[:1]])
    lo = F.col("_blk") * block
    hi = F.least(F.col(weight), lo + block) - 1
    return spread.select("*", F.explode(F.sequence(lo, hi)).alias(index)).drop("_blk")


def with_nearest(df: DataFrame, value: Column, order_cols: Sequence[str], before: str = "before",
                 after: str | None = None, ranges: int | None = None) -> DataFrame:
    """Add ``before`` (and ``after``): the nearest non-null ``value`` of an earlier (later) row in the order.

    The order must be free of ties.  Rows are cut into ranges of about equal
    size, and a range hands only its last (first) value on to the next, so a
    key with most of the rows is no heavier than many small ones.
    """
    placed = range_buckets(df.withColumn("_value", value), [F.col(c) for c in order_cols], ranges)
    place = F.struct(*order_cols)
    held = F.when(F.col("_value").isNotNull(), place)
    edges = placed.groupBy("_range").agg(F.max_by("_value", held).alias("_last"), F.min_by("_value", held).alias("_first"))
    # One small row per range, so these windows need no partitions.
    rest = (Window.unboundedPreceding, -1)
    carried = edges.select(
        "_range", F.last("_last", ignorenulls=True).over(Window.orderBy("_range").rowsBetween(*rest)).alias("_earlier"),
        F.last("_first", ignorenulls=True).over(Window.orderBy(F.desc("_range")).rowsBetween(*rest)).alias("_later"))
    inside = Window.partitionBy("_range")
    sides = [(before, "_earlier", [F.col(c) for c in order_cols])]
    if after is not None:
        sides.append((after, "_later", [F.desc(c) for c in order_cols]))
    near = placed.select("*", *[F.last("_value", ignorenulls=True).over(inside.orderBy(*order).rowsBetween(*rest)).alias(name)
                                for name, _, order in sides])
    return near.join(carried, "_range").select(
        *df.columns, *[F.coalesce(name, edge).alias(name) for name, edge, _ in sides])
