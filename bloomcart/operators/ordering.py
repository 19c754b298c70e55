"""Ordering helpers: pages, top-k and whole-table positions without a single-task sort.

* ``page_of``        one page of an ordered list: a distributed top-k (TakeOrderedAndProject
                     with offset) plus a scalar count subquery for the totals.
* ``with_position``  1-based position over the whole ordered table. A global ``row_number``
                     would pull every row into one task, so rows are range-partitioned on the
                     sort keys, numbered inside each partition, checkpointed (range bounds are
                     sampled, so the numbering must be pinned before it is read twice), and
                     shifted by the row counts of the earlier partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from bloomcart.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def page_of(df: DataFrame, order: list[Column], page: int, page_size: int,
            position: str = "position") -> DataFrame:
    """Rows ``(page-1)*size+1 .. page*size`` of ``df`` in ``order`` with their overall position,
    and ``total`` (rows before paging). The page is at most ``page_size`` rows, so numbering
    it in one task is bounded."""
    offset = (page - 1) * page_size
    total = df.select(F.count(F.lit(1))).scalar()
    top = df.orderBy(*order).offset(offset).limit(page_size)
    w = Window.orderBy(*order)
    return top.select("*", (F.row_number().over(w) + F.lit(offset)).cast("bigint").alias(position),
                      total.alias("total"))


def with_position(df: DataFrame, order: list[Column], position: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``position`` over the whole of ``df`` in ``order`` (see module doc)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    tagged = ranged.select("*", mid.alias("_mid")).select(
        "*", F.shiftright("_mid", _LOCAL_BITS).alias("_pid"),
        F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local")).drop("_mid")
    pinned = tagged.checkpoint(eager=True)
    counts = pinned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the size of this table is bounded by the partition count.
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    out = pinned.join(F.broadcast(offsets), "_pid")
    return out.withColumn(position, (F.col("_offset") + F.col("_local") + 1).cast("bigint")).drop(
        "_pid", "_local", "_offset")


def top_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                  rank: str = "rank") -> DataFrame:
    """First ``k`` rows of each group by ``order``, with a 1-based rank.

    ``row_number() <= k`` is planned with a map-side WindowGroupLimit, so a hot group sends at
    most ``k`` rows per input partition through the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)
