"""Dense, deterministic integer keys without a single-task window.

A global `row_number()` over an unpartitioned window runs in one task. Instead the rows are
range-partitioned and sorted on the ordering columns, materialised once (so partition contents
are fixed between the two passes below), numbered inside each partition, and shifted by the
running row count of all earlier partitions. The offset table has one row per partition, so
its size is bounded by the partition count and it is safe to broadcast.

Because the key is the row's rank in a total order, it does not depend on how the input was
partitioned or on the sampled range boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.session import checkpoint_root


def _sort_column(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_first()


def dense_number(frame: DataFrame, order: Sequence[str | Column], key: str,
                 start: int | Column = 1) -> DataFrame:
    """Add `key` = start, start+1, … in ascending `order` (NULLs first, text by code point).

    Ties in `order` receive consecutive numbers in an unspecified order, so `order` should be a
    total order of the distinct rows (or ties should be identical rows).
    """
    spark = frame.sparkSession
    checkpoint_root(spark)
    ordered = frame.orderBy(*[_sort_column(c) for c in order])
    # Materialise: the per-partition counts and the numbering must see the same partitions.
    fixed = ordered.checkpoint(eager=True)
    pid, pos = "_key_partition", "_key_position"
    numbered = (fixed
                .withColumn(pid, F.spark_partition_id())
                .withColumn(pos, F.monotonically_increasing_id()))
    # monotonically_increasing_id = partition id << 33 | position inside the partition.
    local = F.col(pos) - F.shiftleft(F.col(pid).cast("long"), 33)
    counts = fixed.groupBy(F.spark_partition_id().alias(pid)).count()
    offsets = counts.select(
        pid,
        F.coalesce(F.sum("count").over(
            Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_key_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (numbered
            .join(F.broadcast(offsets), pid)
            .withColumn(key, (F.col("_key_offset") + local + start_col).cast("long"))
            .drop(pid, pos, "_key_offset"))


def surrogate_key_assign(dim: DataFrame, identity: Sequence[str], key: str,
                         start: int | Column = 1) -> DataFrame:
    """Give each row of a deduplicated dimension a dense key in the order of its identity."""
    return dense_number(dim, identity, key, start)


def row_id_assign(sales: DataFrame, order: Sequence[Column], key: str = "sale_id") -> DataFrame:
    """Number every sale 1..n in arrival order, replacing per-file row numbers.

    Identical repeated rows take consecutive numbers; the numbering does not depend on how the
    data is partitioned.
    """
    return dense_number(sales, list(order), key, 1)
