"""Distributed 1-based positions in a global sort order.

``row_number()`` over a window without ``partitionBy`` moves every row into a single task. The
helper here keeps the work spread out instead: a range-partitioned sort, a per-partition row
index, and per-partition counts (one small row per partition and group) that turn local
indexes into global positions. A hot key is spread over several range partitions, so one
group holding a third of the rows still splits across tasks.

The sorted, indexed rows are checkpointed (written once to the session's checkpoint folder)
before the counts are taken: partition ids and local indexes must be the same in the rows and
in the counts, and a second evaluation of the sort may be laid out differently (adaptive
execution coalesces partitions per query stage; a lost executor recomputes its partitions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.session import checkpoint_root

_PID = "_ord_pid"
_IDX = "_ord_idx"


def with_ordinal(df: DataFrame, order: list[Column], name: str = "ordinal",
                 group: list[str] | None = None, few_groups: bool = False) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (within ``group``).

    Rows that tie on every ``order`` column take consecutive positions in an unspecified
    order. The offsets table has one row per (sort partition, group) pair, which stays far
    below the row count as long as groups are large on average (tickers, column names). It
    is broadcast when its size is bounded by the partition count: without groups, or with
    ``few_groups`` (a fixed handful such as column names); otherwise Spark picks the join.
    """
    group = group or []
    keys = [F.col(g) for g in group] + list(order)
    # monotonically_increasing_id packs the partition index into the upper 31 bits and the
    # row's index within the partition into the lower 33 bits.
    checkpoint_root(df.sparkSession)
    ranked = (
        df.orderBy(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_IDX, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
        .checkpoint(eager=True)
    )
    stats = ranked.groupBy(_PID, *group).agg(
        F.count(F.lit(1)).alias("_ord_n"), F.min(_IDX).alias("_ord_first")
    )
    before = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        _PID,
        *group,
        F.col("_ord_first"),
        F.coalesce(F.sum("_ord_n").over(before), F.lit(0)).alias("_ord_offset"),
    )
    bounded = not group or few_groups
    joined = ranked.join(F.broadcast(offsets) if bounded else offsets, on=[_PID, *group],
                         how="inner")
    position = F.col("_ord_offset") + (F.col(_IDX) - F.col("_ord_first")) + 1
    return joined.withColumn(name, position.cast("long")).drop(
        _PID, _IDX, "_ord_offset", "_ord_first"
    )
