"""Gap-free numbering of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import shared_root


def gap_free_numbers(df: DataFrame, order: list[Column], start: int | Column = 0,
                     name: str = "_number") -> DataFrame:
    """Number rows start, start + 1, ... in ``order`` with no single-task sort and no hot partition.

    A global sort range-partitions on the full sort key (so one busy slot or
    day is split across tasks), each row takes its position inside its sorted
    partition, and partition offsets come from a table with one row per
    partition. The sorted, positioned rows are checkpointed to the shared
    checkpoint folder, so the positions are fixed before they are counted and
    survive the loss of an executor.
    """
    shared_root(df.sparkSession)
    ranked = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_mid", 33)
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = ranked.groupBy(part.alias("_p")).agg((F.max(local) + 1).alias("_n"))
    # One row per partition of the sort: a bounded table, ordered in one task and broadcast.
    running = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = ranked.join(F.broadcast(offsets), part == F.col("_p"), "inner")
    return (numbered.withColumn(name, (start_col + F.col("_offset") + local).cast("long"))
            .drop("_mid", "_p", "_offset"))
