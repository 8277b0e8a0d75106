"""Exact positions of rows in a global order, without a task that sees them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order_by: Sequence[str], column: str = "position") -> DataFrame:
    """``df`` with the place of each row in ``order_by`` order, from 0; NULLs come last.

    Rows are range-partitioned and sorted, and each partition numbers its own;
    what earlier partitions hold is added from one count per partition.  The
    sorted rows are checkpointed, since partitioning them again could cut the
    ranges elsewhere.
    """
    order = [F.col(c).asc_nulls_last() for c in order_by]
    rows = (df.repartitionByRange(*order).sortWithinPartitions(*order)
            .select("*", F.spark_partition_id().alias("_part"), (F.monotonically_increasing_id() % (1 << 33)).alias("_at"))
            .checkpoint())
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = (rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
             .select("_part", F.coalesce(before, F.lit(0)).alias("_before")))
    return (rows.join(F.broadcast(parts), "_part")  # one row per partition
            .withColumn(column, F.col("_before") + F.col("_at")).drop("_part", "_at", "_before"))
