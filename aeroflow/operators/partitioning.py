"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input over every core when it has fewer partitions than cores.

    Reading raw text leniently and decoding event payloads cost far more CPU
    than moving the rows, so a source made of a few large files (or one) is
    rebalanced round-robin first.  Inputs that already have enough
    partitions, as any large source does, are returned unchanged and pay no
    shuffle.  Streaming DataFrames are returned unchanged; each micro-batch
    is spread when it is processed.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without direct access to the partition count (remote clients) keep the input as is.
        return df
    return df.repartition(cores) if partitions < cores else df
