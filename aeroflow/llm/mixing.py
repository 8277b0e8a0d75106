"""Mixing document sources to target weights by repeating and thinning documents.

Each source gets a target number of words; the documents of a source are then
taken ``target / size`` times each: the whole part of that rate as copies, plus
one more copy for a hash-chosen share of documents equal to the fraction.  The
choice depends on the document id only, so a rerun takes the same documents.

Documents without words are taken zero times, a NULL source is a source of its
own (last in order), and an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroflow.session import fresh_dir, read_table

#: Weights given to sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source from ``(source, size)`` rows.

    Sources share the words of all documents by weight.  A source whose share
    exceeds ``max_repeats`` times its own words stops there and the others
    share the excess.  Taken in order of words per weight, the sources that
    stop come first, so running sums settle in one pass what repeated
    re-sharing would.  The windows run over one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))
              .withColumn("most", max_repeats * F.col("source_size").cast("double")))
    order = (F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shared = totals.withColumn("per_weight", left / weight_left)
    stops = F.col("per_weight") * F.col("weight") >= F.col("most")
    # The first source that does not stop sets the share per weight of all that follow.
    settled = F.min_by(F.when(~stops, F.col("per_weight")),
                       F.when(~stops, F.col("most") / F.col("weight"))).over(everything)
    return shared.select("source", "source_size",
                         F.when(stops, F.col("most")).otherwise(settled * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS,
        seed: int = 0) -> DataFrame:
    """Every document as a struct ``document`` with its size, its source's size and target, and its ``copies``."""
    spark = docs.sparkSession
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                        word_count(F.col("text")).alias("size"))
    # As a written table the few source rows have a known size, by which Spark picks the join.
    path = fresh_dir(spark, "source-targets")
    source_targets(docs.select("source", word_count(F.col("text")).alias("size")), weights,
                   max_repeats).write.mode("overwrite").parquet(path)
    targets = spark.read.parquet(path)
    rate = F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(float(max_repeats)))
    # Rows without an id are told apart by their text.
    key = [F.col("document.doc_id"), F.when(F.col("document.doc_id").isNull(), F.col("document.text")), F.lit(seed)]
    chance = F.pmod(F.xxhash64(*key), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (sized.join(targets, F.col("document.source").eqNullSafe(targets["source"])).drop("source")
            .withColumn("copies", (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The documents of a mix with their original columns, one row per copy."""
    return (mixed.filter("copies > 0").select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("document.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, next to the size and target of its source."""
    return mix(read_table(spark, data_dir, "documents")).select(
        F.col("document.doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))
