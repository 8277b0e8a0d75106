"""Delivery of a published event stream to the consumer in small, ordered batches.

Events get their exact place in file order and are stored as batches of at most
100 records.  The consumer takes whole batches, some thousand of them per step,
and reports each one.  The report is also the ledger: a batch is finished when
its row is stored, and a restarted delivery hands over only what has none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflow import schemas as S
from aeroflow.operators.events import FILE_ORDER
from aeroflow.operators.ordering import number_rows
from aeroflow.plans.batch import raw_flights
from aeroflow.plans.producer import judge_events, run_producer
from aeroflow.session import fresh_dir
from aeroflow.sources.tables import stored_table

#: Most records of one batch, and the batches that one step of the delivery takes.
BATCH_SIZE, STEP = 100, 50_000
REPORT_SCHEMA = "batch_no bigint, records bigint, processed bigint, bad_dq bigint, failed bigint, alerts bigint"


def cut_batches(events: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Keyed events as ``batch_no`` and ``records``: batch 0 has the first ``size`` in file order, and so on."""
    numbered = number_rows(events.select(*FILE_ORDER, "key", "value"), FILE_ORDER)
    record = F.struct("position", "key", "value")
    return (numbered.groupBy(F.floor(F.col("position") / size).alias("batch_no"))
            .agg(F.array_sort(F.collect_list(record)).alias("records")))


def consume_batches(batches: DataFrame) -> DataFrame:
    """Judge every record by the consumer's rules; one row of counts per batch."""
    judged = judge_events(batches.select("batch_no", F.explode("records").alias("record")).select("batch_no", "record.value"))
    return judged.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("records"), *[F.count_if(F.col("outcome") == o).alias(o) for o in (S.PROCESSED, S.BAD_DQ, S.FAILED)],
        F.count_if(F.col("alert_type").isNotNull()).alias("alerts"))


def run_delivery(spark: SparkSession, events: DataFrame, folder: str, size: int = BATCH_SIZE, step: int = STEP,
                 consume: Callable[[DataFrame], DataFrame] = consume_batches) -> DataFrame:
    """Hand all batches of ``events`` to ``consume`` in order and return its reports.

    ``folder`` holds the batches and the reports of one delivery.  Called again
    with the same folder, it goes on after the last finished batch.
    """
    batches = stored_table(spark, f"{folder}/batches")
    if batches is None:
        (cut_batches(events, size).repartitionByRange("batch_no").sortWithinPartitions("batch_no")
         .write.parquet(f"{folder}/batches"))
        batches = spark.read.parquet(f"{folder}/batches")
    while True:
        finished = stored_table(spark, f"{folder}/reports")
        waiting = batches if finished is None else batches.join(finished.select("batch_no"), "batch_no", "left_anti")
        first = waiting.agg(F.min("batch_no")).first()[0]
        if first is None:
            return spark.createDataFrame([], REPORT_SCHEMA) if finished is None else finished
        consume(waiting.filter(F.col("batch_no") < first + step)).write.mode("append").parquet(f"{folder}/reports")


def batched_event_delivery(spark: SparkSession, data_dir: str, year: int = 2008, month: int = 1) -> DataFrame:
    """Publish one month's events, deliver them in batches and report what became of each."""
    folder = fresh_dir(spark, "event_delivery")
    run_producer(spark, raw_flights(spark, data_dir), f"{folder}/stream", year, month)
    return run_delivery(spark, spark.read.parquet(f"{folder}/stream"), folder)
