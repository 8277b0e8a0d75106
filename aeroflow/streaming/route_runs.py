"""Routes where delay alerts keep coming, kept in streaming state.

A *run* is a series of alerts on one route with less than six hours between
neighbours.  The state is a streaming aggregate of each route and UTC day, so a
busy route is spread over many small keys.  It sums up the alerts of every six
hours of the day, which always belong to one run; the runs of a changed day are
then joined from at most four such parts.  An alert that arrives late joins or
extends the runs of its own day, and may make two of them one.  Runs that go on
over midnight are joined when the result is read.

A micro-batch writes only the days it changed; the newest version of a day
counts, so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aeroflow.functions.parsing import strip_unicode
from aeroflow.operators import alerts as A
from aeroflow.session import fresh_dir
from aeroflow.sources.tables import stored_table
from aeroflow.streaming.monitor import landed_stream
from aeroflow.streaming.reports import exactly_once_stream

#: Microseconds from one alert to the next at which a new run starts.
GAP = 6 * 3600 * 1_000_000
DAY = 24 * 3600 * 1_000_000
DAY_KEY = ["origin", "dest", "day"]
_RUNS = "started long, ended long, alerts long, flights array<string>"
_RUN_SCHEMA = pa.schema({"started": pa.int64(), "ended": pa.int64(), "alerts": pa.int64(), "flights": pa.list_(pa.string())})

Run = tuple[int, int, int, list[str]]


def join_runs(runs: Iterable[Run], gap: int = GAP) -> list[Run]:
    """Join runs, or single alerts, with less than ``gap`` between them."""
    joined: list[tuple[int, int, int, set[str]]] = []
    for started, ended, alerts, flights in sorted(runs, key=lambda r: r[0]):
        if joined and started - joined[-1][1] < gap:
            first, last, n, known = joined.pop()
            known.update(flights)
            joined.append((first, max(last, ended), n + alerts, known))
        else:
            joined.append((started, ended, alerts, set(flights)))
    return [(started, ended, alerts, sorted(flights)) for started, ended, alerts, flights in joined]


def route_alerts(records: DataFrame) -> DataFrame:
    """Alerts with an arrival time: route, UTC day, time in microseconds and the flight's identity."""
    def route(c: str) -> Column:
        return F.upper(strip_unicode(c)).alias(c)

    at = F.unix_micros("arrival_ts")
    day = ((at - F.pmod(at, F.lit(DAY))) / DAY).cast("long")
    flight = F.to_json(F.struct("flightdate", "uniquecarrier", "flightnum"), {"ignoreNullFields": "false"})
    return (A.build_alerts(records, keep=("arrival_ts",)).filter(F.col("arrival_ts").isNotNull())
            .select(route("origin"), route("dest"), day.alias("day"), at.alias("at"), flight.alias("flight")))


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each route and day, from the ``parts`` of the day."""
    for batch in batches:
        rows = []
        for day in batch.to_pylist():
            runs = join_runs(tuple(part.values()) for part in day.pop("parts"))
            rows += [day | dict(zip(_RUN_SCHEMA.names, run)) for run in runs]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([*[batch.schema.field(k) for k in DAY_KEY], *_RUN_SCHEMA]))


def day_runs(alerts: DataFrame) -> DataFrame:
    """The runs of each route and day among (streamed) ``alerts`` of :func:`route_alerts`.

    The day is cut into parts as long as the gap that ends a run.  Alerts of
    one part are less than that apart, so their number, first and last time and
    flights are all that has to be kept of them.
    """
    def part(start: int) -> Column:
        inside = F.pmod("at", F.lit(DAY)).between(start, start + GAP - 1)
        at, flight = (F.when(inside, F.col(c)) for c in ("at", "flight"))
        return F.struct(F.min(at).alias("started"), F.max(at).alias("ended"), F.count(at).alias("alerts"),
                        F.collect_set(flight).alias("flights"))

    parts = F.filter(F.array(*map(part, range(0, DAY, GAP))), lambda p: p["alerts"] > 0)
    return (alerts.groupBy(*DAY_KEY).agg(parts.alias("parts"))
            .mapInArrow(_join_parts, f"origin string, dest string, day long, {_RUNS}"))


def run_route_runs(records: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Keep the runs of streamed, judged ``records`` up to date under ``folder``."""
    days = day_runs(route_alerts(records))

    def write(changed: DataFrame, epoch: int) -> None:
        (changed.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(f"{folder}/days"))

    writer = days.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def persistent_runs(spark: SparkSession, folder: str, least_flights: int = 2) -> DataFrame:
    """All runs so far with alerts of at least ``least_flights`` different flights."""
    days = stored_table(spark, f"{folder}/days")
    if days is None:
        days = spark.createDataFrame([], f"origin string, dest string, day long, {_RUNS}, epoch int")
    newest = days.withColumn("_newest", F.max("epoch").over(Window.partitionBy(*DAY_KEY))).filter("epoch = _newest")
    # A few rows per route and day are left to be ordered.
    earlier = Window.partitionBy("origin", "dest").orderBy("started", "ended").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("started") - F.max("ended").over(earlier) >= GAP, F.lit(True))
    runs = newest.withColumn("_begins", begins.cast("int")).withColumn(
        "run", F.sum("_begins").over(Window.partitionBy("origin", "dest").orderBy("started", "ended")))
    keys = ["origin", "dest", "run"]
    flights = runs.select(*keys, F.explode("flights").alias("flight")).distinct().groupBy(*keys).agg(F.count("*").alias("flights"))
    return (runs.groupBy(*keys).agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("alerts").alias("alerts"))
            .join(flights, keys).filter(F.col("flights") >= least_flights)
            .select("origin", "dest", F.timestamp_micros("started").alias("started_at"),
                    F.timestamp_micros("ended").alias("ended_at"), "alerts", "flights"))


def persistent_route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deliveries as a stream, each once, and return the routes' runs of alerts."""
    folder = fresh_dir(spark, "route_runs")
    run_route_runs(exactly_once_stream(landed_stream(spark, data_dir)), folder).awaitTermination()
    return persistent_runs(spark, folder)
