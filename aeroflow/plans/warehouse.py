"""A star schema of the processed flights: facts with number keys, and dimensions that keep their keys.

Under the warehouse's folder lie ``carrier``, ``airport`` and ``aircraft``, each
with a ``key`` and the ``code`` it stands for, and ``flights``, partitioned by
``flight_month``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflow.operators.joins import small_side
from aeroflow.operators.ordering import number_rows
from aeroflow.plans.batch import flight_month, processed_flights, raw_flights
from aeroflow.session import fresh_dir, read_table, shared_dir
from aeroflow.sources import tables

#: Key column of the facts: the text column it replaces and the dimension that explains it.
KEYS = {
    "carrier_key": ("uniquecarrier", "carrier"),
    "origin_key": ("origin", "airport"),
    "dest_key": ("dest", "airport"),
    "aircraft_key": ("tailnum", "aircraft"),
}


def extend_dimension(spark: SparkSession, codes: DataFrame, path: str) -> DataFrame:
    """Give each new ``code`` a key, append those to the dimension and return all of it.

    Stored rows never change, so a code keeps its key for good.  New keys go on
    from the greatest one; codes are compared exactly, and NULL gets no key.
    """
    new, last = codes.filter(F.col("code").isNotNull()).distinct(), 0
    stored = tables.stored_table(spark, path)
    if stored is not None:
        new = new.join(stored, "code", "left_anti")
        last = stored.agg(F.max("key")).first()[0] or 0
    shared_dir(spark)
    number_rows(new, ["code"]).select((F.col("position") + last + 1).alias("key"), "code").write.mode("append").parquet(path)
    return spark.read.parquet(path)


def load_flights(spark: SparkSession, flights: DataFrame, carriers: DataFrame, airports: DataFrame, path: str) -> None:
    """Load processed flights: first the dimensions, then the facts of the months that ``flights`` holds.

    The dimensions take the codes of the reference tables and all others that
    the flights name.  Months without flights here stay as they are, and a load
    that stopped midway can be run again.
    """
    known = {"carrier": carriers.select(F.col("code")), "airport": airports.select(F.col("iata").alias("code"))}
    facts = flights
    for dimension in ("carrier", "airport", "aircraft"):
        columns = {key: text for key, (text, name) in KEYS.items() if name == dimension}
        named = flights.select(F.explode(F.array(*columns.values())).alias("code"))
        codes = named.unionByName(known[dimension]) if dimension in known else named
        keys = small_side(extend_dimension(spark, codes, f"{path}/{dimension}"))
        for key, text in columns.items():
            facts = (facts.join(keys.select(F.col("key").alias(key), F.col("code").alias(text)), text, "left")
                     .withColumn(key, F.coalesce(key, F.lit(0))).drop(text))
    tables.write_partitioned(facts.withColumn("flight_month", flight_month()), f"{path}/flights", by=["flight_month"])


def named_flights(spark: SparkSession, carriers: DataFrame, airports: DataFrame, path: str) -> DataFrame:
    """The loaded facts with the texts that their keys stand for, and the names of carriers and airports."""
    names = {"carrier": carriers.select("code", F.col("description").alias("name")),
             "airport": airports.select(F.col("iata").alias("code"), F.col("airport").alias("name"))}
    rows = spark.read.parquet(f"{path}/flights")
    for key, (text, dimension) in KEYS.items():
        codes = spark.read.parquet(f"{path}/{dimension}")
        if dimension in names:
            codes = codes.join(small_side(names[dimension]), "code", "left").withColumnRenamed("name", key.replace("key", "name"))
        rows = rows.join(small_side(codes.withColumnsRenamed({"key": key, "code": text})), key, "left")
    return rows.select("flightdate", "flightnum", "origin", "dest", "uniquecarrier", "tailnum", *KEYS,
                       "carrier_name", "origin_name", "dest_name", "depdelay", "arrdelay", "isdelayed")


def warehouse_flight_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all processed flights into a fresh warehouse and read them back by their keys."""
    path, reference = fresh_dir(spark, "warehouse"), [read_table(spark, data_dir, t) for t in ("carriers", "airports")]
    load_flights(spark, processed_flights(raw_flights(spark, data_dir)).checkpoint(), *reference, path)
    return named_flights(spark, *reference, path)
