"""Delay alerts raised by the stream consumer for processed events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroflow import schemas as S
from aeroflow.functions import payloads as P


def alert_type_of(dep: Column, arr: Column, severe: float = 60.0, persistent: float = 30.0) -> Column:
    """First match wins: severe departure, severe arrival, then both delays persistent."""
    return (F.when(dep >= F.lit(severe), F.lit(S.SEVERE_DEPARTURE_DELAY))
            .when(arr >= F.lit(severe), F.lit(S.SEVERE_ARRIVAL_DELAY))
            .when((dep >= F.lit(persistent)) & (arr >= F.lit(persistent)), F.lit(S.PERSISTENT_ROUTE_DELAY)))


def classify_alerts(judged: DataFrame, severe: float = 60.0, persistent: float = 30.0) -> DataFrame:
    """Add ``alert_type`` for processed records (NULL for no alert and other outcomes)."""
    t = alert_type_of(F.col("n_depdelay"), F.col("n_arrdelay"), severe, persistent)
    return judged.withColumn("alert_type", F.when(F.col("outcome") == F.lit(S.PROCESSED), t))


def utc_iso_now() -> Column:
    """Current time as ISO-8601 UTC text ending in Z, whatever the session time zone."""
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.current_timestamp().cast("timestamp_ntz"))
    return F.concat(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z"))


def build_alerts(classified: DataFrame, now: Column | None = None,
                 keep: Sequence[str] = ("batch_id", "item_index")) -> DataFrame:
    """One alert row per classified record: type, flight fields, time and message.

    Text fields are the received values (numbers as they were spelled); the
    flight number is an INT when it is integral; the message reads
    ``<type> for <carrier> <flightnum> <origin>-><dest>`` with values as received.
    """
    generated = now if now is not None else utc_iso_now()
    text = {f: F.col(f"t_{f}") for f in S.ECHOED_FIELDS}
    message = F.concat(F.col("alert_type"), F.lit(" for "), text["uniquecarrier"], F.lit(" "),
                       text["flightnum"], F.lit(" "), text["origin"], F.lit("->"), text["dest"])
    return (classified.filter(F.col("alert_type").isNotNull())
            .select(*keep, "alert_type",
                    text["flightdate"].alias("flightdate"),
                    text["uniquecarrier"].alias("uniquecarrier"),
                    P.variant_integral(F.col("f_flightnum")).alias("flightnum"),
                    text["origin"].alias("origin"), text["dest"].alias("dest"),
                    F.col("n_depdelay").alias("depdelay"), F.col("n_arrdelay").alias("arrdelay"),
                    F.col("n_distance").alias("distance"),
                    generated.alias("generated_at_utc"), message.alias("message")))


def alert_body(alerts: DataFrame) -> Column:
    """The alert as one JSON object of its 11 fields, nulls written out."""
    return F.to_json(F.struct(*[F.col(c) for c in S.ALERT_FIELDS]), {"ignoreNullFields": "false"})


def alert_messages(alerts: DataFrame, topic: bool = True, queue: bool = True,
                   keep: Sequence[str] = ("batch_id", "item_index")) -> DataFrame:
    """Topic and queue messages for each alert; either channel can be switched off.

    Both messages of one alert carry the same body; the topic message adds
    the subject ``Flight delay alert: <type>``.  One pass: each alert row
    fans out to its enabled channels.
    """
    channels = []
    if topic:
        channels.append(F.struct(F.lit("topic").alias("channel"),
                                 F.concat(F.lit("Flight delay alert: "), F.col("alert_type")).alias("subject")))
    if queue:
        channels.append(F.struct(F.lit("queue").alias("channel"), F.lit(None).cast("string").alias("subject")))
    fan_out = F.array(*channels) if channels else F.array().cast("array<struct<channel:string,subject:string>>")
    return (alerts.select(*keep, alert_body(alerts).alias("body"), F.explode(fan_out).alias("_m"))
            .select(*keep, "_m.channel", "_m.subject", "body"))
