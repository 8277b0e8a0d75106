"""Stream consumer rules: unnesting deliveries, decoding, validating and routing records.

Every function here is stateless and row-local, so the same code serves a
batch DataFrame of deliveries and a streaming one.  No step shuffles: a
delivery holds at most a few hundred records, and per-delivery counts are
computed inside the delivery's row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroflow import schemas as S
from aeroflow.functions import payloads as P
from aeroflow.operators.partitioning import spread

DELAY_BOUNDS = (-60.0, 1440.0)


def unnest_records(deliveries: DataFrame, keep: Sequence[str] = ("batch_id",)) -> DataFrame:
    """One row per ``records`` item with its 0-based ``item_index``.

    A delivery with no items gives no rows; an item without ``kinesis`` keeps
    its row with NULL record fields.
    """
    return (deliveries.select(*keep, F.posexplode("records").alias("item_index", "item"))
            .select(*keep, F.col("item_index").cast("int").alias("item_index"),
                    F.col("item.kinesis").isNotNull().alias("has_kinesis"),
                    F.col("item.kinesis.data").alias("data"),
                    F.col("item.kinesis.sequence_number").alias("sequence_number"),
                    F.col("item.kinesis.partition_key").alias("partition_key"),
                    F.col("item.kinesis.approximate_arrival_ts").alias("arrival_ts")))


def decode_base64_payloads(df: DataFrame, data: str = "data") -> DataFrame:
    """Add ``payload_text``: the UTF-8 text inside base64 ``data`` (NULL if either step fails)."""
    return df.withColumn("payload_text", P.utf8_text(P.base64_bytes(F.col(data))))


def decode_binary_payloads(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``payload_text`` from raw UTF-8 bytes, as keyed records carry them."""
    return df.withColumn("payload_text", P.utf8_text(F.col(value)))


def decode_events(df: DataFrame, data: str = "data") -> DataFrame:
    """Base64 ``data`` to ``payload_text``, then to the parsed ``payload`` and its ``kind``."""
    return df.transform(lambda d: decode_base64_payloads(d, data)).transform(parse_payloads)


def parse_payloads(df: DataFrame) -> DataFrame:
    """Add ``payload`` (VARIANT, NULL unless the text is exactly one JSON value) and ``kind``.

    Of a repeated key in an object the last value counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The kind of any other value comes from its schema, which takes long to spell out for an object.
    is_object = F.col("payload").isNotNull() & F.col("payload_text").startswith("{")
    return (df.withColumn("_wrapped", P.wrap_for_parse(F.col("payload_text")))
              .withColumn("payload", P.single_value(F.col("_wrapped")))
              .drop("_wrapped")
              .withColumn("kind", F.when(is_object, F.lit("OBJECT")).otherwise(P.json_kind(F.col("payload")))))


def extract_fields(df: DataFrame, fields: Sequence[str] = tuple(S.REQUIRED_EVENT_FIELDS)) -> DataFrame:
    """Add ``f_<name>``: each field of an object payload as a VARIANT."""
    is_obj = F.col("kind") == F.lit("OBJECT")
    return df.withColumns({f"f_{f}": F.when(is_obj, P.field_variant(F.col("payload"), f)) for f in fields})


def echo_fields(df: DataFrame, fields: Sequence[str] = tuple(S.ECHOED_FIELDS)) -> DataFrame:
    """Add ``t_<name>``: fields as text, exactly as received, so that 335.0 stays ``335.0``."""
    read = F.from_json("payload_text", ", ".join(f"{f} string" for f in fields))
    return df.withColumn("_read", read).withColumns({f"t_{f}": F.col(f"_read.{f}") for f in fields}).drop("_read")


def check_required_fields(df: DataFrame, fields: Sequence[str] = tuple(S.REQUIRED_EVENT_FIELDS)) -> DataFrame:
    """``fields_ok``: every required field present, not null and not ""."""
    ok = F.lit(True)
    for f in fields:
        ok = ok & P.is_present(F.col(f"f_{f}"))
    return df.withColumn("fields_ok", ok)


def check_numeric_ranges(df: DataFrame, bounds: tuple[float, float] = DELAY_BOUNDS) -> DataFrame:
    """Convert the three measures and test them.

    ``ranges_ok``: all three convert, distance is not <= 0 (NaN passes) and
    both delays lie within ``bounds`` (NaN fails).
    """
    lo, hi = bounds
    df = df.withColumns({f"n_{m}": P.variant_number(F.col(f"f_{m}")) for m in S.MEASURE_FIELDS})
    dist, dep, arr = (F.col(f"n_{m}") for m in ("distance", "depdelay", "arrdelay"))
    ok = (dist.isNotNull() & dep.isNotNull() & arr.isNotNull()
          & ~(dist <= F.lit(0.0))
          & dep.between(lo, hi) & arr.between(lo, hi))
    return df.withColumn("ranges_ok", F.coalesce(ok, F.lit(False)))


def outcome_of(kind: Column, payload: Column, fields_ok: Column, ranges_ok: Column) -> Column:
    """Exactly one of ``failed``, ``bad_dq`` or ``processed`` for a record.

    Undecodable records and JSON numbers, booleans and nulls fail.  An array
    holding the string "flightdate", or a string containing it, also fails;
    other arrays and strings are quarantined.  Objects are processed when
    both checks pass and quarantined otherwise.
    """
    as_strings = F.try_variant_get(payload, "$", "array<string>")
    text = F.try_variant_get(payload, "$", "string")
    return (F.when(payload.isNull(), F.lit(S.FAILED))
            .when(kind == F.lit("OBJECT"),
                  F.when(fields_ok & ranges_ok, F.lit(S.PROCESSED)).otherwise(F.lit(S.BAD_DQ)))
            .when(kind == F.lit("ARRAY"),
                  F.when(F.coalesce(F.array_contains(as_strings, "flightdate"), F.lit(False)),
                         F.lit(S.FAILED)).otherwise(F.lit(S.BAD_DQ)))
            .when(kind == F.lit("STRING"),
                  F.when(text.contains("flightdate"), F.lit(S.FAILED)).otherwise(F.lit(S.BAD_DQ)))
            .otherwise(F.lit(S.FAILED)))


def route_events(df: DataFrame) -> DataFrame:
    """Add ``outcome`` (see :func:`outcome_of`)."""
    return df.withColumn("outcome", outcome_of(F.col("kind"), F.col("payload"),
                                               F.col("fields_ok"), F.col("ranges_ok")))


def evaluate_once(df: DataFrame) -> DataFrame:
    """Pin the columns computed so far so later filters read them instead of recomputing them.

    Catalyst pushes a filter below projections by substituting the projected
    expressions into the predicate; over a chain of JSON parsing steps that
    copies the parse into the predicate many times.  Re-emitting the row
    through a one-element generator keeps the row as it is but gives the
    optimizer nothing to substitute, so each record is parsed once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def judge_payloads(df: DataFrame) -> DataFrame:
    """Parse, check and route records that already carry ``payload_text``."""
    return (df.transform(parse_payloads)
              .transform(extract_fields)
              .transform(echo_fields)
              .transform(check_required_fields)
              .transform(check_numeric_ranges)
              .transform(route_events)
              .transform(evaluate_once))


def judge_records(items: DataFrame) -> DataFrame:
    """Decode base64 ``data`` and judge each unnested record."""
    return items.transform(decode_base64_payloads).transform(judge_payloads)


def audit_events(judged: DataFrame, keep: Sequence[str] = ("batch_id", "item_index")) -> DataFrame:
    """Carrier, flight, route, delays and date of every processed record, as received."""
    return (judged.filter(F.col("outcome") == F.lit(S.PROCESSED))
            .select(*keep, *[F.col(f"t_{f}").alias(f) for f in ("uniquecarrier", "flightnum", "origin", "dest")],
                    F.col("n_depdelay").alias("depdelay"), F.col("n_arrdelay").alias("arrdelay"),
                    F.col("t_flightdate").alias("flightdate")))


def quarantine_lines(judged: DataFrame, keep: Sequence[str] = ("batch_id", "item_index")) -> DataFrame:
    """Whole ``bad_dq`` values as one line of JSON each, extra fields included."""
    return (judged.filter(F.col("outcome") == F.lit(S.BAD_DQ))
            .select(*keep, F.to_json(F.col("payload")).alias("value")))


def tag_deliveries(deliveries: DataFrame) -> DataFrame:
    """``deliveries`` with ``_delivery``, which tells apart two deliveries of the same batch."""
    return spread(deliveries).withColumn("_delivery", F.monotonically_increasing_id())


def outcome_counts(judged: DataFrame, tagged: DataFrame, keep: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Processed, bad_dq and failed counts per delivery, from its records after they are judged.

    Both inputs carry ``_delivery``.  A delivery received twice gives two
    identical rows; deliveries without records give zeros.  The records of one
    delivery sit in one partition, so the partial aggregate already reduces
    them to one row per delivery before the shuffle.
    """
    outcomes = (S.PROCESSED, S.BAD_DQ, S.FAILED)
    counts = judged.groupBy("_delivery", *keep).agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in outcomes])
    empty = tagged.filter(F.size(F.coalesce(F.col("records"), F.array())) == 0).select(
        *keep, *[F.lit(0).cast("bigint").alias(o) for o in outcomes])
    return counts.drop("_delivery").unionByName(empty)


def batch_counts(deliveries: DataFrame, keep: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Judge all records and count their outcomes per delivery row."""
    tagged = tag_deliveries(deliveries)
    return outcome_counts(judge_records(unnest_records(tagged, keep=(*keep, "_delivery"))), tagged, keep)
