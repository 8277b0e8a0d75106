"""Producer operators: one month of raw flight rows to keyed JSON flight events.

The producer reads raw text the way a CSV reader with number inference
would, so its quality rules differ from the batch cleaning: a missing delay
is rejected here, while an early flight is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from aeroflow import schemas as S
from aeroflow.functions.parsing import read_number, strip_unicode, truncate_to_int

FILE_ORDER = list(S.PROVENANCE_COLUMNS)


def filter_period(df: DataFrame, year: int = 2008, month: int = 1) -> DataFrame:
    """Keep one calendar month; year and month are read as numbers ("2008.0" is 2008)."""
    return df.filter((read_number("year") == F.lit(float(year))) & (read_number("month") == F.lit(float(month))))


def producer_ok() -> Column:
    """Good row: distance reads as a number > 0 and both delays read as numbers."""
    return F.coalesce(
        (read_number("distance") > F.lit(0.0)) & read_number("arrdelay").isNotNull()
        & read_number("depdelay").isNotNull(),
        F.lit(False))


def split_by_quality(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad): bad is the exact complement of good."""
    ok = producer_ok()
    return df.filter(ok), df.filter(~ok)


def quality_counts(df: DataFrame) -> DataFrame:
    """One row: total, good and bad rows, from a single aggregate."""
    ok = producer_ok()
    return df.agg(F.count(F.lit(1)).alias("total"), F.count_if(ok).alias("good"), F.count_if(~ok).alias("bad"))


def event_text(c: str) -> Column:
    """Codes as the producer writes them: stripped of any white space, case kept.

    Missing values (NULL, empty, "NA", "nan") stay NULL; text of only spaces becomes "".
    """
    col = F.col(c)
    return F.when(col.isNull() | col.isin("", "NA", "nan"), F.lit(None).cast("string")).otherwise(strip_unicode(col))


def event_date() -> Column:
    """``yyyy-mm-dd`` from the integer values of year, month and day, not checked for validity."""
    y, m, d = (truncate_to_int(read_number(c)) for c in ("year", "month", "dayofmonth"))
    return F.when(y.isNotNull() & m.isNotNull() & d.isNotNull(), F.format_string("%04d-%02d-%02d", y, m, d))


def build_events(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project the ten event fields (a flag column missing from the input defaults to 0)."""
    def flag(c: str) -> Column:
        return truncate_to_int(read_number(c)) if c in df.columns else F.lit(0)

    return df.select(
        *keep,
        event_date().alias("flightdate"),
        event_text("uniquecarrier").alias("uniquecarrier"),
        truncate_to_int(read_number("flightnum")).alias("flightnum"),
        event_text("origin").alias("origin"),
        event_text("dest").alias("dest"),
        read_number("depdelay").alias("depdelay"),
        read_number("arrdelay").alias("arrdelay"),
        read_number("distance").alias("distance"),
        flag("cancelled").alias("cancelled"),
        flag("diverted").alias("diverted"),
    )


def key_by_origin(df: DataFrame) -> DataFrame:
    """The record key: origin, or "unknown" when it is NULL or empty."""
    return df.withColumn("key", F.coalesce(F.nullif(F.col("origin"), F.lit("")), F.lit("unknown")))


def encode_events(df: DataFrame) -> DataFrame:
    """``value``: the ten fields as one UTF-8 JSON object, nulls written out."""
    payload = F.to_json(F.struct(*[F.col(c) for c in S.EVENT_FIELDS]), {"ignoreNullFields": "false"})
    return df.withColumn("value", F.encode(payload, "UTF-8"))


def first_events(df: DataFrame, n: int, order_by: Sequence[str] = tuple(FILE_ORDER)) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered from 1 in ``rank``.

    Spark plans this as a per-partition top-n followed by a merge of n rows
    per partition; only those few rows are numbered.
    """
    order = [F.col(c).asc_nulls_last() for c in order_by]
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def produce_events(raw: DataFrame, year: int = 2008, month: int = 1, limit: int | None = None) -> DataFrame:
    """Good raw rows of one month as keyed JSON events, with file-order columns kept.

    With ``limit`` only the first rows in file order are produced (a preview).
    """
    good, _ = split_by_quality(filter_period(raw, year, month))
    events = build_events(good, keep=[c for c in FILE_ORDER if c in raw.columns])
    if limit is not None:
        events = first_events(events, limit).drop("rank")
    return events.transform(key_by_origin).transform(encode_events)


def publish_events(events: DataFrame, sink_path: str, partitions: int | None = None) -> int:
    """Append keyed records to a file-based event stream and return how many were sent.

    Records are range-partitioned by (key, file order) and sorted within
    partitions, so every key's records keep their file order while a hub
    airport's records can still spread over several files.  The count comes
    from an observation on the single write, not from a second pass.
    """
    order = ["key", *[c for c in FILE_ORDER if c in events.columns]]
    n = partitions or events.sparkSession.sparkContext.defaultParallelism
    obs = Observation("sent")
    out = (events.repartitionByRange(n, *order).sortWithinPartitions(*order)
           .observe(obs, F.count(F.lit(1)).alias("records")))
    out.write.mode("append").parquet(sink_path)
    return int(obs.get["records"])
