"""Reading landed files, registering catalog tables and writing Parquet."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroflow import schemas as S
from aeroflow.operators.joins import small_side
from aeroflow.session import shared_dir


LANDING = {"landed_at": "_metadata.file_modification_time", "landed_file": "_metadata.file_path"}


def read_raw_csv(spark: SparkSession, path: str, columns: Sequence[str] = tuple(S.RAW_COLUMNS),
                 with_landing: bool = False, mixed_headers: bool = False) -> DataFrame:
    """Read landed flight CSV files with a header as text columns.

    Every column is declared as text up front (no inference pass over the
    data); columns are bound by lower-cased header name, so their order and
    extra columns don't matter.  All files must have the same header, else the
    read fails; with ``mixed_headers`` each file is read by its own, which
    takes one more pass over the files.  Values keep their spaces and tabs; an
    empty field is NULL.  ``with_landing`` adds ``landed_at`` and
    ``landed_file``, the time and name of the file.
    """
    reader = (spark.read.option("header", True).option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    landing = [F.col(source).alias(c) for c, source in LANDING.items()] if with_landing else []
    if mixed_headers:
        return _read_by_own_header(spark, reader, path, columns, landing)
    file_columns = spark.read.option("header", True).option("inferSchema", False).csv(path).limit(0).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in file_columns])
    at = _places(file_columns, columns)
    return reader.schema(schema).option("enforceSchema", False).csv(path).select(
        *[F.col(f"`{file_columns[i]}`").alias(c) for i, c in zip(at, columns)], *landing)


def _places(header: Sequence[str], columns: Sequence[str]) -> list[int]:
    """Where each of ``columns`` stands in a header, whatever its case."""
    lowered = {c.lower(): i for i, c in enumerate(header)}
    missing = [c for c in columns if c not in lowered]
    if missing:
        raise ValueError(f"raw files lack columns: {missing}")
    return [lowered[c] for c in columns]


def _read_by_own_header(spark: SparkSession, reader: DataFrameReader, path: str, columns: Sequence[str],
                        landing: Sequence[Column]) -> DataFrame:
    """Read all files by position, then pick each column from where the file's header has it."""
    lines = (spark.read.text(path)
             .select("value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
                     F.monotonically_increasing_id().alias("_line"))
             .filter((F.col("_start") == 0) & (F.trim("value") != "")))
    shared_dir(spark)
    files = lines.groupBy("_file").agg(F.min_by("value", "_line").alias("_header")).checkpoint()  # one row per file
    headers = {r[0]: next(csv.reader([r[0]])) for r in files.select("_header").distinct().collect()}
    formats = spark.createDataFrame([(line, _places(names, columns)) for line, names in headers.items()],
                                    "_header string, _places array<int>")
    width = max(map(len, headers.values()), default=len(columns))
    cells = [f"_c{i}" for i in range(width)]
    rows = (reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in cells])).csv(path)
            .select(F.array(*cells).alias("_cells"), F.col("_metadata.file_path").alias("_file"), *landing))
    return (rows.join(small_side(files.join(F.broadcast(formats), "_header")), "_file")  # a few formats
            .select(*[F.get("_cells", F.get("_places", F.lit(i))).alias(c) for i, c in enumerate(columns)],
                    *[c for c in LANDING if landing]))


def _check_folder(spark: SparkSession, name: str, path: str) -> None:
    """Refuse a table name that stands for another folder."""
    known = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").first()["data_type"]
    if urlsplit(known).path.rstrip("/") != urlsplit(path).path.rstrip("/"):
        raise ValueError(f"table {name} is registered for {known}, not {path}")


def register_raw_table(spark: SparkSession, database: str, table: str, path: str) -> DataFrame:
    """Create the database if missing and register a CSV folder with inferred types.

    Registration is idempotent: an existing table of that name and folder is kept.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    if not spark.catalog.tableExists(f"{database}.{table}"):
        spark.catalog.createTable(f"{database}.{table}", path=path, source="csv",
                                  header="true", inferSchema="true")
    _check_folder(spark, name, path)
    return spark.table(name)


def register_processed_table(spark: SparkSession, database: str, table: str, path: str,
                             fmt: str = "parquet") -> DataFrame:
    """Register a partitioned output folder and discover its partitions.

    Without partition discovery a partitioned external table reads as empty.
    Rerunning only refreshes the partition list.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    full = f"{database}.{table}"
    if not spark.catalog.tableExists(full):
        spark.catalog.createTable(full, path=path, source=fmt)
    _check_folder(spark, full, path)
    spark.catalog.recoverPartitions(full)
    spark.catalog.refreshTable(full)
    return spark.table(full)


def scan_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a whole catalog table by name."""
    return spark.table(f"{database}.{table}")


def scan_raw_table(spark: SparkSession, database: str, table: str, mixed_headers: bool = False) -> DataFrame:
    """The raw flight columns of a catalog table as text, whatever types the catalog gave them.

    Types inferred when a CSV table was registered don't fit all that lands
    later, and values that don't fit read as NULL.  The files behind such a
    table are therefore read as text, with the landing columns of
    :func:`read_raw_csv`, which also explains ``mixed_headers``.  Files that landed since the last scan are seen.
    """
    name = f"{database}.{table}"
    spark.catalog.refreshTable(name)
    details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{table}`").collect()}
    if details["Provider"].lower() == "csv":
        return read_raw_csv(spark, details["Location"], with_landing=True, mixed_headers=mixed_headers)
    scanned = scan_table(spark, database, table)

    def text(c: str):
        # Large doubles would be spelled with an exponent.
        fraction = isinstance(scanned.schema[c].dataType, (T.FloatType, T.DoubleType))
        return (F.col(c).cast("decimal(38, 6)") if fraction else F.col(c)).cast("string").alias(c.lower())

    by_name = {c.lower(): c for c in scanned.columns}
    return scanned.select(*[text(by_name[c]) for c in S.RAW_COLUMNS])


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] = tuple(S.PARTITION_COLUMNS),
                      max_records_per_file: int | None = None) -> None:
    """Write Parquet partitioned by ``by``, replacing only the partitions present in ``df``.

    Dynamic partition overwrite makes a rerun of the same input idempotent and
    leaves every other partition untouched.  Spark writes each partition's
    files sequentially after a local sort on the partition columns.
    """
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*by))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def copy_to_parquet(df: DataFrame, path: str) -> None:
    """Copy rows unchanged to a Parquet folder, replacing whatever was there."""
    df.write.mode("overwrite").parquet(path)
