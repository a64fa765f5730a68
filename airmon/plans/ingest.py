"""File scans and the archive loader.

``scan_hourly``/``scan_daily`` read header-bound CSV files, ``scan_zipped_csv``
reads ZIP archives of them, and ``archive_ingest`` loads archives into a
Parquet observation store partitioned by ``averaging, token, year``.

An archive is named ``{averaging}_{token}_{year}.zip`` and fills exactly one
store partition, so loading is made restartable with dynamic partition
overwrite: a rerun of an archive replaces its partition instead of adding to
it.  An archive counts as stored only once its load is recorded in the load
log, which is written after the store commit; a stop between the two makes the
next run load the archive again, and overwrite it, so each archive ends up in
the store exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airmon.plans.requests import archive_parts
from airmon.sources import delimited, loads
from airmon.tables import stored, unsorted_partitions

SCAN_COLUMNS = ["site_id", "state_code", "county_code", "site_num", "parameter_code",
                "parameter_name", "poc", "latitude", "longitude", "date_local", "time_local",
                "value", "unit"]

STORE_COLUMNS = ["archive", "member", "averaging", "token", "year", "site_id", "parameter_code",
                 "poc", "latitude", "longitude", "date_local", "time_local", "value", "unit"]
PARTITION_COLUMNS = ["averaging", "token", "year"]

STORE_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()), T.StructField("member", T.StringType()),
    T.StructField("site_id", T.StringType()), T.StructField("state_code", T.IntegerType()),
    T.StructField("county_code", T.IntegerType()), T.StructField("site_num", T.IntegerType()),
    T.StructField("parameter_code", T.IntegerType()),
    T.StructField("poc", T.IntegerType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("date_local", T.DateType()),
    T.StructField("time_local", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("averaging", T.StringType()), T.StructField("token", T.StringType()),
    T.StructField("year", T.IntegerType()),
])


def store_schema(by_folder: bool = False) -> T.StructType:
    """The store's columns, with ``folder`` last if it keeps the archives' folders apart."""
    return T.StructType([*STORE_SCHEMA, *[T.StructField("folder", T.StringType())] * by_folder])


def scan_hourly(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed hourly rows of header-bound CSV files, any column order per file."""
    return delimited.read_csv(spark, paths, "hourly").select(*SCAN_COLUMNS)


def scan_daily(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed daily rows of header-bound CSV files; ``time_local`` is null."""
    return delimited.read_csv(spark, paths, "daily").select(*SCAN_COLUMNS)


def scan_zipped_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rows of every member whose name contains 'csv' in every archive, with archive and member."""
    return delimited.read_zip(spark, paths).select(*SCAN_COLUMNS, "archive", "member")


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The observation store, partition columns typed as written (tokens stay text)."""
    return spark.read.schema(STORE_SCHEMA).parquet(store).select(*STORE_COLUMNS)


def file_name(path: str) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def load_archives(files: DataFrame, store: str, log: str, by_folder: bool = False,
                  chunk_rows: int = delimited.CHUNK_ROWS) -> None:
    """Load the archives of ``files`` that are not loaded yet into ``store``, and log them.

    ``files`` has a ``path`` for each archive and may hold its bytes in ``content``.  Archives are
    known by their file name; with ``by_folder`` by their whole path, and the store keeps each
    folder's rows apart, so that archives of one name from several folders add up.  One whose
    name does not state averaging, token and year cannot be placed in the store; it is logged
    as failed.  Only names are read to find what is missing.
    """
    spark = files.sparkSession
    started_at = loads.now()
    partitions = [*PARTITION_COLUMNS, "folder"] if by_folder else PARTITION_COLUMNS
    listed = files.select("path", (F.col("path") if by_folder else file_name("path")).alias("archive_name"))
    waiting = stored(loads.unloaded(listed, loads.read_log(spark, log)).select(
        "path", "archive_name", *archive_parts(file_name("path"))), "waiting-archives")
    loads.record(waiting.where("year IS NULL").select("archive_name").distinct(), log, "failed", started_at)
    named = waiting.where("year IS NOT NULL")
    loads.record(named.select("archive_name").distinct(), log, "running", started_at)
    # A binary column travels to Python in large batches, so every task gets about one archive.
    chosen = files.join(named.select("path"), "path", "left_semi")
    chosen = chosen.repartition(max(named.count(), 1)) if "content" in files.columns else chosen
    rows = delimited.typed_rows(delimited.zip_contents(chosen, chunk_rows)).drop("averaging").select(
        "*", file_name("source").alias("archive"), F.regexp_extract("source", "^(.*)/[^/]*$", 1).alias("folder"),
        *archive_parts(file_name("source")))
    try:
        with unsorted_partitions(spark):
            rows.select(*[f.name for f in STORE_SCHEMA if f.name not in partitions], *partitions).write \
                .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(store)
    except Exception:
        loads.record(named.select("archive_name").distinct(), log, "failed", started_at)
        raise
    placed = named.select("archive_name", file_name("path").alias("archive"), *PARTITION_COLUMNS,
                          F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("folder")).select(
        "archive_name", "archive", *partitions).distinct()
    keys = ["archive", *partitions]
    counts = spark.read.schema(store_schema(by_folder)).parquet(store).join(placed, keys).groupBy("archive_name").agg(
        F.count(F.lit(1)).alias("rows_loaded"))
    loads.record(placed.join(counts, "archive_name", "left").select(
        "archive_name", F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded")), log, "ok", started_at)


def archive_ingest(spark: SparkSession, archives: str | list[str], store: str, log: str,
                   chunk_rows: int = delimited.CHUNK_ROWS) -> DataFrame:
    """Load every not yet loaded archive into ``store`` and record it in ``log``.

    Returns the store after the job.  Running it again adds nothing.
    """
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip") \
        .option("recursiveFileLookup", "true").load(archives).select("path")
    load_archives(listing, store, log, chunk_rows=chunk_rows)
    return read_store(spark, store)
