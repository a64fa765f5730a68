"""The log of archive loads, shared by every job that loads archives or plans loads.

A load is logged as ``running`` when it begins and as ``ok`` or ``failed`` when it ends, each
as a row of its own.  Only ``ok`` counts: what a stop or an error cut off is loaded again.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()), T.StructField("archive_name", T.StringType()),
    T.StructField("started_at", T.TimestampType()), T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()), T.StructField("rows_loaded", T.LongType()),
])


def now() -> datetime:
    return datetime.now(timezone.utc)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The log stored under ``path``; empty before the first load."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def unloaded(listing: DataFrame, log: DataFrame) -> DataFrame:
    """The archives of ``listing`` (column ``archive_name``) that no successful load names."""
    return listing.join(log.where("status = 'ok'").select("archive_name").distinct(), "archive_name", "left_anti")


def record(archives: DataFrame, path: str, status: str, started_at: datetime) -> None:
    """Add a row for each of ``archives`` (``archive_name`` and, if known, ``rows_loaded``)."""
    rows = F.col("rows_loaded") if "rows_loaded" in archives.columns else F.lit(None)
    begun = F.lit(started_at)
    archives.select(
        F.xxhash64("archive_name", begun).alias("load_id"), "archive_name", begun.alias("started_at"),
        F.lit(None if status == "running" else now()).cast("timestamp").alias("finished_at"),
        F.lit(status).alias("status"), rows.cast("long").alias("rows_loaded")).write.mode("append").parquet(path)
