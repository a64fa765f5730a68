"""Streaming jobs over incoming hourly readings and daily summaries.

Readings land as Parquet files in an incoming folder; each job reads that
folder with Structured Streaming and keeps its progress in a checkpoint.

Every job writes what one micro-batch produced into a ``batch_id`` partition
of its output, with dynamic partition overwrite.  After a stop, Spark replays
the last uncommitted micro-batch with the same files, and its output replaces
the partition written before the stop, so no row is lost or written twice.
Jobs that maintain a result (means, alerts, merged revisions) store per-batch
partial aggregates whose combination is associative (sums, counts, ``max``,
``min``), and the result is their combination; each micro-batch costs work in
proportion to its own size, not to the size of the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airmon.functions import intervals, units
from airmon.functions.codes import (SITE_KEY_COLUMNS, int_code, site_id_from_text, site_id_of_key,
                                    site_key, wide_site_id)
from airmon.plans import quality

LATE_AFTER_DAYS = 365
ALERT_KEYS = ["site_id", "parameter_code", "poc", "units_of_measure"]


def hourly_stream(spark: SparkSession, incoming: str, max_files_per_trigger: int | None = None,
                  schema=None) -> DataFrame:
    """Streaming rows of the Parquet files arriving in ``incoming``.

    The schema is taken from the files already there unless given.
    """
    schema = schema or spark.read.parquet(incoming).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(incoming)


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows as partition ``batch_id``, replacing an earlier attempt."""
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def written(spark: SparkSession, path: str) -> bool:
    """Whether any batch has written rows to ``path`` yet."""
    try:
        spark.read.parquet(path)
    except Exception as err:
        text = str(err)
        if "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return False
        raise
    return True


def read_batches(spark: SparkSession, path: str, below: int | None = None,
                 schema: str | None = None) -> DataFrame:
    """All rows written by :func:`write_batch`, optionally only from batches before ``below``.

    With ``schema`` (without ``batch_id``), batches that never had a row read as an empty table.
    """
    df = spark.read.schema(f"{schema}, batch_id long").parquet(path) if schema else spark.read.parquet(path)
    if below is not None:
        df = df.where(F.col("batch_id") < below)
    return df.drop("batch_id")


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- validated ingest ---------------------------------------------------------------------

def stored_shape(rows: DataFrame) -> DataFrame:
    """Valid hourly rows in the store's shape: site id, monitor, position, interval, value."""
    start = intervals.hourly_start(F.col("date_local"), F.col("time_local"))
    return rows.select(
        site_id_from_text().alias("site_id"), "parameter_code", "poc", "latitude", "longitude",
        start.alias("dateon"), intervals.hourly_end(start).alias("dateoff"),
        F.col("sample_measurement").alias("value"),
        units.normalize_unit(F.col("units_of_measure")).alias("unit"), "archive")


def stored_daily_shape(rows: DataFrame) -> DataFrame:
    """Valid daily rows in the store's shape; rows of several standards or events stay apart."""
    start = intervals.daily_start(F.col("date_local"))
    return rows.select(
        site_id_from_text().alias("site_id"), "parameter_code", "poc", "latitude", "longitude",
        start.alias("dateon"), intervals.daily_end(start).alias("dateoff"), "sample_duration",
        "pollutant_standard", "event_type", F.col("arithmetic_mean").alias("value"),
        units.normalize_unit(F.col("units_of_measure")).alias("unit"), "archive")


def _ingest(stream: DataFrame, averaging: str, shape: Callable[[DataFrame], DataFrame], store: str,
            quarantine: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", quality.first_failure(batch, averaging)).persist()
        write_batch(shape(tagged.where(F.col("reason").isNull())), batch_id, store)
        write_batch(tagged.where(F.col("reason").isNotNull()), batch_id, quarantine)
        tagged.unpersist()

    return _run(stream, handle, checkpoint, available_now)


def ingest_hourly(spark: SparkSession, incoming: str, store: str, quarantine: str,
                  checkpoint: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append valid rows to ``store`` and failing rows, with their reason, to ``quarantine``."""
    return _ingest(hourly_stream(spark, incoming, max_files_per_trigger), "hourly", stored_shape,
                   store, quarantine, checkpoint, available_now)


def ingest_daily(spark: SparkSession, incoming: str, store: str, quarantine: str,
                 checkpoint: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """As :func:`ingest_hourly`, for daily summaries."""
    return _ingest(hourly_stream(spark, incoming, max_files_per_trigger), "daily", stored_daily_shape,
                   store, quarantine, checkpoint, available_now)


# --- site-hour means ----------------------------------------------------------------------

def is_late(date_local: F.Column, changed: F.Column, days: int = LATE_AFTER_DAYS) -> F.Column:
    """True when a reading was last changed more than ``days`` after it was measured."""
    gap = F.datediff(intervals.local_date(changed), intervals.local_date(date_local))
    return F.coalesce(gap > days, F.lit(False))


def site_hour_partials(batch: DataFrame, parameter: int) -> DataFrame:
    """Per (site, hour): sum and count of converted values, and rows, of one batch.

    The batch groups on the numeric site key; stored partials carry the id text.
    """
    start = intervals.hourly_start(F.col("date_local"), F.col("time_local"))
    value = units.convert(F.col("sample_measurement"), F.col("units_of_measure"),
                          F.col("parameter_code"), "ug/m3")
    s, c, n = int_code("state_code"), int_code("county_code"), int_code("site_num")
    rows = batch.where((F.col("parameter_code") == parameter)
                       & ~is_late(F.col("date_local"), F.col("date_of_last_change"))
                       & s.isNotNull() & c.isNotNull() & n.isNotNull()) \
        .select(site_key(s, c, n).alias("site_key"), wide_site_id(s, c, n).alias("site_wide"),
                start.alias("dateon"), value.alias("v")) \
        .where(F.col("dateon").isNotNull())
    g = rows.groupBy(*SITE_KEY_COLUMNS, "dateon").agg(
        F.sum("v").alias("value_sum"), F.count("v").alias("values"),
        F.count(F.lit(1)).alias("n_rows"))
    return g.select(site_id_of_key().alias("site_id"), "dateon", "value_sum", "values", "n_rows")


def site_hour_means_stream(spark: SparkSession, incoming: str, partials: str, checkpoint: str,
                           parameter: int = 44201, available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-batch partial site-hour aggregates of one parameter, skipping late readings."""
    units.require_registered(parameter)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(site_hour_partials(batch, parameter), batch_id, partials)

    return _run(hourly_stream(spark, incoming, max_files_per_trigger), handle, checkpoint,
                available_now)


def site_hour_means(spark: SparkSession, partials: str) -> DataFrame:
    """Current site-hour means: the partials of every batch combined."""
    combined = read_batches(spark, partials).groupBy("site_id", "dateon").agg(
        F.sum("value_sum").alias("value_sum"), F.sum("values").alias("values"),
        F.sum("n_rows").alias("n_rows"))
    return combined.select(
        "site_id", "dateon",
        F.when(F.col("values") > 0, F.col("value_sum") / F.col("values")).alias("mean_value"),
        F.col("n_rows").cast("long").alias("n_rows"))


# --- unknown unit alerts ------------------------------------------------------------------

ALERT_SCHEMA = "site_id string, parameter_code int, poc int, units_of_measure string"


def unknown_unit_partials(batch: DataFrame) -> DataFrame:
    """Per monitor and unknown unit label: first date, last change and rows in one batch."""
    rows = batch.select(site_id_from_text().alias("site_id"), "parameter_code", "poc",
                        "units_of_measure", "date_local", "date_of_last_change") \
        .where(F.col("site_id").isNotNull() & ~units.known_unit(F.col("units_of_measure")))
    return rows.groupBy(*ALERT_KEYS).agg(
        F.min("date_local").alias("first_date"), F.max("date_of_last_change").alias("last_change"),
        F.count(F.lit(1)).alias("rows"))


def unknown_unit_alerts_stream(spark: SparkSession, incoming: str, alerts: str, partials: str,
                               checkpoint: str, available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Emit one alert per monitor and unknown unit, in the batch where it first appears.

    A batch's new alerts are its keys minus those alerted by earlier batches, a
    join against the alert table, so a replayed batch emits the same alerts.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        part = unknown_unit_partials(batch).persist()
        write_batch(part, batch_id, partials)
        fresh = part.select(*ALERT_KEYS, F.col("first_date").alias("seen_on"))
        if batch_id > 0 and written(spark, alerts):
            earlier = read_batches(spark, alerts, below=batch_id).select(*ALERT_KEYS)
            fresh = fresh.join(earlier, [fresh[k].eqNullSafe(earlier[k]) for k in ALERT_KEYS],
                               "left_anti")
        write_batch(fresh, batch_id, alerts)
        part.unpersist()

    return _run(hourly_stream(spark, incoming, max_files_per_trigger), handle, checkpoint,
                available_now)


def unknown_unit_alerts(spark: SparkSession, alerts: str, partials: str) -> DataFrame:
    """Every alert raised so far, with first date, last change and rows over all batches."""
    stats = read_batches(spark, partials, schema=f"{ALERT_SCHEMA}, first_date string, last_change string, rows long") \
        .groupBy(*ALERT_KEYS).agg(
        F.min("first_date").alias("first_date"), F.max("last_change").alias("last_change"),
        F.sum("rows").cast("long").alias("rows"))
    raised = read_batches(spark, alerts, schema=ALERT_SCHEMA).select(*ALERT_KEYS)
    return raised.join(stats, [raised[k].eqNullSafe(stats[k]) for k in ALERT_KEYS], "inner") \
        .select(*[raised[k] for k in ALERT_KEYS], "first_date", "last_change", "rows")


# --- revision merging ---------------------------------------------------------------------

def merge_revisions_stream(spark: SparkSession, incoming: str, table: str, checkpoint: str,
                           available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert each micro-batch's revisions into the merged table at ``table``.

    A batch is merged on its own: latest version per key, versions counted.
    :func:`merged_table` merges the batches when it is read.  Sites are kept by their numeric key.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(quality.merge_versions(quality.keyed_readings(batch), quality.READING_KEYS), batch_id, table)

    return _run(hourly_stream(spark, incoming, max_files_per_trigger), handle, checkpoint,
                available_now)


def merged_table(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of each monitor-hour over all batches."""
    merged = quality.combine_merged(read_batches(spark, table), quality.READING_KEYS)
    return merged.select(site_id_of_key().alias("site_id"), *merged.columns[len(SITE_KEY_COLUMNS):])
