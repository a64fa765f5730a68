"""Data quality jobs: exact duplicates, row validation and revision merging."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airmon.functions import intervals, units
from airmon.functions.codes import (SITE_KEY_COLUMNS, int_code, site_id_of_key,
                                    site_key, wide_site_id)
from airmon.tables import stored, table


def row_hash(df: DataFrame) -> Column:
    """64-bit hash of every column; rows equal as grouping keys get equal hashes.

    Grouping treats all NaN as one value and -0.0 as 0.0, so floating columns
    are normalised that way before hashing.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
        cols.append(c)
    return F.xxhash64(*cols)


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rows occurring more than once, identical in every column, with their copies.

    Grouping treats two nulls, and two NaN, as equal.  Most rows are unique,
    so grouping all of them on every column would shuffle the whole table.
    Instead only a row hash and a count are shuffled; rows whose hash occurs
    more than once are then grouped on all their columns, which is exact
    (equal rows always share a hash, and colliding distinct rows stay apart).
    """
    return duplicate_rows(table(spark, root, "hourly_readings"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows of ``df`` occurring more than once, with their number of ``copies``."""
    hashed = df.select("*", row_hash(df).alias("_h"))
    # Stored first, the repeated hashes are broadcast if they are few, and the rows stay where they are.
    repeated = stored(hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
                      .where(F.col("_n") > 1).select("_h"), "repeated-hashes")
    candidates = hashed.join(repeated, "_h", "left_semi").drop("_h")
    return candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") > 1)


def write_distinct_rows(spark: SparkSession, root: str, path: str) -> None:
    """Write the hourly table with one copy of each row to the new folder ``path``."""
    table(spark, root, "hourly_readings").dropDuplicates().write.parquet(path)


REASONS = ("bad place code", "unregistered parameter", "unknown unit", "bad time", "missing value")


def first_failure(df: DataFrame, averaging: str = "hourly") -> Column:
    """The first check a row fails, in the order of ``REASONS``; null when it passes.

    Daily summaries have no time of day, and their value is the day's mean.
    """
    bad_place = (int_code("state_code").isNull() | int_code("county_code").isNull()
                 | int_code("site_num").isNull())
    unregistered = ~F.coalesce(units.registered(F.col("parameter_code")), F.lit(False))
    unknown = ~units.known_unit(F.col("units_of_measure"))
    time_local = F.col("time_local") if averaging == "hourly" else None
    bad_time = intervals.interval_start(averaging, F.col("date_local"), time_local).isNull()
    v = F.col("sample_measurement" if averaging == "hourly" else "arithmetic_mean")
    missing = v.isNull() | F.isnan(v)
    return (F.when(bad_place, REASONS[0]).when(unregistered, REASONS[1])
            .when(unknown, REASONS[2]).when(bad_time, REASONS[3]).when(missing, REASONS[4]))


QUARANTINE_COLUMNS = ["state_code", "county_code", "site_num", "parameter_code", "poc",
                      "date_local", "time_local", "units_of_measure"]


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rows a conversion job cannot use, each with the first reason it fails."""
    raw = table(spark, root, "hourly_readings")
    return raw.select(*QUARANTINE_COLUMNS, first_failure(raw).alias("reason")) \
        .where(F.col("reason").isNotNull())


def write_quarantine(spark: SparkSession, root: str, clean_path: str,
                     quarantine_path: str) -> DataFrame:
    """Split the hourly table into clean and quarantined rows; returns counts per reason.

    Each output is written once, straight from the table.
    """
    raw = table(spark, root, "hourly_readings")
    tagged = raw.withColumn("reason", F.coalesce(first_failure(raw), F.lit("ok")))
    bad = F.col("reason") != "ok"
    tagged.where(~bad).drop("reason").write.parquet(clean_path)
    tagged.where(bad).write.parquet(quarantine_path)
    stored = spark.read.schema(raw.schema).parquet(clean_path).select(F.lit("ok").alias("reason")).unionByName(
        spark.read.schema(tagged.schema).parquet(quarantine_path).select("reason"))
    return stored.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


MERGE_KEYS = ["site_id", "parameter_code", "poc", "date_local", "time_local"]


def revision_rank(value: Column, changed: Column) -> Column:
    """Sort key of a version: latest change date, then non-null value, then larger value."""
    return F.struct(intervals.local_date(changed).alias("changed"),
                    value.isNotNull().alias("has_value"), value.alias("value"))


def version() -> Column:
    """A delivered reading as a value whose maximum is the version that counts."""
    return F.struct(revision_rank(F.col("value"), F.col("date_of_last_change")).alias("rank"),
                    F.col("units_of_measure"), F.col("date_of_last_change"))


def merge_versions(rows: DataFrame, keys: list[str] = MERGE_KEYS) -> DataFrame:
    """Latest version per monitor-hour, by ``max`` over a version struct, with version counts.

    The struct ``max`` and the count combine partially on each task, so a
    monitor-hour with many versions never has to be sorted in one place.
    ``keys`` name the monitor-hour (by default with the site id as text).
    """
    return rows.groupBy(*keys).agg(F.max(version()).alias("_w"),
                                   F.count(F.lit(1)).alias("versions")) \
        .select(*keys, F.col("_w.rank.value").alias("value"),
                F.col("_w.units_of_measure").alias("units_of_measure"),
                F.col("_w.date_of_last_change").alias("date_of_last_change"), "versions")


#: A monitor-hour by its numeric site key.
READING_KEYS = [*SITE_KEY_COLUMNS, *MERGE_KEYS[1:]]


def keyed_readings(raw: DataFrame) -> DataFrame:
    """Hourly rows keyed by monitor-hour, with NaN read as null; non-numeric places drop out."""
    s, c, n = int_code("state_code"), int_code("county_code"), int_code("site_num")
    v = F.col("sample_measurement")
    return raw.where(s.isNotNull() & c.isNotNull() & n.isNotNull()).select(
        site_key(s, c, n).alias("site_key"), wide_site_id(s, c, n).alias("site_wide"),
        "parameter_code", "poc", "date_local", "time_local", F.when(~F.isnan(v), v).alias("value"),
        "units_of_measure", "date_of_last_change")


def merge_revisions(spark: SparkSession, root: str) -> DataFrame:
    """One row per monitor-hour: the most recently changed reading and its version count.

    The grouping runs on the numeric site key; the id text is printed once
    per merged row.
    """
    merged = merge_versions(keyed_readings(table(spark, root, "hourly_readings")), READING_KEYS)
    return merged.select(site_id_of_key().alias("site_id"), *MERGE_KEYS[1:], "value",
                         "units_of_measure", "date_of_last_change", "versions")


def combine_merged(merged: DataFrame, keys: list[str] = MERGE_KEYS) -> DataFrame:
    """Merge several merge results (one row per key each, with version counts) into one.

    The winner rule is a ``max`` and the counts a ``sum``, both associative, so
    partial results can be combined in any grouping and order.
    """
    ranked = merged.select(*keys, F.struct(
        revision_rank(F.col("value"), F.col("date_of_last_change")).alias("rank"),
        F.col("units_of_measure"), F.col("date_of_last_change")).alias("_w"), "versions")
    return ranked.groupBy(*keys).agg(F.max("_w").alias("_w"),
                                           F.sum("versions").alias("versions")) \
        .select(*keys, F.col("_w.rank.value").alias("value"),
                F.col("_w.units_of_measure").alias("units_of_measure"),
                F.col("_w.date_of_last_change").alias("date_of_last_change"),
                F.col("versions").cast("long").alias("versions"))


def upsert_merged(merged: DataFrame, path: str) -> None:
    """Merge ``merged`` (rows of :func:`merge_revisions`) into the table stored under ``path``.

    The table is kept by month, and only months with incoming rows are rewritten.  For each key
    the greater version wins and the version counts add up.  A row that equals the stored
    one is the same delivery again, so merging the table into itself changes nothing.
    """
    spark = merged.sparkSession
    incoming = stored(merged.withColumn("month", F.substring("date_local", 1, 7)), "incoming-revisions")
    if incoming.isEmpty():
        return
    try:
        present = spark.read.schema(incoming.schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        present = incoming.limit(0)
    changed = present.join(incoming.select("month").distinct(), "month", "left_semi").select(*incoming.columns)
    result = combine_merged(changed.unionByName(incoming).distinct()).withColumn("month", F.substring("date_local", 1, 7))
    # The result is complete before any month that it was read from is replaced.
    stored(result, "merged-revisions").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("month").parquet(path)


# ------------------------------------------------------------- reference SQL
# DuckDB SQL stating what the queries above return (tables as views by name).

EXACT_DUPLICATE_ROWS_SQL = """
SELECT *, count(*) AS copies FROM hourly_readings GROUP BY ALL HAVING count(*) > 1
"""

_SITE_ROWS_SQL = """
    SELECT *, CASE WHEN s IS NOT NULL AND c IS NOT NULL AND n IS NOT NULL
                   THEN printf('%02d%03d%04d', s, c, n) END AS site_id
    FROM (SELECT *, TRY_CAST(trim(state_code) AS INTEGER) AS s,
                    TRY_CAST(trim(county_code) AS INTEGER) AS c,
                    TRY_CAST(trim(site_num) AS INTEGER) AS n FROM hourly_readings)
"""

MERGE_REVISIONS_SQL = f"""
WITH t AS ({_SITE_ROWS_SQL}),
r AS (SELECT site_id, parameter_code, poc, date_local, time_local,
             CASE WHEN isnan(sample_measurement) THEN NULL ELSE sample_measurement END AS value,
             units_of_measure, date_of_last_change
      FROM t WHERE site_id IS NOT NULL),
ranked AS (
    SELECT *, count(*) OVER k AS versions,
           row_number() OVER (k ORDER BY
               CASE WHEN regexp_full_match(date_of_last_change, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    THEN TRY_CAST(date_of_last_change AS DATE) END DESC NULLS LAST,
               value IS NOT NULL DESC, value DESC NULLS LAST,
               units_of_measure DESC NULLS LAST, date_of_last_change DESC NULLS LAST) AS pick
    FROM r
    WINDOW k AS (PARTITION BY site_id, parameter_code, poc, date_local, time_local))
SELECT site_id, parameter_code, poc, date_local, time_local, value, units_of_measure,
       date_of_last_change, versions
FROM ranked WHERE pick = 1
"""

QUARANTINE_INVALID_ROWS_SQL = """
WITH t AS (
    SELECT state_code, county_code, site_num, parameter_code, poc, date_local, time_local,
           units_of_measure,
           CASE
             WHEN TRY_CAST(trim(state_code) AS INTEGER) IS NULL
                  OR TRY_CAST(trim(county_code) AS INTEGER) IS NULL
                  OR TRY_CAST(trim(site_num) AS INTEGER) IS NULL THEN 'bad place code'
             WHEN parameter_code IS NULL OR parameter_code NOT IN (
                  42101, 42602, 42603, 42600, 42401, 44201, 45201, 43502, 43218, 43505, 43509,
                  43503, 88101, 88501, 88502, 81102, 88305, 88320, 88307, 88321, 88403)
                  THEN 'unregistered parameter'
             WHEN units_of_measure IS NULL OR units_of_measure NOT IN (
                  'Parts per million', 'Parts per billion', 'Parts per billion Carbon',
                  'Micrograms/cubic meter (LC)', 'Micrograms/cubic meter (25 C)',
                  'Nanograms/cubic meter (25 C)', 'ppm', 'ppb', 'ppbC', 'ug/m3', 'ng/m3',
                  'mg/m3', 'pptm', 'pphm') THEN 'unknown unit'
             WHEN NOT coalesce(regexp_full_match(date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
                  OR NOT coalesce(regexp_full_match(time_local, '[0-9]{2}:[0-9]{2}'), false)
                  THEN 'bad time'
             WHEN sample_measurement IS NULL OR isnan(sample_measurement) THEN 'missing value'
           END AS reason
    FROM hourly_readings)
SELECT * FROM t WHERE reason IS NOT NULL
"""
