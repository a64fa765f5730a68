"""Reviews around an export: faulty monitors before it, corrections after it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from airmon.functions import intervals, units
from airmon.functions.codes import SITE_KEY_COLUMNS, parameter_code, site_id_of_key
from airmon.plans.profiles import CONVERSION_CASES_SQL, HOUR_START_SQL, REGISTRY_SQL, UNIT_CASE_SQL
from airmon.plans.quality import MERGE_REVISIONS_SQL, READING_KEYS, keyed_readings, version
from airmon.tables import table

MONITOR = [*SITE_KEY_COLUMNS, "parameter_code", "poc"]
#: Readings that a task reviews, about; a monitor is never split.
PART_ROWS = 100_000


def clock_hour(hour: Column) -> Column:
    """The zone-less timestamp of an hour counted from the start of 1970."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return start + F.make_dt_interval(F.floor(hour / 24).cast("int"), F.pmod(hour, F.lit(24)).cast("int"))


def instrument_fault_periods(spark: SparkSession, root: str, hours: int = 3) -> DataFrame:
    """Periods of at least ``hours`` clock hours in which a monitor repeats one value or reports none.

    Revised readings count once, as last delivered.  A ``stuck`` period has the same value in
    each of its hours; a ``silent`` one lies between two hours with a value.  All steps after
    the scan share one distribution by monitor, whose rows are limited by the hours on record.
    """
    if hours < 1:
        raise ValueError(f"hours must be at least 1, not {hours!r}")
    minute = intervals.text_minutes(F.col("date_local"), F.col("time_local"))
    # Only numbers are shuffled; a reading without a date of change counts as the oldest.
    changed = F.coalesce(F.unix_date(intervals.local_date(F.col("date_of_last_change"))), F.lit(-2 ** 31))
    raw = table(spark, root, "hourly_readings")
    # The number of parts follows that of the rows, so a task's memory does not.
    delivered = keyed_readings(raw).select(*MONITOR, minute.alias("minute"), changed.alias("changed"), "value").repartition(
        raw.count() // PART_ROWS + 1, *MONITOR).where("minute IS NOT NULL")
    # Of the last change the largest value counts, as in the merged readings, and none only if it has no other.
    readings = delivered.groupBy(*MONITOR, "minute", "changed").agg(F.max("value").alias("value")).groupBy(
        *MONITOR, "minute").agg(F.max_by("value", "changed").alias("value")).where("value IS NOT NULL")
    by_hour = readings.groupBy(*MONITOR, F.floor(F.col("minute") / 60).alias("hour")).agg(
        F.max_by("value", "minute").alias("value"))

    order = Window.partitionBy(*MONITOR).orderBy("hour")
    before = by_hour.select("*", F.lag("hour").over(order).alias("last_hour"), F.lag("value").over(order).alias("last_value"))
    goes_on = (F.col("hour") == F.col("last_hour") + 1) & (F.col("value") == F.col("last_value"))
    runs = before.withColumn("run", F.count(F.when(~F.coalesce(goes_on, F.lit(False)), 1)).over(order)).groupBy(
        *MONITOR, "run").agg(F.min(F.struct("hour", "last_hour", "value")).alias("first"), F.max("hour").alias("ends"))

    def period(kind: str, starts: Column, ends: Column, value: Column) -> Column:
        return F.struct(starts.alias("starts"), ends.alias("ends"), F.lit(kind).alias("kind"), value.alias("value"))

    first = F.col("first")
    periods = F.array(period("stuck", first["hour"], F.col("ends"), first["value"]),
                      period("silent", first["last_hour"] + 1, first["hour"] - 1, F.lit(None).cast("double")))
    length = F.col("ends") - F.col("starts") + 1
    return runs.select(*MONITOR, F.inline(periods)).where(length >= hours).select(
        site_id_of_key().alias("site_id"), "parameter_code", "poc", clock_hour(F.col("starts")).alias("starts"),
        clock_hour(F.col("ends")).alias("ends"), "kind", length.cast("long").alias("hours"), "value")


#: Means that differ by no more than this share count as equal.
SAME_MEAN = 1e-9


def export_corrections(spark: SparkSession, root: str, parameter: object = 42401,
                       published: dt.date = dt.date(2023, 6, 30)) -> DataFrame:
    """Site-hours in ug/m3 that an export published on a date lacks, has wrongly or should no longer have.

    The published export knows readings last changed up to that date, or without a date of
    change.  Both exports come from one pass: each monitor-hour keeps the version that
    counted then and the one that counts now.
    """
    code = parameter_code(parameter)
    units.require_registered(code)
    rows = keyed_readings(table(spark, root, "hourly_readings").where(F.col("parameter_code") == code))
    changed = intervals.local_date(F.col("date_of_last_change"))
    known = changed.isNull() | (changed <= F.lit(published))
    versions = rows.groupBy(*READING_KEYS).agg(F.max(F.when(known, version())).alias("then"), F.max(version()).alias("now"))

    def converted(name: str) -> Column:
        return units.convert(F.col(name)["rank"]["value"], F.col(name)["units_of_measure"], F.col("parameter_code"), "ug/m3")

    means = versions.select(
        *SITE_KEY_COLUMNS, intervals.hourly_start(F.col("date_local"), F.col("time_local")).alias("dateon"),
        converted("then").alias("then"), converted("now").alias("now")).where("dateon IS NOT NULL").groupBy(
        *SITE_KEY_COLUMNS, "dateon").agg(F.avg("then").alias("published_value"), F.avg("now").alias("current_value"))
    old, new = F.col("published_value"), F.col("current_value")
    change = (F.when(old.isNull() & new.isNotNull(), "added").when(old.isNotNull() & new.isNull(), "withdrawn")
              .when(F.abs(old - new) > SAME_MEAN * F.greatest(F.abs(old), F.abs(new)), "changed"))
    return means.select(site_id_of_key().alias("site_id"), "dateon", change.alias("change"), old, new).where(
        "change IS NOT NULL")


# ------------------------------------------------------------- reference SQL
# DuckDB SQL stating what the queries above return (tables as views by name).

INSTRUMENT_FAULT_PERIODS_SQL = f"""
WITH r AS (SELECT *, {HOUR_START_SQL} AS dateon FROM ({MERGE_REVISIONS_SQL})),
h AS (SELECT site_id, parameter_code, poc, date_trunc('hour', dateon) AS h, arg_max(value, dateon) AS value
      FROM r WHERE value IS NOT NULL AND dateon IS NOT NULL GROUP BY ALL),
-- Consecutive hours with one value keep the same distance to their rank among the hours with that value.
s AS (SELECT *, h - to_hours(CAST(row_number() OVER (PARTITION BY site_id, parameter_code, poc, value ORDER BY h)
                                  AS INTEGER)) AS run,
             lag(h) OVER (PARTITION BY site_id, parameter_code, poc ORDER BY h) AS before FROM h)
SELECT site_id, parameter_code, poc, min(h) AS starts, max(h) AS ends, 'stuck' AS kind, count(*) AS hours, value
FROM s GROUP BY site_id, parameter_code, poc, value, run HAVING count(*) >= 3
UNION ALL
SELECT site_id, parameter_code, poc, before + INTERVAL 1 HOUR, h - INTERVAL 1 HOUR, 'silent',
       date_diff('hour', before, h) - 1, NULL
FROM s WHERE date_diff('hour', before, h) > 3
"""


def _published_sql(rows: str) -> str:
    """Means per site and hour of the merged ``rows``."""
    merged = MERGE_REVISIONS_SQL.replace("FROM hourly_readings", f"FROM ({rows})")
    return f"""
    SELECT site_id, {HOUR_START_SQL} AS dateon, avg({CONVERSION_CASES_SQL["ug/m3"]}) AS mean
    FROM (SELECT b.*, {UNIT_CASE_SQL} AS unit, value AS v, reg.k, reg.n
          FROM ({merged}) b JOIN ({REGISTRY_SQL}) reg ON b.parameter_code = reg.parameter_code)
    WHERE {HOUR_START_SQL} IS NOT NULL GROUP BY ALL HAVING mean IS NOT NULL
    """


_SO2_SQL = "SELECT * FROM hourly_readings WHERE parameter_code = 42401"
EXPORT_CORRECTIONS_SQL = f"""
SELECT coalesce(p.site_id, c.site_id) AS site_id, coalesce(p.dateon, c.dateon) AS dateon,
       CASE WHEN p.mean IS NULL THEN 'added' WHEN c.mean IS NULL THEN 'withdrawn' ELSE 'changed' END AS change,
       p.mean AS published_value, c.mean AS current_value
FROM ({_published_sql(_SO2_SQL + " AND coalesce(date_of_last_change, '') <= '2023-06-30'")}) p
FULL JOIN ({_published_sql(_SO2_SQL)}) c ON p.site_id = c.site_id AND p.dateon = c.dateon
WHERE p.mean IS NULL OR c.mean IS NULL OR abs(p.mean - c.mean) > 1e-9 * greatest(abs(p.mean), abs(c.mean))
"""
