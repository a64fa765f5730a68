"""Observation tables in one typed long form.

Hourly samples and daily summaries share one shape: place codes as text and as
integers, the site id with its numeric key (:func:`airmon.functions.codes.site_key`),
the monitor (parameter, POC), position, local date and
time, one ``value`` column (NaN read as null) and the unit label as delivered.
Only the columns a plan uses survive column pruning, so a narrow query reads a
narrow slice of the Parquet files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airmon.functions.codes import int_code, site_id, site_key, wide_site_id
from airmon.functions.units import nan_to_null

OBSERVATION_COLUMNS = [
    "averaging", "state_code", "county_code", "site_num", "state_int", "county_int",
    "site_int", "site_id", "site_key", "site_wide", "parameter_code", "parameter_name", "poc", "latitude",
    "longitude", "date_local", "time_local", "value", "units_of_measure", "archive",
    "date_of_last_change",
]


def _common(df: DataFrame, averaging: str, value: str, time_local) -> list:
    s, c, n = int_code("state_code"), int_code("county_code"), int_code("site_num")
    return [
        F.lit(averaging).alias("averaging"),
        F.col("state_code"), F.col("county_code"), F.col("site_num"),
        s.alias("state_int"), c.alias("county_int"), n.alias("site_int"),
        site_id(s, c, n).alias("site_id"),
        site_key(s, c, n).alias("site_key"), wide_site_id(s, c, n).alias("site_wide"),
        F.col("parameter_code"), F.col("parameter_name"), F.col("poc"),
        F.col("latitude"), F.col("longitude"), F.col("date_local"),
        time_local.alias("time_local"),
        nan_to_null(F.col(value).cast("double")).alias("value"),
        F.col("units_of_measure"), F.col("archive"), F.col("date_of_last_change"),
    ]


def has_site() -> Column:
    """True for rows with a site id; cheaper than testing ``site_id`` itself."""
    return (F.col("state_int").isNotNull() & F.col("county_int").isNotNull()
            & F.col("site_int").isNotNull())


def hourly(df: DataFrame, *extra: str) -> DataFrame:
    """Typed rows of the hourly sample table; ``extra`` columns are kept as they are."""
    return df.select(*_common(df, "hourly", "sample_measurement", F.col("time_local")),
                     *[F.col(x) for x in extra])


def daily(df: DataFrame, *extra: str) -> DataFrame:
    """Typed rows of the daily summary table, with a null time of day."""
    return df.select(*_common(df, "daily", "arithmetic_mean", F.lit(None).cast("string")),
                     *[F.col(x) for x in extra])


def of(df: DataFrame, averaging: str, *extra: str) -> DataFrame:
    if averaging == "hourly":
        return hourly(df, *extra)
    if averaging == "daily":
        return daily(df, *extra)
    raise ValueError(f"averaging must be 'hourly' or 'daily', not {averaging!r}")


def from_store(rows: DataFrame, *extra: str) -> DataFrame:
    """Rows of the observation store (:mod:`airmon.plans.ingest`) in the same form."""
    s, c, n = F.col("state_code"), F.col("county_code"), F.col("site_num")
    return rows.select(
        "averaging", *(x.cast("string").alias(name) for x, name in
                       ((s, "state_code"), (c, "county_code"), (n, "site_num"))),
        s.alias("state_int"), c.alias("county_int"), n.alias("site_int"), site_id(s, c, n).alias("site_id"),
        site_key(s, c, n).alias("site_key"), wide_site_id(s, c, n).alias("site_wide"),
        "parameter_code", "poc", "latitude", "longitude", F.col("date_local").cast("string").alias("date_local"),
        "time_local", "value", F.col("unit").alias("units_of_measure"), "archive", *extra)


SCAN_COLUMNS = ["site_id", "state_code", "county_code", "site_num", "parameter_code",
                "parameter_name", "poc", "latitude", "longitude", "date_local", "time_local",
                "value", "unit"]


def typed(obs: DataFrame, *extra: str) -> DataFrame:
    """The typed scan shape: integer codes, a real date and the unit label as written."""
    from airmon.functions.intervals import local_date
    return obs.select(
        "site_id", F.col("state_int").alias("state_code"), F.col("county_int").alias("county_code"),
        F.col("site_int").alias("site_num"), "parameter_code", "parameter_name", "poc",
        "latitude", "longitude", local_date(F.col("date_local")).alias("date_local"),
        "time_local", "value", F.col("units_of_measure").alias("unit"), *extra)
