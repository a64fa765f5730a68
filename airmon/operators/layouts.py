"""Averaged layouts: EXT, AMET and STOK.

Each layout is a mean over a fixed set of keys.  Means skip null values, are
null for an all-null group and count repeated rows each time; rows with a null
key are dropped first.  ``avg`` aggregates partially on every task before the
shuffle, so a site holding a large share of the rows does not overload one
task.

Inputs carry ``conv`` (the converted value), ``dateon`` and the observation
columns of :mod:`airmon.sources.observations`.  Layouts keyed by site group on
the site's numeric key and print the site id once per result row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmon.functions import intervals
from airmon.functions.codes import SITE_KEY_COLUMNS, site_id_of_key
from airmon.operators.joins import join_null_safe
from airmon.sources.observations import has_site


def mean_by(df: DataFrame, keys: list[str], value: str = "conv", out: str = "value") -> DataFrame:
    """Flat mean of ``value`` per ``keys`` after dropping rows with a null key."""
    return df.dropna(subset=keys).groupBy(*keys).agg(F.avg(value).alias(out))


def site_mean_by(df: DataFrame, keys: list[str], value: str = "conv", out: str = "value") -> DataFrame:
    """Mean of ``value`` per site and ``keys``, as :func:`mean_by` with ``site_id`` first.

    Rows without a site id or with a null key are dropped first.
    """
    g = (df.where(has_site()).dropna(subset=keys)
         .groupBy(*SITE_KEY_COLUMNS, *keys).agg(F.avg(value).alias(out)))
    return g.select(site_id_of_key().alias("site_id"), *keys, out)


def amet_values(df: DataFrame, label: str, averaging: str, legacy_daily_end: bool = False,
                by: tuple[str, ...] = ()) -> DataFrame:
    """One row per exact position and interval; different sites at one position merge.

    Rows that differ in a column of ``by`` stay apart.
    """
    g = mean_by(df, [*by, "longitude", "latitude", "dateon"], out="value_ugm3")
    dateoff = intervals.interval_end(averaging, F.col("dateon"), legacy_daily_end)
    return g.select(
        *by, "longitude", "latitude", "dateon", dateoff.alias("dateoff"),
        intervals.month_first_text(F.col("dateon")).alias("dateon_text"),
        intervals.month_first_text(dateoff).alias("dateoff_text"),
        F.lit(label).alias("poll"), F.lit("ug/m3").alias("units"), "value_ugm3",
        F.lit("NA").alias("qa"))


AMET_ORDER = ["dateon", "longitude", "latitude"]


def locations(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (``by``, site_id, longitude, latitude); null positions are their own row."""
    pos = df.where(has_site()).select(*by, *SITE_KEY_COLUMNS, "longitude", "latitude").distinct()
    return pos.select(*by, site_id_of_key().alias("site_id"), "longitude", "latitude")


def ext_sites(df: DataFrame, averaging: str, unit: str | None) -> DataFrame:
    """Mean per site and interval over all instruments; positions ignored."""
    g = site_mean_by(df, ["dateon"])
    return g.select("site_id", "dateon",
                    intervals.interval_end(averaging, F.col("dateon")).alias("dateoff"),
                    "value", F.lit(unit).cast("string").alias("unit"))


def ext_objectives(df: DataFrame) -> DataFrame:
    """Mean per site, exact position, interval start and monitor objective."""
    return site_mean_by(df, ["longitude", "latitude", "dateon", "monitor_objective"])


def ext_pocs(df: DataFrame) -> DataFrame:
    """Mean per site, exact position, interval start and instrument."""
    return site_mean_by(df, ["longitude", "latitude", "dateon", "poc"])


STOK_KEYS = ["site_id", "longitude", "latitude", "year", "month", "day", "hour"]


def with_calendar(df: DataFrame) -> DataFrame:
    return df.select("*", *intervals.calendar_columns(F.col("dateon")))


def stok(df: DataFrame) -> DataFrame:
    """Mean per site, exact position and calendar hour."""
    return site_mean_by(with_calendar(df), STOK_KEYS[1:])


def site_positions(df: DataFrame) -> DataFrame:
    """As :func:`repaired_positions`, by the numeric site key instead of the id."""
    pos = df.where(has_site() & F.col("longitude").isNotNull() & F.col("latitude").isNotNull()) \
        .select(*SITE_KEY_COLUMNS, "longitude", "latitude").distinct()
    return pos.groupBy(*SITE_KEY_COLUMNS).agg(
        F.max(F.struct("longitude", "latitude")).alias("_p"),
        F.count(F.lit(1)).cast("int").alias("positions")) \
        .select(*SITE_KEY_COLUMNS, F.col("_p.longitude").alias("longitude"),
                F.col("_p.latitude").alias("latitude"), "positions")


def repaired_positions(df: DataFrame) -> DataFrame:
    """Per site, the greatest of its distinct non-null (longitude, latitude) pairs."""
    return site_positions(df).select(site_id_of_key().alias("site_id"), "longitude",
                                       "latitude", "positions")


def stok_repaired(df: DataFrame) -> DataFrame:
    """STOK with one position per site.

    Every row of a site takes the site's repaired position, so the mean per
    (site, hour) is taken first and the position, one per site, is attached to
    the much smaller result.  Sites without any position drop out.
    """
    hour = ["year", "month", "day", "hour"]
    g = (with_calendar(df).where(has_site()).dropna(subset=hour)
         .groupBy(*SITE_KEY_COLUMNS, *hour).agg(F.avg("conv").alias("value")))
    pos = site_positions(df).select(*SITE_KEY_COLUMNS, "longitude", "latitude")
    return join_null_safe(g, pos, SITE_KEY_COLUMNS).select(
        site_id_of_key().alias("site_id"), *STOK_KEYS[1:], "value")
