"""How daily values of different sites relate over distance and time."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airmon.functions import intervals, units
from airmon.functions.codes import SITE_KEY_COLUMNS, parameter_code, site_id_of_key
from airmon.operators import layouts
from airmon.operators.joins import join_null_safe
from airmon.plans.exports import converted_rows_sql
from airmon.sources import observations
from airmon.tables import table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EARTH_KM = 6371.0
#: Days whose values of a site are held and compared together.
BLOCK_DAYS = 256
#: Sites of one cell compared at once with all sites in reach.
ROWS_AT_ONCE = 200


def site_days(spark: SparkSession, root: str, parameter: object) -> DataFrame:
    """Mean value in ug/m3 per site and day, with the site's position: ``site_id, longitude, latitude, day, value``.

    ``day`` counts days from the start of 1970.  A site that moved has its last position in
    (longitude, latitude) order; sites without a position are left out.
    """
    raw = table(spark, root, "daily_summaries").where(F.col("parameter_code") == parameter_code(parameter))
    obs = observations.daily(raw).where(observations.has_site())
    value = units.convert(F.col("value"), F.col("units_of_measure"), F.col("parameter_code"), "ug/m3")
    day = F.datediff(intervals.local_date(F.col("date_local")), F.lit("1970-01-01").cast("date"))
    days = obs.select(*SITE_KEY_COLUMNS, day.alias("day"), value.alias("value")).dropna(subset=["day", "value"]).groupBy(
        *SITE_KEY_COLUMNS, "day").agg(F.avg("value").alias("value"))
    places = layouts.site_positions(obs).select(*SITE_KEY_COLUMNS, "longitude", "latitude")
    return join_null_safe(days, places, SITE_KEY_COLUMNS).select(site_id_of_key().alias("site_id"), "longitude",
                                                                 "latitude", "day", "value")


def on_sphere() -> list[Column]:
    """Straight coordinates in km of ``longitude, latitude`` on the sphere: ``x, y, z``."""
    lon, lat = F.radians("longitude"), F.radians("latitude")
    return [(EARTH_KM * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH_KM * F.cos(lat) * F.sin(lon)).alias("y"),
            (EARTH_KM * F.sin(lat)).alias("z")]


def cells_in_reach(points: DataFrame, size: float) -> DataFrame:
    """Each point with its own cube of edge ``size`` and every other one less than ``size`` away.

    ``cell`` names the cube and ``home`` is true for the own one.  Cubes in space need no
    special rule at the poles or where longitudes wrap.
    """
    def offsets(axis: str) -> Column:
        inside = F.col(axis) / size - F.floor(F.col(axis) / size)
        gaps = F.array(*(F.struct(F.lit(step).alias("step"), gap.alias("gap"))
                         for step, gap in ((-1, inside), (0, F.lit(0.0)), (1, 1 - inside))))
        return F.explode(gaps).alias(f"{axis}_offset")

    for axis in "xyz":
        points = points.select("*", offsets(axis))
    near = sum(F.col(f"{axis}_offset.gap") ** 2 for axis in "xyz") <= 1.0
    cell = F.concat_ws(",", *(F.floor(F.col(axis) / size) + F.col(f"{axis}_offset.step") for axis in "xyz"))
    home = sum(F.abs(F.col(f"{axis}_offset.step")) for axis in "xyz") == 0
    return points.where(near).select("*", cell.alias("cell"), home.alias("home")).drop("x_offset", "y_offset", "z_offset")


def pair_sums(rows: pd.DataFrame, step: float, limit: float, lags: int) -> pd.DataFrame:
    """Sums over all pairs of a cell's site-days with those in reach, by distance bin and lag.

    Row ``i`` is the earlier one of a pair.  The squares of all differences follow from
    products of the value tables, so no row is made for a pair.
    """
    size = BLOCK_DAYS + lags
    values, known = np.zeros((len(rows), size)), np.zeros((len(rows), size))
    for row, (days, own) in enumerate(zip(rows["days"], rows["own"])):
        values[row, days], known[row, days] = own, 1
    squares = values ** 2
    places, ids = rows[["x", "y", "z"]].to_numpy(), rows["site_id"].to_numpy()
    homes = np.flatnonzero(rows["home"])
    bins = int(limit // step) + 1
    found = np.zeros((3, lags + 1, bins))
    for first in range(0, len(homes), ROWS_AT_ONCE):
        own = homes[first:first + ROWS_AT_ONCE]
        chord = np.sqrt(((places[own][:, None] - places[None]) ** 2).sum(axis=2))
        distance = 2 * EARTH_KM * np.arcsin(np.minimum(chord / (2 * EARTH_KM), 1))
        same = ids[own][:, None] == ids[None]
        distance[same] = 0
        near = distance < limit
        for lag in range(lags + 1):
            # On one day a pair has no earlier side, so it is taken from its smaller site.
            i, j = np.nonzero(near if lag else near & (ids[own][:, None] < ids[None]))
            a, b = slice(0, BLOCK_DAYS), slice(lag, BLOCK_DAYS + lag)
            count = known[own, a] @ known[:, b].T
            total = (squares[own, a] @ known[:, b].T + known[own, a] @ squares[:, b].T
                     - 2 * values[own, a] @ values[:, b].T)
            where = (distance[i, j] // step).astype(int)
            for sums, each in zip(found, (count[i, j], count[i, j] * distance[i, j], np.maximum(total[i, j], 0))):
                sums[lag] += np.bincount(where, each, bins)
    lag, distance_bin = np.nonzero(found[0])
    return pd.DataFrame({"distance_bin": distance_bin, "lag_days": lag, "pairs": found[0][lag, distance_bin],
                         "distance": found[1][lag, distance_bin], "squares": found[2][lag, distance_bin]})


def space_time_variogram(spark: SparkSession, root: str, parameter: object = 44201, step: float = 100.0,
                         limit: float = 1000.0, lags: int = 3) -> DataFrame:
    """Half the mean squared difference of daily values by distance (in steps of km) and days between.

    Every two site-days less than ``limit`` km and at most ``lags`` days apart count once; a
    site also pairs with itself on other days.  Sites meet in the cells of a grid as wide as
    ``limit``, with the values of ``BLOCK_DAYS`` days at a time.
    """
    days = site_days(spark, root, parameter)
    # The first days of a block also end the block before, as later sides of its pairs.
    block = F.floor(F.col("day") / BLOCK_DAYS)
    place = F.col("day") - block * BLOCK_DAYS
    both = F.when(place < lags, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    held = days.withColumn("back", F.explode(both)).select(
        "site_id", "longitude", "latitude", (block - F.col("back")).alias("block"),
        F.struct((place + F.col("back") * BLOCK_DAYS).cast("int").alias("place"), "value").alias("one"))
    series = held.groupBy("site_id", "longitude", "latitude", "block").agg(F.collect_list("one").alias("all")).select(
        "site_id", "block", *on_sphere(), F.col("all.place").alias("days"), F.col("all.value").alias("own"))
    sums = cells_in_reach(series, limit).groupBy("cell", "block").applyInPandas(
        lambda rows: pair_sums(rows, step, limit, lags),
        "distance_bin int, lag_days int, pairs double, distance double, squares double")
    return sums.groupBy("distance_bin", "lag_days").agg(
        F.sum("pairs").cast("long").alias("pairs"), (F.sum("distance") / F.sum("pairs")).alias("mean_distance"),
        (F.sum("squares") / F.sum("pairs") / 2).alias("semivariance"))


# ------------------------------------------------------------- reference SQL
# DuckDB SQL stating what the queries above return (tables as views by name).

#: Values per site and day of ozone, with each site's position: ``site_id, lon, lat, d, v``.
SITE_DAYS_SQL = f"""
    WITH r AS ({converted_rows_sql("daily_summaries", "arithmetic_mean", parameter=44201)}),
    pos AS (SELECT site_id, max(struct_pack(lon := longitude, lat := latitude)) AS p FROM r
            WHERE longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY site_id)
    SELECT site_id, p.lon AS lon, p.lat AS lat, TRY_CAST(date_local AS DATE) AS d, avg(cv) AS v
    FROM r JOIN pos USING (site_id) WHERE cv IS NOT NULL AND TRY_CAST(date_local AS DATE) IS NOT NULL GROUP BY ALL
"""
DISTANCE_SQL = """CASE WHEN a.site_id = b.site_id THEN 0.0 ELSE 2 * 6371 * asin(least(1, sqrt(
    sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) END"""

SPACE_TIME_VARIOGRAM_SQL = f"""
WITH s AS ({SITE_DAYS_SQL}),
p AS (SELECT {DISTANCE_SQL} AS km, b.d - a.d AS lag, (a.v - b.v) ** 2 AS sq
      FROM s a JOIN s b ON b.d - a.d BETWEEN 0 AND 3 AND (b.d > a.d OR a.site_id < b.site_id))
SELECT CAST(floor(km / 100) AS INTEGER) AS distance_bin, CAST(lag AS INTEGER) AS lag_days, count(*) AS pairs,
       avg(km) AS mean_distance, avg(sq) / 2 AS semivariance
FROM p WHERE km < 1000 GROUP BY ALL
"""
