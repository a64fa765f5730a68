"""Daily maps on a regular grid, interpolated from the surrounding sites and days."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airmon.plans.variogram import EARTH_KM, on_sphere, site_days

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Sites used of each day, and how far away they may be.
NEAREST, REACH_KM = 4, 200.0
#: Distance and time over which the covariance of true values falls by e, and the variance of a reading's error.
RANGE_KM, RANGE_DAYS, NOISE = 200.0, 2.0, 0.1


def nodes_in_reach(points: DataFrame, reach: float) -> DataFrame:
    """Each point with every crossing of whole degrees less than ``reach`` km away: ``node_lon, node_lat, km``.

    Crossings run from -180 to 179 and from -89 to 89 degrees.
    """
    half = F.lit(reach / (2 * EARTH_KM))

    def half_sine(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(a - b) / 2), 2)

    degrees = np.degrees(reach / EARTH_KM)
    south, north = F.greatest(F.ceil(F.col("latitude") - degrees), F.lit(-89)), F.least(F.floor(F.col("latitude") + degrees), F.lit(89))
    rows = points.where(south <= north).select("*", F.explode(F.sequence(south, north)).alias("node_lat"))
    # The widest difference of longitude within reach at this latitude, a little rounded up.
    scale = F.cos(F.radians("latitude")) * F.cos(F.radians("node_lat"))
    across = half_sine(F.col("latitude"), F.col("node_lat"))
    wide = F.least(F.sqrt(F.greatest((F.pow(F.sin(half), 2) - across) / F.greatest(scale, F.lit(1e-12)), F.lit(0.0))), F.lit(1.0))
    width = F.degrees(2 * F.asin(wide)) + 1e-6
    rows = rows.withColumn("west", F.ceil(F.col("longitude") - width)).withColumn(
        "east", F.least(F.floor(F.col("longitude") + width), F.col("west") + 359))
    rows = rows.where("west <= east").select("*", F.explode(F.sequence("west", "east")).alias("node_lon")).drop("west", "east")
    rows = rows.withColumn("node_lon", F.pmod(F.col("node_lon") + 180, F.lit(360)) - 180)
    km = 2 * EARTH_KM * F.asin(F.least(F.sqrt(across + scale * half_sine(F.col("longitude"), F.col("node_lon"))), F.lit(1.0)))
    return rows.withColumn("km", km).where(F.col("km") < reach)


def estimates(near: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best unbiased estimate and its error variance for several nodes with equally many values.

    ``near`` holds tables of nodes by values: ``x, y, z, km, lag, value``, with ``lag`` the days
    from the node's day.
    """
    x, y, z, km, lag, value = near
    chord = np.sqrt(sum((axis[:, :, None] - axis[:, None, :]) ** 2 for axis in (x, y, z)))
    apart = 2 * EARTH_KM * np.arcsin(np.minimum(chord / (2 * EARTH_KM), 1))
    nodes, n = value.shape
    system = np.ones((nodes, n + 1, n + 1))
    system[:, :n, :n] = np.exp(-apart / RANGE_KM - np.abs(lag[:, :, None] - lag[:, None, :]) / RANGE_DAYS) + NOISE * np.eye(n)
    system[:, n, n] = 0
    target = np.ones((nodes, n + 1, 1))
    target[:, :n, 0] = np.exp(-km / RANGE_KM - np.abs(lag) / RANGE_DAYS)
    solved = np.linalg.solve(system, target)[:, :, 0]
    # Weights that add up to 1 leave the level of the values as it is.
    level = value.mean(axis=1)
    return level + (solved[:, :n] * (value - level[:, None])).sum(axis=1), 1 - (solved * target[:, :, 0]).sum(axis=1)


FIELDS = ("x", "y", "z", "km", "lag", "value")


def solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Estimates for rows with a list per field of ``FIELDS``; each row needs only itself."""
    for rows in batches:
        sizes = rows["value"].map(len).to_numpy()
        result = np.zeros((2, len(rows)))
        for size in np.unique(sizes):
            which = np.flatnonzero(sizes == size)
            result[:, which] = estimates([np.stack(rows[f].to_numpy()[which]).astype(float) for f in FIELDS])
        yield rows[["longitude", "latitude", "day"]].assign(n_values=sizes, estimate=result[0], error_variance=result[1])


def space_time_kriging(spark: SparkSession, root: str, parameter: object = 44201) -> DataFrame:
    """Daily values in ug/m3 at the crossings of whole degrees, with the variance of their error.

    A node uses the four nearest sites with a value on the day, the day before and the day
    after.  The ranking keeps four rows of a node and day before they are shuffled.
    """
    days = site_days(spark, root, parameter).select("*", *on_sphere())
    node = ["node_lon", "node_lat", "day"]
    order = Window.partitionBy(*node).orderBy("km", "site_id")
    nearest = nodes_in_reach(days, REACH_KM).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEAREST)
    # A value serves its own day and the ones beside it.
    used = nearest.withColumn("lag", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))).select(
        F.col("node_lon").cast("int").alias("longitude"), F.col("node_lat").cast("int").alias("latitude"),
        (F.col("day") - F.col("lag")).alias("day"), F.struct("lag", "rank", *(f for f in FIELDS if f != "lag")).alias("near"))
    near = used.groupBy("longitude", "latitude", "day").agg(F.sort_array(F.collect_list("near")).alias("near"))
    lists = near.select("longitude", "latitude", F.date_from_unix_date("day").alias("day"),
                        *(F.col("near")[f].alias(f) for f in FIELDS))
    return lists.mapInPandas(solve_batches, "longitude int, latitude int, day date, n_values int, "
                                            "estimate double, error_variance double")
