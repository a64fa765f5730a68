"""Site positions: conflicts between positions a site reported.

Positions are compared exactly, never rounded.  The distinct positions are
found by aggregation first, so the window that ranks them per site runs over a
handful of rows per site rather than over the site's observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_positions(df: DataFrame) -> DataFrame:
    return df.where(F.col("site_id").isNotNull() & F.col("longitude").isNotNull()
                    & F.col("latitude").isNotNull()).select("site_id", "longitude", "latitude").distinct()


def conflicts(df: DataFrame) -> DataFrame:
    """Every position of a site after its first in (longitude, latitude) order, ranked from 2."""
    pos = distinct_positions(df)
    w = Window.partitionBy("site_id").orderBy("longitude", "latitude")
    return (pos.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") > 1))
