"""Regional pollution episodes: high values linked across nearby sites and successive days."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airmon.operators.components import components
from airmon.plans.variogram import DISTANCE_SQL, EARTH_KM, SITE_DAYS_SQL, on_sphere, site_days
from airmon.tables import stored


class Cubes:
    """Cubes in space so small that any two sites in one are less than ``reach`` km apart.

    Distances run along the sphere, so ``chord`` is the straight line below them.
    """

    def __init__(self, reach: float):
        if not 2 <= reach <= EARTH_KM:
            raise ValueError(f"reach must lie between 2 and {EARTH_KM} km, not {reach!r}")
        self.chord = 2 * EARTH_KM * math.sin(reach / (2 * EARTH_KM))
        self.edge = self.chord / math.sqrt(3)
        self.half = math.ceil(EARTH_KM / self.edge) + 3
        self.width = 2 * self.half
        self.count = self.width ** 3

    def number(self) -> Column:
        """The cube of ``x, y, z``, from 0 to ``count`` - 1."""
        x, y, z = (F.floor(F.col(axis) / self.edge) + self.half for axis in "xyz")
        return (x * self.width + y) * self.width + z

    def steps_in_reach(self) -> list[int]:
        """Differences between the numbers of two cubes that may hold sites in reach of each other."""
        near = (step for step in itertools.product(range(-2, 3), repeat=3)
                if sum(max(abs(s) - 1, 0) ** 2 for s in step) < 3)
        return [(x * self.width + y) * self.width + z for x, y, z in near]


def linked_groups(groups: DataFrame, cubes: Cubes) -> DataFrame:
    """Links ``u, v`` between groups (``node, cube, places``) of the same or successive days.

    Pairs of occupied cubes are found first, which are limited by the size of the earth.  Two
    groups are then linked if any two of their places are in reach; no row is made for a pair
    of places.
    """
    occupied = groups.select("cube").distinct()
    steps = F.array(*(F.lit(step).cast("long") for step in cubes.steps_in_reach()))
    near = occupied.select("cube", F.explode(steps).alias("step")).select("cube", (F.col("cube") + F.col("step")).alias("other"))
    near = near.join(occupied.select(F.col("cube").alias("other")), "other", "left_semi")
    later = F.explode(F.array(F.lit(0), F.lit(1)))
    node = F.col("node") - F.col("cube") + F.col("other")
    wanted = groups.join(stored(near, "near-cubes"), "cube").select(
        F.col("node").alias("u"), "places", (F.col("cube") == F.col("other")).alias("same"), node.alias("v"), later.alias("later"))
    wanted = wanted.select("u", "places", "same", (F.col("v") + F.col("later") * cubes.count).alias("v")).where("u < v")
    found = wanted.join(groups.select(F.col("node").alias("v"), F.col("places").alias("others")), "v")

    def in_reach(a: Column, b: Column) -> Column:
        return sum((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in "xyz") < cubes.chord ** 2

    any_pair = F.exists("places", lambda a: F.exists("others", lambda b: in_reach(a, b)))
    return found.where(F.col("same") | any_pair).select("u", "v")


def pollution_episodes(spark: SparkSession, root: str, parameter: object = 44201, threshold: float = 160.0,
                       reach: float = 200.0) -> DataFrame:
    """Episodes of daily means above ``threshold`` ug/m3, with duration, extent and peak.

    Two high site-days belong together if they lie at most a day and less than ``reach`` km
    apart, and so do all that a chain of such links connects.  The high sites of one cube and
    day always belong together, so the graph links these groups instead of single site-days.
    """
    cubes = Cubes(reach)
    high = site_days(spark, root, parameter).where(F.col("value") > threshold).select("site_id", "day", "value", *on_sphere())
    high = high.withColumn("cube", cubes.number())
    high = stored(high.withColumn("node", F.col("day") * F.lit(cubes.count).cast("long") + F.col("cube")), "high-site-days")
    groups = high.groupBy("node", "cube").agg(F.collect_set(F.struct("x", "y", "z")).alias("places"))
    members = high.join(components(linked_groups(groups, cubes)), "node", "left").withColumn(
        "episode", F.coalesce("component", "node"))
    # A site's days first, so that the size of an episode doesn't matter.
    sites = members.groupBy("episode", "site_id").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.count(F.lit(1)).alias("days"), F.max("value").alias("peak"))
    found = sites.groupBy("episode").agg(
        F.min(F.struct("first", "site_id")).alias("start"), F.max("last").alias("last"),
        F.count(F.lit(1)).cast("int").alias("n_sites"), F.sum("days").alias("site_days"), F.max("peak").alias("peak_value"))
    return found.select(F.date_from_unix_date(F.col("start")["first"]).alias("first_day"),
                        F.col("start")["site_id"].alias("first_site"), F.date_from_unix_date("last").alias("last_day"),
                        "n_sites", "site_days", "peak_value")


#: DuckDB SQL stating what the query returns: each high site-day takes the smallest one it can reach.
POLLUTION_EPISODES_SQL = f"""
WITH RECURSIVE s AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY d, site_id) AS i FROM ({SITE_DAYS_SQL}) WHERE v > 160),
e AS MATERIALIZED (SELECT a.i AS a, b.i AS b FROM s a JOIN s b ON abs(b.d - a.d) <= 1 AND {DISTANCE_SQL} < 200),
r AS (SELECT i AS a, i AS b FROM s UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
c AS (SELECT a AS i, min(b) AS first FROM r GROUP BY a)
SELECT min(f.d) AS first_day, min(f.site_id) AS first_site, max(s.d) AS last_day,
       CAST(count(DISTINCT s.site_id) AS INTEGER) AS n_sites, count(*) AS site_days, max(s.v) AS peak_value
FROM c JOIN s USING (i) JOIN s f ON f.i = c.first GROUP BY c.first
"""
