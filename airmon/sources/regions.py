"""State lookup and neighbour lists.

The neighbour lists are ragged text lines, one per state: the state first,
then its neighbours.  They become directed edges ``(variant, state, neighbor,
position)``, the state being its own neighbour at position 0.  Both lookups are
bounded by the number of states, so joins against them are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmon.functions.codes import int_code

VARIANTS = ("extended", "strict")


def check_variant(variant: str) -> str:
    if variant not in VARIANTS:
        raise ValueError(f"variant must be one of {VARIANTS}, not {variant!r}")
    return variant


def states(state_codes: DataFrame) -> DataFrame:
    """abbr, fips, name as written, plus the FIPS code as an integer."""
    return state_codes.select("abbr", "fips", "name", int_code("fips").alias("fips_int"))


def line_entries(neighbor_lists: DataFrame) -> DataFrame:
    """One row per (variant, state): the trimmed entries of its lines in order, repeats kept once."""
    lines = neighbor_lists.dropDuplicates(["variant", "line_no"])
    entries = F.array_distinct(F.filter(
        F.transform(F.split(F.col("line"), ","), lambda x: F.trim(x)), lambda x: x != ""))
    lines = lines.select("variant", "line_no", entries.alias("entries")).where(
        F.size("entries") > 0).withColumn("state", F.col("entries")[0])
    in_order = F.sort_array(F.collect_list(F.struct("line_no", "entries")))
    return (lines.groupBy("variant", "state").agg(F.min("line_no").alias("line_no"), in_order.alias("lines"))
            .select("variant", "line_no", F.array_distinct(F.flatten("lines.entries")).alias("entries"), "state"))


def adjacency_edges(neighbor_lists: DataFrame) -> DataFrame:
    """Directed edges with consecutive list positions, self edge at position 0."""
    return line_entries(neighbor_lists).select(
        "variant", "state", "line_no",
        F.posexplode("entries").alias("position", "neighbor"),
    ).select("variant", "state", "neighbor", F.col("position").cast("int").alias("position"))


def region_codes(neighbor_lists: DataFrame, state_codes: DataFrame, abbr: str,
                 variant: str = "extended") -> DataFrame:
    """Integer FIPS codes of ``abbr`` and every state on its line in ``variant``.

    A state without a line is a region of one.
    """
    check_variant(variant)
    edges = adjacency_edges(neighbor_lists).where(
        (F.col("variant") == variant) & (F.col("state") == abbr)).select("neighbor")
    members = edges.unionByName(
        neighbor_lists.sparkSession.range(1).select(F.lit(abbr).alias("neighbor"))).distinct()
    st = states(state_codes)
    return (members.join(F.broadcast(st), members.neighbor == st.abbr, "inner")
            .where(F.col("fips_int").isNotNull())
            .select(F.col("fips_int").alias("state_int")).distinct())


def default_state(neighbor_lists: DataFrame, variant: str) -> str:
    """The state of the first line of ``variant``, used when no state is named."""
    row = (line_entries(neighbor_lists).where(F.col("variant") == check_variant(variant))
           .orderBy("line_no").select("state").first())
    if row is None:
        raise ValueError(f"variant {variant!r} has no neighbour lines")
    return row[0]
