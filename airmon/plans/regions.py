"""Region jobs: state lookup, neighbour edges, neighbour lists, region selection,
multi-hop reachability and connected regions.

Reachability and components are iterative joins over the edge table, one
join per hop, until nothing changes; each round's result is checkpointed so
the plan does not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmon.operators.selection import in_region
from airmon.plans.profiles import RAW_ROW
from airmon.sources import regions
from airmon.tables import shared_dir, table


def _lists(spark, root):
    return table(spark, root, "neighbor_lists")


def _states(spark, root):
    return regions.states(table(spark, root, "state_codes"))


def state_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The state lookup with the FIPS code as an integer and whether a neighbour line exists."""
    with_line = regions.line_entries(_lists(spark, root)).select(F.col("state").alias("abbr")).distinct() \
        .withColumn("has_neighbors", F.lit(True))
    return _states(spark, root).join(F.broadcast(with_line), "abbr", "left").select(
        "abbr", "fips", "name", "fips_int",
        F.coalesce(F.col("has_neighbors"), F.lit(False)).alias("has_neighbors"))


def state_adjacency_edges(spark: SparkSession, root: str) -> DataFrame:
    """Directed neighbour edges of both variants with list positions."""
    return regions.adjacency_edges(_lists(spark, root))


def state_lookup_load(spark: SparkSession, root: str) -> DataFrame:
    """Neighbour edges with FIPS codes and names of both ends attached."""
    edges = regions.adjacency_edges(_lists(spark, root))
    st = _states(spark, root)
    a = F.broadcast(st.select(F.col("abbr").alias("state"), F.col("fips").alias("state_fips")))
    b = F.broadcast(st.select(F.col("abbr").alias("neighbor"), F.col("fips").alias("neighbor_fips"),
                              F.col("name").alias("neighbor_name")))
    return edges.join(a, "state", "left").join(b, "neighbor", "left").select(
        "variant", "state", "neighbor", "position", "state_fips", "neighbor_fips", "neighbor_name")


def write_state_lookups(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the state table and the enriched edge table for later joins."""
    paths = {"states": f"{out_dir}/states", "edges": f"{out_dir}/state_edges"}
    state_dimension(spark, root).write.parquet(paths["states"])
    state_lookup_load(spark, root).write.parquet(paths["edges"])
    return paths


ENCODINGS = {"Abb": "abbr", "Name": "name"}


def state_neighbors(spark: SparkSession, root: str, variant: str = "extended",
                    encoding: str = "FIPS") -> DataFrame:
    """Each state's neighbours in file order, as abbreviations ('Abb'), names ('Name') or FIPS codes."""
    regions.check_variant(variant)
    field = ENCODINGS.get(encoding, "fips")
    edges = regions.adjacency_edges(_lists(spark, root)).where(F.col("variant") == variant)
    st = _states(spark, root)
    joined = edges.join(F.broadcast(st), edges.neighbor == st.abbr, "left")
    encoded = F.when(F.col("abbr").isNotNull(), F.col(field)).otherwise(
        F.raise_error(F.concat(F.lit("state not in the state lookup: "), F.col("neighbor"))))
    g = joined.groupBy("state").agg(
        F.array_sort(F.collect_list(F.struct(F.col("position"), encoded.alias("v")))).alias("_l"))
    return g.select("state", F.transform(F.col("_l"), lambda x: x["v"]).alias("neighbors"))


def filter_neighbor_states(spark: SparkSession, root: str, state: str | None = None,
                           variant: str = "extended") -> DataFrame:
    """Hourly rows in a state or any state on its neighbour line.

    ``state`` defaults to the first state listed in ``variant``.
    """
    lists = _lists(spark, root)
    abbr = state or regions.default_state(lists, variant)
    region = regions.region_codes(lists, table(spark, root, "state_codes"), abbr, variant)
    return in_region(table(spark, root, "hourly_readings"), region).select(*RAW_ROW)


def _edges(spark, root, variant):
    regions.check_variant(variant)
    return regions.adjacency_edges(_lists(spark, root)).where(
        (F.col("variant") == variant) & (F.col("state") != F.col("neighbor"))
    ).select(F.col("state").alias("src"), F.col("neighbor").alias("dst")).distinct()


def neighbor_hops(spark: SparkSession, root: str, state: str | None = None,
                  variant: str = "strict", max_hops: int | None = None) -> DataFrame:
    """Every state reachable from ``state`` along directed neighbour edges, with the fewest hops.

    Breadth-first: each round joins the newest frontier to the edges and keeps
    states not reached before.  ``state`` defaults to the first state listed.
    """
    shared_dir(spark)
    edges = _edges(spark, root, variant).cache()
    abbr = state or regions.default_state(_lists(spark, root), variant)
    reached = spark.range(1).select(F.lit(abbr).alias("state"), F.lit(0).alias("hops"))
    frontier = reached
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        nxt = (frontier.join(edges, frontier.state == edges.src).select(F.col("dst").alias("state"))
               .distinct().join(reached.select("state"), "state", "left_anti")
               .select("state", F.lit(hop).alias("hops"))).checkpoint()
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt).checkpoint()
        frontier = nxt
    edges.unpersist()
    return reached.select("state", F.col("hops").cast("int").alias("hops"))


def neighbor_components(spark: SparkSession, root: str, variant: str = "strict") -> DataFrame:
    """States grouped into regions connected by neighbour lists, edges taken both ways.

    Min-label propagation: every state starts with its own abbreviation as
    label and repeatedly takes the smallest label among itself and its
    neighbours, until no label changes.
    """
    shared_dir(spark)
    regions.check_variant(variant)
    lines = regions.adjacency_edges(_lists(spark, root)).where(F.col("variant") == variant)
    nodes = lines.select(F.col("state").alias("node")).unionByName(
        lines.select(F.col("neighbor").alias("node"))).distinct()
    directed = lines.where(F.col("state") != F.col("neighbor")).select(
        F.col("state").alias("a"), F.col("neighbor").alias("b"))
    undirected = directed.unionByName(directed.select(F.col("b").alias("a"), F.col("a").alias("b"))) \
        .distinct().cache()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        offers = undirected.join(labels, undirected.a == labels.node).select(
            F.col("b").alias("node"), F.col("label").alias("offer"))
        # A label changes exactly when a neighbour offers a smaller one; the
        # flag is kept with the checkpointed labels, so the convergence test
        # reads them instead of joining two rounds.
        new = labels.join(offers.groupBy("node").agg(F.min("offer").alias("offer")), "node", "left") \
            .select("node", F.least("label", F.coalesce("offer", "label")).alias("label"),
                    F.coalesce(F.col("offer") < F.col("label"), F.lit(False)).alias("_changed")) \
            .checkpoint()
        labels = new.select("node", "label")
        if new.where(F.col("_changed")).isEmpty():
            break
    undirected.unpersist()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("state"),
                                              F.col("label").alias("component"), "size")


# ------------------------------------------------------------- reference SQL
# DuckDB SQL stating what the queries above return (tables as views by name).

# Entries of every neighbour line, trimmed, each kept at its first place and
# renumbered from 0 (the state itself).
_EDGES_SQL = """
WITH parts AS (SELECT variant, line_no, string_split(line, ',') AS p FROM neighbor_lists),
e AS (SELECT variant, line_no, trim(p[1]) AS state, trim(unnest(p)) AS neighbor,
             generate_subscripts(p, 1) AS i FROM parts),
firsts AS (SELECT variant, line_no, state, neighbor, min(i) AS i FROM e
           WHERE neighbor <> '' GROUP BY variant, line_no, state, neighbor)
SELECT variant, state, neighbor,
       CAST(row_number() OVER (PARTITION BY variant, line_no ORDER BY i) - 1 AS INTEGER)
           AS position
FROM firsts
"""

STATE_ADJACENCY_EDGES_SQL = _EDGES_SQL

STATE_DIMENSION_SQL = """
SELECT abbr, fips, name, TRY_CAST(trim(fips) AS INTEGER) AS fips_int,
       abbr IN (SELECT trim(split_part(line, ',', 1)) FROM neighbor_lists) AS has_neighbors
FROM state_codes
"""

STATE_NEIGHBORS_SQL = f"""
WITH e AS ({_EDGES_SQL})
SELECT e.state, list(sc.fips ORDER BY e.position) AS neighbors
FROM e JOIN state_codes sc ON sc.abbr = e.neighbor
WHERE e.variant = 'extended'
GROUP BY e.state
"""

STATE_LOOKUP_LOAD_SQL = f"""
WITH e AS ({_EDGES_SQL})
SELECT e.variant, e.state, e.neighbor, e.position, a.fips AS state_fips, b.fips AS neighbor_fips,
       b.name AS neighbor_name
FROM e LEFT JOIN state_codes a ON a.abbr = e.state LEFT JOIN state_codes b ON b.abbr = e.neighbor
"""


def _first_state_sql(variant: str) -> str:
    return (f"(SELECT trim(split_part(line, ',', 1)) FROM neighbor_lists "
            f"WHERE variant = '{variant}' ORDER BY line_no LIMIT 1)")


def _region_codes_sql(variant: str) -> str:
    return f"""
    SELECT DISTINCT TRY_CAST(trim(sc.fips) AS INTEGER) AS code FROM (
        SELECT neighbor AS abbr FROM ({_EDGES_SQL}) WHERE variant = '{variant}'
            AND state = {_first_state_sql(variant)}
        UNION SELECT {_first_state_sql(variant)}) m
    JOIN state_codes sc ON sc.abbr = m.abbr
    """


FILTER_NEIGHBOR_STATES_SQL = f"""
SELECT state_code, county_code, site_num, parameter_code, poc, date_local, time_local,
       sample_measurement, units_of_measure
FROM hourly_readings
WHERE TRY_CAST(trim(state_code) AS INTEGER) IN ({_region_codes_sql("extended")})
"""

NEIGHBOR_HOPS_SQL = f"""
WITH RECURSIVE e AS (SELECT state, neighbor FROM ({_EDGES_SQL})
                     WHERE variant = 'strict' AND state <> neighbor),
walk(state, hops) AS (
    SELECT {_first_state_sql("strict")}, 0
    UNION
    SELECT e.neighbor, walk.hops + 1 FROM walk JOIN e ON e.state = walk.state
    WHERE walk.hops < 100)
SELECT state, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY state
"""

NEIGHBOR_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (SELECT state AS a, neighbor AS b FROM ({_EDGES_SQL}) WHERE variant = 'strict'
                     UNION SELECT neighbor, state FROM ({_EDGES_SQL}) WHERE variant = 'strict'),
reach(s, t) AS (SELECT a, a FROM e UNION SELECT reach.s, e.b FROM reach JOIN e ON e.a = reach.t)
SELECT s AS state, min(t COLLATE "C") AS component, CAST(count(DISTINCT t) AS INTEGER) AS size
FROM reach GROUP BY s
"""
