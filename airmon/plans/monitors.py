"""Monitor objective jobs over the monitor-description text records."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airmon.functions.codes import SITE_KEY_COLUMNS, parameter_code
from airmon.operators.joins import join_null_safe
from airmon.plans.exports import first_objectives, first_objectives_by_key
from airmon.sources import monitors, observations
from airmon.sources.monitors import FIELD_SQL, PARSED_RECORDS_SQL
from airmon.tables import stored, table


def scan_monitor_records(spark: SparkSession, root: str) -> DataFrame:
    """ME records and their headers, with their rank in file order."""
    return monitors.monitor_lines(table(spark, root, "monitor_records"))


def parse_monitor_objectives(spark: SparkSession, root: str) -> DataFrame:
    """ME records split into typed fields, positions taken from each file's header."""
    return monitors.parse_records(table(spark, root, "monitor_records")).select(
        "record_id", "site_id", "parameter_code", "poc", "monitor_objective", "action_code")


def first_objective_per_monitor(spark: SparkSession, root: str, parameter: object = 42401) -> DataFrame:
    """Each monitor's first objective record for one parameter, in file order."""
    return first_objectives(spark, root, parameter)


def join_monitor_objective(spark: SparkSession, root: str, parameter: object = 42401) -> DataFrame:
    """One parameter's hourly rows with each monitor's first objective; row count unchanged.

    The objectives, one row per monitor, are stored first, so the planner knows their size and
    broadcasts them when they are small; otherwise the join shuffles with skew splitting.
    """
    code = parameter_code(parameter)
    raw = table(spark, root, "hourly_readings").where(F.col("parameter_code") == code)
    obs = observations.hourly(raw, "sample_measurement")
    monitor = [*SITE_KEY_COLUMNS, "poc"]
    first = stored(first_objectives_by_key(spark, root, code).select(*monitor, "monitor_objective"), "objectives")
    return join_null_safe(obs, first, monitor, "left", null_safe=SITE_KEY_COLUMNS).select(
        "state_code", "county_code", "site_num", "parameter_code", "poc", "date_local",
        "time_local", "sample_measurement", "units_of_measure", "site_id", "monitor_objective")


def _complete_records(spark, root):
    return monitors.parse_records(table(spark, root, "monitor_records")).where(
        F.col("site_id").isNotNull() & F.col("parameter_code").isNotNull() & F.col("poc").isNotNull())


MONITOR = ["site_id", "parameter_code", "poc"]


def monitor_objective_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One objective per monitor, from its first ME record in file order."""
    return monitors.first_records(_complete_records(spark, root), MONITOR)


def write_monitor_objectives(df: DataFrame, path: str) -> None:
    """Make ``df`` the objective table that :func:`read_monitor_objectives` finds under ``path``.

    Every refresh is a version of its own, so readers keep the previous table until the new
    one is complete, and nothing is removed.
    """
    df.write.parquet(f"{path}/version={time.time_ns()}")


def read_monitor_objectives(spark: SparkSession, path: str) -> DataFrame:
    """The latest objective table written under ``path``."""
    versions = spark.read.parquet(path)
    latest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == latest).drop("version")


def objective_history(spark: SparkSession, root: str) -> DataFrame:
    """Every objective record of a monitor with the period in which it applied.

    A record applies until the day before a later one of the same monitor begins.  Records that
    begin on the same day share their period; one without a valid date has none.  ``is_first``
    marks the record that the exports use, the first in file order.
    """
    records = monitors.parse_records(table(spark, root, "monitor_records"), begin_date=True).where(
        F.col("site_id").isNotNull() & F.col("parameter_code").isNotNull() & F.col("poc").isNotNull())
    monitor = Window.partitionBy(*MONITOR)
    day = F.datediff("begin_date", F.lit("1970-01-01").cast("date"))
    later = F.min("begin_date").over(monitor.orderBy(day).rangeBetween(1, Window.unboundedFollowing))
    place = F.struct("file_name", "line_no", "record_id")
    return records.select(
        "record_id", *MONITOR, "monitor_objective", "action_code", "begin_date",
        F.when(F.col("begin_date").isNotNull(), F.date_sub(later, 1)).alias("end_date"),
        (F.min(place).over(monitor) == place).alias("is_first"))


def monitor_objective_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Monitors whose records give more than one objective, listed in file order.

    The conflicting monitors are found first with a distinct count, which
    aggregates in two shuffled phases; only their records are then gathered
    into the per-monitor list the result shows.
    """
    recs = _complete_records(spark, root)
    objective = F.coalesce(F.col("monitor_objective"), F.lit("\u0000null"))
    conflicting = recs.groupBy(*MONITOR).agg(F.count_distinct(objective).alias("_d")) \
        .where(F.col("_d") >= 2).select(*MONITOR)
    g = recs.join(conflicting, MONITOR, "left_semi").groupBy(*MONITOR).agg(
        F.array_sort(F.collect_list(F.struct("file_name", "line_no", "monitor_objective"))).alias("_r"))
    objectives = F.transform(F.col("_r"), lambda r: r["monitor_objective"])
    return g.select(*MONITOR, objectives.alias("objectives"),
                    F.col("_r")[0]["monitor_objective"].alias("first_objective"))


def _reporting_monitors(spark, root):
    h = observations.hourly(table(spark, root, "hourly_readings")).select(*MONITOR)
    d = observations.daily(table(spark, root, "daily_summaries")).select(*MONITOR)
    return h.unionByName(d).where(F.col("site_id").isNotNull()).distinct()


def orphan_monitor_records(spark: SparkSession, root: str) -> DataFrame:
    """Monitors described in the records that never report in either table."""
    recs = _complete_records(spark, root).groupBy(*MONITOR).agg(F.count(F.lit(1)).alias("n_records"))
    return recs.join(_reporting_monitors(spark, root), MONITOR, "left_anti")


def observations_without_objective(spark: SparkSession, root: str) -> DataFrame:
    """Reporting hourly monitors with no ME record, or whose first record has no objective."""
    obs = observations.hourly(table(spark, root, "hourly_readings")).where(observations.has_site())
    per_monitor = obs.groupBy(*MONITOR).agg(F.count(F.lit(1)).alias("rows"))
    with_objective = monitor_objective_refresh(spark, root).where(
        F.col("monitor_objective").isNotNull()).select(*MONITOR)
    return per_monitor.join(with_objective, MONITOR, "left_anti")


# ------------------------------------------------------------- reference SQL
# DuckDB SQL stating what the queries above return (tables as views by name).

SCAN_MONITOR_RECORDS_SQL = """
WITH k AS (SELECT record_id, file_name, line_no, line, starts_with(line, '# ME|') AS is_header
           FROM monitor_records
           WHERE starts_with(line, 'ME|') OR starts_with(line, '# ME|'))
SELECT *, row_number() OVER (ORDER BY file_name, line_no, record_id) AS position FROM k
"""

PARSE_MONITOR_OBJECTIVES_SQL = f"""
SELECT record_id, site_id, parameter_code, poc, monitor_objective, action_code
FROM ({PARSED_RECORDS_SQL})
"""

FIRST_OBJECTIVE_PER_MONITOR_SQL = f"""
WITH p AS ({PARSED_RECORDS_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY site_id, poc
                                        ORDER BY file_name, line_no, record_id) AS k
           FROM p WHERE parameter_code = 42401 AND site_id IS NOT NULL AND poc IS NOT NULL)
SELECT site_id, poc, monitor_objective, record_id FROM ranked WHERE k = 1
"""

JOIN_MONITOR_OBJECTIVE_SQL = f"""
WITH f AS ({FIRST_OBJECTIVE_PER_MONITOR_SQL}),
h AS (SELECT *, CASE WHEN s IS NOT NULL AND c IS NOT NULL AND n IS NOT NULL
                     THEN printf('%02d%03d%04d', s, c, n) END AS site_id
      FROM (SELECT *, TRY_CAST(trim(state_code) AS INTEGER) AS s,
                      TRY_CAST(trim(county_code) AS INTEGER) AS c,
                      TRY_CAST(trim(site_num) AS INTEGER) AS n
            FROM hourly_readings WHERE parameter_code = 42401))
SELECT h.state_code, h.county_code, h.site_num, h.parameter_code, h.poc, h.date_local,
       h.time_local, h.sample_measurement, h.units_of_measure, h.site_id, f.monitor_objective
FROM h LEFT JOIN f ON h.site_id = f.site_id AND h.poc = f.poc
"""

_COMPLETE_RECORDS_SQL = f"""
    SELECT * FROM ({PARSED_RECORDS_SQL})
    WHERE site_id IS NOT NULL AND parameter_code IS NOT NULL AND poc IS NOT NULL
"""

MONITOR_OBJECTIVE_REFRESH_SQL = f"""
SELECT site_id, parameter_code, poc, monitor_objective, record_id, n_records FROM (
    SELECT *, row_number() OVER m AS k, count(*) OVER (PARTITION BY site_id, parameter_code, poc)
              AS n_records
    FROM ({_COMPLETE_RECORDS_SQL})
    WINDOW m AS (PARTITION BY site_id, parameter_code, poc ORDER BY file_name, line_no, record_id))
WHERE k = 1
"""

MONITOR_OBJECTIVE_CONFLICTS_SQL = f"""
SELECT site_id, parameter_code, poc,
       list(monitor_objective ORDER BY file_name, line_no, record_id) AS objectives,
       arg_min(monitor_objective, struct_pack(f := file_name, l := line_no, r := record_id))
           AS first_objective
FROM ({_COMPLETE_RECORDS_SQL})
GROUP BY site_id, parameter_code, poc
HAVING count(DISTINCT coalesce(monitor_objective, chr(0))) >= 2
"""


def _table_monitors_sql(table_name: str) -> str:
    return f"""
    SELECT DISTINCT printf('%02d%03d%04d', s, c, n) AS site_id, parameter_code, poc FROM (
        SELECT TRY_CAST(trim(state_code) AS INTEGER) AS s,
               TRY_CAST(trim(county_code) AS INTEGER) AS c,
               TRY_CAST(trim(site_num) AS INTEGER) AS n, parameter_code, poc FROM {table_name})
    WHERE s IS NOT NULL AND c IS NOT NULL AND n IS NOT NULL
    """


ORPHAN_MONITOR_RECORDS_SQL = f"""
WITH r AS (SELECT site_id, parameter_code, poc, count(*) AS n_records
           FROM ({_COMPLETE_RECORDS_SQL}) GROUP BY site_id, parameter_code, poc),
seen AS ({_table_monitors_sql("hourly_readings")} UNION {_table_monitors_sql("daily_summaries")})
SELECT r.* FROM r
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.site_id = r.site_id
                  AND seen.parameter_code = r.parameter_code AND seen.poc = r.poc)
"""

OBSERVATIONS_WITHOUT_OBJECTIVE_SQL = f"""
WITH h AS (
    SELECT printf('%02d%03d%04d', s, c, n) AS site_id, parameter_code, poc, count(*) AS rows
    FROM (SELECT TRY_CAST(trim(state_code) AS INTEGER) AS s,
                 TRY_CAST(trim(county_code) AS INTEGER) AS c,
                 TRY_CAST(trim(site_num) AS INTEGER) AS n, parameter_code, poc
          FROM hourly_readings)
    WHERE s IS NOT NULL AND c IS NOT NULL AND n IS NOT NULL
    GROUP BY ALL),
f AS ({MONITOR_OBJECTIVE_REFRESH_SQL})
SELECT h.site_id, h.parameter_code, h.poc, h.rows
FROM h LEFT JOIN f ON h.site_id = f.site_id AND h.parameter_code = f.parameter_code
                   AND h.poc = f.poc
WHERE f.site_id IS NULL OR f.monitor_objective IS NULL
"""

_BEGIN_SQL = f"trim({FIELD_SQL.format(name='Begin Date', usual=10)})"
OBJECTIVE_HISTORY_SQL = f"""
WITH h AS (SELECT file_name, arg_min(line, line_no) AS hl FROM monitor_records
           WHERE starts_with(line, '# ME|') GROUP BY file_name),
b AS (SELECT record_id, {_BEGIN_SQL} AS t
      FROM (SELECT m.record_id, string_split(m.line, '|') AS p,
                   list_transform(string_split(h.hl, '|'), lambda x: trim(x)) AS names
            FROM monitor_records m LEFT JOIN h USING (file_name) WHERE starts_with(m.line, 'ME|'))),
r AS (SELECT p.*, CASE WHEN regexp_full_match(t, '[0-9]{{8}}')
                       THEN TRY_CAST(t[1:4] || '-' || t[5:6] || '-' || t[7:8] AS DATE) END AS begin_date
      FROM ({PARSED_RECORDS_SQL}) p JOIN b USING (record_id)
      WHERE site_id IS NOT NULL AND parameter_code IS NOT NULL AND poc IS NOT NULL)
SELECT record_id, site_id, parameter_code, poc, monitor_objective, action_code, begin_date,
       (SELECT min(o.begin_date) - 1 FROM r o WHERE o.site_id = r.site_id AND o.poc = r.poc
            AND o.parameter_code = r.parameter_code AND o.begin_date > r.begin_date) AS end_date,
       row_number() OVER (PARTITION BY site_id, parameter_code, poc ORDER BY file_name, line_no, record_id) = 1 AS is_first
FROM r
"""
