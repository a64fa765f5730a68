"""Profiles of the observation tables and row-level building blocks as queries.

Distinct lists, unit and parameter inventories, coverage counts, archive
profiles, place filters, conversions and interval columns.  Every count is a
grouped aggregate that combines partially on each task before the shuffle;
distinct counts are taken in two grouping steps so no task holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmon.functions import intervals, units
from airmon.functions.codes import SITE_KEY_COLUMNS, int_code, site_id_from_text, site_id_of_key
from airmon.operators import layouts
from airmon.operators.selection import for_parameter, in_counties, in_states
from airmon.sources import observations
from airmon.tables import table

RAW_ROW = ["state_code", "county_code", "site_num", "parameter_code", "poc", "date_local",
           "time_local", "sample_measurement", "units_of_measure"]


def _hourly(spark, root):
    return table(spark, root, "hourly_readings")


def _daily(spark, root):
    return table(spark, root, "daily_summaries")


def both_tables(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    """Hourly and daily rows in one typed long form, ``averaging`` telling them apart."""
    return observations.hourly(_hourly(spark, root), *extra).unionByName(
        observations.daily(_daily(spark, root), *extra))


# ---------------------------------------------------------------- distinct lists

def distinct_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (parameter_name, parameter_code) pairs as written, with row counts."""
    return _hourly(spark, root).groupBy("parameter_name", "parameter_code").agg(
        F.count(F.lit(1)).alias("rows"))


def distinct_sites(spark: SparkSession, root: str) -> DataFrame:
    """Distinct site ids with their hourly row counts; non-numeric codes drop out."""
    obs = observations.hourly(_hourly(spark, root)).where(observations.has_site())
    return (obs.groupBy(*SITE_KEY_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
            .select(site_id_of_key().alias("site_id"), "rows"))


def _optional_selection(spark, root, states, counties, parameter):
    raw = _hourly(spark, root)
    if parameter is not None:
        raw = for_parameter(raw, parameter, check_registry=False)
    return observations.hourly(in_counties(in_states(raw, states), counties))


def distinct_locations(spark: SparkSession, root: str, states=None, counties=None,
                       parameter=None) -> DataFrame:
    """Distinct (site_id, longitude, latitude), the AMET location file content."""
    return layouts.locations(_optional_selection(spark, root, states, counties, parameter))


def site_coordinate_conflicts(spark: SparkSession, root: str, states=None, counties=None,
                              parameter=None) -> DataFrame:
    """Every position of a site after its first, in (longitude, latitude) order."""
    from airmon.operators.positions import conflicts
    return conflicts(_optional_selection(spark, root, states, counties, parameter))


def site_coordinate_repair(spark: SparkSession, root: str, states=None, counties=None,
                           parameter=None) -> DataFrame:
    """One position per site: the last of its distinct positions in (longitude, latitude) order."""
    return layouts.repaired_positions(_optional_selection(spark, root, states, counties, parameter))


def site_position_history(spark: SparkSession, root: str) -> DataFrame:
    """Every position a site reported, with the first and last hour at it."""
    obs = observations.hourly(_hourly(spark, root)).where(
        observations.has_site() & F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    dateon = intervals.hourly_start(F.col("date_local"), F.col("time_local"))
    g = obs.groupBy(*SITE_KEY_COLUMNS, "longitude", "latitude").agg(
        F.min(dateon).alias("first_dateon"), F.max(dateon).alias("last_dateon"),
        F.count(F.lit(1)).alias("rows"))
    return g.select(site_id_of_key().alias("site_id"), "longitude", "latitude", "first_dateon",
                    "last_dateon", "rows")


def collocated_sites(spark: SparkSession, root: str) -> DataFrame:
    """Positions shared by two or more sites, which the AMET layout merges."""
    obs = observations.hourly(_hourly(spark, root)).where(
        observations.has_site() & F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    per_site = obs.groupBy("longitude", "latitude", *SITE_KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n")).withColumn("site_id", site_id_of_key())
    return (per_site.groupBy("longitude", "latitude").agg(
        F.count(F.lit(1)).cast("int").alias("n_sites"),
        F.sort_array(F.collect_list("site_id")).alias("site_ids"),
        F.sum("_n").alias("rows"))
        .where(F.col("n_sites") >= 2)
        .select("longitude", "latitude", "n_sites", "site_ids", "rows"))


def county_code_collisions(spark: SparkSession, root: str) -> DataFrame:
    """County codes present in more than one state, which a county-only filter mixes."""
    pairs = _hourly(spark, root).select(int_code("county_code").alias("county_code"),
                                        int_code("state_code").alias("state")) \
        .dropna().distinct()
    return (pairs.groupBy("county_code").agg(
        F.count(F.lit(1)).cast("int").alias("n_states"),
        F.sort_array(F.collect_list("state")).alias("states"))
        .where(F.col("n_states") >= 2))


# ------------------------------------------------------------ units and registry

def normalize_units(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct unit label with its short label, whether it is known, and its rows."""
    g = _hourly(spark, root).groupBy("units_of_measure").agg(F.count(F.lit(1)).alias("rows"))
    u = F.col("units_of_measure")
    return g.select("units_of_measure", units.normalize_unit(u).alias("unit"),
                    units.known_unit(u).alias("known"), "rows")


def unknown_units(spark: SparkSession, root: str, parameter=None) -> DataFrame:
    """Unit labels conversion cannot handle, per parameter, with row counts."""
    raw = _hourly(spark, root)
    if parameter is not None:
        raw = for_parameter(raw, parameter, check_registry=False)
    return (raw.where(~units.known_unit(F.col("units_of_measure")))
            .groupBy("parameter_code", "units_of_measure").agg(F.count(F.lit(1)).alias("rows")))


def parameter_unit_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Unit labels per parameter and averaging, known or not, with rows and monitors."""
    obs = both_tables(spark, root)
    per_monitor = obs.groupBy("averaging", "parameter_code", "units_of_measure",
                              *SITE_KEY_COLUMNS, "poc").agg(F.count(F.lit(1)).alias("_n"))
    has_site = F.col("site_key").isNotNull() | F.col("site_wide").isNotNull()
    monitor = F.when(has_site & F.col("poc").isNotNull(), F.lit(1))
    g = per_monitor.groupBy("averaging", "parameter_code", "units_of_measure").agg(
        F.sum("_n").alias("rows"), F.count(monitor).alias("monitors"))
    u = F.col("units_of_measure")
    return g.select("averaging", "parameter_code", "units_of_measure",
                    units.normalize_unit(u).alias("unit"), units.known_unit(u).alias("known"),
                    "rows", "monitors")


def join_parameter_registry(spark: SparkSession, root: str) -> DataFrame:
    """Every parameter code in the data with its registry name, factor and carbon count."""
    codes = _hourly(spark, root).select("parameter_code").unionByName(
        _daily(spark, root).select("parameter_code")).distinct()
    c = F.col("parameter_code")
    return codes.select(
        "parameter_code", units.registry_name(c).alias("name"), units.registry_k(c).alias("k"),
        units.registry_n(c).alias("n"), F.coalesce(units.registered(c), F.lit(False)).alias("registered"))


def _convert_query(spark, root, to, strict):
    raw = _hourly(spark, root).where(units.registered(F.col("parameter_code")))
    u = F.col("units_of_measure")
    value = units.convert(F.col("sample_measurement"), u, F.col("parameter_code"), to, strict)
    return raw.select(*RAW_ROW, units.normalize_unit(u).alias("unit"), F.lit(to).alias("to_unit"),
                      value.alias("value_" + to.replace("/", "")))


def convert_to_ugm3(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Every hourly row of a registered parameter converted to ug/m3; ``strict`` fails on unknown units."""
    return _convert_query(spark, root, "ug/m3", strict)


def convert_to_ppm(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Every hourly row of a registered parameter converted to ppm; ``strict`` fails on unknown units."""
    return _convert_query(spark, root, "ppm", strict)


def convert_to_ppb(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Every hourly row of a registered parameter converted to ppb; ``strict`` fails on unknown units."""
    return _convert_query(spark, root, "ppb", strict)


# ----------------------------------------------------------------- place filters

def filter_states(spark: SparkSession, root: str, states=None) -> DataFrame:
    """Hourly rows in the given states; by default the state with the most rows."""
    raw = _hourly(spark, root)
    if states is None:
        states = [_busiest(raw, "state_code")]
    return in_states(raw, states).select(*RAW_ROW)


def filter_counties(spark: SparkSession, root: str, counties=None) -> DataFrame:
    """Hourly rows in the given county codes, in every state; by default the busiest county code."""
    raw = _hourly(spark, root)
    if counties is None:
        counties = [_busiest(raw, "county_code")]
    return in_counties(raw, counties).select(*RAW_ROW)


def _busiest(raw: DataFrame, column: str) -> int:
    row = (raw.select(int_code(column).alias("c")).where(F.col("c").between(0, 999))
           .groupBy("c").count().orderBy(F.desc("count"), "c").first())
    return 0 if row is None else int(row[0])


def filter_parameter(spark: SparkSession, root: str, parameter: object = 42401,
                     label: str = "SO2") -> DataFrame:
    """One registered parameter's hourly rows, tagged with the caller's label."""
    return for_parameter(_hourly(spark, root), parameter, label).select(*RAW_ROW, "label")


def site_id(spark: SparkSession, root: str) -> DataFrame:
    """The site id of every distinct code triple in either table."""
    cols = ["state_code", "county_code", "site_num"]
    triples = _hourly(spark, root).select(*cols).unionByName(_daily(spark, root).select(*cols)).distinct()
    return triples.select(*cols, site_id_from_text().alias("site_id"))


def select_measure(spark: SparkSession, root: str) -> DataFrame:
    """Hourly and daily measurements in one long form with the averaging period as a column."""
    return both_tables(spark, root).where(F.col("site_id").isNotNull()).select(
        "averaging", "site_id", "parameter_code", "poc", "date_local", "time_local", "value",
        "units_of_measure")


# --------------------------------------------------------------------- intervals

def daily_interval(spark: SparkSession, root: str) -> DataFrame:
    """Start and inclusive end of each distinct daily date."""
    d = _daily(spark, root).select("date_local").distinct()
    start = intervals.daily_start(F.col("date_local"))
    return d.select("date_local", start.alias("dateon"), intervals.daily_end(start).alias("dateoff"))


def hourly_interval(spark: SparkSession, root: str) -> DataFrame:
    """Start and inclusive end of each distinct hourly date and time."""
    d = _hourly(spark, root).select("date_local", "time_local").distinct()
    start = intervals.hourly_start(F.col("date_local"), F.col("time_local"))
    return d.select("date_local", "time_local", start.alias("dateon"),
                    intervals.hourly_end(start).alias("dateoff"))


def format_interval(spark: SparkSession, root: str) -> DataFrame:
    """Hourly interval start and end as month-first text for the AMET layout."""
    d = _hourly(spark, root).select("date_local", "time_local").distinct()
    start = intervals.hourly_start(F.col("date_local"), F.col("time_local"))
    return d.select("date_local", "time_local",
                    intervals.month_first_text(start).alias("dateon_text"),
                    intervals.month_first_text(intervals.hourly_end(start)).alias("dateoff_text"))


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Year, month, day and hour of each distinct interval start; daily rows get hour 0."""
    h = _hourly(spark, root).select(F.lit("hourly").alias("averaging"), "date_local", "time_local")
    d = _daily(spark, root).select(F.lit("daily").alias("averaging"), "date_local",
                                   F.lit(None).cast("string").alias("time_local"))
    both = h.unionByName(d).distinct()
    start = F.when(F.col("averaging") == "hourly",
                   intervals.hourly_start(F.col("date_local"), F.col("time_local"))) \
        .otherwise(intervals.daily_start(F.col("date_local")))
    return both.select("averaging", "date_local", "time_local", *intervals.calendar_columns(start))


# ----------------------------------------------------------------- coverage

def state_parameter_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Sites, monitors and rows per state and parameter, with the state's name."""
    obs = observations.hourly(_hourly(spark, root)).where(observations.has_site())
    per_monitor = obs.groupBy("state_int", "parameter_code", *SITE_KEY_COLUMNS, "poc").agg(
        F.count(F.lit(1)).alias("_n")).withColumn("site_id", site_id_of_key())
    g = per_monitor.groupBy("state_int", "parameter_code").agg(
        F.countDistinct("site_id").alias("sites"),
        F.count(F.when(F.col("poc").isNotNull(), F.lit(1))).alias("monitors"),
        F.sum("_n").alias("rows"))
    states = table(spark, root, "state_codes").select(
        int_code("fips").alias("state_int"), "abbr", "name").dropDuplicates(["state_int"])
    return g.join(F.broadcast(states), "state_int", "left").select(
        F.col("state_int").alias("state_code"), "parameter_code", "abbr", "name", "sites",
        "monitors", "rows")


def archive_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, sites, date range and off-year rows of each source archive."""
    cols = ["archive", "site_id", "date_local"]
    obs = both_tables(spark, root).select(*cols)
    d = intervals.local_date(F.col("date_local"))
    year = F.regexp_extract(F.col("archive"), r"([0-9]{4})\.zip$", 1).try_cast("int")
    per_site = obs.select("archive", "site_id", d.alias("d"), year.alias("y")).groupBy(
        "archive", "site_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("d").alias("_min"), F.max("d").alias("_max"),
        F.count(F.when(F.year("d") != F.col("y"), F.lit(1))).alias("_off"))
    return per_site.groupBy("archive").agg(
        F.sum("_n").alias("rows"), F.count("site_id").alias("sites"),
        F.min("_min").alias("min_date"), F.max("_max").alias("max_date"),
        F.sum("_off").alias("off_year"))


def late_revision_report(spark: SparkSession, root: str, days: int = 180) -> DataFrame:
    """Per archive, the rows last changed more than ``days`` after they were measured."""
    lag = F.datediff(intervals.local_date(F.col("date_of_last_change")),
                     intervals.local_date(F.col("date_local")))
    g = _hourly(spark, root).select("archive", lag.alias("lag")).groupBy("archive").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag") > days, F.lit(1))).alias("late"),
        F.max("lag").cast("int").alias("max_lag_days"))
    return g.select("archive", "rows", "late", "max_lag_days",
                    (F.col("late") / F.col("rows")).alias("late_share"))


# ------------------------------------------------------------- reference SQL
# DuckDB SQL stating what the queries above return, over the tables registered
# as views under their own names; tests compare each query with its SQL.

# The nine-digit site id and integer codes of each row, as a reusable CTE body.
SITE_CODES_SQL = """
    SELECT *, CASE WHEN state_int IS NOT NULL AND county_int IS NOT NULL AND site_int IS NOT NULL
                   THEN printf('%02d%03d%04d', state_int, county_int, site_int) END AS site_id
    FROM (SELECT *, TRY_CAST(trim(state_code) AS INTEGER) AS state_int,
                    TRY_CAST(trim(county_code) AS INTEGER) AS county_int,
                    TRY_CAST(trim(site_num) AS INTEGER) AS site_int FROM {table})
"""

# Long unit labels and their short labels; the known labels add the short ones.
UNIT_CASE_SQL = """
    CASE units_of_measure
        WHEN 'Parts per million' THEN 'ppm'
        WHEN 'Parts per billion' THEN 'ppb'
        WHEN 'Parts per billion Carbon' THEN 'ppbC'
        WHEN 'Micrograms/cubic meter (LC)' THEN 'ug/m3'
        WHEN 'Micrograms/cubic meter (25 C)' THEN 'ug/m3'
        WHEN 'Nanograms/cubic meter (25 C)' THEN 'ng/m3'
        ELSE units_of_measure END
"""
KNOWN_SQL = """
    coalesce(units_of_measure IN ('Parts per million', 'Parts per billion',
        'Parts per billion Carbon', 'Micrograms/cubic meter (LC)',
        'Micrograms/cubic meter (25 C)', 'Nanograms/cubic meter (25 C)',
        'ppm', 'ppb', 'ppbC', 'ug/m3', 'ng/m3', 'mg/m3', 'pptm', 'pphm'), false)
"""

DISTINCT_PARAMETERS_SQL = """
SELECT parameter_name, parameter_code, count(*) AS rows
FROM hourly_readings GROUP BY parameter_name, parameter_code
"""

DISTINCT_SITES_SQL = f"""
WITH t AS ({SITE_CODES_SQL.format(table="hourly_readings")})
SELECT site_id, count(*) AS rows FROM t WHERE site_id IS NOT NULL GROUP BY site_id
"""

DISTINCT_LOCATIONS_SQL = f"""
WITH t AS ({SITE_CODES_SQL.format(table="hourly_readings")})
SELECT DISTINCT site_id, longitude, latitude FROM t WHERE site_id IS NOT NULL
"""

SITE_ID_SQL = f"""
WITH codes AS (
    SELECT state_code, county_code, site_num FROM hourly_readings
    UNION SELECT state_code, county_code, site_num FROM daily_summaries),
t AS ({SITE_CODES_SQL.format(table="codes")})
SELECT state_code, county_code, site_num, site_id FROM t
"""

NORMALIZE_UNITS_SQL = f"""
SELECT units_of_measure, {UNIT_CASE_SQL} AS unit, {KNOWN_SQL} AS known, count(*) AS rows
FROM hourly_readings GROUP BY units_of_measure
"""

UNKNOWN_UNITS_SQL = f"""
SELECT parameter_code, units_of_measure, count(*) AS rows
FROM hourly_readings WHERE NOT {KNOWN_SQL}
GROUP BY parameter_code, units_of_measure
"""

PARAMETER_UNIT_INVENTORY_SQL = f"""
WITH h AS ({SITE_CODES_SQL.format(table="hourly_readings")}),
d AS ({SITE_CODES_SQL.format(table="daily_summaries")}),
t AS (SELECT 'hourly' AS averaging, parameter_code, units_of_measure, site_id, poc FROM h
      UNION ALL
      SELECT 'daily', parameter_code, units_of_measure, site_id, poc FROM d)
SELECT averaging, parameter_code, units_of_measure, {UNIT_CASE_SQL} AS unit, {KNOWN_SQL} AS known,
       count(*) AS rows,
       count(DISTINCT CASE WHEN site_id IS NOT NULL AND poc IS NOT NULL
                           THEN site_id || '/' || poc END) AS monitors
FROM t GROUP BY averaging, parameter_code, units_of_measure
"""

COUNTY_CODE_COLLISIONS_SQL = """
WITH p AS (SELECT DISTINCT TRY_CAST(trim(county_code) AS INTEGER) AS county_code,
                           TRY_CAST(trim(state_code) AS INTEGER) AS state
           FROM hourly_readings)
SELECT county_code, CAST(count(*) AS INTEGER) AS n_states, list_sort(list(state)) AS states
FROM p WHERE county_code IS NOT NULL AND state IS NOT NULL
GROUP BY county_code HAVING count(*) >= 2
"""

COLLOCATED_SITES_SQL = f"""
WITH t AS ({SITE_CODES_SQL.format(table="hourly_readings")})
SELECT longitude, latitude, CAST(count(DISTINCT site_id) AS INTEGER) AS n_sites,
       list_sort(list(DISTINCT site_id)) AS site_ids, count(*) AS rows
FROM t WHERE site_id IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
GROUP BY longitude, latitude HAVING count(DISTINCT site_id) >= 2
"""

STATE_PARAMETER_COVERAGE_SQL = f"""
WITH t AS ({SITE_CODES_SQL.format(table="hourly_readings")}),
g AS (SELECT state_int AS state_code, parameter_code, count(DISTINCT site_id) AS sites,
             count(DISTINCT site_id || '/' || poc) AS monitors, count(*) AS rows
      FROM t WHERE site_id IS NOT NULL GROUP BY state_int, parameter_code)
SELECT g.state_code, g.parameter_code, sc.abbr, sc.name, g.sites, g.monitors, g.rows
FROM g LEFT JOIN state_codes sc ON TRY_CAST(sc.fips AS INTEGER) = g.state_code
"""


def _registry_values_sql() -> str:
    rows = []
    for code, (name, k, n) in units.REGISTRY.items():
        rows.append(f"({code}, '{name}', {'NULL' if k is None else repr(float(k))}::DOUBLE, "
                    f"{'NULL' if n is None else repr(float(n))}::DOUBLE)")
    return ("SELECT * FROM (VALUES " + ", ".join(rows) + ") AS r(parameter_code, name, k, n)")


# The parameter registry as a table (code, name, k, n), from the same registry
# the library converts with.
REGISTRY_SQL = _registry_values_sql()

RAW_ROW_SQL = ("h.state_code, h.county_code, h.site_num, h.parameter_code, h.poc, h.date_local, "
               "h.time_local, h.sample_measurement, h.units_of_measure")

# Conversion of v (NaN as null) from the short unit to each target, in the
# order the factors apply; SQL arithmetic gives null where k or n is null.
CONVERSION_CASES_SQL = {
    "ug/m3": """CASE unit WHEN 'ppm' THEN v * 1000 * k WHEN 'ppb' THEN v * k
        WHEN 'ppbC' THEN (v / n) * k WHEN 'ug/m3' THEN v WHEN 'ng/m3' THEN v / 1000
        WHEN 'mg/m3' THEN v * 1000 WHEN 'pptm' THEN v * 100 * k WHEN 'pphm' THEN v * 10 * k END""",
    "ppm": """CASE unit WHEN 'ppm' THEN v WHEN 'ppb' THEN v / 1000
        WHEN 'ppbC' THEN (v / n) / 1000 WHEN 'ug/m3' THEN v / k / 1000
        WHEN 'ng/m3' THEN v / 1000 / k / 1000 WHEN 'mg/m3' THEN v / k
        WHEN 'pptm' THEN v / 10 WHEN 'pphm' THEN v / 100 END""",
    "ppb": """CASE unit WHEN 'ppm' THEN v * 1000 WHEN 'ppb' THEN v
        WHEN 'ppbC' THEN v / n WHEN 'ug/m3' THEN v / k WHEN 'ng/m3' THEN v / 1000 / k
        WHEN 'mg/m3' THEN 1000 * v / k WHEN 'pptm' THEN v * 100 WHEN 'pphm' THEN v * 10 END""",
}


def _conversion_sql(to: str) -> str:
    column = "value_" + to.replace("/", "")
    return f"""
WITH reg AS ({REGISTRY_SQL}),
t AS (SELECT {RAW_ROW_SQL}, {UNIT_CASE_SQL.replace('units_of_measure', 'h.units_of_measure')} AS unit,
             CASE WHEN isnan(h.sample_measurement) THEN NULL ELSE h.sample_measurement END AS v,
             reg.k, reg.n
      FROM hourly_readings h JOIN reg ON h.parameter_code = reg.parameter_code)
SELECT state_code, county_code, site_num, parameter_code, poc, date_local, time_local,
       sample_measurement, units_of_measure, unit, '{to}' AS to_unit,
       {CONVERSION_CASES_SQL[to]} AS {column}
FROM t
"""


CONVERT_TO_UGM3_SQL = _conversion_sql("ug/m3")
CONVERT_TO_PPM_SQL = _conversion_sql("ppm")
CONVERT_TO_PPB_SQL = _conversion_sql("ppb")

JOIN_PARAMETER_REGISTRY_SQL = f"""
WITH reg AS ({REGISTRY_SQL}),
codes AS (SELECT parameter_code FROM hourly_readings UNION SELECT parameter_code FROM daily_summaries)
SELECT codes.parameter_code, reg.name, reg.k, reg.n, reg.parameter_code IS NOT NULL AS registered
FROM codes LEFT JOIN reg ON codes.parameter_code = reg.parameter_code
"""

_BUSIEST_SQL = """
(SELECT c FROM (SELECT TRY_CAST(trim({col}) AS INTEGER) AS c, count(*) AS rows
                FROM hourly_readings GROUP BY c) WHERE c BETWEEN 0 AND 999
 ORDER BY rows DESC, c LIMIT 1)
"""

FILTER_STATES_SQL = f"""
SELECT {RAW_ROW_SQL} FROM hourly_readings h
WHERE TRY_CAST(trim(h.state_code) AS INTEGER) = {_BUSIEST_SQL.format(col="state_code")}
"""

FILTER_COUNTIES_SQL = f"""
SELECT {RAW_ROW_SQL} FROM hourly_readings h
WHERE TRY_CAST(trim(h.county_code) AS INTEGER) = {_BUSIEST_SQL.format(col="county_code")}
"""

FILTER_PARAMETER_SQL = f"""
SELECT {RAW_ROW_SQL}, 'SO2' AS label FROM hourly_readings h WHERE h.parameter_code = 42401
"""

SELECT_MEASURE_SQL = f"""
WITH h AS ({SITE_CODES_SQL.format(table="hourly_readings")}),
d AS ({SITE_CODES_SQL.format(table="daily_summaries")})
SELECT 'hourly' AS averaging, site_id, parameter_code, poc, date_local, time_local,
       CASE WHEN isnan(sample_measurement) THEN NULL ELSE sample_measurement END AS value,
       units_of_measure FROM h WHERE site_id IS NOT NULL
UNION ALL
SELECT 'daily', site_id, parameter_code, poc, date_local, NULL,
       CASE WHEN isnan(arithmetic_mean) THEN NULL ELSE arithmetic_mean END,
       units_of_measure FROM d WHERE site_id IS NOT NULL
"""

# Interval starts: valid yyyy-MM-dd dates and HH:MM times, read without a zone.
DAY_START_SQL = ("CASE WHEN regexp_full_match(date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                 "THEN TRY_CAST(date_local AS TIMESTAMP) END")
HOUR_START_SQL = ("CASE WHEN regexp_full_match(date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                  "AND regexp_full_match(time_local, '[0-9]{2}:[0-9]{2}') "
                  "THEN TRY_CAST(date_local || ' ' || time_local || ':00' AS TIMESTAMP) END")

DAILY_INTERVAL_SQL = f"""
SELECT date_local, dateon, dateon + INTERVAL 1439 MINUTE AS dateoff
FROM (SELECT DISTINCT date_local, {DAY_START_SQL} AS dateon FROM daily_summaries)
"""

HOURLY_INTERVAL_SQL = f"""
SELECT date_local, time_local, dateon, dateon + INTERVAL 59 MINUTE AS dateoff
FROM (SELECT DISTINCT date_local, time_local, {HOUR_START_SQL} AS dateon FROM hourly_readings)
"""

FORMAT_INTERVAL_SQL = f"""
SELECT date_local, time_local, strftime(dateon, '%m/%d/%Y %H:%M') AS dateon_text,
       strftime(dateon + INTERVAL 59 MINUTE, '%m/%d/%Y %H:%M') AS dateoff_text
FROM (SELECT DISTINCT date_local, time_local, {HOUR_START_SQL} AS dateon FROM hourly_readings)
"""

CALENDAR_PARTS_SQL = f"""
WITH t AS (
    SELECT DISTINCT 'hourly' AS averaging, date_local, time_local, {HOUR_START_SQL} AS dateon
    FROM hourly_readings
    UNION
    SELECT DISTINCT 'daily', date_local, NULL, {DAY_START_SQL} FROM daily_summaries)
SELECT averaging, date_local, time_local, CAST(year(dateon) AS INTEGER) AS year,
       CAST(month(dateon) AS INTEGER) AS month, CAST(day(dateon) AS INTEGER) AS day,
       CAST(hour(dateon) AS INTEGER) AS hour
FROM t
"""

_POSITIONS_SQL = f"""
    SELECT DISTINCT site_id, longitude, latitude
    FROM ({SITE_CODES_SQL.format(table="hourly_readings")})
    WHERE site_id IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
"""

SITE_COORDINATE_CONFLICTS_SQL = f"""
SELECT * FROM (
    SELECT site_id, longitude, latitude,
           CAST(row_number() OVER (PARTITION BY site_id ORDER BY longitude, latitude) AS INTEGER)
               AS rank
    FROM ({_POSITIONS_SQL}))
WHERE rank >= 2
"""

SITE_COORDINATE_REPAIR_SQL = f"""
SELECT site_id, longitude, latitude, positions FROM (
    SELECT site_id, longitude, latitude,
           row_number() OVER (PARTITION BY site_id ORDER BY longitude DESC, latitude DESC) AS k,
           CAST(count(*) OVER (PARTITION BY site_id) AS INTEGER) AS positions
    FROM ({_POSITIONS_SQL}))
WHERE k = 1
"""

SITE_POSITION_HISTORY_SQL = f"""
SELECT site_id, longitude, latitude, min({HOUR_START_SQL}) AS first_dateon,
       max({HOUR_START_SQL}) AS last_dateon, count(*) AS rows
FROM ({SITE_CODES_SQL.format(table="hourly_readings")})
WHERE site_id IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
GROUP BY site_id, longitude, latitude
"""

LATE_REVISION_REPORT_SQL = """
WITH d AS (SELECT archive,
                  date_diff('day',
                      CASE WHEN regexp_full_match(date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           THEN TRY_CAST(date_local AS DATE) END,
                      CASE WHEN regexp_full_match(date_of_last_change, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           THEN TRY_CAST(date_of_last_change AS DATE) END) AS lag
           FROM hourly_readings)
SELECT archive, count(*) AS rows, count(CASE WHEN lag > 180 THEN 1 END) AS late,
       CAST(max(lag) AS INTEGER) AS max_lag_days,
       count(CASE WHEN lag > 180 THEN 1 END) / count(*) AS late_share
FROM d GROUP BY archive
"""


def _archive_counts_sql() -> str:
    return f"""
WITH t AS (SELECT archive, site_id, date_local FROM ({SITE_CODES_SQL.format(table="hourly_readings")})
           UNION ALL
           SELECT archive, site_id, date_local FROM ({SITE_CODES_SQL.format(table="daily_summaries")})),
d AS (SELECT archive, site_id,
             CASE WHEN regexp_full_match(date_local, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  THEN TRY_CAST(date_local AS DATE) END AS day,
             TRY_CAST(regexp_extract(archive, '([0-9]{{4}})\\.zip$', 1) AS INTEGER) AS archive_year
      FROM t)
SELECT archive, count(*) AS rows, count(DISTINCT site_id) AS sites, min(day) AS min_date,
       max(day) AS max_date, count(CASE WHEN year(day) <> archive_year THEN 1 END) AS off_year
FROM d GROUP BY archive
"""


ARCHIVE_ROW_COUNTS_SQL = _archive_counts_sql()
