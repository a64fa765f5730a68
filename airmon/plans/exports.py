"""Export jobs: AMET, EXT and STOK layouts from the observation tables.

Each job validates its arguments before reading (unregistered parameter, bad
place codes, bad unit), selects one parameter with a filter that reaches the
Parquet scan, converts each row to the target unit with one ``CASE``
expression and averages per layout key.  The query functions return the
layout as a DataFrame; the ``write_*`` functions write the files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmon.functions import intervals, units
from airmon.functions.codes import SITE_KEY_COLUMNS, parameter_code, place_codes, site_id_of_key
from airmon.operators import layouts
from airmon.operators.joins import join_null_safe
from airmon.operators.ordering import row_numbers
from airmon.operators.selection import in_counties, in_region, in_states
from airmon.sinks import files
from airmon.sources import observations, regions
from airmon.sources.monitors import PARSED_RECORDS_SQL, first_records, parse_records
from airmon.tables import new_work_dir, stored, table

SOURCE_TABLE = {"hourly": "hourly_readings", "daily": "daily_summaries"}


def check_unit(unit: str | None, allow_none: bool = False) -> str | None:
    if unit is None and allow_none:
        return None
    if unit not in units.TARGET_UNITS:
        raise ValueError(f"target unit must be one of {units.TARGET_UNITS}, not {unit!r}")
    return unit


def selected(spark: SparkSession, root: str, averaging: str, parameter: object,
             states: Iterable[object] | None = None, counties: Iterable[object] | None = None,
             to: str | None = "ug/m3", strict: bool = False, year: int | None = None) -> DataFrame:
    """Typed rows of one registered parameter in the chosen states and counties.

    With ``year``, only rows of that local year are read.  Adds ``conv`` (the value in unit ``to``) and ``dateon`` (interval start).
    All argument checks run before any data is read.
    """
    code = parameter_code(parameter)
    units.require_registered(code)
    place_codes(states, "state")
    place_codes(counties, "county")
    if to is not None:
        check_unit(to)
    raw = table(spark, root, SOURCE_TABLE[averaging]).where(F.col("parameter_code") == code)
    if year is not None:
        raw = raw.where(F.col("date_local").startswith(f"{int(year):04d}-"))
    return converted(in_counties(in_states(observations.of(raw, averaging), states), counties),
                     averaging, to, strict)


def converted(obs: DataFrame, averaging: str, to: str | None = "ug/m3", strict: bool = False) -> DataFrame:
    """Observations with ``conv``, the value in unit ``to``, and ``dateon``, the interval's start."""
    return obs.select(
        "*",
        units.convert(F.col("value"), F.col("units_of_measure"), F.col("parameter_code"),
                      to, strict).alias("conv"),
        intervals.interval_start(averaging, F.col("date_local"), F.col("time_local")).alias("dateon"),
    )


def _amet(spark, root, averaging, states, counties, parameter, label, legacy, strict, year=None):
    obs = selected(spark, root, averaging, parameter, states, counties, "ug/m3", strict, year)
    return layouts.amet_values(obs, label, averaging, legacy)


def amet_hourly_export(spark: SparkSession, root: str, states=None, counties=None,
                       parameter: object = 42401, label: str = "SO2",
                       strict: bool = False) -> DataFrame:
    """Hourly values in ug/m3, averaged per exact position and hour (the AMET layout)."""
    return _amet(spark, root, "hourly", states, counties, parameter, label, False, strict)


def amet_daily_export(spark: SparkSession, root: str, states=None, counties=None,
                      parameter: object = 42401, label: str = "SO2",
                      strict: bool = False) -> DataFrame:
    """Daily values in ug/m3, averaged per exact position and day; days end at 23:59."""
    return _amet(spark, root, "daily", states, counties, parameter, label, False, strict)


def amet_legacy_daily_export(spark: SparkSession, root: str, states=None, counties=None,
                             parameter: object = 42401, label: str = "SO2",
                             strict: bool = False) -> DataFrame:
    """The daily AMET layout with the original interval end, 59 minutes after midnight."""
    return _amet(spark, root, "daily", states, counties, parameter, label, True, strict)


def amet_locations(spark: SparkSession, root: str, averaging: str = "hourly", states=None,
                   counties=None, parameter: object = 42401, year: int | None = None) -> DataFrame:
    """The AMET location file: distinct site and position of the selected rows."""
    obs = selected(spark, root, averaging, parameter, states, counties, None, year=year)
    return layouts.locations(obs)


def write_amet_export(spark: SparkSession, root: str, out_dir: str, averaging: str = "hourly",
                      states=None, counties=None, parameter: object = 42401,
                      label: str = "SO2", legacy_daily_end: bool = False,
                      strict: bool = True, single_file: bool = False,
                      year: int | None = None) -> dict[str, str]:
    """Write the AMET value and location files; strict mode fails on unknown units.

    With ``year``, the files hold that year alone and carry it in their names, so
    exports of several years lie side by side.

    A failing conversion aborts the write job, and the commit protocol leaves
    no output behind.
    """
    values = _amet(spark, root, averaging, states, counties, parameter, label,
                   legacy_daily_end, strict, year)
    locs = amet_locations(spark, root, averaging, states, counties, parameter, year)
    name = label if year is None else f"{label}_{year}"
    paths = {"values": f"{out_dir}/{name}_{averaging}_vals.csv",
             "locations": f"{out_dir}/{name}_locs.csv"}
    files.write_amet(values, locs, paths["values"], paths["locations"], single_file)
    return paths


def ordered_export(spark: SparkSession, root: str, states=None, counties=None,
                   parameter: object = 42401, label: str = "SO2") -> DataFrame:
    """AMET hourly rows numbered in the order the value file lists them."""
    values = amet_hourly_export(spark, root, states, counties, parameter, label)
    numbered = row_numbers(values.select("longitude", "latitude", "dateon", "value_ugm3"),
                           layouts.AMET_ORDER)
    return numbered.select("row_no", "longitude", "latitude", "dateon", "value_ugm3")


def _ext(spark, root, averaging, states, parameter, unit, year):
    check_unit(unit)
    obs = selected(spark, root, averaging, parameter, states, None, unit, year=year)
    return layouts.ext_sites(obs, averaging, unit)


def ext_site_export(spark: SparkSession, root: str, states=None, parameter: object = 42401,
                    label: str = "SO2", unit: str = "ug/m3",
                    year: int | None = None) -> DataFrame:
    """Hourly mean over instruments per site and hour, in ``unit`` (the EXT layout)."""
    return _ext(spark, root, "hourly", states, parameter, unit, year)


def ext_daily_site_export(spark: SparkSession, root: str, states=None, parameter: object = 42401,
                          label: str = "SO2", unit: str = "ug/m3",
                          year: int | None = None) -> DataFrame:
    """Daily mean per site and day over all instruments, standards and event treatments."""
    return _ext(spark, root, "daily", states, parameter, unit, year)


def first_objectives_by_key(spark: SparkSession, root: str, parameter: object) -> DataFrame:
    """As :func:`first_objectives`, keyed by the numeric site key instead of the id."""
    code = parameter_code(parameter)
    parsed = parse_records(table(spark, root, "monitor_records")).where(
        (F.col("parameter_code") == code) & F.col("poc").isNotNull()
        & (F.col("site_key").isNotNull() | F.col("site_wide").isNotNull()))
    return first_records(parsed, [*SITE_KEY_COLUMNS, "poc"])


def first_objectives(spark: SparkSession, root: str, parameter: object) -> DataFrame:
    """Each monitor's first objective record for one parameter, by file order."""
    return first_objectives_by_key(spark, root, parameter).select(
        site_id_of_key().alias("site_id"), "poc", "monitor_objective", "record_id")


def ext_objective_export(spark: SparkSession, root: str, states=None, parameter: object = 42401,
                         label: str = "SO2", unit: str = "ug/m3",
                         year: int | None = None) -> DataFrame:
    """Hourly means per site, position, hour and monitor objective.

    The objectives, one row per monitor, are stored first, so the planner knows their size
    and broadcasts them when they are small; the observations are then not shuffled.
    """
    check_unit(unit)
    obs = selected(spark, root, "hourly", parameter, states, None, unit, year=year)
    monitor = [*SITE_KEY_COLUMNS, "poc"]
    objectives = stored(first_objectives_by_key(spark, root, parameter).where(
        F.col("monitor_objective").isNotNull()).select(*monitor, "monitor_objective"), "objectives")
    joined = join_null_safe(obs.where(observations.has_site()), objectives, monitor,
                            null_safe=SITE_KEY_COLUMNS)
    return layouts.ext_objectives(joined)


def ext_poc_export(spark: SparkSession, root: str, states=None, parameter: object = 42401,
                   label: str = "SO2", unit: str = "ug/m3",
                   year: int | None = None) -> DataFrame:
    """Hourly values kept apart by instrument; repeated rows of one hour are averaged."""
    check_unit(unit)
    obs = selected(spark, root, "hourly", parameter, states, None, unit, year=year)
    return layouts.ext_pocs(obs)


EXT_COLUMNS = {
    "site": [("site_id", "site_id"), ("dateon", "dateon"), ("dateoff", "dateoff")],
    "objective": [("site_id", "site_id"), ("longitude", "Longitude"), ("latitude", "Latitude"),
                  ("dateon", "dateon"), ("monitor_objective", "Monitor Objective")],
    "poc": [("site_id", "site_id"), ("longitude", "Longitude"), ("latitude", "Latitude"),
            ("dateon", "dateon"), ("poc", "POC")],
}


def write_ext_export(df: DataFrame, path: str, label: str, kind: str = "site",
                     single_file: bool = False) -> None:
    """Write an EXT layout with its header; the value column is named ``label``."""
    files.write_ext(df, path, label, EXT_COLUMNS[kind] + [("value", label)], single_file)


def registry_factors(registry: DataFrame) -> DataFrame:
    """``parameter_code, label, k, n`` of a caller's registry: factor, or the one that its weight gives."""
    return registry.select("parameter_code", "label",
                           F.coalesce("factor", units.factor_of_weight(F.col("molecular_weight"))).alias("k"),
                           F.when(F.col("carbons") != 0, F.col("carbons")).cast("double").alias("n"))


def own_registry_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Hourly site means in ug/m3 of every parameter of the table ``own_registry``, converted with its factors.

    One pass over the readings serves all parameters; others are not exported.  Each label and
    year gets an EXT file of its own, ``{out_dir}/label=L/year=Y``; ``out_dir`` is a new
    folder unless given.  A value without a factor or known unit is null.
    """
    registry = registry_factors(table(spark, root, "own_registry"))
    obs = observations.hourly(table(spark, root, "hourly_readings")).where(observations.has_site())
    rows = obs.join(registry, "parameter_code").select(
        *SITE_KEY_COLUMNS, "parameter_code", "label",
        intervals.hourly_start(F.col("date_local"), F.col("time_local")).alias("dateon"),
        units.convert_with(F.col("value"), F.col("units_of_measure"), F.col("k"), F.col("n"), "ug/m3").alias("conv"))
    keys = ["parameter_code", "dateon", "label"]
    means = rows.dropna(subset=["dateon"]).groupBy(*SITE_KEY_COLUMNS, *keys).agg(F.avg("conv").alias("value"))
    found = stored(means.select(site_id_of_key().alias("site_id"), *keys, "value"), "own-registry")
    files.write_ext_by_label(
        found.select("*", F.year("dateon").alias("year"), intervals.hourly_end(F.col("dateon")).alias("dateoff")),
        out_dir or new_work_dir(spark, "own-registry-files"), EXT_COLUMNS["site"], by=("year",))
    return found


def region(spark: SparkSession, root: str, state: str | None, variant: str) -> DataFrame:
    lists = table(spark, root, "neighbor_lists")
    abbr = state or regions.default_state(lists, variant)
    return regions.region_codes(lists, table(spark, root, "state_codes"), abbr, variant)


def _stok_rows(spark, root, state, variant, parameter, unit, year=None):
    check_unit(unit)
    regions.check_variant(variant)
    obs = selected(spark, root, "hourly", parameter, None, None, unit, year=year)
    obs = obs.where(observations.has_site())
    return in_region(obs, region(spark, root, state, variant))


def stok_regional_export(spark: SparkSession, root: str, state: str | None = None,
                         variant: str = "extended", parameter: object = 44201,
                         unit: str = "ug/m3", year: int | None = None) -> DataFrame:
    """Hourly means per site, exact position and calendar hour in a state and its neighbours.

    ``state`` defaults to the first state listed in ``variant``.
    """
    return layouts.stok(_stok_rows(spark, root, state, variant, parameter, unit, year))


def stok_repaired_export(spark: SparkSession, root: str, state: str | None = None,
                         variant: str = "extended", parameter: object = 44201,
                         unit: str = "ug/m3", year: int | None = None) -> DataFrame:
    """The regional STOK layout with one repaired position per site."""
    return layouts.stok_repaired(_stok_rows(spark, root, state, variant, parameter, unit, year))


def moved_sites(spark: SparkSession, root: str, state: str | None = None,
                variant: str = "extended", parameter: object = 44201) -> DataFrame:
    """Sites of a STOK selection that reported more than one position."""
    rows = _stok_rows(spark, root, state, variant, parameter, "ug/m3")
    return layouts.repaired_positions(rows).where(F.col("positions") > 1)


def write_stok_export(df: DataFrame, path: str, single_file: bool = False) -> None:
    files.write_stok(df, path, single_file)


# ------------------------------------------------------------- reference SQL
# DuckDB SQL stating what the export queries return with their default
# parameters (all states and counties, SO2 labelled 'SO2', ug/m3).

def converted_rows_sql(table_name: str, measure: str, to: str = "ug/m3",
                        parameter: int = 42401) -> str:
    """Rows of one parameter with site id, codes, position, dates and converted value ``cv``."""
    from airmon.plans.profiles import (CONVERSION_CASES_SQL, REGISTRY_SQL, SITE_CODES_SQL,
                                       UNIT_CASE_SQL)
    return f"""
    SELECT t.*, {CONVERSION_CASES_SQL[to]} AS cv FROM (
        SELECT b.*, {UNIT_CASE_SQL} AS unit,
               CASE WHEN isnan({measure}) THEN NULL ELSE {measure} END AS v, reg.k, reg.n
        FROM ({SITE_CODES_SQL.format(table=table_name)}) b
        JOIN ({REGISTRY_SQL}) reg ON b.parameter_code = reg.parameter_code
        WHERE b.parameter_code = {parameter}) t
    """


_HOUR_START = ("TRY_CAST(date_local || ' ' || time_local || ':00' AS TIMESTAMP)")
_DAY_START = "TRY_CAST(date_local AS TIMESTAMP)"


def _amet_sql(table_name: str, measure: str, start: str, length_minutes: int) -> str:
    return f"""
WITH r AS ({converted_rows_sql(table_name, measure)}),
g AS (SELECT longitude, latitude, {start} AS dateon, avg(cv) AS value_ugm3
      FROM r WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND {start} IS NOT NULL
      GROUP BY longitude, latitude, {start})
SELECT longitude, latitude, dateon, dateon + INTERVAL {length_minutes} MINUTE AS dateoff,
       strftime(dateon, '%m/%d/%Y %H:%M') AS dateon_text,
       strftime(dateon + INTERVAL {length_minutes} MINUTE, '%m/%d/%Y %H:%M') AS dateoff_text,
       'SO2' AS poll, 'ug/m3' AS units, value_ugm3, 'NA' AS qa
FROM g
"""


AMET_HOURLY_EXPORT_SQL = _amet_sql("hourly_readings", "sample_measurement", _HOUR_START, 59)
AMET_DAILY_EXPORT_SQL = _amet_sql("daily_summaries", "arithmetic_mean", _DAY_START, 1439)
AMET_LEGACY_DAILY_EXPORT_SQL = _amet_sql("daily_summaries", "arithmetic_mean", _DAY_START, 59)


def _ext_site_sql(table_name: str, measure: str, start: str, length_minutes: int) -> str:
    return f"""
WITH r AS ({converted_rows_sql(table_name, measure)})
SELECT site_id, dateon, dateon + INTERVAL {length_minutes} MINUTE AS dateoff, value,
       'ug/m3' AS unit
FROM (SELECT site_id, {start} AS dateon, avg(cv) AS value FROM r
      WHERE site_id IS NOT NULL AND {start} IS NOT NULL GROUP BY site_id, {start})
"""


EXT_SITE_EXPORT_SQL = _ext_site_sql("hourly_readings", "sample_measurement", _HOUR_START, 59)
EXT_DAILY_SITE_EXPORT_SQL = _ext_site_sql("daily_summaries", "arithmetic_mean", _DAY_START, 1439)

EXT_POC_EXPORT_SQL = f"""
WITH r AS ({converted_rows_sql("hourly_readings", "sample_measurement")})
SELECT site_id, longitude, latitude, {_HOUR_START} AS dateon, poc, avg(cv) AS value
FROM r WHERE site_id IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
         AND {_HOUR_START} IS NOT NULL AND poc IS NOT NULL
GROUP BY site_id, longitude, latitude, {_HOUR_START}, poc
"""

ORDERED_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY dateon, longitude, latitude) AS row_no,
       longitude, latitude, dateon, value_ugm3
FROM ({AMET_HOURLY_EXPORT_SQL})
"""

EXT_OBJECTIVE_EXPORT_SQL = f"""
WITH r AS ({converted_rows_sql("hourly_readings", "sample_measurement")}),
f AS (SELECT site_id, poc, monitor_objective FROM (
          SELECT *, row_number() OVER (PARTITION BY site_id, poc
                                       ORDER BY file_name, line_no, record_id) AS k
          FROM ({PARSED_RECORDS_SQL})
          WHERE parameter_code = 42401 AND site_id IS NOT NULL AND poc IS NOT NULL)
      WHERE k = 1)
SELECT r.site_id, r.longitude, r.latitude, {_HOUR_START} AS dateon, f.monitor_objective,
       avg(r.cv) AS value
FROM r JOIN f ON r.site_id = f.site_id AND r.poc = f.poc
WHERE f.monitor_objective IS NOT NULL AND r.longitude IS NOT NULL AND r.latitude IS NOT NULL
      AND {_HOUR_START} IS NOT NULL
GROUP BY r.site_id, r.longitude, r.latitude, {_HOUR_START}, f.monitor_objective
"""


# The default region: the state of the first extended neighbour line and every
# state on that line, as integer FIPS codes.
_REGION_SQL = """
    WITH lines AS (SELECT line_no, trim(split_part(line, ',', 1)) AS state,
                          string_split(line, ',') AS p
                   FROM neighbor_lists WHERE variant = 'extended'),
    a AS (SELECT state FROM lines ORDER BY line_no LIMIT 1),
    members AS (SELECT trim(unnest(p)) AS abbr FROM lines WHERE state = (SELECT state FROM a)
                UNION SELECT state FROM a)
    SELECT DISTINCT TRY_CAST(trim(sc.fips) AS INTEGER) AS code
    FROM members JOIN state_codes sc ON sc.abbr = members.abbr
"""

_STOK_ROWS_SQL = f"""
    SELECT site_id, longitude, latitude, {_HOUR_START} AS dateon, cv
    FROM ({converted_rows_sql("hourly_readings", "sample_measurement", parameter=44201)})
    WHERE site_id IS NOT NULL AND state_int IN ({_REGION_SQL})
"""

STOK_REGIONAL_EXPORT_SQL = f"""
SELECT site_id, longitude, latitude, CAST(year(dateon) AS INTEGER) AS year,
       CAST(month(dateon) AS INTEGER) AS month, CAST(day(dateon) AS INTEGER) AS day,
       CAST(hour(dateon) AS INTEGER) AS hour, avg(cv) AS value
FROM ({_STOK_ROWS_SQL})
WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND dateon IS NOT NULL
GROUP BY site_id, longitude, latitude, year(dateon), month(dateon), day(dateon), hour(dateon)
"""

STOK_REPAIRED_EXPORT_SQL = f"""
WITH r AS ({_STOK_ROWS_SQL}),
pos AS (SELECT site_id, longitude, latitude FROM (
            SELECT site_id, longitude, latitude,
                   row_number() OVER (PARTITION BY site_id ORDER BY longitude DESC, latitude DESC)
                       AS k
            FROM r WHERE longitude IS NOT NULL AND latitude IS NOT NULL)
        WHERE k = 1)
SELECT r.site_id, pos.longitude, pos.latitude, CAST(year(dateon) AS INTEGER) AS year,
       CAST(month(dateon) AS INTEGER) AS month, CAST(day(dateon) AS INTEGER) AS day,
       CAST(hour(dateon) AS INTEGER) AS hour, avg(cv) AS value
FROM r JOIN pos ON r.site_id = pos.site_id
WHERE dateon IS NOT NULL
GROUP BY r.site_id, pos.longitude, pos.latitude, year(dateon), month(dateon), day(dateon),
         hour(dateon)
"""

_OWN_VALUE_SQL = "CASE WHEN isnan(sample_measurement) THEN NULL ELSE sample_measurement END"


def _own_registry_sql() -> str:
    from airmon.plans.profiles import CONVERSION_CASES_SQL, SITE_CODES_SQL, UNIT_CASE_SQL
    return f"""
WITH reg AS (SELECT parameter_code, label, nullif(carbons, 0) AS n,
                    coalesce(factor, 1.18535::DOUBLE * molecular_weight / 28.9652::DOUBLE) AS k FROM own_registry),
r AS (SELECT b.site_id, b.parameter_code, reg.label, {_HOUR_START} AS dateon, {UNIT_CASE_SQL} AS unit,
             {_OWN_VALUE_SQL} AS v, reg.k, reg.n
      FROM ({SITE_CODES_SQL.format(table="hourly_readings")}) b JOIN reg USING (parameter_code)
      WHERE b.site_id IS NOT NULL)
SELECT site_id, parameter_code, dateon, label, avg({CONVERSION_CASES_SQL["ug/m3"]}) AS value
FROM r WHERE dateon IS NOT NULL GROUP BY site_id, parameter_code, dateon, label
"""


OWN_REGISTRY_EXPORT_SQL = _own_registry_sql()
