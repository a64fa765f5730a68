"""Catalogue, export requests, incremental loading and the batch export.

The group catalogue maps pollutant groups to the tokens that name yearly
archives, ``{averaging}_{token}_{year}.zip``.  Export requests are validated
before any observation is read; valid ones run together in one job that scans
each observation table once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airmon.functions import intervals, units
from airmon.functions.codes import SITE_KEY_COLUMNS, site_id_of_key
from airmon.operators.joins import join_null_safe
from airmon.sinks.files import EXACT_TEXT
from airmon.sources import loads, monitors, observations, regions
from airmon.tables import new_work_dir, table

# Pollutant groups and the token each group's archives are named by.
GROUP_TOKENS: dict[str, str] = {
    "CO": "42101",
    "NOX": "42603",
    "NO2": "42602",
    "O3": "44201",
    "PM25_FRM": "88101",
    "PM25_NONFRM": "88502",
    "PM10": "81102",
    "SO2": "42401",
    "VOCS": "VOCS",
    "SPEC": "SPEC",
    "HAPS": "HAPS",
    "LEAD": "LEAD",
    "NONOXNOY": "NONOxNOy",
}

AVERAGING = ("hourly", "daily")
LAYOUTS = ("amet", "amet_legacy", "ext", "ext_objective", "ext_poc", "stok")
ARCHIVE_PATTERN = r"^(hourly|daily)_(.+)_([0-9]{4})\.zip$"


def tokens_for(group: str) -> list[str]:
    """Tokens of a group, matched case-insensitively; 'ALL' gives every group."""
    g = group.upper()
    if g == "ALL":
        return sorted(set(GROUP_TOKENS.values()))
    if g not in GROUP_TOKENS:
        raise ValueError(f"unknown pollutant group {group!r}")
    return [GROUP_TOKENS[g]]


def archive_name(averaging: str, token: str, year: int) -> str:
    return f"{averaging}_{token}_{year}.zip"


def group_token(group: Column) -> Column:
    items = []
    for k, v in GROUP_TOKENS.items():
        items += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*items), F.upper(group))


def archive_parts(archive: Column) -> list[Column]:
    return [F.regexp_extract(archive, ARCHIVE_PATTERN, 1).alias("averaging"),
            F.regexp_extract(archive, ARCHIVE_PATTERN, 2).alias("token"),
            F.regexp_extract(archive, ARCHIVE_PATTERN, 3).try_cast("int").alias("year")]


def scan_by_catalog(spark: SparkSession, root: str, group: str = "ALL", year: int | None = None,
                    averaging: str = "hourly") -> DataFrame:
    """Stored observations of a group, year and averaging period, chosen by archive name.

    With a year the archive names are known in advance and the ``IN`` filter
    reaches the Parquet scan; without one every year of the group is read.
    """
    if averaging not in AVERAGING:
        raise ValueError(f"averaging must be one of {AVERAGING}, not {averaging!r}")
    tokens = tokens_for(group)
    raw = table(spark, root, "hourly_readings" if averaging == "hourly" else "daily_summaries")
    if year is not None:
        raw = raw.where(F.col("archive").isin([archive_name(averaging, t, int(year)) for t in tokens]))
    else:
        raw = raw.where(F.col("archive").startswith(averaging + "_")
                        & F.regexp_extract("archive", ARCHIVE_PATTERN, 2).isin(tokens)
                        & (F.regexp_extract("archive", ARCHIVE_PATTERN, 1) == averaging))
    return observations.typed(observations.of(raw, averaging), "archive")


# ---------------------------------------------------------------- export requests

def _bad_codes(codes: Column) -> Column:
    return F.coalesce(F.exists(codes, lambda x: x.isNull() | ~x.rlike(r"^[0-9]{1,3}$")), F.lit(False))


def validation_status(requests: DataFrame, state_codes: DataFrame) -> DataFrame:
    """``status`` of each request: the first problem found, or 'ok'."""
    abbrs = F.broadcast(state_codes.select(F.col("abbr").alias("_abbr")).distinct())
    r = requests.join(abbrs, requests.near_state == abbrs._abbr, "left")
    code = F.trim(F.col("parameter_code"))
    registered = F.coalesce(code.rlike(r"^[0-9]+$") & units.registered(code.try_cast("int")), F.lit(False))
    status = (F.when(group_token(F.col("group_name")).isNull(), "unknown group")
              .when(~registered, "unregistered parameter")
              .when(~F.coalesce(F.col("averaging").isin(list(AVERAGING)), F.lit(False)), "bad averaging")
              .when(F.col("target_unit").isNotNull() & ~F.col("target_unit").isin(list(units.TARGET_UNITS)),
                    "bad target unit")
              .when(~F.coalesce(F.col("layout").isin(list(LAYOUTS)), F.lit(False)), "bad layout")
              .when(_bad_codes(F.col("states")), "bad state")
              .when(_bad_codes(F.col("counties")), "bad county")
              .when((F.col("layout") == "stok") & F.col("_abbr").isNull(), "no region")
              .otherwise("ok"))
    return r.withColumn("status", status).drop("_abbr")


def export_request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Each export request checked before any data is read: first problem or 'ok'."""
    return validation_status(table(spark, root, "export_requests"),
                             table(spark, root, "state_codes")).select("request_id", "status")


def catalog_missing_archives(spark: SparkSession, root: str) -> DataFrame:
    """Requests of a known group whose archive is absent from the landing listing."""
    req = table(spark, root, "export_requests")
    token = group_token(F.col("group_name"))
    expected = req.where(token.isNotNull()).select(
        "request_id", F.concat_ws("_", F.col("averaging"), token, F.col("year").cast("string"))
        .alias("_stem"))
    expected = expected.select("request_id", F.concat(F.col("_stem"), F.lit(".zip")).alias("archive_name"))
    listing = table(spark, root, "archive_listing").select("archive_name")
    return expected.join(listing, "archive_name", "left_anti").select("request_id", "archive_name")


def ingest_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Listed archives without a successful load, with their CSV members and load attempts.

    The log is the one that :func:`airmon.plans.ingest.archive_ingest` writes.
    """
    listing = table(spark, root, "archive_listing")
    log = table(spark, root, "ingest_log")
    attempts = log.groupBy("archive_name").agg(F.count(F.lit(1)).alias("attempts"))
    pending = loads.unloaded(listing, log).join(attempts, "archive_name", "left")
    return pending.select(
        "archive_name", "averaging", "token", "year",
        F.filter("members", lambda m: m.contains("csv")).alias("csv_members"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"))


# ------------------------------------------------------------------ batch export

def _codes(arr: Column) -> Column:
    return F.when(arr.isNotNull(), F.transform(arr, lambda x: F.trim(x).try_cast("int")))


def _convert_to(value: Column, unit: Column, code: Column, target: Column) -> Column:
    out = F.when(target.isNull(), units.convert(value, unit, code, None))
    for t in units.TARGET_UNITS:
        out = out.when(target == t, units.convert(value, unit, code, t))
    return out


def _planned_requests(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests with archive name, integer codes and allowed states (region for STOK)."""
    req = validation_status(table(spark, root, "export_requests"), table(spark, root, "state_codes"))
    ok = req.where(F.col("status") == "ok").select(
        "request_id", "layout", "label", "averaging", "year", "target_unit", "near_state",
        F.trim("parameter_code").try_cast("int").alias("parameter_code"),
        F.concat(F.col("averaging"), F.lit("_"), group_token(F.col("group_name")), F.lit("_"),
                 F.col("year").cast("string"), F.lit(".zip")).alias("archive"),
        _codes(F.col("states")).alias("states_int"), _codes(F.col("counties")).alias("counties_int"),
        F.when(F.coalesce(F.col("strict_neighbors"), F.lit(False)), "strict")
        .otherwise("extended").alias("variant"))
    edges = regions.adjacency_edges(table(spark, root, "neighbor_lists"))
    st = regions.states(table(spark, root, "state_codes"))
    stok = ok.where(F.col("layout") == "stok").select("request_id", "near_state", "variant")
    members = stok.join(edges, (stok.near_state == edges.state) & (stok.variant == edges.variant), "left") \
        .select("request_id", F.coalesce(F.col("neighbor"), F.col("near_state")).alias("m")) \
        .unionByName(stok.select("request_id", F.col("near_state").alias("m")))
    region = members.join(F.broadcast(st), members.m == st.abbr).groupBy("request_id").agg(
        F.array_distinct(F.collect_list("fips_int")).alias("region"))
    return ok.join(region, "request_id", "left").withColumn(
        "allowed_states", F.when(F.col("layout") == "stok", F.coalesce("region", F.array()))
        .otherwise(F.col("states_int"))).drop("region", "states_int")


def _uses(layout: Column, names: tuple[str, ...]) -> Column:
    return layout.isin(list(names))


SITE_LAYOUTS = ("ext", "ext_objective", "ext_poc", "stok")
POSITION_LAYOUTS = ("amet", "amet_legacy", "ext_objective", "ext_poc", "stok")
GROUP_COLUMNS = ["request_id", "layout", "label", "year", "averaging", "k_site",
                 "longitude", "latitude", "dateon", "monitor_objective", "poc"]
MONITOR = [*SITE_KEY_COLUMNS, "parameter_code", "poc"]
BATCH_FOLDERS = ["layout", "label", "year", "averaging", "request_id"]
# Header names of the EXT layouts before the value column.
EXT_HEADERS = {
    "ext": ["site_id", "dateon", "dateoff"],
    "ext_objective": ["site_id", "Longitude", "Latitude", "dateon", "Monitor Objective"],
    "ext_poc": ["site_id", "Longitude", "Latitude", "dateon", "POC"],
}


def monitor_objectives(spark: SparkSession, root: str) -> DataFrame:
    """The first objective of every monitor, by numeric site key, parameter and POC."""
    parsed = monitors.parse_records(table(spark, root, "monitor_records"))
    return monitors.first_records(
        parsed.where((F.col("site_key").isNotNull() | F.col("site_wide").isNotNull())
                     & F.col("parameter_code").isNotNull() & F.col("poc").isNotNull()),
        MONITOR).where(F.col("monitor_objective").isNotNull()).select(*MONITOR, "monitor_objective")


def batch_groups(spark: SparkSession, root: str, req: DataFrame, objectives: DataFrame) -> DataFrame:
    """Averaged layout rows of every planned request, computed in one pass over each table.

    Observations meet requests in one join on (archive, parameter); each
    row then carries its request's layout, and one grouping over layout-wide
    key columns (null where a layout does not use them) averages all requests.
    """
    obs = observations.hourly(table(spark, root, "hourly_readings")).unionByName(
        observations.daily(table(spark, root, "daily_summaries")))
    rows = obs.join(req.drop("averaging"), ["archive", "parameter_code"])
    rows = rows.where(
        (F.col("allowed_states").isNull() | F.array_contains("allowed_states", F.col("state_int")))
        & (F.col("counties_int").isNull() | F.array_contains("counties_int", F.col("county_int"))))
    # One left join for every row keeps a single pass over the tables; only the
    # objective layout needs (and requires) the monitor's objective.  Sites are
    # matched on their numeric key, printed as text only after the grouping.
    rows = join_null_safe(rows, objectives, MONITOR, "left", null_safe=SITE_KEY_COLUMNS) \
        .where((F.col("layout") != "ext_objective") | F.col("monitor_objective").isNotNull()) \
        .withColumn("monitor_objective", F.when(F.col("layout") == "ext_objective",
                                                F.col("monitor_objective")))
    layout = F.col("layout")
    dateon = F.when(F.col("averaging") == "hourly",
                    intervals.hourly_start(F.col("date_local"), F.col("time_local"))) \
        .otherwise(intervals.daily_start(F.col("date_local")))
    keyed = rows.select(
        "request_id", "layout", "label", "year", "averaging",
        F.coalesce(F.col("target_unit"), units.normalize_unit(F.col("units_of_measure"))).alias("unit"),
        F.when(_uses(layout, SITE_LAYOUTS), F.col("site_key")).alias("k_site_key"),
        F.when(_uses(layout, SITE_LAYOUTS), F.col("site_wide")).alias("k_site_wide"),
        F.when(_uses(layout, POSITION_LAYOUTS), F.col("longitude")).alias("longitude"),
        F.when(_uses(layout, POSITION_LAYOUTS), F.col("latitude")).alias("latitude"),
        dateon.alias("dateon"), "monitor_objective",
        F.when(layout == "ext_poc", F.col("poc")).alias("poc"),
        _convert_to(F.col("value"), F.col("units_of_measure"), F.col("parameter_code"),
                    F.col("target_unit")).alias("conv"),
        (~_uses(layout, SITE_LAYOUTS) | F.col("site_key").isNotNull()
         | F.col("site_wide").isNotNull()).alias("_site_ok"),
        (~_uses(layout, POSITION_LAYOUTS)
         | (F.col("longitude").isNotNull() & F.col("latitude").isNotNull())).alias("_pos_ok"))
    keyed = keyed.where(F.col("_site_ok") & F.col("_pos_ok") & F.col("dateon").isNotNull())
    keys = [c for c in GROUP_COLUMNS if c != "k_site"]
    g = keyed.groupBy(*keys[:5], "k_site_key", "k_site_wide", *keys[5:]).agg(
        F.min("unit").alias("unit"), F.avg("conv").alias("value"))
    return g.select(*[site_id_of_key("k_site_key", "k_site_wide").alias(c) if c == "k_site"
                      else F.col(c) for c in GROUP_COLUMNS], "unit", "value")


def _csv_line(*columns: Column) -> Column:
    return F.to_csv(F.struct(*[c.alias(f"c{i}") for i, c in enumerate(columns)]), EXACT_TEXT)


def batch_lines(groups: DataFrame, planned: DataFrame) -> DataFrame:
    """The output files' text: ``line`` per row of ``groups`` in its request's layout.

    The EXT layouts start with a header line that names the value column by the
    request's label.  Rows are sorted as in the export of a single request.
    """
    layout, start = F.col("layout"), F.col("dateon")
    hourly = F.col("averaging") == "hourly"
    end = F.when(hourly, intervals.hourly_end(start)).otherwise(
        intervals.daily_end(start))
    amet_end = F.when(~hourly & (layout == "amet_legacy"), intervals.daily_end(start, True)).otherwise(end)
    site, value = F.col("k_site"), F.col("value")
    position = [F.col("longitude"), F.col("latitude")]
    first = intervals.iso_text(start)
    line = (F.when(layout == "ext", _csv_line(site, first, intervals.iso_text(end), value))
            .when(layout == "ext_objective",
                  _csv_line(site, *position, first, F.col("monitor_objective"), value))
            .when(layout == "ext_poc", _csv_line(site, *position, first, F.col("poc"), value))
            .when(layout == "stok", _csv_line(site, *position, *intervals.calendar_columns(start), value))
            .otherwise(_csv_line(*position, intervals.month_first_text(start),
                                 intervals.month_first_text(amet_end), F.col("label"), F.col("unit"),
                                 value, F.lit("NA"))))
    header = F.lit(None).cast("string")
    for kind, names in EXT_HEADERS.items():
        header = F.when(layout == kind, _csv_line(*[F.lit(n) for n in names], F.col("label"))).otherwise(header)
    headers = planned.select(*BATCH_FOLDERS, F.lit(0).alias("_row"), header.alias("line")) \
        .where(F.col("line").isNotNull())
    amet = layout.isin("amet", "amet_legacy")
    lines = groups.select(*BATCH_FOLDERS, F.lit(1).alias("_row"), line.alias("line"), "k_site",
                          F.when(amet, start).alias("_amet_start"), *position, "dateon",
                          "monitor_objective", "poc").unionByName(headers, allowMissingColumns=True)
    # A nullable text column would make the partitioned writer sort again and lose this order.
    folders = [F.coalesce(c, F.lit("")).alias(c) if c in ("layout", "label", "averaging") else F.col(c)
               for c in BATCH_FOLDERS]
    keys = ["_row", "k_site", "_amet_start", "longitude", "latitude", "dateon", "monitor_objective", "poc"]
    return lines.select(*folders, *keys, "line").orderBy(*BATCH_FOLDERS, *keys).select(*BATCH_FOLDERS, "line")


def export_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run every export request in one job; per request, 'done' and rows written, or why not.

    Each request gets its own folder of CSV files in its layout,
    ``{out_dir}/layout=/label=/year=/averaging=/request_id=``, whose part files, read in
    name order, form one sorted file.  ``out_dir`` must not exist yet; by default it is a new folder
    in the session's shared folder.  Each observation table is scanned once.
    """
    work_dir = new_work_dir(spark, "export-batch")

    def stored(df: DataFrame, name: str) -> DataFrame:
        # Read back, a small table is joined by its true size.  The schema is
        # stated, for a table without any row may leave no file to take it from.
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work_dir}/{name}")

    planned = stored(_planned_requests(spark, root), "requests")
    objectives = stored(monitor_objectives(spark, root), "objectives")
    groups = stored(batch_groups(spark, root, planned, objectives), "groups")
    batch_lines(groups, planned).write.partitionBy(*BATCH_FOLDERS).text(out_dir or f"{work_dir}/files")
    written = groups.groupBy("request_id").agg(F.count(F.lit(1)).alias("rows_written"))
    status = validation_status(table(spark, root, "export_requests"), table(spark, root, "state_codes"))
    return status.join(written, "request_id", "left").select(
        "request_id", F.when(F.col("status") == "ok", F.lit("done")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("status") == "ok", F.coalesce(F.col("rows_written"), F.lit(0)))
        .otherwise(F.lit(0)).cast("long").alias("rows_written"))


# ------------------------------------------------------------- reference SQL
# DuckDB SQL stating what the queries above return (tables as views by name).

# Pollutant group (upper case) to the token its archives are named by.
GROUP_TOKEN_SQL = """
    CASE upper({col}) WHEN 'CO' THEN '42101' WHEN 'NOX' THEN '42603' WHEN 'NO2' THEN '42602'
        WHEN 'O3' THEN '44201' WHEN 'PM25_FRM' THEN '88101' WHEN 'PM25_NONFRM' THEN '88502'
        WHEN 'PM10' THEN '81102' WHEN 'SO2' THEN '42401' WHEN 'VOCS' THEN 'VOCS'
        WHEN 'SPEC' THEN 'SPEC' WHEN 'HAPS' THEN 'HAPS' WHEN 'LEAD' THEN 'LEAD'
        WHEN 'NONOXNOY' THEN 'NONOxNOy' END
"""

EXPORT_REQUEST_VALIDATION_SQL = f"""
SELECT request_id, CASE
    WHEN {GROUP_TOKEN_SQL.format(col="group_name")} IS NULL THEN 'unknown group'
    WHEN NOT coalesce(regexp_full_match(trim(parameter_code), '[0-9]+')
                      AND TRY_CAST(trim(parameter_code) AS INTEGER) IN (
                          42101, 42602, 42603, 42600, 42401, 44201, 45201, 43502, 43218, 43505,
                          43509, 43503, 88101, 88501, 88502, 81102, 88305, 88320, 88307, 88321,
                          88403), false) THEN 'unregistered parameter'
    WHEN averaging IS NULL OR averaging NOT IN ('hourly', 'daily') THEN 'bad averaging'
    WHEN target_unit IS NOT NULL AND target_unit NOT IN ('ug/m3', 'ppm', 'ppb')
        THEN 'bad target unit'
    WHEN layout IS NULL OR layout NOT IN ('amet', 'amet_legacy', 'ext', 'ext_objective',
                                          'ext_poc', 'stok') THEN 'bad layout'
    WHEN coalesce(len(list_filter(states, lambda x: x IS NULL
                                  OR NOT regexp_full_match(x, '[0-9]{{1,3}}'))) > 0, false)
        THEN 'bad state'
    WHEN coalesce(len(list_filter(counties, lambda x: x IS NULL
                                  OR NOT regexp_full_match(x, '[0-9]{{1,3}}'))) > 0, false)
        THEN 'bad county'
    WHEN layout = 'stok' AND (near_state IS NULL
                              OR near_state NOT IN (SELECT abbr FROM state_codes))
        THEN 'no region'
    ELSE 'ok' END AS status
FROM export_requests
"""

CATALOG_MISSING_ARCHIVES_SQL = f"""
SELECT request_id, archive_name FROM (
    SELECT request_id, averaging || '_' || {GROUP_TOKEN_SQL.format(col="group_name")} || '_'
                       || CAST(year AS VARCHAR) || '.zip' AS archive_name
    FROM export_requests WHERE {GROUP_TOKEN_SQL.format(col="group_name")} IS NOT NULL)
WHERE archive_name NOT IN (SELECT archive_name FROM archive_listing)
"""

INGEST_INCREMENTAL_SQL = """
SELECT l.archive_name, l.averaging, l.token, l.year,
       list_filter(l.members, lambda m: contains(m, 'csv')) AS csv_members,
       (SELECT count(*) FROM ingest_log g WHERE g.archive_name = l.archive_name) AS attempts
FROM archive_listing l
WHERE l.archive_name NOT IN (SELECT archive_name FROM ingest_log WHERE status = 'ok')
"""


def _scan_by_catalog_sql() -> str:
    from airmon.plans.profiles import SITE_CODES_SQL
    return f"""
SELECT site_id, state_int AS state_code, county_int AS county_code, site_int AS site_num,
       parameter_code, parameter_name, poc, latitude, longitude,
       CASE WHEN regexp_full_match(date_local, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST(date_local AS DATE) END AS date_local,
       time_local,
       CASE WHEN isnan(sample_measurement) THEN NULL ELSE sample_measurement END AS value,
       units_of_measure AS unit, archive
FROM ({SITE_CODES_SQL.format(table="hourly_readings")})
WHERE regexp_matches(archive, '^hourly_(42101|42603|42602|44201|88101|88502|81102|42401|VOCS|SPEC|HAPS|LEAD|NONOxNOy)_[0-9]{{4}}\\.zip$')
"""


SCAN_BY_CATALOG_SQL = _scan_by_catalog_sql()
