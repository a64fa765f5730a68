"""Statistics over the observations: annual means, exceedances, sketches,
collocated-instrument calibration, offsets, rolling means and reconciliation.

All of them aggregate with built-in functions that combine partially on each
task (``avg``, ``count``, ``max(struct)``, ``regr_*``, ``percentile_approx``,
``approx_count_distinct``), so a heavy site is pre-aggregated before any shuffle
and never has to fit in one task.  Windows run only over already aggregated
rows (one per site, or per site and parameter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airmon.functions import intervals, units
from airmon.functions.codes import SITE_KEY_COLUMNS, parameter_code, site_id_of_key
from airmon.operators.joins import join_null_safe
from airmon.operators.selection import in_region
from airmon.sources import observations, regions
from airmon.tables import table


def _converted(spark: SparkSession, root: str, averaging: str, parameter=None,
               to: str = "ug/m3") -> DataFrame:
    """Typed rows with a site id and ``conv``, the value in ``to`` (null where undefined)."""
    raw = table(spark, root, "hourly_readings" if averaging == "hourly" else "daily_summaries")
    if parameter is not None:
        raw = raw.where(F.col("parameter_code") == parameter_code(parameter))
    obs = observations.of(raw, averaging).where(observations.has_site())
    return obs.withColumn("conv", units.convert(F.col("value"), F.col("units_of_measure"),
                                                F.col("parameter_code"), to))


def site_annual_mean(spark: SparkSession, root: str) -> DataFrame:
    """Annual mean in ug/m3 per site and parameter over all daily rows and instruments."""
    obs = _converted(spark, root, "daily").withColumn(
        "year", F.year(intervals.local_date(F.col("date_local"))))
    keys = ["parameter_code", "year"]
    g = obs.dropna(subset=keys).groupBy(*SITE_KEY_COLUMNS, *keys).agg(
        F.avg("conv").alias("annual_mean"),
        F.countDistinct(F.when(F.col("conv").isNotNull(), F.col("date_local")))
        .cast("int").alias("n_days"))
    return g.select(site_id_of_key().alias("site_id"), *keys, "annual_mean", "n_days")


def top_sites_by_annual_mean(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` sites with the highest annual mean per parameter and year."""
    means = site_annual_mean(spark, root).where(F.col("annual_mean").isNotNull())
    w = Window.partitionBy("parameter_code", "year").orderBy(F.desc("annual_mean"), "site_id")
    return (means.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("parameter_code", "year", "rank", "site_id", "annual_mean"))


def threshold_exceedance_hours(spark: SparkSession, root: str, parameter: object = 42401,
                               threshold: float = 200.0) -> DataFrame:
    """Per site and day, the hours whose site-wide value in ug/m3 exceeded ``threshold``."""
    obs = _converted(spark, root, "hourly", parameter)
    hours = obs.groupBy(*SITE_KEY_COLUMNS, "date_local", "time_local") \
        .agg(F.avg("conv").alias("v")).where(F.col("v").isNotNull())
    days = hours.groupBy(*SITE_KEY_COLUMNS, "date_local").agg(
        F.count(F.when(F.col("v") > F.lit(float(threshold)), F.lit(1))).cast("int").alias("exceed_hours"),
        F.max("v").alias("max_value"))
    return days.select(site_id_of_key().alias("site_id"), "date_local", "exceed_hours", "max_value")


def approx_distinct_sites_by_state(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct sites and monitors per state."""
    obs = observations.hourly(table(spark, root, "hourly_readings")).where(observations.has_site())
    return obs.groupBy(F.col("state_int").alias("state_code")).agg(
        F.approx_count_distinct("site_id", rsd).alias("sites"),
        F.approx_count_distinct(F.struct("site_id", "parameter_code", "poc"), rsd).alias("monitors"))


QUANTILES = (0.5, 0.9, 0.98)


def approx_value_quantiles(spark: SparkSession, root: str, quantiles=QUANTILES,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of hourly values in ug/m3 per parameter, with the exact count.

    ``percentile_approx`` keeps a mergeable sketch per task; its rank error is at
    most ``n / accuracy``.
    """
    obs = table(spark, root, "hourly_readings").select(
        "parameter_code", units.convert(F.col("sample_measurement"), F.col("units_of_measure"),
                                        F.col("parameter_code"), "ug/m3").alias("conv")) \
        .where(F.col("conv").isNotNull())
    qs = [float(q) for q in quantiles]
    g = obs.groupBy("parameter_code").agg(
        F.percentile_approx("conv", qs, accuracy).alias("_values"), F.count(F.lit(1)).alias("n"))
    return g.select("parameter_code", "n", F.posexplode("_values").alias("_i", "value")).select(
        "parameter_code", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
        "value", "n")


def approx_top_sites_by_rows(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Sites holding at least ``min_share`` of the hourly rows, to plan for skew.

    The per-site counts are exact (a grouped count is as cheap as a sketch here);
    the total comes from the per-site table, one row per site.
    """
    obs = observations.hourly(table(spark, root, "hourly_readings")).where(observations.has_site())
    per_site = obs.groupBy(*SITE_KEY_COLUMNS).agg(F.count(F.lit(1)).alias("rows")) \
        .select(site_id_of_key().alias("site_id"), "rows")
    total = per_site.agg(F.sum("rows").alias("total"))  # a single row
    return (per_site.crossJoin(F.broadcast(total)).select("site_id", "rows", (F.col("rows") / F.col("total")).alias("share"))
            .where(F.col("share") >= F.lit(float(min_share))))


def _poc_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per site (by key), parameter and hour: POC 1 and POC 2 values and POC 1 row count."""
    obs = _converted(spark, root, "hourly").where(F.col("poc").isin(1, 2))
    return obs.groupBy(*SITE_KEY_COLUMNS, "parameter_code", "date_local", "time_local").agg(
        F.avg(F.when(F.col("poc") == 1, F.col("conv"))).alias("x"),
        F.avg(F.when(F.col("poc") == 2, F.col("conv"))).alias("y"),
        F.count(F.when(F.col("poc") == 1, F.lit(1))).alias("poc1_rows"))


def _calibration(pairs: DataFrame) -> DataFrame:
    p = pairs.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    g = p.groupBy(*SITE_KEY_COLUMNS, "parameter_code").agg(
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"), F.count(F.lit(1)).alias("n_pairs"),
        F.min("x").alias("_xmin"), F.max("x").alias("_xmax"))
    return g.where((F.col("n_pairs") >= 3) & (F.col("_xmin") != F.col("_xmax"))).select(
        site_id_of_key().alias("site_id"), "parameter_code", "slope", "intercept", "r2", "n_pairs")


def poc_pair_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line POC 2 = intercept + slope * POC 1 per site and parameter."""
    return _calibration(_poc_hours(spark, root))


def fill_missing_from_collocated(spark: SparkSession, root: str) -> DataFrame:
    """Estimates of missing POC 1 hours from POC 2 through each site's calibration line."""
    hours = _poc_hours(spark, root)
    line = _calibration(hours)
    gaps = hours.where((F.col("poc1_rows") > 0) & F.col("x").isNull() & F.col("y").isNotNull()) \
        .withColumn("site_id", site_id_of_key())
    est = F.when(F.col("slope") != 0, (F.col("y") - F.col("intercept")) / F.col("slope"))
    return gaps.join(line, ["site_id", "parameter_code"]).select(
        "site_id", "parameter_code", "date_local", "time_local",
        F.col("y").alias("poc2_value"), est.alias("estimate"))


def gmt_offset_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose GMT minus local offset differs from their site's usual offset."""
    raw = table(spark, root, "hourly_readings")
    obs = observations.hourly(raw, "date_gmt", "time_gmt").where(observations.has_site())
    local = intervals.hourly_start(F.col("date_local"), F.col("time_local"))
    gmt = intervals.hourly_start(F.col("date_gmt"), F.col("time_gmt"))
    offsets = obs.select(*SITE_KEY_COLUMNS, intervals.hours_between(local, gmt).alias("offset_hours")) \
        .where(F.col("offset_hours").isNotNull()).groupBy(*SITE_KEY_COLUMNS, "offset_hours") \
        .agg(F.count(F.lit(1)).alias("rows"))
    usual = offsets.groupBy(*SITE_KEY_COLUMNS).agg(
        F.max(F.struct("rows", (-F.col("offset_hours")).alias("neg"))).alias("_u")) \
        .select(*SITE_KEY_COLUMNS, (-F.col("_u.neg")).alias("usual_offset"))
    return join_null_safe(offsets, usual, SITE_KEY_COLUMNS) \
        .where(F.col("offset_hours") != F.col("usual_offset")) \
        .select(site_id_of_key().alias("site_id"), "offset_hours", "usual_offset", "rows")


def rolling_mean_hours(spark: SparkSession, root: str, window: int = 8, minimum: int = 6,
                       parameter: object = 44201) -> DataFrame:
    """Trailing ``window``-hour mean per monitor with at least ``minimum`` hours of data.

    A monitor's history is cut into blocks of 31 days (or of the window, if longer),
    each averaged on its own, so no task orders a whole history.  Only the hours
    at a block's end are copied, into the next block, whose first windows reach back to them.
    """
    if window < 1 or minimum < 0:
        raise ValueError("window must be at least 1 hour and minimum not negative")
    obs = _converted(spark, root, "hourly", parameter).withColumn(
        "dateon", intervals.hourly_start(F.col("date_local"), F.col("time_local")))
    monitor = [*SITE_KEY_COLUMNS, "poc"]
    reach = (window - 1) * 60
    block = max(31 * 24 * 60, reach)
    hours = obs.dropna(subset=["poc", "dateon"]).groupBy(*monitor, "dateon").agg(F.avg("conv").alias("hv")) \
        .withColumn("_minute", intervals.clock_minutes(F.col("dateon")))
    at_end = F.col("hv").isNotNull() & (F.pmod(F.col("_minute"), F.lit(block)) >= block - reach)
    blocks = hours.select("*", F.explode(F.when(at_end, F.array(F.lit(0), F.lit(1)))
                                         .otherwise(F.array(F.lit(0)))).alias("_ahead")) \
        .withColumn("_block", F.floor(F.col("_minute") / block) + F.col("_ahead"))
    trailing = Window.partitionBy(*monitor, "_block").orderBy("_minute").rangeBetween(-reach, 0)
    n = F.col("_n")
    return blocks.select("*", F.count("hv").over(trailing).alias("_n"), F.avg("hv").over(trailing).alias("_mean")) \
        .where(F.col("_ahead") == 0).select(
            site_id_of_key().alias("site_id"), "poc", "dateon", n.cast("int").alias("window_hours"),
            F.when(n >= minimum, F.col("_mean")).alias("rolling_mean"))


def hourly_daily_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each one-hour-based daily summary beside the mean of that monitor-day's hourly rows."""
    daily = observations.daily(table(spark, root, "daily_summaries"), "sample_duration",
                               "pollutant_standard", "event_type") \
        .where((F.col("sample_duration") == "1 HOUR") & observations.has_site())
    keys = [*SITE_KEY_COLUMNS, "parameter_code", "poc", "date_local", "units_of_measure"]
    hourly = observations.hourly(table(spark, root, "hourly_readings")) \
        .where(observations.has_site()).groupBy(*keys).agg(
            F.avg("value").alias("hourly_mean"), F.count(F.lit(1)).alias("hourly_rows"))
    joined = join_null_safe(daily.select(*keys, "pollutant_standard", "event_type",
                                         F.col("value").alias("daily_mean")),
                            hourly, keys, "left", null_safe=SITE_KEY_COLUMNS)
    return joined.select(
        site_id_of_key().alias("site_id"), "parameter_code", "poc", "date_local", "pollutant_standard", "event_type",
        "daily_mean", "hourly_mean", F.coalesce(F.col("hourly_rows"), F.lit(0)).alias("hourly_rows"),
        (F.col("hourly_mean") - F.col("daily_mean")).alias("difference"))


def collocated_poc_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per site, parameter and hour with two or more instruments: how far they disagree."""
    obs = _converted(spark, root, "hourly")
    hour = [*SITE_KEY_COLUMNS, "parameter_code", "date_local", "time_local"]
    per_poc = obs.groupBy(*hour, "poc").agg(F.avg("conv").alias("v")).where(F.col("v").isNotNull())
    g = per_poc.groupBy(*hour).agg(
        F.count(F.lit(1)).cast("int").alias("n_poc"), F.min("v").alias("min_value"),
        F.max("v").alias("max_value"))
    return g.where(F.col("n_poc") >= 2).select(
        site_id_of_key().alias("site_id"), "parameter_code", "date_local", "time_local", "n_poc",
        "min_value", "max_value", (F.col("max_value") - F.col("min_value")).alias("spread"))


def hourly_to_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily means of hourly readings per monitor and unit, without unit conversion."""
    obs = observations.hourly(table(spark, root, "hourly_readings")).where(
        observations.has_site()).withColumn("unit", units.normalize_unit(F.col("units_of_measure")))
    day = [*SITE_KEY_COLUMNS, "parameter_code", "poc", "date_local", "unit"]
    g = obs.groupBy(*day).agg(
        F.avg("value").alias("mean_value"),
        F.countDistinct(F.when(F.col("value").isNotNull(), F.col("time_local"))).cast("int").alias("n_hours"),
        F.count(F.lit(1)).alias("n_rows"))
    return g.select(site_id_of_key().alias("site_id"), *day[2:], "mean_value", "n_hours", "n_rows")


def monthly_data_capture(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's hours with a valid value, per monitor.

    Both aggregations group on the numeric site key; the id text is printed
    once per result row.
    """
    obs = observations.hourly(table(spark, root, "hourly_readings")).where(observations.has_site())
    d = intervals.local_date(F.col("date_local"))
    monitor = [*SITE_KEY_COLUMNS, "parameter_code", "poc"]
    hours = obs.select(*monitor, "date_local", "time_local",
                       F.year(d).alias("year"), F.month(d).alias("month"),
                       F.col("value").isNotNull().cast("int").alias("valid")) \
        .dropna(subset=["parameter_code", "poc", "year", "month"]) \
        .groupBy(*monitor, "year", "month", "date_local", "time_local") \
        .agg(F.max("valid").alias("valid"))
    g = hours.groupBy(*monitor, "year", "month").agg(
        F.sum("valid").cast("int").alias("hours_reported"))
    in_month = (F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1)))) * 24).cast("int")
    return g.select(site_id_of_key().alias("site_id"), "parameter_code", "poc", "year", "month",
                    "hours_reported", in_month.alias("hours_in_month"),
                    (F.col("hours_reported") / in_month).alias("capture"))


def neighbor_region_daily_means(spark: SparkSession, root: str, state: str | None = None,
                                variant: str = "extended", parameter: object = 88101) -> DataFrame:
    """Daily mean in ug/m3 per state over a state and its neighbours.

    ``state`` defaults to the first state listed in ``variant``.
    """
    lists = table(spark, root, "neighbor_lists")
    abbr = state or regions.default_state(lists, variant)
    region = regions.region_codes(lists, table(spark, root, "state_codes"), abbr, variant)
    raw = table(spark, root, "daily_summaries").where(
        F.col("parameter_code") == parameter_code(parameter))
    obs = observations.daily(in_region(raw, region))
    obs = obs.withColumn("conv", units.convert(F.col("value"), F.col("units_of_measure"),
                                               F.col("parameter_code"), "ug/m3"))
    keys = ["state_int", "date_local"]
    return obs.dropna(subset=keys).groupBy(*keys).agg(
        F.avg("conv").alias("mean_value"),
        F.countDistinct(F.when(F.col("conv").isNotNull(), F.col("site_id"))).cast("int").alias("n_sites")) \
        .select(F.col("state_int").alias("state_code"), "date_local", "mean_value", "n_sites")


# ------------------------------------------------------------- reference SQL
# DuckDB SQL stating what the queries above return (tables as views by name).

def _site_annual_mean_sql() -> str:
    from airmon.plans.profiles import (CONVERSION_CASES_SQL, REGISTRY_SQL, SITE_CODES_SQL,
                                       UNIT_CASE_SQL)
    return f"""
WITH b AS ({SITE_CODES_SQL.format(table="daily_summaries")}),
r AS (SELECT site_id, parameter_code, date_local,
             {UNIT_CASE_SQL} AS unit,
             CASE WHEN isnan(arithmetic_mean) THEN NULL ELSE arithmetic_mean END AS v,
             reg.k, reg.n, reg.name IS NOT NULL AS registered
      FROM b LEFT JOIN ({REGISTRY_SQL}) reg USING (parameter_code) WHERE site_id IS NOT NULL),
c AS (SELECT site_id, parameter_code, date_local,
             CASE WHEN registered THEN {CONVERSION_CASES_SQL["ug/m3"]} END AS cv FROM r)
SELECT site_id, parameter_code, CAST(year(TRY_CAST(date_local AS DATE)) AS INTEGER) AS year,
       avg(cv) AS annual_mean,
       CAST(count(DISTINCT CASE WHEN cv IS NOT NULL THEN date_local END) AS INTEGER) AS n_days
FROM c WHERE TRY_CAST(date_local AS DATE) IS NOT NULL
GROUP BY site_id, parameter_code, year(TRY_CAST(date_local AS DATE))
"""


SITE_ANNUAL_MEAN_SQL = _site_annual_mean_sql()


def _rollup_sql() -> str:
    from airmon.plans.profiles import SITE_CODES_SQL, UNIT_CASE_SQL
    return f"""
WITH b AS ({SITE_CODES_SQL.format(table="hourly_readings")}),
r AS (SELECT site_id, parameter_code, poc, date_local, time_local, {UNIT_CASE_SQL} AS unit,
             CASE WHEN isnan(sample_measurement) THEN NULL ELSE sample_measurement END AS v
      FROM b WHERE site_id IS NOT NULL)
SELECT site_id, parameter_code, poc, date_local, unit, avg(v) AS mean_value,
       CAST(count(DISTINCT CASE WHEN v IS NOT NULL THEN time_local END) AS INTEGER) AS n_hours,
       count(*) AS n_rows
FROM r WHERE parameter_code IS NOT NULL AND poc IS NOT NULL AND date_local IS NOT NULL
GROUP BY site_id, parameter_code, poc, date_local, unit
"""


HOURLY_TO_DAILY_ROLLUP_SQL = _rollup_sql()


def _threshold_sql() -> str:
    from airmon.plans.exports import converted_rows_sql
    return f"""
WITH r AS ({converted_rows_sql("hourly_readings", "sample_measurement")}),
h AS (SELECT site_id, date_local, time_local, avg(cv) AS v FROM r
      WHERE site_id IS NOT NULL GROUP BY site_id, date_local, time_local)
SELECT site_id, date_local, CAST(count(CASE WHEN v > 200.0 THEN 1 END) AS INTEGER) AS exceed_hours,
       max(v) AS max_value
FROM h WHERE v IS NOT NULL GROUP BY site_id, date_local
"""


THRESHOLD_EXCEEDANCE_HOURS_SQL = _threshold_sql()


def _capture_sql() -> str:
    from airmon.plans.profiles import SITE_CODES_SQL
    return f"""
WITH r AS (SELECT site_id, parameter_code, poc, date_local, time_local,
                  CAST(year(TRY_CAST(date_local AS DATE)) AS INTEGER) AS year,
                  CAST(month(TRY_CAST(date_local AS DATE)) AS INTEGER) AS month,
                  sample_measurement IS NOT NULL AND NOT isnan(sample_measurement) AS valid
           FROM ({SITE_CODES_SQL.format(table="hourly_readings")}) WHERE site_id IS NOT NULL),
g AS (SELECT site_id, parameter_code, poc, year, month,
             CAST(count(DISTINCT CASE WHEN valid THEN date_local || ' ' || time_local END)
                  AS INTEGER) AS hours_reported
      FROM r WHERE parameter_code IS NOT NULL AND poc IS NOT NULL AND year IS NOT NULL
      GROUP BY site_id, parameter_code, poc, year, month)
SELECT *, CAST(day(last_day(make_date(year, month, 1))) * 24 AS INTEGER) AS hours_in_month,
       hours_reported / (day(last_day(make_date(year, month, 1))) * 24) AS capture
FROM g
"""


MONTHLY_DATA_CAPTURE_SQL = _capture_sql()


def _all_converted_sql() -> str:
    """Hourly rows of every parameter with site id and ``cv``, the value in ug/m3."""
    from airmon.plans.profiles import (CONVERSION_CASES_SQL, REGISTRY_SQL, SITE_CODES_SQL,
                                       UNIT_CASE_SQL)
    return f"""
    SELECT t.*, CASE WHEN registered THEN {CONVERSION_CASES_SQL["ug/m3"]} END AS cv FROM (
        SELECT b.*, {UNIT_CASE_SQL} AS unit,
               CASE WHEN isnan(sample_measurement) THEN NULL ELSE sample_measurement END AS v,
               reg.k, reg.n, reg.name IS NOT NULL AS registered
        FROM ({SITE_CODES_SQL.format(table="hourly_readings")}) b
        LEFT JOIN ({REGISTRY_SQL}) reg ON b.parameter_code = reg.parameter_code
        WHERE b.site_id IS NOT NULL) t
    """


COLLOCATED_POC_SPREAD_SQL = f"""
WITH p AS (SELECT site_id, parameter_code, date_local, time_local, poc, avg(cv) AS v
           FROM ({_all_converted_sql()})
           GROUP BY site_id, parameter_code, date_local, time_local, poc)
SELECT site_id, parameter_code, date_local, time_local, CAST(count(*) AS INTEGER) AS n_poc,
       min(v) AS min_value, max(v) AS max_value, max(v) - min(v) AS spread
FROM p WHERE v IS NOT NULL
GROUP BY site_id, parameter_code, date_local, time_local HAVING count(*) >= 2
"""


def _gmt_sql() -> str:
    from airmon.plans.profiles import HOUR_START_SQL, SITE_CODES_SQL
    gmt = HOUR_START_SQL.replace("date_local", "date_gmt").replace("time_local", "time_gmt")
    return f"""
WITH o AS (SELECT site_id, CAST(date_diff('hour', {HOUR_START_SQL}, {gmt}) AS INTEGER) AS offset_hours
           FROM ({SITE_CODES_SQL.format(table="hourly_readings")}) WHERE site_id IS NOT NULL),
c AS (SELECT site_id, offset_hours, count(*) AS rows FROM o WHERE offset_hours IS NOT NULL
      GROUP BY site_id, offset_hours),
u AS (SELECT site_id, offset_hours AS usual_offset FROM (
          SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY rows DESC, offset_hours) AS k
          FROM c) WHERE k = 1)
SELECT c.site_id, c.offset_hours, u.usual_offset, c.rows
FROM c JOIN u ON c.site_id = u.site_id WHERE c.offset_hours <> u.usual_offset
"""


GMT_OFFSET_CONSISTENCY_SQL = _gmt_sql()



TOP_SITES_BY_ANNUAL_MEAN_SQL = f"""
SELECT parameter_code, year, rank, site_id, annual_mean FROM (
    SELECT parameter_code, year, site_id, annual_mean,
           CAST(row_number() OVER (PARTITION BY parameter_code, year
                                   ORDER BY annual_mean DESC, site_id) AS INTEGER) AS rank
    FROM ({SITE_ANNUAL_MEAN_SQL}) WHERE annual_mean IS NOT NULL)
WHERE rank <= 10
"""


def _reconciliation_sql() -> str:
    from airmon.plans.profiles import SITE_CODES_SQL
    return f"""
WITH d AS (SELECT * FROM ({SITE_CODES_SQL.format(table="daily_summaries")})
           WHERE sample_duration = '1 HOUR' AND site_id IS NOT NULL),
h AS (SELECT site_id, parameter_code, poc, date_local, units_of_measure,
             avg(CASE WHEN isnan(sample_measurement) THEN NULL ELSE sample_measurement END)
                 AS hourly_mean,
             count(*) AS hourly_rows
      FROM ({SITE_CODES_SQL.format(table="hourly_readings")}) WHERE site_id IS NOT NULL
      GROUP BY site_id, parameter_code, poc, date_local, units_of_measure)
SELECT d.site_id, d.parameter_code, d.poc, d.date_local, d.pollutant_standard, d.event_type,
       CASE WHEN isnan(d.arithmetic_mean) THEN NULL ELSE d.arithmetic_mean END AS daily_mean,
       h.hourly_mean, coalesce(h.hourly_rows, 0) AS hourly_rows,
       h.hourly_mean - CASE WHEN isnan(d.arithmetic_mean) THEN NULL ELSE d.arithmetic_mean END
           AS difference
FROM d LEFT JOIN h ON d.site_id = h.site_id AND d.parameter_code = h.parameter_code
    AND d.poc = h.poc AND d.date_local = h.date_local AND d.units_of_measure = h.units_of_measure
"""


HOURLY_DAILY_RECONCILIATION_SQL = _reconciliation_sql()


def _daily_converted_sql(parameter: int) -> str:
    """Daily rows of one parameter with integer codes, site id and ``cv`` in ug/m3."""
    from airmon.plans.profiles import (CONVERSION_CASES_SQL, REGISTRY_SQL, SITE_CODES_SQL,
                                       UNIT_CASE_SQL)
    return f"""
    SELECT t.*, CASE WHEN registered THEN {CONVERSION_CASES_SQL["ug/m3"]} END AS cv FROM (
        SELECT b.*, {UNIT_CASE_SQL} AS unit,
               CASE WHEN isnan(arithmetic_mean) THEN NULL ELSE arithmetic_mean END AS v,
               reg.k, reg.n, reg.name IS NOT NULL AS registered
        FROM ({SITE_CODES_SQL.format(table="daily_summaries")}) b
        LEFT JOIN ({REGISTRY_SQL}) reg ON b.parameter_code = reg.parameter_code
        WHERE b.parameter_code = {parameter}) t
    """


def _rolling_sql() -> str:
    from airmon.plans.profiles import HOUR_START_SQL
    return f"""
WITH r AS (SELECT site_id, poc, {HOUR_START_SQL} AS dateon, cv
           FROM ({_all_converted_sql()}) WHERE parameter_code = 44201),
h AS (SELECT site_id, poc, dateon, avg(cv) AS hv FROM r
      WHERE poc IS NOT NULL AND dateon IS NOT NULL GROUP BY site_id, poc, dateon),
w AS (SELECT site_id, poc, dateon,
             count(hv) OVER k AS n, sum(hv) OVER k AS s
      FROM h
      WINDOW k AS (PARTITION BY site_id, poc ORDER BY dateon
                   RANGE BETWEEN INTERVAL 7 HOUR PRECEDING AND CURRENT ROW))
SELECT site_id, poc, dateon, CAST(n AS INTEGER) AS window_hours,
       CASE WHEN n >= 6 THEN s / n END AS rolling_mean
FROM w
"""


ROLLING_MEAN_HOURS_SQL = _rolling_sql()

_POC_HOURS_SQL = f"""
    SELECT site_id, parameter_code, date_local, time_local,
           avg(CASE WHEN poc = 1 THEN cv END) AS x, avg(CASE WHEN poc = 2 THEN cv END) AS y,
           count(CASE WHEN poc = 1 THEN 1 END) AS poc1_rows
    FROM ({_all_converted_sql()}) WHERE poc IN (1, 2)
    GROUP BY site_id, parameter_code, date_local, time_local
"""

_CALIBRATION_SQL = f"""
    SELECT site_id, parameter_code, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           regr_r2(y, x) AS r2, count(*) AS n_pairs
    FROM ({_POC_HOURS_SQL}) WHERE x IS NOT NULL AND y IS NOT NULL
    GROUP BY site_id, parameter_code HAVING count(*) >= 3 AND min(x) <> max(x)
"""

POC_PAIR_CALIBRATION_SQL = _CALIBRATION_SQL

FILL_MISSING_FROM_COLLOCATED_SQL = f"""
SELECT h.site_id, h.parameter_code, h.date_local, h.time_local, h.y AS poc2_value,
       CASE WHEN c.slope <> 0 THEN (h.y - c.intercept) / c.slope END AS estimate
FROM ({_POC_HOURS_SQL}) h
JOIN ({_CALIBRATION_SQL}) c ON h.site_id = c.site_id AND h.parameter_code = c.parameter_code
WHERE h.poc1_rows > 0 AND h.x IS NULL AND h.y IS NOT NULL
"""


def _region_daily_sql() -> str:
    from airmon.plans.regions import _region_codes_sql
    return f"""
WITH r AS ({_daily_converted_sql(88101)})
SELECT state_int AS state_code, date_local, avg(cv) AS mean_value,
       CAST(count(DISTINCT CASE WHEN cv IS NOT NULL THEN site_id END) AS INTEGER) AS n_sites
FROM r WHERE state_int IN ({_region_codes_sql("extended")}) AND date_local IS NOT NULL
GROUP BY state_int, date_local
"""


NEIGHBOR_REGION_DAILY_MEANS_SQL = _region_daily_sql()
