"""Figures that air-quality standards rate: 8-hour means, design values and the daily index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airmon.functions import intervals, units
from airmon.functions.codes import SITE_KEY_COLUMNS, parameter_code, site_id_of_key
from airmon.operators.joins import join_null_safe
from airmon.plans.profiles import CONVERSION_CASES_SQL, REGISTRY_SQL, SITE_CODES_SQL, UNIT_CASE_SQL
from airmon.sources import observations
from airmon.tables import table

SITE_PARAMETER = [*SITE_KEY_COLUMNS, "parameter_code"]
#: Hours averaged together, and how many of them must have a value.
WINDOW_HOURS, LEAST_HOURS = 8, 6


def hourly_values(readings: DataFrame, to: str) -> DataFrame:
    """Mean per site, parameter and clock hour over all instruments, in unit ``to``: ``hour, value``.

    ``hour`` counts clock hours from the start of 1970.  Hours without any value are left out.
    """
    minutes = intervals.text_minutes(F.col("date_local"), F.col("time_local"))
    value = units.convert(F.col("value"), F.col("units_of_measure"), F.col("parameter_code"), to)
    rows = readings.where(observations.has_site()).select(
        *SITE_PARAMETER, F.floor(minutes / 60).alias("hour"), value.alias("value"))
    return rows.dropna(subset=["hour", "value"]).groupBy(*SITE_PARAMETER, "hour").agg(F.avg("value").alias("value"))


def date_of_hour(hour: Column) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(hour / 24).cast("int"))


def daily_statistics(hours: DataFrame) -> DataFrame:
    """Per site, parameter and ``date`` the largest hour, the mean and the largest 8-hour mean.

    They are ``max_1h, mean_24h, max_8h``, null without a value.  An 8-hour mean starts at an hour, takes it and the seven after it, needs values in six of
    them, and belongs to the date on which it starts.  The first hours may lack a value; so
    after a gap the two hours before each value are possible starts too.
    """
    series = Window.partitionBy(*SITE_PARAMETER).orderBy("hour")
    before = F.lag("hour").over(series)
    spare = WINDOW_HOURS - LEAST_HOURS
    back = F.filter(F.sequence(F.lit(0), F.lit(spare)),
                    lambda i: (i == 0) | F.col("before").isNull() | (F.col("hour") - i > F.col("before")))
    starts = hours.withColumn("before", before).withColumn("back", F.explode(back)).select(
        *SITE_PARAMETER, (F.col("hour") - F.col("back")).alias("hour"),
        F.when(F.col("back") == 0, F.col("value")).alias("value"))
    ahead = series.rangeBetween(0, WINDOW_HOURS - 1)
    means = starts.select(*SITE_PARAMETER, date_of_hour(F.col("hour")).alias("date"), "value",
                          F.when(F.count("value").over(ahead) >= LEAST_HOURS, F.avg("value").over(ahead)).alias("mean"))
    return means.groupBy(*SITE_PARAMETER, "date").agg(
        F.max("value").alias("max_1h"), F.avg("value").alias("mean_24h"), F.max("mean").alias("max_8h"))


def ozone_design_values(spark: SparkSession, root: str, parameter: object = 44201) -> DataFrame:
    """Per site and year the fourth-largest daily maximum 8-hour mean in ppm, and its mean over three years."""
    raw = table(spark, root, "hourly_readings").where(F.col("parameter_code") == parameter_code(parameter))
    days = daily_statistics(hourly_values(observations.hourly(raw), "ppm")).where("max_8h IS NOT NULL")
    # A year has 366 maxima at most.
    ranked = F.sort_array(F.collect_list("max_8h"), asc=False)
    years = days.groupBy(*SITE_KEY_COLUMNS, F.year("date").alias("year")).agg(
        F.count(F.lit(1)).cast("int").alias("n_days"), F.get(ranked, F.lit(3)).alias("fourth_highest"))
    recent = Window.partitionBy(*SITE_KEY_COLUMNS).orderBy("year").rangeBetween(-2, 0)
    return years.select(site_id_of_key().alias("site_id"), "year", "n_days", "fourth_highest",
                        F.count("fourth_highest").over(recent).cast("int").alias("years_used"),
                        F.avg("fourth_highest").over(recent).alias("design_value"))


# --------------------------------------------------------------------- daily index

def index_of(value: Column, lines: Column) -> Column:
    """The index of a concentration by a parameter's breakpoint lines, which start at 0 and join.

    Within a line it rises evenly.  Values below 0 count as 0, those from the last line's end
    on as its highest index.
    """
    last = F.element_at(lines, -1)
    line = F.element_at(F.filter(lines, lambda b: (b["conc_low"] <= value) & (value < b["conc_high"])), 1)
    rise = (line["index_high"] - line["index_low"]) / (line["conc_high"] - line["conc_low"])
    return (F.when(value < 0, F.lit(0.0)).when(value >= last["conc_high"], last["index_high"].cast("double"))
            .when(value.isNotNull(), line["index_low"] + (value - line["conc_low"]) * rise))


def aqi_daily_breakpoints(spark: SparkSession, root: str) -> DataFrame:
    """Daily index per site and parameter from the hourly and from the daily table, beside the delivered one.

    The breakpoint table names each parameter's statistic: the largest hour, the largest 8-hour
    mean or the mean of the day.
    """
    lines = table(spark, root, "aqi_breakpoints").groupBy("parameter_code", "statistic").agg(F.sort_array(
        F.collect_set(F.struct("conc_low", "conc_high", "index_low", "index_high"))).alias("lines"))
    rated = lines.select("parameter_code")
    day = [*SITE_PARAMETER, "date_local"]
    hourly = observations.hourly(table(spark, root, "hourly_readings").join(rated, "parameter_code", "left_semi"))
    daily = observations.daily(table(spark, root, "daily_summaries").join(rated, "parameter_code", "left_semi"),
                               "first_max_value", "aqi").where(observations.has_site())
    by_day = daily_statistics(hourly_values(hourly, "ug/m3")).withColumn("date_local", F.col("date").cast("string")).drop("date")

    def in_ugm3(value: Column) -> Column:
        return units.convert(value, F.col("units_of_measure"), F.col("parameter_code"), "ug/m3")

    delivered = daily.groupBy(*day).agg(F.max(in_ugm3(F.col("value"))).alias("daily_mean"),
                                        F.max(in_ugm3(F.col("first_max_value"))).alias("daily_max"), F.max("aqi").alias("aqi"))
    days = delivered.unionByName(hourly.where(observations.has_site()).select(*day).distinct(), True).groupBy(*day).agg(
        *(F.max(c).alias(c) for c in ("daily_mean", "daily_max", "aqi")))
    found = join_null_safe(days, by_day, day, "left", null_safe=SITE_KEY_COLUMNS).join(lines, "parameter_code")
    statistic = F.col("statistic")
    from_hours = (F.when(statistic == "max_1h", F.col("max_1h")).when(statistic == "max_8h", F.col("max_8h"))
                  .when(statistic == "mean_24h", F.col("mean_24h")))
    from_days = F.when(statistic == "mean_24h", F.col("daily_mean")).otherwise(F.col("daily_max"))
    return found.select(site_id_of_key().alias("site_id"), "parameter_code", "date_local",
                        index_of(from_hours, F.col("lines")).alias("hourly_index"),
                        index_of(from_days, F.col("lines")).alias("daily_index"),
                        F.col("aqi").cast("int").alias("delivered_aqi"))


# ------------------------------------------------------------- reference SQL
# DuckDB SQL stating what the queries above return (tables as views by name).

def _converted_sql(table_name: str, measure: str, to: str, columns: str) -> str:
    """``columns`` and the converted value ``cv`` of rows with a site."""
    return f"""
    SELECT {columns}, site_id, parameter_code, {CONVERSION_CASES_SQL[to]} AS cv FROM (
        SELECT b.*, {UNIT_CASE_SQL} AS unit, CASE WHEN isnan({measure}) THEN NULL ELSE {measure} END AS v, reg.k, reg.n
        FROM ({SITE_CODES_SQL.format(table=table_name)}) b
        LEFT JOIN ({REGISTRY_SQL}) reg ON b.parameter_code = reg.parameter_code WHERE site_id IS NOT NULL)
    """


def _eight_hours_sql(to: str) -> str:
    """Hourly values ``hv`` and, per date, the largest mean ``m8`` of eight hours with six values."""
    start = "TRY_CAST(date_local || ' ' || time_local || ':00' AS TIMESTAMP)"
    return f"""
hv AS (SELECT site_id, parameter_code, date_trunc('hour', {start}) AS h, avg(cv) AS v
       FROM ({_converted_sql("hourly_readings", "sample_measurement", to, "date_local, time_local")})
       WHERE cv IS NOT NULL AND {start} IS NOT NULL GROUP BY ALL),
s AS (SELECT DISTINCT site_id, parameter_code, h - to_hours(CAST(unnest(range(8)) AS INTEGER)) AS h FROM hv),
m AS (SELECT s.site_id, s.parameter_code, s.h, avg(hv.v) AS mean
      FROM s JOIN hv ON s.site_id = hv.site_id AND s.parameter_code = hv.parameter_code
           AND hv.h BETWEEN s.h AND s.h + INTERVAL 7 HOUR
      GROUP BY ALL HAVING count(*) >= 6),
m8 AS (SELECT site_id, parameter_code, CAST(h AS DATE) AS d, max(mean) AS m8 FROM m GROUP BY ALL)
"""


OZONE_DESIGN_VALUES_SQL = f"""
WITH {_eight_hours_sql("ppm")},
y AS (SELECT site_id, CAST(year(d) AS INTEGER) AS year, CAST(count(*) AS INTEGER) AS n_days,
             list_reverse_sort(list(m8))[4] AS fourth_highest
      FROM m8 WHERE parameter_code = 44201 GROUP BY site_id, year(d))
SELECT a.site_id, a.year, a.n_days, a.fourth_highest, CAST(count(b.fourth_highest) AS INTEGER) AS years_used,
       avg(b.fourth_highest) AS design_value
FROM y a JOIN y b ON a.site_id = b.site_id AND b.year BETWEEN a.year - 2 AND a.year
GROUP BY a.site_id, a.year, a.n_days, a.fourth_highest
"""


def _index_sql(value: str) -> str:
    return f"""
    CASE WHEN {value} < 0 THEN 0.0
         WHEN {value} >= (SELECT max(conc_high) FROM bp WHERE bp.parameter_code = c.parameter_code)
         THEN (SELECT max(index_high) FROM bp WHERE bp.parameter_code = c.parameter_code)
         ELSE (SELECT max(index_low + ({value} - conc_low) * (index_high - index_low) / (conc_high - conc_low))
               FROM bp WHERE bp.parameter_code = c.parameter_code AND conc_low <= {value} AND {value} < conc_high)
    END"""


AQI_DAILY_BREAKPOINTS_SQL = f"""
WITH {_eight_hours_sql("ug/m3")},
bp AS (SELECT DISTINCT * FROM aqi_breakpoints),
d1 AS (SELECT site_id, parameter_code, CAST(h AS DATE) AS d, max(v) AS top, avg(v) AS mean FROM hv GROUP BY ALL),
dm AS (SELECT site_id, parameter_code, date_local, max(cv) AS mean, max(aqi) AS aqi
       FROM ({_converted_sql("daily_summaries", "arithmetic_mean", "ug/m3", "date_local, aqi")}) GROUP BY ALL),
dx AS (SELECT site_id, parameter_code, date_local, max(cv) AS top
       FROM ({_converted_sql("daily_summaries", "first_max_value", "ug/m3", "date_local")}) GROUP BY ALL),
keys AS (SELECT site_id, parameter_code, date_local FROM dm UNION
         SELECT site_id, parameter_code, date_local FROM ({SITE_CODES_SQL.format(table="hourly_readings")})
         WHERE site_id IS NOT NULL),
c AS (SELECT k.*, dm.aqi, CASE p.statistic WHEN 'max_1h' THEN d1.top WHEN 'mean_24h' THEN d1.mean ELSE m8.m8 END AS hc,
             CASE p.statistic WHEN 'mean_24h' THEN dm.mean ELSE dx.top END AS dc
      FROM keys k JOIN (SELECT DISTINCT parameter_code, statistic FROM bp) p USING (parameter_code)
      LEFT JOIN d1 ON d1.site_id = k.site_id AND d1.parameter_code = k.parameter_code AND CAST(d1.d AS VARCHAR) = k.date_local
      LEFT JOIN m8 ON m8.site_id = k.site_id AND m8.parameter_code = k.parameter_code AND CAST(m8.d AS VARCHAR) = k.date_local
      LEFT JOIN dm ON dm.site_id = k.site_id AND dm.parameter_code = k.parameter_code AND dm.date_local = k.date_local
      LEFT JOIN dx ON dx.site_id = k.site_id AND dx.parameter_code = k.parameter_code AND dx.date_local = k.date_local)
SELECT site_id, parameter_code, date_local, {_index_sql("hc")} AS hourly_index, {_index_sql("dc")} AS daily_index,
       aqi AS delivered_aqi
FROM c
"""
