"""Gridded model concentrations against the observations of the AMET export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airmon.functions.intervals import plus_minutes
from airmon.operators import layouts
from airmon.plans.exports import converted_rows_sql, selected
from airmon.plans.profiles import HOUR_START_SQL

CELL = ["cell_x", "cell_y"]


def grid_cell(size: float) -> list[Column]:
    """The cell of ``longitude, latitude`` on a grid of ``size`` degrees: ``cell_x, cell_y``."""
    return [F.floor(F.col(axis) / size).alias(name) for axis, name in zip(("longitude", "latitude"), CELL)]


def persistence(observed: DataFrame) -> DataFrame:
    """The simplest model to beat: a cell's mean of exactly one day before."""
    return observed.groupBy(*CELL, plus_minutes(F.col("dateon"), 24 * 60).alias("dateon")).agg(F.avg("value").alias("model"))


def amet_model_evaluation(spark: SparkSession, root: str, parameter: object = 42602, size: float = 0.5,
                          model: DataFrame | None = None) -> DataFrame:
    """Bias, error and correlation of a model per position and month, in ug/m3.

    ``model`` has one row per cell and hour (``cell_x, cell_y, dateon, model``) on the grid of
    :func:`grid_cell`; without one, :func:`persistence` stands in.  Observations without a
    model value are left out.  ``correlation`` is null where either side is constant.
    """
    hours = layouts.mean_by(selected(spark, root, "hourly", parameter), ["longitude", "latitude", "dateon"])
    observed = hours.where("value IS NOT NULL").select("longitude", "latitude", "dateon", "value", *grid_cell(size))
    given = persistence(observed) if model is None else model.select(*CELL, "dateon", "model")
    pairs = observed.join(given.where("model IS NOT NULL"), [*CELL, "dateon"])
    value, modelled = F.col("value"), F.col("model")
    error = modelled - value
    varies = (F.min(value) < F.max(value)) & (F.min(modelled) < F.max(modelled))
    return pairs.groupBy("longitude", "latitude", F.trunc("dateon", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(value).alias("mean_observed"), F.avg(modelled).alias("mean_model"),
        F.avg(error).alias("mean_bias"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.try_divide(F.sum(F.abs(error)), F.sum(value)).alias("normalized_error"),
        F.when(varies, F.corr(value, modelled)).alias("correlation"))


#: DuckDB SQL stating what the evaluation of the stand-in model returns.
AMET_MODEL_EVALUATION_SQL = f"""
WITH o AS (SELECT longitude, latitude, {HOUR_START_SQL} AS dateon, avg(cv) AS v,
                  floor(longitude / 0.5) AS x, floor(latitude / 0.5) AS y
           FROM ({converted_rows_sql("hourly_readings", "sample_measurement", parameter=42602)})
           WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND {HOUR_START_SQL} IS NOT NULL
           GROUP BY ALL HAVING v IS NOT NULL),
m AS (SELECT x, y, dateon + INTERVAL 24 HOUR AS dateon, avg(v) AS m FROM o GROUP BY ALL)
SELECT longitude, latitude, CAST(date_trunc('month', o.dateon) AS DATE) AS month, count(*) AS pairs,
       avg(v) AS mean_observed, avg(m) AS mean_model, avg(m - v) AS mean_bias, sqrt(avg((m - v) ** 2)) AS rmse,
       CASE WHEN sum(v) <> 0 THEN sum(abs(m - v)) / sum(v) END AS normalized_error,
       CASE WHEN min(v) < max(v) AND min(m) < max(m) THEN corr(v, m) END AS correlation
FROM o JOIN m ON o.x = m.x AND o.y = m.y AND o.dateon = m.dateon GROUP BY ALL
"""
