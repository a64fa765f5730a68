"""Exports straight from delivered files.

A delivery is a folder of raw files, held with their bytes in the table ``landing_files``:
yearly ZIP archives of measurements, ZIP archives of monitor descriptions, and the lookups of
states and neighbours as text.  The jobs load the archives they need into an observation
store, skip what is there already, and write their exports from the store.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airmon.functions.codes import SITE_KEY_COLUMNS, int_code, parameter_code, place_codes, site_id_of_key
from airmon.functions.units import require_registered
from airmon.operators import layouts
from airmon.operators.joins import join_null_safe
from airmon.operators.selection import in_counties, in_states
from airmon.plans import ingest
from airmon.plans.exports import EXT_COLUMNS, converted
from airmon.plans.requests import AVERAGING, archive_parts, tokens_for
from airmon.sinks import files
from airmon.sources import monitors, observations, regions
from airmon.tables import new_work_dir, stored, table

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def measurement_archives(landing: DataFrame, averaging: str, tokens: list[str] | None = None,
                         years: Iterable[int] | None = None) -> DataFrame:
    """``path, content`` of the archives of one averaging period, of some tokens and years or of all."""
    named = landing.select(F.concat_ws("/", "folder", "file_name").alias("path"), "content",
                           *archive_parts(F.col("file_name"))).where(F.col("averaging") == averaging)
    return _of_tokens_and_years(named, tokens, years).select("path", "content")


def _of_tokens_and_years(df: DataFrame, tokens: list[str] | None, years: Iterable[int] | None) -> DataFrame:
    if tokens is not None:
        df = df.where(F.col("token").isin(tokens))
    return df if years is None else df.where(F.col("year").isin([int(y) for y in years]))


def stored_readings(landing: DataFrame, store: str, log: str, averaging: str, tokens: list[str] | None = None,
                    years: Iterable[int] | None = None) -> DataFrame:
    """Load the archives that are missing in ``store``; return its observations of all that were asked for.

    ``year`` is the year that the archive's name states.
    """
    ingest.load_archives(measurement_archives(landing, averaging, tokens, years), store, log, by_folder=True)
    rows = landing.sparkSession.read.schema(ingest.store_schema(by_folder=True)).parquet(store)
    rows = _of_tokens_and_years(rows.where(F.col("averaging") == averaging), tokens, years)
    return observations.from_store(rows, "year")


def landing_amet_export(spark: SparkSession, root: str, group: str = "SO2", averaging: str = "hourly",
                        years: Iterable[int] | None = None, states=None, counties=None, parameter: object = 42401,
                        label: str = "SO2", store: str | None = None, log: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """From delivered archives to AMET files: a value file and a location file for each year.

    The archives of ``group`` are loaded into ``store`` (a new folder if none is given) unless
    ``log`` says that they are there.  The files of a year are in
    ``{out_dir}/{label}_{averaging}_vals.csv/year=Y`` and ``{out_dir}/{label}_locs.csv/year=Y``.
    Years are those of the archives' names and never merge.  Unregistered parameters and bad
    codes fail before anything is read or written.  Returns the values.
    """
    code = parameter_code(parameter)
    require_registered(code)
    place_codes(states, "state")
    place_codes(counties, "county")
    if averaging not in AVERAGING:
        raise ValueError(f"averaging must be one of {AVERAGING}, not {averaging!r}")
    work = new_work_dir(spark, "landing-amet")
    readings = stored_readings(table(spark, root, "landing_files"), store or f"{work}/store", log or f"{work}/loads",
                               averaging, tokens_for(group), years)
    chosen = in_counties(in_states(readings.where(F.col("parameter_code") == code), states), counties)
    values = stored(layouts.amet_values(converted(chosen, averaging), label, averaging, by=("year",)), "amet-values")
    folder = out_dir or f"{work}/files"
    files.write_amet(values, layouts.locations(chosen, by=("year",)), f"{folder}/{label}_{averaging}_vals.csv",
                     f"{folder}/{label}_locs.csv", by=("year",))
    return values


# ------------------------------------------------------------- regional objectives

def text_lines(landing: DataFrame, file_name: str) -> DataFrame:
    """``folder, line_no, line`` of every delivered text file of that name."""
    text = F.decode("content", "UTF-8")
    return landing.where(F.col("file_name") == file_name).select(
        "folder", F.posexplode(F.split(text, r"\r?\n")).alias("line_no", "line")).where("line <> ''")


def monitor_lines(landing: DataFrame) -> DataFrame:
    """The lines of the monitor archives in the form of the table ``monitor_records``.

    Only the first member ending in ``.txt`` of each archive counts.  ``file_name`` orders the
    files by folder, then name.
    """
    archives = landing.where(F.col("file_name").rlike(r"^monitors_.*\.zip$")).select(
        F.concat_ws("\u0001", "folder", "file_name").alias("file_name"), "content")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    member = next((m for m in archive.namelist() if m.endswith(".txt")), None)
                    if member is None:
                        continue
                    with archive.open(member) as stream:
                        reader = io.TextIOWrapper(stream, encoding="utf-8")
                        first = 1
                        while lines := reader.readlines(1 << 22):
                            yield pd.DataFrame({"file_name": name, "line_no": range(first, first + len(lines)),
                                                "line": [line.rstrip("\r\n") for line in lines]})
                            first += len(lines)

    # One archive for each task, as their bytes travel in batches.
    lines = archives.repartition(max(archives.count(), 1)).mapInPandas(run, "file_name string, line_no int, line string")
    return lines.withColumn("record_id", F.lit(None).cast("long"))


def region_states(landing: DataFrame, variant: str) -> DataFrame:
    """``region, state_int``: the states on each region's line, the region's own included."""
    lists = text_lines(landing, f"neighbors_{regions.check_variant(variant)}.txt").select(
        F.lit(variant).alias("variant"), "folder", "line_no", "line")
    # Equal line numbers of several deliveries are different lines.
    lists = lists.withColumn("line_no", F.struct("folder", "line_no")).drop("folder")
    parts = F.split("line", ",")
    states = text_lines(landing, "state_codes.txt").select(F.trim(parts[0]).alias("neighbor"),
                                                           int_code(parts[1]).alias("state_int"))
    return regions.adjacency_edges(lists).join(states, "neighbor").select(
        F.col("state").alias("region"), "state_int").where("state_int IS NOT NULL").distinct()


def landing_regional_objectives(spark: SparkSession, root: str, variant: str = "extended", parameter: object = 42401,
                                label: str = "SO2", store: str | None = None, log: str | None = None,
                                out_dir: str | None = None) -> DataFrame:
    """Every region's objective export from delivered files alone, one folder of CSV files each.

    A region is a state with its neighbours.  A site belongs to every region that lists its
    state, so its means are taken once and then handed to each of them.  The files are in
    ``{out_dir}/region=R``, with the header of the single objective export.
    """
    code = parameter_code(parameter)
    require_registered(code)
    regions.check_variant(variant)
    work = new_work_dir(spark, "landing-regions")
    landing = table(spark, root, "landing_files")
    members = stored(region_states(landing, variant), "region-states")
    monitor = [*SITE_KEY_COLUMNS, "poc"]
    records = monitors.parse_records(stored(monitor_lines(landing), "monitor-lines")).where(
        (F.col("parameter_code") == code) & F.col("site_id").isNotNull() & F.col("poc").isNotNull())
    objectives = stored(monitors.first_records(records, monitor).where("monitor_objective IS NOT NULL").select(
        *monitor, "monitor_objective"), "objectives")
    readings = stored_readings(landing, store or f"{work}/store", log or f"{work}/loads", "hourly")
    readings = converted(readings.where((F.col("parameter_code") == code) & observations.has_site()), "hourly")
    joined = join_null_safe(readings, objectives, monitor, null_safe=SITE_KEY_COLUMNS)
    keys = ["longitude", "latitude", "dateon", "monitor_objective"]
    means = joined.dropna(subset=keys).groupBy("state_int", *SITE_KEY_COLUMNS, *keys).agg(F.avg("conv").alias("value"))
    found = stored(means.join(members, "state_int").select("region", site_id_of_key().alias("site_id"), *keys, "value"),
                   "regional-objectives")
    files.write_ext(found, out_dir or f"{work}/files", label, EXT_COLUMNS["objective"] + [("value", label)],
                    by=("region",))
    return found
