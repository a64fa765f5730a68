"""CSV sinks: header handling, row order across part files and single-file output.

All rows are made up for the tests; some have null keys, repeated keys and
labels that are not plain identifiers.
"""

from __future__ import annotations

import contextlib
import csv
import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from airmon.operators.layouts import STOK_KEYS
from airmon.plans import exports
from airmon.sinks import files


def _parts(path: str) -> list[str]:
    return sorted(glob.glob(os.path.join(path, "part-*.csv")))


def _lines(path: str, skip_headers: bool = False) -> list[list[str]]:
    """Rows of all part files read in name order, optionally without each part's header."""
    rows = []
    for part in _parts(path):
        with open(part, newline="", encoding="utf-8") as f:
            got = list(csv.reader(f))
        rows.extend(got[1:] if skip_headers and got else got)
    return rows


@contextlib.contextmanager
def _uncoalesced(spark):
    """Keep every shuffle partition, so small test data still spans several part files."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, old)


def _spread(spark, rows, schema, parts=5):
    """A DataFrame whose rows sit shuffled over several partitions."""
    return spark.createDataFrame(rows, schema).repartition(parts, F.rand(7))


def test_ordered_parts_concatenate_to_one_sorted_file(spark, workdir):
    rows = [(k % 7, f"s{k % 3}", float(k)) for k in range(200)] + [(None, "s0", 1.0)] * 2
    df = _spread(spark, rows, "k int, s string, v double")
    out = os.path.join(workdir, "ordered")
    with _uncoalesced(spark):
        files.write_csv(df, out, header=False, order_by=["k", "s", "v"])
    got = _lines(out)
    assert len(_parts(out)) > 1
    keys = [(int(r[0]) if r[0] else -1, r[1], float(r[2])) for r in got]
    assert keys == sorted(keys)          # nulls first, then ascending, across part files
    assert len(got) == len(rows)


def test_single_file_has_one_header_and_all_rows(spark, workdir):
    rows = [(k % 4, float(k)) for k in range(50)]
    out = os.path.join(workdir, "single")
    files.write_csv(_spread(spark, rows, "k int, v double"), out, header=True,
                    order_by=["k", "v"], single_file=True)
    assert len(_parts(out)) == 1
    got = _lines(out)
    assert got[0] == ["k", "v"]
    body = [(int(a), float(b)) for a, b in got[1:]]
    assert body == sorted(rows)


def test_every_part_carries_the_header_when_asked(spark, workdir):
    out = os.path.join(workdir, "headers")
    df = _spread(spark, [(k,) for k in range(100)], "k int")
    with _uncoalesced(spark):
        files.write_csv(df, out, header=True, order_by=["k"])
    parts = _parts(out)
    assert len(parts) > 1
    for part in parts:
        with open(part, encoding="utf-8") as f:
            assert f.readline().strip() == "k"
    assert sorted(int(r[0]) for r in _lines(out, skip_headers=True)) == list(range(100))


def test_ext_header_uses_label_and_layout_names(spark, workdir):
    t = dt.datetime
    rows = [("060190003", t(2021, 1, 1, 1), t(2021, 1, 1, 2), 2.5),
            ("060190003", t(2021, 1, 1, 0), t(2021, 1, 1, 1), None),
            ("010010001", t(2021, 1, 1, 0), t(2021, 1, 1, 1), 1.0)]
    df = spark.createDataFrame(rows, "site_id string, dateon timestamp_ntz, "
                                     "dateoff timestamp_ntz, value double")
    out = os.path.join(workdir, "ext")
    exports.write_ext_export(df, out, "PM2.5", single_file=True)
    got = _lines(out)
    assert got[0] == ["site_id", "dateon", "dateoff", "PM2.5"]
    assert got[1:] == [["010010001", "2021-01-01 00:00:00", "2021-01-01 01:00:00", "1.0"],
                       ["060190003", "2021-01-01 00:00:00", "2021-01-01 01:00:00", ""],
                       ["060190003", "2021-01-01 01:00:00", "2021-01-01 02:00:00", "2.5"]]


def test_objective_ext_header(spark, workdir):
    t = dt.datetime(2021, 3, 1)
    df = spark.createDataFrame([("060190003", -119.7, 36.7, t, "POPULATION EXPOSURE", 4.0)],
                               "site_id string, longitude double, latitude double, "
                               "dateon timestamp_ntz, monitor_objective string, value double")
    out = os.path.join(workdir, "ext_obj")
    exports.write_ext_export(df, out, "SO2", kind="objective")
    assert _lines(out)[0] == ["site_id", "Longitude", "Latitude", "dateon", "Monitor Objective", "SO2"]


def test_amet_files_have_no_header_and_follow_time_then_position(spark, workdir):
    t = dt.datetime
    values = spark.createDataFrame(
        [(-80.0, 33.0, t(2021, 1, 1, 1), "01/01/2021 01:00", "01/01/2021 02:00", 3.0),
         (-119.7, 36.7, t(2021, 1, 1, 1), "01/01/2021 01:00", "01/01/2021 02:00", 2.0),
         (-80.0, 33.0, t(2021, 1, 1, 0), "01/01/2021 00:00", "01/01/2021 01:00", 1.0)],
        "longitude double, latitude double, dateon timestamp_ntz, dateon_text string, "
        "dateoff_text string, value_ugm3 double"
    ).select("*", F.lit("SO2").alias("poll"), F.lit("ug/m3").alias("units"), F.lit("NA").alias("qa"))
    locs = spark.createDataFrame([("450150012", -80.0, 33.0), ("060190003", -119.7, 36.7),
                                  ("060190003", None, None)],
                                 "site_id string, longitude double, latitude double")
    vals_path, locs_path = os.path.join(workdir, "vals"), os.path.join(workdir, "locs")
    files.write_amet(values, locs, vals_path, locs_path)
    assert _lines(vals_path) == [
        ["-80.0", "33.0", "01/01/2021 00:00", "01/01/2021 01:00", "SO2", "ug/m3", "1.0", "NA"],
        ["-119.7", "36.7", "01/01/2021 01:00", "01/01/2021 02:00", "SO2", "ug/m3", "2.0", "NA"],
        ["-80.0", "33.0", "01/01/2021 01:00", "01/01/2021 02:00", "SO2", "ug/m3", "3.0", "NA"]]
    assert _lines(locs_path) == [["060190003", "", ""], ["060190003", "-119.7", "36.7"],
                                 ["450150012", "-80.0", "33.0"]]


def test_stok_columns_in_layout_order(spark, workdir):
    rows = [("060190003", -119.7, 36.7, 2021, 1, 2, 5, 7.0),
            ("060190003", -119.7, 36.7, 2021, 1, 1, 23, 6.0)]
    df = spark.createDataFrame(rows, "site_id string, longitude double, latitude double, "
                                     "year int, month int, day int, hour int, value double")
    out = os.path.join(workdir, "stok")
    exports.write_stok_export(df.select("value", *reversed(STOK_KEYS)), out)
    assert _lines(out) == [["060190003", "-119.7", "36.7", "2021", "1", "1", "23", "6.0"],
                           ["060190003", "-119.7", "36.7", "2021", "1", "2", "5", "7.0"]]


def test_amet_exports_of_two_years_lie_side_by_side(spark, workdir):
    schema = ("state_code string, county_code string, site_num string, parameter_code int, parameter_name string, "
              "poc int, latitude double, longitude double, date_local string, time_local string, "
              "sample_measurement double, units_of_measure string, archive string, "
              "date_of_last_change string")
    rows = [("45", "015", "0001", 42401, "Sulfur dioxide", 1, 33.0, -80.0, f"{year}-01-01", "00:00", value,
             "Micrograms/cubic meter (LC)", f"hourly_42401_{year}.zip", None) for year, value in ((2020, 1.0), (2021, 2.0))]
    root, out = os.path.join(workdir, "tables"), os.path.join(workdir, "years")
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/hourly_readings.parquet")
    first = exports.write_amet_export(spark, root, out, year=2020)
    second = exports.write_amet_export(spark, root, out, year=2021)
    assert [[row[2] for row in _lines(paths["values"])] for paths in (first, second)] == [
        ["01/01/2020 00:00"], ["01/01/2021 00:00"]]
    assert len(_lines(first["locations"])) == len(_lines(second["locations"])) == 1
