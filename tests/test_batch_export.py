"""The batch export against the exports of single requests."""

from __future__ import annotations

import csv
import glob
import math
import os

import pytest
from pyspark.sql import functions as F

from airmon.plans import exports, requests
from airmon.sources.regions import default_state
from airmon.tables import table

LABEL = 'O3, "all"'
LAYOUTS = ("amet", "ext", "ext_objective", "ext_poc", "stok")
COLUMNS = ("request_id long, group_name string, parameter_code string, label string, averaging string, "
           "year int, target_unit string, layout string, states array<string>, counties array<string>, "
           "near_state string, strict_neighbors boolean")


def _rows(folder: str) -> list[list]:
    """All lines of the part files in name order, numbers as floats; headers after the first are left out."""
    def value(text):
        try:
            return float(text)
        except ValueError:
            return text
    rows: list[list] = []
    for part in sorted(glob.glob(os.path.join(glob.escape(folder), "part-*"))):
        with open(part, newline="", encoding="utf-8") as f:
            rows += [[value(x) for x in row] for row in csv.reader(f)]
    return rows


def _same(a, b) -> bool:
    return math.isclose(a, b, rel_tol=1e-9) if isinstance(a, float) and isinstance(b, float) else a == b


@pytest.fixture(scope="module")
def batch(spark, small_dir, tmp_path_factory):
    """One archive's rows and, made up for the test, a request for each layout."""
    root = str(tmp_path_factory.mktemp("batch"))
    hourly = table(spark, small_dir, "hourly_readings")
    archive = hourly.where("archive LIKE 'hourly_44201%'").groupBy("archive").count().orderBy(F.desc("count")).first()[0]
    hourly.where(F.col("archive") == archive).write.parquet(f"{root}/hourly_readings.parquet")
    table(spark, small_dir, "daily_summaries").limit(0).write.parquet(f"{root}/daily_summaries.parquet")
    for name in ("state_codes", "monitor_records", "neighbor_lists"):
        table(spark, small_dir, name).write.parquet(f"{root}/{name}.parquet")
    near = default_state(table(spark, small_dir, "neighbor_lists"), "extended")
    year = int(archive[-8:-4])
    made = [(i, "O3", " 44201", LABEL, "hourly", year, "ug/m3", layout, None, None, near, False)
            for i, layout in enumerate(LAYOUTS)]
    made += [(9, "O3", "44201", LABEL, "hourly", year, None, "ext", None, None, None, None),
             (10, "O3", "44201", LABEL, "hourly", 1901, None, "ext", None, None, None, None)]
    spark.createDataFrame(made, COLUMNS).write.parquet(f"{root}/export_requests.parquet")
    status = {r.request_id: (r.status, r.rows_written)
              for r in requests.export_batch(spark, root, f"{root}/out").collect()}

    def output(request_id: int) -> list[list]:
        (folder,) = glob.glob(f"{root}/out/*/*/*/*/request_id={request_id}")
        return _rows(folder)
    return root, near, status, output


def _single(spark, root, layout, near, path):
    """Write the export of one request on its own; its number of header lines."""
    if layout == "amet":
        paths = exports.write_amet_export(spark, root, path, parameter=44201, label=LABEL, strict=False, single_file=True)
        os.symlink(paths["values"], f"{path}/values")
        return f"{path}/values", 0
    if layout == "stok":
        from airmon.sinks.files import write_stok
        write_stok(exports.stok_regional_export(spark, root, near), path, single_file=True)
        return path, 0
    job, kind = {"ext": (exports.ext_site_export, "site"), "ext_objective": (exports.ext_objective_export, "objective"),
                 "ext_poc": (exports.ext_poc_export, "poc")}[layout]
    exports.write_ext_export(job(spark, root, parameter=44201), path, LABEL, kind, single_file=True)
    return path, 1


@pytest.mark.parametrize("request_id, layout", list(enumerate(LAYOUTS)))
def test_each_request_equals_its_single_export(spark, batch, workdir, request_id, layout):
    root, near, status, output = batch
    path, headers = _single(spark, root, layout, near, f"{workdir}/single")
    expected, got = _rows(path), output(request_id)
    assert len(expected) > headers
    assert status[request_id] == ("done", len(expected) - headers)
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert len(a) == len(b) and all(map(_same, a, b)), (a, b)


def test_requests_alike_but_for_their_unit_have_files_of_their_own(batch):
    _, _, status, output = batch
    assert status[9] == status[1]
    assert [r[:3] for r in output(9)] == [r[:3] for r in output(1)]


def test_a_request_without_rows_is_a_header_alone(batch):
    _, _, status, output = batch
    assert status[10] == ("done", 0)
    assert output(10) == [["site_id", "dateon", "dateoff", LABEL]]


def test_an_export_may_be_limited_to_one_year(spark, small_dir):
    every = exports.ext_site_export(spark, small_dir, parameter=44201)
    one = exports.ext_site_export(spark, small_dir, parameter=44201, year=2022)
    expected = every.where(F.year("dateon") == 2022).count()
    assert 0 < expected == one.count() < every.count()
