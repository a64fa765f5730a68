"""CSV and ZIP scans and the archive loader, on small files the tests write.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tracemalloc
import zipfile

import pandas as pd
import pytest

from airmon.plans import ingest
from airmon.sources import delimited, loads

HOURLY_HEADER = ["State Code", "County Code", "Site Num", "Parameter Code", "POC", "Latitude",
                 "Longitude", "Parameter Name", "Date Local", "Time Local",
                 "Sample Measurement", "Units of Measure", "Method Name"]
HOURLY_ROWS = [
    ["06", "019", "0003", "42401", "1", "36.7", "-119.7", "Sulfur dioxide", "2021-01-01",
     "00:00", "1.5", "Parts per billion", "a, quoted name"],
    ["6", "19", "3", "42401", "1", "36.7", "-119.7", "Sulfur dioxide", "2021-01-01",
     "00:00", "1.5", "Parts per billion", "x"],                       # repeated row, unpadded
    ["CC", "001", "0001", "42401", "2", "", "", "Sulfur dioxide", "2021-01-01",
     "01:00", "NaN", "Parts per billion ", ""],                       # odd codes, NaN, blanks
    [" 45", "15", "12", "44201", "x", "33.1", "-80.1", "Ozone", "2021-01-02", "13:00",
     "", "Parts per million", ""],                                    # bad POC, empty value
]


def _write_csv(path, header, rows, order):
    cols = [header[i] for i in order]
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(cols) + "\n")
        for r in rows:
            cells = [r[i] for i in order]
            f.write(",".join(f'"{c}"' if "," in c else c for c in cells) + "\n")


def _expected_hourly():
    return [
        ("060190003", 6, 19, 3, 42401, "Sulfur dioxide", 1, 36.7, -119.7, dt.date(2021, 1, 1),
         "00:00", 1.5, "Parts per billion"),
        ("060190003", 6, 19, 3, 42401, "Sulfur dioxide", 1, 36.7, -119.7, dt.date(2021, 1, 1),
         "00:00", 1.5, "Parts per billion"),
        (None, None, 1, 1, 42401, "Sulfur dioxide", 2, None, None, dt.date(2021, 1, 1),
         "01:00", None, "Parts per billion "),
        ("450150012", 45, 15, 12, 44201, "Ozone", None, 33.1, -80.1, dt.date(2021, 1, 2),
         "13:00", None, "Parts per million"),
    ]


def test_csv_binds_columns_by_header_in_any_order(spark, workdir):
    n = len(HOURLY_HEADER)
    _write_csv(os.path.join(workdir, "a.csv"), HOURLY_HEADER, HOURLY_ROWS[:2], list(range(n)))
    _write_csv(os.path.join(workdir, "b.csv"), HOURLY_HEADER, HOURLY_ROWS[2:],
               list(reversed(range(n))))
    got = ingest.scan_hourly(spark, workdir)
    assert got.columns == ingest.SCAN_COLUMNS
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(_expected_hourly(), key=repr)


def test_compressed_csv_reads_like_plain(spark, workdir):
    order = list(range(len(HOURLY_HEADER)))
    _write_csv(os.path.join(workdir, "a.csv"), HOURLY_HEADER, HOURLY_ROWS[:2], order)
    with gzip.open(os.path.join(workdir, "b.csv.gz"), "wt", encoding="utf-8") as f:
        f.write(_csv_text(HOURLY_HEADER, HOURLY_ROWS[2:]))
    assert sorted(map(tuple, ingest.scan_hourly(spark, workdir).collect()), key=repr) == sorted(_expected_hourly(), key=repr)


def test_csv_missing_required_column_is_rejected(spark, workdir):
    keep = [i for i, h in enumerate(HOURLY_HEADER) if h != "Time Local"]
    _write_csv(os.path.join(workdir, "c.csv"), HOURLY_HEADER, HOURLY_ROWS, keep)
    with pytest.raises(Exception, match="Time Local"):
        ingest.scan_hourly(spark, workdir).collect()


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)


def _csv_text(header, rows):
    return "\n".join([",".join(header)] + [",".join(f'"{c}"' if "," in c else c for c in r)
                                          for r in rows]) + "\n"


def test_zip_reads_every_csv_member_and_skips_text(spark, workdir):
    daily_header = [h for h in HOURLY_HEADER if h not in ("Time Local", "Sample Measurement")] \
        + ["Arithmetic Mean"]
    daily_row = ["06", "019", "0003", "42401", "1", "36.7", "-119.7", "Sulfur dioxide",
                 "2021-01-01", "Parts per billion", "x", "2.25"]
    _zip(os.path.join(workdir, "hourly_42401_2021.zip"), {
        "hourly_42401_2021.csv": _csv_text(HOURLY_HEADER, HOURLY_ROWS),
        "hourly_42401_2021_b.csv": _csv_text(HOURLY_HEADER, HOURLY_ROWS[:1]),
        "readme.txt": "not data\n"})
    _zip(os.path.join(workdir, "daily_42401_2021.zip"), {
        "daily_42401_2021.csv": _csv_text(daily_header, [daily_row])})
    got = ingest.scan_zipped_csv(spark, workdir).collect()
    members = sorted((r.archive, r.member) for r in got)
    assert members.count(("hourly_42401_2021.zip", "hourly_42401_2021.csv")) == 4
    assert members.count(("hourly_42401_2021.zip", "hourly_42401_2021_b.csv")) == 1
    daily = [r for r in got if r.archive.startswith("daily")]
    assert len(daily) == 1 and daily[0].value == 2.25 and daily[0].time_local is None


def test_zip_rows_keep_their_values_in_every_chunk(workdir):
    path = os.path.join(workdir, "hourly_42401_2021.zip")
    _zip(path, {"a.csv": _csv_text(HOURLY_HEADER, HOURLY_ROWS)})
    whole, parts = (pd.concat(delimited._read_zips(iter([pd.DataFrame({"path": [path]})]), rows), ignore_index=True)
                    for rows in (100, 1))
    assert parts["member"].tolist() == ["a.csv"] * 4 and parts["site_num"].tolist() == ["0003", "3", "0001", "12"]
    pd.testing.assert_frame_equal(parts, whole)


def test_archive_ingest_is_idempotent_and_restartable(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    _zip(os.path.join(landing, "hourly_42401_2021.zip"),
         {"hourly_42401_2021.csv": _csv_text(HOURLY_HEADER, HOURLY_ROWS), "notes.txt": "x"})
    store, log = os.path.join(workdir, "store"), os.path.join(workdir, "loads")
    first = ingest.archive_ingest(spark, landing, store, log)
    assert first.count() == 4
    assert {(r.averaging, r.token, r.year) for r in first.collect()} == {("hourly", "42401", 2021)}
    # A second archive arrives; a rerun loads only it.
    _zip(os.path.join(landing, "hourly_SPEC_2022.zip"),
         {"hourly_SPEC_2022.csv": _csv_text(HOURLY_HEADER, HOURLY_ROWS[:1])})
    again = ingest.archive_ingest(spark, landing, store, log)
    assert again.count() == 5
    assert ingest.archive_ingest(spark, landing, store, log).count() == 5
    logged = {r.archive_name: r.rows_loaded for r in loads.read_log(spark, log).where("status = 'ok'").collect()}
    assert logged == {"hourly_42401_2021.zip": 4, "hourly_SPEC_2022.zip": 1}


def test_archive_ingest_after_stop_before_log_loads_once(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    _zip(os.path.join(landing, "daily_44201_2023.zip"), {"daily_44201_2023.csv": _csv_text(
        ["State Code", "County Code", "Site Num", "Parameter Code", "POC", "Latitude",
         "Longitude", "Parameter Name", "Date Local", "Units of Measure", "Arithmetic Mean"],
        [["1", "2", "3", "44201", "1", "1.0", "2.0", "Ozone", "2023-05-01",
          "Parts per million", "0.04"]])})
    store, log = os.path.join(workdir, "store"), os.path.join(workdir, "loads")
    ingest.archive_ingest(spark, landing, store, log)
    # Simulate a stop after the store commit but before the log write: forget the log.
    import shutil
    shutil.rmtree(log)
    assert ingest.archive_ingest(spark, landing, store, log).count() == 1


def test_zip_parsing_memory_does_not_grow_with_the_archive(workdir):
    path = os.path.join(workdir, "hourly_42401_2021.zip")
    _zip(path, {"a.csv": _csv_text(HOURLY_HEADER, HOURLY_ROWS[1:2] * 150_000)})
    tracemalloc.start()
    try:
        rows = sum(map(len, delimited._read_zips(iter([pd.DataFrame({"path": [path]})]), delimited.CHUNK_ROWS)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 150_000
    assert peak < 50e6, peak


def test_archives_are_stored_without_a_sort(spark, workdir):
    """All rows of an archive belong to one partition; sorting them would spill large archives to disk."""
    landing, store = os.path.join(workdir, "landing"), os.path.join(workdir, "store")
    os.makedirs(landing)
    for year in (2021, 2022):
        _zip(os.path.join(landing, f"hourly_42401_{year}.zip"), {"rows.csv": _csv_text(HOURLY_HEADER, HOURLY_ROWS)})
    assert ingest.archive_ingest(spark, landing, store, os.path.join(workdir, "loads")).count() == 8
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    ran = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [ran.apply(i).physicalPlanDescription() for i in range(ran.size())]
    written = [p for p in plans if "InsertIntoHadoopFsRelationCommand" in p and "MapInPandas" in p and f"{store}," in p]
    assert written and not any("Sort (" in p for p in written)
