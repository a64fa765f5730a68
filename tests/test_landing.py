"""Exports from delivered files.  All files and rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from airmon.plans import ingest, landing, requests
from airmon.sources import loads

HEADER = ["State Code", "County Code", "Site Num", "Parameter Code", "POC", "Latitude", "Longitude",
          "Parameter Name", "Date Local", "Time Local", "Sample Measurement", "Units of Measure"]


def row(state, site, poc, time, value, date="2021-01-01", parameter="42401", unit="Parts per billion"):
    return [state, "1", site, parameter, poc, f"3{site}.5", "-90.25", "Name, quoted", date, time, value, unit]


def csv(rows, order=None):
    order = order or range(len(HEADER))
    return "\n".join(",".join(f'"{cells[i]}"' if cells[i] else "" for i in order) for cells in [HEADER, *rows]) + "\n"


def zipped(**members):
    """An archive; a member's first ``_`` stands for the dot of its name."""
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        for name, text in members.items():
            archive.writestr(name.replace("_", ".", 1).replace("__", "/"), text)
    return data.getvalue()


MONITORS = ("# ME|Action Code|State Code|County Code|Site ID|Parameter|POC|Monitor Objective|Monitor Type|Begin Date\n"
            "ME|I|01|001|0001|42401|1|BACKGROUND|SLAMS|20200101\nME|I|01|001|0001|42401|1|OTHER|SLAMS|20190101\n"
            "\nME|I|2|1|2|42401|1|SOURCE|SLAMS|20200101\nME|I|3|1|3|42401|1||SLAMS|20200101\n")
FILES = [
    ("d1", "hourly_42401_2021.zip", zipped(a_csv=csv([row("01", "1", "1", "00:00", "1"), row("1", "1", "2", "00:00", "3"),
                                                      row("1", "1", "1", "00:00", "1"), row("2", "2", "1", "00:00", "nan")]),
                                           b_txt="no data", more_csv=csv([row("2", "2", "1", "01:00", "5")], range(11, -1, -1)))),
    # An hour of 2021 filed in the archive of the next year.
    ("d1", "hourly_42401_2022.zip", zipped(a_csv=csv([row("1", "1", "1", "00:00", "7")]))),
    ("d2", "hourly_42401_2022.zip", zipped(a_csv=csv([row("1", "1", "1", "00:00", "9")]))),
    ("d1", "hourly_HAPS_2021.zip", zipped(a_csv=csv([row("3", "3", "1", "00:00", "4"), row("2", "2", "1", "02:00", "2"),
                                                     row("2", "2", "1", "02:00", "2", parameter="44201")]))),
    ("d1", "daily_42401_2021.zip", b"never read"),
    ("d1", "monitors_1.zip", zipped(x_pdf="", first_txt=MONITORS, second_txt=MONITORS.replace("SOURCE", "WRONG"))),
    ("d1", "state_codes.txt", b"AA,01,ALPHA\r\nBB,2,BETA\nCC,03,GAMMA\nDD,04,DELTA\n"),
    ("d1", "neighbors_extended.txt", b"AA,BB,BB\nBB,AA,CC\nCC\nDD,AA\n"),
    ("d1", "neighbors_strict.txt", b"AA\nBB\n"),
]


@pytest.fixture()
def root(spark, workdir):
    rows = [(i, folder, name, bytearray(content)) for i, (folder, name, content) in enumerate(FILES)]
    spark.createDataFrame(rows, "file_id long, folder string, file_name string, content binary").write.parquet(
        f"{workdir}/landing_files.parquet")
    return workdir


def test_amet_files_from_archives(spark, root):
    places = {"store": f"{root}/store", "log": f"{root}/loads"}
    run = lambda n, **more: landing.landing_amet_export(spark, root, out_dir=f"{root}/out{n}", **places, **more)
    want = {(2021, 31.5, 0, 2.86 * 5 / 3), (2021, 32.5, 0, None), (2021, 32.5, 1, 2.86 * 5), (2022, 31.5, 0, 2.86 * 8)}
    rounded = lambda found: {(r.year, r.latitude, r.dateon.hour, r.value_ugm3 and round(r.value_ugm3, 9)) for r in found}
    want = {(*w[:3], w[3] and round(w[3], 9)) for w in want}
    assert rounded(run(1).collect()) == want
    logged = spark.read.parquet(f"{root}/loads").where("status = 'ok'")
    assert {r.archive_name: r.rows_loaded for r in logged.collect()} == {
        "d1/hourly_42401_2021.zip": 5, "d1/hourly_42401_2022.zip": 1, "d2/hourly_42401_2022.zip": 1}
    # A rerun adds nothing to the store and its log.
    assert rounded(run(2).collect()) == want and logged.count() == 3
    assert rounded(run(3, years=[2022]).collect()) == {w for w in want if w[0] == 2022}
    for year, values, sites in ((2021, 3, 2), (2022, 1, 1)):
        assert spark.read.text(f"{root}/out1/SO2_hourly_vals.csv/year={year}").count() == values
        assert spark.read.text(f"{root}/out1/SO2_locs.csv/year={year}").count() == sites


def test_unregistered_parameter_fails_before_any_file(spark, root):
    with pytest.raises(ValueError, match="registry"):
        landing.landing_amet_export(spark, root, parameter=99999, store=f"{root}/store", out_dir=f"{root}/out")
    assert not os.path.exists(f"{root}/store") and not os.path.exists(f"{root}/out")


def test_regional_objectives(spark, root):
    found = landing.landing_regional_objectives(spark, root, out_dir=f"{root}/out")
    alpha = ("010010001", 0, "BACKGROUND", round(2.86 * (1 + 1 + 7 + 9) / 4, 9))
    beta = {("020010002", 0, "SOURCE", None), ("020010002", 1, "SOURCE", round(2.86 * 5, 9)),
            ("020010002", 2, "SOURCE", round(2.86 * 2, 9))}
    want = {(region, *site) for region, sites in (("AA", {alpha} | beta), ("BB", {alpha} | beta), ("DD", {alpha}))
            for site in sites}
    rows = found.collect()
    assert len(rows) == len(want)
    assert {(r.region, r.site_id, r.dateon.hour, r.monitor_objective, r.value and round(r.value, 9)) for r in rows} == want
    files = spark.read.option("header", True).csv(f"{root}/out/region=DD")
    assert files.columns == ["site_id", "Longitude", "Latitude", "dateon", "Monitor Objective", "SO2"] and files.count() == 1
    strict = landing.landing_regional_objectives(spark, root, variant="strict")
    assert {r.region for r in strict.collect()} == {"AA", "BB"}


def test_one_log_for_loading_and_planning(spark, workdir):
    archives = f"{workdir}/archives"
    os.makedirs(archives)
    for name in ("hourly_42401_2021.zip", "hourly_44201_2021.zip", "notes.zip"):
        with open(f"{archives}/{name}", "wb") as f:
            f.write(FILES[1][2])
    listing = [(n, "hourly", n[7:12], 2021, ["a.csv", "b.txt"]) for n in ("hourly_42401_2021.zip", "hourly_44201_2021.zip")]
    spark.createDataFrame(listing, "archive_name string, averaging string, token string, year int, members array<string>") \
        .write.parquet(f"{workdir}/archive_listing.parquet")
    begun = dt.datetime(2024, 1, 1)
    spark.createDataFrame([(1, "hourly_42401_2021.zip", begun, begun, "ok", 1), (2, "hourly_44201_2021.zip", begun, None, "running", None)],
                          loads.LOG_SCHEMA).write.parquet(f"{workdir}/ingest_log.parquet")
    (waiting,) = requests.ingest_incremental(spark, workdir).collect()
    assert tuple(waiting) == ("hourly_44201_2021.zip", "hourly", "44201", 2021, ["a.csv"], 1)
    # The loader reads and continues the same log, so only that archive is loaded and nothing is left to plan.
    store = ingest.archive_ingest(spark, archives, f"{workdir}/store", f"{workdir}/ingest_log.parquet")
    assert [r.archive for r in store.collect()] == ["hourly_44201_2021.zip"]
    assert requests.ingest_incremental(spark, workdir).count() == 0
    log = spark.read.parquet(f"{workdir}/ingest_log.parquet")
    assert log.where("archive_name = 'notes.zip'").select("status").distinct().collect()[0].status == "failed"
    assert log.where(F.col("load_id").isNull()).count() == 0
