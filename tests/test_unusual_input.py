"""Input that the tables rarely hold, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from airmon.plans import profiles, quality, requests, statistics
from airmon.sinks.files import write_csv
from airmon.sources.monitors import parse_records
from airmon.sources.regions import adjacency_edges
from airmon.streaming import hourly
from airmon.tables import table


def test_a_state_may_have_several_neighbour_lines(spark):
    lines = spark.createDataFrame([("strict", 1, "AA,BB"), ("strict", 2, "AA,CC,BB")],
                                  "variant string, line_no int, line string")
    edges = {(r.state, r.neighbor): r.position for r in adjacency_edges(lines).collect()}
    assert edges == {("AA", "AA"): 0, ("AA", "BB"): 1, ("AA", "CC"): 2}


def test_a_field_that_the_header_lacks_is_null(spark):
    lines = ["# ME|State Code|County Code|Site ID|Parameter|POC|Monitor Objective", "ME|06|001|0001|42401|1|AREA"]
    records = spark.createDataFrame([(i, "f.txt", i, line) for i, line in enumerate(lines, 1)],
                                    "record_id long, file_name string, line_no int, line string")
    row = parse_records(records).first()
    assert (row.site_id, row.parameter_code, row.poc, row.action_code) == ("060010001", 42401, 1, None)


def test_csv_text_reads_back_unchanged(spark, workdir):
    text = ' a "quoted", objective '
    # One file, as an empty partition would write a file with the header alone.
    write_csv(spark.createDataFrame([(1, text)], "n int, objective string"), f"{workdir}/out", header=True,
              single_file=True)
    part = next(f for f in os.listdir(f"{workdir}/out") if f.endswith(".csv"))
    assert pd.read_csv(f"{workdir}/out/{part}").objective[0] == text


def test_batch_without_matching_rows_is_done_with_none(spark, small_dir, workdir):
    for name in ("hourly_readings", "daily_summaries"):
        table(spark, small_dir, name).limit(0).write.parquet(f"{workdir}/{name}.parquet")
    for name in ("export_requests", "state_codes", "monitor_records", "neighbor_lists", "archive_listing"):
        table(spark, small_dir, name).write.parquet(f"{workdir}/{name}.parquet")
    done = requests.export_batch(spark, workdir, f"{workdir}/out").where("status = 'done'").collect()
    assert done and {r.rows_written for r in done} == {0}


def test_no_unknown_unit_gives_no_alert(spark, small_dir, workdir):
    known = table(spark, small_dir, "hourly_readings").where(F.col("units_of_measure") == "Parts per billion")
    known.write.parquet(f"{workdir}/in")
    paths = [f"{workdir}/{n}" for n in ("alerts", "partials")]
    hourly.unknown_unit_alerts_stream(spark, f"{workdir}/in", *paths, f"{workdir}/checkpoint").awaitTermination(120)
    assert hourly.unknown_unit_alerts(spark, *paths).collect() == []


def test_strict_conversion_fails_on_an_unknown_unit(spark, small_dir):
    with pytest.raises(Exception):
        profiles.convert_to_ppb(spark, small_dir, strict=True).write.format("noop").mode("overwrite").save()


def test_trailing_mean_reaches_back_over_a_block_and_to_half_hours(spark, small_dir, workdir):
    # Made-up values 1, 2, ... at these hours around the start of a 31-day block, 2025-03-03.
    midnight = dt.datetime(1970, 1, 1) + dt.timedelta(days=650 * 31)
    hours = [-3, -2, -1, -0.5, 0, 1, 4]
    times = [midnight + dt.timedelta(hours=h) for h in hours]
    made = spark.createDataFrame([(f"{t:%Y-%m-%d}", f"{t:%H:%M}", float(i)) for i, t in enumerate(times, 1)],
                                 "date_local string, time_local string, sample_measurement double")
    row = table(spark, small_dir, "hourly_readings").limit(1).drop(*made.columns) \
        .withColumns({"parameter_code": F.lit(88101), "poc": F.lit(1), "state_code": F.lit("06"),
                      "county_code": F.lit("001"), "site_num": F.lit("0001"),
                      "units_of_measure": F.lit("Micrograms/cubic meter (LC)")})
    row.crossJoin(made).write.parquet(f"{workdir}/hourly_readings.parquet")
    got = {r.dateon: (r.window_hours, r.rolling_mean)
           for r in statistics.rolling_mean_hours(spark, workdir, 3, 3, 88101).collect()}
    assert [got[t] for t in times] == [(1, None), (2, None), (3, 2.0), (3, 3.0), (4, 3.5), (4, 4.5), (1, None)]


def test_quarantine_splits_the_table(spark, odd_dir, workdir):
    counts = {r.reason: r.rows for r in quality.write_quarantine(
        spark, odd_dir, f"{workdir}/clean", f"{workdir}/bad").collect()}
    bad = quality.quarantine_invalid_rows(spark, odd_dir).count()
    assert bad and sum(n for reason, n in counts.items() if reason != "ok") == bad
    assert sum(counts.values()) == table(spark, odd_dir, "hourly_readings").count()
    assert os.listdir(workdir) and set(os.listdir(workdir)) == {"clean", "bad"}
