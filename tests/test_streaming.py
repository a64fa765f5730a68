"""Streaming jobs reach the same result as the batch jobs, across a restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from airmon.plans import quality
from airmon.streaming import hourly
from airmon.tables import table
from helpers import assert_same_rows


def _incoming(spark, small_dir, folder, files=6):
    table(spark, small_dir, "hourly_readings").repartitionByRange(files, "date_of_last_change") \
        .write.mode("overwrite").parquet(folder)


def test_merge_stream_equals_batch_merge_across_restart(spark, small_dir, workdir):
    incoming = os.path.join(workdir, "in")
    _incoming(spark, small_dir, incoming)
    tbl, ckpt = os.path.join(workdir, "merged"), os.path.join(workdir, "ckpt")
    # First run sees the first files only: a stream started on a partial folder.
    schema = spark.read.parquet(incoming).schema
    files = sorted(f for f in os.listdir(incoming) if f.endswith(".parquet"))
    partial = os.path.join(workdir, "partial")
    os.makedirs(partial)
    for f in files[:3]:
        os.link(os.path.join(incoming, f), os.path.join(partial, f))
    q = hourly.merge_revisions_stream(spark, partial, tbl, ckpt,  max_files_per_trigger=1)
    q.awaitTermination()
    for f in files[3:]:
        os.link(os.path.join(incoming, f), os.path.join(partial, f))
    q = hourly.merge_revisions_stream(spark, partial, tbl, ckpt,  max_files_per_trigger=1)
    q.awaitTermination()
    assert schema == spark.read.parquet(partial).schema
    got = hourly.merged_table(spark, tbl)
    want = quality.merge_revisions(spark, small_dir)
    assert_same_rows(got.collect(), want.select(*got.columns).collect())


def test_upsert_replaces_changed_keys_in_place(spark, small_dir, workdir):
    merged = quality.merge_revisions(spark, small_dir)
    path = os.path.join(workdir, "merged")
    read = lambda: spark.read.parquet(path).select(*merged.columns).collect()
    quality.upsert_merged(merged, path)
    want = merged.collect()
    assert_same_rows(read(), want)
    quality.upsert_merged(spark.read.parquet(path).drop("month"), path)  # into itself
    assert_same_rows(read(), want)
    untouched = lambda month: sorted(os.listdir(f"{path}/month={month}"))
    months = sorted({r.date_local[:7] for r in want})
    before = untouched(months[0])
    old = next(r for r in want if r.date_local.startswith(months[-1]))
    revised = [(*old[:5], 123.5, old.units_of_measure, "2030-01-01", 2)]
    quality.upsert_merged(spark.createDataFrame(revised, merged.schema), path)
    assert_same_rows(read(), [r for r in want if r != old] + [(*revised[0][:-1], old.versions + 2)])
    assert untouched(months[0]) == before


def test_distinct_rows_are_written_once(spark, odd_dir, workdir):
    path = os.path.join(workdir, "distinct")
    quality.write_distinct_rows(spark, odd_dir, path)
    repeated = quality.exact_duplicate_rows(spark, odd_dir).agg(F.sum(F.col("copies") - 1)).first()[0]
    assert repeated and spark.read.parquet(path).count() == table(spark, odd_dir, "hourly_readings").count() - repeated
    assert quality.duplicate_rows(spark.read.parquet(path)).count() == 0


def test_ingest_stream_writes_valid_and_quarantined_rows(spark, small_dir, workdir):
    incoming = os.path.join(workdir, "in")
    _incoming(spark, small_dir, incoming)
    store, quarantine = os.path.join(workdir, "store"), os.path.join(workdir, "q")
    hourly.ingest_hourly(spark, incoming, store, quarantine, os.path.join(workdir, "c"),
                         max_files_per_trigger=2).awaitTermination()
    raw = table(spark, small_dir, "hourly_readings")
    bad = quality.quarantine_invalid_rows(spark, small_dir).count()
    assert hourly.read_batches(spark, store).count() == raw.count() - bad
    assert hourly.read_batches(spark, quarantine).count() == bad
    # A rerun with the same checkpoint finds nothing new.
    hourly.ingest_hourly(spark, incoming, store, quarantine, os.path.join(workdir, "c"),
                         max_files_per_trigger=2).awaitTermination()
    assert hourly.read_batches(spark, store).count() == raw.count() - bad


def test_daily_ingest_stream(spark, workdir):
    """Rows made up for the test, one for each reason to set a row aside."""
    good = ("06", "1", " 2", 44201, 1, 1.5, -2.5, "8-HR", "Ozone 2015", "2021-03-01", "Parts per million", "None", 0.04, "a.zip")
    columns = ("state_code string, county_code string, site_num string, parameter_code int, poc int, latitude double, "
               "longitude double, sample_duration string, pollutant_standard string, date_local string, "
               "units_of_measure string, event_type string, arithmetic_mean double, archive string")
    bad = {"bad place code": (0, "CC"), "unregistered parameter": (3, 1), "unknown unit": (10, None),
           "bad time": (9, "2021-02-30"), "missing value": (12, float("nan"))}
    rows = [good, good, (*good[:8], "Ozone 1979", *good[9:])] + [
        (*good[:i], value, *good[i + 1:]) for i, value in bad.values()]
    spark.createDataFrame(rows, columns).write.parquet(f"{workdir}/in")
    for _ in range(2):  # the second run finds nothing new
        hourly.ingest_daily(spark, f"{workdir}/in", f"{workdir}/s", f"{workdir}/q", f"{workdir}/c").awaitTermination()
    stored = [tuple(r) for r in hourly.read_batches(spark, f"{workdir}/s").collect()]
    day = dt.datetime(2021, 3, 1)
    want = ("060010002", 44201, 1, 1.5, -2.5, day, day.replace(hour=23, minute=59), "8-HR", "Ozone 2015", "None", 0.04,
            "ppm", "a.zip")
    assert sorted(stored) == sorted([want, want, (*want[:8], "Ozone 1979", *want[9:])])
    assert {r.reason for r in hourly.read_batches(spark, f"{workdir}/q").collect()} == set(bad)


def test_site_hour_means_stream_matches_batch(spark, small_dir, workdir):
    incoming = os.path.join(workdir, "in")
    _incoming(spark, small_dir, incoming)
    partials = os.path.join(workdir, "p")
    hourly.site_hour_means_stream(spark, incoming, partials, os.path.join(workdir, "c"),
                                  max_files_per_trigger=2).awaitTermination()
    got = hourly.site_hour_means(spark, partials)
    batch = hourly.site_hour_partials(table(spark, small_dir, "hourly_readings"), 44201)
    want = batch.select("site_id", "dateon",
                        F.when(F.col("values") > 0, F.col("value_sum") / F.col("values")),
                        F.col("n_rows").cast("long"))
    assert_same_rows(got.collect(), want.collect())
