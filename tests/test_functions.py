"""Golden cases for codes, unit conversion and intervals, with hand-computed results."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airmon.functions import intervals, units
from airmon.functions.codes import parameter_code, place_codes, site_id_from_text

K_SO2 = 2.860          # SO2 factor, ug/m3 per ppb
K_BENZENE = 3.1965     # benzene factor; benzene has 6 carbons


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_site_id_pads_and_keeps_wide_numbers(spark):
    schema = "state_code string, county_code string, site_num string"
    rows = [("6", "19", "3"), ("06", "019", "0003"), (" 45 ", "15", "12345"), ("CC", "1", "1"),
            (None, "1", "1")]
    got = _one(spark, rows, schema, site_id_from_text())
    assert got == ["060190003", "060190003", "4501512345", None, None]


def test_place_codes_validation():
    assert place_codes(["06", 45, " 7 "]) == [6, 45, 7]
    assert place_codes([]) == []
    assert place_codes(None) is None
    for bad in (["SC"], ["1234"], [1000], [True], ["4.5"]):
        with pytest.raises(ValueError):
            place_codes(bad)
    assert parameter_code(" 42401") == 42401
    with pytest.raises(ValueError):
        parameter_code("SO2")


# (unit label, value, target, expected) for SO2 (k=2.86) and benzene (k=3.1965, n=6).
MATRIX = [
    ("Parts per million", 0.5, "ug/m3", 0.5 * 1000 * K_SO2),
    ("Parts per million", 0.5, "ppm", 0.5),
    ("Parts per million", 0.5, "ppb", 500.0),
    ("Parts per billion", 5.0, "ug/m3", 5.0 * K_SO2),
    ("Parts per billion", 5.0, "ppm", 0.005),
    ("Parts per billion", 5.0, "ppb", 5.0),
    ("ug/m3", 14.3, "ug/m3", 14.3),
    ("Micrograms/cubic meter (25 C)", 14.3, "ppm", 14.3 / K_SO2 / 1000),
    ("Micrograms/cubic meter (LC)", 14.3, "ppb", 14.3 / K_SO2),
    ("Nanograms/cubic meter (25 C)", 2000.0, "ug/m3", 2.0),
    ("ng/m3", 2000.0, "ppm", 2000.0 / 1000 / K_SO2 / 1000),
    ("ng/m3", 2000.0, "ppb", 2000.0 / 1000 / K_SO2),
    ("mg/m3", 0.02, "ug/m3", 20.0),
    ("mg/m3", 0.02, "ppm", 0.02 / K_SO2),
    ("mg/m3", 0.02, "ppb", 1000 * 0.02 / K_SO2),
    ("pptm", 3.0, "ug/m3", 3.0 * 100 * K_SO2),
    ("pptm", 3.0, "ppm", 0.3),
    ("pptm", 3.0, "ppb", 300.0),
    ("pphm", 3.0, "ug/m3", 3.0 * 10 * K_SO2),
    ("pphm", 3.0, "ppm", 0.03),
    ("pphm", 3.0, "ppb", 30.0),
]

BENZENE = [
    ("Parts per billion Carbon", 12.0, "ug/m3", (12.0 / 6) * K_BENZENE),
    ("Parts per billion Carbon", 12.0, "ppm", (12.0 / 6) / 1000),
    ("Parts per billion Carbon", 12.0, "ppb", 2.0),
]


@pytest.mark.parametrize("code,cases", [(42401, MATRIX), (45201, BENZENE)])
def test_conversion_matrix(spark, code, cases):
    schema = "u string, v double, to string, want double, code int"
    rows = [(u, v, to, want, code) for u, v, to, want in cases]
    df = spark.createDataFrame(rows, schema)
    for to in units.TARGET_UNITS:
        got = df.where(F.col("to") == to).select(
            "u", "want", units.convert(F.col("v"), F.col("u"), F.col("code"), to).alias("got"))
        for r in got.collect():
            assert math.isclose(r.got, r.want, rel_tol=1e-12), (r.u, to, r.got, r.want)


def test_undefined_conversions_are_null_or_raise(spark):
    schema = "u string, v double, code int"
    rows = [("Degrees Fahrenheit", 50.0, 42401),      # unknown unit
            (None, 1.0, 42401),                      # missing unit
            ("Parts per billion", 1.0, 88101),       # particulate: no gas factor
            ("Parts per billion Carbon", 1.0, 42401),  # no carbon count for SO2
            ("Parts per billion", 1.0, 14129)]       # unregistered parameter
    df = spark.createDataFrame(rows, schema)
    got = df.select(units.convert(F.col("v"), F.col("u"), F.col("code"), "ug/m3")).collect()
    assert [r[0] for r in got] == [None] * 5
    # Mass to mass needs no factor, so a particulate converts.
    pm = spark.createDataFrame([("ug/m3", 7.0, 88101)], schema)
    assert pm.select(units.convert(F.col("v"), F.col("u"), F.col("code"), "ug/m3")).first()[0] == 7.0
    with pytest.raises(Exception, match="cannot convert"):
        df.select(units.convert(F.col("v"), F.col("u"), F.col("code"), "ug/m3", strict=True)).collect()


def test_nan_and_null_measurements_stay_null(spark):
    schema = T.StructType([T.StructField("v", T.DoubleType())])
    df = spark.createDataFrame([(float("nan"),), (None,)], schema)
    got = df.select(units.convert(F.col("v"), F.lit("ppb"), F.lit(42401), "ppm")).collect()
    assert [r[0] for r in got] == [None, None]


def test_round_trip_returns_input(spark):
    df = spark.createDataFrame([(0.037, "Parts per million", 44201)], "v double, u string, c int")
    ug = units.convert(F.col("v"), F.col("u"), F.col("c"), "ug/m3")
    back = units.convert(ug, F.lit("ug/m3"), F.col("c"), "ppm")
    assert math.isclose(df.select(back).first()[0], 0.037, rel_tol=1e-12)


def test_unit_labels_match_exactly(spark):
    rows = [("Parts per billion",), ("Parts per billion ",), ("parts per billion",), (None,)]
    df = spark.createDataFrame(rows, "u string")
    got = df.select(units.normalize_unit(F.col("u")), units.known_unit(F.col("u"))).collect()
    assert [tuple(r) for r in got] == [("ppb", True), ("Parts per billion ", False),
                                       ("parts per billion", False), (None, False)]


def test_intervals_ignore_daylight_saving_and_session_zone(spark):
    # 2022-03-13 02:00 does not exist in New York daylight time; here it must.
    rows = [("2022-03-13", "02:00"), ("2021-11-07", "01:00"), ("2022-02-30", "01:00"),
            ("2022-03-13", "2:00"), ("bad", "01:00")]
    df = spark.createDataFrame(rows, "d string, t string")
    start = intervals.hourly_start(F.col("d"), F.col("t"))
    for zone in ("America/New_York", "UTC", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = df.select(start, intervals.hourly_end(start), intervals.month_first_text(start),
                        intervals.month_first_text(intervals.hourly_end(start))).collect()
        assert tuple(got[0]) == (dt.datetime(2022, 3, 13, 2, 0), dt.datetime(2022, 3, 13, 2, 59),
                                 "03/13/2022 02:00", "03/13/2022 02:59")
        assert got[1][0] == dt.datetime(2021, 11, 7, 1, 0)
        assert [r[0] for r in got[2:]] == [None, None, None]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def test_daily_interval_ends_and_legacy_end(spark):
    df = spark.createDataFrame([("2021-06-30",)], "d string")
    start = intervals.daily_start(F.col("d"))
    r = df.select(start, intervals.daily_end(start), intervals.daily_end(start, legacy=True),
                  *intervals.calendar_columns(start)).first()
    assert r[0] == dt.datetime(2021, 6, 30)
    assert r[1] == dt.datetime(2021, 6, 30, 23, 59)
    assert r[2] == dt.datetime(2021, 6, 30, 0, 59)
    assert tuple(r[3:]) == (2021, 6, 30, 0)


def test_padding_matches_printf_for_every_width(spark):
    from airmon.functions.codes import padded
    values = [0, 7, 42, 99, 100, 999, 1000, 12345, -5, -123]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    for width in (2, 3, 4):
        got = [r[0] for r in df.select(padded(F.col("v"), width)).collect()]
        assert got == [f"%0{width}d" % v for v in values]


def test_hours_between_ignores_daylight_saving(spark):
    rows = [("2022-03-13", "01:00", "2022-03-13", "09:00"),   # spring forward in New York
            ("2021-11-07", "01:00", "2021-11-07", "09:00"),   # fall back in New York
            ("2021-12-31", "23:00", "2022-01-01", "07:00"),
            ("2022-01-01", "07:00", "2021-12-31", "23:00")]
    df = spark.createDataFrame(rows, "d1 string, t1 string, d2 string, t2 string")
    a = intervals.hourly_start(F.col("d1"), F.col("t1"))
    b = intervals.hourly_start(F.col("d2"), F.col("t2"))
    for zone in ("America/New_York", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert [r[0] for r in df.select(intervals.hours_between(a, b)).collect()] == [8, 8, 8, -8]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def test_text_minutes_equal_the_clock_minutes_of_the_start(spark):
    texts = [(d, t) for d in ("2021-03-01", "2021-02-30", "1969-12-31", "2024-02-29", "21-3-1", "", None)
             for t in ("00:00", "23:59", "24:00", "07:60", "7:00", "", None)]
    d, t = F.col("d"), F.col("t")
    rows = spark.createDataFrame(texts, "d string, t string").select(
        intervals.text_minutes(d, t), intervals.clock_minutes(intervals.hourly_start(d, t))).collect()
    assert all(a == b for a, b in rows) and sum(a is not None for a, _ in rows) == 6
