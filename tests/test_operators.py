"""Site keys, null-safe joins and duplicate search against brute-force versions.

All rows are made up for the tests, including codes too wide for their
widths, negative codes, nulls, NaN and signed zeros.
"""

from __future__ import annotations

import itertools
import tempfile
import time
from pathlib import Path

from pyspark.sql import functions as F

from airmon.functions.codes import SITE_KEY_COLUMNS, site_id, site_id_of_key, site_key, wide_site_id
from airmon.operators.components import components
from airmon.operators.joins import join_null_safe
from airmon.plans.quality import duplicate_rows
from airmon.tables import stored
from helpers import assert_same_rows

CODES = {
    "state": [0, 1, 6, 45, 99, 100, 123, -5, None],
    "county": [0, 1, 19, 999, 1000, 1234, -7, None],
    "site": [0, 3, 9999, 10000, 40005, -1, None],
}


def _codes_frame(spark):
    rows = list(itertools.product(CODES["state"], CODES["county"], CODES["site"]))
    df = spark.createDataFrame(rows, "s int, c int, n int")
    s, c, n = F.col("s"), F.col("c"), F.col("n")
    return df.select("s", "c", "n", site_id(s, c, n).alias("site_id"),
                     site_key(s, c, n).alias("site_key"), wide_site_id(s, c, n).alias("site_wide"))


def test_site_key_prints_back_to_the_site_id(spark):
    df = _codes_frame(spark)
    bad = df.where(~site_id_of_key().eqNullSafe(F.col("site_id"))).collect()
    assert bad == []
    # A key exists exactly for the ids of codes that fit their widths.
    fits = df.where(F.col("site_key").isNotNull()).select(F.length("site_id").alias("w")).distinct()
    assert [r.w for r in fits.collect()] == [9]


def test_grouping_on_site_key_groups_as_on_site_id(spark):
    df = _codes_frame(spark)
    # Two code triples print the same wide id (01, 1234, 0005 and 01, 123, 40005);
    # grouping on the key columns must merge them as grouping on the text does.
    extra = spark.createDataFrame([(1, 1234, 5), (1, 123, 40005)], "s int, c int, n int")
    s, c, n = F.col("s"), F.col("c"), F.col("n")
    df = df.unionByName(extra.select("s", "c", "n", site_id(s, c, n).alias("site_id"),
                                     site_key(s, c, n).alias("site_key"),
                                     wide_site_id(s, c, n).alias("site_wide")))
    by_key = df.groupBy(*SITE_KEY_COLUMNS).agg(F.count(F.lit(1)).alias("rows")) \
        .select(site_id_of_key().alias("site_id"), "rows")
    by_text = df.groupBy("site_id").agg(F.count(F.lit(1)).alias("rows"))
    assert_same_rows(by_key.collect(), by_text.collect())


def test_join_null_safe_matches_nulls_only_where_asked(spark):
    left = spark.createDataFrame([(1, None, "a", 10), (None, "x", "b", 11), (2, None, None, 12)],
                                 "site_key long, site_wide string, unit string, v int")
    right = spark.createDataFrame([(1, None, "a", 20), (None, "x", "b", 21), (2, None, None, 22),
                                   (1, None, "a", 23)],
                                  "site_key long, site_wide string, unit string, w int")
    got = join_null_safe(left, right, [*SITE_KEY_COLUMNS, "unit"], "left",
                         null_safe=SITE_KEY_COLUMNS)
    assert got.columns == ["site_key", "site_wide", "unit", "v", "w"]
    assert_same_rows(got.collect(), [(1, None, "a", 10, 20), (1, None, "a", 10, 23),
                                     (None, "x", "b", 11, 21), (2, None, None, 12, None)])


def test_duplicate_rows_equals_grouping_on_every_column(spark):
    nan = float("nan")
    rows = [("06", 1, 1.5, "ppb"), ("06", 1, 1.5, "ppb"), ("06", 1, 1.5, "ppm"),
            ("06", 1, nan, None), ("06", 1, nan, None), ("06", 1, nan, None),
            ("06", None, 0.0, "ppb"), ("06", None, -0.0, "ppb"),
            (None, None, None, None), (None, None, None, None), ("45", 2, 3.0, "ppb")]
    df = spark.createDataFrame(rows, "state string, poc int, v double, unit string")
    want = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    got = duplicate_rows(df)
    assert got.columns == df.columns + ["copies"]
    assert_same_rows(got.collect(), want.collect())
    assert sorted(r.copies for r in got.collect()) == [2, 2, 2, 3]


def test_finished_steps_leave_no_shuffle_files(spark):
    folder = Path(spark.conf.get("spark.local.dir", tempfile.gettempdir()))

    def shuffled() -> set[Path]:
        return set(folder.glob("blockmgr-*/*/shuffle_*.data"))

    before = shuffled()
    pairs = spark.range(1000).select(F.col("id").alias("u"), F.expr("id div 2").alias("v"))
    assert stored(pairs.repartition(3, "u"), "pairs").count() == 1000
    assert components(pairs).where("component != 0").count() == 0
    # Spark removes the files in the background.  A count keeps its own, which hold one number for each task.
    for _ in range(50):
        left = [path for path in shuffled() - before if path.stat().st_size > 1000]
        if not left:
            break
        time.sleep(0.2)
    assert left == []
