"""Fault periods, corrections, model evaluation, episodes and daily maps.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airmon.operators.components import components
from airmon.plans import episodes, evaluation, kriging, review
from helpers import assert_same_rows


@pytest.fixture()
def write(spark, small_dir, workdir):
    """Writes rows, given as dicts, as a table with all of its columns; returns the folder."""
    def write_rows(name, rows):
        schema = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).schema
        common = {"state_code": "1", "county_code": "2", "site_num": "3", "parameter_code": 44201, "poc": 1,
                  "longitude": -90.2, "latitude": 35.1, "units_of_measure": "Micrograms/cubic meter (LC)"}
        data = [tuple({**common, **row}.get(f.name) for f in schema) for row in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(workdir, f"{name}.parquet"))
        return workdir
    return write_rows


def hour(h, value, day=1, minute=0, **more):
    return {"date_local": f"2021-03-{day + h // 24:02d}", "time_local": f"{h % 24:02d}:{minute:02d}",
            "sample_measurement": value, **more}


def at(h, day=1):
    return dt.datetime(2021, 3, day) + dt.timedelta(hours=h)


def test_fault_periods(spark, write):
    root = write("hourly_readings", [
        # Stuck over midnight; the last reading of an hour counts, and a revision ends the period.
        hour(22, 5.0), hour(23, 1.0), hour(23, 5.0, minute=30), hour(24, 5.0), hour(25, 5.0),
        hour(25, 6.0, date_of_last_change="2022-01-01"), hour(26, 5.0),
        # Two hours without a value are too few, three are enough; nulls and NaN are no values.
        hour(27, None), hour(29, 7.0), hour(30, float("nan")), hour(33, 0.0), hour(34, -0.0), hour(35, 0.0),
        # Another instrument; nothing follows its last value.
        hour(1, 5.0, poc=2), hour(2, 5.0, poc=2), hour(3, None, poc=2), hour(9, 5.0, poc=None),
        {**hour(1, 5.0, poc=2), "date_local": None}])
    found = review.instrument_fault_periods(spark, root).select("site_id", "poc", "starts", "ends", "kind", "hours", "value")
    assert_same_rows(found.collect(), [
        ("010020003", 1, at(22), at(24), "stuck", 3, 5.0), ("010020003", 1, at(30), at(32), "silent", 3, None),
        ("010020003", 1, at(33), at(35), "stuck", 3, 0.0)])
    with pytest.raises(ValueError):
        review.instrument_fault_periods(spark, root, hours=0)


def test_corrections_turn_the_published_export_into_the_current_one(spark, write):
    early, late = {"date_of_last_change": "2023-06-30"}, {"date_of_last_change": "2023-07-01"}
    root = write("hourly_readings", [
        hour(0, 1.0, **early), hour(0, 1.0, **early), hour(1, 1.0, **early), hour(1, 3.0, **late),
        hour(2, 1.0), hour(2, None, **late), hour(3, 4.0, **late), hour(4, None, **late),
        # The second instrument changes the mean of both.
        hour(5, 1.0, **early), hour(5, 2.0, poc=2, **late), hour(6, 1.0, parameter_code=42401, **late)])
    found = review.export_corrections(spark, root, 44201, dt.date(2023, 6, 30))
    assert_same_rows(found.drop("site_id").collect(), [
        (at(1), "changed", 1.0, 3.0), (at(2), "withdrawn", 1.0, None), (at(3), "added", None, 4.0), (at(5), "changed", 1.0, 1.5)])


def test_a_given_model_is_compared_with_observations(spark, write):
    root = write("hourly_readings", [hour(0, 1.0), hour(1, 3.0), hour(2, 9.0), hour(0, 2.0, longitude=-90.6)])
    cells = [(-181, 70, at(0), 2.0), (-181, 70, at(1), 6.0), (-181, 70, at(2), None), (-182, 70, at(0), 2.0), (0, 0, at(0), 1.0)]
    model = spark.createDataFrame(cells, "cell_x long, cell_y long, dateon timestamp_ntz, model double")
    found = evaluation.amet_model_evaluation(spark, root, 44201, model=model)
    month = dt.date(2021, 3, 1)
    assert_same_rows(found.collect(), [
        (-90.2, 35.1, month, 2, 2.0, 4.0, 2.0, math.sqrt(5), 1.0, 1.0), (-90.6, 35.1, month, 1, 2.0, 2.0, 0.0, 0.0, 0.0, None)])


def distance(a, b):
    (lon, lat), (other_lon, other_lat) = (map(math.radians, place) for place in (a, b))
    return 0.0 if a == b else 2 * 6371 * math.asin(min(1, math.sqrt(
        math.sin((lat - other_lat) / 2) ** 2
        + math.cos(lat) * math.cos(other_lat) * math.sin((lon - other_lon) / 2) ** 2)))


def site_day(site, day, value, place):
    return {"site_num": str(site), "date_local": str(dt.date(2021, 1, 1) + dt.timedelta(day)), "arithmetic_mean": value,
            "longitude": place[0], "latitude": place[1]}


def scattered(seed, sites, spread):
    """Sites around the date line and the north pole."""
    r = random.Random(seed)
    return [((r.uniform(-spread, spread) + 360) % 360 - 180, r.uniform(50, 54)) if i % 2
            else (r.uniform(-180, 180), r.uniform(86, 90)) for i in range(sites)]


def test_episodes_against_brute_force(spark, write):
    places, r = scattered(1, 40, 8), random.Random(2)
    high = [(site, day, r.uniform(161, 300)) for site in range(40) for day in range(0, 40) if r.random() < .12]
    root = write("daily_summaries", [site_day(s, d, v, places[s]) for s, d, v in high] + [site_day(0, 90, 160.0, places[0])])
    group = list(range(len(high)))
    for i, (a, day, _) in enumerate(high):
        for j, (b, other, _) in enumerate(high[:i]):
            if abs(day - other) <= 1 and distance(places[a], places[b]) < 200 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    want = []
    for g in set(group):
        rows = [x for x, own in zip(high, group) if own == g]
        first, site = min((d, s) for s, d, _ in rows)
        start = dt.date(2021, 1, 1)
        want.append((start + dt.timedelta(first), f"01002{site:04d}", start + dt.timedelta(max(d for _, d, _ in rows)),
                     len({s for s, _, _ in rows}), len(rows), max(v for _, _, v in rows)))
    assert 1 < len(want) < len(high) / 2
    assert_same_rows(episodes.pollution_episodes(spark, root).collect(), want)
    assert episodes.pollution_episodes(spark, root, threshold=1000).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 300).select(F.col("id").alias("u"), (F.col("id") - 1).alias("v")).union(
        spark.createDataFrame([(500, 500), (700, 600), (600, 700)], "u long, v long"))
    found = {row.node: row.component for row in components(edges).collect()}
    assert found == {**{node: 0 for node in range(1, 300)}, 700: 600}


def test_daily_map_against_brute_force(spark, write):
    places, r = scattered(3, 24, 3), random.Random(4)
    values = {(site, day): r.uniform(10, 90) for site in range(24) for day in range(4) if r.random() < .7}
    root = write("daily_summaries", [site_day(s, d, v, places[s]) for (s, d), v in values.items()])
    want = []
    for node in ((lon, lat) for lon in range(-180, 180) for lat in [*range(48, 57), *range(84, 90)]):
        km = {s: distance(node, place) for s, place in enumerate(places)}
        for day in range(-1, 5):
            used = [(s, lag) for lag in (-1, 0, 1)
                    for s in sorted((s for s in km if km[s] < 200 and (s, day + lag) in values), key=lambda s: (km[s], s))[:4]]
            if not used:
                continue
            n = len(used)
            matrix, aim = np.ones((n + 1, n + 1)), np.ones(n + 1)
            matrix[n, n] = 0
            for i, (s, lag) in enumerate(used):
                aim[i] = math.exp(-km[s] / 200 - abs(lag) / 2)
                for j, (t, other) in enumerate(used):
                    matrix[i, j] = math.exp(-distance(places[s], places[t]) / 200 - abs(lag - other) / 2) + .1 * (i == j)
            w = np.linalg.solve(matrix, aim)[:n]
            want.append((*node, dt.date(2021, 1, 1) + dt.timedelta(day), n,
                         float(w @ [values[s, day + lag] for s, lag in used]),
                         float(1 - 2 * w @ aim[:n] + w @ matrix[:n, :n] @ w)))
    assert any(row[0] == -180 for row in want) and any(row[1] == 89 for row in want)
    assert_same_rows(kriging.space_time_kriging(spark, root).collect(), want)
