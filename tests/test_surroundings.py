"""Nearest locations and the filled heatmap, against searches over all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from windmark.operators import storms
from windmark.operators.neighbours import grid_points_around, nearest_neighbours
from windmark.plans import surroundings


def _km(a, b):
    (y1, x1), (y2, x2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_jobs_match_their_sql(spark, duck, tables):
    assert_same_rows(surroundings.nearest_location_check(spark, tables), duck, surroundings.NEAREST_LOCATION_CHECK_SQL)
    assert_same_rows(surroundings.heatmap_surface(spark, tables), duck, surroundings.HEATMAP_SURFACE_SQL)


def test_nearest_across_the_date_line_and_the_poles(spark, tmp_path):
    rng = random.Random(2)
    points = [(90.0, 0.0), (89.9, 170.0), (89.9, -10.0), (-90.0, 5.0), (-60.0, 0.0), (0.0, 180.0), (0.1, -179.9), (0.0, 0.0), (0.0, 0.01)]
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    rows = [(1, *p, str(p)) for p in points] + [(2, 5.0, 5.0, "alone"), (3, 10.0, 0.0, "a"), (3, -80.0, 179.0, "b")]
    got = nearest_neighbours(spark.createDataFrame(rows, "g int, y double, x double, name string"), "g", ["name"], str(tmp_path / "search")).collect()
    first = {(r.y, r.x): r for r in got if r.g == 1}
    assert len(first) == len(points)
    for p in points:
        want = min(_km(p, other) for other in points if other != p)
        assert first[p].distance_km == pytest.approx(want, abs=1e-6)
    assert sorted((r.name, round(r.distance_km)) for r in got if r.g != 1) == [(n, round(_km((10, 0), (-80, 179)))) for n in "ab"]


def test_grid_points_within_a_circle(spark):
    points = [(0.0, 179.7), (88.0, 10.5), (-90.0, 0.0), (45.5, -180.0), (0.2, 0.2)]
    got = grid_points_around(spark.createDataFrame(points, "y double, x double"), 500.0).select(
        "y", "x", "grid_latitude", F.col("grid_longitude").cast("int")).collect()
    want = {(*p, y, x) for p in points for y in range(-89, 90) for x in range(-180, 180) if _km(p, (y, x)) <= 500}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


@pytest.mark.parametrize("seed", [1, 2])
def test_storms_against_linking_all_pairs(spark, tmp_path, seed):
    rng = random.Random(seed)
    # Made-up stations, some close together, on both sides of the date line and around the pole.
    stations = [(f"{y + rng.uniform(-2, 2):.3f}", f"{x + rng.uniform(-1.5, 1.5):.3f}")
                for y, x in [(45, 7), (0, 178.4), (0, -178.4), (87.9, 30), (87.9, -150)] for _ in range(7)]
    stations += [("45.0", "7.0"), ("45.00", "7.0"), ("91", "0"), (None, "3")]
    start = dt.datetime(2023, 1, 31, 18)
    rows = [(*rng.choice(stations), start + dt.timedelta(minutes=30 * rng.randrange(160)), rng.choice([3.0, 25.0, 31.0, 40.5, None])) for _ in range(330)]
    rows += rows[:20]
    strong = [r for r in rows if (r[3] or 0) >= 25 and r[0] not in (None, "91")]
    linked = lambda a, b: abs(a[2] - b[2]) <= dt.timedelta(hours=3) and _km(*[(float(r[0]), float(r[1])) for r in (a, b)]) <= 200
    want, left = set(), list(strong)
    while left:
        storm, work = [], [left.pop()]
        while work:
            one = work.pop()
            storm.append(one)
            work += [r for r in left if linked(one, r)]
            left = [r for r in left if not linked(one, r)]
        first, last = min(storm, key=lambda r: (r[2], r[:2])), min(storm, key=lambda r: (start - r[2], r[:2]))
        want.add((first[2], *first[:2], last[2], *last[:2], len(storm), len({r[:2] for r in storm}), max(r[3] for r in storm)))
    frame = spark.createDataFrame(rows, "latitude string, longitude string, observed_at timestamp_ntz, wind_speed double")
    got = storms.storm_tracks(frame, str(tmp_path / "storms")).collect()
    assert len(want) > 5 and len(got) == len(want) and {tuple(r) for r in got} == want
    assert storms.storm_tracks(frame.limit(0), str(tmp_path / "none")).count() == 0
