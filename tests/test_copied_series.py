"""Copied station series, against comparing all runs of all stations."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from windmark.operators.copied_series import copied_series

VALUES = ["temperature", "dew_point", "wind_speed"]
SCHEMA = "station string, observed_at timestamp_ntz, temperature string, dew_point string, wind_speed string"
START = dt.datetime(2023, 3, 1)


def _all_pairs(rows):
    series = defaultdict(list)
    for row in sorted({r for r in rows if None not in r}):
        series[row[0]].append(row[1:])
    runs = defaultdict(list)
    for station, found in series.items():
        for i in range(len(found) - 23):
            runs[tuple((r[0] - found[i][0], *r[1:]) for r in found[i:i + 24])].append((station, i, found[i][0]))
    shared = defaultdict(set)
    for same in runs.values():
        for a, i, at_a in same:
            for b, _, at_b in same:
                if a < b:
                    shared[a, b, int((at_b - at_a).total_seconds())].update(range(i, i + 24))
    return {(*key, len(places), series[key[0]][min(places)][0], series[key[0]][max(places)][0]) for key, places in shared.items()}


def _made_up_rows(seed):
    rng = random.Random(seed)
    hour = dt.timedelta(hours=1)
    own = [(START + i * hour, *[str(rng.randrange(40)) for _ in VALUES]) for i in range(200)]
    rows = [("A", *r) for r in own]
    rows += [("B", r[0] + 30 * hour, *r[1:]) for r in own[40:110]] + [("B", r[0] + 31 * hour, *r[1:]) for r in own[120:143]]
    rows += [("C", r[0] - 5 * hour, *r[1:]) for r in own if r[0].hour != 7]
    # Stuck sensors: one value for days, with a gap, and at another pace.
    rows += [("D", START + i * hour, "3", "1", "0") for i in range(90) if i != 40]
    rows += [("E", START + i * hour, "3", "1", "0") for i in range(10, 75)] + [("F", START + 2 * i * hour, "3", "1", "0") for i in range(40)]
    # Two reports at one time, repeated rows and nulls.
    rows += [("A", own[60][0], "x", "x", "x"), ("G", *own[0]), (None, *own[1]), ("A", own[3][0], None, "1", "1"), ("A", None, "1", "1", "1")]
    return rows + rows[:50]


@pytest.mark.parametrize("seed, block_readings", [(1, 10_000), (2, 30)])
def test_copies_against_all_pairs(spark, tmp_path, seed, block_readings):
    rows = _made_up_rows(seed)
    want = _all_pairs(rows)
    got = copied_series(spark.createDataFrame(rows, SCHEMA), VALUES, str(tmp_path / "work"), block_readings).collect()
    assert {("A", "B"), ("D", "E")} <= {w[:2] for w in want} and not any("F" in w[:2] for w in want)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_readings(spark, tmp_path):
    assert copied_series(spark.createDataFrame([], SCHEMA), VALUES, str(tmp_path / "work")).count() == 0
