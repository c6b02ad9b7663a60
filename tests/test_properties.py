"""Properties over generated lines: partitioning never changes results, means stay within their inputs."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import _norm, rows_of_spark
from windmark.layout import LAYOUT, POSITION, WIND_SPEED
from windmark.operators import aggregates as agg
from windmark.operators.projections import month_readings

NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")

# Generated field texts, including flags, blanks, bad dates and a header row.
dates = st.one_of(
    st.builds(lambda y, m, d, h: f"{y}-{m:02d}-{d:02d}T{h:02d}:51:00",
              st.sampled_from([2022, 2023]), st.integers(1, 12), st.integers(1, 31), st.integers(0, 23)),
    st.sampled_from(["", "2023-1-5T1:2:3", "2023-01-05 01:00:00", "2023-02-30T00:00:00"]),
)
winds = st.one_of(st.integers(0, 40).map(str), st.sampled_from(["", "7s", "M", "VRB", " 5 ", "1e1", "T"]))
coords = st.sampled_from([("44.20710", "-101.64830"), ("44.2071", "-101.6483"), ("0.0", "10.0")])
rows = st.lists(st.tuples(dates, coords, winds, st.booleans()), min_size=1, max_size=60)


def _line(date, coord, wind, header):
    if header:
        return ",".join(f'"{c}"' for c in LAYOUT)
    fields = [""] * len(LAYOUT)
    fields[POSITION["DATE"]], fields[POSITION["LATITUDE"]], fields[POSITION["LONGITUDE"]] = date, *coord
    fields[POSITION[WIND_SPEED]] = wind
    return ",".join(f'"{f}"' if f else "" for f in fields)


def _valid(d):
    if not re.match(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\Z", d):
        return False
    try:
        datetime.strptime(d, "%Y-%m-%dT%H:%M:%S")
        return True
    except ValueError:
        return False


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_monthly_means_properties(spark, generated):
    data = [("2023/x.csv", i + 1, _line(*r)) for i, r in enumerate(generated)]
    lines = spark.createDataFrame(data, "file_name string, line_no long, line string")
    wind = [WIND_SPEED]
    one = agg.monthly_means(month_readings(lines.coalesce(1), wind), wind)
    many = agg.monthly_means(month_readings(lines.repartition(5), wind), wind)
    assert rows_of_spark(one) == rows_of_spark(many)

    groups = defaultdict(list)
    for date, (lat, lon), w, header in generated:
        if header or not _valid(date):
            continue
        value = float(w) if NUMBER.match(w) else None
        groups[(lat, lon, date[:7])].append(value)
    want = {}
    for key, values in groups.items():
        counted = [v for v in values if v is not None]
        want[key] = (_norm(sum(counted) / len(counted)) if counted else None, len(counted))
    got = {(r.latitude, r.longitude, r.month): (_norm(r.wind_speed), r.wind_speed_n) for r in one.collect()}
    assert got == want
    for key, values in groups.items():
        counted = [v for v in values if v is not None]
        if counted:
            assert min(counted) - 1e-9 <= got[key][0] <= max(counted) + 1e-9
