"""Hand-computed results on a few made-up station files, and unit cases of the column functions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import _norm
from windmark.functions.numbers import coerce_numeric
from windmark.functions.times import month_key, parse_observed_at
from windmark.layout import DRY_BULB, LAYOUT, POSITION, WIND_SPEED
from windmark.operators import aggregates as agg
from windmark.operators.measures import NoMeasureSelected, select_measures
from windmark.operators.projections import month_readings, unpivot_measures
from windmark.sources.observations import parse_observations
from windmark.streaming import observations as so
from windmark.streaming.common import read_published, run_available

HEADER = ",".join(f'"{c}"' for c in LAYOUT)

# Made-up observations: (station, DATE, LATITUDE, LONGITUDE, dry bulb, wind speed).
GOLDEN = [
    ("A", "2023-01-01T00:51:00", "40.5", "-73.25", "30", "10"),
    ("A", "2023-01-15T12:51:00", "40.5", "-73.25", "34", "20"),
    ("A", "2023-01-31T23:59:00", "40.5", "-73.25", "35s", ""),
    ("A", "2023-02-01T00:00:00", "40.5", "-73.25", "40", "3"),
    ("A", "2023-03-12T02:30:00", "40.5", "-73.25", "50", "7s"),
    ("D", "2023-01-20T08:00:00", "40.5", "-73.25", "32", "0"),
    ("B", "2023-01-05T01:00:00", "-33.75", "151.0", "70", "4"),
    ("B", "2023-01-05T01:00:00", "-33.75", "151.0", "70", "4"),
    ("B", "2023-01-06T01:00:00", "-33.75", "151.0", "", "10"),
    ("B", "2024-01-06T01:00:00", "-33.75", "151.0", "80", "8"),
    ("C", "2023-06-01T00:00:00", "0.0", "10.0", "-5", ""),
    ("E", "2023-01-02T00:00:00", "40.50", "-73.25", "2", "1"),
]


def _line(station, date, lat, lon, temp, wind):
    fields = [""] * len(LAYOUT)
    fields[0], fields[1], fields[2], fields[3] = station, date, lat, lon
    fields[POSITION[DRY_BULB]], fields[POSITION[WIND_SPEED]] = temp, wind
    return ",".join(f'"{f}"' if f else "" for f in fields)


def golden_lines(spark, stations=None):
    rows, counters = [], {}
    for r in GOLDEN:
        if stations and r[0] not in stations:
            continue
        name = f"2023/{r[0]}.csv"
        if name not in counters:
            counters[name] = 1
            rows.append((name, 1, HEADER))
        counters[name] += 1
        rows.append((name, counters[name], _line(*r)))
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


MEASURES = select_measures(["windspeed", "drybulb"])


def test_select_measures_patterns():
    by = lambda ps: [POSITION[c] for c in select_measures(ps)]
    assert by(["LATITUDE", "LONGITUDE", "HourlyWindSpeed"]) == [23]
    assert by(["windspeed"]) == [23]
    assert by(["temperature"]) == [9, 10, 20]
    assert by(["pressure"]) == [13, 14, 17, 18]
    assert by(["speed", "wind"]) == [21, 22, 23]
    assert by(["hourly"]) == list(range(8, 24))
    with pytest.raises(NoMeasureSelected):
        select_measures(["DailyAverageWindSpeed"])


def test_monthly_means_golden(spark):
    monthly = agg.monthly_means(month_readings(golden_lines(spark), MEASURES), MEASURES)
    got = {(r.latitude, r.longitude, r.month): (_norm(r.dry_bulb_temperature), _norm(r.wind_speed))
           for r in monthly.collect()}
    assert got == {
        ("40.5", "-73.25", "2023-01"): (32.0, 10.0),
        ("40.5", "-73.25", "2023-02"): (40.0, 3.0),
        ("40.5", "-73.25", "2023-03"): (50.0, None),
        ("-33.75", "151.0", "2023-01"): (70.0, 6.0),
        ("-33.75", "151.0", "2024-01"): (80.0, 8.0),
        ("0.0", "10.0", "2023-06"): (-5.0, None),
        ("40.50", "-73.25", "2023-01"): (2.0, 1.0),
    }


def test_location_means_series_and_heatmap_golden(spark):
    lines = golden_lines(spark)
    monthly = agg.monthly_means(month_readings(lines, MEASURES), MEASURES)
    means = {(r.latitude, r.longitude): (r.months, _norm(r.dry_bulb_temperature), _norm(r.wind_speed))
             for r in agg.location_means(monthly, MEASURES).collect()}
    assert means == {("40.5", "-73.25"): (3, 40.666667, 6.5), ("-33.75", "151.0"): (2, 75.0, 7.0),
                     ("0.0", "10.0"): (1, -5.0, None), ("40.50", "-73.25"): (1, 2.0, 1.0)}
    obs = parse_observations(lines, ["LATITUDE", "LONGITUDE", "DATE", WIND_SPEED]).where("LATITUDE != 'LATITUDE'")
    readings = obs.select(F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"),
                          F.col("DATE").alias("date"), F.col(WIND_SPEED).alias("wind_speed"))
    counts = {(r.latitude, r.longitude): r.n for r in agg.location_series(readings).collect()}
    assert counts == {("40.5", "-73.25"): 6, ("-33.75", "151.0"): 4, ("0.0", "10.0"): 1, ("40.50", "-73.25"): 1}
    long = unpivot_measures(agg.location_means(monthly, MEASURES), MEASURES)
    assert long.count() == 8
    layers = {r.measure: r.n_points for r in agg.measure_layers(long).collect()}
    assert layers == {"DryBulbTemperature": 4, "WindSpeed": 4}
    heat = {(r.measure, r.latitude): _norm(r.intensity) for r in agg.heatmap_layer(long).collect()}
    assert heat[("DryBulbTemperature", "40.5")] == 0.570833
    assert heat[("WindSpeed", "40.5")] == 0.916667
    assert heat[("DryBulbTemperature", "-33.75")] == 1.0
    assert heat[("WindSpeed", "0.0")] is None
    assert heat[("DryBulbTemperature", "40.50")] == 0.0875
    assert heat[("WindSpeed", "40.50")] == 0.0


def test_two_arrivals_with_restart(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    expected = [(5, 15.0), (7, 10.0)]
    for stations, (rows, wind) in zip([{"A", "B"}, {"C", "D", "E"}], expected):
        golden_lines(spark, stations).coalesce(1).write.mode("append").parquet(src)
        run_available(lambda: so.start_monthly_means(spark, src, f"{out}/t", f"{out}/ck"), restarts=0)
        table = read_published(spark, f"{out}/t")
        assert table.count() == rows
        r = table.where("latitude = '40.5' AND month = '2023-01'").first()
        assert r.wind_speed == wind


NUMBERS = [("12", 12.0), ("-3.5", -3.5), ("+4", 4.0), (".5", 0.5), ("5.", 5.0), ("1e2", 100.0), (" 7 ", 7.0),
           ("", None), ("7s", None), ("T", None), ("M", None), ("*", None), ("VRB", None), ("1,000", None),
           ("5d", None), ("5f", None), ("0x1p3", None), ("1_000", None), ("NaN", None), ("inf", None),
           (None, None), ("1e999", float("inf"))]


def test_coerce_numeric_units(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBERS], "t string")
    got = [r.v for r in df.select(coerce_numeric("t").alias("v")).collect()]
    assert got == [v for _, v in NUMBERS]


DATES = [("2023-01-31T23:59:00", "2023-01"), ("2023-03-12T02:30:00", "2023-03"), ("2023-02-30T00:00:00", None),
         ("2023-01-05 01:00:00", None), ("2023-01-05T01:00:00Z", None), ("", None), ("2023-1-5T1:2:3", None),
         (None, None)]


def test_timestamps_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
        rows = df.select(parse_observed_at("t").alias("ts"), month_key("t").alias("m")).collect()
        assert [r.m for r in rows] == [m for _, m in DATES]
        assert rows[1].ts.hour == 2 and rows[1].ts.minute == 30
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_strict_parse_fails_on_invalid_date(spark):
    df = spark.createDataFrame([("2023-01-01T00:00:00",), ("2023-02-30T00:00:00",)], "t string")
    with pytest.raises(Exception, match="invalid DATE"):
        df.select(parse_observed_at("t", strict=True)).collect()


def test_csv_dialect_units(spark):
    lines = ['"1","X, Y","3"', '"1","","3"', '"1",,"3"', '"1","say ""hi"", ok","3"', '"1"', '\ufeff"1","2","3"\r']
    df = spark.createDataFrame([("f", i, s) for i, s in enumerate(lines)], "file_name string, line_no long, line string")
    got = [tuple(r)[2:5] for r in parse_observations(df, ["STATION", "DATE", "LATITUDE"]).orderBy("line_no").collect()]
    assert got == [("1", "X, Y", "3"), ("1", None, "3"), ("1", None, "3"), ("1", 'say "hi", ok', "3"),
                   ("1", None, None), ("1", "2", "3")]
