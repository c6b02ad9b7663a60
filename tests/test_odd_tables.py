"""Jobs against their SQL over the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import duckdb
import pytest

from tests.conftest import TABLES, assert_same_rows, data_dir
from windmark.plans import analysis, climate, listings, parsing, quality
from windmark.streaming import observations as stream_observations

CASES = [
    (analysis.csv_monthly_means, analysis.CSV_MONTHLY_MEANS_SQL),
    (analysis.heatmap_layer, analysis.HEATMAP_LAYER_SQL),
    (analysis.csv_location_series, analysis.CSV_LOCATION_SERIES_SQL),
    (parsing.coerce_numeric_job, parsing.COERCE_NUMERIC_SQL),
    (parsing.point_geometry_job, parsing.POINT_GEOMETRY_SQL),
    (parsing.quarantine_bad_rows, parsing.QUARANTINE_BAD_ROWS_SQL),
    (quality.flag_counts, quality.FLAG_COUNTS_SQL),
    (quality.colocated_stations, quality.COLOCATED_STATIONS_SQL),
    (quality.location_text_variants, quality.LOCATION_TEXT_VARIANTS_SQL),
    (quality.duplicate_file_loads, quality.DUPLICATE_FILE_LOADS_SQL),
    (quality.repeated_lines, quality.REPEATED_LINES_SQL),
    (quality.late_corrections, quality.LATE_CORRECTIONS_SQL),
    (climate.monthly_departures, climate.MONTHLY_DEPARTURES_SQL),
    (climate.wind_rose, climate.WIND_ROSE_SQL),
    (climate.daily_summary_check, climate.DAILY_SUMMARY_CHECK_SQL),
    (climate.station_month_coverage, climate.STATION_MONTH_COVERAGE_SQL),
    (stream_observations.stream_current_conditions, stream_observations.CURRENT_CONDITIONS_SQL),
    (listings.listing_entries, listings.LISTING_ENTRIES_SQL),
    (listings.listing_snapshot_changes, listings.LISTING_SNAPSHOT_CHANGES_SQL),
    (listings.unlanded_listed_files, listings.UNLANDED_LISTED_FILES_SQL),
    (listings.select_measures_job, listings.SELECT_MEASURES_SQL),
]


@pytest.fixture(scope="module")
def odd_duck():
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir('odd')}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, odd_duck, job, sql):
    assert_same_rows(job(spark, data_dir("odd")), odd_duck, sql)
