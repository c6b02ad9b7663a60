"""Each analysis job against its SQL statement over the same tables (sf0.01)."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from windmark.plans import analysis, parsing, quality

CASES = [
    (analysis.monthly_means, analysis.MONTHLY_MEANS_SQL),
    (analysis.csv_monthly_means, analysis.CSV_MONTHLY_MEANS_SQL),
    (analysis.location_means, analysis.LOCATION_MEANS_SQL),
    (analysis.daily_means, analysis.DAILY_MEANS_SQL),
    (analysis.unpivot_measures_job, analysis.UNPIVOT_MEASURES_SQL),
    (analysis.heatmap_layer, analysis.HEATMAP_LAYER_SQL),
    (analysis.all_measures_monthly_means, analysis.ALL_MEASURES_MONTHLY_MEANS_SQL),
    (analysis.csv_location_series, analysis.CSV_LOCATION_SERIES_SQL),
    (analysis.write_results, analysis.WRITE_RESULTS_SQL),
    (parsing.parse_observed_at_job, parsing.PARSE_OBSERVED_AT_SQL),
    (parsing.month_key_job, parsing.MONTH_KEY_SQL),
    (parsing.coerce_numeric_job, parsing.COERCE_NUMERIC_SQL),
    (parsing.drop_header_rows_job, parsing.DROP_HEADER_ROWS_SQL),
    (parsing.project_location_job, parsing.PROJECT_LOCATION_SQL),
    (parsing.project_location_month_job, parsing.PROJECT_LOCATION_MONTH_SQL),
    (parsing.point_geometry_job, parsing.POINT_GEOMETRY_SQL),
    (parsing.quarantine_bad_rows, parsing.QUARANTINE_BAD_ROWS_SQL),
    (quality.measure_coverage, quality.MEASURE_COVERAGE_SQL),
    (quality.flag_counts, quality.FLAG_COUNTS_SQL),
    (quality.colocated_stations, quality.COLOCATED_STATIONS_SQL),
    (quality.location_text_variants, quality.LOCATION_TEXT_VARIANTS_SQL),
    (quality.duplicate_file_loads, quality.DUPLICATE_FILE_LOADS_SQL),
    (quality.repeated_lines, quality.REPEATED_LINES_SQL),
    (quality.late_corrections, quality.LATE_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, duck, job, sql):
    assert_same_rows(job(spark, tables), duck, sql)


def test_station_csv_files_give_the_same_means(spark, tmp_path):
    import os

    from tests.conftest import data_dir, rows_of_spark

    tables = data_dir("odd")
    lines = spark.read.parquet(f"{tables}/obs_lines.parquet").orderBy("file_name", "line_no").collect()
    files = {}
    for r in lines:
        files.setdefault(r.file_name, []).append(r.line)
    for name, body in files.items():
        path = tmp_path / "files" / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_text("".join(line + "\n" for line in body), encoding="utf-8")
    got = analysis.monthly_means_of_files(spark, str(tmp_path / "files" / "*" / "*.csv"))
    assert rows_of_spark(got) == rows_of_spark(analysis.monthly_means(spark, tables))


def test_request_heatmaps_cover_all_selected_measures(spark, tables):
    from tests.conftest import rows_of_spark
    from windmark.operators import aggregates as agg
    from windmark.operators.measures import request_measures
    from windmark.plans.listings import requests_of

    chosen = sorted({r.column_name for r in request_measures(requests_of(spark, tables)).collect()})
    values = analysis.location_values(analysis.lines_of(spark, tables), chosen)
    want = agg.heatmap_layer(values, with_points=False)
    got = analysis.request_heatmaps(spark, tables)
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))
