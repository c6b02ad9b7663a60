"""Run requests carried out end to end."""

from __future__ import annotations

from tests.conftest import assert_same_rows
from windmark.plans import request_runs


def test_layers_match_their_sql_and_leftovers_are_reported(spark, duck, tables, tmp_path):
    out = str(tmp_path / "runs")
    got = request_runs.request_runs(spark, tables, out)
    manifest = spark.read.parquet(f"{out}/manifest")
    request_files = manifest.select("request_id", "file_name").distinct().toPandas()
    duck.register("request_files", request_files)
    assert_same_rows(got, duck, request_runs.REQUEST_LAYERS_SQL)
    assert got.count() > 0

    landed = {name for name, in duck.execute("SELECT DISTINCT file_name FROM obs_lines").fetchall()}
    missing = {(r.request_id, r.file_name) for r in spark.read.parquet(f"{out}/not_landed").collect()}
    assert missing == {(i, name) for i, name in request_files.itertuples(index=False) if name not in landed}
    idle = {r.request_id for r in spark.read.parquet(f"{out}/without_result").collect()}
    asked = {i for i, in duck.execute("SELECT request_id FROM analysis_requests").fetchall()}
    assert idle == asked - (set(request_files.request_id) & {r.request_id for r in request_runs.request_measures(
        request_runs.requests_of(spark, tables)).collect()})

    again = str(tmp_path / "again")
    request_runs.request_runs(spark, tables, again)
    assert spark.read.parquet(f"{again}/manifest").exceptAll(manifest).count() == 0
