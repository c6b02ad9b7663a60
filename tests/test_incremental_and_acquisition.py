"""Upserting monthly means in loads, and acquisition through a file:// mirror of landed files."""

from __future__ import annotations

import http.client
import os
import zipfile

from pyspark.sql import functions as F

from tests.conftest import data_dir, rows_of_spark
from windmark.plans import acquisition, analysis, incremental
from windmark.plans.listings import pages_of, requests_of


def test_upsert_in_loads_equals_all_at_once(spark, tmp_path):
    tables = data_dir("odd")
    got = incremental.upsert_monthly_means(spark, tables, str(tmp_path / "store"), loads=2)
    assert rows_of_spark(got) == rows_of_spark(analysis.monthly_means(spark, tables))
    again = incremental.upsert_monthly_means(spark, tables, str(tmp_path / "store3"), loads=3)
    assert rows_of_spark(again) == rows_of_spark(analysis.monthly_means(spark, tables))


def _mirror(spark, tables, root):
    """Writes each landed station file under root/access/<year>/<station>.csv (test input)."""
    lines = spark.read.parquet(f"{tables}/obs_lines.parquet").dropDuplicates(["file_name", "line_no"]).collect()
    files = {}
    for r in sorted(lines, key=lambda r: (r.file_name, r.line_no)):
        files.setdefault(r.file_name, []).append(r.line)
    for name, body in files.items():
        path = os.path.join(root, "access", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in body))
    return files


def test_acquisition_through_a_file_mirror(spark, tmp_path):
    tables = data_dir("sf0.01")
    root = str(tmp_path / "mirror")
    files = _mirror(spark, tables, root)
    pages = pages_of(spark, tables).withColumn(
        "listing_url", F.regexp_replace("listing_url", r"^https://[^/]+", f"file://{root}"))
    result = acquisition.daily_acquisition_from(spark, pages, requests_of(spark, tables),
                                                str(tmp_path / "run")).collect()
    assert result and all(r.drawn == r.fetched + r.failed for r in result)
    packed = [r for r in result if r.archive_name]
    assert packed
    for r in packed:
        with zipfile.ZipFile(r.path) as z:
            names = z.namelist()
            assert len(names) == len(set(names)) == r.members <= r.fetched
            for n in names:
                year = None
                for key in files:
                    if key.endswith("/" + n):
                        year = key
                assert year is not None
    fetched = acquisition.fetch_manifest_files_from(spark, pages, str(tmp_path / "fetch")).collect()
    assert all((r.error is None) == (r.content is not None) for r in fetched)
    assert any(r.error is None for r in fetched)


def test_fetch_records_http_errors_without_network(spark, tmp_path):
    urls = spark.createDataFrame([("https://invalid.example.invalid/x.csv",), ("file:///nonexistent/y.csv",)], "url string")
    from windmark.sources.fetch import fetch_files
    rows = fetch_files(urls, timeout=2).collect()
    assert len(rows) == 2 and all(r.error and r.content is None for r in rows)


class _Response:
    """Stands in for an answer of a web server."""

    status = 200

    def __init__(self, body):
        self.body = body

    def __enter__(self):
        return self

    def __exit__(self, *_):
        return False

    def read(self):
        if isinstance(self.body, Exception):
            raise self.body
        return self.body


def test_names_with_spaces_and_broken_transfers(monkeypatch):
    from windmark.sources.fetch import fetch_one

    asked = []
    answer = lambda body: lambda url, timeout: asked.append(url) or _Response(body)
    monkeypatch.setattr("urllib.request.urlopen", answer(b"data"))
    assert fetch_one("https://host.invalid/access/2024/my file%20é.csv", 1) == (b"data", None)
    assert asked == ["https://host.invalid/access/2024/my%20file%20%C3%A9.csv"]
    monkeypatch.setattr("urllib.request.urlopen", answer(http.client.IncompleteRead(b"da", 2)))
    content, error = fetch_one("https://host.invalid/a.csv", 1)
    assert content is None and error.startswith("IncompleteRead")
