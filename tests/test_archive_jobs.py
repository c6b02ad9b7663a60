"""Archive jobs: unpacking against a plain-Python reading of the same archives, and packing round trips."""

from __future__ import annotations

import io
import zipfile

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, rows_of_spark
from windmark.plans import analysis, archives as jobs
from windmark.sources.archives import pack_archives


def _python_scan(scale):
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT ON (archive_name) archive_name, content "
        f"FROM '{data_dir(scale)}/station_archives.parquet'").fetchall()
    out = []
    for name, content in rows:
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            infos = archive.infolist()
        except zipfile.BadZipFile:
            continue
        for i, info in enumerate(infos):
            data = archive.read(info)
            text = data.decode("utf-8", errors="replace")
            if not text.lstrip("\ufeff").startswith('"'):
                continue
            pieces = text.split("\n")
            if pieces[-1] == "":
                pieces.pop()
            for n, p in enumerate(pieces, 1):
                p = p[:-1] if p.endswith("\r") else p
                if n == 1:
                    p = p.lstrip("\ufeff")
                out.append((name, i, info.filename, n, p))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_scan_archives_matches_python_reading(spark, scale):
    got = rows_of_spark(jobs.scan_archives(spark, data_dir(scale)))
    assert got == _python_scan(scale)


def test_inventory_counts_every_member(spark):
    inv = jobs.archive_member_inventory(spark, data_dir("sf0.1")).collect()
    by_archive = {}
    for r in inv:
        by_archive.setdefault(r.archive_name, []).append(r)
    assert all(len(v) == 10 or v[0].kind == "unreadable" for v in by_archive.values())
    csv_lines = sum(r.lines for r in inv if r.kind == "csv")
    assert csv_lines == jobs.scan_archives(spark, data_dir("sf0.1")).count()


def test_archive_monthly_means_equal_means_of_scanned_lines(spark, tmp_path):
    lines = jobs.scan_archives(spark, data_dir("sf0.1")).select(
        F.concat("archive_name", F.lit("/"), "member_index").alias("file_name"), "line_no", "line")
    lines.write.parquet(str(tmp_path / "obs_lines.parquet"))
    want = rows_of_spark(analysis.monthly_means(spark, str(tmp_path)))
    got = rows_of_spark(jobs.archive_monthly_means(spark, data_dir("sf0.1")))
    assert got == want and len(got) > 0


def test_daily_analysis_heatmap_is_scaled(spark, tmp_path):
    heat = jobs.daily_analysis(spark, data_dir("sf0.1"), str(tmp_path / "run")).collect()
    assert heat and all(r.measure == "WindSpeed" for r in heat)
    values = [r.value for r in heat if r.value is not None]
    assert all(r.lo == min(values) and r.hi == max(values) for r in heat)
    assert all(r.intensity is None if r.value is None else 0 <= r.intensity <= 1 for r in heat)
    for table in ("lines", "rejects", "location_series", "monthly_means", "heatmap"):
        assert (tmp_path / "run" / table).exists()


def test_pack_archives_round_trip(spark, tmp_path):
    tables = data_dir("sf0.01")
    summary = jobs.pack_archives(spark, tables, str(tmp_path / "packed")).collect()
    assert all(r.members <= 200 for r in summary)
    back = jobs.packed_lines(spark, str(tmp_path / "packed" / "archives"))
    original = spark.read.parquet(f"{tables}/obs_lines.parquet")
    assert sum(r.lines for r in summary) == original.count()
    ranked = lambda df: df.groupBy("file_name", "line").count()
    assert ranked(back).exceptAll(ranked(original)).count() == 0
    assert ranked(original).exceptAll(ranked(back)).count() == 0
    first = sorted((tmp_path / "packed" / "archives").glob("*.zip"))[0].read_bytes()
    jobs.pack_archives(spark, tables, str(tmp_path / "again"))
    assert (tmp_path / "again" / "archives" / sorted((tmp_path / "packed" / "archives").glob("*.zip"))[0].name
            ).read_bytes() == first


def test_pack_small_chunks_number_files_in_name_order(spark, tmp_path):
    from windmark.sources import archives as arc

    lines = spark.read.parquet(f"{data_dir('sf0.01')}/obs_lines.parquet")
    summary = arc.pack_archives(lines, str(tmp_path / "a"), files_per_archive=3,
                                work_dir=str(tmp_path / "w")).collect()
    files = sorted({r.file_name for r in lines.select("file_name").distinct().collect()})
    by_year = {}
    for f in files:
        by_year.setdefault(f.split("/")[0], []).append(f)
    want = {f"{y}-{i // 3}.zip": len(names[i:i + 3]) for y, names in by_year.items() for i in range(0, len(names), 3)}
    assert {r.archive_name: r.members for r in summary} == want
    back = jobs.packed_lines(spark, str(tmp_path / "a"))
    assert back.count() == lines.count()


def test_daily_analysis_equals_heatmap_of_archive_means(spark, tmp_path):
    from windmark.streaming.observations import heatmap_from_monthly

    tables = data_dir("sf0.1")
    got = jobs.daily_analysis(spark, tables, str(tmp_path / "run"))
    want = heatmap_from_monthly(jobs.archive_monthly_means(spark, tables))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_packing_does_not_depend_on_row_order(spark, tmp_path):
    # Some files hold several lines under one number.
    lines = spark.read.parquet(f"{data_dir('odd')}/obs_lines.parquet")
    packed = []
    for seed in (1, 2):
        out = tmp_path / str(seed)
        pack_archives(lines.orderBy(F.rand(seed)), str(out / "zips"), 5, str(out / "work")).collect()
        packed.append({path.name: path.read_bytes() for path in (out / "zips").glob("*.zip")})
    assert packed[0] == packed[1] and len(packed[0]) > 1
