"""Streams fed in several arrivals, restarted between them, must equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pyarrow as pa
from pyspark.sql import functions as F

from tests.conftest import data_dir, rows_of_spark
from windmark.plans import analysis, archives as archive_jobs, listings as listing_jobs
from windmark.sources import archives as archive_sources
from windmark.streaming import archives as sa
from windmark.streaming import observations as so
from windmark.streaming.common import read_published, run_available


def _stage(df, folder, parts, key):
    """Writes ``df`` as ``parts`` arrivals (split on ``key``) and yields after each one lands."""
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i).coalesce(1).write.mode("append").parquet(folder)
        yield i


def test_monthly_means_stream_equals_batch_after_restarts(spark, tmp_path):
    tables = data_dir("sf0.01")
    lines = spark.read.parquet(f"{tables}/obs_lines.parquet")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for _ in _stage(lines, src, 3, "file_name"):
        run_available(lambda: so.start_monthly_means(spark, src, f"{out}/table", f"{out}/ck"), restarts=0)
    assert rows_of_spark(read_published(spark, f"{out}/table")) == rows_of_spark(analysis.monthly_means(spark, tables))


def test_only_reports_that_can_be_the_latest_are_compared():
    batches = [(["a", "b", "a", "a"], [3, 1, 5, 5]), (["b", "a", "c"], [2, 4, 1])]
    arrays = [(pa.array(stations), pa.array(times, pa.timestamp("us"))) for stations, times in batches]
    assert [found.to_pylist() for found in so._not_outdated(iter(arrays))] == [[False, True, True, True], [True, False, True]]


def test_heatmap_and_location_streams_equal_batch(spark, tmp_path):
    tables = data_dir("odd")
    lines = spark.read.parquet(f"{tables}/obs_lines.parquet")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for _ in _stage(lines, src, 2, "line_no"):
        run_available(lambda: so.start_heatmap(spark, src, f"{out}/heat", f"{out}/ck1"), restarts=0)
        run_available(lambda: so.start_location_counts(spark, src, f"{out}/loc", f"{out}/ck2"), restarts=0)
    monthly = analysis.monthly_means(spark, tables)
    want = so.heatmap_from_monthly(monthly)
    assert rows_of_spark(read_published(spark, f"{out}/heat")) == rows_of_spark(want)
    want_loc = analysis.csv_location_series(spark, tables).drop("n_numeric")
    assert rows_of_spark(read_published(spark, f"{out}/loc")) == rows_of_spark(want_loc)


def test_archive_streams_skip_redeliveries_and_equal_batch(spark, tmp_path):
    tables = data_dir("sf0.1")
    archives = spark.read.parquet(f"{tables}/station_archives.parquet")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    # Every archive is delivered twice, in separate arrivals.
    for _ in _stage(archives.unionByName(archives), src, 3, "delivered_at"):
        run_available(lambda: sa.start_archive_ingest(spark, src, f"{out}/lines", f"{out}/ck1"), restarts=0)
        run_available(lambda: sa.start_archive_monthly_means(spark, f"{out}/lines", f"{out}/means", f"{out}/ck2"),
                      restarts=0)
    landed = spark.read.parquet(f"{out}/lines").where("reason IS NULL").drop("reason")
    assert rows_of_spark(landed) == rows_of_spark(archive_jobs.scan_archives(spark, tables))
    assert rows_of_spark(read_published(spark, f"{out}/means")) == rows_of_spark(
        archive_jobs.archive_monthly_means(spark, tables))


def test_listing_stream_first_seen(spark, tmp_path):
    tables = data_dir("odd")
    pages = spark.read.parquet(f"{tables}/listing_pages.parquet")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for _ in _stage(pages, src, 3, "fetched_at"):
        def both():
            table, queue = sa.start_listing_entries(spark, src, f"{out}/table", f"{out}/queue", f"{out}/ck")
            queue.awaitTermination()
            return table
        run_available(both, restarts=0)
    entries = listing_jobs.listing_entries(spark, tables).where(F.col("file_name").endswith(".csv"))
    want = entries.groupBy("listing_url", "file_name").agg(
        F.min("fetched_at").alias("first_seen"), F.countDistinct("fetched_at").alias("snapshots"))
    assert rows_of_spark(read_published(spark, f"{out}/table")) == rows_of_spark(want)
    queued = spark.read.parquet(f"{out}/queue")
    assert queued.count() == want.count() == queued.select("listing_url", "file_name").distinct().count()


def test_registered_stream_jobs_run_over_whole_tables(spark):
    tables = data_dir("sf0.01")
    assert rows_of_spark(so.stream_monthly_means(spark, tables)) == rows_of_spark(
        analysis.monthly_means(spark, tables))
    assert sa.stream_archive_ingest(spark, tables).count() == archive_jobs.scan_archives(spark, tables).count()


def test_registered_streams_accept_table_folders(spark, tmp_path):
    tables = data_dir("sf0.001")
    folder = tmp_path / "tables"
    for t in ("obs_lines", "listing_pages"):
        spark.read.parquet(f"{tables}/{t}.parquet").repartition(3).write.parquet(str(folder / f"{t}.parquet"))
    assert rows_of_spark(so.stream_location_series(spark, str(folder))) == rows_of_spark(
        so.stream_location_series(spark, tables))
    assert sa.stream_listing_entries(spark, str(folder)).count() == sa.stream_listing_entries(spark, tables).count()


def test_zip_files_landing_in_a_folder(spark, tmp_path):
    from windmark.sources import archives as arc

    lines = spark.read.parquet(f"{data_dir('odd')}/obs_lines.parquet")
    packed = str(tmp_path / "packed")
    arc.pack_archives(lines, packed, files_per_archive=5, work_dir=str(tmp_path / "w")).collect()
    names = sorted(p.name for p in (tmp_path / "packed").glob("*.zip"))
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    for half in (names[: len(names) // 2], names[len(names) // 2:]):
        for n in half:
            (landing / n).write_bytes((tmp_path / "packed" / n).read_bytes())
        run_available(lambda: sa.start_zip_ingest(spark, str(landing), f"{out}/lines", f"{out}/ck"))
    got = spark.read.parquet(f"{out}/lines").where("reason IS NULL").drop("reason")
    batch = spark.read.format("binaryFile").load(str(landing)).select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("archive_name"), F.col("modificationTime").alias("delivered_at"), "content")
    assert rows_of_spark(got) == rows_of_spark(arc.scan_archives(batch))
    assert got.count() == lines.count()


def test_csv_files_landing_in_a_folder(spark, tmp_path):
    tables = data_dir("odd")
    rows = spark.read.parquet(f"{tables}/obs_lines.parquet").orderBy("file_name", "line_no").collect()
    files = {}
    for r in rows:
        files.setdefault(r.file_name, []).append(r.line)
    names = sorted(files)
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    for part in (names[::2], names[1::2]):
        for name in part:
            path = landing / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text("".join(line + "\n" for line in files[name]), encoding="utf-8")
        run_available(lambda: so.start_csv_monthly_means(spark, str(landing), f"{out}/t", f"{out}/ck"))
    assert rows_of_spark(read_published(spark, f"{out}/t")) == rows_of_spark(analysis.monthly_means(spark, tables))


def test_the_earliest_delivery_of_a_name_counts(spark, tmp_path):
    # Archives made up for the test: every name comes several times, with other content each time.
    def delivery(name, day, text):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as archive:
            archive.writestr("a.csv", f'"{text}"\n')
        return name, dt.datetime(2024, 1, day), out.getvalue()

    schema, src, out = "archive_name string, delivered_at timestamp, content binary", str(tmp_path / "src"), str(tmp_path / "out")
    first = [delivery(f"{i}.zip", day, f"{i} on {day}") for i in range(12) for day in (3, 1, 2)]
    second = [delivery(f"{i}.zip", 4, f"{i} late") for i in range(0, 15, 2)]
    for batch in (first, second):
        spark.createDataFrame(batch, schema).repartition(3).write.mode("append").parquet(src)
        run_available(lambda: sa.start_archive_ingest(spark, src, f"{out}/lines", f"{out}/ck"))
    got = spark.read.parquet(f"{out}/lines").where("reason IS NULL").drop("reason")
    want = archive_sources.scan_archives(spark.createDataFrame(first + second, schema))
    assert rows_of_spark(got) == rows_of_spark(want) and got.count() == 14
