"""Acquisition: listing -> seeded manifest -> fetched files -> one archive per run request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windmark.functions.urls import source_urls
from windmark.operators import sampling
from windmark.plans.listings import pages_of, requests_of
from windmark.session import run_dir
from windmark.sources import listings
from windmark.sources.fetch import FETCH_TASKS, FETCHED_SCHEMA, fetch_files, pack_fetched


def fetched_table(spark: SparkSession, urls: DataFrame, out: str, parallelism: int = FETCH_TASKS,
                  timeout: float = 30.0) -> DataFrame:
    fetch_files(urls, parallelism, timeout).write.mode("overwrite").parquet(out)
    return spark.read.schema(FETCHED_SCHEMA).parquet(out)


def fetch_manifest_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         parallelism: int = FETCH_TASKS, timeout: float = 30.0) -> DataFrame:
    """Fetch every URL of the listings' seeded manifests once; record content, size and error."""
    return fetch_manifest_files_from(spark, pages_of(spark, tables_dir), out_dir, parallelism, timeout)


def fetch_manifest_files_from(spark: SparkSession, pages: DataFrame, out_dir: str | None = None,
                              parallelism: int = FETCH_TASKS, timeout: float = 30.0) -> DataFrame:
    """As :func:`fetch_manifest_files`, over a listing-pages DataFrame."""
    out = out_dir or run_dir(spark, "fetched")
    latest = listings.latest_snapshots(pages)
    manifest = sampling.sample_manifest(listings.csv_entries(listings.listing_entries(latest)))
    urls = manifest.select(source_urls("listing_url", "file_name").alias("url"))
    fetched = fetched_table(spark, urls, f"{out}/files", parallelism, timeout)
    return fetched.select("url", "n_bytes", "error", "content")


def year_sources(pages: DataFrame) -> DataFrame:
    """``year, file_name, url`` of every listed ``.csv`` file, one URL per year and name."""
    entries = listings.csv_entries(listings.listing_entries(pages))
    return (entries.select(listings.listing_year().alias("year"), "file_name",
                           source_urls("listing_url", "file_name").alias("url"))
            .groupBy("year", "file_name").agg(F.min("url").alias("url")))


def daily_acquisition(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      parallelism: int = FETCH_TASKS, timeout: float = 30.0) -> DataFrame:
    """Per run request: draw ``numfile`` listed files of its year, fetch them, pack one archive.

    Distinct URLs over all requests are fetched once.  An archive stores each
    drawn file once (in first-draw order); ``drawn``/``fetched``/``failed``
    count draws.  Files that could not be fetched are left out of the archive;
    requests with nothing to draw get no archive.
    """
    return daily_acquisition_from(spark, pages_of(spark, tables_dir), requests_of(spark, tables_dir), out_dir,
                                  parallelism, timeout)


def daily_acquisition_from(spark: SparkSession, pages: DataFrame, requests: DataFrame, out_dir: str | None = None,
                           parallelism: int = FETCH_TASKS, timeout: float = 30.0) -> DataFrame:
    """As :func:`daily_acquisition`, over listing-pages and run-request DataFrames."""
    out = out_dir or run_dir(spark, "acquisition")
    sources = year_sources(pages)
    draws = sampling.request_draws(requests)
    manifest = sampling.draw_with_replacement(draws, sources.select("year", "file_name"), ["year"])
    manifest = manifest.join(sources, ["year", "file_name"]).select("request_id", "draw", "file_name", "url")
    manifest.write.mode("overwrite").parquet(f"{out}/manifest")
    manifest = spark.read.parquet(f"{out}/manifest")
    fetched = fetched_table(spark, manifest, f"{out}/files", parallelism, timeout)
    # Bytes are joined once per distinct (request, file): a file drawn several
    # times is stored once, in the order of its first draw.
    firsts = manifest.groupBy("request_id", "file_name", "url").agg(F.min("draw").alias("draw"))
    ok = (firsts.join(fetched.where(F.col("error").isNull()).select("url", "content"), "url")
          .select(F.concat(F.lit("weather-"), F.col("request_id").cast("string"), F.lit(".zip")).alias("archive_name"),
                  "draw", F.col("file_name").alias("member"), "content"))
    pack_fetched(ok, f"{out}/archives").write.mode("overwrite").parquet(f"{out}/archive_index")
    archives = spark.read.parquet(f"{out}/archive_index")
    outcomes = manifest.join(fetched.select("url", "error"), "url")
    per_request = outcomes.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("drawn"), F.count_if(F.col("error").isNull()).alias("fetched"),
        F.count_if(F.col("error").isNotNull()).alias("failed"), F.first("error", ignorenulls=True).alias("error"))
    return per_request.join(
        archives.select(F.regexp_extract("archive_name", r"weather-(\d+)\.zip", 1).cast("bigint").alias("request_id"),
                        "archive_name", "members", "path"), "request_id", "left")
