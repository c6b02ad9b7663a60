"""Jobs over listing snapshots and run requests: entries, manifests, URLs, changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from windmark.functions.urls import source_urls
from windmark.operators import sampling
from windmark.operators.measures import request_measures, requests_without_measures
from windmark.plans.analysis import lines_of
from windmark.session import run_dir
from windmark.sources import listings

REQUESTS_SCHEMA = ("request_id BIGINT, requested_at TIMESTAMP, year INT, numfile INT, "
                   "fields ARRAY<STRING>, seed BIGINT")


def pages_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.read_pages(spark, f"{tables_dir}/listing_pages.parquet")


def requests_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(REQUESTS_SCHEMA).parquet(f"{tables_dir}/analysis_requests.parquet")


def listing_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station file names listed on each fetched index page, by position."""
    return listings.listing_entries(pages_of(spark, tables_dir))


def sample_manifest(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """``n`` seeded draws with replacement per listing, from the .csv entries of its latest snapshot."""
    latest = listings.latest_snapshots(pages_of(spark, tables_dir))
    entries = listings.csv_entries(listings.listing_entries(latest))
    return sampling.sample_manifest(entries, n, seed)


def source_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download URL of every distinct listed file: the listing's directory plus the file name."""
    entries = listings.listing_entries(pages_of(spark, tables_dir)).select("listing_url", "file_name").distinct()
    return entries.select("listing_url", "file_name", source_urls("listing_url", "file_name").alias("url"))


def year_entries(pages: DataFrame) -> DataFrame:
    """Distinct ``.csv`` names listed for each year, over every status-200 snapshot.

    A page counts for every numeric directory segment of its URL path.
    """
    entries = listings.csv_entries(listings.listing_entries(pages))
    path = F.regexp_extract("listing_url", r"^[a-z]+://[^/]*(/.*)$", 1)
    segments = F.regexp_extract_all(path, F.lit(r"/(\d+)(?=/)"), 1)
    return entries.select(F.explode(F.array_distinct(segments)).alias("year"), "file_name").distinct()


def request_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run request, its seeded draws of station files from its year's listings."""
    draws = sampling.request_draws(requests_of(spark, tables_dir))
    picked = sampling.draw_with_replacement(draws, year_entries(pages_of(spark, tables_dir)), ["year"])
    return picked.select("request_id", F.col("draw").cast("int").alias("draw"), "file_name")


def select_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run request, the hourly measure columns its field patterns select.

    Requests that select none are written to the run's ``nothing_selected`` table.
    """
    requests = requests_of(spark, tables_dir)
    requests_without_measures(requests).write.parquet(f"{run_dir(spark, 'select_measures')}/nothing_selected")
    return request_measures(requests)


def requests_selecting_nothing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run requests whose field patterns select no hourly measure, with the reason."""
    return requests_without_measures(requests_of(spark, tables_dir))


def distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run requests with quick identical resubmissions collapsed into the first."""
    return sampling.distinct_requests(requests_of(spark, tables_dir))


def listing_snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files added to or removed from each listing between consecutive snapshots."""
    entries = listings.csv_entries(listings.listing_entries(pages_of(spark, tables_dir)))
    entries = entries.select("listing_url", "fetched_at", "file_name").distinct()
    snaps = (pages_of(spark, tables_dir).where(F.col("status") == 200)
             .select("listing_url", "fetched_at").distinct())
    w = Window.partitionBy("listing_url").orderBy("fetched_at")
    snaps = snaps.withColumn("prev_at", F.lag("fetched_at").over(w))
    current = entries.join(snaps, ["listing_url", "fetched_at"])
    previous = (entries.withColumnRenamed("fetched_at", "prev_at")
                .join(snaps.where(F.col("prev_at").isNotNull()), ["listing_url", "prev_at"]))
    added = current.join(previous.select("listing_url", "fetched_at", "file_name"),
                         ["listing_url", "fetched_at", "file_name"], "left_anti")
    removed = previous.join(current.select("listing_url", "fetched_at", "file_name"),
                            ["listing_url", "fetched_at", "file_name"], "left_anti")
    return (added.select("listing_url", "fetched_at", "file_name", F.lit("added").alias("change"))
            .unionByName(removed.select("listing_url", "fetched_at", "file_name", F.lit("removed").alias("change"))))


def unlanded_listed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed station files of each year that have no landed lines yet."""
    listed = (listings.csv_entries(listings.listing_entries(pages_of(spark, tables_dir)))
              .select(listings.listing_year().alias("year"), "file_name").distinct())
    landed = (lines_of(spark, tables_dir).select("file_name").distinct()
              .select(F.substring_index("file_name", "/", 1).alias("year"),
                      F.regexp_extract("file_name", r"^[^/]*/(.*)$", 1).alias("file_name")))
    return listed.join(landed, ["year", "file_name"], "left_anti")


_ENTRIES = r"""
ok AS (SELECT DISTINCT listing_url, fetched_at, html FROM listing_pages WHERE status = 200),
t AS (SELECT listing_url, fetched_at,
             regexp_extract_all(regexp_extract(html, '(?is)<table\b.*?</table\s*>', 0), '(?is)<tr\b.*?</tr\s*>', 0) AS r
      FROM ok),
e AS (SELECT listing_url, fetched_at, CAST(i - 1 AS INTEGER) AS pos,
             trim(replace(replace(replace(replace(replace(replace(
               regexp_replace(regexp_extract(r[i + 2], '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>', 1), '<[^>]*>', '', 'g'),
               '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'),
               ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS file_name
      FROM t, range(1, CASE WHEN len(r) >= 5 THEN len(r) - 3 ELSE 1 END) AS g(i))
"""

LISTING_ENTRIES_SQL = f"WITH {_ENTRIES} SELECT listing_url, fetched_at, pos, file_name FROM e"

SOURCE_URLS_SQL = f"""
WITH {_ENTRIES}
SELECT DISTINCT listing_url, file_name, regexp_extract(listing_url, '^(.*/)', 1) || file_name AS url FROM e
"""

LISTING_SNAPSHOT_CHANGES_SQL = f"""
WITH {_ENTRIES},
c AS (SELECT DISTINCT listing_url, fetched_at, file_name FROM e WHERE file_name LIKE '%.csv'),
s AS (SELECT listing_url, fetched_at, lag(fetched_at) OVER (PARTITION BY listing_url ORDER BY fetched_at) AS prev_at
      FROM (SELECT DISTINCT listing_url, fetched_at FROM listing_pages WHERE status = 200))
SELECT s.listing_url, s.fetched_at, c.file_name, 'added' AS change FROM s JOIN c USING (listing_url, fetched_at)
WHERE NOT EXISTS (SELECT 1 FROM c p WHERE p.listing_url = s.listing_url AND p.fetched_at = s.prev_at
                  AND p.file_name = c.file_name)
UNION ALL
SELECT s.listing_url, s.fetched_at, p.file_name, 'removed' FROM s JOIN c p ON p.listing_url = s.listing_url
  AND p.fetched_at = s.prev_at
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.listing_url = s.listing_url AND c.fetched_at = s.fetched_at
                  AND c.file_name = p.file_name)
"""

UNLANDED_LISTED_FILES_SQL = f"""
WITH {_ENTRIES},
listed AS (SELECT DISTINCT regexp_extract(listing_url, '/access/([^/]+)/', 1) AS year, file_name FROM e
           WHERE file_name LIKE '%.csv'),
landed AS (SELECT DISTINCT split_part(file_name, '/', 1) AS year,
                  regexp_extract(file_name, '^[^/]*/(.*)$', 1) AS file_name FROM obs_lines)
SELECT year, file_name FROM listed EXCEPT SELECT year, file_name FROM landed
"""

SELECT_MEASURES_SQL = """
WITH m AS (SELECT * FROM (VALUES
  (8, 'HourlyAltimeterSetting'), (9, 'HourlyDewPointTemperature'), (10, 'HourlyDryBulbTemperature'),
  (11, 'HourlyPrecipitation'), (12, 'HourlyPresentWeatherType'), (13, 'HourlyPressureChange'),
  (14, 'HourlyPressureTendency'), (15, 'HourlyRelativeHumidity'), (16, 'HourlySkyConditions'),
  (17, 'HourlySeaLevelPressure'), (18, 'HourlyStationPressure'), (19, 'HourlyVisibility'),
  (20, 'HourlyWetBulbTemperature'), (21, 'HourlyWindDirection'), (22, 'HourlyWindGustSpeed'),
  (23, 'HourlyWindSpeed')) v(idx, column_name)),
p AS (SELECT request_id, unnest(fields) AS pattern FROM analysis_requests)
SELECT DISTINCT request_id, CAST(idx AS INTEGER) AS idx, column_name FROM p, m
WHERE pattern IS NOT NULL AND contains(lower(column_name), lower(pattern))
"""
