"""Streams over arriving station-file lines: monthly means, heatmap, location counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windmark.functions.numbers import coerce_numeric
from windmark.functions.times import is_valid_date, parse_observed_at
from windmark.layout import DRY_BULB, WIND_SPEED
from windmark.plans import sql_fragments as q
from windmark.plans.analysis import MONTHLY_MEANS_SQL
from windmark.operators import aggregates as agg
from windmark.operators.projections import month_readings, unpivot_measures
from windmark.session import run_dir
from windmark.sources.observations import LINES_SCHEMA, observations
from windmark.streaming.common import (
    overwrite_publisher,
    parquet_stream,
    read_published,
    run_available,
    table_source,
    use_rocksdb_state,
)

WIND = [WIND_SPEED]


def _start(frame: DataFrame, publish, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = frame.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_means_stream(lines: DataFrame) -> DataFrame:
    """The running monthly means of a stream of lines; late rows revise their month."""
    return agg.monthly_means(month_readings(lines, WIND), WIND)


def start_monthly_means(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                        glob: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep ``table_dir`` equal to the monthly wind-speed means over all lines seen so far."""
    use_rocksdb_state(spark)
    lines = parquet_stream(spark, source_dir, LINES_SCHEMA, glob)
    return _start(monthly_means_stream(lines), overwrite_publisher(table_dir), checkpoint, available_now)


def heatmap_from_monthly(monthly: DataFrame) -> DataFrame:
    long = unpivot_measures(agg.location_means(monthly, WIND), WIND)
    return agg.heatmap_layer(long, with_points=False)


def start_heatmap(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                  glob: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep ``table_dir`` equal to the wind-speed heatmap table over all lines seen so far.

    The state is the per-(location, month) means; each batch rebuilds the
    location means and the scale from that complete table and republishes it.
    """
    use_rocksdb_state(spark)
    lines = parquet_stream(spark, source_dir, LINES_SCHEMA, glob)
    return _start(monthly_means_stream(lines), overwrite_publisher(table_dir, heatmap_from_monthly),
                  checkpoint, available_now)


def location_counts_stream(lines: DataFrame) -> DataFrame:
    obs = observations(lines, ["LATITUDE", "LONGITUDE", "DATE", WIND_SPEED], keep=())
    return obs.groupBy(F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.count(WIND_SPEED).alias("n_wind"),
        F.min("DATE").alias("first_date"), F.max("DATE").alias("last_date"))


def start_location_counts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                          glob: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep per-location reading counts and DATE range current in ``table_dir``."""
    use_rocksdb_state(spark)
    lines = parquet_stream(spark, source_dir, LINES_SCHEMA, glob)
    return _start(location_counts_stream(lines), overwrite_publisher(table_dir), checkpoint, available_now)


def _not_outdated(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Of stations and times, false where the same task has already seen or just got a later time of the station."""
    latest: dict[str, int] = {}
    for stations, times in batches:
        encoded, at = stations.dictionary_encode(), times.cast(pa.int64()).to_numpy()
        names, places = encoded.dictionary.to_pylist(), encoded.indices.to_numpy()
        newest = np.array([latest.get(name, np.iinfo(np.int64).min) for name in names], np.int64)
        np.maximum.at(newest, places, at)
        latest.update(zip(names, newest.tolist()))
        yield pa.array(at >= newest[places])


def current_conditions_stream(lines: DataFrame) -> DataFrame:
    """Per station, its report with the latest DATE; daily and monthly summaries are left out.

    Of reports at one time, the one furthest on in the greatest file name counts.  Values
    missing in that report stay null.
    """
    obs = observations(lines, ["STATION", "DATE", "LATITUDE", "LONGITUDE", "NAME", "REPORT_TYPE", DRY_BULB, WIND_SPEED],
                       keep=("file_name", "line_no", "line"))
    summary = F.coalesce(F.trim("REPORT_TYPE").isin("SOD", "SOM"), F.lit(False))
    report = F.struct(
        parse_observed_at("DATE").alias("observed_at"), "file_name", "line_no", "line",
        F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"), F.col("NAME").alias("name"),
        coerce_numeric(WIND_SPEED).alias("wind_speed"), coerce_numeric(DRY_BULB).alias("dry_bulb_temperature"))
    reports = obs.where(is_valid_date("DATE") & F.col("STATION").isNotNull() & ~summary).select(
        F.col("STATION").alias("station"), report.alias("report"))
    # Finding the greatest report sorts them, so those that cannot be it go first.  Which ones depends on what a task
    # reads together, so Spark must not move the filter.
    candidate = F.arrow_udf(_not_outdated, "boolean").asNondeterministic()
    latest = reports.where(candidate("station", "report.observed_at")).groupBy("station").agg(F.max("report").alias("report"))
    return latest.select("station", "report.*").drop("file_name", "line_no", "line")


def start_current_conditions(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                             glob: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep each station's latest report current in ``table_dir``; late lines never replace a later report."""
    use_rocksdb_state(spark)
    lines = parquet_stream(spark, source_dir, LINES_SCHEMA, glob)
    return _start(current_conditions_stream(lines), overwrite_publisher(table_dir), checkpoint, available_now)


def _run_over_table(spark: SparkSession, tables_dir: str, name: str, starter) -> DataFrame:
    out = run_dir(spark, name)
    source, glob = table_source(spark, tables_dir, "obs_lines")
    run_available(lambda: starter(spark, source, f"{out}/table", f"{out}/checkpoint", glob=glob))
    return read_published(spark, f"{out}/table")


def stream_monthly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed lines, restart once from the checkpoint, and return the published means."""
    return _run_over_table(spark, tables_dir, "stream_monthly_means", start_monthly_means)


def stream_heatmap_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed lines into the heatmap table, restart once, and return it."""
    return _run_over_table(spark, tables_dir, "stream_heatmap", start_heatmap)


def stream_location_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed lines into per-location counts, restart once, and return them."""
    return _run_over_table(spark, tables_dir, "stream_location_counts", start_location_counts)


def stream_current_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed lines into each station's latest report, restart once, and return them."""
    return _run_over_table(spark, tables_dir, "stream_current_conditions", start_current_conditions)


CURRENT_CONDITIONS_SQL = f"""
WITH {q.observations_cte(['STATION', 'DATE', 'LONGITUDE', 'NAME', 'REPORT_TYPE', DRY_BULB, WIND_SPEED],
                         keep='file_name, line_no, line')}
SELECT STATION AS station, strptime(DATE, '%Y-%m-%dT%H:%M:%S') AS observed_at, LATITUDE AS latitude,
       LONGITUDE AS longitude, NAME AS name, {q.number(WIND_SPEED)} AS wind_speed,
       {q.number(DRY_BULB)} AS dry_bulb_temperature
FROM obs
WHERE {q.valid_date('DATE')} AND STATION IS NOT NULL AND coalesce(trim(REPORT_TYPE), '') NOT IN ('SOD', 'SOM')
QUALIFY row_number() OVER (PARTITION BY STATION ORDER BY DATE DESC, file_name DESC, line_no DESC, line DESC) = 1
"""

LOCATION_COUNTS_SQL = f"""
WITH {q.observations_cte(['DATE', 'LONGITUDE', 'HourlyWindSpeed'])}
SELECT LATITUDE AS latitude, LONGITUDE AS longitude, count(*) AS n_readings, count(HourlyWindSpeed) AS n_wind,
       min(DATE) AS first_date, max(DATE) AS last_date
FROM obs GROUP BY ALL
"""

WIND_HEATMAP_SQL = f"""
WITH m AS ({MONTHLY_MEANS_SQL}),
loc AS (SELECT latitude, longitude, avg(wind_speed) AS value FROM m GROUP BY ALL),
b AS (SELECT min(value) AS lo, max(value) AS hi FROM loc)
SELECT 'WindSpeed' AS measure, latitude, longitude, value, lo, hi,
       CASE WHEN value IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (value - lo) / (hi - lo) END AS intensity
FROM loc, b
"""


def station_file_stream(spark: SparkSession, landing_dir: str, columns: list[str]) -> DataFrame:
    """Station CSV files arriving under ``landing_dir`` (``<year>/<station>.csv``), parsed with the declared layout."""
    from windmark.functions.text import CSV_OPTIONS
    from windmark.layout import LAYOUT, layout_ddl

    raw = (spark.readStream.schema(layout_ddl(LAYOUT)).options(**CSV_OPTIONS).option("header", "false")
           .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").csv(landing_dir))
    name = F.regexp_extract(F.input_file_name(), r"([^/]+/[^/]+)$", 1)
    return raw.select(name.alias("file_name"), *[F.col(f"`{c}`") for c in columns])


def start_csv_monthly_means(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep monthly wind-speed means current over station CSV files landing in a folder.

    Each new file is read once (the file source tracks paths); header rows are
    dropped wherever they occur and late rows revise their month.
    """
    from windmark.operators.projections import project_location_month
    from windmark.sources.observations import drop_header_rows

    use_rocksdb_state(spark)
    obs = drop_header_rows(station_file_stream(spark, landing_dir, ["DATE", "LATITUDE", "LONGITUDE", *WIND]))
    means = agg.monthly_means(project_location_month(obs, WIND), WIND)
    return _start(means, overwrite_publisher(table_dir), checkpoint, available_now)
