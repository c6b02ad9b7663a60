"""Stations that stop reporting, watched over arriving station-file lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windmark.functions.times import epoch_seconds, parse_observed_at
from windmark.plans import sql_fragments as q
from windmark.session import run_dir
from windmark.sources.observations import LINES_SCHEMA, observations
from windmark.streaming.common import (
    append_unseen,
    overwrite_publisher,
    parquet_stream,
    read_published,
    run_available,
    table_source,
    use_rocksdb_state,
)

SILENT_SECONDS = 24 * 3600
ALERTS_SCHEMA = "station STRING, silent_since TIMESTAMP_NTZ, alerted_at TIMESTAMP_NTZ"


def reporting_days(lines: DataFrame) -> DataFrame:
    """``station, day, first_at, last_at``: the first and last report of each day with one.

    No silence fits between two reports of one day, so these rows are all that is kept.
    """
    obs = observations(lines, ["STATION", "DATE"], keep=()).select(
        F.col("STATION").alias("station"), parse_observed_at("DATE").alias("at"))
    return (obs.where("station is not null and at is not null").groupBy("station", F.to_date("at").alias("day"))
            .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at")))


def silences(days: DataFrame, now: dt.datetime | None) -> DataFrame:
    """``station, silent_since, resumed_at, seconds`` of every silence of over 24 hours.

    ``now`` is the latest report of any station, up to which silences without an end last.
    """
    following = F.lead("first_at").over(Window.partitionBy("station").orderBy("day"))
    until = F.coalesce("resumed_at", F.lit(now).cast("timestamp_ntz"))
    return (days.select("station", F.col("last_at").alias("silent_since"), following.alias("resumed_at"))
            .withColumn("seconds", epoch_seconds(until) - epoch_seconds("silent_since"))
            .where(F.col("seconds") > SILENT_SECONDS))


def silence_publisher(table_dir: str, alerts_dir: str):
    """A ``foreachBatch`` function that republishes all silences and appends alerts for new open ones."""
    publish_table = overwrite_publisher(table_dir)

    def publish(days: DataFrame, batch_id: int) -> None:
        spark = days.sparkSession
        days = days.persist()
        try:
            now = days.agg(F.max("last_at")).first()[0]
            publish_table(silences(days, now), batch_id)
        finally:
            days.unpersist()
        lasting = read_published(spark, table_dir).where("resumed_at is null").select(
            "station", "silent_since", F.lit(now).cast("timestamp_ntz").alias("alerted_at"))
        append_unseen(lasting, ["station", "silent_since"], alerts_dir)

    return publish


def start_silent_stations(spark: SparkSession, source_dir: str, table_dir: str, alerts_dir: str, checkpoint: str,
                          glob: str | None = None, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``table_dir`` equal to the silences in all lines seen so far, and raise alerts.

    ``alerts_dir`` receives one row per silence, while it lasts.  Lines may arrive in any
    order; late ones shorten, split or cancel silences in the table.
    """
    use_rocksdb_state(spark)
    spark.createDataFrame([], ALERTS_SCHEMA).write.mode("ignore").parquet(alerts_dir)
    lines = parquet_stream(spark, source_dir, LINES_SCHEMA, glob, max_files_per_trigger)
    writer = (reporting_days(lines).writeStream.outputMode("complete").foreachBatch(silence_publisher(table_dir, alerts_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_silent_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed lines into the table of silences, restart once, and return it."""
    out = run_dir(spark, "stream_silent_stations")
    source, glob = table_source(spark, tables_dir, "obs_lines")
    run_available(lambda: start_silent_stations(spark, source, f"{out}/table", f"{out}/alerts", f"{out}/checkpoint", glob=glob))
    return read_published(spark, f"{out}/table")


SILENT_STATIONS_SQL = f"""
WITH {q.observations_cte(['STATION', 'DATE'])},
r AS (SELECT DISTINCT STATION AS station, strptime(DATE, '%Y-%m-%dT%H:%M:%S') AS seen_at FROM obs
      WHERE STATION IS NOT NULL AND {q.valid_date('DATE')}),
s AS (SELECT station, seen_at AS silent_since, lead(seen_at) OVER (PARTITION BY station ORDER BY seen_at) AS resumed_at, max(seen_at) OVER () AS now FROM r)
SELECT station, silent_since, resumed_at, date_diff('second', silent_since, coalesce(resumed_at, now)) AS seconds
FROM s WHERE seconds > {SILENT_SECONDS}
"""
