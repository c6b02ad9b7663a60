"""Run requests carried out end to end: drawn files, their means, and a heatmap per request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windmark.functions.numbers import coerce_numeric
from windmark.layout import HOURLY_MEASURES, measure_label, snake_name
from windmark.operators.aggregates import intensity
from windmark.operators.measures import request_measures
from windmark.operators.projections import month_readings
from windmark.plans import sql_fragments as q
from windmark.plans.analysis import lines_of
from windmark.plans.listings import SELECT_MEASURES_SQL, request_manifests, requests_of
from windmark.session import run_dir


def file_month_sums(lines: DataFrame) -> DataFrame:
    """``file_name, latitude, longitude, month, column_name, total, n`` for every hourly measure.

    Requests that draw the same file share these sums, so each line is parsed once.
    """
    keys = ["file_name", "latitude", "longitude", "month"]
    values = {m: coerce_numeric(snake_name(m)) for m in HOURLY_MEASURES}
    sums = month_readings(lines, list(HOURLY_MEASURES), keep=("file_name",)).groupBy(*keys).agg(
        *[F.struct(F.lit(m).alias("column_name"), F.sum(v).alias("total"), F.count(v).alias("n")).alias(m) for m, v in values.items()])
    return sums.select(*keys, F.inline(F.array(*HOURLY_MEASURES)))


def request_layers(sums: DataFrame, files: DataFrame, measures: DataFrame) -> DataFrame:
    """The heatmap of every request and measure, scaled on its own.

    ``sums`` as above, ``files`` has each request's distinct ``request_id, file_name``, and
    ``measures`` its ``request_id, column_name``.
    """
    place = ["request_id", "column_name", "latitude", "longitude"]
    drawn = files.join(measures.select("request_id", "column_name"), "request_id").join(sums, ["file_name", "column_name"])
    monthly = drawn.groupBy(*place, "month").agg(
        (F.sum("total") / F.nullif(F.sum("n"), F.lit(0))).alias("mean"), F.collect_set("file_name").alias("files"))
    means = monthly.groupBy(*place).agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("files")))).alias("files"), F.avg("mean").alias("value"))
    bounds = means.groupBy("request_id", "column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    label = F.create_map(*[F.lit(text) for m in HOURLY_MEASURES for text in (m, measure_label(m))])
    return means.join(bounds, ["request_id", "column_name"]).select(
        "request_id", label[F.col("column_name")].alias("measure"), "latitude", "longitude", "files", "value", "lo", "hi",
        intensity(F.col("value"), F.col("lo"), F.col("hi")).alias("intensity"))


def request_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every request's heatmap over its drawn station files.

    Writes three tables beside it: ``manifest`` (each request's draws), ``not_landed`` (drawn
    files without lines) and ``without_result`` (requests that draw or select nothing).
    """
    out = out_dir or run_dir(spark, "request_runs")
    requests, lines = requests_of(spark, tables_dir), lines_of(spark, tables_dir)
    (request_manifests(spark, tables_dir).join(requests.select("request_id", "year"), "request_id")
     .select("request_id", "draw", F.concat_ws("/", F.col("year").cast("string"), "file_name").alias("file_name"))
     .write.parquet(f"{out}/manifest"))
    files = spark.read.parquet(f"{out}/manifest").select("request_id", "file_name").distinct()
    measures = request_measures(requests)

    files.join(lines.select("file_name").distinct(), "file_name", "left_anti").write.parquet(f"{out}/not_landed")
    having = lambda rows, flag: rows.select("request_id").distinct().withColumn(flag, F.lit(True))
    (requests.select("request_id").join(having(files, "draws"), "request_id", "left").join(having(measures, "selects"), "request_id", "left")
     .where("draws is null or selects is null")
     .select("request_id", F.when(F.col("draws").isNull(), "draws no file").otherwise("selects no measure").alias("reason"))
     .write.parquet(f"{out}/without_result"))

    drawn = lines.join(files.select("file_name").distinct(), "file_name", "left_semi")
    return request_layers(file_month_sums(drawn), files, measures)


# Over the landed tables and ``request_files`` (request_id, file_name), the distinct files that each request drew.
REQUEST_LAYERS_SQL = f"""
WITH {q.observations_cte(['LONGITUDE', 'DATE', *HOURLY_MEASURES])},
r AS (SELECT file_name, LATITUDE AS latitude, LONGITUDE AS longitude, substr(DATE, 1, 7) AS month,
             {', '.join(f"{q.number(m)} AS {m}" for m in HOURLY_MEASURES)}
      FROM obs WHERE {q.valid_date('DATE')}),
long AS (FROM r UNPIVOT INCLUDE NULLS (v FOR column_name IN ({', '.join(HOURLY_MEASURES)}))),
drawn AS (SELECT * FROM request_files JOIN ({SELECT_MEASURES_SQL}) USING (request_id) JOIN long USING (file_name, column_name)),
m AS (SELECT request_id, column_name, latitude, longitude, month, avg(v) AS v FROM drawn GROUP BY ALL),
f AS (SELECT request_id, column_name, latitude, longitude, list_sort(list(DISTINCT file_name)) AS files FROM drawn GROUP BY ALL),
l AS (SELECT request_id, column_name, latitude, longitude, avg(v) AS value FROM m GROUP BY ALL),
b AS (SELECT *, min(value) OVER w AS lo, max(value) OVER w AS hi FROM l WINDOW w AS (PARTITION BY request_id, column_name))
SELECT request_id, replace(column_name, 'Hourly', '') AS measure, latitude, longitude, files, value, lo, hi,
       CASE WHEN value IS NOT NULL THEN CASE WHEN hi = lo THEN 0 ELSE (value - lo) / (hi - lo) END END AS intensity
FROM b JOIN f USING (request_id, column_name, latitude, longitude)
"""
