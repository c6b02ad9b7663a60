"""Copied series: runs of readings that recur under another station, also shifted in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windmark.functions.times import epoch_seconds

RUN = 24
BLOCK_READINGS = 10_000
PAIR = ("station_a", "station_b", "shift_seconds")


def copied_series(readings: DataFrame, values: list[str], work_dir: str, block_readings: int = BLOCK_READINGS) -> DataFrame:
    """One row per pair of stations and time shift at which they share readings.

    ``readings`` has ``station``, ``observed_at`` and the texts ``values``; rows with a null in
    any of them do not count, and repeated rows count once.  Two stations share a run where 24
    successive readings of both have equal texts at one shift.  ``readings`` in the result
    counts those of ``station_a``, the lesser text, that lie in such runs.

    Every run of 24 gets a digest, and equal digests meet in a join, so only stations that do
    share a run are ever compared.  While a sensor repeats one value, successive runs have one
    digest; they are joined as one stretch, not run by run.
    """
    spark = readings.sparkSession
    (readings.select("station", epoch_seconds("observed_at").alias("at"), *values).dropna().distinct()
     .write.parquet(f"{work_dir}/readings"))
    placed = _placed(spark.read.parquet(f"{work_dir}/readings"), values)
    _stretches(placed, values, block_readings).write.parquet(f"{work_dir}/stretches")
    shared = _shared(spark.read.parquet(f"{work_dir}/stretches"))

    # Runs overlap; counted block by block, each reading counts once and no window grows with history.
    blocks = shared.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / block_readings), F.floor(F.col("end") / block_readings)))).withColumns({
            "start": F.greatest("start", F.col("block") * block_readings), "end": F.least("end", (F.col("block") + 1) * block_readings - 1)})
    earlier = Window.partitionBy(*PAIR, "block").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.col("end") - F.greatest(F.col("start") - 1, F.max("end").over(earlier)), F.lit(0))
    return (blocks.withColumn("new", new).groupBy(*PAIR)
            .agg(F.sum("new").alias("readings"), _time(F.min("first_at")).alias("first_at"), _time(F.max("last_at")).alias("last_at")))


def _placed(readings: DataFrame, values: list[str]) -> DataFrame:
    """Adds ``place``, a reading's number in its station's history; the longest sort is that of one station's day."""
    dated = readings.withColumn("day", F.floor(F.col("at") / 86400))
    days = dated.groupBy("station", "day").agg(F.count("*").alias("n"))
    earlier = days.select("station", "day", (F.sum("n").over(Window.partitionBy("station").orderBy("day")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("station", "day").orderBy("at", *values)) - 1
    return dated.withColumn("within", within).join(earlier, ["station", "day"]).select(
        "station", "at", *values, (F.col("before") + F.col("within")).alias("place"))


def _digest(*parts: Column) -> Column:
    """128 bits, as two hashes with different beginnings."""
    return F.struct(F.xxhash64(F.lit(1), *parts), F.xxhash64(F.lit(2), *parts))


def _stretches(placed: DataFrame, values: list[str], block_readings: int) -> DataFrame:
    """Successive runs with one digest: ``station, digest, place, at, last_at`` of the first run, ``runs`` and their ``step`` in seconds."""
    home = F.floor(F.col("place") / block_readings)
    # The first readings of a block also complete the runs that begin in the block before.
    blocks = F.when(F.col("place") % block_readings < RUN - 1, F.array(home, home - 1)).otherwise(F.array(home))
    here = Window.partitionBy("station", "block").orderBy("place")

    def followed_by(first: int, second: int) -> Column:
        gap = F.lead("at", first).over(here) - F.col("at")
        return _digest(F.col(f"d{first}"), gap, F.lead(f"d{second}", first).over(here))

    runs = placed.withColumn("block", F.explode(blocks)).withColumn("d1", _digest(*[F.col(v) for v in values]))
    for first, second in [(1, 1), (2, 2), (4, 4), (8, 8), (16, 8)]:
        runs = runs.withColumn(f"d{first + second}", followed_by(first, second))
    runs = (runs.withColumn("last_at", F.lead("at", RUN - 1).over(here)).where((F.col("block") == home) & F.col("last_at").isNotNull())
            .select("station", "block", "place", "at", "last_at", F.col(f"d{RUN}").alias("digest")))
    changed = F.coalesce(F.lag("digest").over(here) != F.col("digest"), F.lit(True)).cast("int")
    return (runs.withColumn("changed", changed).withColumn("stretch", F.sum("changed").over(here))
            .groupBy("station", "block", "stretch", "digest")
            .agg(F.min("place").alias("place"), F.min("at").alias("at"), F.min("last_at").alias("last_at"), F.count("*").alias("runs"),
                 F.floor((F.max("at") - F.min("at")) / F.greatest(F.count("*") - 1, F.lit(1))).alias("step"))
            .drop("block", "stretch"))


def _shared(stretches: DataFrame) -> DataFrame:
    """Per pair, shift and stretch: the places ``start`` to ``end`` of station_a's readings that recur, and their times."""
    sides = [stretches.select("digest", *[F.col(c).alias(f"{c}_{side}") for c in stretches.columns if c != "digest"]) for side in "ab"]
    lag, step = F.col("lag"), F.greatest("step_a", "step_b")
    # Run i of station_a's stretch equals run i + lag of station_b's.
    first, last = F.greatest(F.lit(0), -lag), F.least(F.col("runs_a") - 1, F.col("runs_b") - 1 - lag)
    return (sides[0].join(sides[1], "digest").where("station_a < station_b")
            .withColumn("lag", F.explode(F.sequence(1 - F.col("runs_a"), F.col("runs_b") - 1)))
            .select("station_a", "station_b", (F.col("at_b") - F.col("at_a") + lag * step).alias("shift_seconds"),
                    (F.col("place_a") + first).alias("start"), (F.col("place_a") + last + RUN - 1).alias("end"),
                    (F.col("at_a") + first * step).alias("first_at"), (F.col("last_at_a") + last * step).alias("last_at")))


def _time(seconds: Column) -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
