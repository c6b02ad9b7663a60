"""Approximate aggregates: distinct locations per month and wind-speed quantiles.

Both keep a bounded sketch per group (an HLL sketch, a quantile summary), so a
group holding a large share of rows still costs a fixed amount of memory and
the sketches merge map-side before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch size: exact while a group has few distinct values,
# about 0.8% relative error beyond (so a 5% bound is about six standard errors).
HLL_LG_K = 14

# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def location_key(latitude: Column, longitude: Column) -> Column:
    """One text per location text pair; a null part stays distinct from any text."""
    return F.concat_ws("\u0001", F.coalesce(latitude, F.lit("\u0002")), F.coalesce(longitude, F.lit("\u0002")))


def approx_distinct_per_group(df: DataFrame, group: str, key: Column, alias: str) -> DataFrame:
    """Estimated distinct ``key`` values per ``group`` from an HLL sketch."""
    return df.groupBy(group).agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, HLL_LG_K)).alias(alias))


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probabilities: dict[str, float]) -> DataFrame:
    """Per group: ``n`` counted values and approximate quantiles picked from them."""
    names = list(probabilities)
    q = F.percentile_approx(value, [probabilities[k] for k in names], QUANTILE_ACCURACY)
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(value).alias("n"), q.alias("_q"))
    return out.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
