"""Resolving "not modified" captures of a web crawl to the page they stand for.

A crawler that asks whether a page has changed and hears that it has not stores a
revisit without a body.  Each revisit is joined as of its time to the latest earlier
full response for the same canonical URL.  The response counts only if the validators
agree (ETag, else Last-Modified); its headers are then brought up to date with those
that the revisit may replace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windmark.llm.urls import canonical_url

# Time is cut into slices, so that no task needs all captures of a much-visited page.
SLICE_SECONDS = 6 * 3600

# Headers that describe the stored body or a single connection, never replaced by a revisit's.
KEPT_HEADERS = ("content-length", "content-encoding", "content-range", "content-type", "transfer-encoding",
                "connection", "keep-alive", "proxy-authenticate", "proxy-authentication-info",
                "proxy-authorization", "te", "trailer", "upgrade")


def validators_agree(revisit: Column, response: Column) -> Column:
    """Whether two header maps (lower-case names) may name the same version of a page.

    Entity tags compare weakly, that is without ``W/``.  If either side has none, the
    times of last change are compared.  A revisit without any validator agrees.
    """
    tag = lambda headers: F.regexp_replace(headers["etag"], r"^W/", "")
    return (F.when(tag(revisit).isNotNull() & tag(response).isNotNull(), tag(revisit) == tag(response))
            .when(revisit["last-modified"].isNotNull() & response["last-modified"].isNotNull(),
                  revisit["last-modified"] == response["last-modified"])
            .otherwise(tag(revisit).isNull() & revisit["last-modified"].isNull()))


def merged_headers(response: Column, revisit: Column) -> Column:
    """The response's headers with the revisit's in their place, where that is permitted."""
    fresh = F.map_filter(revisit, lambda name, value: ~name.isin(*KEPT_HEADERS) & value.isNotNull())
    old = F.map_filter(response, lambda name, value: ~F.map_contains_key(fresh, name))
    return F.map_concat(old, fresh)


def lower_case_names(headers: Column) -> Column:
    """A header map with lower-case names; of names that differ only in case, the least value counts."""
    names = F.array_distinct(F.transform(F.map_keys(headers), F.lower))
    values = lambda name: F.map_values(F.map_filter(headers, lambda other, _: F.lower(other) == name))
    return F.map_from_entries(F.transform(names, lambda name: F.struct(name, F.array_min(values(name)))))


def resolve_revisits(captures: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Every capture with the full response it stands for.

    ``captures`` has ``record_id, url, fetched_at`` (timestamp), ``status`` and ``headers``
    (map).  Returns one row per capture: ``record_id, canonical_url, fetched_at, outcome,
    refers_to, headers``.  ``outcome`` is ``response`` for full ones (status 200, which refer
    to themselves), ``resolved``, ``mismatch`` (the latest earlier response is another
    version), ``missing`` (there is none) or ``other``; without a match ``refers_to`` is
    null and the headers are the capture's own.  Captures without a URL or time are never
    joined.  Of responses at one moment the largest ``record_id`` is the latest, and a
    revisit at the same moment comes after them.  Other columns are ignored.
    """
    lowered = lower_case_names(F.coalesce("headers", F.create_map().cast("map<string, string>")))
    full, revisit = F.col("status") == 200, F.col("status") == 304
    rows = captures.select("record_id", canonical_url("url").alias("canonical_url"), "fetched_at", "status", lowered.alias("own")).withColumns({
        "slice": F.floor(F.unix_seconds("fetched_at") / slice_seconds),
        "full": F.when(full, F.struct("fetched_at", "record_id", F.col("own").alias("headers")))})
    usable = F.col("canonical_url").isNotNull() & F.col("fetched_at").isNotNull()

    # Within a slice of time the rows themselves are in order ...
    within = Window.partitionBy("canonical_url", "slice").orderBy("fetched_at", F.coalesce(revisit, F.lit(False)), "record_id")
    nearby = rows.where(usable).withColumn("near", F.last("full", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    # ... and across slices it takes only the last response of each.
    last = (rows.where(usable & full).groupBy("canonical_url", "slice")
            .agg(F.max_by("full", F.struct("fetched_at", "record_id")).alias("last")))
    slices = rows.where(usable & revisit).select("canonical_url", "slice").distinct().join(last, ["canonical_url", "slice"], "full")
    earlier = slices.select("canonical_url", "slice", F.last("last", ignorenulls=True).over(
        Window.partitionBy("canonical_url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))

    joined = (nearby.join(earlier, ["canonical_url", "slice"], "left")
              .withColumn("found", F.coalesce("near", "before")).drop("near", "before")
              .unionByName(rows.where(~usable), allowMissingColumns=True))
    agrees = validators_agree(F.col("own"), F.col("found.headers"))
    outcome = (F.when(full, "response").when(~F.coalesce(revisit, F.lit(False)), "other")
               .when(F.col("found").isNull(), "missing").when(agrees, "resolved").otherwise("mismatch"))
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "canonical_url", "fetched_at", "outcome",
        F.when(full, F.col("record_id")).when(resolved, F.col("found.record_id")).alias("refers_to"),
        F.when(resolved, merged_headers(F.col("found.headers"), F.col("own"))).otherwise(F.col("own")).alias("headers"))
