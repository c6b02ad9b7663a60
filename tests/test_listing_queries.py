"""Listing and request jobs against SQL statements, plus properties of the seeded draws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from windmark.plans import listings as jobs

CASES = [
    (jobs.listing_entries, jobs.LISTING_ENTRIES_SQL),
    (jobs.source_urls_job, jobs.SOURCE_URLS_SQL),
    (jobs.listing_snapshot_changes, jobs.LISTING_SNAPSHOT_CHANGES_SQL),
    (jobs.unlanded_listed_files, jobs.UNLANDED_LISTED_FILES_SQL),
    (jobs.select_measures_job, jobs.SELECT_MEASURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, duck, job, sql):
    assert_same_rows(job(spark, tables), duck, sql)


def test_listing_entries_handle_dirty_pages(spark):
    odd = data_dir("odd")
    names = {r.file_name for r in jobs.listing_entries(spark, odd).collect()}
    assert "station-notes&changes.txt" in names
    assert all(n == n.strip() for n in names)
    assert "secondary.csv" not in names


def test_sample_manifest_is_repeatable_and_draws_listed_files(spark, tables):
    first = jobs.sample_manifest(spark, tables).orderBy("listing_url", "draw").collect()
    again = jobs.sample_manifest(spark, tables).orderBy("listing_url", "draw").collect()
    assert first == again
    listings = {r.listing_url for r in first}
    assert len(first) == 10 * len(listings)
    entries = {(r.listing_url, r.file_name) for r in jobs.listing_entries(spark, tables).collect()}
    assert all((r.listing_url, r.file_name) in entries and r.file_name.endswith(".csv") for r in first)


def test_sample_manifest_other_seed_differs(spark, tables):
    a = jobs.sample_manifest(spark, tables, seed=1).orderBy("listing_url", "draw").collect()
    b = jobs.sample_manifest(spark, tables, seed=2).orderBy("listing_url", "draw").collect()
    assert a != b


def test_request_manifests_follow_numfile_and_year(spark, tables):
    requests = jobs.requests_of(spark, tables)
    got = jobs.request_manifests(spark, tables)
    per = {r.request_id: r["count"] for r in got.groupBy("request_id").count().collect()}
    years = {r.year for r in jobs.year_entries(jobs.pages_of(spark, tables)).select("year").distinct().collect()}
    for r in requests.collect():
        expected = r.numfile if (r.numfile or 0) >= 1 and str(r.year) in years else 0
        assert per.get(r.request_id, 0) == expected, r
    draws = got.groupBy("request_id").agg(F.min("draw").alias("lo"), F.max("draw").alias("hi"),
                                          F.count("draw").alias("n")).collect()
    assert all(d.lo == 0 and d.hi == d.n - 1 for d in draws)


def test_distinct_requests_collapse_quick_resubmissions(spark, tables):
    reqs = sorted(jobs.requests_of(spark, tables).collect(), key=lambda r: (r.requested_at, r.request_id))
    kept, chain = {}, None
    for prev, cur in zip([None] + reqs[:-1], reqs):
        resub = (prev is not None and (prev.year, prev.numfile, prev.fields, prev.seed)
                 == (cur.year, cur.numfile, cur.fields, cur.seed)
                 and (cur.requested_at - prev.requested_at).total_seconds() < 600)
        if resub:
            kept[chain] += 1
        else:
            chain = cur.request_id
            kept[chain] = 0
    got = {r.request_id: r.resubmitted for r in jobs.distinct_requests(spark, tables).collect()}
    assert got == kept
    assert any(v > 0 for v in got.values())


def test_global_rank_is_dense_and_ordered(spark, tmp_path):
    from windmark.operators.sampling import global_rank

    df = spark.range(0, 1000).selectExpr("cast(id * 7919 % 1000 as string) AS k")
    ranked = sorted((r.rank, r.k) for r in global_rank(df, "k", str(tmp_path / "r"), 7).collect())
    assert [r for r, _ in ranked] == list(range(1000))
    assert [k for _, k in ranked] == sorted(k for _, k in ranked)
