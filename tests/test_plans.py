"""Physical plans of the analysis jobs: JVM-only, pruned scans, partial aggregation, bounded broadcasts."""

from __future__ import annotations

import re

import pytest

from tests.conftest import data_dir
from windmark.plans import analysis, listings, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [analysis.monthly_means, analysis.location_means, analysis.heatmap_layer,
                                 analysis.location_series, analysis.measure_layers, quality.flag_counts,
                                 quality.measure_coverage])
def test_no_python_and_pruned_scan(spark, job):
    df = job(spark, data_dir("sf0.01"))
    plan = _plan(df)
    assert not re.search(r"PythonUDF|ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", df._jdf.queryExecution().simpleString()))
    assert schemas == {"struct<line:string>"}


def test_means_aggregate_partially_before_each_exchange(spark):
    df = analysis.heatmap_layer(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_avg" in plan
    assert plan.count("BroadcastExchange") == 1


def test_scan_reads_only_the_line_column(spark):
    df = analysis.monthly_means(spark, data_dir("sf0.01"))
    text = df._jdf.queryExecution().simpleString()
    assert re.search(r"ReadSchema: struct<line:string>", text)


def test_drawing_from_listings_holds_few_sorts_in_a_task(spark):
    plan = _plan(listings.sample_manifest(spark, data_dir("sf0.01")))
    assert "Join" not in plan and "Window" not in plan
