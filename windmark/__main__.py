"""Run one job from the command line.

    python -m windmark monthly_means /data/weather --out /results/monthly_means
    python -m windmark --list

Without ``--out`` the first rows are printed.  The session comes from
``spark-submit`` settings when launched that way; ``--master`` sets one for a
local run.
"""

from __future__ import annotations

import argparse
import sys

from windmark.plans import acquisition, analysis, archives, climate, deliveries, incremental, listings, pages, parsing, quality, saved_results
from windmark.plans import request_runs, stations, surroundings, wind_quantiles
from windmark.streaming import archives as stream_archives
from windmark.streaming import observations as stream_observations
from windmark.streaming import silences, undelivered

JOBS = {
    "monthly_means": analysis.monthly_means,
    "csv_monthly_means": analysis.csv_monthly_means,
    "daily_means": analysis.daily_means,
    "monthly_series": analysis.monthly_series,
    "location_means": analysis.location_means,
    "unpivot_measures": analysis.unpivot_measures_job,
    "measure_layers": analysis.measure_layers,
    "heatmap_layer": analysis.heatmap_layer,
    "request_heatmaps": analysis.request_heatmaps,
    "all_measures_monthly_means": analysis.all_measures_monthly_means,
    "location_series": analysis.location_series,
    "csv_location_series": analysis.csv_location_series,
    "write_results": analysis.write_results,
    "scan_observations": parsing.scan_observations_job,
    "drop_header_rows": parsing.drop_header_rows_job,
    "parse_observed_at": parsing.parse_observed_at_job,
    "month_key": parsing.month_key_job,
    "coerce_numeric": parsing.coerce_numeric_job,
    "point_geometry": parsing.point_geometry_job,
    "project_location": parsing.project_location_job,
    "project_location_month": parsing.project_location_month_job,
    "dropped_for_invalid_date": parsing.dropped_for_invalid_date,
    "land_observations": parsing.land_observations,
    "quarantine_bad_rows": parsing.quarantine_bad_rows,
    "monthly_departures": climate.monthly_departures,
    "wind_rose": climate.wind_rose,
    "daily_summary_check": climate.daily_summary_check,
    "station_month_coverage": climate.station_month_coverage,
    "measure_coverage": quality.measure_coverage,
    "flag_counts": quality.flag_counts,
    "colocated_stations": quality.colocated_stations,
    "location_text_variants": quality.location_text_variants,
    "duplicate_file_loads": quality.duplicate_file_loads,
    "repeated_lines": quality.repeated_lines,
    "late_corrections": quality.late_corrections,
    "validate_file_headers": quality.validate_file_headers,
    "approx_location_count": quality.approx_location_count,
    "approx_wind_quantiles": quality.approx_wind_quantiles,
    "listing_entries": listings.listing_entries,
    "sample_manifest": listings.sample_manifest,
    "source_urls": listings.source_urls_job,
    "request_manifests": listings.request_manifests,
    "select_measures": listings.select_measures_job,
    "requests_selecting_nothing": listings.requests_selecting_nothing,
    "distinct_requests": listings.distinct_requests,
    "listing_snapshot_changes": listings.listing_snapshot_changes,
    "unlanded_listed_files": listings.unlanded_listed_files,
    "fetch_files": acquisition.fetch_manifest_files,
    "daily_acquisition": acquisition.daily_acquisition,
    "scan_archives": archives.scan_archives,
    "archive_member_inventory": archives.archive_member_inventory,
    "archive_rejects": archives.archive_rejects,
    "archive_monthly_means": archives.archive_monthly_means,
    "daily_analysis": archives.daily_analysis,
    "pack_archives": archives.pack_archives,
    "read_results": saved_results.read_results,
    "unparsable_results": saved_results.unparsable_results,
    "saved_series_heatmap": saved_results.saved_series_heatmap,
    "upsert_monthly_means": incremental.upsert_monthly_means,
    "merge_deliveries": deliveries.merge_deliveries,
    "nearest_location_check": surroundings.nearest_location_check,
    "heatmap_surface": surroundings.heatmap_surface,
    "location_series_pages": pages.location_series_pages,
    "storm_tracks": surroundings.storm_tracks,
    "request_runs": request_runs.request_runs,
    "daylight_means": stations.daylight_means,
    "station_breakpoints": stations.station_breakpoints,
    "incremental_wind_quantiles": wind_quantiles.incremental_wind_quantiles,
    "stream_monthly_means": stream_observations.stream_monthly_means,
    "stream_heatmap_layer": stream_observations.stream_heatmap_layer,
    "stream_location_series": stream_observations.stream_location_series,
    "stream_current_conditions": stream_observations.stream_current_conditions,
    "stream_silent_stations": silences.stream_silent_stations,
    "stream_undelivered_files": undelivered.stream_undelivered_files,
    "stream_archive_ingest": stream_archives.stream_archive_ingest,
    "stream_archive_monthly_means": stream_archives.stream_archive_monthly_means,
    "stream_listing_entries": stream_archives.stream_listing_entries,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m windmark", description="Run one windmark job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the landed tables")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[*]")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir: {args.job}")
    from windmark.session import build_session

    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
