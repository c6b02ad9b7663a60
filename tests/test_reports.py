"""Report jobs checked against plain-Python readings of the same tables."""

from __future__ import annotations

import io
import zipfile

import duckdb

from tests.conftest import data_dir
from tests.test_series_and_checks import _obs, _valid
from windmark.layout import HOURLY_MEASURES
from windmark.plans import archives, listings, parsing


def _archive_rows(scale):
    return duckdb.connect().execute(
        f"SELECT DISTINCT ON (archive_name) archive_name, content FROM '{data_dir(scale)}/station_archives.parquet'"
    ).fetchall()


def test_inventory_and_rejects_brute_force(spark):
    want_inv, want_rej = set(), set()
    for scale in ("sf0.1",):
        for name, content in _archive_rows(scale):
            try:
                z = zipfile.ZipFile(io.BytesIO(content))
                infos = z.infolist()
            except zipfile.BadZipFile:
                want_inv.add((name, -1, None, None, "unreadable", None))
                want_rej.add((name, -1, None))
                continue
            for i, info in enumerate(infos):
                data = z.read(info)
                head = data[3:4] if data.startswith(b"\xef\xbb\xbf") else data[:1]
                kind = "empty" if not data else ("csv" if head == b'"' else "other")
                lines = None
                if kind == "csv":
                    pieces = data.decode("utf-8", errors="replace").split("\n")
                    lines = len(pieces) - (1 if pieces[-1] == "" else 0)
                else:
                    want_rej.add((name, i, info.filename))
                want_inv.add((name, i, info.filename, len(data), kind, lines))
    got_inv = {tuple(r) for r in archives.archive_member_inventory(spark, data_dir("sf0.1")).collect()}
    got_rej = {(r.archive_name, r.member_index, r.member) for r in archives.archive_rejects(spark, data_dir("sf0.1")).collect()}
    assert got_inv == want_inv
    assert got_rej == want_rej


def test_requests_selecting_nothing(spark):
    tables = data_dir("odd")
    reqs = listings.requests_of(spark, tables).collect()
    want = set()
    for r in reqs:
        pats = [p.lower() for p in (r.fields or []) if p is not None]
        if not any(p in c.lower() for c in HOURLY_MEASURES for p in pats):
            want.add(r.request_id)
    got = {r.request_id for r in listings.requests_selecting_nothing(spark, tables).collect()}
    assert got == want and want
    selected = {r.request_id for r in listings.select_measures_job(spark, tables).collect()}
    assert selected.isdisjoint(got) and selected | got == {r.request_id for r in reqs}


def test_dropped_for_invalid_date(spark):
    obs = _obs("odd")
    want = sorted((f, n, row[1]) for f, n, row in obs if not _valid(row[1]))
    got = sorted(tuple(r) for r in parsing.dropped_for_invalid_date(spark, data_dir("odd")).collect())
    assert got == want and want
