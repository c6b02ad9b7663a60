"""Station files that are listed but not delivered in time."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from windmark.sources.archives import ARCHIVES_SCHEMA
from windmark.sources.listings import PAGES_SCHEMA
from windmark.streaming import undelivered
from windmark.streaming.common import read_published


def _page(*names):
    rows = ["head", "up", *names, "foot", "end"]
    return "<table>" + "".join(f"<tr><td><a>{name}</a></td></tr>" for name in rows) + "</table>"


def _zip(**members):
    stream = io.BytesIO()
    with zipfile.ZipFile(stream, "w") as archive:
        for name, data in members.items():
            archive.writestr(f"{name}.csv", data)
    return stream.getvalue()


def test_overdue_files_over_two_runs(spark, tmp_path):
    url, at = "https://host/access/2023/", lambda day: dt.datetime(2023, 1, 1) + dt.timedelta(days=day)
    pages, archives, out = (str(tmp_path / name) for name in ("pages", "archives", "out"))

    def run(new_pages, new_archives):
        spark.createDataFrame(new_pages, PAGES_SCHEMA).write.mode("append").parquet(pages)
        spark.createDataFrame(new_archives, ARCHIVES_SCHEMA).write.mode("append").parquet(archives)
        undelivered.run_undelivered_files(spark, (pages, None), (archives, None), out)
        found = {r.file_name[0]: (r.listed_at, r.delivered_at) for r in read_published(spark, f"{out}/table").collect()}
        return found, sorted(r.file_name[0] for r in spark.read.parquet(f"{out}/alerts").collect())

    names = [f"{c}.csv" for c in "abcde"]
    first = [(url, at(0), 200, _page(*names, "note.txt")), (url, at(1), 200, _page(*names)), (url, at(2), 404, _page("z.csv"))]
    # a comes in time, b on the last day, c only before it was listed, d is an error page, e is missing.
    found, alerts = run(first, [("1.zip", at(5), _zip(a='"x"', d="<html>")), ("2.zip", at(30), _zip(b='\ufeff"x"')), ("0.zip", at(-1), _zip(c='"x"'))])
    assert (found, alerts) == ({}, [])
    found, alerts = run([(url, at(40), 200, _page("f.csv"))], [("1.zip", at(35), _zip(d='"x"')), ("3.zip", at(36), b"damaged")])
    assert found == {"c": (at(0), None), "d": (at(0), at(35)), "e": (at(0), None)} and alerts == ["c", "d", "e"]
    # A listing that arrives late moves the limit of a forward, and nothing is reported twice.
    found, alerts = run([(url, at(-60), 200, _page("a.csv"))], [])
    assert found["a"] == (at(-60), at(5)) and alerts == ["a", "c", "d", "e"]
    kinds = {(r.archive_name, r.kind) for r in spark.read.parquet(f"{out}/members").where("kind not in ('csv', 'delivery')").collect()}
    assert kinds == {("1.zip", "other"), ("3.zip", "unreadable")}


def test_job_runs_over_the_landed_tables(spark, tables):
    rows = undelivered.stream_undelivered_files(spark, tables).collect()
    assert len({(r.year, r.file_name) for r in rows}) == len(rows)
