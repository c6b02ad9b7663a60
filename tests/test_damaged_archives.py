"""Archives that are damaged, encrypted, truncated or delivered twice, all made up for these tests."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from windmark.operators.sampling import distinct_requests
from windmark.plans.archives import scan_archives
from windmark.sources.archives import ARCHIVES_SCHEMA, archive_rejects, unpack_archives
from windmark.streaming.archives import start_archive_ingest

DAY = dt.datetime(2024, 5, 1, 6)


def zipped(members: dict[str, str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return out.getvalue()


def damaged() -> bytes:
    """An archive whose first member's compressed bytes are overwritten."""
    data = bytearray(zipped({"bad.csv": '"a","b"\n' * 500, "good.csv": '"kept"\n'}))
    start = data.index(b"bad.csv") + len("bad.csv")
    data[start:start + 12] = b"\xff" * 12
    return bytes(data)


def encrypted() -> bytes:
    """An archive whose member is flagged as encrypted."""
    data = bytearray(zipped({"locked.csv": '"a"\n'}))
    data[6] |= 1
    data[data.index(b"PK\x01\x02") + 8] |= 1
    return bytes(data)


def test_damaged_encrypted_and_truncated_archives_become_rejects(spark):
    rows = [("damaged.zip", DAY, damaged()), ("locked.zip", DAY, encrypted()), ("cut.zip", DAY, zipped({"a.csv": '"a"\n'})[:20])]
    unpacked = unpack_archives(spark.createDataFrame(rows, ARCHIVES_SCHEMA)).cache()
    assert [r.line for r in unpacked.where("reason is null").collect()] == ['"kept"']
    rejects = {(r.archive_name, r.member) for r in archive_rejects(unpacked).collect()}
    assert rejects == {("damaged.zip", "bad.csv"), ("locked.zip", "locked.csv"), ("cut.zip", None)}


def test_earliest_delivery_counts(spark, tmp_path):
    rows = [("a.zip", DAY + dt.timedelta(hours=h), zipped({"a.csv": f'"{h}"\n'})) for h in (2, 0, 1)]
    spark.createDataFrame(rows, ARCHIVES_SCHEMA).write.parquet(str(tmp_path / "station_archives.parquet"))
    assert [r.line for r in scan_archives(spark, str(tmp_path)).collect()] == ['"0"']


def test_stream_skips_a_second_delivery_after_a_restart(spark, tmp_path):
    source, table, state = (str(tmp_path / name) for name in ("in", "table", "state"))
    for hour, content in enumerate((zipped({"a.csv": '"first"\n'}), damaged())):
        arrived = [("a.zip", DAY + dt.timedelta(hours=hour), content), (f"{hour}.zip", DAY, damaged())]
        spark.createDataFrame(arrived, ARCHIVES_SCHEMA).write.mode("append").parquet(source)
        start_archive_ingest(spark, source, table, state).awaitTermination()
    lines = spark.read.parquet(table).where("reason is null")
    assert sorted((r.archive_name, r.line) for r in lines.collect()) == [("0.zip", '"kept"'), ("1.zip", '"kept"'), ("a.zip", '"first"')]


def test_requests_a_fraction_of_a_second_either_side_of_the_limit(spark):
    at = lambda seconds: DAY + dt.timedelta(seconds=seconds)
    rows = [(1, at(0), 2024, 5, ["a"], 1), (2, at(599.9), 2024, 5, ["a"], 1), (3, at(1200.1), 2024, 5, ["a"], 1)]
    requests = spark.createDataFrame(rows, "request_id long, requested_at timestamp, year int, numfile int, fields array<string>, seed long")
    assert sorted((r.request_id, r.resubmitted) for r in distinct_requests(requests).collect()) == [(1, 1), (3, 0)]
