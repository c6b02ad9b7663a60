"""Delivered ZIP archives of station files: de-duplication, unpacking, inventory, packing.

Archives are opened inside executor tasks with ``mapInPandas`` (ZIP is not a
Spark format); everything before and after is plain DataFrame work.  Unpacking
emits lines in bounded chunks, so memory per task is bounded by one member,
and a redelivered archive name is unpacked once.
"""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windmark.session import limit_arrow_batch_bytes
from windmark.sources.files import atomic_output, uri_of

ARCHIVES_SCHEMA = "archive_name STRING, delivered_at TIMESTAMP, content BINARY"
UNPACKED_SCHEMA = ("archive_name STRING, member_index INT, member STRING, line_no BIGINT, line STRING, "
                   "reason STRING")
INVENTORY_SCHEMA = ("archive_name STRING, member_index INT, member STRING, bytes BIGINT, kind STRING, "
                    "lines BIGINT")
PACKED_SCHEMA = "archive_name STRING, members BIGINT, lines BIGINT, path STRING"

BOM = "\ufeff"
CHUNK_LINES = 20000
# What opening or reading a damaged, truncated or encrypted archive may raise.
UNREADABLE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, RuntimeError, OSError, ValueError, EOFError)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARCHIVES_SCHEMA).parquet(path)


def distinct_archives(archives: DataFrame) -> DataFrame:
    """``archive_name, content, delivered_at`` of the earliest delivery of each name.

    Of deliveries at one moment, the one whose content has the smallest hash counts.
    """
    first = F.min_by("content", F.struct("delivered_at", F.xxhash64("content")))
    return archives.groupBy("archive_name").agg(first.alias("content"), F.min("delivered_at").alias("delivered_at"))


def _member_lines(text: str, clean: bool) -> list[str]:
    pieces = text.split("\n")
    if pieces and pieces[-1] == "":
        pieces.pop()
    if clean:
        pieces = [p[:-1] if p.endswith("\r") else p for p in pieces]
        if pieces and pieces[0].startswith(BOM):
            pieces[0] = pieces[0][1:]
    return pieces


def member_kind(data: bytes) -> str:
    """``empty``, ``csv`` (starts with a double quote after an optional BOM) or ``other``."""
    if len(data) == 0:
        return "empty"
    head = data[3:4] if data.startswith(b"\xef\xbb\xbf") else data[:1]
    return "csv" if head == b'"' else "other"


def _reject(name, index, member, reason) -> dict:
    return {"archive_name": name, "member_index": index, "member": member, "line_no": None, "line": None,
            "reason": reason}


def unpack_rows(batches: Iterator[pd.DataFrame], clean: bool = True) -> Iterator[pd.DataFrame]:
    """mapInPandas body: archive rows to line rows, plus reject rows carrying a reason."""
    columns = ["archive_name", "member_index", "member", "line_no", "line", "reason"]
    for batch in batches:
        for name, content in zip(batch["archive_name"], batch["content"]):
            rejects = []
            try:
                archive = zipfile.ZipFile(io.BytesIO(content))
                infos = archive.infolist()
            except UNREADABLE as err:
                yield pd.DataFrame([_reject(name, -1, None, f"unreadable archive: {err}")], columns=columns)
                continue
            for index, info in enumerate(infos):
                try:
                    data = archive.read(info)
                except UNREADABLE as err:
                    rejects.append(_reject(name, index, info.filename, f"unreadable member: {err}"))
                    continue
                kind = member_kind(data)
                if clean and kind != "csv":
                    rejects.append(_reject(name, index, info.filename,
                                           "empty member" if kind == "empty" else "not a station file"))
                    continue
                lines = _member_lines(data.decode("utf-8", errors="replace"), clean)
                for start in range(0, len(lines), CHUNK_LINES):
                    part = lines[start:start + CHUNK_LINES]
                    yield pd.DataFrame({
                        "archive_name": name, "member_index": index, "member": info.filename,
                        "line_no": range(start + 1, start + 1 + len(part)), "line": part, "reason": None,
                    }, columns=columns)
            if rejects:
                yield pd.DataFrame(rejects, columns=columns)


def unpack_archives(archives: DataFrame, clean: bool = True, dedupe: bool = True) -> DataFrame:
    """Every line of every member, and one reject row per unreadable archive or rejected member.

    Line rows have a null ``reason``.  With ``clean`` (the default) a trailing
    carriage return and a leading byte-order mark are removed and members that
    are empty or not station files are rejected; without it members are split
    on line feeds only, which gives back packed lines exactly.
    """
    limit_arrow_batch_bytes(archives.sparkSession)
    source = distinct_archives(archives) if dedupe else archives
    return source.select("archive_name", "content").mapInPandas(lambda it: unpack_rows(it, clean), UNPACKED_SCHEMA)


def scan_archives(archives: DataFrame) -> DataFrame:
    """``archive_name, member_index, member, line_no, line`` for every readable station-file member."""
    return unpack_archives(archives).where(F.col("reason").isNull()).drop("reason")


def archive_rejects(unpacked: DataFrame) -> DataFrame:
    """The reject rows of :func:`unpack_archives`."""
    return unpacked.where(F.col("reason").isNotNull()).select("archive_name", "member_index", "member", "reason")


def inventory_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: one row per member (or per unreadable archive)."""
    columns = ["archive_name", "member_index", "member", "bytes", "kind", "lines"]
    for batch in batches:
        rows = []
        for name, content in zip(batch["archive_name"], batch["content"]):
            try:
                archive = zipfile.ZipFile(io.BytesIO(content))
                infos = archive.infolist()
            except UNREADABLE:
                rows.append([name, -1, None, None, "unreadable", None])
                continue
            for index, info in enumerate(infos):
                try:
                    data = archive.read(info)
                except UNREADABLE:
                    rows.append([name, index, info.filename, info.file_size, "unreadable", None])
                    continue
                kind = member_kind(data)
                lines = len(_member_lines(data.decode("utf-8", errors="replace"), False)) if kind == "csv" else None
                rows.append([name, index, info.filename, len(data), kind, lines])
        yield pd.DataFrame(rows, columns=columns)


def archive_member_inventory(archives: DataFrame) -> DataFrame:
    """Per distinct archive: its members, uncompressed sizes, kinds and line counts."""
    limit_arrow_batch_bytes(archives.sparkSession)
    return distinct_archives(archives).select("archive_name", "content").mapInPandas(inventory_rows, INVENTORY_SCHEMA)


# Member timestamps are fixed so that packing the same lines gives the same bytes.
FIXED_TIME = (1980, 1, 1, 0, 0, 0)


def write_zips(parts: Iterator[tuple[str, object, str, bytes]], out_dir: str,
               compression: int = zipfile.ZIP_DEFLATED) -> Iterator[tuple[str, int, int, int]]:
    """Write ``(archive, member key, member, data)`` parts, in order, as they arrive.

    Parts of one archive follow each other, and so do those of one member (equal keys).
    Nothing but the current part is held.  Yields ``(archive, members, parts, bytes)`` once
    an archive is closed.  A file gets its name only when complete, so a retried task
    replaces it whole.
    """
    for name, rows in groupby(parts, key=itemgetter(0)):
        members = number = size = 0
        with atomic_output(out_dir, name) as stream, zipfile.ZipFile(stream, "w") as archive:
            for _, same in groupby(rows, key=itemgetter(1)):
                first = next(same)
                info = zipfile.ZipInfo(first[2], date_time=FIXED_TIME)
                info.compress_type = compression
                with archive.open(info, "w", force_zip64=True) as member:
                    for part in chain([first], same):
                        member.write(part[3])
                        number += 1
                        size += len(part[3])
                members += 1
        yield name, members, number, size


def pack_rows(batches: Iterator[pd.DataFrame], out_dir: str) -> Iterator[pd.DataFrame]:
    """mapInPandas body over rows sorted by (archive, member, line_no): write one ZIP per archive."""
    parts = ((archive, member, member, f"{line}\n".encode()) for batch in batches
             for archive, member, line in zip(batch["archive_name"], batch["member"], batch["line"]))
    for name, members, lines, _ in write_zips(parts, out_dir):
        yield pd.DataFrame([[name, members, lines, uri_of(out_dir, name)]],
                           columns=["archive_name", "members", "lines", "path"])


def pack_archives(lines: DataFrame, out_dir: str, files_per_archive: int = 200,
                  work_dir: str | None = None) -> DataFrame:
    """Bundle landed lines into ``<year>-<chunk>.zip`` files of at most ``files_per_archive`` files.

    Chunks number each year's distinct files in name order (the years table
    broadcast back has one row per year).  Rows are
    partitioned by archive and sorted by member, line number and line, then streamed
    into ZIP files under ``out_dir`` (any filesystem URI pyarrow can write).  Returns ``archive_name, members, lines, path``.
    """
    from windmark.operators.sampling import global_rank

    files = lines.select("file_name").distinct()
    # Names start with "<year>/", so name order keeps each year contiguous; a
    # file's place in its year is its global rank minus the year's first rank.
    ranked = global_rank(files, "file_name", f"{work_dir or out_dir + '_work'}/ranked_files").withColumn(
        "year", F.substring_index("file_name", "/", 1))
    firsts = ranked.groupBy("year").agg(F.min("rank").alias("first"))
    in_year = ranked.join(F.broadcast(firsts), "year").withColumn("pos", F.col("rank") - F.col("first"))
    chunks = in_year.select("file_name", F.concat(F.col("year"), F.lit("-"),
                                                  F.floor(F.col("pos") / files_per_archive).cast("string"),
                                                  F.lit(".zip")).alias("archive_name"))
    rows = lines.join(chunks, "file_name").select(
        "archive_name", F.regexp_extract("file_name", r"^[^/]*/(.*)$", 1).alias("member"), "file_name",
        "line_no", "line")
    ordered = rows.repartition("archive_name").sortWithinPartitions("archive_name", "file_name", "line_no", "line")
    return ordered.select("archive_name", "member", "line").mapInPandas(
        lambda it: pack_rows(it, out_dir), PACKED_SCHEMA)
