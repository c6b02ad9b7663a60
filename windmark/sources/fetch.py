"""Fetching listed station files, and packing fetched contents into archives.

Each distinct URL is fetched once, in executor tasks (``mapInPandas``), with a
timeout; the HTTP status is checked, so an error page is recorded as an error,
not saved as data.  Jobs write the fetched table once and read it back, so a
retried stage never fetches again after the write has committed.
"""

from __future__ import annotations

import http.client
import urllib.error
import urllib.parse
import urllib.request
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from windmark.session import limit_arrow_batch_bytes
from windmark.sources.archives import write_zips
from windmark.sources.files import filesystem, uri_of

FETCHED_SCHEMA = "url STRING, content BINARY, n_bytes BIGINT, error STRING"
ARCHIVED_SCHEMA = "archive_name STRING, members BIGINT, bytes BIGINT, path STRING"
# Fetching waits for the host, not for a core, so it takes more tasks than a scan would.
FETCH_TASKS = 64


def fetch_one(url: str, timeout: float) -> tuple[bytes | None, str | None]:
    """The content at ``url``, or what went wrong; a transfer that breaks off gives no content."""
    try:
        if not url.startswith(("http:", "https:")):
            files, path = filesystem(url)
            with files.open_input_stream(path) as stream:
                return stream.read(), None
        # Names may hold spaces and other characters that a request cannot; escapes stay as they are.
        with urllib.request.urlopen(urllib.parse.quote(url, safe=":/?#[]@!$&'()*+,;=%~"), timeout=timeout) as response:
            status = getattr(response, "status", 200) or 200
            body = response.read()
            if status >= 400:
                return None, f"HTTP {status}"
            return body, None
    except urllib.error.HTTPError as err:
        return None, f"HTTP {err.code}"
    except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError) as err:
        return None, f"{type(err).__name__}: {getattr(err, 'reason', err)}"


# Fetched bodies are handed back to Spark every few files or this many bytes.
YIELD_FILES = 8
YIELD_BYTES = 32 * 1024 * 1024


def fetch_rows(batches: Iterator[pd.DataFrame], timeout: float) -> Iterator[pd.DataFrame]:
    """mapInPandas body: fetch each URL, yielding small batches so few bodies are held at once."""
    columns = ["url", "content", "n_bytes", "error"]
    for batch in batches:
        out, held = [], 0
        for url in batch["url"]:
            body, error = fetch_one(url, timeout)
            out.append((url, body, None if body is None else len(body), error))
            held += len(body or b"")
            if len(out) >= YIELD_FILES or held >= YIELD_BYTES:
                yield pd.DataFrame(out, columns=columns)
                out, held = [], 0
        if out:
            yield pd.DataFrame(out, columns=columns)


def fetch_files(urls: DataFrame, parallelism: int = FETCH_TASKS, timeout: float = 30.0) -> DataFrame:
    """``url, content, n_bytes, error`` for each distinct URL, fetched in ``parallelism`` tasks."""
    limit_arrow_batch_bytes(urls.sparkSession)
    return urls.select("url").distinct().repartition(parallelism).mapInPandas(lambda it: fetch_rows(it, timeout), FETCHED_SCHEMA)


def archive_rows(batches: Iterator[pd.DataFrame], out_dir: str) -> Iterator[pd.DataFrame]:
    """mapInPandas body over rows sorted by (archive, draw): one ZIP per archive, members in draw order."""
    parts = ((archive, draw, member, bytes(content)) for batch in batches for archive, draw, member, content in
             zip(batch["archive_name"], batch["draw"], batch["member"], batch["content"]))
    for name, members, _, size in write_zips(parts, out_dir, zipfile.ZIP_STORED):
        yield pd.DataFrame([[name, members, size, uri_of(out_dir, name)]],
                           columns=["archive_name", "members", "bytes", "path"])


def pack_fetched(members: DataFrame, out_dir: str) -> DataFrame:
    """Write one stored ZIP per ``archive_name`` from ``archive_name, draw, member, content`` rows.

    A name drawn twice is stored twice, as drawn.  Rows are partitioned by
    archive and sorted by draw, then streamed into the files.
    """
    limit_arrow_batch_bytes(members.sparkSession)
    ordered = members.repartition("archive_name").sortWithinPartitions("archive_name", "draw")
    return ordered.select("archive_name", "draw", "member", "content").mapInPandas(
        lambda it: archive_rows(it, out_dir), ARCHIVED_SCHEMA)
