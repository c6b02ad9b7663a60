"""Files written from executor tasks (archives), on any filesystem pyarrow can reach.

A file is written under a temporary name and then moved into place, so a
retried or speculative task replaces it whole and readers never see a partial
file.
"""

from __future__ import annotations

import os
import re
import uuid
from contextlib import contextmanager

from pyarrow import fs as pafs

from windmark.session import local_path


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The filesystem and path of a folder or file URI (plain paths and ``file:`` are local)."""
    if "://" not in uri or uri.startswith("file:"):
        return pafs.LocalFileSystem(), os.path.abspath(local_path(uri))
    return pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class _Stream:
    """A write-only stream for zipfile: no seek, so zipfile writes data descriptors."""

    def __init__(self, raw):
        self._raw = raw

    def write(self, data):
        self._raw.write(data)
        return len(data)

    def tell(self):
        return self._raw.tell()

    def flush(self):
        pass

    def close(self):
        pass


@contextmanager
def atomic_output(folder_uri: str, name: str):
    """Yields a binary stream for ``<folder>/<name>``; the file appears only when the block succeeds."""
    fs, folder = filesystem(folder_uri)
    fs.create_dir(folder, recursive=True)
    final = f"{folder}/{name}"
    tmp = f"{folder}/.{name}.{uuid.uuid4().hex}.partial"
    with fs.open_output_stream(tmp) as raw:
        yield _Stream(raw)
    fs.move(tmp, final)


def uri_of(folder_uri: str, name: str) -> str:
    return f"{folder_uri.rstrip('/')}/{name}"
