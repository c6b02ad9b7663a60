"""Download URLs of listed station files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def source_urls(listing_url: Column | str, file_name: Column | str) -> Column:
    """The listing URL up to its last slash, followed by the file name."""
    url = F.col(listing_url) if isinstance(listing_url, str) else listing_url
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.concat(F.regexp_extract(url, r"^(.*/)", 1), name)
