"""Parts and canonical forms of web addresses, as column expressions."""

from __future__ import annotations

import string
from collections.abc import Callable
from html import unescape
from urllib.parse import urljoin

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parameters that track a visitor and never change the page.
TRACKING = r"(?i)(?:^|(?<=&))(?:utm_[^=&]*|gclid|fbclid|ref)(?:=[^&]*)?(?:&|$)"


def _text(url: Column | str) -> Column:
    return F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))


def url_host(url: Column | str) -> Column:
    """What stands between the first ``://`` and the path, A-Z lowered; empty without ``://``."""
    host = F.regexp_extract(_text(url), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """What follows the host, up to a query or fragment; empty without ``://``."""
    return F.regexp_extract(_text(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column | str) -> Column:
    """One form for addresses that name the same page; null without ``://``.

    Drops the scheme, a leading ``www.``, the standard port, a closing slash, the
    fragment and tracking parameters.
    """
    host = F.regexp_replace(url_host(url), r"^www\.|:(?:80|443)$", "")
    query = F.regexp_replace(F.regexp_extract(_text(url), r"(?s)^[^?#]*\?([^#]*)", 1), TRACKING, "")
    query = F.regexp_replace(query, "&$", "")
    page = F.concat(host, F.regexp_replace(url_path(url), "/$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(F.instr(_text(url), "://") > 0, page)


def resolve_url(page: str, target: str) -> str | None:
    """The address that a link in the HTML of ``page`` leads to; null if it is malformed."""
    try:
        return urljoin(page, unescape(target))
    except ValueError:
        return None


def resolved_url_udf() -> Callable[..., Column]:
    """Column function of :func:`resolve_url`; null where either address is."""

    @F.arrow_udf("string")
    def resolved(pages, targets):
        import pyarrow as pa

        pairs = zip(pages.to_pylist(), targets.to_pylist())
        return pa.array([None if p is None or t is None else resolve_url(p, t) for p, t in pairs], pa.string())

    return resolved
