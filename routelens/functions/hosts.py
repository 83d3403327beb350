"""Host-name expressions.

Rule patterns are lower-case DNS names; logged hosts arrive padded, in mixed
case and sometimes as fully qualified names with a trailing dot.  These
expressions bring both sides to one comparable form using built-in Spark
functions only, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# characters trimmed from both ends of host names and rule fields
WHITESPACE = " \t\n\r\f\u000b"


def strip_blanks(c) -> Column:
    """Remove white space from both ends (no regular expression involved)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_host(host) -> Column:
    """Trim white space, lower-case, drop one trailing dot; empty gives null."""
    h = F.lower(strip_blanks(host))
    h = F.when(h.endswith("."), F.substring(h, F.lit(1), F.length(h) - 1)).otherwise(h)
    return F.nullif(h, F.lit(""))


def url_host(url) -> Column:
    """Host part of a URL: after 'scheme://' up to the first '/', ':', '?' or '#'.

    Returns the normalized host, or null when the URL has no 'scheme://' or an
    empty host.
    """
    raw = F.regexp_extract(_col(url), r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/:?#]*)", 1)
    return normalize_host(raw)


def label_count(host) -> Column:
    """Number of dot-separated labels of a (normalized) host."""
    h = _col(host)
    return F.size(F.split(h, r"\.", -1))


def host_suffix(host, labels: int) -> Column:
    """The last `labels` labels of a host; the whole host if it has fewer."""
    return F.substring_index(_col(host), ".", -labels)


def registrable_domain(host) -> Column:
    """Last two labels of a host (the whole host when it has fewer)."""
    return host_suffix(host, 2)
