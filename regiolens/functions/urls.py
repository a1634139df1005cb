"""URL checks for curated cards and source hosts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regiolens.functions.text import strip


def host(url: Column) -> Column:
    """Lower-case host of an absolute URL; NULL when there is none."""
    return F.lower(F.try_parse_url(strip(url), F.lit("HOST")))


def scheme(url: Column) -> Column:
    return F.lower(F.try_parse_url(strip(url), F.lit("PROTOCOL")))


def is_official_https(url: Column, host_suffix: str) -> Column:
    """https and a host ending in ``host_suffix`` (case ignored)."""
    h = host(url)
    return F.coalesce(
        (scheme(url) == "https") & h.isNotNull() & h.endswith(host_suffix.lower()),
        F.lit(False),
    )


def pipe_items(c: Column) -> Column:
    """Split a pipe list, trim items, drop empty ones; NULL gives an empty array."""
    items = F.split(F.coalesce(c, F.lit("")), r"\|")
    return F.filter(F.transform(items, lambda x: strip(x)), lambda x: x != "")
