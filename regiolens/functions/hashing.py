"""Content fingerprints of raw rows and the stable ids derived from them.

The payload is ``name=value`` for every column in name order, each value
trimmed and NULL written as empty, joined by the four characters
backslash, x, 1, f.  The fingerprint is the lower-case hex SHA-256 of its
UTF-8 bytes; the event id is its first 15 hex digits read as an integer (60
bits, always a positive ``bigint``).  Equal content therefore keeps the same
id across snapshots and reruns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from regiolens.functions.text import strip

# The separator is the literal four-character text, not the control byte.
PAYLOAD_SEPARATOR = "\\x1f"
ID_HEX_DIGITS = 15


def record_payload(columns: Iterable[str]) -> Column:
    parts = [
        F.concat(F.lit(f"{name}="), F.coalesce(strip(F.col(name)), F.lit("")))
        for name in sorted(columns)
    ]
    return F.concat_ws(PAYLOAD_SEPARATOR, *parts)


def record_hash(columns: Iterable[str]) -> Column:
    return F.sha2(record_payload(columns), 256)


def id_from_hash(h: Column) -> Column:
    return F.conv(F.substring(h, 1, ID_HEX_DIGITS), 16, 10).cast("bigint")
