"""Text cleaning and region-token parsing as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space characters trimmed from values: ASCII controls \t \n \v \f \r, the
# separators \x1c-\x1f, space, NEL, NBSP, the Unicode spaces U+1680, U+2000-U+200A,
# line and paragraph separators, narrow NBSP, medium math space and ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def strip(c: Column) -> Column:
    """Trim leading and trailing white space of any kind (tabs, newlines, NBSP)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_blank(c: Column) -> Column:
    """NULL or only white space."""
    return c.isNull() | (strip(c) == "")


def norm_key(c: Column) -> Column:
    """Dictionary lookup key: trimmed and lower-cased."""
    return F.lower(strip(c))


# A bracketed list of single- or double-quoted strings, trailing comma allowed.
_QUOTED = r"""(?:'[^']*'|"[^"]*")"""
_LIST_LITERAL = r"^\[\s*(?:" + _QUOTED + r"(?:\s*,\s*" + _QUOTED + r")*\s*,?)?\s*\]$"
# Separators of prose lists: a run of white space, 'and', white space; or a comma.
_PROSE_SEPARATOR = f"[{WHITE_SPACE}]+and[{WHITE_SPACE}]+|,"


def region_tokens(c: Column) -> Column:
    """Parse a region list text into its ordered token array.

    NULL, blank, ``[]`` and ``{}`` give an empty array.  A bracketed list of
    quoted strings gives its items; anything else is split at `` and `` and at
    commas.  Tokens are trimmed, empty ones dropped, order and repeats kept.
    """
    t = strip(c)
    items = F.transform(
        F.regexp_extract_all(t, F.lit(_QUOTED), 0),
        lambda q: F.substring(q, F.lit(2), F.length(q) - 2),
    )
    # most texts name one region; splitting costs far more than looking for a separator
    parts = F.when(t.contains(",") | t.contains("and"), F.split(t, _PROSE_SEPARATOR)).otherwise(F.array(t))
    raw = (
        F.when(c.isNull() | t.isin("", "[]", "{}"), F.array().cast("array<string>"))
        .when(t.startswith("[") & t.rlike(_LIST_LITERAL), items)
        .otherwise(parts)
    )
    return F.filter(F.transform(raw, lambda x: strip(x)), lambda x: x != "")
