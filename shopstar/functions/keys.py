"""Surrogate keys derived from natural keys.

A surrogate is the MD5 of ``<table>|<len>:<part>|<len>:<part>...`` laid out
as a UUID (8-4-4-4-12).  Hashing instead of drawing a random UUID makes every
rebuild and every rerun give the same id for the same natural key, so a
replayed batch cannot duplicate rows and a restarted run equals an
uninterrupted one.  The length prefix keeps ``("ab", "c")`` and
``("a", "bc")`` apart.  The expression is plain Catalyst (``md5`` and
``regexp_replace``), so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UUID_LAYOUT = r"^(.{8})(.{4})(.{4})(.{4})(.{12})$"


def surrogate_key(table: str, *parts: str | Column) -> Column:
    """UUID-shaped MD5 of the table name and the natural key parts.

    Key parts must be non-null (staging guarantees it for every key).
    """
    pieces: list[Column] = [F.lit(table)]
    for part in parts:
        text = (F.col(part) if isinstance(part, str) else part).cast("string")
        pieces += [F.lit("|"), F.length(text).cast("string"), F.lit(":"), text]
    return F.regexp_replace(F.md5(F.concat(*pieces)), _UUID_LAYOUT, "$1-$2-$3-$4-$5")
