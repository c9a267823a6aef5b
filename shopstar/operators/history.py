"""Versions of keyed rows with the period each was valid, and joins as of a day.

A history has one row per version: the key, the attributes, ``valid_from``
(null for a key's first version, which also holds for all earlier days) and
``valid_to`` (the day the next version starts; null while it is current).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD = ("valid_from", "valid_to")


def add_extract(history: DataFrame | None, extract: DataFrame, key: str, day: str) -> DataFrame:
    """The next history after an extract taken on ``day``, which must be later than all earlier ones.

    A row with any other attribute than its current version (null is a value)
    ends that version and starts one.  Unchanged rows add none, and keys that
    the extract lacks keep their current version.  The extract holds each key
    once; its columns must be those of the history.
    """
    start = F.lit(day).cast("date")
    if history is None:
        return extract.select("*", *(F.lit(None).cast("date").alias(c) for c in PERIOD))
    attributes = [c for c in extract.columns if c != key]
    ended = history.where("valid_to IS NOT NULL")
    current = history.where("valid_to IS NULL").select(F.struct("*").alias("_old"), F.col(key).alias("_old_key"))
    both = current.join(extract.select(F.struct("*").alias("_new"), F.col(key).alias("_new_key")), F.col("_old_key") == F.col("_new_key"), "full")
    known, sent = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    same = F.lit(True)
    for c in attributes:
        same = same & F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))

    def version(row: str, valid_from: Column, valid_to: Column | None) -> Column:
        to = F.lit(None).cast("date") if valid_to is None else valid_to
        return F.struct(*(F.col(f"{row}.{c}").alias(c) for c in extract.columns), valid_from.alias("valid_from"), to.alias("valid_to"))

    since = F.col("_old.valid_from")
    versions = (
        F.when(known & sent & ~same, F.array(version("_old", since, start), version("_new", start, None)))
        .when(known, F.array(version("_old", since, None)))
        .otherwise(F.array(version("_new", F.lit(None).cast("date"), None)))
    )
    return ended.unionByName(both.select(F.inline(versions)))


def as_of(rows: DataFrame, history: DataFrame, on: tuple[str, str], day: str, columns: Sequence[str]) -> DataFrame:
    """``rows`` with ``columns`` of the version that was valid on each row's ``day``.

    ``on`` names the reference in ``rows`` and the history's key.  Rows without
    a match get nulls.  A row without a ``day`` gets the current version.  The
    join is on the key, so a frequent one can be split over tasks; its few
    versions are told apart within.
    """
    reference, key = on
    versions = history.select(F.col(key).alias("_key"), *(F.col(c).alias(f"_{c}") for c in PERIOD), *columns)
    begun = F.col("_valid_from").isNull() | (F.col(day) >= F.col("_valid_from"))
    not_over = F.col("_valid_to").isNull() | (F.col(day) < F.col("_valid_to"))
    valid = F.when(F.col(day).isNull(), F.col("_valid_to").isNull()).otherwise(begun & not_over)
    return rows.join(versions, (F.col(reference) == F.col("_key")) & valid, "left").drop("_key", "_valid_from", "_valid_to")
