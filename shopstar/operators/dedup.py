"""One row per key, as an aggregation rather than a window.

``groupBy(key).agg(min(struct(...)))`` keeps the first row per key under any
ordering expressible as a struct.  Unlike ``row_number()`` over a window it
aggregates partially on the map side, so repeated keys are collapsed before
the shuffle, and the choice is deterministic even between tied rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Keep, per key, the row with the smallest ``order_by`` (nulls last).

    Ties on ``order_by`` go to the smallest ``tie_breakers``, then to the
    smallest remaining columns, so identical repeats collapse to one row.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    lead = [order_by] + [c for c in tie_breakers if c != order_by]
    ordered = lead + [c for c in rest if c not in lead]
    best = F.min(
        F.struct(F.col(order_by).isNull().alias("_null_last"), *[F.col(c) for c in ordered])
    ).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}") for c in rest])


def collapse_repeats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key plus ``_conflict``: true when the key held different rows.

    Identical repeats collapse to one row.  When rows of one key differ, the
    smallest is kept and flagged, so the caller can fail or report the run
    without a second pass over the data.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.distinct().withColumn("_conflict", F.lit(False))
    row = F.struct(*[F.col(c) for c in rest])
    agg = df.groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return agg.select(
        *keys,
        *[F.col(f"_lo.{c}") for c in rest],
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_conflict"),
    )
