"""What had happened before: running sums over strictly earlier rows of the same key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sums_before(rows: DataFrame, key: list[str], time: str, measures: list[str]) -> DataFrame:
    """``rows`` with each measure replaced by its sum over rows of the same key with an earlier ``time``.

    Rows at the same microsecond don't count for each other; sums over
    nothing, and over nulls alone, are 0.  Rows without a key or time are left out.

    A key's rows are summed per day first.  Only those daily sums are run
    through in order; within a day each row looks at its own day alone.  So a
    key that holds a large part of all rows is spread over as many tasks as it
    has days.
    """
    rows = rows.where(F.col(time).isNotNull()).withColumn("_day", F.to_date(time))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    days = rows.groupBy(*key, "_day").agg(*[total(c).alias(c) for c in measures])
    earlier_days = Window.partitionBy(*key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*key, "_day", *[_over(c, earlier_days).alias(f"_{c}") for c in measures])

    same_day = Window.partitionBy(*key, "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_at", F.unix_micros(F.col(time).cast("timestamp")))
    within = within.withColumns({c: _over(c, same_day) for c in measures})
    joined = within.join(days, [*key, "_day"])
    return joined.withColumns({c: F.col(c) + F.col(f"_{c}") for c in measures}).drop("_day", "_at", *[f"_{c}" for c in measures])


def _over(column: str, window) -> Column:
    return F.coalesce(F.sum(column).over(window), F.lit(0))
