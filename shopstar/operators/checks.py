"""Integrity checks that a database would enforce, as distributed jobs.

Parquet enforces no keys, so each constraint becomes a query returning the
offending values.  All are aggregations or anti joins: nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_text(keys: Sequence[str]) -> Column:
    """Key parts as text joined by ``|`` (integers in plain digits)."""
    return F.concat_ws("|", *[F.col(k).cast("string") for k in keys])


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows: ``copies`` and ``distinct_rows``.

    Copies are counted on the key columns alone, so the full shuffle moves
    keys, not rows.  Only rows of repeated keys (normally a small share) are
    then grouped on all their columns (nulls compare equal) to count the
    distinct rows among them.
    """
    keys = list(keys)
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    distinct_rows = (
        df.join(repeated.select(*keys), keys, "left_semi")
        .groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    return repeated.join(distinct_rows, keys)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One pass: number of nulls per column, as (column_name, nulls) rows."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, nulls)")


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-null child values with no parent row, with the child rows holding each."""
    parents = parent.select(F.col(parent_column).alias("_parent_key")).distinct()
    return (
        child.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(parents, F.col(column) == F.col("_parent_key"), "left_anti")
    )


def violation_counts(df: DataFrame, tests: dict[str, Column]) -> DataFrame:
    """One pass: rows where each named test is true, as (column_name, violations)."""
    agg = df.agg(*[F.count_if(t).alias(name) for name, t in tests.items()])
    stack = ", ".join(f"'{n}', `{n}`" for n in tests)
    return agg.selectExpr(f"stack({len(tests)}, {stack}) as (column_name, violations)")
