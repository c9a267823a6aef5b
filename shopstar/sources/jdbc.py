"""Read the source tables straight from the operational database over JDBC.

Reads are split into parallel partitions.  Most of the marketplace's keys are
hex text; predicates on their first digit give 16 evenly sized partitions
that don't overlap.  Numeric keys (zip prefixes) are split by range.  The incremental
mark is evaluated by the database: orders are filtered with a pushed-down
predicate, and child tables with a ``dbtable`` subquery that semi-joins them
to the new orders, so only new rows cross the network.

Child rows are read after the orders they belong to, and callers land the
orders first (DataFrames are lazy: each action would read the source again).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from ..tables import CHILD_TABLES, SOURCE_KEYS, SOURCE_SCHEMAS, SOURCE_TABLES
from .parquet import conform_to_schema

HEX_DIGITS = "0123456789abcdef"


def hex_predicates(column: str, extra: str | None = None) -> list[str]:
    """One predicate per leading hex digit of ``column``, plus one for anything else."""
    preds = [f"{column} LIKE '{d}%'" for d in HEX_DIGITS]
    known = " OR ".join(preds)
    preds.append(f"NOT ({known}) OR {column} IS NULL")
    if extra:
        preds = [f"({p}) AND ({extra})" for p in preds]
    return preds


def range_predicates(column: str, end: int = 100_000, parts: int = 16) -> list[str]:
    """``parts`` equal ranges of a numeric column up to ``end``, plus one for all other values and nulls."""
    cuts = [end * k // parts for k in range(parts + 1)]
    preds = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(cuts, cuts[1:], strict=False)]
    return [*preds, f"{column} < 0 OR {column} >= {end} OR {column} IS NULL"]


def key_predicates(table: str) -> list[str]:
    """The partitions of a table's read, by the type of its key."""
    key = SOURCE_KEYS[table][0]
    return hex_predicates(key) if isinstance(SOURCE_SCHEMAS[table][key].dataType, StringType) else range_predicates(key)


def mark_literal(mark: str | _dt.datetime) -> str:
    """The mark as an SQL timestamp literal, to the microsecond."""
    if isinstance(mark, _dt.datetime):
        mark = mark.isoformat(sep=" ", timespec="microseconds")
    return f"TIMESTAMP '{mark}'"


def source_query(table: str, mark: str | _dt.datetime | None, names: Mapping[str, str] | None = None) -> str:
    """The ``dbtable`` text that selects the rows of ``table`` to extract.

    ``names`` gives the database's names of tables that are called otherwise
    there.  Databases that store purchase times as text compare them as times.
    """
    named = {t: t for t in SOURCE_TABLES} | dict(names or {})
    if mark is None or table not in ("shop_orders", *CHILD_TABLES):
        return named[table]
    new = f"FROM {named['shop_orders']} WHERE CAST(order_purchase_timestamp AS TIMESTAMP) > {mark_literal(mark)}"
    if table == "shop_orders":
        return f"(SELECT * {new}) src"
    return f"(SELECT c.* FROM {named[table]} c WHERE c.order_id IN (SELECT order_id {new})) src"


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    mark: str | _dt.datetime | None = None,
    fetchsize: int = 10_000,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """One source table over JDBC, split by key, filtered by ``mark`` in the database."""
    props = {**properties, "fetchsize": str(fetchsize), "preferTimestampNTZ": "true"}
    df = spark.read.jdbc(url, source_query(table, mark, names), predicates=key_predicates(table), properties=props)
    return conform_to_schema(df, table)


def read_tables(spark, url, properties, mark=None, tables=SOURCE_TABLES, names=None) -> dict[str, DataFrame]:
    """All nine tables: master tables in full, order tables newer than ``mark``."""
    return {t: read_table(spark, url, t, properties, mark, names=names) for t in tables}
