"""Validation of raw source tables before a load.

The source database declares keys, required columns, references and length
limits; the extracted tables carry no such guarantee.  These jobs find every
violation as a distributed query and return the offending values or counts.
``strict=True`` turns any finding into a failed run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import conform
from ..operators.checks import duplicate_keys, key_text, null_counts, orphans, violation_counts
from ..operators.dedup import first_per_key
from ..plans.staging import ACCEPTED, prepare
from ..plans.star import Calendar
from ..tables import (
    DATED_COLUMNS,
    ORDER_STATUSES,
    SOURCE_KEYS,
    SOURCE_REFERENCES,
    SOURCE_TABLES,
    STAGING_BY_SOURCE,
    STAGING_SPECS,
)


class ValidationError(RuntimeError):
    """Raised in strict mode when a check finds violations."""


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _strict(df: DataFrame, what: str, strict: bool) -> DataFrame:
    if strict and not df.isEmpty():
        raise ValidationError(f"{what}: violations found")
    return df


def duplicate_key_report(sources: dict[str, DataFrame], strict: bool = False) -> DataFrame:
    """Key values held by two or more rows, per table: copies and distinct rows."""
    parts = [
        duplicate_keys(sources[t], SOURCE_KEYS[t]).select(
            F.lit(t).alias("table_name"),
            key_text(SOURCE_KEYS[t]).alias("key_value"),
            "copies",
            "distinct_rows",
        )
        for t in SOURCE_TABLES
    ]
    return _strict(_union(parts), "duplicate keys", strict)


def required_columns() -> dict[str, tuple[str, ...]]:
    """Columns staging requires, per source table.

    Order lines need a product too: staging drops a line without one (rather
    than quarantining it), but the value is required all the same.
    """
    req = {s.source: s.required for s in STAGING_BY_SOURCE.values() if s.required}
    req["order_items"] = ("product_id",) + req["order_items"]
    return req


def missing_required_report(sources: dict[str, DataFrame]) -> DataFrame:
    """Nulls per required column, one row per column even when 0."""
    parts = [
        null_counts(sources[t], cols).select(F.lit(t).alias("table_name"), "column_name", F.col("nulls").cast("bigint"))
        for t, cols in required_columns().items()
    ]
    return _union(parts)


def _reference_text(table: str, column: str) -> Column:
    if column.endswith("zip_code_prefix"):
        return conform.zip_text(column)
    return F.col(column).cast("string")


def orphan_report(sources: dict[str, DataFrame]) -> DataFrame:
    """Foreign-key values with no parent row; null references pass."""
    parts = []
    for child, col, parent, pcol in SOURCE_REFERENCES:
        o = orphans(sources[child], col, sources[parent], pcol)
        parts.append(
            o.select(
                F.lit(child).alias("child_table"),
                F.lit(col).alias("child_column"),
                _reference_text(child, col).alias("missing_value"),
                F.col("rows").cast("bigint"),
            )
        )
    return _union(parts)


def bounds_tests(table: str) -> dict[str, Column]:
    """Per column, the test that a source value exceeds its staging limit."""
    spec = STAGING_BY_SOURCE[table]
    tests: dict[str, Column] = {}
    for c, limit in spec.lengths.items():
        text = conform.zip_text(c) if c == spec.zip_column else F.col(c)
        tests[c] = conform.over_length(text, limit)
    for c in spec.money:
        tests[c] = conform.money_out_of_bounds(c)
    return tests


def out_of_bounds_report(sources: dict[str, DataFrame]) -> DataFrame:
    """Values over a staging length limit or money precision, per table and column."""
    parts = [
        violation_counts(sources[t], bounds_tests(t)).select(
            F.lit(t).alias("table_name"), "column_name", F.col("violations").cast("bigint")
        )
        for t in SOURCE_TABLES
    ]
    return _union(parts).where(F.col("violations") > 0)


STATUS_CODES = tuple(code for code, _ in ORDER_STATUSES)


def unknown_status_orders(sources: dict[str, DataFrame], codes=STATUS_CODES) -> DataFrame:
    """Staged orders whose status is none of ``codes``, with their child row counts."""
    staged = prepare(STAGING_SPECS["stg_orders"], sources["shop_orders"]).where(F.col("_status") == ACCEPTED)
    orders = staged.where(~F.col("order_status").isin(*codes)).select("order_id", "order_status")
    out = orders
    for t, name in (("order_items", "items"), ("order_payments", "payments"), ("order_reviews", "reviews")):
        counts = (
            sources[t].join(orders.select("order_id"), "order_id", "left_semi")
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias(name))
        )
        out = out.join(counts, "order_id", "left")
    return out.select(
        "order_id", "order_status", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("items", "payments", "reviews")]
    )


def unknown_product_items(sources: dict[str, DataFrame]) -> DataFrame:
    """Order lines, one per line key (earliest shipping date kept), whose product is null or unknown."""
    kept = first_per_key(sources["order_items"], ["order_id", "order_item_id"], "shipping_limit_date")
    products = sources["products"].select(F.col("product_id").alias("_p")).distinct()
    return kept.join(products, F.col("product_id") == F.col("_p"), "left_anti").select(
        "order_id", "order_item_id", "product_id", "seller_id", "price"
    )


_DATED_KEYS = {
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_reviews": ("review_id", "order_id"),
}


def calendar_range_violations(sources: dict[str, DataFrame], calendar: Calendar = Calendar()) -> DataFrame:
    """Source dates whose calendar day lies outside the calendar, one row per distinct case."""
    parts = []
    for t, cols in DATED_COLUMNS.items():
        for c in cols:
            day = F.to_date(F.col(c))
            parts.append(
                sources[t]
                .where(F.col(c).isNotNull() & ~calendar.contains(day))
                .select(
                    F.lit(t).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    key_text(_DATED_KEYS[t]).alias("key_value"),
                    day.alias("day"),
                )
            )
    return _union(parts).distinct()


CHECKS = ("duplicate_key", "missing_required", "orphan", "out_of_bounds")


def _row_violations(df: DataFrame, table: str) -> DataFrame:
    """One row: rows with a repeated key, rows lacking a required value, rows out of bounds.

    The rows of each key are counted once, with the row checks alongside, so
    one scan and one shuffle of partial counts answer all three.
    """
    keys = SOURCE_KEYS[table]
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required_columns().get(table, ())], F.lit(False))
    outside = reduce(lambda a, b: a | b, bounds_tests(table).values(), F.lit(False))
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(missing).alias("missing"), F.count_if(outside).alias("outside")
    )
    keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return per_key.agg(
        F.sum(F.when(keyed & (F.col("n") > 1), F.col("n"))).alias("duplicate_key"),
        F.sum("missing").alias("missing_required"),
        F.sum("outside").alias("out_of_bounds"),
    )


def _orphan_rows(sources: dict[str, DataFrame], table: str) -> DataFrame:
    """One row: rows of ``table`` with at least one dangling reference."""
    rows, dangling = sources[table], F.lit(False)
    references = [r[1:] for r in SOURCE_REFERENCES if r[0] == table]
    for i, (column, parent, parent_column) in enumerate(references):
        known = sources[parent].select(F.col(parent_column).alias(f"_p{i}"), F.lit(True).alias(f"_ok{i}")).distinct()
        rows = rows.join(known, F.col(column) == F.col(f"_p{i}"), "left")
        dangling = dangling | (F.col(column).isNotNull() & F.col(f"_ok{i}").isNull())
    return rows.agg(F.count_if(dangling).alias("orphan"))


def validation_summary(sources: dict[str, DataFrame], strict: bool = False) -> DataFrame:
    """Violating rows per table and check; all 36 combinations, zeros included.

    Each table is read once for its keys, required values and bounds, and
    once more, with its parents, if it has references.
    """
    referring = {r[0] for r in SOURCE_REFERENCES}
    parts = []
    for t in SOURCE_TABLES:
        found = [_row_violations(sources[t], t)]
        if t in referring:
            found.append(_orphan_rows(sources, t))
        else:
            found[0] = found[0].withColumn("orphan", F.lit(0))
        for counts in found:
            pairs = ", ".join(f"'{c}', CAST(coalesce({c}, 0) AS BIGINT)" for c in counts.columns)
            parts.append(counts.selectExpr(f"'{t}' AS table_name", f"stack({len(counts.columns)}, {pairs}) AS (check, violations)"))
    out = _union(parts)
    _strict(out.where(F.col("violations") > 0), "validation", strict)
    return out
