"""Staging builds: one source batch plus the stored staging table -> next staging table.

Every table follows the same three steps, driven by its
:class:`~shopstar.tables.StagingSpec`:

1. **prepare** -- collapse repeats or keep the first row per key, drop order
   lines of unknown products, conform types (zip to text, coordinates to
   decimal(15,10), product measures to int, money to decimal(10,2)) and
   classify every row as ``accepted``, ``quarantined`` (with its reasons),
   ``dropped`` (on purpose, without refusal) or ``conflict`` (one key with two
   different rows where that is an error);
2. **merge** the accepted rows into the stored table with the table's merge
   mode (:mod:`shopstar.operators.merge`);
3. report quarantined and dropped rows.

:func:`prepare` is lazy.  The warehouse job merges its accepted rows straight
into the stored table, so that they are shuffled and written once.  The few
others come from :func:`suspects`: only keys that hold a row with a fault are
prepared again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import conform
from ..functions.keys import surrogate_key
from ..operators.checks import key_text
from ..operators.dedup import collapse_repeats, first_per_key
from ..operators.merge import merge, ts_literal
from ..tables import PRODUCT_MEASURES, SOURCE_SCHEMAS, STAGING_SPECS, StagingSpec
from .star import AllBut

ACCEPTED, QUARANTINED, DROPPED, CONFLICT = "accepted", "quarantined", "dropped", "conflict"

# Refused rows are kept as JSON, times to the microsecond.
ROW_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def deduplicate(spec: StagingSpec, batch: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per staging key, by the table's rule, with the table's columns or ``columns``; adds ``_conflict``."""
    df = batch.select(*(columns or spec.columns))
    if spec.dedup in ("exact", "exact_keep"):
        df = collapse_repeats(df, spec.key)
        if spec.dedup == "exact_keep":
            df = df.withColumn("_conflict", F.lit(False))
        return df
    if isinstance(spec.dedup, tuple):
        _, order_col, tie = spec.dedup
        df = first_per_key(df, spec.key, order_col, [tie] if tie else [])
    return df.withColumn("_conflict", F.lit(False))


def _conformed(spec: StagingSpec, df: DataFrame) -> list[Column]:
    out = []
    for c in spec.columns:
        if c == spec.zip_column:
            out.append(conform.zip_text(c).alias(c))
        elif c in ("geolocation_lat", "geolocation_lng"):
            out.append(conform.coordinate(c).alias(c))
        elif c in PRODUCT_MEASURES:
            out.append(conform.whole_number(c).alias(c))
        elif c in spec.money:
            out.append(conform.money(c).alias(c))
        else:
            out.append(F.col(c))
    return out


def _reasons(spec: StagingSpec) -> Column:
    """Array of the reasons a conformed row is refused (empty when accepted)."""
    tests: list[tuple[Column, str]] = []
    for c in spec.required:
        # Money is checked before conformance: an amount too large for
        # decimal(10,2) is out of bounds, not missing.
        value = F.col(f"_raw_{c}") if c in spec.money else F.col(c)
        tests.append((value.isNull(), f"missing {c}"))
    for c, limit in spec.lengths.items():
        tests.append((conform.over_length(c, limit), f"{c} over {limit} characters"))
    for c in spec.money:
        tests.append((conform.money_out_of_bounds(F.col(f"_raw_{c}")), f"{c} beyond decimal(10,2)"))
    if spec.name == "stg_products":
        for c in PRODUCT_MEASURES:
            tests.append((conform.whole_number_out_of_range(F.col(f"_raw_{c}")), f"{c} beyond int range"))
    arr = F.array(*[F.when(t, F.lit(msg)) for t, msg in tests]) if tests else F.array()
    return F.filter(arr.cast("array<string>"), lambda x: x.isNotNull())


def _with_unknown(spec: StagingSpec, batch: DataFrame, products: DataFrame | AllBut | None) -> tuple[DataFrame, tuple[str, ...]]:
    """The batch and its columns; order lines get ``_unknown``, true for a null or unknown product."""
    if spec.name != "stg_order_items":
        return batch, spec.columns
    if products is None:
        raise ValueError("order lines need the products batch")
    # Joined first, so that the rows stay grouped by the key that they are stored by.
    if isinstance(products, AllBut):
        listed = products.missing.toDF("_product")
        unknown = F.col("product_id").isNull() | F.col("_product").isNotNull()
    else:
        listed = products.select(F.col("product_id").alias("_product")).distinct()
        unknown = F.col("_product").isNull()
    batch = batch.join(listed, F.col("product_id") == F.col("_product"), "left").withColumn("_unknown", unknown)
    return batch, (*spec.columns, "_unknown")


def prepare(spec: StagingSpec, batch: DataFrame, products: DataFrame | AllBut | None = None) -> DataFrame:
    """Deduplicated, conformed batch with ``_status`` and ``_reason`` per row.

    ``products`` (the source products batch, or what it lacks) is needed for
    order lines: lines whose product is null or unknown are marked ``dropped``.
    """
    batch, columns = _with_unknown(spec, batch, products)
    return _judged(spec, deduplicate(spec, batch, columns))


def suspects(spec: StagingSpec, batch: DataFrame, products: DataFrame | AllBut | None = None) -> DataFrame:
    """Keys that hold a row with a fault, each once; every row that :func:`prepare` does not accept has one of them."""
    batch, columns = _with_unknown(spec, batch, products)
    each = _judged(spec, batch.select(*columns, F.lit(False).alias("_conflict")))
    return each.where(F.col("_status") != ACCEPTED).select(*spec.key).distinct()


def with_keys(batch: DataFrame, keys: DataFrame) -> DataFrame:
    """All rows of ``batch`` that have one of ``keys``, in which null is a value."""
    wanted = keys.toDF(*(f"_key_{c}" for c in keys.columns))
    same = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in keys.columns]
    return batch.join(wanted, reduce(Column.__and__, same), "left_semi")


def _judged(spec: StagingSpec, df: DataFrame) -> DataFrame:
    """Conformed rows with ``_status`` and ``_reason``; ``_conflict`` and, for order lines, ``_unknown`` are given."""
    raw_cols = list(spec.money) + (list(PRODUCT_MEASURES) if spec.name == "stg_products" else [])
    df = df.select(*df.columns, *[F.col(c).alias(f"_raw_{c}") for c in raw_cols])
    unknown = F.col("_unknown") if "_unknown" in df.columns else F.lit(False)
    conformed = df.select(
        *_conformed(spec, df),
        *[F.col(f"_raw_{c}") for c in raw_cols],
        F.col("_conflict"),
        unknown.alias("_unknown"),
    )
    reasons = _reasons(spec)
    status = (
        F.when(F.col("_conflict"), F.lit(CONFLICT))
        .when(F.col("_unknown"), F.lit(DROPPED))
        .when(F.size(reasons) > 0, F.lit(QUARANTINED))
        .otherwise(F.lit(ACCEPTED))
    )
    reason = (
        F.when(F.col("_conflict"), F.lit("key held by different rows"))
        .when(F.col("_unknown"), F.lit("unknown product"))
        .otherwise(F.concat_ws("; ", reasons))
    )
    return conformed.select(
        *spec.columns, *[F.col(f"_raw_{c}") for c in raw_cols], status.alias("_status"), reason.alias("_reason")
    )


def merge_staging(
    spec: StagingSpec,
    accepted: DataFrame,
    stored: DataFrame | None,
    run_ts,
    complete: bool = False,
) -> DataFrame:
    """Merge accepted rows into the stored staging table with the table's rule.

    ``complete`` says that the batch is the whole source.  The stored table
    then follows it in every value, whatever the table's rule for increments,
    and loses the keys that the batch lacks.
    """
    return merge(
        stored,
        accepted.select(*spec.columns),
        spec.key,
        spec.columns,
        run_ts,
        mode="tracked" if complete else spec.merge,
        tracked=[c for c in spec.columns if c not in spec.key] if complete else spec.tracked,
        null_safe=complete,
        id_col="id",
        new_id=surrogate_key(spec.name, *spec.key),
        keep_missing=not complete,
    )


def _as_received(spec: StagingSpec, prepared: DataFrame) -> list[Column]:
    """The columns of a prepared row with amounts and measures as they were before conformance."""
    raw = set(prepared.columns)
    return [F.col(f"_raw_{c}").alias(c) if f"_raw_{c}" in raw else F.col(c) for c in spec.columns]


def dropped_rows(spec: StagingSpec, prepared: DataFrame) -> DataFrame:
    """Rows left out on purpose, as received, with their reason."""
    return prepared.where(F.col("_status") == DROPPED).select(*_as_received(spec, prepared), "_reason")


def quarantine_rows(spec: StagingSpec, prepared: DataFrame, run_ts) -> DataFrame:
    """Refused rows as (table_name, reason, key_value, row, run_ts).

    ``row`` is JSON of the row as received, so a value refused for its size
    is kept as it was; :func:`refused_rows` reads it back.
    """
    return prepared.where(F.col("_status") == QUARANTINED).select(
        F.lit(spec.name).alias("table_name"),
        F.col("_reason").alias("reason"),
        key_text(spec.key).alias("key_value"),
        F.to_json(F.struct(*_as_received(spec, prepared)), ROW_FORMAT).alias("row"),
        ts_literal(run_ts).alias("run_ts"),
    )


def refused_rows(spec: StagingSpec, quarantine: DataFrame) -> DataFrame:
    """Quarantined rows with the columns and types of their source table."""
    source = SOURCE_SCHEMAS[spec.source]
    # A zip code is kept as text, a coordinate with the digits that staging holds.
    kept = T.StructType([T.StructField(f.name, T.StringType() if f.name == spec.zip_column else f.dataType) for f in source])
    row = F.from_json("row", kept, ROW_FORMAT)
    return quarantine.select(row.alias("row")).select(*(F.col(f"row.{f.name}").cast(f.dataType).alias(f.name) for f in source))


def stage(
    spec: StagingSpec | str,
    batch: DataFrame,
    stored: DataFrame | None,
    run_ts,
    products: DataFrame | None = None,
) -> DataFrame:
    """Lazy staging build of one table (no writes, no conflict check).

    The warehouse job uses the same steps with a materialised ``prepare``;
    this form serves ad-hoc use and unit tests.
    """
    if isinstance(spec, str):
        spec = STAGING_SPECS[spec]
    prepared = prepare(spec, batch, products)
    accepted = prepared.where(F.col("_status") == ACCEPTED)
    return merge_staging(spec, accepted, stored, run_ts)
