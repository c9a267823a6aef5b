"""Star schema builds: five dimensions and four facts.

Dimensions come from staging with a surrogate per natural key.  Facts swap
every natural reference for the referenced surrogate with *inner* semantics:
a staged row whose customer, status, order, product or seller is unknown, or
whose date falls outside the calendar, is left out of the fact and reported
with its reason.  Resolution is written as left joins plus a reason column,
so the fact rows and the rejected rows come out of one pass.

Join strategy: the status dimension (seven rows, a fixed list) is broadcast.
Other dimensions and the order fact grow with the data, so their joins are
left to adaptive execution, which broadcasts a side only after measuring it
and splits skewed partitions (one seller can hold a tenth of all lines).
Only ``(natural key, surrogate)`` pairs are read from each referenced table.

Where many rows are resolved, :func:`missing` first compares the references
alone, without the rows that hold them.  Sound data has few without a match,
so the rows meet a small table (:class:`AllBut`) and need no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import calendar_columns, date_key
from ..functions.keys import surrogate_key
from ..operators.merge import merge, ts_literal
from ..tables import CALENDAR_DAYS, CALENDAR_START, ORDER_STATUSES

DIM_MODES = ("scd1", "insert_only")


@dataclass(frozen=True)
class Calendar:
    """A contiguous calendar of ``days`` days starting at ``start``."""

    start: str = CALENDAR_START
    days: int = CALENDAR_DAYS

    def contains(self, day: Column) -> Column:
        """True when a date lies inside the calendar."""
        first = F.lit(self.start).cast("date")
        return (day >= first) & (day <= F.date_add(first, self.days - 1))


def dim_date(spark: SparkSession, calendar: Calendar = Calendar()) -> DataFrame:
    """The 25-column date dimension, one row per day, ordered by ``date_id``."""
    day = F.date_add(F.lit(calendar.start).cast("date"), F.col("id").cast("int"))
    return spark.range(calendar.days).select(*calendar_columns(day)).orderBy("date_id")


def dim_order_status(spark: SparkSession, run_ts, statuses=ORDER_STATUSES) -> DataFrame:
    """The status dimension from a fixed code list, with surrogate ids."""
    schema = T.StructType(
        [T.StructField("status_code", T.StringType()), T.StructField("status_description", T.StringType())]
    )
    df = spark.createDataFrame(list(statuses), schema)
    ts = ts_literal(run_ts)
    return df.select(
        surrogate_key("dim_order_status", "status_code").alias("status_id"),
        "status_code",
        "status_description",
        ts.alias("created_at"),
        ts.alias("updated_at"),
    )


# Dimensions: staged column -> dimension column, the natural key first.
DIMENSIONS: dict[str, tuple[str, str, tuple[tuple[str, str], ...]]] = {
    "dim_customer": (
        "customer_id",
        "customer_nk",
        (
            ("customer_id", "customer_nk"),
            ("customer_unique_id", "customer_unique_id"),
            ("customer_zip_code_prefix", "zip_code"),
            ("customer_city", "city"),
            ("customer_state", "state"),
        ),
    ),
    "dim_product": (
        "product_id",
        "product_nk",
        (
            ("product_id", "product_nk"),
            ("product_category_name", "category_name"),
            ("product_category_name_english", "category_name_english"),
            ("product_name_length", "name_length"),
            ("product_description_length", "description_length"),
            ("product_photos_qty", "photos_qty"),
            ("product_weight_g", "weight_g"),
            ("product_length_cm", "length_cm"),
            ("product_height_cm", "height_cm"),
            ("product_width_cm", "width_cm"),
        ),
    ),
    "dim_seller": (
        "seller_id",
        "seller_nk",
        (
            ("seller_id", "seller_nk"),
            ("seller_zip_code_prefix", "zip_code"),
            ("seller_city", "city"),
            ("seller_state", "state"),
        ),
    ),
}


def product_rows(stg_products: DataFrame, stg_translation: DataFrame) -> DataFrame:
    """Staged products with the English category name of exactly their category.

    The translation table is a small reference list, so it is broadcast; an
    unmatched or null category keeps the product with a null English name.
    """
    names = stg_translation.select("product_category_name", "product_category_name_english")
    return stg_products.join(F.broadcast(names), "product_category_name", "left")


def build_dimension(
    name: str,
    staged: DataFrame,
    stored: DataFrame | None,
    run_ts,
    mode: str = "scd1",
    complete: bool = False,
) -> DataFrame:
    """Merge staged rows into a dimension.

    ``scd1`` (Type 1) overwrites attributes of stored keys and moves
    ``updated_at`` when any value changed, null transitions included;
    ``insert_only`` only adds unseen keys.  Surrogates never change.
    ``complete`` drops stored keys that are no longer staged.
    """
    if mode not in DIM_MODES:
        raise ValueError(f"unknown dimension mode {mode!r}")
    sk, nk, mapping = DIMENSIONS[name]
    rows = staged.select(*[F.col(src).alias(dst) for src, dst in mapping])
    columns = [dst for _, dst in mapping]
    attrs = columns[1:]
    return merge(
        stored,
        rows,
        [nk],
        columns,
        run_ts,
        mode="tracked" if mode == "scd1" else "insert_only",
        tracked=attrs,
        null_safe=True,
        id_col=sk,
        new_id=surrogate_key(name, nk),
        keep_missing=not complete,
    )


def _first_reason(tests: list[tuple[Column, str]]) -> Column:
    expr = F.lit(None).cast("string")
    for cond, msg in reversed(tests):
        expr = F.when(cond, F.lit(msg)).otherwise(expr)
    return expr


def _outside(calendar: Calendar, cols: list[str]) -> Column:
    tests = [F.col(c).isNotNull() & ~calendar.contains(F.to_date(F.col(c))) for c in cols]
    return reduce(lambda a, b: a | b, tests)


@dataclass(frozen=True)
class AllBut:
    """A referenced table, told by the references that it lacks (:func:`missing`)."""

    missing: DataFrame


def digest(value: str) -> Column:
    """16 bytes that stand for a text column where it is only compared; half of what an id takes as text."""
    return F.unhex(F.md5(F.col(value))).alias(value)


def missing(references: list[DataFrame], table: DataFrame, key: str) -> DataFrame:
    """What of ``references`` (tables of one column) has no row in ``table``, each value once, null left out."""
    values = reduce(DataFrame.union, references).toDF("missing").where("missing IS NOT NULL").distinct()
    return values.join(table.select(F.col(key).alias("_known")), F.col("missing") == F.col("_known"), "left_anti")


# Tables that facts refer to: natural key and surrogate.
REFERENCED = {"fct_order": ("order_nk", "order_id")} | {name: (nk, sk) for name, (sk, nk, _) in DIMENSIONS.items()}


def _refer(rows: DataFrame, column: str, name: str, table: DataFrame | AllBut, surrogate: str) -> DataFrame:
    """``rows`` with the surrogate of what ``column`` refers to in the table ``name``, null if that has no such row.

    ``<surrogate>_unknown`` tells the latter without working out the surrogate.
    """
    nk, sk = REFERENCED[name]
    found, unknown = F.col(f"{surrogate}_nk"), f"{surrogate}_unknown"
    if isinstance(table, AllBut):
        rows = rows.join(table.missing.toDF(f"{surrogate}_nk"), F.col(column) == found, "left")
        rows = rows.withColumn(unknown, F.col(column).isNull() | found.isNotNull())
        return rows.withColumn(surrogate, F.when(~F.col(unknown), surrogate_key(name, column)))
    pairs = table.select(F.col(nk).alias(f"{surrogate}_nk"), F.col(sk).alias(surrogate))
    # Told by the key, so that surrogates are read only where they are wanted.
    return rows.join(pairs, F.col(column) == found, "left").withColumn(unknown, found.isNull())


def resolve_orders(stg_orders, dim_customer, status_dim, calendar: Calendar = Calendar()) -> DataFrame:
    """Order fact rows plus ``_reason`` and, for those left out, ``_key`` (both null when resolved)."""
    status = status_dim.select(F.col("status_code").alias("_s_code"), F.col("status_id").alias("_s_sk"))
    dated = [
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ]
    j = _refer(stg_orders, "customer_id", "dim_customer", dim_customer, "_c_sk").join(
        F.broadcast(status), F.col("order_status") == F.col("_s_code"), "left"
    )
    reason = _first_reason(
        [
            (F.col("_c_sk_unknown"), "unknown customer"),
            (F.col("_s_sk").isNull(), "unknown status"),
            (_outside(calendar, dated), "date outside calendar"),
        ]
    )
    return j.select(
        surrogate_key("fct_order", "order_id").alias("order_id"),
        F.col("order_id").alias("order_nk"),
        F.col("_c_sk").alias("customer_id"),
        date_key("order_purchase_timestamp").alias("purchase_date_id"),
        date_key("order_approved_at").alias("approved_date_id"),
        date_key("order_delivered_carrier_date").alias("delivered_carrier_date_id"),
        date_key("order_delivered_customer_date").alias("delivered_customer_date_id"),
        date_key("order_estimated_delivery_date").alias("estimated_delivery_date_id"),
        F.col("_s_sk").alias("status_id"),
        reason.alias("_reason"),
        F.when(reason.isNotNull(), F.col("order_id")).alias("_key"),
    )


def resolve_items(stg_items, fct_order, dim_product, dim_seller, calendar: Calendar = Calendar()) -> DataFrame:
    """Order line fact rows plus ``_reason`` and ``_key``."""
    j = _refer(stg_items, "order_id", "fct_order", fct_order, "_o_sk")
    j = _refer(j, "product_id", "dim_product", dim_product, "_p_sk")
    j = _refer(j, "seller_id", "dim_seller", dim_seller, "_s_sk")
    reason = _first_reason(
        [
            (F.col("_o_sk_unknown"), "unknown order"),
            (F.col("_p_sk_unknown"), "unknown product"),
            (F.col("_s_sk_unknown"), "unknown seller"),
            (_outside(calendar, ["shipping_limit_date"]), "date outside calendar"),
        ]
    )
    return j.select(
        surrogate_key("fct_order_items", "order_id", "order_item_id").alias("order_item_id"),
        F.col("_o_sk").alias("order_id"),
        F.col("_p_sk").alias("product_id"),
        F.col("_s_sk").alias("seller_id"),
        date_key("shipping_limit_date").alias("shipping_limit_date_id"),
        "price",
        "freight_value",
        reason.alias("_reason"),
        F.when(reason.isNotNull(), F.concat_ws("|", "order_id", F.col("order_item_id").cast("string"))).alias("_key"),
    )


def resolve_payments(stg_payments, fct_order) -> DataFrame:
    """Payment fact rows plus ``_reason`` and ``_key``."""
    j = _refer(stg_payments, "order_id", "fct_order", fct_order, "_o_sk")
    return j.select(
        surrogate_key("fct_order_payments", "order_id", "payment_sequential").alias("payment_id"),
        F.col("_o_sk").alias("order_id"),
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
        F.when(F.col("_o_sk_unknown"), F.lit("unknown order")).alias("_reason"),
        F.when(F.col("_o_sk_unknown"), F.concat_ws("|", "order_id", F.col("payment_sequential").cast("string"))).alias("_key"),
    )


def resolve_reviews(stg_reviews, fct_order, calendar: Calendar = Calendar()) -> DataFrame:
    """Review fact rows plus ``_reason`` and ``_key``; the answer date stays null."""
    j = _refer(stg_reviews, "order_id", "fct_order", fct_order, "_o_sk")
    reason = _first_reason(
        [
            (F.col("_o_sk_unknown"), "unknown order"),
            (_outside(calendar, ["review_creation_date"]), "date outside calendar"),
        ]
    )
    return j.select(
        surrogate_key("fct_order_reviews", "review_id").alias("review_id"),
        F.col("_o_sk").alias("order_id"),
        "review_score",
        "review_comment_title",
        "review_comment_message",
        date_key("review_creation_date").alias("review_date_id"),
        F.lit(None).cast("int").alias("answer_date_id"),
        reason.alias("_reason"),
        F.when(reason.isNotNull(), F.col("review_id")).alias("_key"),
    )


# Fact tables: surrogate key column and whether a match always moves updated_at.
FACTS: dict[str, tuple[str, bool]] = {
    "fct_order": ("order_id", True),
    "fct_order_items": ("order_item_id", False),
    "fct_order_payments": ("payment_id", False),
    "fct_order_reviews": ("review_id", False),
}


def merge_fact(name: str, resolved: DataFrame, stored: DataFrame | None, run_ts, complete: bool = True) -> DataFrame:
    """Merge resolved fact rows (``_reason`` null) into the stored fact.

    The order fact overwrites and always moves ``updated_at``; the other facts
    overwrite and move it only when an attribute changed, so replaying a batch
    adds no rows and touches nothing.  A stored row that no longer resolves is
    left out.  ``complete`` says that ``resolved`` covers the whole fact, so
    only rows that changed get a new ``updated_at``, the order fact's too;
    otherwise stored rows that it does not mention stay.
    """
    sk, always = FACTS[name]
    rows = resolved.where(F.col("_reason").isNull()).drop("_reason", "_key")
    columns = rows.columns
    if stored is not None and not complete:
        stored = stored.join(resolved.where(F.col("_reason").isNotNull()).select(sk), sk, "left_anti")
    return merge(
        stored,
        rows,
        [sk],
        columns,
        run_ts,
        mode="always" if always and not complete else "tracked",
        tracked=[c for c in columns if c != sk],
        null_safe=True,
        id_col=None,
        keep_missing=not complete,
    )


def rejected(name: str, resolved: DataFrame) -> DataFrame:
    """Staged rows a fact build left out: (table_name, key_value, reason)."""
    return resolved.where(F.col("_reason").isNotNull()).select(
        F.lit(name).alias("table_name"), F.col("_key").alias("key_value"), F.col("_reason").alias("reason")
    )


def rejected_keys(rejects: DataFrame, keys: T.StructType) -> DataFrame:
    """The staging keys (one column, or an order id and a number) of rejected rows."""
    if len(keys) == 1:
        return rejects.select(F.col("key_value").alias(keys[0].name))
    parts = [F.regexp_extract("key_value", r"^(.*)\|(\d+)$", at) for at in (1, 2)]
    return rejects.select(*(part.cast(k.dataType).alias(k.name) for part, k in zip(parts, keys, strict=True)))
