"""Tables published for analysts and dashboards, built from the star.

Each function takes the star's tables by name and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import key_to_date
from .reports import MONEY, delivered_orders

EVENTS = {
    "purchased": "purchase_date_id",
    "approved": "approved_date_id",
    "handed_over": "delivered_carrier_date_id",
    "delivered": "delivered_customer_date_id",
}


def _with_status(star: dict[str, DataFrame]) -> DataFrame:
    codes = star["dim_order_status"].select("status_id", "status_code")
    return star["fct_order"].join(F.broadcast(codes), "status_id")


def daily_order_backlog(star: dict[str, DataFrame]) -> DataFrame:
    """Orders purchased, approved, handed over and delivered per day, and those still open.

    Every day from the first event to the last has a row.  An order is open
    from its purchase to the day before its delivery.  Canceled and
    unavailable orders never are, nor are delivered ones without a delivery
    day or with one before the purchase.
    """
    orders = _with_status(star).select("status_code", *[key_to_date(key).alias(name) for name, key in EVENTS.items()])
    never_open = (
        F.col("status_code").isin("canceled", "unavailable")
        | ((F.col("status_code") == "delivered") & F.col("delivered").isNull())
        | F.coalesce(F.col("delivered") < F.col("purchased"), F.lit(False))
    )
    opens = F.when(never_open, 0).otherwise(1)
    change = {"purchased": opens, "delivered": -opens}
    events = [
        F.struct(
            F.col(name).alias("day"),
            *[F.lit(int(name == other)).alias(other) for other in EVENTS],
            change.get(name, F.lit(0)).alias("change"),
        )
        for name in EVENTS
    ]
    per_day = (
        orders.select(F.inline(F.array(*events)))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(*[F.sum(c).alias(c) for c in (*EVENTS, "change")])
    )
    days = per_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day")
    )
    # One row per day of the calendar at most, so one task can carry the running total.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(per_day, "day", "left").select(
        "day",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in EVENTS],
        F.sum(F.coalesce("change", F.lit(0))).over(so_far).cast("bigint").alias("open_orders"),
    )


def order_lines_flat(star: dict[str, DataFrame]) -> DataFrame:
    """Every order line with its order, person, product, seller, payments and review score.

    ``order_paid`` and ``order_review_score`` describe the whole order and
    repeat on each of its lines.
    """
    persons = star["dim_customer"].select("customer_id", "customer_unique_id", F.col("state").alias("customer_state"))
    paid = star["fct_order_payments"].groupBy("order_id").agg(F.sum("payment_value").cast(MONEY).alias("order_paid"))
    scores = star["fct_order_reviews"].groupBy("order_id").agg(
        F.avg("review_score").cast("double").alias("order_review_score")
    )
    orders = (
        _with_status(star)
        .select(
            "order_id",
            "customer_id",
            "order_nk",
            "status_code",
            key_to_date("purchase_date_id").alias("purchase_day"),
            key_to_date("delivered_customer_date_id").alias("delivered_day"),
        )
        .join(persons, "customer_id", "left")
        .join(paid, "order_id", "left")
        .join(scores, "order_id", "left")
    )
    products = star["dim_product"].select("product_id", "product_nk", F.col("category_name_english").alias("category"))
    sellers = star["dim_seller"].select("seller_id", "seller_nk", F.col("state").alias("seller_state"))
    return (
        star["fct_order_items"]
        .select("order_id", "product_id", "seller_id", "price", "freight_value")
        .join(orders, "order_id")
        .join(products, "product_id", "left")
        .join(sellers, "seller_id", "left")
        .select(
            "order_nk",
            "status_code",
            "purchase_day",
            "delivered_day",
            "customer_unique_id",
            "customer_state",
            "product_nk",
            "category",
            "seller_nk",
            "seller_state",
            "price",
            "freight_value",
            F.coalesce("order_paid", F.lit(0).cast(MONEY)).alias("order_paid"),
            "order_review_score",
        )
    )


def _choices(names: tuple[str, ...], *rows: tuple[Column, ...]) -> Column:
    """Repeat a row once for each of ``rows``, given as columns called ``names``."""
    return F.inline(F.array(*[F.struct(*[c.alias(n) for n, c in zip(names, row, strict=True)]) for row in rows]))


def sales_cube(star: dict[str, DataFrame]) -> DataFrame:
    """Delivered sales for every period level, category and customer state, with all subtotals.

    An order has one purchase month and one state but can hold several
    categories.  So orders are counted once per category and once over all
    categories; every other subtotal is a plain sum over those monthly
    figures, and no distinct count is needed.
    """
    states = star["dim_customer"].select("customer_id", "state")
    orders = (
        delivered_orders(star)
        .select("order_id", "customer_id", key_to_date("purchase_date_id").alias("day"))
        .join(states, "customer_id")
        .select("order_id", "state", F.trunc("day", "month").alias("month"))
    )
    products = star["dim_product"].select("product_id", F.col("category_name_english").alias("category"))
    lines = (
        star["fct_order_items"]
        .groupBy("order_id", "product_id")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))
        .join(products, "product_id")
        .groupBy("order_id", "category")
        .agg(F.sum("items").alias("items"), F.sum("revenue").alias("revenue"))
        .join(orders, "order_id")
    )
    # An order's first category counts it for all categories.
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    monthly = (
        lines.withColumn("first", first.cast("int"))
        .groupBy("month", "category", "state")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("first").alias("firsts"),
            F.sum("items").alias("items"),
            F.sum("revenue").alias("revenue"),
        )
    )
    categories = _choices(
        ("all_categories", "_category", "orders"),
        (F.lit(False), F.col("category"), F.col("n")),
        (F.lit(True), F.lit(None).cast("string"), F.col("firsts")),
    )
    places = _choices(
        ("all_states", "_state"), (F.lit(False), F.col("state")), (F.lit(True), F.lit(None).cast("string"))
    )
    periods = _choices(
        ("period_level", "period_start"),
        *[(F.lit(level), F.trunc("month", level)) for level in ("month", "quarter", "year")],
        (F.lit("all"), F.lit(None).cast("date")),
    )
    return (
        monthly.select("*", categories)
        .select("*", places)
        .select("*", periods)
        .groupBy(
            "period_level",
            "period_start",
            "all_categories",
            F.col("_category").alias("category"),
            "all_states",
            F.col("_state").alias("state"),
        )
        .agg(
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("items").cast("bigint").alias("items"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
        )
    )
