"""Payments split over the lines of their order, to the cent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_CENTS = "decimal(18,0)"


def allocate_payments(payments: DataFrame, items: DataFrame) -> DataFrame:
    """One row per staged payment and line of its order, with the line's part of the payment.

    A line weighs its price plus freight (null freight is 0, a negative sum
    is 0); if no line of an order weighs anything, all weigh the same.
    Payments are split whole, whether or not they match the order's total.

    Each line gets what is due up to and including it, in whole cents, less
    what is due before it.  So parts add up to the payment, none is a cent or
    more off, and reruns agree.  Payments of orders without lines are in
    :func:`unallocated_payments`.
    """
    order, so_far = Window.partitionBy("order_id"), Window.partitionBy("order_id").orderBy("order_item_id")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.greatest(F.col("price") + F.coalesce("freight_value", F.lit(0)), F.lit(0))
    lines = items.select("order_id", "order_item_id", "seller_id", "product_id", (own * 100).cast(_CENTS).alias("weight"))
    lines = lines.withColumn("weight", F.when(F.max("weight").over(order) > 0, F.col("weight")).otherwise(1).cast(_CENTS))
    lines = lines.withColumns({c: F.sum("weight").over(w).cast(_CENTS) for c, w in {"_upto": so_far, "_all": order}.items()})

    cents = (F.col("payment_value") * 100).cast("decimal(12,0)")
    paid = payments.select("order_id", "payment_sequential", "payment_type", cents.alias("_cents"))
    due = "CAST((_cents * {}) div _all AS decimal(12,0))"
    part = F.expr(due.format("_upto")) - F.expr(due.format("CAST(_upto - weight AS decimal(18,0))"))
    return paid.join(lines, "order_id").select(
        "order_id",
        "payment_sequential",
        "order_item_id",
        "payment_type",
        "seller_id",
        "product_id",
        (part / 100).cast("decimal(10,2)").alias("amount"),
    )


def unallocated_payments(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Payments that no line can take, since their order has none."""
    return payments.join(items.select("order_id"), "order_id", "left_anti")
