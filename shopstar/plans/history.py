"""Dimensions with history: what a customer, seller or product was on the day of a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.checks import key_text
from ..operators.history import add_extract, as_of
from .elt import Warehouse

#: Source tables whose rows are kept in all versions, with their keys.
HISTORIES = {"customers": "customer_id", "sellers": "seller_id", "products": "product_id"}


def record_extracts(spark: SparkSession, extracts: dict[str, dict[str, DataFrame]], root: str) -> dict[str, DataFrame]:
    """Histories after extracts by day, oldest first; each state is written under ``root`` and is the next one's base."""
    histories: dict[str, DataFrame] = {}
    for day in sorted(extracts):
        for name, key in HISTORIES.items():
            path = f"{root}/{name}/{day}"
            add_extract(histories.get(name), extracts[day][name], key, day).write.parquet(path)
            histories[name] = spark.read.parquet(path)
    return histories


def lines_at_purchase(warehouse: Warehouse, histories: dict[str, DataFrame]) -> DataFrame:
    """Every order line of the star with its customer's and seller's city and its product's category on the purchase day."""
    lines = warehouse.staging("stg_order_items").select("order_id", "order_item_id", "seller_id", "product_id")
    # The star holds all staged lines but the rejected ones, so whole lines need not meet it.
    left_out = warehouse.table("rejects", "fct_order_items").select("key_value")
    bought = warehouse.staging("stg_orders").select("order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("purchase_day"))
    lines = lines.join(left_out, key_text(["order_id", "order_item_id"]) == F.col("key_value"), "left_anti")
    lines = lines.join(bought, "order_id")
    for name, column in (("customers", "customer_city"), ("sellers", "seller_city"), ("products", "product_category_name")):
        lines = as_of(lines, histories[name], (HISTORIES[name], HISTORIES[name]), "purchase_day", [column])
    return lines.select("order_id", "order_item_id", "purchase_day", "customer_city", "seller_city", "product_category_name")
