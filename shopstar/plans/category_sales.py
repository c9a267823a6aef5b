"""Delivered revenue per category, kept current from run to run.

A journal books what each delivered order adds to its categories.  When an
order changes, only it is worked out again: what it had added is booked back
and what it adds now is booked.  A run reads the rows of the changed orders,
the journal of the months in which they were purchased, and the last totals;
it never reads the other order lines.

``<store>/journal`` and ``<store>/totals`` only grow.  A failed run is simply
repeated with the same run time before the next one: it books the same rows
again, and repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import surrogate_key
from ..operators.merge import ts_literal
from ..tables import STAGING_SPECS
from .elt import Warehouse
from .reports import MONEY, delivered_orders
from .staging import ACCEPTED, prepare
from .star import Calendar, resolve_items, resolve_orders

JOURNAL = f"order_id string, category string, orders int, revenue {MONEY}, run_ts timestamp_ntz, purchase_month string"
TOTALS = f"category string, total_orders bigint, total_revenue {MONEY}, run_ts timestamp_ntz"


def open_journal(spark: SparkSession, store: str) -> None:
    """Create an empty journal and empty totals in a new folder."""
    spark.createDataFrame([], JOURNAL).write.partitionBy("purchase_month").parquet(f"{store}/journal")
    spark.createDataFrame([], TOTALS).write.parquet(f"{store}/totals")


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Orders and revenue per category after each run; products without an English category form one null group."""
    return spark.read.schema(TOTALS).parquet(f"{store}/totals").distinct()


def order_sales(orders: DataFrame, lines: DataFrame, wh: Warehouse, calendar: Calendar = Calendar()) -> DataFrame:
    """``order_id, category, revenue`` of delivered orders, from source rows and by the rules of staging and star.

    ``lines`` holds all lines of ``orders``; products, sellers and customers
    are those of the warehouse.
    """

    def accepted(name: str, rows: DataFrame, products: DataFrame | None = None) -> DataFrame:
        return prepare(STAGING_SPECS[name], rows, products).where(F.col("_status") == ACCEPTED)

    statuses, products = wh.star("dim_order_status"), wh.star("dim_product")
    resolved = resolve_orders(accepted("stg_orders", orders), wh.star("dim_customer"), statuses, calendar)
    delivered = delivered_orders({"fct_order": resolved.where("_reason IS NULL"), "dim_order_status": statuses})
    staged = accepted("stg_order_items", lines, wh.table("landing", "products"))
    sold = resolve_items(staged, delivered, products, wh.star("dim_seller"), calendar).where("_reason IS NULL")
    names = products.select("product_id", F.col("category_name_english").alias("category"))
    return sold.join(names, "product_id").groupBy("order_id", "category").agg(F.sum("price").cast(MONEY).alias("revenue"))


def refresh(spark: SparkSession, store: str, orders: DataFrame, lines: DataFrame, wh: Warehouse, run_ts: str) -> None:
    """Bring the totals up to date with changed orders.

    ``orders`` are the source rows of all orders that are new or changed since
    the last run, also those whose lines, products or customers changed;
    ``lines`` are all their lines.  An order keeps its purchase month.
    """
    now = ts_literal(run_ts)
    month = F.date_format("order_purchase_timestamp", "yyyy-MM").alias("purchase_month")
    changed = orders.select(surrogate_key("fct_order", "order_id").alias("order_id"), month)
    changed = changed.where("purchase_month IS NOT NULL").distinct()
    # One value a month, so that the journal is read only where changed orders can be.
    months = [r.purchase_month for r in changed.select("purchase_month").distinct().collect()]

    journal = spark.read.schema(JOURNAL).parquet(f"{store}/journal")
    booked = journal.where((F.col("run_ts") < now) & F.col("purchase_month").isin(months)).distinct()
    booked = booked.join(changed, ["order_id", "purchase_month"], "left_semi")
    back = booked.withColumns({"orders": -F.col("orders"), "revenue": -F.col("revenue")}).drop("run_ts")
    sales = order_sales(orders, lines, wh).join(changed, "order_id").withColumn("orders", F.lit(1))
    net = [F.sum("orders").cast("int").alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue")]
    bookings = sales.unionByName(back).groupBy("order_id", "category", "purchase_month").agg(*net)
    bookings = bookings.where("orders <> 0 OR revenue <> 0").withColumn("run_ts", now)
    bookings.write.mode("append").partitionBy("purchase_month").parquet(f"{store}/journal")

    written = spark.read.schema(JOURNAL).parquet(f"{store}/journal")
    added = written.where((F.col("run_ts") == now) & F.col("purchase_month").isin(months)).distinct()
    added = added.select("category", F.col("orders").alias("total_orders"), F.col("revenue").alias("total_revenue"))
    earlier = totals(spark, store).where(F.col("run_ts") < now)
    last = earlier.agg(F.max("run_ts").alias("run_ts"))
    stored = earlier.join(F.broadcast(last), "run_ts").drop("run_ts")
    sums = [F.sum("total_orders").alias("total_orders"), F.sum("total_revenue").cast(MONEY).alias("total_revenue")]
    current = stored.unionByName(added).groupBy("category").agg(*sums).where("total_orders > 0")
    current.withColumn("run_ts", now).write.mode("append").parquet(f"{store}/totals")
