"""Approximate answers with stated error, for questions where exact answers cost too much.

* Distinct buyers use HyperLogLog sketches (``hll_sketch_agg``): one sketch per
  group is built map-side, sketches merge across partitions (and across runs,
  if stored), and the estimate comes from the merged sketch.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna style summary per
  partition, merged), whose rank error is at most ``1/accuracy`` of n.
* Heavy hitters are exact grouped counts with partial aggregation: each task
  holds one counter per distinct key it sees and spills beyond memory, so
  memory stays bounded however hot one product is.
* Sampled revenue is a stratified Bernoulli sample (large prices taken whole)
  with the Horvitz-Thompson estimator and a normal-approximation interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start


def distinct_buyers_by_category(star: dict[str, DataFrame], lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct persons per English category (null is one group).

    ``lg_config_k=14`` gives a relative standard error near 0.8%.
    """
    products = star["dim_product"].select("product_id", F.col("category_name_english").alias("category"))
    persons = star["dim_customer"].select("customer_id", "customer_unique_id")
    order_person = star["fct_order"].select("order_id", "customer_id").join(persons, "customer_id")
    per_order = (
        star["fct_order_items"].select("order_id", "product_id")
        .join(products, "product_id")
        .select("order_id", "category")
        .distinct()
    )
    return (
        per_order.join(order_person, "order_id", "left")
        .groupBy("category")
        .agg(F.hll_sketch_agg("customer_unique_id", lg_config_k).alias("sketch"))
        .select("category", F.hll_sketch_estimate("sketch").cast("double").alias("buyers_estimate"))
    )


def delivery_days_quantiles(stg_orders: DataFrame, stg_customers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of purchase-to-delivery days per customer state."""
    micros = F.timestamp_diff("MICROSECOND", F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
    days = (micros / F.lit(86_400_000_000.0)).alias("days")
    customers = stg_customers.select("customer_id", F.col("customer_state").alias("state"))
    values = (
        stg_orders.where(F.col("order_delivered_customer_date").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .join(customers, "customer_id")
        .select("state", days)
    )
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    return values.groupBy("state").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "state",
        "n",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def heavy_hitters(df: DataFrame, column: str, share: float = 0.005, tracked: int = 1 << 16) -> DataFrame:
    """Values of ``column`` held by at least ``share`` of the non-null rows, in one pass.

    A mergeable summary of at most ``tracked`` counters estimates the counts;
    no more than ``1 / share`` values can reach the share.
    """
    top = F.expr(f"approx_top_k(`{column}`, {int(1 / share) + 1}, {tracked})")
    found = df.where(F.col(column).isNotNull()).agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    return found.select(F.explode("top").alias("hit"), "total").where(F.col("hit.count") >= share * F.col("total")).select(
        F.col("hit.item").alias(column), F.col("hit.count").cast("double").alias("lines_estimate")
    )


def sampled_monthly_revenue(
    order_items: DataFrame,
    shop_orders: DataFrame,
    fraction: float = 0.1,
    seed: int = 7,
    take_all_price: float = 10_000.0,
    z: float = 1.959964,
) -> DataFrame:
    """Monthly item revenue estimated from a sample of order lines, with a confidence interval.

    Prices are heavy-tailed, so lines priced at ``take_all_price`` or more form
    a take-all stratum (always included, weight 1, no sampling error); every
    other line is kept with probability ``fraction`` and weighted ``1/f``
    (Horvitz-Thompson).  The variance of the sampled stratum is
    ``(1 - f) / f**2 * sum(price**2)`` over sampled lines.  Month is the
    order's purchase month; lines of orders without a purchase time are not
    counted.
    """
    orders = shop_orders.where(F.col("order_purchase_timestamp").isNotNull()).groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("ts")
    )
    certain = F.col("price") >= F.lit(take_all_price)
    sample = order_items.where(F.col("price").isNotNull()).where(certain | (F.rand(seed) < F.lit(fraction)))
    f = F.lit(fraction)
    sampled_price = F.when(certain, F.lit(0.0)).otherwise(F.col("price"))
    est = (
        sample.join(orders, "order_id")
        .groupBy(month_start("ts").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("sampled_lines"),
            (F.sum(F.when(certain, F.col("price")).otherwise(0.0)) + F.sum(sampled_price) / f).alias("revenue_estimate"),
            ((F.lit(1.0) - f) / (f * f) * F.sum(sampled_price * sampled_price)).alias("var"),
        )
    )
    half = F.lit(z) * F.sqrt("var")
    return est.select(
        "month",
        "sampled_lines",
        F.col("revenue_estimate").cast("double"),
        (F.col("revenue_estimate") - half).cast("double").alias("ci_low"),
        (F.col("revenue_estimate") + half).cast("double").alias("ci_high"),
    )
