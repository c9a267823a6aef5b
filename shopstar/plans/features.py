"""Training features of orders that look only at what was known when they were placed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.running import sums_before

SELLER_PAST = ["seller_orders", "seller_delivered", "seller_late", "scores", "score_sum"]


def order_features(orders: DataFrame, items: DataFrame, customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """The buyer's and the seller's past for each staged order and seller in it.

    ``person_orders`` counts earlier orders of the same person under any
    customer id, 0 for an unknown customer.  Of the seller's earlier orders,
    ``seller_delivered`` had arrived, ``seller_late`` had arrived after the
    estimated day, and ``seller_score`` is the mean score of reviews written
    before this order (null without any).  Nothing that happens to any order
    after this purchase changes a value.
    """
    bought, arrived = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    sold = items.select("order_id", "seller_id").distinct()
    dated = orders.select("order_id", "customer_id", bought.alias("at"), arrived.alias("arrived"), "order_estimated_delivery_date")
    sales = sold.join(dated.drop("customer_id"), "order_id")

    def events(rows: DataFrame, at, **counted) -> DataFrame:
        """Rows that count from ``at`` on; only purchases (with an order id) are asked for later."""
        order = F.col("order_id") if "seller_orders" in counted else F.lit(None).cast("string")
        values = [F.coalesce(counted.get(c, F.lit(0)), F.lit(0)).cast("long").alias(c) for c in SELLER_PAST]
        return rows.select("seller_id", order.alias("order_id"), at.alias("at"), *values)

    # An order counts as delivered or reviewed once it was also purchased.
    late = (F.to_date("arrived") > F.to_date("order_estimated_delivery_date")).cast("int")
    scored = reviews.where("review_score IS NOT NULL AND review_creation_date IS NOT NULL")
    scored = scored.select("order_id", "review_score", F.col("review_creation_date").cast("timestamp_ntz").alias("written"))
    past = (
        events(sales, F.col("at"), seller_orders=F.lit(1))
        .unionByName(events(sales.where("arrived IS NOT NULL"), F.greatest("at", "arrived"), seller_delivered=F.lit(1), seller_late=late))
        .unionByName(events(sales.join(scored, "order_id"), F.greatest("at", "written"), scores=F.lit(1), score_sum=F.col("review_score")))
    )
    sellers = sums_before(past, ["seller_id"], "at", SELLER_PAST).where("order_id IS NOT NULL")

    persons = dated.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    persons = persons.select("order_id", "customer_unique_id", "at", F.lit(1).cast("long").alias("person_orders"))
    persons = sums_before(persons, ["customer_unique_id"], "at", ["person_orders"]).select("order_id", "person_orders")
    return sellers.join(persons, "order_id", "left").select(
        "order_id",
        "seller_id",
        F.coalesce("person_orders", F.lit(0)).alias("person_orders"),
        "seller_orders",
        "seller_delivered",
        "seller_late",
        F.when(F.col("scores") > 0, F.col("score_sum") / F.col("scores")).alias("seller_score"),
    )
