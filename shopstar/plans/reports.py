"""Reports over the star schema and the staging layer.

Every report takes DataFrames (star or staging tables) and returns a
DataFrame; none collects data.  Patterns used throughout, for scale:

* Distinct counts are computed as two grouped aggregations -- first to
  (group, order), then to the group -- instead of ``count(DISTINCT)``, so
  partial aggregation runs on the map side and a hot group (one seller holds
  about a tenth of all lines) is reduced before any shuffle.
* Facts join each other on order surrogates (large, evenly spread keys);
  dimension attributes are joined *after* aggregation, when the fact rows
  have been reduced to one per group.
* Only fixed-size tables are broadcast explicitly: the calendar (one row per
  day of a fixed range), the status list and the zip-prefix geolocation
  reference table (bounded by the number of zip prefixes).  Everything else
  is left to adaptive execution, which measures before it broadcasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.dates import key_to_date, month_start

MONEY = "decimal(20,2)"


def _money_sum(c: str | Column) -> Column:
    return F.sum(c).cast(MONEY)


def delivered_orders(star: dict[str, DataFrame], status: str = "delivered") -> DataFrame:
    """Order fact rows whose status code is exactly ``status``."""
    codes = star["dim_order_status"].where(F.col("status_code") == status).select("status_id")
    return star["fct_order"].join(F.broadcast(codes), "status_id", "left_semi")


def top_categories(star: dict[str, DataFrame], status: str = "delivered", k: int = 10) -> DataFrame:
    """The ``k`` English categories with the highest item revenue over orders of ``status``.

    Products without an English name form one null group.  Revenue is price
    only (freight excluded), rounded half away from zero to cents; ties go to
    the smaller category name, null last.
    """
    orders = delivered_orders(star, status).select("order_id")
    lines = star["fct_order_items"].select("order_id", "product_id", "price").join(orders, "order_id", "left_semi")
    per_product_order = lines.groupBy("product_id", "order_id").agg(F.sum("price").alias("p"))
    products = star["dim_product"].select("product_id", F.col("category_name_english").alias("category"))
    per_order = (
        per_product_order.join(products, "product_id")
        .groupBy("category", "order_id")
        .agg(F.sum("p").alias("p"))
    )
    return (
        per_order.groupBy("category")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.round(F.sum("p"), 2).cast(MONEY).alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), F.asc_nulls_last("category"))
        .limit(k)
    )


def order_outcomes(star: dict[str, DataFrame]) -> DataFrame:
    """Status, delivery day and number of reviews per order."""
    codes = star["dim_order_status"].select("status_id", "status_code")
    reviews = star["fct_order_reviews"].groupBy("order_id").agg(F.count(F.lit(1)).alias("reviews"))
    return (
        star["fct_order"]
        .join(F.broadcast(codes), "status_id")
        .join(reviews, "order_id", "left")
        .select("order_nk", "status_code", "delivered_customer_date_id", F.coalesce("reviews", F.lit(0)).alias("reviews"))
    )


def delivery_delta(fct_order: DataFrame) -> DataFrame:
    """Days from estimated to actual delivery day per order; positive when late."""
    return fct_order.select(
        "order_nk",
        F.datediff(key_to_date("delivered_customer_date_id"), key_to_date("estimated_delivery_date_id"))
        .cast("int")
        .alias("delivery_delta_days"),
    )


def monthly_revenue(star: dict[str, DataFrame]) -> DataFrame:
    """Orders, lines, item revenue and freight of delivered orders per purchase month."""
    orders = delivered_orders(star).select("order_id", month_start(key_to_date("purchase_date_id")).alias("month"))
    per_order = star["fct_order_items"].groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("p"), F.sum("freight_value").alias("f")
    )
    return (
        per_order.join(orders, "order_id")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("n").cast("bigint").alias("items"),
            _money_sum("p").alias("revenue"),
            _money_sum("f").alias("freight"),
        )
    )


def _late(o: DataFrame) -> Column:
    return (
        F.col("delivered_customer_date_id").isNotNull()
        & F.col("estimated_delivery_date_id").isNotNull()
        & (F.col("delivered_customer_date_id") > F.col("estimated_delivery_date_id"))
    )


def seller_scorecard(star: dict[str, DataFrame]) -> DataFrame:
    """Per seller: orders, lines, revenue, freight, mean review score and late orders."""
    items = star["fct_order_items"]
    so = items.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("p"), F.sum("freight_value").alias("f")
    )
    late = star["fct_order"].select("order_id", _late(star["fct_order"]).cast("int").alias("late"))
    reviews = star["fct_order_reviews"].where(F.col("review_score").isNotNull()).groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"), F.count(F.lit(1)).alias("score_n")
    )
    per_seller = (
        so.join(late, "order_id", "left")
        .join(reviews, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("n").cast("bigint").alias("items"),
            _money_sum("p").alias("revenue"),
            _money_sum("f").alias("freight"),
            (F.sum("score_sum") / F.sum("score_n")).cast("double").alias("avg_review_score"),
            F.coalesce(F.sum("late"), F.lit(0)).cast("bigint").alias("late_orders"),
        )
    )
    sellers = star["dim_seller"].select("seller_id", "seller_nk")
    return per_seller.join(sellers, "seller_id").select(
        "seller_nk", "orders", "items", "revenue", "freight", "avg_review_score", "late_orders"
    )


def _order_categories(star: dict[str, DataFrame]) -> DataFrame:
    """Distinct (order_id, category) pairs of the lines' English categories (null kept)."""
    products = star["dim_product"].select("product_id", F.col("category_name_english").alias("category"))
    per_product = star["fct_order_items"].select("order_id", "product_id").distinct()
    return per_product.join(products, "product_id").select("order_id", "category").distinct()


def category_review_scores(star: dict[str, DataFrame]) -> DataFrame:
    """Reviews, mean score and share of 1-2 scores per English category of the reviewed order."""
    reviews = star["fct_order_reviews"].select("order_id", "review_score")
    scored = F.col("review_score").isNotNull()
    low = F.count_if(scored & F.col("review_score").isin(1, 2))
    return (
        _order_categories(star)
        .join(reviews, "order_id")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("review_score").cast("double").alias("avg_score"),
            F.when(F.count("review_score") > 0, low / F.count("review_score")).cast("double").alias("low_share"),
        )
    )


def payment_type_mix(fct_order_payments: DataFrame) -> DataFrame:
    """Payments, orders, value and mean installments per payment type as stored."""
    per_order = fct_order_payments.groupBy("payment_type", "order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("payment_value").alias("v"),
        F.sum("payment_installments").alias("i_sum"),
        F.count("payment_installments").alias("i_n"),
    )
    return per_order.groupBy("payment_type").agg(
        F.sum("n").cast("bigint").alias("payments"),
        F.count(F.lit(1)).alias("orders"),
        _money_sum("v").alias("total_value"),
        (F.sum("i_sum") / F.sum("i_n")).cast("double").alias("avg_installments"),
    )


def _order_spend(star: dict[str, DataFrame]) -> DataFrame:
    return star["fct_order_items"].groupBy("order_id").agg(F.sum("price").alias("spend"))


def _person_orders(star: dict[str, DataFrame]) -> DataFrame:
    """Order fact rows with the buying person (customer unique id) and purchase day."""
    persons = star["dim_customer"].select("customer_id", "customer_unique_id")
    return star["fct_order"].join(persons, "customer_id").select(
        "order_id", "customer_unique_id", key_to_date("purchase_date_id").alias("purchase_day")
    )


def customer_repeat_purchases(star: dict[str, DataFrame]) -> DataFrame:
    """Per person: orders, first and last purchase day and item spend."""
    return (
        _person_orders(star)
        .join(_order_spend(star), "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("purchase_day").alias("first_purchase"),
            F.max("purchase_day").alias("last_purchase"),
            F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("spend"),
        )
    )


def late_delivery_by_state(star: dict[str, DataFrame]) -> DataFrame:
    """Share of delivered orders that arrived after the estimated day, per customer state."""
    orders = delivered_orders(star).where(
        F.col("delivered_customer_date_id").isNotNull() & F.col("estimated_delivery_date_id").isNotNull()
    )
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_late(orders)).alias("late")
    )
    states = star["dim_customer"].select("customer_id", "state")
    return (
        per_customer.join(states, "customer_id")
        .groupBy("state")
        .agg(F.sum("n").cast("bigint").alias("delivered_orders"), F.sum("late").cast("bigint").alias("late_orders"))
        .withColumn("late_share", (F.col("late_orders") / F.col("delivered_orders")).cast("double"))
    )


def weekend_weekday_orders(star: dict[str, DataFrame]) -> DataFrame:
    """Orders and item revenue per year, weekend versus weekday purchases, via the calendar."""
    cal = star["dim_date"].select(
        F.col("date_id").alias("purchase_date_id"), F.col("year_actual").alias("year"), "weekend_indr"
    )
    return (
        star["fct_order"]
        .where(F.col("purchase_date_id").isNotNull())
        .select("order_id", "purchase_date_id")
        .join(_order_spend(star), "order_id", "left")
        .join(F.broadcast(cal), "purchase_date_id")
        .groupBy("year", "weekend_indr")
        .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("revenue"))
    )


def order_value_reconciliation(staging: dict[str, DataFrame]) -> DataFrame:
    """Item total (price plus freight) against payment total per staged order."""
    items = staging["stg_order_items"].groupBy("order_id").agg(
        F.sum(F.coalesce(F.col("price"), F.lit(0)) + F.coalesce(F.col("freight_value"), F.lit(0))).alias("it")
    )
    pays = staging["stg_order_payments"].groupBy("order_id").agg(F.sum("payment_value").alias("pt"))
    orders = staging["stg_orders"].select("order_id")
    both = items.join(pays, "order_id", "full").join(orders, "order_id", "left_semi")
    it = F.coalesce(F.col("it"), F.lit(0)).cast("decimal(22,2)")
    pt = F.coalesce(F.col("pt"), F.lit(0)).cast("decimal(22,2)")
    diff = (pt - it).cast("decimal(23,2)")
    return both.select(
        "order_id",
        it.alias("items_total"),
        pt.alias("payments_total"),
        diff.alias("difference"),
        (F.abs(diff) <= F.lit(0.01).cast("decimal(3,2)")).alias("balanced"),
    )


def _category_lines(star: dict[str, DataFrame]) -> DataFrame:
    products = star["dim_product"].select("product_id", F.col("category_name_english").alias("category"))
    return star["fct_order_items"].join(products, "product_id")


def top_sellers_per_category(star: dict[str, DataFrame], k: int = 3) -> DataFrame:
    """Sellers ranked by revenue within each English category; ranks up to ``k``, ties kept."""
    products = star["dim_product"].select("product_id", F.col("category_name_english").alias("category"))
    per_product = star["fct_order_items"].groupBy("seller_id", "product_id").agg(F.sum("price").alias("p"))
    revenue = per_product.join(products, "product_id").groupBy("category", "seller_id").agg(
        F.sum("p").cast(MONEY).alias("revenue")
    )
    w = Window.partitionBy("category").orderBy(F.desc("revenue"))
    ranked = revenue.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)
    sellers = star["dim_seller"].select("seller_id", "seller_nk")
    return ranked.join(sellers, "seller_id").select("category", "seller_nk", "revenue", "rank")


def monthly_cohort_retention(star: dict[str, DataFrame]) -> DataFrame:
    """Persons active in each month after their first purchase month, per cohort."""
    active = (
        _person_orders(star)
        .where(F.col("purchase_day").isNotNull())
        .select("customer_unique_id", month_start("purchase_day").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(cohorts, "customer_unique_id")
        .withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("persons"))
        .join(F.broadcast(sizes), "cohort_month")
        .select("cohort_month", "month_offset", "persons", "cohort_size")
    )


def rfm(star: dict[str, DataFrame], reference_day: str = "2024-01-01") -> DataFrame:
    """Recency (days to ``reference_day``), frequency and payment value per person."""
    pays = star["fct_order_payments"].groupBy("order_id").agg(F.sum("payment_value").alias("v"))
    return (
        _person_orders(star)
        .where(F.col("purchase_day").isNotNull())
        .join(pays, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.datediff(F.lit(reference_day).cast("date"), F.max("purchase_day")).cast("int").alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("v"), F.lit(0)).cast(MONEY).alias("monetary"),
        )
    )


def basket_size_histogram(star: dict[str, DataFrame]) -> DataFrame:
    """Number of orders per count of lines, orders without lines included."""
    lines = star["fct_order_items"].groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        star["fct_order"]
        .select("order_id")
        .join(lines, "order_id", "left")
        .groupBy(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("lines"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def category_pair_copurchase(star: dict[str, DataFrame]) -> DataFrame:
    """Orders holding both of two different English categories, per unordered pair.

    Orders are first reduced to their sorted category set (at most one entry
    per category) and identical sets are counted together, so pairs are
    expanded once per distinct basket rather than once per order.
    """
    cats = _order_categories(star).where(F.col("category").isNotNull())
    baskets = (
        cats.groupBy("order_id")
        .agg(F.sort_array(F.collect_set("category")).alias("cats"))
        .where(F.size("cats") >= 2)
        .groupBy("cats")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = F.flatten(
        F.transform("cats", lambda a: F.transform(F.filter("cats", lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )
    return (
        baskets.select(F.explode(pairs).alias("pair"), "n")
        .groupBy(F.col("pair.a").alias("category_a"), F.col("pair.b").alias("category_b"))
        .agg(F.sum("n").cast("bigint").alias("orders"))
    )


EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def seller_customer_distance(star: dict[str, DataFrame], stg_geolocation: DataFrame) -> DataFrame:
    """Mean seller-to-customer zip-centroid distance over each seller's lines."""
    geo = stg_geolocation.where(
        F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull()
    ).select(
        F.col("geolocation_zip_code_prefix").alias("zip"),
        F.col("geolocation_lat").cast("double").alias("lat"),
        F.col("geolocation_lng").cast("double").alias("lng"),
    )
    # Zip-prefix geolocation is a bounded reference table: safe to broadcast.
    cg = F.broadcast(geo.select(F.col("zip").alias("c_zip"), F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")))
    sg = F.broadcast(geo.select(F.col("zip").alias("s_zip"), F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")))
    cust = star["dim_customer"].select("customer_id", F.col("zip_code").alias("c_zip"))
    order_place = star["fct_order"].select("order_id", "customer_id").join(cust, "customer_id").join(cg, "c_zip")
    per_seller_order = star["fct_order_items"].groupBy("seller_id", "order_id").agg(F.count(F.lit(1)).alias("n"))
    sellers = star["dim_seller"].select("seller_id", "seller_nk", F.col("zip_code").alias("s_zip"))
    seller_place = sellers.join(sg, "s_zip", "left")
    dist = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    counted = (
        per_seller_order.join(order_place.select("order_id", "c_lat", "c_lng"), "order_id", "left")
        .join(seller_place.select("seller_id", "s_lat", "s_lng"), "seller_id", "left")
        .withColumn("d", dist)
    )
    per_seller = counted.groupBy("seller_id").agg(
        F.sum(F.when(F.col("d").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("lines"),
        F.sum(F.col("d") * F.col("n")).alias("km"),
    )
    return per_seller.join(sellers.select("seller_id", "seller_nk"), "seller_id").select(
        "seller_nk", "lines", F.when(F.col("lines") > 0, F.col("km") / F.col("lines")).cast("double").alias("avg_km")
    )


WORD = r"(\p{L}+)"


def review_word_counts(stg_reviews: DataFrame) -> DataFrame:
    """Words (maximal runs of Unicode letters, lower-cased) per staged review message."""
    words = stg_reviews.select(
        "review_id", F.explode(F.regexp_extract_all("review_comment_message", F.lit(WORD), 1)).alias("w")
    )
    per_review = words.groupBy("review_id", F.lower("w").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return per_review.groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("n").cast("bigint").alias("occurrences")
    )


def status_funnel_monthly(stg_orders: DataFrame) -> DataFrame:
    """Staged orders per purchase month and status as recorded."""
    return stg_orders.groupBy(month_start("order_purchase_timestamp").alias("month"), "order_status").agg(
        F.count(F.lit(1)).alias("orders")
    )


def seller_running_revenue(star: dict[str, DataFrame]) -> DataFrame:
    """Per seller and shipping-limit day: that day's item revenue and the running total.

    Lines are reduced to one row per (seller, day) before the window, so a
    window partition holds one row per day of one seller.
    """
    daily = (
        star["fct_order_items"]
        .where(F.col("shipping_limit_date_id").isNotNull())
        .groupBy("seller_id", "shipping_limit_date_id")
        .agg(F.sum("price").cast(MONEY).alias("day_revenue"))
    )
    w = Window.partitionBy("seller_id").orderBy("shipping_limit_date_id").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.withColumn("running_revenue", F.sum("day_revenue").over(w).cast(MONEY))
    sellers = star["dim_seller"].select("seller_id", "seller_nk")
    return running.join(sellers, "seller_id").select(
        "seller_nk", key_to_date("shipping_limit_date_id").alias("day"), "day_revenue", "running_revenue"
    )


def _span(unit_seconds: float, start: str, end: str) -> Column:
    micros = F.timestamp_diff("MICROSECOND", F.col(start).cast("timestamp_ntz"), F.col(end).cast("timestamp_ntz"))
    return micros / F.lit(unit_seconds * 1_000_000)


def fulfillment_time_stats(stg_orders: DataFrame) -> DataFrame:
    """Mean approval hours, carrier days and delivery days per purchase month."""
    p = "order_purchase_timestamp"
    return stg_orders.groupBy(month_start(p).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(_span(3600, p, "order_approved_at")).cast("double").alias("approval_hours"),
        F.avg(_span(86400, p, "order_delivered_carrier_date")).cast("double").alias("carrier_days"),
        F.avg(_span(86400, p, "order_delivered_customer_date")).cast("double").alias("delivery_days"),
    )


def freight_ratio_by_category(star: dict[str, DataFrame]) -> DataFrame:
    """Freight paid per unit of item revenue, per English category."""
    per_product = star["fct_order_items"].groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("p"), F.sum("freight_value").alias("f")
    )
    products = star["dim_product"].select("product_id", F.col("category_name_english").alias("category"))
    agg = per_product.join(products, "product_id").groupBy("category").agg(
        F.sum("n").cast("bigint").alias("lines"),
        _money_sum("p").alias("price_total"),
        _money_sum("f").alias("freight_total"),
    )
    return agg.withColumn(
        "freight_ratio",
        F.when(F.col("price_total") != 0, F.col("freight_total") / F.col("price_total")).cast("double"),
    )


def refused_rows_summary(quarantine: DataFrame) -> DataFrame:
    """Rows staging refused, per staging table and reason."""
    return quarantine.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


def left_out_rows_summary(rejects: DataFrame) -> DataFrame:
    """Staged rows the star left out, per fact table and reason."""
    return rejects.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))
