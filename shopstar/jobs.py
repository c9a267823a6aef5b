"""Runnable jobs and reports over a folder of source tables.

Each function takes ``(spark, source_dir)``, where ``source_dir`` holds the
nine source tables as ``<name>.parquet``, and returns a DataFrame.  Reports
that read the star or staging layer run over the warehouse a full load
writes from those sources at :data:`RUN_TS`.  That warehouse is built once
per session and state of the source files, under the session's shared scratch folder,
and every report reads it, as analysts read a stored warehouse.
"""

from __future__ import annotations

import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import allocation, approx, features, learn, marts, reports, validation
from .plans.elt import STAR_TABLES, RunOptions, Warehouse, land, load_staging, observed, run_elt, table_counts
from .plans.extract import extract, extract_to_csv, extracted_rows_per_order, high_water_mark
from .plans.staging import ACCEPTED, prepare
from .session import new_scratch_dir
from .sources.csv_extract import read_csv, write_csv
from .sources.parquet import read_sources, source_state
from .tables import STAGING_ORDER, STAGING_SPECS

RUN_TS = "2024-01-01 00:00:00"
INCREMENTAL_MARK = "2023-06-01 00:00:00"

_built: dict[tuple, str] = {}
_lock = threading.Lock()


def full_load(spark: SparkSession, source_dir: str, run_ts: str = RUN_TS) -> Warehouse:
    """The warehouse of one full load of ``source_dir``, built once per session and state of its files."""
    key = (spark.sparkContext.applicationId, source_state(spark, source_dir), run_ts)
    with _lock:
        root = _built.get(key)
        if root is None or not Warehouse(spark, root).committed():
            root = new_scratch_dir(spark, "warehouse")
            run_elt(spark, read_sources(spark, source_dir), root, opts=RunOptions(run_ts=run_ts))
            _built[key] = root
    return Warehouse(spark, root)


def _star(spark, source_dir) -> dict[str, DataFrame]:
    return full_load(spark, source_dir).star_tables()


# ---- warehouse jobs -------------------------------------------------------


def elt_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """First run into a new warehouse: rows per landing, staging and star table."""
    out = new_scratch_dir(spark, "warehouse")
    return run_elt(spark, read_sources(spark, source_dir), out, opts=RunOptions(run_ts=RUN_TS))


def elt_replay_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the same batch twice; report rows before and after and rows touched by run 2."""
    first = full_load(spark, source_dir)
    out = new_scratch_dir(spark, "warehouse")
    run_ts2 = "2024-01-02 00:00:00"
    run_elt(spark, read_sources(spark, source_dir), out, prev=first.root, opts=RunOptions(run_ts=run_ts2), full=True)
    second = Warehouse(spark, out)
    rows = []
    for layer, names in (("staging", STAGING_ORDER), ("star", STAR_TABLES)):
        for t in names:
            before = first.table(layer, t).count()
            after_df = second.table(layer, t)
            touched = (
                after_df.where(F.col("updated_at") == F.lit(run_ts2).cast("timestamp_ntz")).count()
                if "updated_at" in after_df.columns
                else 0
            )
            rows.append((t, before, after_df.count(), touched))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, touched bigint")


def load_staging_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged, quarantined and dropped rows per staging table of a first load."""
    out = new_scratch_dir(spark, "warehouse")
    opts = RunOptions(run_ts=RUN_TS)
    land(spark, read_sources(spark, source_dir), out)
    rows = load_staging(spark, out, None, opts)
    return spark.createDataFrame(rows, "table_name string, staged bigint, quarantined bigint, dropped bigint")


def transform_star_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and unresolved staged rows per star table, built from a first load's staging."""
    wh = full_load(spark, source_dir)
    rows = []
    for t in STAR_TABLES:
        unresolved = wh.table("rejects", t).count() if t.startswith("fct_") else 0
        rows.append((t, wh.star(t).count(), unresolved))
    return spark.createDataFrame(rows, "table_name string, rows bigint, unresolved bigint")


def high_water_mark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mark a run would keep: latest purchase time among staged orders."""
    orders = prepare(STAGING_SPECS["stg_orders"], read_sources(spark, source_dir, ["shop_orders"])["shop_orders"])
    return high_water_mark(orders.where(F.col("_status") == ACCEPTED))


def extract_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every source table as a headed CSV extract; rows per table."""
    folder = new_scratch_dir(spark, "extract")
    return extract_to_csv(spark, read_sources(spark, source_dir), folder)


def extract_incremental(spark: SparkSession, source_dir: str, mark: str = INCREMENTAL_MARK) -> DataFrame:
    """Write master tables and orders newer than ``mark`` as CSV extracts; rows per order table and order."""
    folder = new_scratch_dir(spark, "extract")
    batch = extract(read_sources(spark, source_dir), mark)
    for table, rows in batch.items():
        write_csv(rows, f"{folder}/{table}")
    return extracted_rows_per_order({table: read_csv(spark, f"{folder}/{table}", table) for table in batch})


def csv_extract_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reviews table after a CSV extract and read-back with its declared schema."""
    folder = new_scratch_dir(spark, "extract")
    write_csv(read_sources(spark, source_dir, ["order_reviews"])["order_reviews"], f"{folder}/order_reviews")
    return read_csv(spark, f"{folder}/order_reviews", "order_reviews")


# ---- staging and star tables ---------------------------------------------


def _staging(name):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return full_load(spark, source_dir).staging(name)

    job.__name__ = name
    job.__doc__ = f"The ``{name}`` staging table of a first load of the sources."
    return job


def _star_table(name):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return full_load(spark, source_dir).star(name)

    job.__name__ = name
    job.__doc__ = f"The ``{name}`` star table of a first load of the sources."
    return job


stg_category_translation = _staging("stg_category_translation")
stg_geolocation = _staging("stg_geolocation")
stg_customers = _staging("stg_customers")
stg_orders = _staging("stg_orders")
stg_products = _staging("stg_products")
stg_sellers = _staging("stg_sellers")
stg_order_payments = _staging("stg_order_payments")
stg_order_items = _staging("stg_order_items")
stg_order_reviews = _staging("stg_order_reviews")
dim_customer = _star_table("dim_customer")
dim_product = _star_table("dim_product")
dim_seller = _star_table("dim_seller")
dim_date = _star_table("dim_date")
dim_order_status = _star_table("dim_order_status")
fct_order = _star_table("fct_order")
fct_order_items = _star_table("fct_order_items")
fct_order_payments = _star_table("fct_order_payments")
fct_order_reviews = _star_table("fct_order_reviews")


# ---- reports over the star -----------------------------------------------


def top_categories_delivered(spark, source_dir):
    """Ten English categories with the highest item revenue over delivered orders."""
    return reports.top_categories(_star(spark, source_dir))


def delivery_delta(spark, source_dir):
    """Days between estimated and actual delivery per order."""
    return reports.delivery_delta(_star(spark, source_dir)["fct_order"])


def monthly_revenue(spark, source_dir):
    """Monthly orders, lines, revenue and freight of delivered orders."""
    return reports.monthly_revenue(_star(spark, source_dir))


def seller_scorecard(spark, source_dir):
    """Per-seller orders, lines, revenue, freight, review score and late orders."""
    return reports.seller_scorecard(_star(spark, source_dir))


def category_review_scores(spark, source_dir):
    """Mean review score and share of low scores per English category."""
    return reports.category_review_scores(_star(spark, source_dir))


def payment_type_mix(spark, source_dir):
    """Payments, orders, value and installments per payment type."""
    return reports.payment_type_mix(_star(spark, source_dir)["fct_order_payments"])


def customer_repeat_purchases(spark, source_dir):
    """Orders, first and last purchase and spend per person."""
    return reports.customer_repeat_purchases(_star(spark, source_dir))


def late_delivery_by_state(spark, source_dir):
    """Share of late deliveries per customer state."""
    return reports.late_delivery_by_state(_star(spark, source_dir))


def weekend_weekday_orders(spark, source_dir):
    """Orders and revenue per year, weekend versus weekday."""
    return reports.weekend_weekday_orders(_star(spark, source_dir))


def top_sellers_per_category(spark, source_dir):
    """Top three sellers by revenue in each English category, ties kept."""
    return reports.top_sellers_per_category(_star(spark, source_dir))


def monthly_cohort_retention(spark, source_dir):
    """Persons of each monthly cohort active in each later month."""
    return reports.monthly_cohort_retention(_star(spark, source_dir))


def rfm_metrics(spark, source_dir):
    """Recency, frequency and monetary value per person at 2024-01-01."""
    return reports.rfm(_star(spark, source_dir))


def basket_size_histogram(spark, source_dir):
    """Orders per number of lines."""
    return reports.basket_size_histogram(_star(spark, source_dir))


def category_pair_copurchase(spark, source_dir):
    """Orders holding two different English categories, per pair."""
    return reports.category_pair_copurchase(_star(spark, source_dir))


def seller_customer_distance(spark, source_dir):
    """Mean seller-to-customer distance per seller."""
    wh = full_load(spark, source_dir)
    return reports.seller_customer_distance(wh.star_tables(), wh.staging("stg_geolocation"))


def seller_running_revenue(spark, source_dir):
    """Daily and running item revenue per seller."""
    return reports.seller_running_revenue(_star(spark, source_dir))


def freight_ratio_by_category(spark, source_dir):
    """Freight per unit of item revenue per English category."""
    return reports.freight_ratio_by_category(_star(spark, source_dir))


def daily_order_backlog(spark, source_dir):
    """Orders per day and stage of their lifecycle, and how many are still open."""
    return marts.daily_order_backlog(_star(spark, source_dir))


def order_line_mart(spark, source_dir):
    """Write one flat table of order lines with all their details, and read it back."""
    path = new_scratch_dir(spark, "order-line-mart")
    lines = marts.order_lines_flat(_star(spark, source_dir))
    lines.write.parquet(path)
    return spark.read.schema(lines.schema).parquet(path)


def sales_cube(spark, source_dir):
    """Delivered sales with subtotals per period, category and customer state."""
    return marts.sales_cube(_star(spark, source_dir))


# ---- reports over staging -------------------------------------------------


def order_features_at_purchase(spark, source_dir):
    """What was known of buyer and seller when each order was placed."""
    staging = full_load(spark, source_dir).staging
    return features.order_features(*map(staging, ("stg_orders", "stg_order_items", "stg_customers", "stg_order_reviews")))


def payment_allocation(spark, source_dir):
    """Payments split over order lines; payments without any line are written aside and reported in the log."""
    staging = full_load(spark, source_dir).staging
    tables = staging("stg_order_payments"), staging("stg_order_items")
    folder = new_scratch_dir(spark, "unallocated-payments")
    left, seen = observed(allocation.unallocated_payments(*tables))
    left.write.parquet(folder)
    logging.getLogger(__name__).warning("%s payments of orders without lines are in %s", seen()["rows"], folder)
    return allocation.allocate_payments(*tables)


def review_word_counts(spark, source_dir):
    """Word frequencies in staged review messages."""
    return reports.review_word_counts(full_load(spark, source_dir).staging("stg_order_reviews"))


def status_funnel_monthly(spark, source_dir):
    """Staged orders per purchase month and recorded status."""
    return reports.status_funnel_monthly(full_load(spark, source_dir).staging("stg_orders"))


def fulfillment_time_stats(spark, source_dir):
    """Mean approval, carrier and delivery times per purchase month."""
    return reports.fulfillment_time_stats(full_load(spark, source_dir).staging("stg_orders"))


def order_value_reconciliation(spark, source_dir):
    """Item total against payment total per staged order."""
    wh = full_load(spark, source_dir)
    return reports.order_value_reconciliation({t: wh.staging(t) for t in STAGING_ORDER})


# ---- validation of the sources -------------------------------------------


def _sources(spark, source_dir):
    return read_sources(spark, source_dir)


def duplicate_key_report(spark, source_dir):
    """Key values held by two or more source rows."""
    return validation.duplicate_key_report(_sources(spark, source_dir))


def missing_required_report(spark, source_dir):
    """Nulls per required source column."""
    return validation.missing_required_report(_sources(spark, source_dir))


def orphan_report(spark, source_dir):
    """Dangling foreign-key values in the sources."""
    return validation.orphan_report(_sources(spark, source_dir))


def out_of_bounds_report(spark, source_dir):
    """Values over staging length or money limits."""
    return validation.out_of_bounds_report(_sources(spark, source_dir))


def unknown_status_orders(spark, source_dir):
    """Staged orders with a status code the star does not know."""
    return validation.unknown_status_orders(_sources(spark, source_dir))


def unknown_product_items(spark, source_dir):
    """Order lines staging drops for a missing or unknown product."""
    return validation.unknown_product_items(_sources(spark, source_dir))


def calendar_range_violations(spark, source_dir):
    """Source dates outside the calendar dimension."""
    return validation.calendar_range_violations(_sources(spark, source_dir))


def validation_summary(spark, source_dir):
    """Violation counts for every source table and check."""
    return validation.validation_summary(_sources(spark, source_dir))


# ---- approximate and learned ---------------------------------------------


def approx_distinct_buyers_by_category(spark, source_dir):
    """Estimated distinct buying persons per English category."""
    return approx.distinct_buyers_by_category(_star(spark, source_dir))


def approx_delivery_days_quantiles(spark, source_dir):
    """Approximate delivery-time quantiles per customer state."""
    wh = full_load(spark, source_dir)
    return approx.delivery_days_quantiles(wh.staging("stg_orders"), wh.staging("stg_customers"))


def heavy_hitter_products(spark, source_dir):
    """Products with at least half a percent of all order lines."""
    return approx.heavy_hitters(read_sources(spark, source_dir, ["order_items"])["order_items"], "product_id")


def sampled_monthly_revenue(spark, source_dir):
    """Monthly item revenue estimated from a sample of lines, with a 95% interval."""
    wh = full_load(spark, source_dir)
    return approx.sampled_monthly_revenue(
        wh.staging("stg_order_items").withColumn("price", F.col("price").cast("double")), wh.staging("stg_orders")
    )


def late_delivery_classifier(spark, source_dir):
    """Late-delivery probability for delivered orders from mid-2023 on."""
    wh = full_load(spark, source_dir)
    return learn.late_delivery_classifier({t: wh.staging(t) for t in STAGING_ORDER})


def review_score_regressor(spark, source_dir):
    """Predicted review score from delivery experience."""
    wh = full_load(spark, source_dir)
    return learn.review_score_regressor({t: wh.staging(t) for t in STAGING_ORDER})


def review_sentiment_classifier(spark, source_dir):
    """Probability that a review is positive, from its text."""
    return learn.review_sentiment_classifier(full_load(spark, source_dir).staging("stg_order_reviews"))


def customer_segments_kmeans(spark, source_dir):
    """Persons clustered by recency, frequency and spend."""
    return learn.customer_segments(reports.rfm(_star(spark, source_dir)))


def category_demand_forecast(spark, source_dir):
    """Next month's order lines per English category."""
    return learn.category_demand_forecast(_star(spark, source_dir), until=RUN_TS[:10])


def quarantine_summary(spark, source_dir):
    """Rows a first load's staging refused, per table and reason."""
    wh = full_load(spark, source_dir)
    parts = [wh.table("quarantine", t) for t in STAGING_ORDER]
    return reports.refused_rows_summary(_union_all(parts))


def star_rejects_summary(spark, source_dir):
    """Staged rows a first load's star left out, per fact and reason."""
    wh = full_load(spark, source_dir)
    parts = [wh.table("rejects", t) for t in ("fct_order", "fct_order_items", "fct_order_payments", "fct_order_reviews")]
    return reports.left_out_rows_summary(_union_all(parts))


def _union_all(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_counts(spark, source_dir):
    """Rows per table of the stored full-load warehouse."""
    return table_counts(spark, full_load(spark, source_dir).root)


