"""Erasing persons from a stored warehouse equals loading the sources without them."""

import pytest
from pyspark.sql import functions as F

from shopstar.plans.elt import STAR_TABLES, RunOptions, Warehouse, run_elt
from shopstar.plans.erasure import erase_persons
from shopstar.session import new_scratch_dir
from shopstar.sources.parquet import read_sources
from shopstar.tables import CHILD_TABLES

from .helpers import same_rows, warehouse_tables

T1, T2 = "2024-01-01 00:00:00", "2024-01-02 00:00:00"


@pytest.fixture(scope="module")
def sources(spark, odd):
    """The odd tables, and reviews that share an id with another person's order."""
    src = read_sources(spark, odd)
    orders = src["shop_orders"].select("order_id").distinct()
    shared = src["order_reviews"].where("review_creation_date IS NOT NULL").limit(60).withColumn("_n", F.monotonically_increasing_id())
    others = orders.orderBy("order_id").limit(60).withColumn("_n", F.monotonically_increasing_id()).withColumnRenamed("order_id", "_other")
    later = F.col("review_creation_date") + F.expr("INTERVAL 5 DAYS")
    copies = shared.coalesce(1).join(others.coalesce(1), "_n").withColumn("order_id", F.col("_other")).withColumn("review_creation_date", later)
    both = src["order_reviews"].unionByName(copies.select(src["order_reviews"].columns))
    path = new_scratch_dir(spark, "erasure-reviews")
    both.write.parquet(path)
    return src | {"order_reviews": spark.read.parquet(path)}


def _without(src, ending):
    gone = src["customers"].where(F.col("customer_unique_id").endswith(ending))
    orders = src["shop_orders"].join(gone, "customer_id", "left_semi").select("order_id").distinct()
    left = src | {"customers": src["customers"].join(gone, "customer_id", "left_anti")}
    return left | {t: src[t].join(orders, "order_id", "left_anti").select(src[t].columns) for t in ("shop_orders", *CHILD_TABLES)}


def test_erasure_equals_a_load_without_these_persons(spark, sources):
    first, second, third, clean = (new_scratch_dir(spark, "warehouse") for _ in range(4))
    run_elt(spark, sources, first, opts=RunOptions(run_ts=T1))
    persons = sources["customers"].where(F.col("customer_unique_id").endswith("0"))
    report = {(r.layer, r.table_name): r[2:] for r in erase_persons(spark, first, second, persons, T2).collect()}
    run_elt(spark, _without(sources, "0"), clean, opts=RunOptions(run_ts=T1))
    before, after, expected = (warehouse_tables(Warehouse(spark, w)) for w in (first, second, clean))
    for key, table in after.items():
        assert same_rows(table, expected[key]), key
        if key in report:
            assert report[key] == (before[key].count(), table.count()), key
    assert report["staging", "stg_order_reviews"][0] > report["staging", "stg_order_reviews"][1] > 0
    # What stays keeps its surrogate and its creation time.
    for t in (t for t in STAR_TABLES if t != "dim_date"):
        stamp = F.lit(T1).cast("timestamp_ntz")
        assert after["star", t].where(F.col("created_at") != stamp).isEmpty(), t
    # The same request once more changes nothing, update times included.
    erase_persons(spark, second, third, persons, "2024-01-03 00:00:00")
    for key, table in warehouse_tables(Warehouse(spark, third)).items():
        assert same_rows(table, after[key], ()), key
