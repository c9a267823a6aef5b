"""Plan checks: no Python UDFs, no cartesian products, pruned scans, split hot keys."""

import os

import pytest

from shopstar import jobs
from shopstar.functions.keys import surrogate_key
from shopstar.plans.elt import RunOptions, Warehouse, run_elt
from shopstar.plans.star import AllBut, missing, resolve_items, resolve_orders, resolve_payments
from shopstar.session import new_scratch_dir
from shopstar.sources.parquet import read_sources

from .helpers import same_rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "top_categories_delivered", "seller_scorecard", "category_pair_copurchase", "seller_customer_distance",
        "monthly_cohort_retention", "review_word_counts", "validation_summary", "orphan_report",
        "duplicate_key_report", "rfm_metrics", "top_sellers_per_category", "seller_running_revenue",
    ],
)
def test_plan_has_no_python_udf_or_cartesian(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_flagship_scan_is_pruned(spark, sf001):
    plan = _plan(jobs.top_categories_delivered(spark, sf001))
    assert "ReadSchema: struct<order_id:string,product_id:string,price:decimal(10,2)>" in plan


def test_frequent_seller_is_split_over_tasks(spark, data_root):
    wh = jobs.full_load(spark, os.path.join(data_root, "sf0.1"))
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        lines = resolve_items(
            wh.staging("stg_order_items"), wh.star("fct_order"), wh.star("dim_product"), wh.star("dim_seller")
        )
        lines.collect()
        final = _plan(lines).split("Initial Plan")[0]
        assert "SortMergeJoin(skew=true) [seller_id" in final
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_payments_meet_only_the_orders_that_are_missing(spark):
    """Payments of known, unknown and no orders; the order table itself is never joined to whole payments."""
    columns = "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value decimal(10,2)"
    payments = spark.createDataFrame([(o, n, "voucher", 1, None) for o in ("a", "b", "x", None) for n in (1, 2)], columns)
    orders = spark.createDataFrame([("a",), ("b",), ("c",)], "order_nk string")
    orders = orders.select("order_nk", surrogate_key("fct_order", "order_nk").alias("order_id"))
    lacking = missing([payments.select("order_id")], orders, "order_nk")
    assert [r.missing for r in lacking.collect()] == ["x"]
    stored = spark.createDataFrame(lacking.collect(), lacking.schema)
    found = resolve_payments(payments, AllBut(stored))
    assert sorted(found.collect(), key=str) == sorted(resolve_payments(payments, orders).collect(), key=str)


def test_references_are_compared_by_digest(spark, sf001):
    root = jobs.full_load(spark, sf001).root
    assert dict(spark.read.parquet(f"{root}/_work/missing/fct_order/digests").dtypes) == {"missing": "binary"}
    items, products = (spark.read.parquet(f"{root}/{t}") for t in ("landing/order_items", "landing/products"))
    unknown = items.where("product_id IS NOT NULL").join(products, "product_id", "left_anti").select("product_id").distinct()
    assert same_rows(spark.read.parquet(f"{root}/_work/missing/products/values"), unknown.toDF("missing"), without=())


def test_an_orders_customer_is_looked_up_by_key_alone(spark, sf001):
    star = jobs.full_load(spark, sf001).star_tables()
    orders = jobs.full_load(spark, sf001).staging("stg_orders")
    found = resolve_orders(orders, star["dim_customer"], star["dim_order_status"]).select("order_nk", "_reason")
    scan = [line for line in _plan(found).splitlines() if "customer_nk" in line and "ReadSchema" in line]
    assert scan and not [line for line in scan if "customer_id:" in line.split("ReadSchema")[1]]


def test_full_load_writes_facts_in_one_pass(spark, sf001):
    root = jobs.full_load(spark, sf001).root
    assert not os.path.exists(f"{root}/_work/resolve")
    assert os.path.exists(f"{root}/star/fct_order")


def test_a_load_writes_accepted_rows_only_once(spark, sf001):
    root = jobs.full_load(spark, sf001).root
    accepted = "_status = 'accepted'"
    assert not os.path.exists(f"{root}/_work/prepare")
    assert spark.read.parquet(f"{root}/_work/left_out/stg_orders").where(accepted).isEmpty()


def test_a_replay_resolves_only_lines_that_can_differ(spark, sf001):
    first, out = jobs.full_load(spark, sf001), new_scratch_dir(spark, "test-wh")
    run_elt(spark, read_sources(spark, sf001), out, prev=first.root, opts=RunOptions(run_ts="2024-01-02 00:00:00"), full=True)
    again = spark.read.parquet(f"{out}/_work/affected/fct_order_items").count()
    assert again == first.table("rejects", "fct_order_items").count()
    assert same_rows(Warehouse(spark, out).star("fct_order_items"), first.star("fct_order_items"), without=())
