from pyspark.sql import functions as F

from shopstar.jobs import full_load
from shopstar.plans import category_sales
from shopstar.plans.extract import children_of
from shopstar.plans.reports import top_categories
from shopstar.session import new_scratch_dir
from shopstar.sources.parquet import read_sources


def after(spark, store, run_ts):
    rows = category_sales.totals(spark, store).where(F.col("run_ts") == F.lit(run_ts).cast("timestamp_ntz"))
    return {r.category: (r.total_orders, r.total_revenue) for r in rows.collect()}


def test_totals_follow_changed_orders_and_repeated_runs(spark, sf001):
    src, wh = read_sources(spark, sf001, ["shop_orders", "order_items"]), full_load(spark, sf001)
    orders, lines = src["shop_orders"], src["order_items"]
    store = new_scratch_dir(spark, "category-sales")
    category_sales.open_journal(spark, store)

    category_sales.refresh(spark, store, orders, lines, wh, "2024-01-01 00:00:00")
    report = top_categories(wh.star_tables(), k=1000).collect()
    assert after(spark, store, "2024-01-01 00:00:00") == {r.category: (r.total_orders, r.total_revenue) for r in report}

    # Some orders are canceled, others lose a line or become dearer; the rest is not passed again.
    last = F.right("order_id", F.lit(1))
    changed = orders.where(last.isin("0", "1", "2")).withColumn("order_status", F.when(last == "0", "canceled").otherwise(F.col("order_status")))
    new_lines = children_of(lines, changed).where((last != "1") | (F.col("order_item_id") > 1)).withColumn("price", F.col("price") + 2)
    for _ in range(2):  # a run that stopped is repeated with its run time
        category_sales.refresh(spark, store, changed, new_lines, wh, "2024-01-02 00:00:00")
    current = orders.where(~last.isin("0", "1", "2")).unionByName(changed)
    current_lines = lines.join(changed.select("order_id"), "order_id", "left_anti").unionByName(new_lines)
    sales = category_sales.order_sales(current, current_lines, wh).groupBy("category")
    fresh = sales.agg(F.count("*").alias("n"), F.sum("revenue").alias("revenue")).collect()
    found = after(spark, store, "2024-01-02 00:00:00")
    assert found == {r.category: (r.n, r.revenue) for r in fresh}
    assert found != after(spark, store, "2024-01-01 00:00:00")


def test_a_run_without_changes_keeps_the_totals(spark, sf001):
    src, wh = read_sources(spark, sf001, ["shop_orders", "order_items"]), full_load(spark, sf001)
    store = new_scratch_dir(spark, "category-sales")
    category_sales.open_journal(spark, store)
    category_sales.refresh(spark, store, src["shop_orders"], src["order_items"], wh, "2024-01-01 00:00:00")
    none = [src[t].where("order_id IS NULL") for t in ("shop_orders", "order_items")]
    category_sales.refresh(spark, store, *none, wh, "2024-01-02 00:00:00")
    assert after(spark, store, "2024-01-02 00:00:00") == after(spark, store, "2024-01-01 00:00:00") != {}
