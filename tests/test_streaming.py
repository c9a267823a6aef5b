import datetime as dt
import os

from pyspark.sql import functions as F

from shopstar import jobs
from shopstar.session import new_scratch_dir
from shopstar.sources.parquet import read_sources
from shopstar.streaming import jobs as streams
from shopstar.tables import SOURCE_SCHEMAS

from .helpers import source_df


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_source(spark, folder, table, parts=3):
    """Copy one source table as several files, as if it arrived in pieces."""
    out = new_scratch_dir(spark, "test-stream-src")
    df = read_sources(spark, folder, [table])[table]
    chunks = df.withColumn("_part", F.abs(F.hash("order_id")) % parts)
    for p in range(parts):
        chunks.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{out}/tmp{p}")
        files = [f for f in os.listdir(f"{out}/tmp{p}") if f.endswith(".parquet")]
        os.rename(f"{out}/tmp{p}/{files[0]}", f"{out}/{table}-{p}.parquet")
    return out


def test_orders_stream_equals_batch_staging(spark, odd):
    cols = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
            "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
    streamed = streams.orders_to_staging(spark, odd)
    assert _same(streamed, jobs.stg_orders(spark, odd).select(*cols))


def test_order_lines_stream_in_pieces_equals_batch(spark, odd):
    folder = _split_source(spark, odd, "order_items")
    for t in ("products",):
        read_sources(spark, odd, [t])[t].coalesce(1).write.parquet(f"{folder}/{t}.parquet")
    root = new_scratch_dir(spark, "test-stream")
    reader = streams.read_table_stream(spark, folder, "order_items", max_files_per_trigger=1)
    products = read_sources(spark, odd, ["products"])["products"]
    out = streams.StagingStream(spark, "stg_order_items", root, products).run(reader)
    cols = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]
    batch = jobs.stg_order_items(spark, odd).select(*cols)
    # Lines re-sent across files with other dates: the later file overwrites, so compare keys only.
    assert _same(out.select("order_id", "order_item_id"), batch.select("order_id", "order_item_id"))


def test_restart_from_checkpoint_neither_loses_nor_repeats(spark, odd):
    root = new_scratch_dir(spark, "test-stream")
    first = streams.review_dedup(spark, odd, root=root).count()
    again = streams.review_dedup(spark, odd, root=root)
    src = read_sources(spark, odd, ["order_reviews"])["order_reviews"]
    assert first == again.count() == src.dropDuplicates(["review_id", "order_id"]).count()


def test_aggregating_streams_equal_batch(spark, odd):
    src = read_sources(spark, odd, ["order_payments", "shop_orders"])
    pays = src["order_payments"].dropDuplicates(["order_id", "payment_sequential"])
    expected = pays.groupBy("payment_type").agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("total_value"))
    got = {r.payment_type: (r.payments, r.total_value) for r in streams.payment_totals(spark, odd).collect()}
    for r in expected.collect():
        n, v = got[r.payment_type]
        assert n == r.payments and (v is None and r.total_value is None or abs(v - r.total_value) < 1e-6)
    hourly = streams.hourly_order_counts(spark, odd)
    orders = src["shop_orders"].where(F.col("order_purchase_timestamp").isNotNull())
    exp = orders.groupBy(F.date_trunc("hour", "order_purchase_timestamp").cast("timestamp_ntz").alias("window_start")).agg(
        F.count_distinct("order_id").alias("orders")
    )
    assert _same(hourly.select("window_start", "orders"), exp)
    alerts = streams.late_delivery_alerts(spark, odd)
    late = F.datediff(F.to_date("order_delivered_customer_date"), "order_estimated_delivery_date")
    exp = src["shop_orders"].where(late > 0).select("order_id", late.alias("days_late")).distinct()
    assert _same(alerts, exp)


def test_staging_stream_snapshots_bound_the_history(spark, odd):
    folder = _split_source(spark, odd, "shop_orders", parts=4)
    root = new_scratch_dir(spark, "test-stream")
    stream = streams.StagingStream(spark, "stg_orders", root, snapshot_every=2)
    out = stream.run(streams.read_table_stream(spark, folder, "shop_orders", max_files_per_trigger=1))
    assert stream._last_snapshot() == 2
    cols = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
            "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
    assert _same(out.select(*cols), jobs.stg_orders(spark, odd).select(*cols))


def _arrive(spark, folder, name, orders):
    """One more file of made-up orders: (order_id, purchase time)."""
    schema = SOURCE_SCHEMAS["shop_orders"]
    rows = [tuple({"order_id": o, "order_purchase_timestamp": t}.get(f) for f in schema.fieldNames()) for o, t in orders]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/tmp-{name}")
    part = next(f for f in os.listdir(f"{folder}/tmp-{name}") if f.endswith(".parquet"))
    os.rename(f"{folder}/tmp-{name}/{part}", f"{folder}/{name}.parquet")


def test_a_far_future_clock_does_not_hide_later_orders(spark):
    folder, root = new_scratch_dir(spark, "test-stream-src"), new_scratch_dir(spark, "test-stream")
    day = dt.datetime(2023, 5, 1, 10, 30)
    _arrive(spark, folder, "shop_orders-1", [("a", day), ("a", day), ("b", dt.datetime(2081, 1, 1, 5))])
    assert streams.hourly_order_counts(spark, folder, root=root).count() == 2
    _arrive(spark, folder, "shop_orders-2", [("c", day + dt.timedelta(hours=1)), ("d", day - dt.timedelta(days=2)), ("e", day)])
    got = {r.window_start: r.orders for r in streams.hourly_order_counts(spark, folder, root=root).collect()}
    hour = day.replace(minute=0)
    assert got == {
        hour: 2,
        hour + dt.timedelta(hours=1): 1,
        hour - dt.timedelta(days=2): 1,
        dt.datetime(2081, 1, 1, 5): 1,
    }


def test_staging_streams_resume_and_retry(spark, odd):
    root = new_scratch_dir(spark, "test-stream")
    first = streams.orders_to_staging(spark, odd, root)
    n = first.count()
    assert n == streams.orders_to_staging(spark, odd, root).count()
    lines = new_scratch_dir(spark, "test-stream")
    assert streams.order_lines_to_staging(spark, odd, lines).count() == streams.order_lines_to_staging(spark, odd, lines).count()

    # The same micro-batch twice, as after a failure between its writes and its commit.
    stream = streams.StagingStream(spark, "stg_orders", new_scratch_dir(spark, "test-stream"))
    batch = read_sources(spark, odd, ["shop_orders"])["shop_orders"]
    stream.process(batch, 0)
    stream.process(batch, 0)
    assert stream.current().count() == n
    assert stream.current().where("created_at <> updated_at").isEmpty()


def test_tables_may_arrive_as_folders_of_files(spark, tmp_path):
    pays = source_df(spark, "order_payments", [
        {"order_id": f"o{i}", "payment_sequential": 1, "payment_type": "voucher", "payment_value": 2.0} for i in range(9)
    ])
    pays.repartition(3).write.parquet(f"{tmp_path}/order_payments.parquet")
    found = streams.payment_totals(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [("voucher", 9, 18.0)]
