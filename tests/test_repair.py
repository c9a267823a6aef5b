"""A mended warehouse equals one that was loaded right at once."""

import pytest
from pyspark.sql import functions as F

from shopstar.plans.elt import RunOptions, Warehouse, run_elt
from shopstar.plans.repair import refused, replay, sync
from shopstar.plans.staging import prepare, quarantine_rows, refused_rows
from shopstar.session import new_scratch_dir
from shopstar.sources.parquet import read_sources
from shopstar.tables import CHILD_TABLES, STAGING_SPECS

from .helpers import same_rows, source_df, ts, warehouse_tables

T1, T2, T3 = (f"2024-01-0{d} 00:00:00" for d in (1, 2, 3))


def _load(spark, sources, run_ts=T1):
    root = new_scratch_dir(spark, "warehouse")
    run_elt(spark, sources, root, opts=RunOptions(run_ts=run_ts))
    return root


def test_a_sync_equals_a_full_load_and_a_second_one_changes_nothing(spark, odd):
    src = read_sources(spark, odd)
    ends = F.col("order_id").endswith
    earlier = src | {t: src[t].where(~ends("0")) for t in ("shop_orders", *CHILD_TABLES)}
    earlier["shop_orders"] = earlier["shop_orders"].withColumn("order_approved_at", F.when(~ends("1"), F.col("order_approved_at")))
    earlier["order_payments"] = earlier["order_payments"].withColumn("payment_value", F.col("payment_value") + F.when(ends("3"), 1.0).otherwise(0.0))
    current = src | {t: src[t].where(~ends("2")) for t in ("shop_orders", *CHILD_TABLES)}
    # Also a customer whose orders are left without one.
    current["customers"] = src["customers"].where(~F.col("customer_id").endswith("4"))

    stored = _load(spark, earlier)
    first, second = (new_scratch_dir(spark, "warehouse") for _ in range(2))
    report = {r[:2]: r.asDict() for r in sync(spark, current, stored, first, RunOptions(run_ts=T2)).collect()}
    before, after, expected = (warehouse_tables(Warehouse(spark, w)) for w in (stored, first, _load(spark, current)))
    for key, table in after.items():
        assert same_rows(table, expected[key]), key
    keys = {("staging", name): list(spec.key) for name, spec in STAGING_SPECS.items()}
    keys |= {("star", "dim_customer"): ["customer_nk"], ("star", "fct_order"): ["order_nk"], ("star", "fct_order_payments"): ["payment_id"]}
    for table, key in keys.items():
        old, new = before[table], after[table]
        both = old.join(new.select(key), key, "left_semi").drop("created_at", "updated_at")
        kept = new.join(old.select(key), key, "left_semi")
        assert kept.where(F.col("created_at") != F.lit(T1).cast("timestamp_ntz")).isEmpty(), table
        counts = (new.join(old, key, "left_anti").count(), both.exceptAll(kept.select(both.columns)).count(), old.join(new, key, "left_anti").count(), new.count())
        assert tuple(report[table][c] for c in ("added", "changed", "removed", "rows")) == counts, table
    for name in ("stg_orders", "stg_order_payments"):
        assert min(report["staging", name][c] for c in ("added", "changed", "removed")) > 0, name
    again = sync(spark, current, first, second, RunOptions(run_ts=T3))
    assert again.where("added + changed + removed > 0").isEmpty() and again.count() == 18


def test_replayed_rows_give_the_warehouse_of_a_right_first_load(spark, odd):
    src = read_sources(spark, odd)
    late = F.col("product_id").endswith("0")
    stored, out = _load(spark, src | {"products": src["products"].where(~late)}), new_scratch_dir(spark, "warehouse")

    def mend(tables):
        status, kind = tables["shop_orders"].fillna("delivered", ["order_status"]), tables["order_payments"].fillna("other", ["payment_type"])
        return tables | {"shop_orders": status, "order_payments": kind}

    rows = mend(refused(Warehouse(spark, stored)))
    rows["products"] = rows["products"].unionByName(src["products"].where(late))
    gained = replay(spark, stored, out, rows, RunOptions(run_ts=T2))
    before, after, expected = (warehouse_tables(Warehouse(spark, w)) for w in (stored, out, _load(spark, mend(src))))
    for key, table in after.items():
        if key[0] != "landing":
            assert same_rows(table, expected[key]), key
    assert gained.count() == gained.distinct().count()
    counts = {r[:2]: r["count"] for r in gained.groupBy("layer", "table_name").count().collect()}
    for key, table in after.items():
        if key[0] in ("staging", "star"):
            assert counts.get(key, 0) == table.count() - before[key].count(), key
    assert {"stg_orders", "stg_order_payments", "stg_order_items", "fct_order", "fct_order_items", "dim_product"} <= {t for _, t in counts}
    orders = gained.where("table_name = 'fct_order'").select("key_value")
    assert orders.join(after["star", "fct_order"], F.col("key_value") == F.col("order_nk"), "left_anti").isEmpty()


def test_refused_rows_come_back_as_they_were_received(spark):
    tables = {
        "shop_orders": dict(order_id='o"1', customer_id="c", order_purchase_timestamp=ts("2023-05-01T10:00:00.123456")),
        "order_items": dict(order_id="o", order_item_id=1, product_id="p", price=123456789.125, freight_value=0.1),
        "customers": dict(customer_id="c", customer_zip_code_prefix=1234, customer_city="São\nPaulo"),
    }
    products = source_df(spark, "products", [dict(product_id="p")])
    for source, row in tables.items():
        spec = next(s for s in STAGING_SPECS.values() if s.source == source)
        received = source_df(spark, source, [row])
        kept = quarantine_rows(spec, prepare(spec, received, products), T1)
        assert refused_rows(spec, kept).collect() == received.collect()


def test_a_run_must_be_later_than_the_stored_one(spark):
    src = {s.source: source_df(spark, s.source, []) for s in STAGING_SPECS.values()}
    stored, out = _load(spark, src), new_scratch_dir(spark, "warehouse")
    with pytest.raises(ValueError, match="later"):
        sync(spark, src, stored, out, RunOptions(run_ts=T1))
    assert sync(spark, src, stored, out, RunOptions(run_ts=T2)).where("added + changed + removed > 0").isEmpty()
