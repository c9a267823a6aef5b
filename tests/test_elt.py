import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shopstar.functions.keys import surrogate_key
from shopstar.plans.elt import STAR_TABLES, RunOptions, Warehouse, land, load_staging, run_elt
from shopstar.plans.extract import children_of
from shopstar.session import new_scratch_dir
from shopstar.sources.parquet import read_sources
from shopstar.tables import CHILD_TABLES, SOURCE_TABLES, STAGING_ORDER

from .helpers import source_df

T1, T2 = "2024-01-01 00:00:00", "2024-01-02 00:00:00"


@pytest.fixture(scope="module")
def odd_sources(spark, odd):
    return read_sources(spark, odd)


@pytest.fixture(scope="module")
def first_run(spark, odd_sources):
    out = new_scratch_dir(spark, "test-wh")
    counts = {(r.layer, r.table_name): r.rows for r in run_elt(spark, odd_sources, out, opts=RunOptions(run_ts=T1)).collect()}
    return out, counts


def test_full_load_counts_and_commit(spark, odd_sources, first_run):
    out, counts = first_run
    wh = Warehouse(spark, out)
    assert wh.committed()
    for t in SOURCE_TABLES:
        assert counts[("landing", t)] == odd_sources[t].count()
    for t in STAGING_ORDER:
        assert counts[("staging", t)] == wh.staging(t).count()
    assert counts[("star", "dim_date")] == 29220 and counts[("star", "dim_order_status")] == 7
    staged = wh.staging("stg_orders").agg(F.max("order_purchase_timestamp")).first()[0]
    assert wh.mark() == staged
    quarantined = spark.read.parquet(wh.path("quarantine", "stg_orders"))
    assert quarantined.count() > 0 and quarantined.where(F.col("reason").isNull()).count() == 0


def test_staging_keys_unique_and_star_references_resolve(spark, first_run):
    wh = Warehouse(spark, first_run[0])
    from shopstar.tables import STAGING_SPECS

    for name, spec in STAGING_SPECS.items():
        df = wh.staging(name)
        assert df.groupBy(*spec.key).count().where("count > 1").count() == 0, name
    items = wh.star("fct_order_items")
    assert items.join(wh.star("fct_order"), "order_id", "left_anti").count() == 0
    assert items.join(wh.star("dim_product"), "product_id", "left_anti").count() == 0
    status = wh.star("fct_order").join(wh.star("dim_order_status"), "status_id", "left_anti")
    assert status.count() == 0
    rejects = spark.read.parquet(wh.path("rejects", "fct_order"))
    assert rejects.where(F.col("reason") == "unknown status").count() > 0


def test_replay_adds_nothing_and_touches_only_always_merges(spark, odd_sources, first_run):
    first = Warehouse(spark, first_run[0])
    out = new_scratch_dir(spark, "test-wh")
    run_elt(spark, odd_sources, out, prev=first.root, opts=RunOptions(run_ts=T2), full=True)
    second = Warehouse(spark, out)
    always = {"stg_category_translation", "stg_geolocation", "fct_order"}
    for layer, names in (("staging", STAGING_ORDER), ("star", STAR_TABLES)):
        for t in names:
            a, b = first.table(layer, t), second.table(layer, t)
            assert a.count() == b.count(), t
            if "updated_at" in b.columns:
                touched = b.where(F.col("updated_at") == F.lit(T2).cast("timestamp_ntz")).count()
                assert touched == (b.count() if t in always else 0), t
                keep = [c for c in b.columns if c != "updated_at"]
                assert a.select(keep).exceptAll(b.select(keep)).count() == 0, t


def test_out_must_differ_from_prev(spark, odd_sources, first_run):
    with pytest.raises(ValueError):
        run_elt(spark, odd_sources, first_run[0], prev=first_run[0])


def _comparable(df):
    return df.drop("id", "created_at", "updated_at")


def test_a_run_can_look_back_from_the_stored_mark(spark, odd_sources, first_run):
    out = new_scratch_dir(spark, "test-wh")
    run = run_elt(spark, odd_sources, out, prev=first_run[0], opts=RunOptions(run_ts=T2), lookback_days=30)
    landed = {r.table_name: r.rows for r in run.collect() if r.layer == "landing"}
    since = Warehouse(spark, first_run[0]).mark() - dt.timedelta(days=30)
    recent = odd_sources["shop_orders"].where(F.col("order_purchase_timestamp") > F.lit(since).cast("timestamp_ntz"))
    assert landed["shop_orders"] == recent.count() > 0


def test_split_load_equals_full_load(spark, sf001):
    src = read_sources(spark, sf001)
    full = new_scratch_dir(spark, "test-wh")
    run_elt(spark, src, full, opts=RunOptions(run_ts=T1))
    first = dict(src)
    first["shop_orders"] = src["shop_orders"].where(
        F.col("order_purchase_timestamp") <= F.lit("2023-01-01 00:00:00").cast("timestamp_ntz")
    )
    for t in CHILD_TABLES:
        first[t] = children_of(src[t], first["shop_orders"])
    run1, run2 = new_scratch_dir(spark, "test-wh"), new_scratch_dir(spark, "test-wh")
    run_elt(spark, first, run1, opts=RunOptions(run_ts=T1))
    run_elt(spark, src, run2, prev=run1, opts=RunOptions(run_ts=T2))
    a, b = Warehouse(spark, full), Warehouse(spark, run2)
    assert Warehouse(spark, run1).mark() < b.mark()
    # Children of orders without a purchase time can only arrive with a full load.
    timeless = src["shop_orders"].where(F.col("order_purchase_timestamp").isNull()).select("order_id")
    # A review id covering orders on both sides of the split takes the later batch's row.
    split = F.lit("2023-01-01 00:00:00").cast("timestamp_ntz")
    sides = src["order_reviews"].join(src["shop_orders"].select("order_id", "order_purchase_timestamp"), "order_id")
    spanning = (
        sides.groupBy("review_id")
        .agg(F.count_if(F.col("order_purchase_timestamp") <= split).alias("early"),
             F.count_if(F.col("order_purchase_timestamp") > split).alias("late"))
        .where("early > 0 AND late > 0")
        .select("review_id")
    )
    for t in STAGING_ORDER:
        x, y = _comparable(a.staging(t)), _comparable(b.staging(t))
        if "order_id" in x.columns and t != "stg_orders":
            x = x.join(timeless, "order_id", "left_anti").select(*y.columns)
        if t == "stg_order_reviews":
            x = x.join(spanning, "review_id", "left_anti").select(*y.columns)
            y = y.join(spanning, "review_id", "left_anti").select(*y.columns)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, t
    for t in STAR_TABLES:
        if t == "dim_order_status":
            continue
        x, y = a.star(t).drop("created_at", "updated_at"), b.star(t).drop("created_at", "updated_at")
        if t == "fct_order_reviews":
            # No row stays whose staged review has moved to an order outside the star.
            assert y.join(b.star("fct_order"), "order_id", "left_anti").count() == 0
            key = surrogate_key(t, "review_id")
            assert y.join(b.staging("stg_order_reviews").select(key.alias("review_id")), "review_id", "left_anti").count() == 0
            moved = spanning.select(key.alias("review_id"))
            x, y = (d.join(moved, "review_id", "left_anti").select(*y.columns) for d in (x, y))
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, t


def test_restart_after_failure_equals_uninterrupted_run(spark, odd_sources, first_run):
    out = new_scratch_dir(spark, "test-wh")
    opts = RunOptions(run_ts=T1)
    land(spark, odd_sources, out)
    load_staging(spark, out, None, opts)
    assert not Warehouse(spark, out).committed()
    run_elt(spark, odd_sources, out, opts=opts)
    a, b = Warehouse(spark, first_run[0]), Warehouse(spark, out)
    for layer, names in (("staging", STAGING_ORDER), ("star", STAR_TABLES), ("landing", SOURCE_TABLES)):
        for t in names:
            x, y = a.table(layer, t), b.table(layer, t)
            assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, t


def test_conflicting_order_rows_fail_the_run(spark, odd_sources):
    bad = dict(odd_sources)
    row = odd_sources["shop_orders"].where(F.col("order_status").isNotNull()).limit(1)
    bad["shop_orders"] = odd_sources["shop_orders"].unionByName(row.withColumn("order_status", F.lit("other")))
    out = new_scratch_dir(spark, "test-wh")
    with pytest.raises(ValueError):
        run_elt(spark, bad, out)
    assert not Warehouse(spark, out).committed()


def test_refusal_summaries_add_up(spark, odd):
    from shopstar import jobs

    q = {(r.table_name, r.reason): r.rows for r in jobs.quarantine_summary(spark, odd).collect()}
    report = {r.table_name: r for r in jobs.load_staging_report(spark, odd).collect()}
    for t, r in report.items():
        assert sum(n for (tt, _), n in q.items() if tt == t) == r.quarantined
    rej = {(r.table_name, r.reason): r.rows for r in jobs.star_rejects_summary(spark, odd).collect()}
    star = {r.table_name: r.unresolved for r in jobs.transform_star_report(spark, odd).collect()}
    for t in ("fct_order", "fct_order_items", "fct_order_payments", "fct_order_reviews"):
        assert sum(n for (tt, _), n in rej.items() if tt == t) == star[t]
    assert rej[("fct_order", "unknown status")] > 0


def test_committed_warehouse_reads_from_a_fresh_catalog(spark, first_run):
    out, counts = first_run
    before = {t: Warehouse(spark, out).staging(t).count() for t in STAGING_ORDER}
    for t in spark.catalog.listTables():
        if t.name.startswith("shopstar_"):
            spark.sql(f"DROP TABLE IF EXISTS {t.name}")
    wh = Warehouse(spark, out)
    assert {t: wh.staging(t).count() for t in STAGING_ORDER} == before
    grouped = wh.staging("stg_order_items").groupBy("order_id", "order_item_id").count()
    plan = grouped._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan, "a grouping on the bucket key must not shuffle"


def test_facts_are_shuffled_into_buckets_only_by_the_first_merge(spark, odd_sources, first_run):
    out = new_scratch_dir(spark, "test-wh")
    run_elt(spark, odd_sources, out, prev=first_run[0], opts=RunOptions(run_ts=T2))

    def in_buckets(root):
        grouped = Warehouse(spark, root).star("fct_order").groupBy("order_id").count()
        return "Exchange" not in grouped._jdf.queryExecution().executedPlan().toString()

    assert not in_buckets(first_run[0])
    assert in_buckets(out)


def test_a_committed_warehouse_is_never_a_target(spark, odd_sources, first_run):
    with pytest.raises(ValueError, match="committed"):
        run_elt(spark, odd_sources, first_run[0])


def test_strict_runs_stop_before_anything_is_written(spark, odd_sources):
    from shopstar.plans.validation import ValidationError

    out = new_scratch_dir(spark, "test-wh")
    with pytest.raises(ValidationError):
        run_elt(spark, odd_sources, out, opts=RunOptions(run_ts=T1, strict=True))
    assert not os.path.exists(out)


def test_dimensions_can_be_read_after_a_failed_fact(spark, odd_sources, first_run, monkeypatch):
    def fail(*_):
        raise RuntimeError("no facts today")

    out = new_scratch_dir(spark, "test-wh")
    monkeypatch.setattr("shopstar.plans.star.resolve_orders", fail)
    with pytest.raises(RuntimeError, match="no facts"):
        run_elt(spark, odd_sources, out, opts=RunOptions(run_ts=T1))
    failed, whole = Warehouse(spark, out), Warehouse(spark, first_run[0])
    assert not failed.committed()
    for t in ("dim_customer", "dim_product", "dim_seller", "dim_date", "dim_order_status"):
        assert failed.dimension(t).exceptAll(whole.dimension(t)).isEmpty() and failed.dimension(t).count() == whole.star(t).count()


def test_changed_sources_give_a_new_warehouse(spark, odd_sources):
    from shopstar import jobs

    folder = new_scratch_dir(spark, "test-src")
    for t, df in odd_sources.items():
        df.write.parquet(f"{folder}/{t}.parquet")
    first = jobs.full_load(spark, folder)
    assert jobs.full_load(spark, folder).root == first.root
    odd_sources["sellers"].limit(1).write.mode("append").parquet(f"{folder}/sellers.parquet")
    assert jobs.full_load(spark, folder).root != first.root


def test_an_increment_takes_back_and_restores_what_depends_on_an_order(spark):
    """An order whose status becomes unknown leaves the star with its line; both return with the next change."""

    def batch(status):
        src = {t: source_df(spark, t, []) for t in SOURCE_TABLES}
        src["customers"] = source_df(
            spark, "customers", [dict(customer_id="c", customer_unique_id="u", customer_zip_code_prefix=1, customer_city="x", customer_state="y")]
        )
        src["products"] = source_df(spark, "products", [dict(product_id="p")])
        src["sellers"] = source_df(spark, "sellers", [dict(seller_id="s", seller_zip_code_prefix=1, seller_city="x", seller_state="y")])
        bought = dt.datetime(2023, 5, 1)
        rows = [dict(order_id=o, customer_id="c", order_status=s, order_purchase_timestamp=bought) for o, s in (("a", "delivered"), ("b", status)) if s]
        return src | {"shop_orders": source_df(spark, "shop_orders", rows)}

    first = batch("shipped")
    lines = [dict(order_id=o, order_item_id=1, product_id="p", seller_id="s", price=5.0, freight_value=1.0) for o in "ab"]
    first["order_items"] = source_df(spark, "order_items", lines)
    prev, seen = None, []
    for day, src in enumerate((first, batch("lost"), batch(None), batch("delivered"))):
        out = new_scratch_dir(spark, "test-wh")
        run_elt(spark, src, out, prev=prev, opts=RunOptions(run_ts=f"2024-01-0{day + 1} 00:00:00"), full=True)
        wh, prev = Warehouse(spark, out), out
        found = wh.star("fct_order").join(wh.star("fct_order_items"), "order_id").select("order_nk").collect()
        seen.append((sorted(r.order_nk for r in found), wh.table("rejects", "fct_order_items").count()))
    assert seen == [(["a", "b"], 0), (["a"], 1), (["a"], 1), (["a", "b"], 0)]
