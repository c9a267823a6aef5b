from pyspark.sql import functions as F

from shopstar.plans.elt import STAR_TABLES, RunOptions, Warehouse, backfill_by_day, run_elt
from shopstar.session import new_scratch_dir
from shopstar.tables import SOURCE_TABLES, STAGING_ORDER

from .helpers import source_df, ts


def _sources(spark):
    # Made-up orders on three days, one without a purchase time, plus one orphan payment.
    orders = [
        ("o1", "2023-01-01 10:00:00", "delivered"),
        ("o2", "2023-01-02 09:00:00", "shipped"),
        ("o3", "2023-01-02 23:59:59", "delivered"),
        ("o4", "2023-01-05 00:00:00", "invoiced"),
        ("o5", None, "delivered"),
    ]
    rows = {t: [] for t in SOURCE_TABLES}
    rows["customers"] = [{"customer_id": "c1", "customer_unique_id": "u1", "customer_city": "x"}]
    rows["sellers"] = [{"seller_id": "s1"}]
    rows["products"] = [{"product_id": "p1"}]
    rows["geolocation"] = [{"geolocation_zip_code_prefix": 1001}]
    rows["product_category_name_translation"] = [{"product_category_name": "a", "product_category_name_english": "A"}]
    for oid, t, status in orders:
        rows["shop_orders"].append({"order_id": oid, "customer_id": "c1", "order_status": status,
                                    "order_purchase_timestamp": ts(t) if t else None})
        rows["order_items"].append({"order_id": oid, "order_item_id": 1, "product_id": "p1", "seller_id": "s1", "price": 1.0})
        rows["order_payments"].append({"order_id": oid, "payment_sequential": 1, "payment_type": "voucher", "payment_value": 1.0})
        rows["order_reviews"].append({"review_id": "r" + oid, "order_id": oid, "review_score": 5})
    rows["order_payments"].append({"order_id": "ghost", "payment_sequential": 1, "payment_type": "voucher", "payment_value": 1.0})
    return {t: source_df(spark, t, r) for t, r in rows.items()}


def test_daily_backfill_equals_full_load(spark):
    src = _sources(spark)
    full = new_scratch_dir(spark, "test-wh")
    run_elt(spark, src, full, opts=RunOptions())
    last = backfill_by_day(spark, src, new_scratch_dir(spark, "test-backfill"))
    a, b = Warehouse(spark, full), Warehouse(spark, last)
    assert b.mark() == a.mark()
    untimed = ["o5", "ghost"]
    for t in STAGING_ORDER:
        x = a.staging(t).drop("id", "created_at", "updated_at")
        y = b.staging(t).drop("id", "created_at", "updated_at")
        if "order_id" in x.columns:
            x = x.where(~F.col("order_id").isin(untimed))
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, t
    for t in STAR_TABLES:
        if t in ("dim_order_status",):
            continue
        x = a.star(t).drop("created_at", "updated_at")
        y = b.star(t).drop("created_at", "updated_at")
        assert y.exceptAll(x).count() == 0, t
    assert b.star("fct_order").count() == 3
