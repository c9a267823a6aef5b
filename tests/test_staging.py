from shopstar.plans.staging import prepare, stage, suspects, with_keys
from shopstar.tables import STAGING_SPECS

from .helpers import source_df, ts

T1, T2 = "2024-01-01 00:00:00", "2024-01-02 00:00:00"


def _products(spark, ids=("p1",)):
    return source_df(spark, "products", [{"product_id": p} for p in ids])


def _item(o, n, p="p1", s="s1", ship="2023-01-01 00:00:00", price=10.0, freight=1.0):
    return {"order_id": o, "order_item_id": n, "product_id": p, "seller_id": s,
            "shipping_limit_date": ts(ship) if ship else None, "price": price, "freight_value": freight}


def test_items_keyed_by_order_and_line(spark):
    items = source_df(spark, "order_items", [_item("o1", 1), _item("o1", 2), _item("o2", 1)])
    assert stage("stg_order_items", items, None, T1, _products(spark)).count() == 3


def test_items_keep_earliest_then_drop_unknown_products(spark):
    rows = [
        _item("o1", 1, ship="2023-01-02 00:00:00", price=5.0),
        _item("o1", 1, ship="2023-01-01 00:00:00", price=6.0),
        _item("o1", 1, ship=None, price=7.0),
        _item("o2", 1, p="nope"),
        _item("o3", 1, p=None),
        _item("o4", 1, s=None),
        _item("o5", 1, price=100000000.0),
    ]
    prep = prepare(STAGING_SPECS["stg_order_items"], source_df(spark, "order_items", rows), _products(spark))
    got = {(r.order_id, r._status): r for r in prep.collect()}
    assert str(got[("o1", "accepted")].price) == "6.00"
    assert ("o2", "dropped") in got and ("o3", "dropped") in got
    assert ("o4", "quarantined") in got and "missing seller_id" in got[("o4", "quarantined")]._reason
    assert ("o5", "quarantined") in got and "price beyond" in got[("o5", "quarantined")]._reason


def test_quarantine_reasons_for_orders(spark):
    rows = [
        {"order_id": "o1", "customer_id": "c1", "order_status": "delivered", "order_purchase_timestamp": ts("2023-01-01 00:00:00")},
        {"order_id": "o2", "customer_id": None, "order_status": "delivered", "order_purchase_timestamp": ts("2023-01-01 00:00:00")},
        {"order_id": "o" * 51, "customer_id": "c1", "order_status": "x", "order_purchase_timestamp": ts("2023-01-01 00:00:00")},
    ]
    prep = prepare(STAGING_SPECS["stg_orders"], source_df(spark, "shop_orders", rows)).collect()
    status = {r.order_id: (r._status, r._reason) for r in prep}
    assert status["o1"][0] == "accepted"
    assert status["o2"] == ("quarantined", "missing customer_id")
    assert status["o" * 51] == ("quarantined", "order_id over 50 characters")


def test_orders_conflicting_repeats_are_flagged(spark):
    base = {"order_id": "o1", "customer_id": "c1", "order_purchase_timestamp": ts("2023-01-01 00:00:00")}
    rows = [dict(base, order_status="delivered"), dict(base, order_status="shipped"), dict(base, order_id="o2", order_status="a"), dict(base, order_id="o2", order_status="a")]
    prep = prepare(STAGING_SPECS["stg_orders"], source_df(spark, "shop_orders", rows)).collect()
    assert sorted((r.order_id, r._status) for r in prep) == [("o1", "conflict"), ("o2", "accepted")]


def test_reviews_earliest_wins_then_later_batch_replaces(spark):
    r = lambda o, d, score=5: {"review_id": "r1", "order_id": o, "review_score": score, "review_creation_date": ts(d) if d else None}
    b1 = source_df(spark, "order_reviews", [r("o3", "2023-01-02 00:00:00"), r("o2", "2023-01-01 00:00:00"), r("o1", None)])
    s1 = stage("stg_order_reviews", b1, None, T1)
    s1 = spark.createDataFrame(s1.collect(), s1.schema)
    assert s1.first().order_id == "o2"
    b2 = source_df(spark, "order_reviews", [r("o9", "2023-05-01 00:00:00", score=1)])
    s2 = stage("stg_order_reviews", b2, s1, T2).first()
    assert s2.order_id == "o9" and s2.review_score == 1
    assert str(s2.updated_at) == "2024-01-02 00:00:00" and s2.id == s1.first().id


def test_payments_are_never_corrected(spark):
    p = lambda v, seq=1: {"order_id": "o1", "payment_sequential": seq, "payment_type": "voucher", "payment_installments": 1, "payment_value": v}
    s1 = stage("stg_order_payments", source_df(spark, "order_payments", [p(10.0), p(10.0)]), None, T1)
    s1 = spark.createDataFrame(s1.collect(), s1.schema)
    assert s1.count() == 1
    s2 = {r.payment_sequential: r for r in stage("stg_order_payments", source_df(spark, "order_payments", [p(12.0), p(3.0, 2)]), s1, T2).collect()}
    assert str(s2[1].payment_value) == "10.00" and str(s2[1].updated_at) == T1
    assert str(s2[2].created_at) == T2


def test_products_conform_and_translation_keeps_text(spark):
    prod = source_df(spark, "products", [{"product_id": "p1", "product_category_name": " Cat ", "product_weight_g": 2.5, "product_height_cm": 3.5}])
    r = stage("stg_products", prod, None, T1).first()
    assert (r.product_weight_g, r.product_height_cm, r.product_category_name) == (2, 4, " Cat ")
    big = source_df(spark, "products", [{"product_id": "p2", "product_weight_g": 3e10}])
    assert prepare(STAGING_SPECS["stg_products"], big).first()._status == "quarantined"


def test_geolocation_zip_text_and_coordinates(spark):
    geo = source_df(spark, "geolocation", [{"geolocation_zip_code_prefix": 1001, "geolocation_lat": -23.12345678901, "geolocation_lng": None}])
    r = stage("stg_geolocation", geo, None, T1).first()
    assert r.geolocation_zip_code_prefix == "1001"
    assert str(r.geolocation_lat) == "-23.1234567890" and r.geolocation_lng is None


def test_quarantine_keeps_the_refused_value(spark):
    import json

    from shopstar.plans.staging import quarantine_rows

    rows = [_item("o5", 1, price=123456789.5)]
    prep = prepare(STAGING_SPECS["stg_order_items"], source_df(spark, "order_items", rows), _products(spark))
    q = quarantine_rows(STAGING_SPECS["stg_order_items"], prep, T1).first()
    assert q.reason == "price beyond decimal(10,2)"
    assert json.loads(q.row)["price"] == 123456789.5


def test_rows_left_out_are_found_from_their_keys(spark):
    spec, products = STAGING_SPECS["stg_order_items"], _products(spark)
    rows = [
        _item("o1", 1),
        _item("o2", 1, p="nope"),  # a known product was shipped earlier
        _item("o2", 1, ship="2022-01-01 00:00:00"),
        _item("o3", 1, s=None),  # comes first, so the right line does not count
        _item("o3", 1, ship="2024-01-01 00:00:00"),
        _item(None, 1, p=None),
    ]
    batch = source_df(spark, "order_items", rows)
    keys = suspects(spec, batch, products)
    assert {r.order_id for r in keys.collect()} == {"o2", "o3", None}
    found, whole = (prepare(spec, b, products).where("_status <> 'accepted'").collect() for b in (with_keys(batch, keys), batch))
    assert sorted(found, key=str) == sorted(whole, key=str) and len(found) == 2
