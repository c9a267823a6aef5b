from shopstar.sources.jdbc import hex_predicates, key_predicates, source_query


def test_hex_predicates_cover_every_key_once():
    preds = hex_predicates("order_id")
    assert len(preds) == 17
    assert preds[0] == "order_id LIKE '0%'" and "IS NULL" in preds[-1]


def test_mark_is_evaluated_by_the_database():
    assert source_query("customers", "2023-06-01 00:00:00") == "customers"
    q = source_query("shop_orders", "2023-06-01 00:00:00")
    assert "CAST(order_purchase_timestamp AS TIMESTAMP) > TIMESTAMP '2023-06-01 00:00:00'" in q
    child = source_query("order_items", "2023-06-01 00:00:00")
    assert "order_id IN (SELECT order_id FROM shop_orders WHERE CAST(order_purchase_timestamp AS TIMESTAMP) >" in child
    assert source_query("order_reviews", None) == "order_reviews"


def test_numeric_keys_fall_into_exactly_one_range(spark):
    zips = spark.createDataFrame([(z,) for z in (None, -1, 0, 6249, 6250, 99999, 100000)], "geolocation_zip_code_prefix long")
    preds = key_predicates("geolocation")
    assert not any("LIKE" in p for p in preds)
    assert sum(zips.where(p).count() for p in preds) == zips.count() == zips.where(" OR ".join(f"({p})" for p in preds)).count()


def test_tables_may_have_other_names():
    q = source_query("order_items", "2023-06-01 00:00:00", {"shop_orders": "sales.orders", "order_items": "sales.lines"})
    assert "FROM sales.lines c" in q and "FROM sales.orders WHERE" in q and "shop_orders" not in q
