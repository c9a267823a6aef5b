import os
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from shopstar.jobs import full_load
from shopstar.plans.allocation import allocate_payments, unallocated_payments

PAYMENTS = "order_id string, payment_sequential int, payment_type string, payment_value decimal(10,2)"
ITEMS = "order_id string, order_item_id int, seller_id string, product_id string, price decimal(10,2), freight_value decimal(10,2)"


def check(payments, items):
    """Parts add up, and each is less than a cent from the exact one."""
    lines = defaultdict(dict)
    for r in items.collect():
        lines[r.order_id][r.order_item_id] = max(r.price + (r.freight_value or 0), Decimal(0))
    paid = {(r.order_id, r.payment_sequential): r.payment_value for r in payments.collect()}
    parts = defaultdict(dict)
    for r in allocate_payments(payments, items).collect():
        assert r.order_item_id not in parts[r.order_id, r.payment_sequential]
        parts[r.order_id, r.payment_sequential][r.order_item_id] = r.amount
    left = {(r.order_id, r.payment_sequential) for r in unallocated_payments(payments, items).collect()}
    assert left == {k for k in paid if k[0] not in lines} == set(paid) - set(parts)
    for (order, number), amounts in parts.items():
        value, weights = paid[order, number], lines[order]
        if not any(weights.values()):
            weights = dict.fromkeys(weights, Decimal(1))
        assert set(amounts) == set(weights) and sum(amounts.values()) == value
        for line, amount in amounts.items():
            exact = Fraction(value) * Fraction(weights[line]) / Fraction(sum(weights.values()))
            assert abs(Fraction(amount) - exact) < Fraction(1, 100)
    return parts


def test_odd_cents_free_lines_and_orders_without_lines(spark):
    money = lambda *v: [None if x is None else Decimal(x) for x in v]
    payments = [("a", 1, "voucher", "10.00"), ("a", 2, "boleto", "0.01"), ("b", 1, "voucher", "0.05"), ("c", 1, "x", "1"), ("d", 1, "x", "-0.10")]
    payments += [("e", 1, "x", "99999999.99")]
    items = [("a", i, "s", "p", *money("1.00", None)) for i in (1, 2, 3)] + [("b", i, "s", "p", *money("0.00", "-3.00")) for i in (1, 2)]
    items += [("d", i, "s", "p", *money("0.50", "0.25")) for i in (1, 2, 3)]
    items += [("e", i, "s", "p", *money("99999999.99", "99999999.99")) for i in (1, 2, 3)]
    payments = spark.createDataFrame([(o, n, t, Decimal(v)) for o, n, t, v in payments], PAYMENTS)
    parts = check(payments, spark.createDataFrame(items, ITEMS))
    assert sorted(parts["a", 1].values()) == money("3.33", "3.33", "3.34") and ("c", 1) not in parts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parts_add_up_over_staged_payments(spark, data_root, folder):
    staging = full_load(spark, os.path.join(data_root, folder)).staging
    assert check(staging("stg_order_payments"), staging("stg_order_items"))
