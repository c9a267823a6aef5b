import datetime as dt

from shopstar.plans import drift
from shopstar.session import new_scratch_dir

MONTHS = [dt.date(2023, m, 1) for m in (1, 2, 3, 4)]


def loads(spark, values):
    rows = [(month, v) for month, vs in values.items() for v in vs]
    return drift.profile(spark.createDataFrame(rows, "load_month date, price double"), "order_items", ["price"])


def test_a_load_of_another_size_is_reported_from_stored_profiles(spark):
    store = new_scratch_dir(spark, "profiles")
    jan, feb, mar, apr = MONTHS
    drift.record(loads(spark, {jan: [1.0, 2.0, 3.0, 4.0], feb: [2.0, None, float("nan"), 2.0]}), store, "2023-03-01 00:00:00")
    drift.record(loads(spark, {mar: [200.0, 300.0, 100.0]}), store, "2023-04-01 00:00:00")
    drift.record(loads(spark, {apr: [0.1, None], jan: [None]}), store, "2023-05-01 00:00:00")
    found = {r.load_month: r for r in drift.shifted_loads(drift.recorded(spark, store)).collect()}
    assert [(found[m].n, found[m].typical, found[m].earlier_typical, found[m].shifted) for m in MONTHS] == [
        (4, 2.0, None, False),
        (2, 2.0, 2.0, False),
        (3, 200.0, 2.0, True),
        (1, 0.1, 3.0, True),
    ]


def test_a_load_recorded_again_replaces_its_profile(spark):
    store = new_scratch_dir(spark, "profiles")
    jan, feb, *_ = MONTHS
    drift.record(loads(spark, {jan: [1.0], feb: [100.0]}), store, "2023-03-01 00:00:00")
    drift.record(loads(spark, {feb: [1.0, 1.5]}), store, "2023-03-02 00:00:00")
    found = {r.load_month: r for r in drift.shifted_loads(drift.recorded(spark, store)).collect()}
    assert (found[feb].n, found[feb].typical, found[feb].shifted) == (2, 1.0, False)
