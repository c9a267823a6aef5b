from pyspark.sql import functions as F

from shopstar.functions.keys import surrogate_key
from shopstar.operators.dedup import collapse_repeats, first_per_key
from shopstar.operators.merge import insert_missing, merge, upsert

T1, T2 = "2024-01-01 00:00:00", "2024-01-02 00:00:00"
COLS = ["k", "city", "zip"]


def _batch(spark, rows):
    return spark.createDataFrame(rows, "k string, city string, zip string")


def _run(spark, first, second, **kw):
    b1 = _batch(spark, first)
    stored = merge(None, b1, ["k"], COLS, T1, new_id=surrogate_key("t", "k"), **kw)
    stored = spark.createDataFrame(stored.collect(), stored.schema)
    res = merge(stored, _batch(spark, second), ["k"], COLS, T2, new_id=surrogate_key("t", "k"), **kw).collect()
    complete = merge(stored, _batch(spark, second), ["k"], COLS, T2, new_id=surrogate_key("t", "k"), keep_missing=False, **kw)
    assert sorted(complete.collect()) == sorted(r for r in res if r.k in {k for k, *_ in second})
    return {r.k: r for r in res}, {r.k: r for r in stored.collect()}


def test_tracked_merge_null_transitions_and_absent_keys(spark):
    first = [("a", "x", "1"), ("b", "x", "1"), ("c", None, "1"), ("d", "x", "1"), ("e", "x", "1")]
    second = [("a", "y", "1"), ("b", None, "1"), ("c", "x", "1"), ("d", "x", "2"), ("f", "z", "9")]
    res, before = _run(spark, first, second, mode="tracked", tracked=["city"])
    ts1, ts2 = before["a"].updated_at, res["f"].updated_at
    assert res["a"].city == "y" and res["a"].updated_at == ts2
    assert res["b"].city is None and res["b"].updated_at == ts1
    assert res["c"].city == "x" and res["c"].updated_at == ts1
    assert res["d"].zip == "2" and res["d"].updated_at == ts1
    assert res["e"] == before["e"]
    assert res["f"].created_at == ts2
    for k in "abcde":
        assert res[k].id == before[k].id and res[k].created_at == before[k].created_at


def test_null_safe_tracking_counts_null_changes(spark):
    res, before = _run(spark, [("b", "x", "1")], [("b", None, "1")], mode="tracked", tracked=["city"], null_safe=True)
    assert res["b"].updated_at != before["b"].updated_at


def test_always_mode_touches_identical_rows(spark):
    res, before = _run(spark, [("a", "x", "1")], [("a", "x", "1")], mode="always")
    assert res["a"].updated_at != before["a"].updated_at
    assert res["a"].created_at == before["a"].created_at


def test_insert_only_keeps_stored_rows(spark):
    res, before = _run(spark, [("a", "x", "1")], [("a", "y", "2"), ("b", "z", "3")], mode="insert_only")
    assert res["a"] == before["a"]
    assert res["b"].city == "z"


def test_wrappers(spark):
    b = _batch(spark, [("a", "x", "1")])
    assert upsert(None, b, ["k"], COLS, T1, new_id=F.lit("i")).count() == 1
    assert insert_missing(None, b, ["k"], COLS, T1, new_id=F.lit("i")).count() == 1


def test_first_per_key_nulls_last_and_tie_breaker(spark):
    df = spark.createDataFrame(
        [("r1", "o3", "2024-01-02"), ("r1", "o2", "2024-01-01"), ("r1", "o1", None), ("r2", "o9", None), ("r3", "b", "2024-01-01"), ("r3", "a", "2024-01-01")],
        "review_id string, order_id string, d string",
    )
    out = {r.review_id: r.order_id for r in first_per_key(df, ["review_id"], "d", ["order_id"]).collect()}
    assert out == {"r1": "o2", "r2": "o9", "r3": "a"}


def test_collapse_repeats_flags_conflicts(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("b", 2), ("c", None), ("c", None)], "k string, v int")
    out = {r.k: r._conflict for r in collapse_repeats(df, ["k"]).collect()}
    assert out == {"a": False, "b": True, "c": False}
