"""Property tests: keyed merges against a plain-Python model, and partition independence."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstar.functions.keys import surrogate_key
from shopstar.operators.merge import merge
from shopstar.plans.staging import stage
from shopstar.sources.parquet import read_sources

T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
KEYS = st.sampled_from(["a", "b", "c", "d", "e"])
VALS = st.one_of(st.none(), st.sampled_from(["x", "y"]))
ROWS = st.dictionaries(KEYS, st.tuples(VALS, VALS), max_size=5)


def model(stored, batch, mode, null_safe):
    """Expected (key -> (v1, v2, created, updated)) after merging batch into stored."""
    out = dict(stored)
    for k, (v1, v2) in batch.items():
        if k not in stored:
            out[k] = (v1, v2, T2, T2)
            continue
        o1, o2, created, updated = stored[k]
        if mode == "insert_only":
            continue
        if mode == "always":
            moved = True
        elif null_safe:
            moved = o1 != v1
        else:
            moved = o1 is not None and v1 is not None and o1 != v1
        out[k] = (v1, v2, created, T2 if moved else updated)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=ROWS, batch=ROWS, mode=st.sampled_from(["always", "tracked", "insert_only"]),
       null_safe=st.booleans())
def test_merge_matches_model(spark, stored, batch, mode, null_safe):
    schema = "k string, v1 string, v2 string, id string, created_at timestamp_ntz, updated_at timestamp_ntz"
    target = spark.createDataFrame([(k, a, b, "id-" + k, T1, T1) for k, (a, b) in stored.items()], schema)
    b = spark.createDataFrame([(k, a, b2) for k, (a, b2) in batch.items()], "k string, v1 string, v2 string")
    res = merge(target, b, ["k"], ["k", "v1", "v2"], T2, mode=mode, tracked=["v1"], null_safe=null_safe,
                new_id=F.concat(F.lit("id-"), "k"))
    got = {r.k: (r.v1, r.v2, r.created_at, r.updated_at) for r in res.collect()}
    expected = model({k: (a, b2, T1, T1) for k, (a, b2) in stored.items()}, batch, mode, null_safe)
    assert got == expected
    assert all(r.id == "id-" + r.k for r in res.collect())


def test_staging_does_not_depend_on_partitioning(spark, odd):
    src = read_sources(spark, odd, ["order_items", "products", "order_reviews"])
    results = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            items = stage("stg_order_items", src["order_items"].repartition(int(n)), None, T1, src["products"])
            reviews = stage("stg_order_reviews", src["order_reviews"].repartition(int(n)), None, T1)
            results.append((sorted(items.collect()), sorted(reviews.collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]


def test_surrogates_are_unique_per_key(spark, odd):
    items = read_sources(spark, odd, ["order_items"])["order_items"].select("order_id", "order_item_id").distinct()
    ids = items.select(surrogate_key("fct_order_items", "order_id", "order_item_id").alias("id"))
    assert ids.distinct().count() == items.count()
