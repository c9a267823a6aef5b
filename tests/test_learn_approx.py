import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shopstar import jobs
from shopstar.plans import learn
from shopstar.plans.elt import observed
from shopstar.sources.parquet import read_sources


@pytest.fixture(scope="module")
def wh(spark, sf01):
    return jobs.full_load(spark, sf01)


def test_late_delivery_classifier_auc(spark, sf01, wh):
    lab = wh.staging("stg_orders").select(
        "order_id", (F.to_date("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("double").alias("label")
    )
    p = jobs.late_delivery_classifier(spark, sf01)
    assert p.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="label").evaluate(p.join(lab, "order_id"))
    assert auc >= 0.70


def test_review_score_regressor_beats_mean(spark, sf01, wh):
    r = wh.staging("stg_order_reviews")
    orders = wh.staging("stg_orders").select("order_id", "order_purchase_timestamp")
    train = r.where("review_score is not null").join(orders, "order_id").where(
        F.col("order_purchase_timestamp") < F.lit("2023-07-01").cast("timestamp_ntz")
    )
    mean = train.agg(F.avg("review_score")).first()[0]
    p = jobs.review_score_regressor(spark, sf01).join(r.select("review_id", "review_score"), "review_id")
    err = lambda c: p.agg(F.sqrt(F.avg(F.pow(c - F.col("review_score"), 2)))).first()[0]
    assert err(F.col("predicted_score")) <= 0.95 * err(F.lit(mean))


@pytest.mark.parametrize("model", ["late_delivery_classifier", "review_score_regressor"])
def test_scores_come_from_examples_joined_once(spark, sf01, wh, model):
    read = getattr(jobs, model)(spark, sf01).inputFiles()
    assert read and not [f for f in read if "/staging/" in f]


def test_sentiment_accuracy(spark, sf01, wh):
    r = wh.staging("stg_order_reviews").select("review_id", "review_score")
    p = jobs.review_sentiment_classifier(spark, sf01).join(r, "review_id")
    assert p.where(~F.col("review_id").endswith("f")).count() == 0
    acc = p.agg(F.avg(((F.col("positive_probability") >= 0.5) == (F.col("review_score") >= 4)).cast("double"))).first()[0]
    assert acc >= 0.85


def test_sentiment_is_scored_in_a_session_that_observes_metrics(spark):
    # Review texts are made up for this test.
    rows = [(f"{i}{end}", 5 if i % 2 else 1, "muito bom" if i % 2 else "muito ruim") for i in range(20) for end in "af"]
    reviews = spark.createDataFrame(rows, "review_id string, review_score int, review_comment_message string")
    seen, counts = observed(reviews)
    seen.collect()
    assert counts()["rows"] == 40
    found = learn.review_sentiment_classifier(reviews).collect()
    assert len(found) == 20
    assert all((r.positive_probability > 0.5) == (int(r.review_id[:-1]) % 2 == 1) for r in found)


def test_kmeans_segments_every_person(spark, sf01):
    seg = jobs.customer_segments_kmeans(spark, sf01)
    rfm = jobs.rfm_metrics(spark, sf01)
    assert seg.count() == rfm.count()
    assert seg.select("segment").distinct().count() == 4


def test_forecast_covers_all_categories_and_beats_the_average(spark, sf01, wh):
    hist = learn.monthly_category_lines(wh.star_tables()).where("month BETWEEN '2000-01-01' AND '2023-12-01'")
    assert jobs.category_demand_forecast(spark, sf01).count() == hist.select("category").distinct().count()
    # Held out in turn: each of the last eight months, forecast from those before it.  Months without sales count as 0.
    lines = hist.toPandas()
    lines["category"] = lines["category"].fillna("")
    wide = lines.pivot_table(index="month", columns="category", values="lines", aggfunc="sum").fillna(0)
    trend = average = 0.0
    for month in wide.index[-8:]:
        found = learn.category_demand_forecast(wh.star_tables(), until=str(month)).collect()
        then = {r.category or "": r.forecast_lines for r in found}
        trend += sum(abs(wide.loc[month, c] - then[c]) for c in then)
        average += sum(abs(wide.loc[month, c] - wide.loc[wide.index < month, c].mean()) for c in then)
    assert trend < average
    f = jobs.category_demand_forecast(spark, sf01)
    assert f.where(F.col("forecast_lines") < 0).count() == 0
    assert f.select("forecast_month").distinct().count() == 1


def test_distinct_buyers_within_five_percent(spark, sf01, wh):
    star = wh.star_tables()
    est = {r.category: r.buyers_estimate for r in jobs.approx_distinct_buyers_by_category(spark, sf01).collect()}
    products = star["dim_product"].select("product_id", F.col("category_name_english").alias("category"))
    persons = star["dim_customer"].select("customer_id", "customer_unique_id")
    exact = (
        star["fct_order_items"].join(products, "product_id")
        .join(star["fct_order"].select("order_id", "customer_id"), "order_id")
        .join(persons, "customer_id")
        .groupBy("category").agg(F.count_distinct("customer_unique_id").alias("n"))
    )
    for r in exact.collect():
        assert abs(est[r.category] - r.n) <= 0.05 * r.n


def test_delivery_quantile_ranks(spark, sf01, wh):
    got = {r.state: r for r in jobs.approx_delivery_days_quantiles(spark, sf01).collect()}
    o, c = wh.staging("stg_orders"), wh.staging("stg_customers").select("customer_id", F.col("customer_state").alias("state"))
    days = F.timestamp_diff("MICROSECOND", F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")) / 86400e6
    vals = o.where(F.col("order_delivered_customer_date").isNotNull()).join(c, "customer_id").select("state", days.alias("d")).toPandas()
    for state, g in vals.groupby("state", dropna=False):
        key = None if state != state else state
        r = got[key]
        xs = sorted(g["d"])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if abs(x - v) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters_thresholds(spark, sf01):
    items = read_sources(spark, sf01, ["order_items"])["order_items"].where(F.col("product_id").isNotNull())
    n = items.count()
    exact = {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect()}
    got = {r.product_id: r.lines_estimate for r in jobs.heavy_hitter_products(spark, sf01).collect()}
    for p, c in exact.items():
        if c >= 0.005 * n:
            assert p in got and abs(got[p] - c) <= 0.001 * n
        if c < 0.004 * n:
            assert p not in got


def test_sampled_revenue_interval_covers_staged_revenue(spark, sf01, wh):
    orders = wh.staging("stg_orders").where(F.col("order_purchase_timestamp").isNotNull()).groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("ts")
    )
    exact = {
        r.month: float(r.rev)
        for r in wh.staging("stg_order_items").join(orders, "order_id")
        .groupBy(F.trunc(F.to_date("ts"), "month").alias("month"))
        .agg(F.sum("price").alias("rev"))
        .collect()
    }
    est = jobs.sampled_monthly_revenue(spark, sf01).collect()
    covered = sum(1 for r in est if r.ci_low <= exact[r.month] <= r.ci_high)
    assert covered >= 0.8 * len(est)
    assert abs(sum(r.revenue_estimate for r in est) - sum(exact.values())) <= 0.1 * sum(exact.values())
