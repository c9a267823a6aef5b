"""Models trained and applied with Spark ML on warehouse data.

Feature tables are built with DataFrame joins and aggregations (one row per
example), then fed to ``pyspark.ml`` pipelines, which train and score in
parallel across partitions.  Splits are by time or by id, never by a random
draw, so results are reproducible and free of look-ahead: features use only
what is known when the prediction would be made.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import key_to_date, month_start
from ..session import new_scratch_dir

SPLIT_DAY = "2023-07-01"


def _order_lines(staging: dict[str, DataFrame]) -> DataFrame:
    """Per order: lines, item value, freight, distinct sellers and products, main seller."""
    items = staging["stg_order_items"]
    sellers = staging["stg_sellers"].select("seller_id", F.col("seller_state"))
    return (
        items.join(sellers, "seller_id", "left")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("price").cast("double").alias("items_value"),
            F.sum("freight_value").cast("double").alias("freight"),
            F.count_distinct("seller_id").alias("n_sellers"),
            F.count_distinct("product_id").alias("n_products"),
            F.min("seller_state").alias("seller_state"),
            F.max(F.datediff(F.to_date("shipping_limit_date"), F.lit("1970-01-01"))).alias("ship_limit_epoch_day"),
        )
    )


def _purchase_features(orders: DataFrame) -> DataFrame:
    p = F.col("order_purchase_timestamp")
    return orders.select(
        "*",
        F.month(p).alias("p_month"),
        F.dayofweek(p).alias("p_dow"),
        F.hour(p).alias("p_hour"),
        F.dayofyear(p).alias("p_doy"),
        F.datediff("order_estimated_delivery_date", F.to_date(p)).alias("est_days"),
    )


def _stored(examples: DataFrame) -> DataFrame:
    """The examples, written once: a model reads them many times, and each time their joins would run again."""
    path = new_scratch_dir(examples.sparkSession, "examples")
    examples.write.parquet(path)
    return examples.sparkSession.read.schema(examples.schema).parquet(path)


def _indexed(cols: list[str]) -> list:
    stages = []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cols], outputCols=[f"{c}_oh" for c in cols], handleInvalid="keep"))
    return stages


def late_delivery_classifier(staging: dict[str, DataFrame], split_day: str = SPLIT_DAY) -> DataFrame:
    """Probability that a delivered order arrives after its estimated day.

    Trained on orders purchased before ``split_day``; scores the others.
    Features are known at purchase: purchase calendar, promised days, basket
    size and value, seller and customer states.
    """
    orders = staging["stg_orders"].where(
        (F.col("order_status") == "delivered")
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )
    customers = staging["stg_customers"].select("customer_id", "customer_state")
    ex = (
        _purchase_features(orders)
        .join(customers, "customer_id", "left")
        .join(_order_lines(staging), "order_id", "left")
        .select(
            "order_id",
            "order_purchase_timestamp",
            (F.to_date("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("double").alias("label"),
            "p_month", "p_dow", "p_hour", "p_doy", "est_days",
            (F.datediff(F.col("order_estimated_delivery_date"), F.lit("1970-01-01")) - F.col("ship_limit_epoch_day")).alias("slack_days"),
            F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
            F.coalesce("items_value", F.lit(0.0)).alias("items_value"),
            F.coalesce("freight", F.lit(0.0)).alias("freight"),
            F.coalesce("n_sellers", F.lit(0)).alias("n_sellers"),
            F.coalesce("customer_state", F.lit("?")).alias("customer_state"),
            F.coalesce("seller_state", F.lit("?")).alias("seller_state"),
        )
        .fillna({"slack_days": 0})
    )
    numeric = ["p_month", "p_dow", "p_hour", "p_doy", "est_days", "slack_days", "n_lines", "items_value", "freight", "n_sellers"]
    cats = ["customer_state", "seller_state"]
    stages = _indexed(cats) + [
        VectorAssembler(inputCols=numeric + [f"{c}_oh" for c in cats], outputCol="features", handleInvalid="keep"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=5, seed=11),
    ]
    ex = _stored(ex)
    split = F.col("order_purchase_timestamp") < F.lit(split_day).cast("timestamp_ntz")
    model = Pipeline(stages=stages).fit(ex.where(split))
    scored = model.transform(ex.where(~split))
    return scored.select("order_id", vector_to_array("probability")[1].cast("double").alias("late_probability"))


def _regressor():
    """A shallow random forest: averaging many trees keeps it from overfitting small histories."""
    return RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=50, maxDepth=5, seed=11)


def review_score_regressor(staging: dict[str, DataFrame], split_day: str = SPLIT_DAY) -> DataFrame:
    """Predicted review score (1 to 5) from the reviewed order's delivery experience."""
    orders = staging["stg_orders"].where(F.col("order_purchase_timestamp").isNotNull())
    reviews = staging["stg_order_reviews"].where(F.col("review_score").isNotNull()).select(
        "review_id", "order_id", F.col("review_score").cast("double").alias("label")
    )
    delivered_day = F.to_date("order_delivered_customer_date")
    ex = (
        reviews.join(_purchase_features(orders), "order_id")
        .join(_order_lines(staging), "order_id", "left")
        .select(
            "review_id",
            "order_purchase_timestamp",
            "label",
            F.coalesce(F.datediff(delivered_day, "order_estimated_delivery_date"), F.lit(0)).alias("late_days"),
            (delivered_day > F.col("order_estimated_delivery_date")).cast("double").alias("is_late"),
            F.col("order_delivered_customer_date").isNull().cast("double").alias("not_delivered"),
            F.coalesce(F.datediff(delivered_day, F.to_date("order_purchase_timestamp")), F.lit(0)).alias("delivery_days"),
            F.coalesce("est_days", F.lit(0)).alias("est_days"),
            F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
            F.coalesce("items_value", F.lit(0.0)).alias("items_value"),
            F.coalesce("freight", F.lit(0.0)).alias("freight"),
            F.coalesce("n_sellers", F.lit(0)).alias("n_sellers"),
            F.coalesce("order_status", F.lit("?")).alias("order_status"),
        )
        .fillna({"is_late": 0.0})
    )
    numeric = ["late_days", "is_late", "not_delivered", "delivery_days", "est_days", "n_lines", "items_value", "freight", "n_sellers"]
    stages = _indexed(["order_status"]) + [
        VectorAssembler(inputCols=numeric + ["order_status_oh"], outputCol="features", handleInvalid="keep"),
        _regressor(),
    ]
    ex = _stored(ex)
    split = F.col("order_purchase_timestamp") < F.lit(split_day).cast("timestamp_ntz")
    model = Pipeline(stages=stages).fit(ex.where(split))
    scored = model.transform(ex.where(~split))
    return scored.select(
        "review_id", F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("prediction"))).alias("predicted_score")
    )


def _without_summary(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """The model as it is when saved and loaded again, without the summary of its training.

    A logistic regression's summary refers to the session.  Tasks are sent the
    whole model, and a session that has observed any metrics can't be sent.
    """
    path = new_scratch_dir(spark, "model")
    model.save(path)
    return PipelineModel.load(path)


def review_sentiment_classifier(stg_reviews: DataFrame, test_suffix: str = "f") -> DataFrame:
    """Probability that a review is positive (score 4 or 5), from its message text alone.

    Words are runs of Unicode letters, lower-cased; TF-IDF over hashed terms
    feeds a logistic regression.  Reviews whose id ends in ``test_suffix`` are
    held out and scored.
    """
    ex = stg_reviews.where(
        F.col("review_score").isNotNull() & F.col("review_comment_message").rlike(r"\p{L}")
    ).select(
        "review_id",
        "review_comment_message",
        (F.col("review_score") >= 4).cast("double").alias("label"),
    )
    stages = [
        RegexTokenizer(inputCol="review_comment_message", outputCol="words", pattern=r"\p{L}+", gaps=False, toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ]
    test = F.col("review_id").endswith(test_suffix)
    model = _without_summary(Pipeline(stages=stages).fit(ex.where(~test)), ex.sparkSession)
    return model.transform(ex.where(test)).select(
        "review_id", vector_to_array("probability")[1].cast("double").alias("positive_probability")
    )


def customer_segments(rfm: DataFrame, k: int = 4, seed: int = 5) -> DataFrame:
    """K-means segments of persons over log-scaled, standardised recency, frequency and spend."""
    feats = rfm.select(
        "*",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0))).alias("r"),
        F.log1p("frequency").alias("f"),
        F.log1p(F.col("monetary").cast("double")).alias("m"),
    )
    stages = [
        VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(feats)
    return model.transform(feats).select(
        "customer_unique_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int")
    )


def monthly_category_lines(star: dict[str, DataFrame]) -> DataFrame:
    """Order lines per English category and purchase month (null category kept)."""
    products = star["dim_product"].select("product_id", F.col("category_name_english").alias("category"))
    months = star["fct_order"].where(F.col("purchase_date_id").isNotNull()).select(
        "order_id", month_start(key_to_date("purchase_date_id")).alias("month")
    )
    per_product = star["fct_order_items"].groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_product.join(months, "order_id")
        .join(products, "product_id")
        .groupBy("category", "month")
        .agg(F.sum("n").cast("bigint").alias("lines"))
    )


def category_demand_forecast(star: dict[str, DataFrame], until: str, first: str = "2000-01-01") -> DataFrame:
    """Next month's order lines per English category, from a linear trend over its whole history.

    Purchases dated outside ``first`` to ``until`` (exclusive) have a wrong
    clock and form no history.  A category's history starts with its first
    sale and ends with the last month of any category; months without a sale
    count as 0.  A least-squares line is extended by one month, and forecasts
    are floored at 0.
    """
    clocked = (F.col("month") >= F.lit(first).cast("date")) & (F.col("month") < F.lit(until).cast("date"))
    hist = monthly_category_lines(star).where(clocked)
    last = hist.agg(F.max("month").alias("last_month"))
    # Sums over the months with sales are enough: the others add nothing to them, only to the number of months.
    t = F.months_between("month", "last_month")  # 0 for the last month, negative before
    sums = hist.crossJoin(F.broadcast(last)).groupBy("category", "last_month").agg(
        (F.months_between("last_month", F.min("month")) + 1).alias("n"),
        F.sum("lines").alias("y"),
        F.sum(t * F.col("lines")).alias("ty"),
        F.max(F.when(t == 0, F.col("lines"))).alias("last_month_lines"),
    )
    n = F.col("n")
    mean_t, mean_y = -(n - 1) / 2, F.col("y") / n
    spread = n * (n * n - 1) / 12
    slope = F.when(n > 1, (F.col("ty") - mean_t * F.col("y")) / spread).otherwise(0.0)
    return sums.select(
        "category",
        F.add_months("last_month", 1).alias("forecast_month"),
        n.cast("int").alias("history_months"),
        F.coalesce("last_month_lines", F.lit(0)).cast("bigint").alias("last_month_lines"),
        F.greatest(F.lit(0.0), mean_y + slope * (1 - mean_t)).cast("double").alias("forecast_lines"),
    )
