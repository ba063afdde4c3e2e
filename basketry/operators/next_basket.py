"""Which products a user will buy again in their next order.

Every order is described by what was known before it: the lines of the same user's orders with a
smaller number, and the order's own slot. Orders whose content is known teach a model how such a
history turns into a purchase; open orders are then ranked with it.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.models import area_under_roc, train_test_split

# Orders counted as recent when a product's latest purchases are weighed.
RECENT_ORDERS = 5
FEATURES = ["bought_share", "bought_recently", "orders_since", "days_since", "gap_ratio", "cart_place", "log_times",
            "log_orders", "bought_last_time"]


def orders_of_split(orders: DataFrame, split: str) -> DataFrame:
    """Orders whose ``eval_set`` is ``split``, whatever its case and the white space around it."""
    return orders.filter(F.regexp_replace(F.lower("eval_set"), r"^\s+|\s+$", "") == split)


def _with_days(orders: DataFrame) -> DataFrame:
    """Numbered orders with ``day``: the gaps of the user's orders before each, and its own, added up."""
    before = Window.partitionBy("user_id").orderBy("order_number").rangeBetween(Window.unboundedPreceding, -1)
    gap = F.coalesce("days_since_prior_order", F.lit(0.0))
    return (orders.filter(F.col("order_number").isNotNull())
            .select("order_id", "user_id", "order_number", (F.coalesce(F.sum(gap).over(before), F.lit(0.0)) + gap).alias("day")))


def purchase_histories(targets: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per order of ``targets`` and product that its user had bought before it.

    Only orders of the same user with a smaller number count as before; orders without a number
    have no place in time and neither give nor get a history. times_bought counts each earlier
    order once, however many of its lines hold the product. Everything is grouped within the user,
    so lines are shuffled once.
    """
    numbered = _with_days(orders)
    bought = (items.groupBy("order_id", "product_id").agg(F.min("add_to_cart_order").alias("place"))
              .join(numbered.select("order_id", "user_id", F.col("order_number").alias("bought_number"), F.col("day").alias("bought_day")),
                    "order_id").drop("order_id"))
    asked = (numbered.join(targets.select("order_id"), "order_id", "left_semi")
             .select("order_id", "user_id", "order_number", "day"))
    history = asked.join(bought, "user_id").filter(F.col("bought_number") < F.col("order_number"))
    recent = F.count_if(F.col("bought_number") >= F.col("order_number") - RECENT_ORDERS)
    return (history.groupBy("user_id", "order_id", "product_id", "order_number", "day")
            .agg(F.count(F.lit(1)).alias("times_bought"), F.min("bought_number").alias("first_number"),
                 F.max("bought_number").alias("last_number"), F.min("bought_day").alias("first_day"),
                 F.max("bought_day").alias("last_day"), recent.alias("recent"), F.avg("place").alias("place"))
            .select("order_id", "product_id", "user_id", "times_bought", *_features()))


def _features():
    number, times = F.col("order_number"), F.col("times_bought")
    since = F.col("day") - F.col("last_day")
    usual = F.when(times > 1, (F.col("last_day") - F.col("first_day")) / (times - 1))
    return [
        F.least(times / F.greatest(number - F.col("first_number"), F.lit(1)), F.lit(1.0)).alias("bought_share"),
        (F.col("recent") / RECENT_ORDERS).alias("bought_recently"),
        F.log1p((number - F.col("last_number")).cast("double")).alias("orders_since"),
        F.log1p(since).alias("days_since"),
        # How far the usual time between two purchases has passed; 1 without one.
        F.coalesce(F.least(since / F.greatest(usual, F.lit(1.0)), F.lit(5.0)), F.lit(1.0)).alias("gap_ratio"),
        F.log1p(F.coalesce("place", F.lit(0.0))).alias("cart_place"),
        F.log1p(times.cast("double")).alias("log_times"),
        F.log1p(number.cast("double")).alias("log_orders"),
        (number - F.col("last_number") == 1).cast("double").alias("bought_last_time")]


def label_purchases(histories: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``bought``: 1 where the order itself holds the product."""
    held = items.select("order_id", "product_id").distinct().withColumn("held", F.lit(1))
    return histories.join(held, ["order_id", "product_id"], "left").withColumn("bought", F.coalesce("held", F.lit(0))).drop("held")


def _vectors(histories: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(histories)


def fit_purchases(labelled: DataFrame, reg_param: float = 0.001, max_iter: int = 50) -> LogisticRegressionModel | None:
    """A logistic regression of ``bought``; None when there is no row to learn from."""
    if labelled.isEmpty():
        return None
    return LogisticRegression(labelCol="bought", regParam=reg_param, maxIter=max_iter).fit(_vectors(labelled))


def score_purchases(histories: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add ``score``, the estimated chance of a purchase; without a model, the share of orders with the product."""
    if model is None:
        return histories.withColumn("score", F.col("bought_share"))
    return model.transform(_vectors(histories)).select(*histories.columns, vector_to_array("probability")[1].alias("score"))


def rank_products(scored: DataFrame) -> DataFrame:
    """Products of each order, the likeliest first; equal scores by product id."""
    best = Window.partitionBy("user_id", "order_id").orderBy(F.desc("score"), "product_id")
    return scored.select("order_id", "product_id", "user_id", "times_bought", "score", F.row_number().over(best).cast("int").alias("rank"))


def purchase_metrics(scored: DataFrame) -> DataFrame:
    """How well ``score`` tells bought products from others: rows (metric_name, metric_value).

    ``top_precision`` is the share of bought ones among each order's best products, as many as
    the order bought again; ``bought_share`` is what a random order of products would reach.
    """
    order = Window.partitionBy("user_id", "order_id")
    rank = F.row_number().over(order.orderBy(F.desc("score"), "product_id"))
    one = scored.select("bought", rank.alias("rank"), F.sum("bought").over(order).alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("bought").alias("base"),
        F.avg(F.when(F.col("rank") <= F.col("size"), F.col("bought"))).alias("top")).first()
    rows = [("auc", area_under_roc(scored, label="bought")), ("bought_share", one.base), ("top_precision", one.top),
            ("scored_pairs", float(one.n))]
    return scored.sparkSession.createDataFrame(rows, "metric_name string, metric_value double")


def split_users(histories: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Histories of the users to learn from, and of those kept out for evaluation."""
    split = train_test_split(histories, "user_id", seed=seed)
    return tuple(split.filter(F.col("split") == name).drop("split") for name in ("train", "test"))
