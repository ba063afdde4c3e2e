"""Supervised models: power-user labels and classifier, basket-size regression, metrics.

Model quality numbers on this data use leaking features by design: the
cluster id is derived from the label's source column and user means include
the order being predicted.  Feature lists are parameters.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.common import metric_rows

CLASSIFIER_FEATURES = ["avg_basket_size", "avg_days_since_prior_order", "avg_reordered_item_rate",
                       "avg_distinct_department_count", "avg_order_hour_of_day", "active_days",
                       "cluster_id"]

REGRESSION_FEATURES = ["order_number", "order_dow", "order_hour_of_day", "days_since_prior_order",
                       "total_orders", "avg_basket_size", "avg_days_since_prior_order",
                       "avg_reordered_item_rate", "avg_distinct_department_count", "cluster_id"]


# -- labels -------------------------------------------------------------------------
def exact_threshold(values: DataFrame, col: str, q: float) -> DataFrame:
    """One row ``threshold``: the value at 1-based position ceil(q * n) in ascending order.

    Works on the frequency table of distinct values, so only one row per
    distinct value is ever sorted, never the users themselves.
    """
    freq = values.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = freq.withColumn("_cum", F.sum("_c").over(w))
    total = values.agg(F.count(F.lit(1))).scalar()
    pos = F.greatest(F.ceil(F.lit(q) * total), F.lit(1))
    return cum.filter(F.col("_cum") >= pos).agg(F.min("_v").alias("threshold"))


def label_power_users(users: DataFrame, col: str = "total_orders", q: float = 0.75) -> DataFrame:
    """``power_user`` is 1 at or above the exact upper quartile of ``col`` (NULL as 0)."""
    filled = users.select("user_id", F.coalesce(F.col(col), F.lit(0)).cast("int").alias(col))
    thr = exact_threshold(filled, col, q).select(F.col("threshold").cast("int")).scalar()
    return (filled.withColumn("power_user_threshold", thr)
            .withColumn("power_user",
                        (F.col(col) >= F.col("power_user_threshold")).cast("int")))


def approx_power_user_threshold(users: DataFrame, col: str = "total_orders", q: float = 0.75,
                                rank_error: float = 0.001) -> DataFrame:
    """Approximate upper-quartile threshold within ``rank_error * n`` ranks, and the users above it.

    Uses a Greenwald-Khanna sketch (``percentile_approx``), merged across
    partitions without sorting users; ``rank_error`` 0 falls back to the
    exact frequency-table threshold.
    """
    filled = users.select(F.coalesce(F.col(col), F.lit(0)).cast("int").alias(col))
    if rank_error <= 0:
        thr = exact_threshold(filled, col, q).select(F.col("threshold").alias("approx_threshold"))
    else:
        accuracy = max(1, math.ceil(1.0 / rank_error))
        thr = filled.agg(F.percentile_approx(col, q, accuracy).alias("approx_threshold"))
    thr = thr.select(F.col("approx_threshold").cast("int")).scalar()
    return (filled.agg(F.count_if(F.col(col) >= thr).alias("power_users"))
            .select(thr.alias("approx_threshold"), F.col("power_users").cast("bigint")))


# -- split --------------------------------------------------------------------------
def split_bucket(key: Column | str, seed: int = 42) -> Column:
    """A number in 0..9999 from the first 8 hex digits of ``md5('<seed>:<key>')``."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(10000))


def train_test_split(df: DataFrame, key: str, train: float = 0.8, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test') decided by the key and seed alone.

    The same key always lands on the same side, whatever the partitioning
    or the order of rows, and no shuffle is needed.
    """
    cut = int(round(train * 10000))
    return df.withColumn("split", F.when(split_bucket(key, seed) < cut, F.lit("train"))
                         .otherwise(F.lit("test")))


# -- classifier ---------------------------------------------------------------------
def _features(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    filled = df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_x_{c}")
                              for c in cols])
    return VectorAssembler(inputCols=[f"_x_{c}" for c in cols], outputCol="features").transform(filled)


def classify_power_users(train: DataFrame, test: DataFrame,
                         features: Sequence[str] = CLASSIFIER_FEATURES,
                         label: str = "power_user", max_depth: int = 5, seed: int = 42):
    """Fit a Gini decision tree on ``train`` and score ``test``.

    Returns ``(scored, model)``; ``scored`` has ``user_id, power_user,
    prediction, score`` with ``score`` the estimated chance of class 1.  NULL
    features are zero-filled before they reach the model.
    """
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="_label", impurity="gini",
                                  maxDepth=max_depth, seed=seed)
    model = tree.fit(_features(train, features).withColumn("_label", F.col(label).cast("double")))
    scored = model.transform(_features(test, features))
    score = vector_to_array("probability")[1]
    out = scored.select(
        "user_id", F.col(label).cast("int").alias(label),
        F.when(score > 0.5, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
        score.alias("score"))
    return out, model


def area_under_roc(scored: DataFrame, label: str = "power_user", score: str = "score") -> float | None:
    """Exact ROC area of ``score`` against a 0/1 label; tied scores count one half.

    NULL when a class is missing.  MLlib's evaluator sorts scores across
    partitions; with ``numBins`` 0 it does not down-sample the curve.
    """
    counts = scored.agg(F.count_if(F.col(label) == 1).alias("pos"),
                        F.count_if(F.col(label) == 0).alias("neg")).first()
    if not counts.pos or not counts.neg:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="_score", labelCol="_label",
                                              metricName="areaUnderROC", numBins=0)
    data = scored.select(F.col(score).cast("double").alias("_score"),
                         F.col(label).cast("double").alias("_label"))
    return float(evaluator.evaluate(data))


def classifier_metrics(scored: DataFrame, labelled: DataFrame,
                       label: str = "power_user") -> DataFrame:
    """Four named metrics: tree accuracy and ROC area on the test rows, the majority
    baseline over all labelled users, and the label threshold."""
    spark = scored.sparkSession
    acc = scored.agg(F.avg((F.col("prediction") == F.col(label)).cast("double")).alias("a")).first().a
    auc = area_under_roc(scored, label)
    base = labelled.agg(F.avg(F.col(label).cast("double")).alias("p"),
                        F.max("power_user_threshold").alias("t")).first()
    baseline = None if base.p is None else max(base.p, 1.0 - base.p)
    rows = [("decision_tree_accuracy", acc), ("decision_tree_auc", auc),
            ("majority_baseline_accuracy", baseline),
            ("power_user_threshold_total_orders", None if base.t is None else float(base.t))]
    return spark.createDataFrame(rows, "metric_name string, metric_value double")


def feature_importance(spark: SparkSession, model: DecisionTreeClassificationModel,
                       features: Sequence[str] = CLASSIFIER_FEATURES) -> DataFrame:
    """One row per model feature with its share of the total impurity decrease."""
    values = model.featureImportances.toArray()
    rows = [(name, float(values[i])) for i, name in enumerate(features)]
    return spark.createDataFrame(rows, "feature_name string, importance double")


# -- regression ---------------------------------------------------------------------
def basket_regression_inputs(fact_orders: DataFrame, segmented: DataFrame) -> DataFrame:
    """Per order, the ten zero-filled order and user features and the basket size label."""
    user_cols = ["total_orders", "avg_basket_size", "avg_days_since_prior_order",
                 "avg_reordered_item_rate", "avg_distinct_department_count", "cluster_id"]
    users = segmented.select("user_id", *user_cols)
    joined = fact_orders.select("order_id", "user_id", "basket_size", "order_number", "order_dow",
                                "order_hour_of_day", "days_since_prior_order").join(
        users, "user_id", "left")
    types = {"order_number": "int", "order_dow": "int", "order_hour_of_day": "int",
             "total_orders": "int", "cluster_id": "int"}
    return joined.select(
        "order_id", "basket_size",
        *[F.coalesce(F.col(c), F.lit(0)).cast(types.get(c, "double")).alias(c)
          for c in REGRESSION_FEATURES])


def predict_basket_size(train: DataFrame, test: DataFrame,
                        features: Sequence[str] = REGRESSION_FEATURES,
                        reg_param: float = 0.05, max_iter: int = 50):
    """Ridge regression of ``basket_size``; returns ``(scored test rows, model)``."""
    lr = LinearRegression(featuresCol="features", labelCol="_label", regParam=reg_param,
                          elasticNetParam=0.0, maxIter=max_iter)
    model = lr.fit(_features(train, features).withColumn("_label", F.col("basket_size").cast("double")))
    scored = model.transform(_features(test, features)).select(
        "order_id", "basket_size", F.col("prediction").cast("double").alias("prediction"))
    return scored, model


def with_version(scored: DataFrame, model: str) -> DataFrame:
    """``scored`` with ``model_version``, a hash of the fitted model's description: equal models, equal versions."""
    return scored.withColumn("model_version", F.lit(hashlib.sha1(model.encode()).hexdigest()[:12]))


def regression_metrics(scored: DataFrame, train: DataFrame) -> DataFrame:
    """RMSE and R-squared on the test rows, and the RMSE of predicting the training mean."""
    test_mean = scored.agg(F.avg(F.col("basket_size").cast("double"))).scalar()
    train_mean = train.agg(F.avg(F.col("basket_size").cast("double"))).scalar()
    y = F.col("basket_size").cast("double")
    err = y - F.col("prediction")
    one = scored.agg(
        F.sqrt(F.avg(err * err)).alias("linear_regression_rmse"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.sum((y - test_mean) * (y - test_mean)))
         ).alias("linear_regression_r2"),
        F.sqrt(F.avg((y - train_mean) * (y - train_mean))).alias("mean_baseline_rmse"))
    return metric_rows(one)
