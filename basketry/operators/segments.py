"""Customer segmentation: standardised features, a k-means sweep, labels and profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.warehouse import USER_FEATURES

# Integer-typed user features; the rest are doubles.
_INT_FEATURES = {"total_orders": "int", "active_days": "bigint"}


def zero_filled(users: DataFrame, cols: Sequence[str] = USER_FEATURES) -> DataFrame:
    """User id and the features with NULL replaced by 0, types kept."""
    return users.select("user_id", *[
        F.coalesce(F.col(c), F.lit(0)).cast(_INT_FEATURES.get(c, "double")).alias(c)
        for c in cols])


def standardize_features(users: DataFrame, cols: Sequence[str] = USER_FEATURES) -> DataFrame:
    """Zero-fill, then centre and scale each feature by its sample deviation.

    A feature with deviation 0 (or a single user) becomes 0 for every user.
    Mean and deviation come from one global aggregate, read as a scalar
    subquery that Spark runs once.
    """
    filled = users.select("user_id", *[
        F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    stats = filled.agg(F.struct(*[F.avg(c).alias(f"m_{c}") for c in cols],
                                *[F.stddev_samp(c).alias(f"s_{c}") for c in cols])).scalar()
    scaled = []
    for c in cols:
        m, s = stats.getField(f"m_{c}"), stats.getField(f"s_{c}")
        scaled.append(F.when(s.isNotNull() & (s > 0), (F.col(c) - m) / s)
                      .otherwise(F.lit(0.0)).alias(c))
    return filled.select("user_id", *scaled)


def _assembled(scaled: DataFrame, cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol="features").transform(scaled)


def score_cluster_counts(scaled: DataFrame, ks: Sequence[int] = (3, 4, 5), seed: int = 42,
                         max_iter: int = 30, cols: Sequence[str] = USER_FEATURES):
    """Fit k-means for each k and score it by mean silhouette on the same rows.

    Returns ``(scores, models)``: a DataFrame ``cluster_k, silhouette_score``
    and the fitted models by k.  The assembled features are persisted for
    the sweep and released after it.
    """
    data = _assembled(scaled, cols).select("user_id", "features").persist()
    try:
        evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="prediction",
                                        metricName="silhouette",
                                        distanceMeasure="squaredEuclidean")
        models: dict[int, KMeansModel] = {}
        rows = []
        for k in ks:
            model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                           distanceMeasure="euclidean").fit(data)
            score = evaluator.evaluate(model.transform(data))
            models[k] = model
            rows.append((int(k), float(score)))
    finally:
        data.unpersist()
    scores = scaled.sparkSession.createDataFrame(rows, "cluster_k bigint, silhouette_score double")
    return scores, models


def best_k(scores: DataFrame) -> int:
    """The k with the highest silhouette, the smaller k on ties."""
    row = scores.orderBy(F.col("silhouette_score").desc(), F.col("cluster_k").asc()).first()
    if row is None:
        raise ValueError("no cluster count was scored")
    return int(row.cluster_k)


def number_clusters(assigned: DataFrame, by: str = "total_orders",
                    raw_col: str = "prediction") -> DataFrame:
    """Renumber raw cluster ids 0..k-1 by mean ``by`` descending, ties by smaller raw id.

    The mapping table has one row per cluster, so the join back is a
    broadcast of k rows.
    """
    means = assigned.groupBy(raw_col).agg(F.avg(F.col(by).cast("double")).alias("_mean"))
    w = Window.orderBy(F.col("_mean").desc(), F.col(raw_col).asc())
    mapping = means.select(raw_col, (F.row_number().over(w) - 1).cast("int").alias("cluster_id"))
    return assigned.join(F.broadcast(mapping), raw_col, "inner").drop(raw_col)


def assign_segments(users: DataFrame, scaled: DataFrame, model: KMeansModel, k: int,
                    cols: Sequence[str] = USER_FEATURES) -> DataFrame:
    """Label each user with the nearest centre of ``model``, numbered by mean order count."""
    predicted = model.transform(_assembled(scaled, cols)).select(
        "user_id", F.col("prediction").cast("int").alias("prediction"))
    labelled = zero_filled(users, cols).join(predicted, "user_id", "inner")
    numbered = number_clusters(labelled)
    return numbered.select("user_id", *cols, "cluster_id", F.lit(k).cast("int").alias("chosen_k"))


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Per cluster: users and the means of order count, basket size, reorder rate and gap."""
    return segmented.groupBy(F.col("cluster_id").cast("int").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("users_in_cluster"),
        F.avg(F.col("total_orders").cast("double")).alias("avg_total_orders"),
        F.avg("avg_basket_size").alias("avg_basket_size"),
        F.avg("avg_reordered_item_rate").alias("avg_reordered_item_rate"),
        F.avg("avg_days_since_prior_order").alias("avg_days_since_prior_order"))
