"""Models recover planted structure; metrics and labels match NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators import models, segments
from basketry.plans import stages
from basketry.sources.store import TableStore

USERS = ("user_id bigint, total_orders int, avg_basket_size double, avg_days_since_prior_order double, "
         "avg_reordered_item_rate double, avg_distinct_department_count double, "
         "avg_order_hour_of_day double, active_days bigint")


def test_standardize_matches_numpy_and_zero_fills(spark):
    rows = [(i, i % 9 + 1, None if i == 2 else float(i), 3.0, 0.5, 2.0, 10.0 + i % 4, i % 7) for i in range(30)]
    df = spark.createDataFrame(rows, USERS)
    got = {r.user_id: r for r in segments.standardize_features(df).collect()}
    basket = np.array([0.0 if i == 2 else float(i) for i in range(30)])
    z = (basket - basket.mean()) / basket.std(ddof=1)
    assert [got[i].avg_basket_size for i in range(30)] == pytest.approx(list(z))
    assert all(got[i].avg_days_since_prior_order == 0.0 for i in range(30))


def test_kmeans_sweep_prefers_planted_clusters(spark):
    rng = np.random.default_rng(7)
    centres = [(-5.0, 0.0), (5.0, 0.0), (0.0, 8.0)]
    rows = []
    for i in range(300):
        cx, cy = centres[i % 3]
        rows.append((i, float(cx + rng.normal(0, 0.3)), float(cy + rng.normal(0, 0.3))))
    df = spark.createDataFrame(rows, "user_id bigint, x double, y double")
    scores, fitted = segments.score_cluster_counts(df, (2, 3, 4), seed=42, max_iter=30, cols=["x", "y"])
    assert segments.best_k(scores) == 3
    assert all(-1 <= r.silhouette_score <= 1 for r in scores.collect())
    labelled = fitted[3].transform(segments._assembled(df, ["x", "y"])).select("user_id", "prediction")
    groups = labelled.groupBy("prediction").agg(F.collect_set(F.col("user_id") % 3).alias("c")).collect()
    assert sorted(len(g.c) for g in groups) == [1, 1, 1]


def test_clusters_are_numbered_by_mean_orders(spark):
    df = spark.createDataFrame([(1, 5, 0), (2, 50, 1), (3, 20, 2), (4, 22, 2)],
                               "user_id bigint, total_orders int, prediction int")
    got = {r.user_id: r.cluster_id for r in segments.number_clusters(df).collect()}
    assert got == {2: 0, 3: 1, 4: 1, 1: 2}


def test_power_user_threshold_is_an_observed_quartile(spark):
    values = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "user_id bigint, total_orders int")
    out = models.label_power_users(df).collect()
    filled = sorted(0 if v is None else v for v in values)
    expected = filled[int(np.ceil(0.75 * len(filled))) - 1]
    assert {r.power_user_threshold for r in out} == {expected}
    assert sum(r.power_user for r in out) == sum(v >= expected for v in filled)
    approx = models.approx_power_user_threshold(df, rank_error=0.0).first()
    assert approx.approx_threshold == expected


def test_split_is_deterministic_and_near_share(spark):
    df = spark.range(20000).withColumnRenamed("id", "user_id")
    a = models.train_test_split(df, "user_id")
    b = models.train_test_split(df.repartition(7), "user_id")
    share = a.filter(F.col("split") == "train").count() / 20000
    assert abs(share - 0.8) <= 0.01
    assert a.join(b, "user_id").filter(a.split != b.split).count() == 0


def test_tree_recovers_planted_threshold(spark):
    rows = [(i, float(i % 50), float((i * 7) % 13), int(i % 50 >= 30)) for i in range(500)]
    df = spark.createDataFrame(rows, "user_id bigint, f1 double, f2 double, power_user int")
    scored, tree = models.classify_power_users(df, df, features=["f1", "f2"], max_depth=3)
    assert scored.filter(F.col("prediction") != F.col("power_user")).count() == 0
    importances = models.feature_importance(spark, tree, ["f1", "f2"]).collect()
    assert {r.feature_name: r.importance for r in importances}["f1"] == pytest.approx(1.0)


def test_ridge_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 2))
    y = 4.0 + 2.0 * x[:, 0] - 3.0 * x[:, 1]
    rows = [(i, float(y[i]), float(x[i, 0]), float(x[i, 1])) for i in range(400)]
    df = spark.createDataFrame(rows, "order_id bigint, basket_size double, a double, b double")
    scored, model = models.predict_basket_size(df, df, features=["a", "b"], reg_param=0.0)
    assert list(model.coefficients) == pytest.approx([2.0, -3.0], abs=1e-3)
    assert model.intercept == pytest.approx(4.0, abs=1e-3)


def test_regression_metrics_match_numpy(spark):
    rng = np.random.default_rng(5)
    y, p, t = rng.integers(1, 20, 50), rng.normal(8, 3, 50), rng.integers(1, 20, 80)
    scored = spark.createDataFrame([(i, int(y[i]), float(p[i])) for i in range(50)],
                                   "order_id bigint, basket_size bigint, prediction double")
    train = spark.createDataFrame([(i, int(t[i])) for i in range(80)], "order_id bigint, basket_size bigint")
    got = {r.metric_name: r.metric_value for r in models.regression_metrics(scored, train).collect()}
    rmse = np.sqrt(np.mean((y - p) ** 2))
    r2 = 1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2)
    base = np.sqrt(np.mean((y - t.mean()) ** 2))
    assert got == pytest.approx({"linear_regression_rmse": rmse, "linear_regression_r2": r2,
                                 "mean_baseline_rmse": base})


def test_roc_area_counts_ties_as_half(spark):
    rows = [(1, 1, 0.9), (2, 0, 0.9), (3, 1, 0.5), (4, 0, 0.1), (5, 0, 0.5)]
    df = spark.createDataFrame(rows, "user_id bigint, power_user int, score double")
    pos = [0.9, 0.5]
    neg = [0.9, 0.1, 0.5]
    expected = np.mean([1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg])
    assert models.area_under_roc(df) == pytest.approx(expected)
    assert models.area_under_roc(df.filter("power_user = 1")) is None


def test_regression_stage_joins_orders_to_users_once(spark, workdir):
    store = TableStore(spark, str(workdir))
    ctx = stages.Context(spark, "unused", store)
    store.publish("fact_orders", spark.range(200).selectExpr(
        "id AS order_id", "id % 20 AS user_id", "3 + id % 7 AS basket_size", "int(1 + id / 20) AS order_number", "int(id % 7) AS order_dow",
        "int(id % 24) AS order_hour_of_day", "double(id % 30) AS days_since_prior_order"))
    store.publish("mart_user_segments", spark.range(20).selectExpr(
        "id AS user_id", "10 AS total_orders", "double(id) AS avg_basket_size", "7.0D AS avg_days_since_prior_order",
        "0.5D AS avg_reordered_item_rate", "2.0D AS avg_distinct_department_count", "int(id % 3) AS cluster_id"))
    metrics = {r.metric_name for r in stages.train_basket_size_regression(ctx).collect()}
    assert metrics == {"linear_regression_rmse", "linear_regression_r2", "mean_baseline_rmse"}
    assert store.table("mart_basket_regression_inputs").count() == 200
