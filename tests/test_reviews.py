"""Approximate summaries within their error bounds; reviews and regression inputs."""

import math

import pytest
from pyspark.sql import functions as F

from basketry.operators import actions, models, olap, reports

FACT = "order_id bigint, department_id bigint, order_dow int, item_qty int"


def test_approx_cube_is_exact_on_small_cells_and_close_on_large(spark):
    small = [(o, d, o % 7, 1) for d in (1, 2) for o in range(d * 1000, d * 1000 + 40)]
    large = spark.range(0, 60000).select(
        F.col("id").alias("order_id"), F.lit(3).cast("bigint").alias("department_id"),
        (F.col("id") % 7).cast("int").alias("order_dow"), F.lit(1).alias("item_qty"))
    lines = spark.createDataFrame(small, FACT).unionByName(large)
    lines = lines.unionByName(lines.filter(F.col("order_id") % 5 == 0))
    exact = {(r.grouping_level, r.department_id, r.order_dow): r for r in olap.demand_cube(lines).collect()}
    approx = {(r.grouping_level, r.department_id, r.order_dow): r for r in olap.approx_demand_cube(lines).collect()}
    assert set(exact) == set(approx)
    for key, e in exact.items():
        a = approx[key]
        assert a.total_items == e.total_items
        assert a.approx_distinct_orders <= a.total_items
        if e.distinct_orders < 100:
            assert a.approx_distinct_orders == e.distinct_orders
        else:
            assert abs(a.approx_distinct_orders - e.distinct_orders) <= 0.05 * e.distinct_orders


def test_approx_threshold_rank_is_within_the_error(spark):
    n = 20000
    users = spark.range(n).select(F.col("id").alias("user_id"),
                                  ((F.col("id") * 7919) % 997).cast("int").alias("total_orders"))
    values = sorted(r.total_orders for r in users.collect())
    e = 0.001
    row = models.approx_power_user_threshold(users, rank_error=e).first()
    target = math.ceil(0.75 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == row.approx_threshold]
    assert min(abs(r - target) for r in ranks) <= e * n
    assert row.power_users == sum(v >= row.approx_threshold for v in values)


def test_regression_inputs_zero_fill_and_keep_every_order(spark):
    orders = spark.createDataFrame(
        [(1, 7, 3, 2, 0, 9, None), (2, 8, 1, 1, 1, 10, 4.0)],
        "order_id bigint, user_id bigint, basket_size bigint, order_number int, order_dow int, "
        "order_hour_of_day int, days_since_prior_order double")
    users = spark.createDataFrame([(7, 5, 2.5, None, 0.5, 1.0, 1)],
                                  "user_id bigint, total_orders int, avg_basket_size double, "
                                  "avg_days_since_prior_order double, avg_reordered_item_rate double, "
                                  "avg_distinct_department_count double, cluster_id int")
    got = {r.order_id: r for r in models.basket_regression_inputs(orders, users).collect()}
    assert got[1].days_since_prior_order == 0.0 and got[1].avg_days_since_prior_order == 0.0
    assert got[1].total_orders == 5 and got[1].cluster_id == 1
    assert got[2].total_orders == 0 and got[2].avg_basket_size == 0.0 and got[2].cluster_id == 0


def test_reviews_attach_glossary_text_by_name_and_lane(spark):
    classifier = spark.createDataFrame([("decision_tree_accuracy", 0.9), ("unlisted", 1.0)],
                                       "metric_name string, metric_value double")
    regression = spark.createDataFrame([("linear_regression_rmse", 2.0)], "metric_name string, metric_value double")
    # Made-up glossary rows for the test.
    glossary = spark.createDataFrame(
        [("decision_tree_accuracy", "classifier", "share right", "compare"),
         ("linear_regression_rmse", "classifier", "wrong lane", "x"),
         ("active_days", "feature", "weekdays", "habit")],
        "term string, lane string, meaning string, usage string")
    review = {r.metric_name: r for r in actions.metric_review(classifier, regression, glossary).collect()}
    assert review["decision_tree_accuracy"].interpretation == "share right"
    assert review["linear_regression_rmse"].interpretation is None
    assert review["unlisted"].analysis_lane == "classifier"
    importance = spark.createDataFrame([("active_days", 0.2), ("cluster_id", 0.8)],
                                       "feature_name string, importance double")
    rows = actions.importance_review(importance, glossary).collect()
    assert [r.feature_name for r in rows] == ["cluster_id", "active_days"]
    assert rows[1].meaning == "weekdays" and rows[0].meaning is None
    stacked = reports.exploratory_metrics(classifier, regression).collect()
    assert [(r.metric_group, r.metric_group_order) for r in stacked] == [
        ("classifier", 1), ("classifier", 1), ("regression", 2)]


def test_top_products_settles_ties_by_orders(spark, capsys):
    lines = spark.createDataFrame([(1, 1), (1, 1), (1, 1), (1, 2), (2, 2), (1, 3), (1, 3), (3, 4), (4, 9), (5, 9)], "order_id bigint, product_id bigint")
    products = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "product_id bigint, product_name string")
    top = reports.top_products(lines, products, 2)
    assert [tuple(r) for r in top.orderBy("rank").collect()] == [(1, "a", 3, 1), (2, "b", 2, 2)]
    assert [r.product_name for r in reports.top_products(lines, products, 4).orderBy("rank").collect()] == ["a", "b", None, "c"]
    top.explain()
    assert "_name" in capsys.readouterr().out
