"""Next-basket candidates, leaks, ranking and what the model learns."""

import random

import pytest
from pyspark.sql import functions as F

from basketry.operators import next_basket
from basketry.plans import queries
from basketry.sources.raw import RAW_SCHEMAS
from basketry.sources.store import TableStore

ORDERS = "order_id bigint, user_id bigint, eval_set string, order_number int, days_since_prior_order double"
LINES = "order_id bigint, product_id bigint, add_to_cart_order int"


def histories(spark, orders, lines, asked):
    orders, lines = spark.createDataFrame(orders, ORDERS), spark.createDataFrame(lines, LINES)
    found = next_basket.purchase_histories(orders.filter(F.col("order_id").isin(asked)), orders, lines)
    return {(r.order_id, r.product_id): r for r in found.collect()}


def test_histories_end_before_the_order(spark):
    orders = [(1, 1, "prior", 1, None), (2, 1, "prior", 2, 4.0), (3, 1, "train", 3, 6.0), (4, 1, "prior", 3, 6.0),
              (5, 1, "prior", 4, 1.0), (6, 1, "prior", None, 2.0), (7, 2, "test", 1, None), (8, 2, "prior", 2, 1.0)]
    lines = [(1, 10, 1), (1, 10, 2), (1, 11, 3), (2, 10, 1), (3, 12, 1), (4, 13, 1), (5, 14, 1), (6, 15, 1), (8, 10, 1), (99, 10, 1)]
    found = histories(spark, orders, lines, [3, 6, 7])
    assert {k: r.times_bought for k, r in found.items()} == {(3, 10): 2, (3, 11): 1}
    assert found[3, 10].bought_last_time == 1 and found[3, 11].bought_last_time == 0
    assert found[3, 10].bought_share == 1 and found[3, 11].bought_share == 0.5
    changed = histories(spark, orders[:2] + [(3, 1, "train", 3, 6.0), (5, 1, "prior", 4, 30.0)], lines[:4] + [(3, 10, 9), (5, 10, 1)], [3])
    assert changed == found


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Users who buy product 1 every time, product 2 every second time and others once."""
    rng, root = random.Random(4), str(tmp_path_factory.mktemp("shop"))
    orders, lines = [], []
    for user in range(120):
        others = iter(rng.sample(range(3, 60), 8))
        for number in range(1, 9):
            order, last = user * 10 + number, number == 8
            orders.append((order, user, (" Test\n" if user % 3 == 0 else "train") if last else "prior", number, 1, 9, 7.0 if number > 1 else None))
            if last and user % 3 == 0:
                continue
            held = [1] + [2] * (number % 2 == 0) + [next(others)]
            lines += [(order, p, i + 1, 0) for i, p in enumerate(held)]
    tables = {"shop_orders": orders, "order_products_prior": lines, "order_products_train": [],
              "products": [(i, f"p{i}", 1, 1) for i in range(60)], "aisles": [(1, "a")], "departments": [(1, "d")]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def test_habits_rank_first_and_scores_hold_on_other_users(spark, shop):
    rows = queries.predict_next_basket(spark, shop).collect()
    assert {r.order_id for r in rows} == {u * 10 + 8 for u in range(0, 120, 3)}
    assert all(r.product_id == (1 if r["rank"] == 1 else 2) for r in rows if r["rank"] <= 2)
    assert all(0 <= r.score <= 1 for r in rows)
    metrics = {r.metric_name: r.metric_value for r in TableStore.for_inputs(spark, shop, area="queries").table("report_next_basket_metrics").collect()}
    assert metrics["auc"] > 0.95 and metrics["top_precision"] > 0.9 > metrics["bought_share"]


def test_metrics_count_each_scored_row_once(spark):
    rows = [(1, 10, 5, 0.9, 1), (1, 10, 5, 0.9, 1), (1, 11, 5, 0.2, 0), (2, 10, 6, 0.3, 0), (2, 12, 6, 0.1, 1)]
    scored = spark.createDataFrame(rows, "order_id bigint, product_id bigint, user_id bigint, score double, bought int").withColumn("times_bought", F.lit(1))
    found = {r.metric_name: r.metric_value for r in next_basket.purchase_metrics(scored).collect()}
    assert found["scored_pairs"] == 5 and found["bought_share"] == 0.6
    assert abs(found["top_precision"] - 2 / 3) < 1e-12


def test_without_known_orders_the_share_is_the_score(spark):
    orders, lines = [(1, 1, "prior", 1, None), (2, 1, "test", 2, 3.0)], [(1, 5, 1), (1, 4, 2)]
    orders, lines = spark.createDataFrame(orders, ORDERS), spark.createDataFrame(lines, LINES)
    found = next_basket.purchase_histories(next_basket.orders_of_split(orders, "test"), orders, lines)
    model = next_basket.fit_purchases(next_basket.label_purchases(found, lines).limit(0))
    ranked = next_basket.rank_products(next_basket.score_purchases(found, model)).orderBy("rank").collect()
    assert [(r.product_id, r.score) for r in ranked] == [(4, 1.0), (5, 1.0)]


def test_models_without_leaks_are_stored_with_what_they_saw(spark, shop):
    metrics = {r.metric_name: r.metric_value for r in queries.train_prior_only_models(spark, shop).collect()}
    # Users with an open order have lines in seven orders, the other 80 of 120 in eight.
    assert metrics["power_user_threshold_total_orders"] == 8 and metrics["majority_baseline_accuracy"] == pytest.approx(2 / 3)
    assert len(metrics) == 7 and metrics["linear_regression_rmse"] < metrics["mean_baseline_rmse"]
    store = TableStore.for_inputs(spark, shop, area="queries")
    for name, key in (("mart_prior_only_power_users", "user_id"), ("mart_prior_only_basket_sizes", "order_id")):
        stored = store.table(name)
        assert stored.select("model_version").distinct().count() == 1 and stored.count() == stored.select(key).distinct().count() > 0
        assert {"prior_orders", "prediction"} <= set(stored.columns) and not {"total_orders", "cluster_id"} & set(stored.columns)
