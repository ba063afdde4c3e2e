"""Gold layer: dimensions, the line and order facts and the user feature mart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.common import DAYPART_BOUNDS, daypart
from basketry.operators.cleaning import ORDER_COLS

USER_FEATURES = ["total_orders", "avg_basket_size", "avg_days_since_prior_order",
                 "avg_reordered_item_rate", "avg_distinct_department_count",
                 "avg_order_hour_of_day", "active_days"]

FACT_ITEM_COLS = ORDER_COLS + ["product_id", "aisle_id", "department_id",
                               "add_to_cart_order", "reordered", "item_qty"]


def dim_user(history: DataFrame) -> DataFrame:
    """The user dimension: user id and the seven history features."""
    return history.select("user_id", *USER_FEATURES)


def dim_product(products: DataFrame) -> DataFrame:
    """One row per enriched product with its name and two foreign keys."""
    return products.select("product_id", "product_name", "aisle_id", "department_id")


def dim_aisle(products: DataFrame) -> DataFrame:
    """Aisles some enriched product refers to; a NULL id is its own row.

    Enriched products carry one aisle name per aisle id; taking the smallest
    keeps the id a key even if that ever fails to hold.
    """
    return products.groupBy("aisle_id").agg(F.min("aisle").alias("aisle"))


def dim_department(products: DataFrame) -> DataFrame:
    """Departments some enriched product refers to; a NULL id is its own row."""
    return products.groupBy("department_id").agg(F.min("department").alias("department"))


def dim_order_slot(orders: DataFrame, bounds: Sequence[int] = DAYPART_BOUNDS) -> DataFrame:
    """Observed weekday-hour pairs, NULLs included, with their daypart label."""
    return (orders.select("order_dow", "order_hour_of_day").distinct()
            .withColumn("daypart", daypart("order_hour_of_day", bounds)))


def fact_order_items(items: DataFrame) -> DataFrame:
    """The thirteen-column line fact: enriched lines without names."""
    return items.select(*FACT_ITEM_COLS)


def fact_orders(fact_items: DataFrame) -> DataFrame:
    """One row per order with lines: basket size, reordered items, distinct departments.

    Grouping on all seven order columns is grouping on ``order_id`` (the rest
    follow from it), so a fact already partitioned by order shuffles no more.
    Lines are first added up per department, so that both steps run on plain
    sums and no task sorts its lines to gather sets.
    """
    per_department = fact_items.groupBy(*ORDER_COLS, "department_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(F.col("reordered").cast("bigint")).alias("_reordered"))
    return per_department.groupBy(*ORDER_COLS).agg(
        F.sum("_lines").alias("basket_size"), F.sum("_reordered").alias("reordered_item_count"),
        F.count("department_id").alias("distinct_department_count"))


def fact_orders_of_stored(fact_items: DataFrame) -> DataFrame:
    """:func:`fact_orders` of a stored line fact, whose files hold an order's lines side by side.

    Each task adds up its orders before anything is shuffled, so orders move and lines do not.
    """
    return fact_items.groupBy(*ORDER_COLS).agg(
        F.count(F.lit(1)).alias("basket_size"), F.sum(F.col("reordered").cast("bigint")).alias("reordered_item_count"),
        F.size(F.collect_set("department_id")).cast("bigint").alias("distinct_department_count"))


def user_order_features(orders: DataFrame) -> DataFrame:
    """The seven user features over orders that have lines.

    The reorder rate is the mean of per-order ratios, 0 for an empty basket.
    """
    ratio = F.when(F.col("basket_size") > 0,
                   F.col("reordered_item_count") / F.col("basket_size")).otherwise(F.lit(0.0))
    return orders.groupBy("user_id").agg(
        F.max("order_number").cast("int").alias("total_orders"),
        F.avg(F.col("basket_size").cast("double")).alias("avg_basket_size"),
        F.avg("days_since_prior_order").alias("avg_days_since_prior_order"),
        F.avg(ratio).alias("avg_reordered_item_rate"),
        F.avg(F.col("distinct_department_count").cast("double")).alias("avg_distinct_department_count"),
        F.avg(F.col("order_hour_of_day").cast("double")).alias("avg_order_hour_of_day"),
        F.size(F.collect_set("order_dow")).cast("bigint").alias("active_days"))


def user_feature_mart(features: DataFrame, users: DataFrame) -> DataFrame:
    """Every user of either side; features from orders with lines win, history fills gaps."""
    f = features.select("user_id", *[F.col(c).alias(f"_f_{c}") for c in USER_FEATURES])
    u = users.select("user_id", *[F.col(c).alias(f"_u_{c}") for c in USER_FEATURES])
    joined = f.join(u, "user_id", "full")
    return joined.select(
        "user_id", *[F.coalesce(F.col(f"_f_{c}"), F.col(f"_u_{c}")).alias(c) for c in USER_FEATURES])
