"""Features of an order that were known before it was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.common import smallest_row_per_key

# What is known of an order when it is placed, and its user's habits up to then.
OWN = ["order_number", "order_dow", "order_hour_of_day", "days_since_prior_order"]
HABITS = ["prior_orders", "prior_avg_basket_size", "prior_avg_days_since_prior_order", "prior_avg_reordered_item_rate",
          "prior_avg_distinct_department_count", "prior_avg_order_hour_of_day", "prior_active_days"]


def prior_order_features(orders: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Each order with its user's habits over the orders with a smaller number.

    Nothing of the order itself, of a later one or of one with the same number enters a
    ``prior_`` column, so models trained on them see no future. Orders without a number are left
    out. Means skip NULL and orders without lines where they measure lines.
    """
    measures = fact_orders.select("order_id", "basket_size", "reordered_item_count", "distinct_department_count")
    rows = orders.filter(F.col("order_number").isNotNull()).join(measures, "order_id", "left")
    earlier = (Window.partitionBy("user_id").orderBy("order_number")
               .rangeBetween(Window.unboundedPreceding, -1))
    mean = lambda value, name: F.avg(value.cast("double")).over(earlier).alias(f"prior_avg_{name}")
    return rows.select(
        "order_id", "user_id", "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order",
        "basket_size", F.count(F.lit(1)).over(earlier).alias("prior_orders"),
        mean(F.col("basket_size"), "basket_size"),
        mean(F.col("days_since_prior_order"), "days_since_prior_order"),
        mean(F.col("reordered_item_count") / F.col("basket_size"), "reordered_item_rate"),
        mean(F.col("distinct_department_count"), "distinct_department_count"),
        mean(F.col("order_hour_of_day"), "order_hour_of_day"),
        F.size(F.collect_set("order_dow").over(earlier)).cast("bigint").alias("prior_active_days"))


def order_of_user(features: DataFrame, order_number: int = 4) -> DataFrame:
    """One row per user: their order with this number, the smallest order id where there are several.

    A number that every user reaches describes all of them after equally many orders.
    """
    return smallest_row_per_key(features.filter(F.col("order_number") == order_number), "user_id",
                                ["order_id", *OWN, "basket_size", *HABITS])
