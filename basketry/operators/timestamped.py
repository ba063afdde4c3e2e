"""Orders from exports that hold only who bought what and when.

Order numbers, gaps, weekdays, hours and reorder flags are derived from the purchase times, so
such exports can feed the jobs that expect these columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.common import broadcast_if_small, utc_date, utc_hour, utc_weekday
from basketry.operators.retention import placed_orders

# Gaps are capped at this many days, as in the order history.
LONGEST_GAP = 30


def number_orders(orders: DataFrame, order_times: DataFrame) -> DataFrame:
    """Timed orders with their number, weekday, hour and gap, in order of time within the user."""
    timed = (placed_orders(orders.select("order_id", "user_id"), order_times)
             .filter(F.col("placed_at").isNotNull()))
    by_time = Window.partitionBy("user_id").orderBy("placed_at", "order_id")
    day = utc_date(F.col("placed_at"))
    gap = F.least(F.datediff(day, F.lag(day).over(by_time)), F.lit(LONGEST_GAP))
    first = F.row_number().over(by_time) == 1
    return timed.select(
        "order_id", "user_id", F.row_number().over(by_time).cast("int").alias("order_number"),
        utc_weekday(F.col("placed_at")).alias("order_dow"), utc_hour(F.col("placed_at")).alias("order_hour_of_day"),
        F.when(~first, gap).cast("double").alias("days_since_prior_order"))


def flag_reordered(lines: DataFrame, numbered: DataFrame) -> DataFrame:
    """Lines of numbered orders; ``reordered`` is 1 when the user bought the product in an earlier order.

    Products move to their user as one list per order, which takes a fraction of what single lines would.
    Lines without a product stay, and are never reordered.
    """
    baskets = (lines.select("order_id", "product_id").join(numbered.select("order_id", "user_id", "order_number"), "order_id")
               .groupBy("order_id", "user_id", "order_number")
               .agg(F.collect_list("product_id").alias("products"), F.count_if(F.col("product_id").isNull()).cast("int").alias("unnamed")))
    every = F.concat("products", F.array_repeat(F.lit(None).cast("bigint"), F.col("unnamed")))
    owned = baskets.repartition("user_id").select("order_id", "user_id", "order_number", F.explode(every).alias("product_id"))
    first = F.min("order_number").over(Window.partitionBy("user_id", "product_id"))
    known = F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    return owned.select("order_id", "product_id",
                        F.coalesce(known & (first < F.col("order_number")), F.lit(False)).cast("int").alias("reordered"))


def lines_without_order(lines: DataFrame, numbered: DataFrame) -> DataFrame:
    """Lines whose order is not among ``numbered``, those without an order id included.

    The missing orders are looked up first, so that lines only move when a great many orders are missing.
    """
    missing = lines.select("order_id").distinct().join(numbered.select("order_id"), "order_id", "left_anti")
    missing = broadcast_if_small(missing.withColumnRenamed("order_id", "missing_id"))
    return lines.join(missing, F.col("order_id").eqNullSafe(F.col("missing_id")), "left_semi")


def measure_orders(numbered: DataFrame, flagged: DataFrame) -> DataFrame:
    """Numbered orders with their line and reordered-line counts, 0 for orders without lines."""
    sizes = flagged.groupBy("order_id").agg(F.count(F.lit(1)).alias("basket_size"),
                                            F.sum("reordered").alias("reordered_item_count"))
    return numbered.join(sizes, "order_id", "left").na.fill(0, ["basket_size", "reordered_item_count"])
