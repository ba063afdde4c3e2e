"""Silver layer: cleaned orders, enriched products and lines, order and user history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.common import broadcast_if_small, smallest_row_per_key

ORDER_COLS = ["order_id", "user_id", "eval_set", "order_number", "order_dow",
              "order_hour_of_day", "days_since_prior_order"]
PRODUCT_COLS = ["product_id", "product_name", "aisle_id", "department_id"]


def clean_orders(orders: DataFrame) -> DataFrame:
    """Drop rows without order or user id, trim spaces off ``eval_set``, one row per order.

    Only space characters are trimmed (tabs, newlines and case stay).  When an
    order id has several rows the smallest by the remaining columns wins.
    """
    typed = orders.select(
        F.col("order_id").cast("bigint"), F.col("user_id").cast("bigint"),
        F.trim(F.col("eval_set").cast("string")).alias("eval_set"),
        F.col("order_number").cast("int"), F.col("order_dow").cast("int"),
        F.col("order_hour_of_day").cast("int"),
        F.col("days_since_prior_order").cast("double"))
    kept = typed.filter(F.col("order_id").isNotNull() & F.col("user_id").isNotNull())
    return smallest_row_per_key(kept, "order_id", ORDER_COLS[1:])


def enrich_products(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Attach aisle and department names; unmatched ids keep the product with NULL names.

    Products are deduplicated by id after the joins, so an aisle id with two
    rows is settled by the same smallest-row rule.
    """
    joined = (products.select(*PRODUCT_COLS)
              .join(aisles.select("aisle_id", "aisle"), "aisle_id", "left")
              .join(departments.select("department_id", "department"), "department_id", "left"))
    return smallest_row_per_key(
        joined, "product_id",
        ["product_name", "aisle_id", "department_id", "aisle", "department"])


def union_order_lines(prior: DataFrame, train: DataFrame) -> DataFrame:
    """Bag union of prior and train lines, tagged with ``source_split``."""
    cols = ["order_id", "product_id", "add_to_cart_order", "reordered"]
    return (prior.select(*cols, F.lit("prior").alias("source_split"))
            .unionByName(train.select(*cols, F.lit("train").alias("source_split"))))


def enrich_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines joined to their cleaned order and enriched product.

    Orphan lines (no clean order) and lines without a product id are dropped;
    unknown products stay with NULL names.  NULL ``reordered`` becomes 0 and
    every line gets ``item_qty`` 1.

    One product can hold a large share of all lines, so the catalog is
    broadcast after a size check: the lines then keep the order-id
    partitioning of the order join and the order-level aggregates that
    follow need no further shuffle.  Past the size limit the join shuffles
    and adaptive execution splits the hot product's partition.
    """
    kept = lines.filter(F.col("product_id").isNotNull())
    with_order = kept.join(orders.select(*ORDER_COLS), "order_id", "inner")
    catalog = broadcast_if_small(products.select(
        "product_id", "product_name", "aisle_id", "aisle", "department_id", "department"))
    enriched = with_order.join(catalog, "product_id", "left")
    return enriched.select(
        *ORDER_COLS, "product_id", "product_name", "aisle_id", "aisle",
        "department_id", "department", "add_to_cart_order",
        F.coalesce(F.col("reordered"), F.lit(0)).cast("int").alias("reordered"),
        F.lit(1).cast("int").alias("item_qty"))


def order_history(items: DataFrame) -> DataFrame:
    """Per order: line count, mean reorder flag and distinct non-NULL departments.

    An order's departments form a small set, so ``size(collect_set)`` counts
    them in the same single aggregation as the other measures.
    """
    return items.groupBy("order_id", "user_id").agg(
        F.count(F.lit(1)).alias("basket_size"),
        F.avg(F.col("reordered").cast("double")).alias("reordered_item_rate"),
        F.size(F.collect_set("department_id")).cast("bigint").alias("distinct_department_count"))


def user_history(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Seven behaviour features per user over all clean orders, with or without lines.

    ``total_orders`` is the largest order number, not a count, and
    ``active_days`` counts distinct weekdays.  Means skip NULL.
    """
    joined = orders.join(history.select("order_id", "user_id", "basket_size",
                                        "reordered_item_rate", "distinct_department_count"),
                         ["order_id", "user_id"], "left")
    return joined.groupBy("user_id").agg(
        F.max("order_number").cast("int").alias("total_orders"),
        F.avg(F.col("basket_size").cast("double")).alias("avg_basket_size"),
        F.avg("days_since_prior_order").alias("avg_days_since_prior_order"),
        F.avg("reordered_item_rate").alias("avg_reordered_item_rate"),
        F.avg(F.col("distinct_department_count").cast("double")).alias("avg_distinct_department_count"),
        F.avg(F.col("order_hour_of_day").cast("double")).alias("avg_order_hour_of_day"),
        F.size(F.collect_set("order_dow")).cast("bigint").alias("active_days"))
