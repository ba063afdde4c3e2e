"""Loyalty views: reorder shares, basket-size bands and repeat-purchase gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.common import broadcast_if_small
from basketry.operators.baskets import association_rules, build_baskets

# Upper bounds (inclusive) of the basket-size bands; larger baskets form the last band.
BASKET_BANDS = ((1, "1"), (4, "2-4"), (9, "5-9"), (19, "10-19"))
LAST_BAND = "20+"


def reorder_rate_by_department(fact_items: DataFrame, slots: DataFrame,
                               departments: DataFrame) -> DataFrame:
    """Per department and daypart: lines, reordered lines and their share.

    A line counts as reordered when its flag is above 0 (a stored 2 counts
    once).  Lines whose weekday or hour is NULL match no slot.
    """
    lines = (fact_items.select("department_id", "order_dow", "order_hour_of_day", "reordered")
             .join(broadcast_if_small(slots.select("order_dow", "order_hour_of_day", "daypart")),
                   ["order_dow", "order_hour_of_day"], "inner"))
    per_cell = lines.groupBy("department_id", "daypart").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reordered") > 0).alias("reordered_lines"))
    named = per_cell.join(departments.select("department_id", "department"), "department_id", "left")
    return (named.select("department_id", F.coalesce("department", F.lit("Unknown")).alias("department"),
                         "daypart", "lines", "reordered_lines",
                         (F.col("reordered_lines") / F.col("lines")).alias("reorder_rate"))
            .orderBy(F.col("department_id").asc_nulls_last(), "daypart"))


def basket_band() -> F.Column:
    size = F.col("basket_size")
    expr = None
    for bound, label in BASKET_BANDS:
        expr = F.when(size <= bound, F.lit(label)) if expr is None else expr.when(size <= bound, F.lit(label))
    return expr.otherwise(F.lit(LAST_BAND))


def basket_size_distribution(fact_orders: DataFrame) -> DataFrame:
    """Orders per split and basket-size band, with the band's share of the split's orders."""
    per_band = (fact_orders.withColumn("size_band", basket_band())
                .groupBy("eval_set", "size_band").agg(F.count(F.lit(1)).alias("orders")))
    split_total = F.sum("orders").over(Window.partitionBy("eval_set"))
    band_order = F.array_position(F.array(*[F.lit(b) for _, b in BASKET_BANDS], F.lit(LAST_BAND)),
                                  F.col("size_band"))
    return (per_band.select("eval_set", "size_band", "orders",
                            (F.col("orders") / split_total).alias("share_of_split"))
            .orderBy(F.col("eval_set").asc_nulls_last(), band_order))


def repeat_purchase_gap(fact_items: DataFrame) -> DataFrame:
    """Per product: repeat purchases and the order-number gaps between them.

    A repeat purchase is a later order of the same user holding the product
    again; its gap is the difference of the two order numbers.  The exact
    median (the lower middle value) is read from a frequency table of gap
    values per product, so a popular product never gathers all its gaps in
    one task.  Orders without an order number are left out.
    """
    buys = (fact_items.filter(F.col("order_number").isNotNull())
            .select("user_id", "product_id", "order_id", "order_number").distinct())
    w = Window.partitionBy("user_id", "product_id").orderBy("order_number", "order_id")
    gaps = (buys.withColumn("_gap", F.col("order_number") - F.lag("order_number").over(w))
            .filter(F.col("_gap").isNotNull()))
    freq = gaps.groupBy("product_id", "_gap").agg(F.count(F.lit(1)).alias("_n"))
    cum = Window.partitionBy("product_id").orderBy("_gap").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("product_id")
    ranked = (freq.withColumn("_cum", F.sum("_n").over(cum))
              .withColumn("_total", F.sum("_n").over(total)))
    median = (ranked.filter(F.col("_cum") >= F.ceil(F.col("_total") / 2))
              .groupBy("product_id").agg(F.min("_gap").alias("median_gap")))
    stats = freq.groupBy("product_id").agg(
        F.sum("_n").alias("repeat_purchases"),
        (F.sum(F.col("_gap") * F.col("_n")) / F.sum("_n")).alias("mean_gap"),
        F.min("_gap").alias("min_gap"), F.max("_gap").alias("max_gap"))
    return stats.join(median, "product_id", "inner").select(
        "product_id", "repeat_purchases", "mean_gap", F.col("median_gap").cast("int"),
        F.col("min_gap").cast("int"), F.col("max_gap").cast("int"))


def department_affinity(fact_items: DataFrame, departments: DataFrame) -> DataFrame:
    """Support, confidence and lift between departments bought in the same order.

    Each order's distinct known departments form a basket (orders touching
    at least two departments count); the one-to-one rule metrics of the
    product rules are computed on those baskets without thresholds, both
    directions, with department names attached ('Unknown' when missing).
    """
    dept_lines = (fact_items.filter(F.col("department_id").isNotNull())
                  .select("order_id", F.col("department_id").alias("product_id")))
    rules = association_rules(build_baskets(dept_lines), 0.0, 0.0, 1)
    names = departments.select("department_id", "department")
    a = names.select(F.col("department_id").alias("antecedent_department_id"),
                     F.col("department").alias("antecedent_department"))
    b = names.select(F.col("department_id").alias("consequent_department_id"),
                     F.col("department").alias("consequent_department"))
    out = rules.select(F.col("antecedent_product_id").alias("antecedent_department_id"),
                       F.col("consequent_product_id").alias("consequent_department_id"),
                       F.col("pair_order_count").alias("orders_with_both"),
                       "support", "confidence", "lift")
    return (out.join(a, "antecedent_department_id", "left").join(b, "consequent_department_id", "left")
            .select("antecedent_department_id",
                    F.coalesce("antecedent_department", F.lit("Unknown")).alias("antecedent_department"),
                    "consequent_department_id",
                    F.coalesce("consequent_department", F.lit("Unknown")).alias("consequent_department"),
                    "orders_with_both", "support", "confidence", "lift")
            .orderBy(F.col("lift").desc(), "antecedent_department_id", "consequent_department_id"))
