"""OLAP summaries: the demand cube, the slot rollup and daypart-department baskets.

Subtotal rows are told apart from real NULL keys by ``grouping_id``, carried
as ``grouping_level`` (0 both keys, 1 first key only, 2 second key only,
3 grand total).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.common import broadcast_if_small, null_safe_full_join


def demand_cube(fact_items: DataFrame, dims=("department_id", "order_dow")) -> DataFrame:
    """Item total and exact distinct orders for all four grouping sets of two keys.

    Within an order, the first row of each key is marked, so that adding up the marks counts distinct
    orders and no line is copied per grouping set. Lines that are already dealt out by order are not shuffled.
    """
    a, b = dims
    cells = fact_items.groupBy("order_id", a, b).agg(F.sum(F.col("item_qty").cast("bigint")).alias("qty"))
    by_a, by_b = (Window.partitionBy("order_id").orderBy(*keys) for keys in ((a, b), (b, a)))
    known = F.col("order_id").isNotNull()
    first = lambda w, key: (known & ((F.row_number().over(w) == 1) | ~F.col(key).eqNullSafe(F.lag(key).over(w)))).cast("bigint")
    marked = cells.select(F.col(a).alias("_a"), F.col(b).alias("_b"), "qty", known.cast("bigint").alias("cell"), first(by_a, a).alias("of_a"),
                          first(by_b, b).alias("of_b"), (known & (F.row_number().over(by_a) == 1)).cast("bigint").alias("order"))
    level = F.col("grouping_level")
    return (marked.cube("_a", "_b")
            .agg(F.grouping_id().cast("int").alias("grouping_level"), F.sum("qty").alias("total_items"),
                 *[F.sum(c).alias(c) for c in ("cell", "of_a", "of_b", "order")])
            .select(F.col("_a").alias(a), F.col("_b").alias(b), "grouping_level", "total_items",
                    F.when(level == 0, F.col("cell")).when(level == 1, F.col("of_a")).when(level == 2, F.col("of_b"))
                    .otherwise(F.col("order")).alias("distinct_orders")))


def approx_demand_cube(fact_items: DataFrame, dims=("department_id", "order_dow"),
                       lg_config_k: int = 14) -> DataFrame:
    """The demand cube with distinct orders estimated by mergeable HLL sketches.

    Lines are folded once into one sketch per two-key cell (a map-side
    partial aggregate, no shuffle of distinct order ids); the subtotals and
    the grand total merge those few cell sketches.  Small cells stay in the
    sketch's exact list mode; large ones carry about 0.8% standard error at
    ``lg_config_k`` 14.  An estimate never exceeds the cell's item total.
    """
    a, b = dims
    cells = fact_items.groupBy(a, b).agg(
        F.sum(F.col("item_qty").cast("bigint")).alias("total_items"),
        F.hll_sketch_agg(F.col("order_id"), lg_config_k).alias("_sketch"))
    merged = cells.cube(a, b).agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.sum("total_items").cast("bigint").alias("total_items"),
        F.hll_union_agg("_sketch", True).alias("_sketch"))
    return merged.select(
        a, b, "grouping_level", "total_items",
        F.least(F.hll_sketch_estimate("_sketch"), F.col("total_items")).cast("bigint")
        .alias("approx_distinct_orders"))


def slot_rollup(fact_orders: DataFrame, dims=("order_dow", "order_hour_of_day")) -> DataFrame:
    """Order count and mean basket size per slot, per weekday and overall."""
    a, b = dims
    return (fact_orders.rollup(a, b)
            .agg(F.grouping_id().cast("int").alias("grouping_level"),
                 F.count(F.lit(1)).alias("order_count"),
                 F.avg(F.col("basket_size").cast("double")).alias("avg_basket_size"))
            .select(a, b, "grouping_level", "order_count", "avg_basket_size"))


def daypart_department_baskets(fact_items: DataFrame, fact_orders: DataFrame,
                               slots: DataFrame) -> DataFrame:
    """Per daypart and department: distinct orders and the line-weighted mean basket size.

    Each line takes its order's basket size, so an order with five lines in a
    department counts five times.  Lines with a NULL weekday or hour match no
    slot.  The slots are broadcast after a check of their size, so the lines keep
    their partitioning by order.
    """
    lines = fact_items.select("order_id", "order_dow", "order_hour_of_day", "department_id")
    sizes = fact_orders.select("order_id", "basket_size")
    slot = slots.select("order_dow", "order_hour_of_day", "daypart")
    joined = (lines.join(sizes, "order_id", "inner")
              .join(broadcast_if_small(slot), ["order_dow", "order_hour_of_day"], "inner"))
    return joined.groupBy("daypart", "department_id").agg(
        F.countDistinct("order_id").alias("orders_seen"),
        F.avg(F.col("basket_size").cast("double")).alias("avg_basket_size"))


def validate_cube(cube: DataFrame, fact_items: DataFrame,
                  dims=("department_id", "order_dow")) -> DataFrame:
    """Compare the cube's two-key cells with a direct item sum; keys match null-safely."""
    a, b = dims
    cells = cube.filter(F.col("grouping_level") == 0).select(a, b, "total_items", "distinct_orders")
    manual = fact_items.groupBy(a, b).agg(
        F.sum(F.col("item_qty").cast("bigint")).alias("manual_total_items"))
    joined = null_safe_full_join(cells, manual, [a, b])
    return joined.select(
        a, b, "total_items", "distinct_orders", "manual_total_items",
        F.coalesce(F.col("total_items") == F.col("manual_total_items"), F.lit(False))
        .alias("matches"))
