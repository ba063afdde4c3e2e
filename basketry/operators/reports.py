"""Dashboard report views over the stored marts.

Every top-k breaks ties on ids (or names) so its rows are reproducible.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.common import broadcast_if_small, count_rows, day_name, top_k, union_all
from basketry.operators.baskets import rule_order


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each named table, in one job, sorted by name."""
    return union_all([count_rows(df, name) for name, df in sorted(tables.items())]).orderBy("table_name")


def kpi_summary(fact_orders: DataFrame, fact_items: DataFrame, rules: DataFrame,
                stream_check: DataFrame) -> DataFrame:
    """One headline row of four counts; each count is a scalar subquery run once."""
    def count(df: DataFrame):
        return df.agg(F.count(F.lit(1))).scalar()
    return fact_orders.agg(F.count(F.lit(1)).alias("total_orders")).select(
        "total_orders", count(fact_items).alias("total_items"),
        count(rules).alias("recommendation_rules"),
        count(stream_check).alias("validated_stream_groups"))


def orders_by_day(rollup: DataFrame) -> DataFrame:
    """Weekday subtotal rows of the slot rollup with the short day name."""
    return (rollup.filter(F.col("grouping_level") == 1)
            .select(day_name("order_dow").alias("order_day"), "order_dow", "order_count",
                    "avg_basket_size")
            .orderBy(F.col("order_dow").asc_nulls_last()))


def _department_name(col: str = "department") -> F.Column:
    return F.coalesce(F.col(col), F.lit("Unknown"))


def department_totals(cube: DataFrame, departments: DataFrame, k: int = 10) -> DataFrame:
    """Top k department subtotals by items; a missing name is 'Unknown'."""
    subtotals = cube.filter(F.col("grouping_level") == 1).select(
        "department_id", "total_items", "distinct_orders")
    ranked = top_k(subtotals, [F.col("total_items").desc(), F.col("department_id").asc_nulls_last()], k)
    named = ranked.join(departments.select("department_id", "department"), "department_id", "left")
    return (named.select("rank", "department_id", _department_name().alias("department"),
                         "total_items", "distinct_orders").orderBy("rank"))


def hourly_order_pattern(rollup: DataFrame) -> DataFrame:
    """Weekday-hour detail rows with the day name, ordered by weekday then hour."""
    return (rollup.filter(F.col("grouping_level") == 0)
            .select(day_name("order_dow").alias("order_day"), "order_dow", "order_hour_of_day",
                    "order_count", "avg_basket_size")
            .orderBy(F.col("order_dow").asc_nulls_last(), F.col("order_hour_of_day").asc_nulls_last()))


def avg_basket_by_hour(fact_orders: DataFrame) -> DataFrame:
    """Order count and mean basket size per hour of day."""
    return (fact_orders.groupBy("order_hour_of_day")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.avg(F.col("basket_size").cast("double")).alias("avg_basket_size"))
            .orderBy(F.col("order_hour_of_day").asc_nulls_last()))


def daypart_basket_top_departments(baskets: DataFrame, departments: DataFrame,
                                   k: int = 8) -> DataFrame:
    """Every daypart cell of the k departments with the most summed orders_seen."""
    totals = (baskets.filter(F.col("department_id").isNotNull())
              .groupBy("department_id").agg(F.sum("orders_seen").alias("_seen")))
    keep = top_k(totals, [F.col("_seen").desc(), F.col("department_id").asc()], k,
                 rank_col=None).select("department_id")
    cells = baskets.join(keep, "department_id", "left_semi")
    named = cells.join(departments.select("department_id", "department"), "department_id", "left")
    return (named.select(_department_name().alias("department"), "department_id", "daypart",
                         "orders_seen", "avg_basket_size")
            .orderBy("department_id", "daypart"))


def top_products(fact_items: DataFrame, products: DataFrame, k: int = 15) -> DataFrame:
    """Top k product names by lines then distinct orders; namesakes merge.

    Orders are told apart only for the names whose lines reach those of the k-th, so other lines are just counted.
    """
    names = products.select("product_id", "product_name")
    named = (fact_items.select("order_id", "product_id")
             .join(broadcast_if_small(names), "product_id", "left").select("order_id", "product_name"))
    counted = named.groupBy("product_name").agg(F.count(F.lit(1)).alias("items_seen"))
    least = top_k(counted, [F.col("items_seen").desc()], k, rank_col=None).agg(F.min("items_seen")).scalar()
    leading = broadcast_if_small(counted.filter(F.col("items_seen") >= least).withColumnRenamed("product_name", "_name"))
    per_name = (named.join(leading, F.col("product_name").eqNullSafe(F.col("_name")))
                .groupBy("product_name", "items_seen").agg(F.countDistinct("order_id").alias("distinct_orders")))
    order = [F.col("items_seen").desc(), F.col("distinct_orders").desc(),
             F.col("product_name").asc_nulls_last()]
    return top_k(per_name, order, k).select("rank", "product_name", "items_seen", "distinct_orders")


def _named_rules(rules: DataFrame, products: DataFrame) -> DataFrame:
    a = products.select(F.col("product_id").alias("antecedent_product_id"),
                        F.col("product_name").alias("antecedent_product_name"))
    b = products.select(F.col("product_id").alias("consequent_product_id"),
                        F.col("product_name").alias("consequent_product_name"))
    return (rules.join(a, "antecedent_product_id", "left")
            .join(b, "consequent_product_id", "left"))


def top_rules(rules: DataFrame, products: DataFrame, k: int = 15) -> DataFrame:
    """Top k rules with both product names."""
    ranked = top_k(rules, rule_order(), k)
    return (_named_rules(ranked, products)
            .select("rank", "antecedent_product_id", "consequent_product_id",
                    "antecedent_product_name", "consequent_product_name", "pair_order_count",
                    "support", "confidence", "lift")
            .orderBy("rank"))


def available_seed_products(rules: DataFrame, products: DataFrame, k: int = 50) -> DataFrame:
    """Antecedent names with their rule counts, most rules first, then name."""
    per_name = (_named_rules(rules, products)
                .groupBy(F.col("antecedent_product_name").alias("seed_product_name"))
                .agg(F.count(F.lit(1)).alias("available_rule_count")))
    order = [F.col("available_rule_count").desc(), F.col("seed_product_name").asc_nulls_last()]
    return top_k(per_name, order, k, rank_col=None)


def seed_recommendations(rules: DataFrame, products: DataFrame, seed_product_name: str | None = None,
                         k: int = 10) -> DataFrame:
    """Rules whose antecedent name equals the seed name exactly, strongest first.

    Without a name, the first row of :func:`available_seed_products` is used.
    """
    named = _named_rules(rules, products)
    if seed_product_name is None:
        seed = available_seed_products(rules, products, 1).select(
            F.col("seed_product_name").alias("_seed"))
        matched = named.join(seed, named.antecedent_product_name == seed._seed, "inner").drop("_seed")
    else:
        matched = named.filter(F.col("antecedent_product_name") == F.lit(seed_product_name))
    ranked = top_k(matched, rule_order(), k)
    return ranked.select("rank", F.col("antecedent_product_name").alias("seed_product_name"),
                         F.col("consequent_product_name").alias("recommended_product_name"),
                         "consequent_product_id", "pair_order_count", "support", "confidence",
                         "lift").orderBy("rank")


# Segment naming thresholds: loyal needs both order count and reorder rate.
LOYAL_ORDERS = 20
LOYAL_RATE = 0.55
LARGE_BASKET = 14

# Business names of the three segment kinds.
SEGMENT_LOYAL = "Frequent loyal shoppers"
SEGMENT_LARGE = "Large-basket stock-up shoppers"
SEGMENT_LIGHT = "Light occasional shoppers"


def segment_name(loyal_orders: float = LOYAL_ORDERS, loyal_rate: float = LOYAL_RATE,
                 large_basket: float = LARGE_BASKET) -> F.Column:
    return (F.when((F.col("avg_total_orders") >= loyal_orders)
                   & (F.col("avg_reordered_item_rate") >= loyal_rate), F.lit(SEGMENT_LOYAL))
            .when(F.col("avg_basket_size") >= large_basket, F.lit(SEGMENT_LARGE))
            .otherwise(F.lit(SEGMENT_LIGHT)))


def named_cluster_profiles(profiles: DataFrame, loyal_orders: float = LOYAL_ORDERS,
                           loyal_rate: float = LOYAL_RATE,
                           large_basket: float = LARGE_BASKET) -> DataFrame:
    """Profiles with a business name, first matching rule winning; most orders first."""
    return (profiles.select("cluster_id",
                            segment_name(loyal_orders, loyal_rate, large_basket).alias("segment_name"),
                            "users_in_cluster", "avg_total_orders", "avg_basket_size",
                            "avg_reordered_item_rate", "avg_days_since_prior_order")
            .orderBy(F.col("avg_total_orders").desc(), F.col("cluster_id").asc()))


def segment_sizes(named_profiles: DataFrame) -> DataFrame:
    """Users per segment with its name, largest first."""
    return (named_profiles.select("cluster_id", "segment_name", "users_in_cluster")
            .orderBy(F.col("users_in_cluster").desc(), F.col("cluster_id").asc()))


def cluster_k_scores(scores: DataFrame) -> DataFrame:
    return scores.select("cluster_k", "silhouette_score").orderBy("cluster_k")


def _all_passed() -> F.Column:
    return F.coalesce(F.col("count_matches") & F.col("avg_basket_matches")
                      & F.col("reordered_matches"), F.lit(False))


def stream_health(stream_check: DataFrame) -> DataFrame:
    """Checked, matched and mismatched slots; a NULL flag is a mismatch."""
    return stream_check.agg(
        F.count(F.lit(1)).alias("checked_groups"),
        F.count_if(_all_passed()).alias("matched_groups"),
        F.count_if(~_all_passed()).alias("mismatch_groups"))


def stream_validation_detail(stream_check: DataFrame) -> DataFrame:
    """Both sides' measures per slot with one overall pass flag."""
    return (stream_check.select(
        "order_dow", "order_hour_of_day", "batch_order_count", "stream_order_count",
        "batch_avg_basket_size", "stream_avg_basket_size", "batch_reordered_items",
        "stream_reordered_items", _all_passed().alias("all_checks_passed"))
        .orderBy(F.col("order_dow").asc_nulls_last(), F.col("order_hour_of_day").asc_nulls_last()))


def olap_validation_summary(cube_check: DataFrame) -> DataFrame:
    """Checked and matched cube cells and the largest item gap."""
    gap = F.abs(F.col("total_items") - F.col("manual_total_items"))
    return cube_check.agg(
        F.count(F.lit(1)).alias("checked_groups"),
        F.count_if(F.coalesce(F.col("matches"), F.lit(False))).alias("matched_groups"),
        F.count_if(~F.coalesce(F.col("matches"), F.lit(False))).alias("mismatched_groups"),
        F.max(gap).cast("bigint").alias("max_item_gap"))


def optimize_comparison(summary: DataFrame) -> DataFrame:
    """Timing summary with a verdict on whether the layout rewrite helped."""
    verdict = (F.when(F.col("seconds_saved") >= 0, F.lit("faster_or_equal"))
               .otherwise(F.lit("slower_on_sample")))
    return (summary.select("query_name", "before_optimize", "after_optimize", "seconds_saved",
                           "speedup_ratio", verdict.alias("performance_outcome"))
            .orderBy("query_name"))


def optimize_raw_timings(timings: DataFrame) -> DataFrame:
    """Raw timings by query, then before, after and other stages, then time of measurement."""
    stage_rank = (F.when(F.col("run_stage") == "before_optimize", F.lit(1))
                  .when(F.col("run_stage") == "after_optimize", F.lit(2)).otherwise(F.lit(3)))
    return (timings.orderBy(F.col("query_name"), stage_rank, F.col("measured_at"))
            .select("query_name", "run_stage", "seconds"))


def exploratory_metrics(classifier: DataFrame, regression: DataFrame) -> DataFrame:
    """Both metric tables stacked with their group and group order."""
    c = classifier.select(F.lit("classifier").alias("metric_group"), "metric_name", "metric_value",
                          F.lit(1).alias("metric_group_order"))
    r = regression.select(F.lit("regression").alias("metric_group"), "metric_name", "metric_value",
                          F.lit(2).alias("metric_group_order"))
    return c.unionByName(r).orderBy("metric_group_order", "metric_name")


def ranked_feature_importance(importance: DataFrame) -> DataFrame:
    return (importance.select("feature_name", "importance")
            .orderBy(F.col("importance").desc(), F.col("feature_name").asc()))
