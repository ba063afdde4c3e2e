"""Reviews and action lists: feature summary, metric and importance reviews, and
prescriptive views for merchandisers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.common import day_name, top_k
from basketry.operators.reports import SEGMENT_LARGE, SEGMENT_LOYAL


def feature_summary(users: DataFrame) -> DataFrame:
    """Five ``summary_item, value`` rows: distinct users and four feature means (NULL as 0)."""
    one = users.agg(
        F.countDistinct("user_id").cast("double").alias("users_profiled"),
        F.avg(F.col("total_orders").cast("double")).alias("avg_total_orders"),
        F.avg("avg_basket_size").alias("avg_basket_size"),
        F.avg("avg_reordered_item_rate").alias("avg_reordered_item_rate"),
        F.avg(F.col("active_days").cast("double")).alias("avg_active_days"))
    long = one.unpivot([], one.columns, "summary_item", "value")
    return long.select("summary_item", F.coalesce(F.col("value"), F.lit(0.0)).alias("value"))


def metric_review(classifier: DataFrame, regression: DataFrame, glossary: DataFrame) -> DataFrame:
    """Metrics of both lanes with the glossary meaning matched on name and lane."""
    metrics = (classifier.select("metric_name", F.lit("classifier").alias("analysis_lane"),
                                 "metric_value")
               .unionByName(regression.select("metric_name", F.lit("regression").alias("analysis_lane"),
                                              "metric_value")))
    terms = glossary.select(F.col("term").alias("metric_name"), F.col("lane").alias("analysis_lane"),
                            F.col("meaning").alias("interpretation"))
    return (metrics.join(terms, ["metric_name", "analysis_lane"], "left")
            .select("metric_name", "analysis_lane", "metric_value", "interpretation")
            .orderBy("analysis_lane", "metric_name"))


def importance_review(importance: DataFrame, glossary: DataFrame) -> DataFrame:
    """Feature importances with the meaning and use of the matching feature term."""
    terms = (glossary.filter(F.col("lane") == "feature")
             .select(F.col("term").alias("feature_name"), "meaning", "usage"))
    return (importance.select("feature_name", "importance")
            .join(terms, "feature_name", "left")
            .select("feature_name", "importance", "meaning", "usage")
            .orderBy(F.col("importance").desc(), F.col("feature_name").asc()))


# Marketing playbook: action and reason per segment name.
ACTION_LOYAL = "Prioritize replenishment reminders and loyalty bundles."
REASON_LOYAL = "High order frequency and strong reorder behavior suggest repeat-need items."
ACTION_LARGE = "Promote family-size bundles and pantry stock-up offers."
REASON_LARGE = "Large baskets suggest bulk or planned shopping missions."
ACTION_LIGHT = "Use lightweight reactivation prompts and simpler starter bundles."
REASON_LIGHT = "Lower activity suggests gentle prompts are safer than aggressive cross-sell tactics."


def segment_actions(named_profiles: DataFrame) -> DataFrame:
    """Each segment's name with a recommended action and why it fits, largest first."""
    name = F.col("segment_name")
    action = (F.when(name == SEGMENT_LOYAL, F.lit(ACTION_LOYAL))
              .when(name == SEGMENT_LARGE, F.lit(ACTION_LARGE)).otherwise(F.lit(ACTION_LIGHT)))
    reason = (F.when(name == SEGMENT_LOYAL, F.lit(REASON_LOYAL))
              .when(name == SEGMENT_LARGE, F.lit(REASON_LARGE)).otherwise(F.lit(REASON_LIGHT)))
    return (named_profiles.select("cluster_id", "segment_name", "users_in_cluster",
                                  action.alias("recommended_action"), reason.alias("why_it_fits"))
            .orderBy(F.col("users_in_cluster").desc(), F.col("cluster_id").asc()))


def daypart_opportunities(baskets: DataFrame, departments: DataFrame, k: int = 12) -> DataFrame:
    """Top k daypart-department cells by orders then basket size, with a sentence each."""
    order = [F.col("orders_seen").desc(), F.col("avg_basket_size").desc(),
             F.col("department_id").asc_nulls_last(), F.col("daypart").asc()]
    ranked = top_k(baskets, order, k, rank_col="_rank")
    named = ranked.join(departments.select("department_id", "department"), "department_id", "left")
    sentence = F.concat(F.lit("Feature "), F.coalesce(F.col("department"), F.lit("this department")),
                        F.lit(" during "), F.col("daypart"),
                        F.lit(" because it combines volume with stronger basket size."))
    return (named.orderBy("_rank")
            .select("daypart", "department_id", "department", "orders_seen", "avg_basket_size",
                    sentence.alias("recommended_action")))


def peak_order_windows(rollup: DataFrame, k: int = 10) -> DataFrame:
    """Top k weekday-hour slots by orders then basket size, with a staffing sentence."""
    slots = rollup.filter((F.col("grouping_level") == 0) & F.col("order_dow").isNotNull()
                          & F.col("order_hour_of_day").isNotNull())
    order = [F.col("order_count").desc(), F.col("avg_basket_size").desc(),
             F.col("order_dow").asc(), F.col("order_hour_of_day").asc()]
    ranked = top_k(slots, order, k, rank_col="_rank").withColumn("order_day", day_name("order_dow"))
    sentence = F.concat(F.lit("Prioritize staffing and featured placements on "), F.col("order_day"),
                        F.lit(" around hour "), F.format_string("%02d", F.col("order_hour_of_day")),
                        F.lit("."))
    return (ranked.orderBy("_rank")
            .select("order_day", "order_dow", "order_hour_of_day", "order_count", "avg_basket_size",
                    sentence.alias("recommended_action")))
