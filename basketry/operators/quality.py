"""Data-quality checks and release gates.

Layer checks are reported, never enforced; the release gates return a
verdict that the caller acts on.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _check_rows(one_row: DataFrame) -> DataFrame:
    cols = one_row.columns
    wide = one_row.select(*[F.col(c).cast("bigint").alias(c) for c in cols])
    return wide.unpivot([], cols, "check_name", "value")


def _count(df: DataFrame):
    """Row count of ``df`` as a scalar column (a subquery run once)."""
    return df.agg(F.count(F.lit(1))).scalar()


def silver_checks(orders: DataFrame, items: DataFrame, products: DataFrame,
                  users: DataFrame) -> DataFrame:
    """Row counts of the four silver tables and lines with a NULL order, user or product id."""
    null_key = (F.col("order_id").isNull() | F.col("user_id").isNull()
                | F.col("product_id").isNull())
    one = items.agg(F.count(F.lit(1)).alias("silver_order_items"),
                    F.count_if(null_key).alias("silver_order_items_null_keys"))
    return _check_rows(one.select(_count(orders).alias("silver_orders"), "silver_order_items",
                              _count(products).alias("silver_products_enriched"),
                              _count(users).alias("silver_user_history"),
                              "silver_order_items_null_keys"))


def gold_checks(fact_items: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Both fact counts, lines with a NULL key and lines whose flag is neither 0 nor 1."""
    null_key = (F.col("order_id").isNull() | F.col("user_id").isNull()
                | F.col("product_id").isNull() | F.col("department_id").isNull())
    bad_flag = ~F.coalesce(F.col("reordered").isin(0, 1), F.lit(False))
    one = fact_items.agg(F.count(F.lit(1)).alias("fact_order_items"),
                         F.count_if(null_key).alias("fact_order_items_null_keys"),
                         F.count_if(bad_flag).alias("fact_order_items_bad_reordered"))
    return _check_rows(one.select("fact_order_items", _count(fact_orders).alias("fact_orders"),
                              "fact_order_items_null_keys", "fact_order_items_bad_reordered"))


def _row_count(spark: SparkSession, name: str) -> int | None:
    """Rows of a catalog table, or None if it cannot be read."""
    try:
        return spark.table(name).count()
    except (PySparkException, Py4JJavaError):
        return None


def report_table_audit(spark: SparkSession, required: Sequence[str]) -> DataFrame:
    """Per required table: present in the current catalog and schema, rows, and ``ok``.

    Tables are counted one by one, so one that exists but cannot be read gets a
    NULL count and leaves the others' counts alone.
    """
    rows = []
    for name in required:
        present = spark.catalog.tableExists(name)
        count = _row_count(spark, name) if present else None
        rows.append((name, present, count, bool(count)))
    return spark.createDataFrame(rows, "table_name string, present boolean, row_count bigint, ok boolean")


def rule_summary(rules: DataFrame) -> DataFrame:
    """Rule count and the largest lift and confidence, rounded half up to 4 places."""
    return rules.agg(F.count(F.lit(1)).alias("rule_count"),
                     F.round(F.max("lift"), 4).alias("max_lift"),
                     F.round(F.max("confidence"), 4).alias("max_confidence"))


def validation_gate(stream_check: DataFrame, cube_check: DataFrame) -> DataFrame:
    """Two verdict rows, one per validation: no mismatched group and no item gap."""
    all_ok = F.coalesce(F.col("count_matches") & F.col("avg_basket_matches")
                        & F.col("reordered_matches"), F.lit(False))
    stream = stream_check.agg(
        F.count(F.lit(1)).alias("checked_groups"),
        F.count_if(~all_ok).alias("mismatched_groups")).select(
        F.lit("stream_validation").alias("check_name"), "checked_groups", "mismatched_groups",
        F.lit(None).cast("bigint").alias("max_item_gap"),
        (F.col("mismatched_groups") == 0).alias("passed"))
    gap = F.abs(F.col("total_items") - F.col("manual_total_items"))
    cube = cube_check.agg(
        F.count(F.lit(1)).alias("checked_groups"),
        F.count_if(~F.coalesce(F.col("matches"), F.lit(False))).alias("mismatched_groups"),
        F.max(gap).cast("bigint").alias("max_item_gap")).select(
        F.lit("olap_validation").alias("check_name"), "checked_groups", "mismatched_groups",
        "max_item_gap",
        ((F.col("mismatched_groups") == 0) & F.coalesce(F.col("max_item_gap") == 0, F.lit(True)))
        .alias("passed"))
    return stream.unionByName(cube)
