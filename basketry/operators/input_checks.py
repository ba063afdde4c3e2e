"""Checks of the raw inputs: missing, repeated and dangling keys and impossible values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.common import broadcast_if_small, count_rows, union_all

LINE_CHECKS = ("repeated_key", "unknown_order", "unknown_product", "bad_flag")
# Checks of each raw input, in report order.
CHECKS = {
    "shop_orders": ("null_key", "repeated_key", "bad_slot"),
    "order_products_prior": LINE_CHECKS,
    "order_products_train": LINE_CHECKS,
    "products": ("repeated_key", "unknown_aisle", "unknown_department"),
    "aisles": ("repeated_key",),
    "departments": ("repeated_key",),
}


def _mark_unknown(rows: DataFrame, key: str, known: DataFrame, mark: str) -> DataFrame:
    """Add ``mark``: whether ``key`` is NULL or missing from ``known``."""
    ids = broadcast_if_small(known.select(F.col(key)).filter(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True)))
    return rows.join(ids, key, "left").withColumn(mark, F.col("_known").isNull()).drop("_known")


def _mark_repeated(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``repeated_key``: whether the key, if not NULL, stands on more than one row."""
    twice = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return rows.join(twice, keys, "left").withColumn("repeated_key", F.col("_n").isNotNull()).drop("_n")


def _outside(column: str, most: int) -> Column:
    return F.coalesce(~F.col(column).between(0, most), F.lit(False))


def failing_rows(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Every failing row of the raw inputs, once per check it fails.

    Columns: table_name, check_name and ``row``, the row as JSON with its NULL values, so rows
    of all inputs fit one table and can be parsed back with the input's schema.
    """
    def checked(name: str) -> DataFrame:
        rows = inputs[name]
        columns, key = rows.columns, rows.columns[0]
        if name == "shop_orders":
            rows = (rows.withColumn("null_key", F.col("order_id").isNull() | F.col("user_id").isNull())
                    .withColumn("bad_slot", _outside("order_dow", 6) | _outside("order_hour_of_day", 23)))
        elif name.startswith("order_products_"):
            rows = _mark_unknown(rows, "order_id", inputs["shop_orders"], "unknown_order")
            rows = _mark_unknown(rows, "product_id", inputs["products"], "unknown_product")
            rows = rows.withColumn("bad_flag", _outside("reordered", 1))
        elif name == "products":
            rows = _mark_unknown(rows, "aisle_id", inputs["aisles"], "unknown_aisle")
            rows = _mark_unknown(rows, "department_id", inputs["departments"], "unknown_department")
        rows = _mark_repeated(rows, ["order_id", "product_id"] if name.startswith("order_products_") else [key])
        failed = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in CHECKS[name]]))
        return (rows.withColumn("_failed", failed).filter(F.size("_failed") > 0)
                .select(F.lit(name).alias("table_name"), F.explode("_failed").alias("check_name"),
                        F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row")))

    return union_all([checked(name) for name in CHECKS])


def report_data_quality(inputs: Mapping[str, DataFrame], failing: DataFrame) -> DataFrame:
    """Rows checked and failed per input and check, also where nothing failed."""
    checked = union_all([
        count_rows(inputs[name], name, count_col="checked_rows")
        .select("table_name", F.explode(F.array(*map(F.lit, checks))).alias("check_name"), "checked_rows")
        for name, checks in CHECKS.items()])
    failed = failing.groupBy("table_name", "check_name").agg(F.count(F.lit(1)).alias("failed_rows"))
    return checked.join(failed, ["table_name", "check_name"], "left").na.fill(0, ["failed_rows"])


def profile_columns(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Per input and column: rows, NULLs, different values and how many rows hold the commonest one.

    Values are compared as they are stored. All columns of an input are counted in one pass, combined
    before the shuffle, so a value that most rows share is a few rows by then. An input without rows has its columns, too.
    """
    def profile(name: str, rows: DataFrame) -> DataFrame:
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in rows.columns]))
        counts = rows.select(cells.alias("cell")).select("cell.*").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        held = F.when(F.col("value").isNotNull(), F.col("n"))
        found = counts.groupBy("column_name").agg(
            F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
            F.count("value").alias("distinct_count"), F.max(held).alias("top_value_count"))
        columns = rows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, rows.columns))).alias("column_name"))
        return columns.join(found, "column_name", "left").na.fill(0).select(F.lit(name).alias("table_name"), *found.columns)

    return union_all([profile(name, rows) for name, rows in inputs.items()])
