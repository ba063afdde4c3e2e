"""Lazily built frames of every layer over one folder of raw inputs.

Nothing here writes or runs an action: each property is a lazy DataFrame
whose plan starts at the raw Parquet scans, so Catalyst prunes columns and
pushes filters through the whole chain.  Stage jobs in ``plans.stages``
store the same layers and read them back instead.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import cleaning, warehouse
from basketry.sources.raw import read_raw


class Layers:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    # -- silver -------------------------------------------------------------------
    @cached_property
    def clean_orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw("shop_orders"))

    @cached_property
    def enriched_products(self) -> DataFrame:
        return cleaning.enrich_products(self.raw("products"), self.raw("aisles"),
                                        self.raw("departments"))

    @cached_property
    def order_lines(self) -> DataFrame:
        return cleaning.union_order_lines(self.raw("order_products_prior"),
                                          self.raw("order_products_train"))

    @cached_property
    def enriched_lines(self) -> DataFrame:
        return cleaning.enrich_order_lines(self.order_lines, self.clean_orders,
                                           self.enriched_products)

    @cached_property
    def order_history(self) -> DataFrame:
        return cleaning.order_history(self.enriched_lines)

    @cached_property
    def user_history(self) -> DataFrame:
        return cleaning.user_history(self.clean_orders, self.order_history)

    # -- gold ---------------------------------------------------------------------
    @cached_property
    def dim_product(self) -> DataFrame:
        return warehouse.dim_product(self.enriched_products)

    @cached_property
    def dim_department(self) -> DataFrame:
        return warehouse.dim_department(self.enriched_products)

    @cached_property
    def dim_aisle(self) -> DataFrame:
        return warehouse.dim_aisle(self.enriched_products)

    @cached_property
    def dim_order_slot(self) -> DataFrame:
        return warehouse.dim_order_slot(self.clean_orders)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return warehouse.fact_order_items(self.enriched_lines)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return warehouse.fact_orders(self.fact_order_items)

    @cached_property
    def user_order_features(self) -> DataFrame:
        return warehouse.user_order_features(self.fact_orders)

    @cached_property
    def user_feature_mart(self) -> DataFrame:
        return warehouse.user_feature_mart(self.user_order_features,
                                           warehouse.dim_user(self.user_history))
