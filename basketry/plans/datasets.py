"""Several datasets in shared tables, each in a slice of its own.

A shared table is the sum of its datasets' slices. Loading a dataset writes new versions of its own
slices only, so it can be loaded again, changed or not, without touching another one's files.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators import actions, baskets, olap, reports, segments
from basketry.plans.layers import Layers
from basketry.plans.stages import Params
from basketry.sources.store import TableStore

_LOAD = "status string, started_at timestamp, ended_at timestamp, error string"


def _slice(table: str, dataset: str) -> str:
    return f"{table}--{dataset}"


class SharedTables:
    """Tables that hold rows of several datasets, told apart by ``dataset_id``."""

    def __init__(self, store: TableStore):
        self.store = store

    def replace(self, table: str, dataset: str, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the dataset's whole share of a table; readers switch to them at once."""
        if not re.fullmatch(r"[A-Za-z0-9_]+", dataset):
            raise ValueError(f"a dataset's name may hold letters, digits and _ only, got {dataset!r}")
        return self.store.publish(_slice(table, dataset), rows.select(F.lit(dataset).alias("dataset_id"), "*"))

    def datasets(self, table: str) -> list[str]:
        """The datasets that have a share of a table."""
        return sorted(name.split("--")[1] for name in self.store.paths() if name.startswith(_slice(table, "")))

    def table(self, table: str) -> DataFrame:
        """The rows of all datasets."""
        found = self.datasets(table)
        if not found:
            raise KeyError(f"no dataset has been loaded into {table}")
        return self.store.spark.read.parquet(*[self.store.path(_slice(table, dataset)) for dataset in found])


def _publish(shared: SharedTables, dataset: str, layers: Layers, params: Params) -> None:
    """Compute and store every table of one dataset."""
    put = lambda table, rows: shared.replace(table, dataset, rows)
    items = put("fact_order_items", layers.fact_order_items).drop("dataset_id")
    layers.fact_order_items = items
    orders = put("fact_orders", layers.fact_orders).drop("dataset_id")
    layers.fact_orders = orders
    products = layers.dim_product

    found = put("baskets", baskets.build_baskets(items)).drop("dataset_id")
    rules = put("association_rules", baskets.association_rules(
        found, params.min_support, params.min_confidence, params.min_pair_count)).drop("dataset_id")
    put("kpis", orders.agg(F.count_distinct("user_id").alias("total_users"), F.count(F.lit(1)).alias("total_orders")).select(
        "*", items.agg(F.count(F.lit(1))).scalar().alias("total_items"), rules.agg(F.count(F.lit(1))).scalar().alias("recommendation_rules")))
    put("recommendations", baskets.recommend_for_all_users(rules, items, products))
    put("demand_windows", actions.peak_order_windows(olap.slot_rollup(orders)))

    mart = put("user_features", layers.user_feature_mart).drop("dataset_id")
    scaled = put("user_features_scaled", segments.standardize_features(mart)).drop("dataset_id")
    scores, fitted = segments.score_cluster_counts(scaled, params.ks, params.seed, params.kmeans_max_iter)
    best = segments.best_k(scores)
    profiles = put("segment_profiles", segments.segment_profiles(segments.assign_segments(mart, scaled, fitted[best], best)))
    put("recommended_actions", actions.segment_actions(reports.named_cluster_profiles(profiles.drop("dataset_id"))))


def load_dataset(shared: SharedTables, dataset: str, layers: Layers, params: Params = Params()) -> DataFrame:
    """Run the analysis for one dataset and replace its slices; returns its row of ``kpis``.

    ``dataset_loads`` says for each dataset when its last load started and how it ended. A load that
    fails leaves the slices it had not reached as they were, and is recorded with its error.
    """
    now = lambda: datetime.now(timezone.utc)
    started = now()

    def record(status: str, ended: datetime | None = None, error: str | None = None) -> None:
        shared.replace("dataset_loads", dataset, layers.spark.createDataFrame([(status, started, ended, error)], _LOAD))

    record("loading")
    try:
        _publish(shared, dataset, layers, params)
    except Exception as error:
        record("failed", now(), f"{type(error).__name__}: {error}"[:2000])
        raise
    record("loaded", now())
    return shared.store.table(_slice("kpis", dataset))
