"""Datasets in shared tables: own slices, reloads, failures."""

import pytest
from pyspark.sql import functions as F

from basketry.plans.datasets import SharedTables, load_dataset
from basketry.plans.layers import Layers
from basketry.plans.stages import Params
from basketry.sources.raw import RAW_SCHEMAS
from basketry.sources.store import TableStore

PARAMS = Params(ks=(2,), min_support=0.05)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("shops"))
    orders = [(u * 10 + n, u, "prior", n, n % 3, 9 + u % 4, 5.0 if n > 1 else None) for u in range(24) for n in range(1, 4 + u % 3)]
    lines = [(o[0], p, i + 1, 0) for o in orders for i, p in enumerate([1, 2 + o[1] % 2, 4 + o[0] % 3][:1 + o[0] % 3])]
    tables = {"shop_orders": orders, "order_products_prior": lines, "order_products_train": [],
              "products": [(i, f"p{i}", 1, 1 + i % 2) for i in range(8)], "aisles": [(1, "a")], "departments": [(1, "d"), (2, "e")]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def users(spark, root, keep):
    layers = Layers(spark, root)
    layers.clean_orders = layers.clean_orders.filter(keep)
    return layers


def test_a_reload_replaces_its_own_slices_only(spark, shop, workdir):
    shared = SharedTables(TableStore(spark, str(workdir / "store")))
    even, odd = (users(spark, shop, F.col("user_id") % 2 == r) for r in (0, 1))
    load_dataset(shared, "even", even, PARAMS)
    load_dataset(shared, "odd", odd, PARAMS)
    before, files = {r.dataset_id: r for r in shared.table("kpis").collect()}, shared.store.paths()
    assert before["even"].total_users == before["odd"].total_users == 12
    assert sum(r.total_items for r in before.values()) == Layers(spark, shop).fact_order_items.count()
    profiled = shared.table("segment_profiles").groupBy("dataset_id").agg(F.sum("users_in_cluster")).collect()
    assert {tuple(r) for r in profiled} == {("even", 12), ("odd", 12)}

    load_dataset(shared, "odd", users(spark, shop, F.col("user_id").isin(1, 3, 5)), PARAMS)
    after = {r.dataset_id: r for r in shared.table("kpis").collect()}
    assert after["even"] == before["even"] and after["odd"].total_users == 3
    changed = {name for name, path in shared.store.paths().items() if files[name] != path}
    assert changed == {name for name in files if name.endswith("--odd")}

    alone = SharedTables(TableStore(spark, str(workdir / "alone")))
    assert load_dataset(alone, "even", users(spark, shop, F.col("user_id") % 2 == 0), PARAMS).first() == before["even"]


def test_failed_loads_are_recorded(spark, shop, workdir):
    shared = SharedTables(TableStore(spark, str(workdir / "store")))
    layers = users(spark, shop, F.lit(True))
    layers.fact_order_items = spark.range(1)
    with pytest.raises(Exception):
        load_dataset(shared, "broken", layers, PARAMS)
    loads = {r.dataset_id: r for r in shared.table("dataset_loads").collect()}
    assert loads["broken"].status == "failed" and loads["broken"].error
    with pytest.raises(ValueError):
        shared.replace("kpis", "../other", spark.range(1))
    with pytest.raises(KeyError):
        shared.table("kpis")
