"""Silver and gold layers on the edge-case rows, with values worked out by hand."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketry.functions.common import TASK_SIZES, bounded_tasks
from basketry.operators import cleaning, olap, quality, warehouse
from basketry.plans.layers import Layers
from basketry.sources.raw import read_typed_csv
from basketry.sources.store import TableStore


@pytest.fixture(scope="module")
def layers(spark, edge_root):
    return Layers(spark, edge_root)


def test_clean_orders_keeps_one_row_per_order_and_drops_null_users(layers):
    rows = {r.order_id: r for r in layers.clean_orders.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    assert rows[2].eval_set == "prior"


def test_clean_orders_smallest_row_wins(spark):
    raw = spark.createDataFrame(
        [(1, 5, "prior", 2, 3, 10, None), (1, 5, "prior", 2, 1, 23, 4.0), (1, 5, "prior", 2, 1, 24, 4.0)],
        "order_id bigint, user_id bigint, eval_set string, order_number int, order_dow int, "
        "order_hour_of_day int, days_since_prior_order double")
    row = cleaning.clean_orders(raw).first()
    assert (row.order_dow, row.order_hour_of_day) == (1, 23)


def test_trim_removes_spaces_only(spark):
    raw = spark.createDataFrame([(1, 5, "\tprior \n", 1, 0, 1, None), (2, 5, "  Train ", 2, 0, 1, None)],
                                "order_id bigint, user_id bigint, eval_set string, order_number int, "
                                "order_dow int, order_hour_of_day int, days_since_prior_order double")
    got = {r.order_id: r.eval_set for r in cleaning.clean_orders(raw).collect()}
    assert got == {1: "\tprior \n", 2: "Train"}


def test_enriched_lines_drop_orphans_keep_unknown_products(layers):
    lines = layers.enriched_lines.collect()
    assert len(lines) == 8
    unknown = [r for r in lines if r.product_id == 999]
    assert len(unknown) == 1 and unknown[0].department_id is None
    assert {r.reordered for r in lines if r.order_id == 1} == {0}
    assert all(r.item_qty == 1 for r in lines)


def test_fact_orders_basket_sizes(layers):
    sizes = {r.order_id: r.basket_size for r in layers.fact_orders.collect()}
    assert sizes == {1: 2, 2: 3, 4: 2, 5: 1}


def test_user_history_counts_orders_without_lines(layers):
    u10 = [r for r in layers.user_history.collect() if r.user_id == 10][0]
    assert u10.total_orders == 3
    assert u10.avg_days_since_prior_order == pytest.approx(18.5)
    assert u10.active_days == 2
    assert u10.avg_reordered_item_rate == pytest.approx(1 / 3)


def test_feature_mart_prefers_orders_with_lines_and_falls_back(layers):
    mart = {r.user_id: r for r in layers.user_feature_mart.collect()}
    assert mart[10].total_orders == 2
    assert mart[10].avg_days_since_prior_order == pytest.approx(7.0)
    assert mart[10].active_days == 1
    assert mart[40].total_orders == 1 and mart[40].avg_basket_size is None


def test_cube_keeps_real_null_department_apart_from_totals(layers):
    cube = olap.demand_cube(layers.fact_order_items).collect()
    both_null = sorted((r.grouping_level, r.total_items) for r in cube
                       if r.department_id is None and r.order_dow is None)
    assert both_null == [(1, 1), (3, 8)]


def test_daypart_basket_is_line_weighted(layers):
    rows = olap.daypart_department_baskets(layers.fact_order_items, layers.fact_orders,
                                           layers.dim_order_slot).collect()
    morning = [r for r in rows if r.daypart == "morning" and r.department_id == 1][0]
    assert morning.orders_seen == 2
    assert morning.avg_basket_size == pytest.approx(8 / 3)


def test_daypart_boundaries(layers):
    slots = {r.order_hour_of_day: r.daypart for r in layers.dim_order_slot.collect()}
    assert slots[5] == "overnight" and slots[6] == "morning" and slots[11] == "morning"
    assert slots[12] == "afternoon" and slots[17] == "evening" and slots[21] == "late_evening"


def test_gold_checks_count_null_keys(layers):
    checks = {r.check_name: r.value for r in
              quality.gold_checks(layers.fact_order_items, layers.fact_orders).collect()}
    assert checks["fact_order_items_null_keys"] == 1
    assert checks["fact_order_items_bad_reordered"] == 0


def test_csv_reader_keeps_quoted_commas_and_quotes(spark, workdir):
    path = workdir / "products.csv"
    # Made-up product rows for the test.
    path.write_text('product_id,product_name,aisle_id,department_id\n'
                    '102,"milk ""whole"", 1L",2,2\n103,not-a-number,x,3\n')
    rows = read_typed_csv(spark, str(path), "product_id bigint, product_name string, "
                                             "aisle_id bigint, department_id bigint").collect()
    assert rows[0].product_name == 'milk "whole", 1L' and rows[0].department_id == 2
    assert rows[1].aisle_id is None


def test_dimensions_hold_referenced_keys_only(spark):
    products = spark.createDataFrame(
        [(1, "a", 5, 1, "x", "d1"), (2, "b", None, 2, None, None)],
        "product_id bigint, product_name string, aisle_id bigint, department_id bigint, "
        "aisle string, department string")
    aisles = {(r.aisle_id, r.aisle) for r in warehouse.dim_aisle(products).collect()}
    assert aisles == {(5, "x"), (None, None)}


def test_order_fact_counts_departments_without_sorting_lines(spark, capsys):
    lines = spark.createDataFrame(
        [(1, 7, "prior", 1, 2, 9, None, 4, 1), (1, 7, "prior", 1, 2, 9, None, 4, 0), (1, 7, "prior", 1, 2, 9, None, 5, 1),
         (1, 7, "prior", 1, 2, 9, None, None, 0), (2, 7, "prior", 2, 3, 9, 5.0, None, 0)],
        "order_id bigint, user_id bigint, eval_set string, order_number int, order_dow int, order_hour_of_day int, "
        "days_since_prior_order double, department_id bigint, reordered int")
    orders = warehouse.fact_orders(lines)
    assert {r.order_id: (r.basket_size, r.reordered_item_count, r.distinct_department_count) for r in orders.collect()} == {
        1: (4, 2, 2), 2: (1, 0, 0)}
    orders.explain()
    assert "ObjectHashAggregate" not in capsys.readouterr().out


def test_cube_counts_orders_without_copying_lines(spark, capsys):
    lines = spark.createDataFrame([(1, 4, 0, 1), (1, 4, 0, 1), (1, 5, 0, 1), (1, None, 0, 1), (2, 4, 1, 1), (2, 4, 0, 1), (None, 4, 0, 1)],
                                  "order_id bigint, department_id bigint, order_dow int, item_qty int")
    cube = olap.demand_cube(lines)
    got = {(r.grouping_level, r.department_id, r.order_dow): (r.total_items, r.distinct_orders) for r in cube.collect()}
    assert got == {(0, 4, 0): (4, 2), (0, 5, 0): (1, 1), (0, None, 0): (1, 1), (0, 4, 1): (1, 1), (1, 4, None): (5, 2), (1, 5, None): (1, 1),
                   (1, None, None): (1, 1), (2, None, 0): (6, 2), (2, None, 1): (1, 1), (3, None, None): (7, 2)}
    cube.explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "partial_count(distinct" not in plan


def test_stored_lines_are_added_up_before_orders_move(spark, capsys):
    lines = spark.createDataFrame(
        [(1, 7, "prior", 1, 2, 9, None, 4, 1), (1, 7, "prior", 1, 2, 9, None, 5, 2), (1, 7, "prior", 1, 2, 9, None, None, 0),
         (2, 7, "prior", 2, 3, 9, 5.0, None, 0)],
        "order_id bigint, user_id bigint, eval_set string, order_number int, order_dow int, order_hour_of_day int, "
        "days_since_prior_order double, department_id bigint, reordered int")
    orders = warehouse.fact_orders_of_stored(lines)
    assert orders.dtypes == warehouse.fact_orders(lines).dtypes
    orders.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(orders.collect()) == sorted(warehouse.fact_orders(lines).collect())


def test_tasks_are_bounded_while_a_block_runs(spark):
    key = "spark.sql.files.maxPartitionBytes"
    with bounded_tasks(spark):
        assert spark.conf.get(key) == TASK_SIZES[key]
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"  # set by the session
    assert spark.conf.get(key, None) is None


def test_names_on_every_line_are_stored_once(spark, workdir):
    # Made-up names of 200 characters, 1.6 MB in all, each on five lines.
    lines = spark.range(0, 40_000, 1, 1).select(F.repeat(F.sha2((F.col("id") / 5).cast("bigint").cast("string"), 256), 3).alias("product_name"))
    store = TableStore(spark, str(workdir))
    store.publish("lines", lines)
    part = next(Path(store.path("lines")).glob("*.parquet"))
    column = pq.ParquetFile(part).metadata.row_group(0).column(0)
    assert column.total_uncompressed_size < 2_000_000
