"""CSV inputs keep every value; input checks set failing rows aside; feed merges ignore order."""

import random
from datetime import datetime

import pytest

from basketry.operators.baskets import two_item_rules
from basketry.operators.input_checks import CHECKS, failing_rows, report_data_quality
from basketry.sources.csv_inputs import ingest_csv_inputs
from basketry.sources.raw import CORE_INPUTS, CSV_OPTIONS, RAW_SCHEMAS, read_raw
from basketry.sources.store import TableStore
from basketry.streaming import merge, replay

# Made up for the test: names that CSV writers and readers tend to alter.
AWKWARD = ["\\N", 'say "cheese", 1L', " padded ", "tab\tend\t", "two\nlines", "back\\slash", "", None, "Crème brûlée", "'"]


def _export(spark, folder, replace):
    tables = {"shop_orders": [(1, 1, "prior\n", 1, 0, 8, None)], "order_products_prior": [(1, 1, 1, None)],
              "order_products_train": [(2, 1, 1, 0)], "products": [(i, n, 1, 1) for i, n in enumerate(AWKWARD)],
              "aisles": [(1, "a")], "departments": [(1, " d")]} | replace
    for name, rows in tables.items():
        if rows is not None:
            frame = spark.createDataFrame(rows, RAW_SCHEMAS[name]) if isinstance(rows, list) else rows
            frame.coalesce(1).write.options(**CSV_OPTIONS).csv(f"{folder}/{name}.csv")


def test_csv_values_survive(spark, workdir):
    _export(spark, workdir, {})
    store = TableStore(spark, str(workdir / "store"))
    report = {r.table_name: r for r in ingest_csv_inputs(spark, str(workdir), store).collect()}
    assert [r.product_name for r in store.table("raw_products").orderBy("product_id").collect()] == AWKWARD
    assert store.table("raw_shop_orders").first().eval_set == "prior\n"
    assert (report["products"].row_count, report["products"].null_count) == (len(AWKWARD), 1)
    assert report["products"].text_length == sum(len(n or "") for n in AWKWARD)


def test_csv_faults_leave_the_store_alone(spark, workdir):
    store = TableStore(spark, str(workdir / "store"))
    _export(spark, workdir / "a", {"aisles": None, "products": spark.createDataFrame([(1, "x")], "product_id int, name string")})
    with pytest.raises(FileNotFoundError) as error:
        ingest_csv_inputs(spark, str(workdir / "a"), store)
    assert all(x in str(error.value) for x in ("aisles.csv", "products.product_name", "products.aisle_id"))
    _export(spark, workdir / "b", {"departments": []})
    with pytest.raises(ValueError, match="departments"):
        ingest_csv_inputs(spark, str(workdir / "b"), store)
    assert not store.paths()


def test_failing_rows_are_counted_and_kept(spark, edge_root):
    inputs = {name: read_raw(spark, edge_root, name) for name in CORE_INPUTS}
    failing = failing_rows(inputs)
    report = {(r.table_name, r.check_name): (r.checked_rows, r.failed_rows)
              for r in report_data_quality(inputs, failing).collect()}
    assert len(report) == sum(map(len, CHECKS.values()))
    expected = {("shop_orders", "null_key"): (8, 1), ("shop_orders", "repeated_key"): (8, 2),
                ("order_products_prior", "unknown_order"): (7, 1), ("order_products_prior", "unknown_product"): (7, 1)}
    assert {k: v for k, v in report.items() if v[1]} == expected
    kept = failing.filter("check_name = 'null_key'").first().row
    assert '"order_id":7' in kept and '"user_id":null' in kept


FEED = "order_id bigint, user_id bigint, basket_size bigint, batch_id int, received_at timestamp"


def test_merged_feed_is_the_same_in_any_order(spark, workdir):
    at = lambda minute: datetime(2026, 3, 2, 8, minute)
    rows = [(1, 1, 5, 1, at(1)), (1, 1, None, 2, at(2)), (2, 1, 4, 1, at(9)), (2, 1, 3, 3, at(1)),
            (3, 1, 7, 1, at(5)), (3, 1, 6, 2, at(5)), (3, 1, None, 2, at(5)), (4, 2, 1, 3, at(0)), (4, 2, 1, 3, at(0))]
    expected = [(1, None, 2), (2, 4, 1), (3, None, 2), (4, 1, 3)]
    for turn, order in enumerate(([1, 2, 3], [3, 2, 1], [2, 2, 1, 3])):
        store, folder = TableStore(spark, str(workdir / f"store{turn}")), str(workdir / f"files{turn}")
        for batch in order:  # every pass restarts the stream on the same checkpoint
            spark.createDataFrame([r for r in rows if r[3] == batch], FEED).write.mode("append").parquet(folder)
            stream = replay.read_order_stream(spark, folder, FEED, files_per_trigger=None, fmt="parquet")
            merged = merge.merge_stream(stream, store, "orders", merge.latest_versions, str(workdir / f"checkpoint{turn}"))
        assert [(r.order_id, r.basket_size, r.batch_id) for r in merged.orderBy("order_id").collect()] == expected


def test_merging_many_files_rewrites_few_rows(spark, workdir):
    store, folder, written = TableStore(spark, str(workdir / "store")), str(workdir / "files"), []
    publish = store.publish

    def counted(name, rows):
        stored = publish(name, rows)
        written.append(stored.count())
        return stored

    store.publish = counted
    for batch in range(1, 9):
        row = (batch, 1, batch, batch, datetime(2026, 3, 2, 8, batch))
        spark.createDataFrame([row], FEED).write.mode("append").parquet(folder)
        stream = replay.read_order_stream(spark, folder, FEED, files_per_trigger=None, fmt="parquet")
        merged = merge.merge_stream(stream, store, "orders", merge.latest_versions, str(workdir / "checkpoint"))
    assert sorted(r.order_id for r in merged.collect()) == list(range(1, 9))
    assert sum(written) == 1 + 2 + 1 + 4 + 1 + 2 + 1 + 8


def test_two_item_rules_match_counting_by_hand(spark):
    draw = random.Random(4)
    sets = [sorted(draw.sample(range(9), draw.randint(2, 7))) for _ in range(60)]
    frame = spark.createDataFrame([(i, s, len(s)) for i, s in enumerate(sets)], "order_id bigint, items array<bigint>, basket_size int")
    count = lambda *items: sum(set(items) <= set(s) for s in sets)
    expected = {(a, b, c): (count(a, b, c), count(a, b), count(c)) for a in range(9) for b in range(a + 1, 9) for c in range(9)
                if c not in (a, b) and count(a, b, c) / 60 >= 0.15 and count(a, b, c) / count(a, b) >= 0.5}
    got = {tuple(r)[:3]: tuple(r)[3:6] for r in two_item_rules(frame, 0.15, 0.5).collect()}
    assert got == expected and got
