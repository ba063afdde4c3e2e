"""Streamed slot metrics equal batch, survive a restart and catch mismatches."""

import pytest
from pyspark.sql import functions as F

from basketry.sources.raw import FEED_FILE_SCHEMA, read_typed_csv
from basketry.sources.store import TableStore
from basketry.streaming import replay

COLS = replay.FACT_ORDER_COLS


def _orders(spark, n=40):
    rows = [(i, i % 7, "prior", 1, None if i == 3 else i % 3, i % 5, float(i % 4),
             None if i == 5 else i % 6 + 1, i % 2, 1) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, FEED_FILE_SCHEMA)


def _run(spark, store, folder, checkpoint):
    def replace(result, epoch):
        store.publish("slots", result)
    stream = replay.read_order_stream(spark, folder, FEED_FILE_SCHEMA)
    replay.stream_slot_metrics(stream, replace, checkpoint)
    return store.table("slots")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda row: tuple((v is None, v if v is not None else 0) for v in row))


def test_stream_equals_batch_for_any_batch_count(spark, workdir):
    orders = _orders(spark)
    for batches in (1, 3):
        sliced = replay.replay_slice(orders, limit=25, batches=batches)
        folder = str(workdir / f"files{batches}")
        counts = replay.export_batches(sliced, folder, batches).collect()
        assert sum(r.rows_written for r in counts) == 25
        store = TableStore(spark, str(workdir / f"store{batches}"), register=False)
        streamed = _run(spark, store, folder, str(workdir / f"ckpt{batches}"))
        check = replay.reconcile_stream(replay.batch_slot_metrics(sliced), streamed)
        assert replay.mismatch_count(check) == 0
        assert check.count() == replay.batch_slot_metrics(sliced).count()


def test_restart_on_checkpoint_counts_no_file_twice(spark, workdir):
    orders = _orders(spark)
    sliced = replay.replay_slice(orders, limit=40, batches=4)
    folder = str(workdir / "files")
    store = TableStore(spark, str(workdir / "store"), register=False)
    ckpt = str(workdir / "ckpt")
    replay.write_arrival_files(sliced, folder, [1, 2], COLS)
    first = _run(spark, store, folder, ckpt)
    assert first.agg(F.sum("stream_order_count")).first()[0] == 20
    replay.write_arrival_files(sliced, folder, [3, 4], COLS)
    second = _run(spark, store, folder, ckpt)
    assert _rows(second) == _rows(replay.slot_measures(sliced, "stream"))


def test_reconcile_flags_missing_and_changed_slots(spark):
    schema = "order_dow int, order_hour_of_day int, {p}_order_count bigint, " \
             "{p}_avg_basket_size double, {p}_reordered_items bigint"
    batch = spark.createDataFrame([(1, 2, 3, 4.0, 1), (None, 5, 1, None, 0), (2, 2, 1, 1.0, 0)],
                                  schema.format(p="batch"))
    streamed = spark.createDataFrame([(1, 2, 3, 4.0, 1), (None, 5, 1, None, 0), (3, 3, 1, 1.0, 0)],
                                     schema.format(p="stream"))
    check = replay.reconcile_stream(batch, streamed)
    assert check.count() == 4
    assert replay.mismatch_count(check) == 2
    with pytest.raises(replay.StreamMismatchError):
        replay.require_match(check)


def test_empty_slice_is_an_error(spark):
    empty = _orders(spark).limit(0)
    with pytest.raises(replay.EmptySliceError):
        replay.require_rows(replay.replay_slice(empty))


def test_uneven_batches_stream_one_per_trigger(spark, workdir):
    orders = _orders(spark, 60).repartition(4).withColumn(
        "batch_id", F.when(F.col("order_id") == 1, 2).when(F.col("order_id") == 2, 3).otherwise(1))
    folder, checkpoint, totals = str(workdir / "feed"), str(workdir / "ckpt"), []

    def drain():
        stream = replay.read_order_stream(spark, f"{folder}/*", orders.schema, files_per_trigger=None, fmt="parquet")
        replay.stream_slot_metrics(stream, lambda r, _: totals.append(r.agg(F.sum("stream_order_count")).first()[0]), checkpoint)

    first = orders.filter("batch_id < 3")
    replay.land_batches({folder: first}, str(workdir / "staged"), drain)
    assert totals == [orders.count() - 2, orders.count() - 1]
    replay.land_batches({folder: orders}, str(workdir / "again"), drain)
    assert totals == [orders.count() - 2, orders.count() - 1, orders.count()]
    drain()
    assert len(totals) == 3


def test_replay_files_keep_white_space_line_breaks_and_nulls(spark, workdir):
    rows = [(1, "train\n"), (2, "\ta, \"b\" "), (3, None), (4, "x\r\ny"), (5, "\\N"), (6, ""), (7, '""'), (8, " ")]
    df = spark.createDataFrame([(i, s, 1) for i, s in rows], "order_id bigint, eval_set string, batch_id int")
    replay.write_arrival_files(df, str(workdir / "csv"), [1], ["order_id", "eval_set"])
    back = read_typed_csv(spark, str(workdir / "csv"), "order_id bigint, eval_set string")
    assert sorted(tuple(r) for r in back.collect()) == rows
