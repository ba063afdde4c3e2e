"""Layout rewrite keeps rows and narrows key ranges; timing summaries; statistics."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from basketry.operators import layout, reports

TIMINGS = "query_name string, run_stage string, seconds double, measured_at timestamp"


def test_cluster_table_keeps_rows_and_narrows_files(spark, workdir):
    # A hot product holds a third of the rows, plus NULL keys and repeated rows.
    rows = [(i, 17 if i % 3 == 0 else i % 400, None if i % 97 == 0 else i % 21) for i in range(6000)]
    rows += rows[:50]
    df = spark.createDataFrame(rows, "order_id bigint, product_id bigint, department_id bigint")
    out = layout.cluster_table(df, ["product_id", "department_id"], str(workdir / "z"), files=8,
                               tiebreak=["order_id"])
    assert out.exceptAll(df).count() == 0 and df.exceptAll(out).count() == 0
    ranges = layout.file_key_ranges(out, "product_id").collect()
    assert len(ranges) > 1
    hot_files = [r for r in ranges if r.min_key <= 17 <= r.max_key]
    assert max(r.rows for r in ranges) < len(rows)
    assert len(hot_files) < len(ranges)


def test_single_column_layout_orders_files(spark, workdir):
    df = spark.createDataFrame([(i, (i * 7919) % 1000) for i in range(3000)], "order_id bigint, user_id bigint")
    out = layout.cluster_table(df, ["user_id"], str(workdir / "s"), files=4)
    ranges = sorted((r.min_key, r.max_key) for r in layout.file_key_ranges(out, "user_id").collect())
    for (a_lo, a_hi), (b_lo, b_hi) in zip(ranges, ranges[1:]):
        assert a_hi <= b_lo


def test_large_files_are_sorted_in_ranges(spark, workdir, monkeypatch):
    monkeypatch.setattr(layout, "SORTED_ROWS", 100)
    df = spark.createDataFrame([(i, (i * 7919) % 5000) for i in range(20000)], "order_id bigint, user_id bigint").repartition(8)
    out = layout.cluster_table(df, ["user_id"], str(workdir / "r"), files=4, tiebreak=["order_id"])
    assert out.exceptAll(df).count() == 0 and df.exceptAll(out).count() == 0
    files = spark.read.parquet(str(workdir / "r")).select("_metadata.file_name", "_metadata.row_index", "user_id", "order_id").orderBy(
        "file_name", "row_index").collect()
    assert len({r.file_name for r in files}) == 4
    keys = [(r.user_id, r.order_id) for r in files]
    assert keys == sorted(keys)


def test_timing_summary_and_verdicts(spark):
    t = datetime(2026, 3, 2)
    rows = [("q1", "before_optimize", 0.6994, t), ("q1", "after_optimize", 0.8350, t),
            ("q2", "before_optimize", 0.6828, t), ("q2", "after_optimize", 0.9789, t),
            ("q3", "before_optimize", 1.0, t), ("q3 ", "after_optimize", 0.0, t),
            ("q4", "warmup", 2.0, t), ("q4", "before_optimize", 3.0, datetime(2026, 3, 3)),
            ("q4", "before_optimize", 5.0, t)]
    summary = layout.timing_summary(spark.createDataFrame(rows, TIMINGS))
    got = {r.query_name: r for r in summary.collect()}
    assert got["q1"].seconds_saved == pytest.approx(-0.1356)
    assert got["q1"].speedup_ratio == pytest.approx(0.8376, abs=1e-4)
    assert got["q2"].speedup_ratio == pytest.approx(0.6975, abs=1e-4)
    assert got["q3"].after_optimize is None and got["q3 "].speedup_ratio is None
    assert got["q4"].before_optimize == 5.0
    verdicts = {r.query_name: r.performance_outcome for r in reports.optimize_comparison(summary).collect()}
    assert verdicts["q1"] == "slower_on_sample" and verdicts["q3"] == "slower_on_sample"


def test_table_statistics_reads_planner_numbers(spark, workdir):
    path = str(workdir / "t")
    spark.range(123).write.parquet(path)
    spark.sql("DROP TABLE IF EXISTS stats_probe")
    spark.catalog.createTable("stats_probe", path=path, source="parquet")
    row = layout.table_statistics(spark, ["stats_probe"]).first()
    assert row.row_count == 123 and row.size_in_bytes > 0
