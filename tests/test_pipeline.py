"""Stage jobs: the store, gates that can fail, and a rebuild that resumes."""

import pytest
from pyspark.sql import functions as F

from basketry.operators import olap, quality
from basketry.plans import queries, stages
from basketry.plans.layers import Layers
from basketry.sources import raw
from basketry.sources.raw import CORE_INPUTS, conform
from basketry.sources.store import TableStore


def test_store_versions_and_reads_latest(spark, workdir):
    store = TableStore(spark, str(workdir / "store"), register=True)
    store.publish("t", spark.range(3))
    store.publish("t", spark.range(5))
    assert store.table("t").count() == 5
    again = TableStore(spark, str(workdir / "store"))
    assert again.table("t").count() == 5
    assert spark.table("t").count() == 5
    with pytest.raises(ValueError):
        store.publish("empty", spark.range(0), require_rows=True)


def test_validate_cube_catches_altered_and_missing_cells(spark, edge_root):
    layers = Layers(spark, edge_root)
    cube = olap.demand_cube(layers.fact_order_items)
    good = olap.validate_cube(cube, layers.fact_order_items)
    assert good.filter(~F.col("matches")).count() == 0
    altered = cube.withColumn("total_items", F.when((F.col("grouping_level") == 0) & (F.col("order_dow") == 0),
                                                    F.col("total_items") + 2).otherwise(F.col("total_items")))
    missing = cube.filter(~((F.col("grouping_level") == 0) & F.col("department_id").isNull()))
    bad = olap.validate_cube(altered.unionByName(missing.limit(0)), layers.fact_order_items)
    gate = {r.check_name: r for r in quality.validation_gate(
        spark.createDataFrame([], "count_matches boolean, avg_basket_matches boolean, reordered_matches boolean"),
        bad).collect()}
    assert not gate["olap_validation"].passed and gate["olap_validation"].max_item_gap == 2
    gone = olap.validate_cube(missing, layers.fact_order_items)
    assert gone.filter(~F.col("matches")).count() == 1


def test_audit_inputs_names_every_missing_input(spark, edge_root):
    with pytest.raises(FileNotFoundError) as err:
        raw.audit_inputs(spark, edge_root, ["shop_orders", "nope_a", "nope_b"])
    assert "nope_a" in str(err.value) and "nope_b" in str(err.value)
    ok = raw.audit_inputs(spark, edge_root, ["shop_orders"]).first()
    assert ok.present and ok.row_count == 8


def test_report_table_audit_flags_missing_and_empty(spark, workdir):
    store = TableStore(spark, str(workdir / "audit"), register=True)
    store.publish("audit_full", spark.range(2))
    store.publish("audit_empty", spark.range(0))
    got = {r.table_name: r for r in quality.report_table_audit(
        spark, ["audit_full", "audit_empty", "audit_absent"]).collect()}
    assert got["audit_full"].ok and not got["audit_empty"].ok
    assert not got["audit_absent"].present and got["audit_absent"].row_count is None


def test_report_table_audit_survives_an_unreadable_table(spark, workdir):
    store = TableStore(spark, str(workdir / "damaged"), register=True)
    store.publish("audit_damaged", spark.range(4))
    for part in (workdir / "damaged").rglob("part-*.parquet"):
        part.write_bytes(b"deliberately not Parquet, made up for this test")
    store.publish("audit_readable", spark.range(3))
    got = {r.table_name: r for r in quality.report_table_audit(spark, ["audit_damaged", "audit_readable"]).collect()}
    assert got["audit_damaged"].present and got["audit_damaged"].row_count is None and not got["audit_damaged"].ok
    assert got["audit_readable"].row_count == 3 and got["audit_readable"].ok


def test_sample_manifest_is_stored_as_one_record(spark, edge_root):
    shown = queries.sample_manifest(spark, edge_root).collect()
    stored = TableStore.for_inputs(spark, edge_root, area="queries").table("sample_manifest").collect()
    assert len(stored) == 1 and stored == shown


def test_full_rebuild_resumes_after_a_stop(spark, data_dir, workdir, monkeypatch):
    root = str(data_dir / "sf0.001")
    store = TableStore(spark, str(workdir / "rebuild"))
    ctx = stages.Context(spark, root, store)
    original = stages.STAGE_BY_NAME["optimize_fact_layout"]

    def stop(_ctx):
        raise RuntimeError("stopped")

    monkeypatch.setitem(stages.STAGE_BY_NAME, "optimize_fact_layout",
                        stages.Stage(original.name, stop, original.needs))
    with pytest.raises(RuntimeError):
        stages.full_rebuild(ctx)
    assert stages._finished(ctx, "replay_order_stream")
    monkeypatch.setitem(stages.STAGE_BY_NAME, "optimize_fact_layout", original)
    ran = []
    real = stages.run_stage

    def spy(c, name):
        ran.append(name)
        return real(c, name)

    monkeypatch.setattr(stages, "run_stage", spy)
    counts = {r.table_name: r.row_count for r in stages.full_rebuild(stages.Context(spark, root, store)).collect()}
    assert "ingest_raw_orders" not in ran and "optimize_fact_layout" in ran
    assert counts["report_optimize_summary"] == 2 and counts["report_cluster_k_scores"] == 3
    assert counts["report_classifier_feature_importance"] == 7
    assert store.table("report_release_verdict").first().passed

    # The dashboard shows the timings that were measured, and SQL readers the clustered facts with statistics.
    timings = lambda name: {(r.query_name, r.run_stage, r.seconds) for r in store.table(name).collect()}
    assert timings("dashboard_optimize_raw_timings") == timings("report_optimize_timings")
    for name in ("fact_order_items", "fact_orders"):
        detail = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        assert detail["Location"].endswith(store.path(name)) and "rows" in detail["Statistics"]


def test_stages_are_reused_only_for_the_same_inputs_and_parameters(spark, edge_root, workdir):
    root = str(workdir / "raw")
    for name in CORE_INPUTS:
        spark.read.parquet(f"{edge_root}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    store = TableStore(spark, str(workdir / "reuse"))
    context = lambda **p: stages.Context(spark, root, store, stages.Params(**p))
    stages.ensure_stage(context(), "build_silver_layer")
    assert stages._finished(context(), "build_silver_layer")
    stages.ensure_stage(context(seed=1), "ingest_raw_orders")
    assert not stages._finished(context(), "ingest_raw_orders")
    stages.run_stage(context(), "ingest_raw_orders")
    assert stages._finished(context(), "ingest_raw_orders") and not stages._finished(context(), "build_silver_layer")
    before = store.table("bronze_orders").count()
    spark.read.parquet(f"{edge_root}/shop_orders.parquet").write.mode("append").parquet(f"{root}/shop_orders.parquet")
    stages.ensure_stage(context(), "build_silver_layer")
    assert store.table("bronze_orders").count() == 2 * before
    glossary = spark.createDataFrame([("auc", "classifier", "m", "u")], raw.RAW_SCHEMAS["glossary"])
    glossary.write.parquet(f"{root}/glossary.parquet")
    names = ("review_predictive_results", "review_prescriptive_actions")
    old = [stages._fingerprint(context(), name) for name in names]
    glossary.write.mode("append").parquet(f"{root}/glossary.parquet")
    new = [stages._fingerprint(context(), name) for name in names]
    assert old[0] != new[0] and old[1] == new[1]


def test_a_foreign_catalog_table_is_not_replaced(spark, workdir):
    store = TableStore(spark, str(workdir / "attach"))
    store.publish("attach_probe", spark.range(3))
    store.attach(["attach_probe"])
    store.attach(["attach_probe"])
    assert spark.table("attach_probe").count() == 3
    spark.sql("DROP TABLE attach_probe")
    spark.sql(f"CREATE TABLE attach_probe USING parquet LOCATION '{workdir}/own' AS SELECT 1 AS x")
    with pytest.raises(ValueError, match="attach_probe"):
        store.attach(["attach_probe"])
    assert spark.table("attach_probe").count() == 1


def test_a_missing_column_is_an_error(spark):
    with pytest.raises(ValueError, match="user_id"):
        conform(spark.range(1), "id bigint, user_id bigint")
