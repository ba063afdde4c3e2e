"""Stage jobs of the pipeline and the resumable rebuild.

Each stage reads stored tables (or the raw inputs), stores its own tables
and returns a small report frame.  Stages share data only through the
store, so a stage can be rerun alone and a stopped rebuild resumes at the
first stage without a finished record for the same code and parameters.
"""

from __future__ import annotations

import ast
import hashlib
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, fields
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.common import bounded_tasks, count_rows, union_all
from basketry.operators import (actions, baskets, cleaning, layout, models, olap, quality, reports,
                                segments, warehouse)
from basketry.sources.raw import CORE_INPUTS, FEED_FILE_SCHEMA, files_fingerprint, read_raw, require_inputs
from basketry.sources.store import TableStore, code_fingerprint
from basketry.streaming import replay

# Stored name of each ingested raw input.
BRONZE = {"shop_orders": "bronze_orders",
          "order_products_prior": "bronze_order_products_prior",
          "order_products_train": "bronze_order_products_train",
          "products": "bronze_products", "aisles": "bronze_aisles",
          "departments": "bronze_departments"}

# The ten core tables counted on the dashboard's first page.
CORE_TABLES = ("bronze_orders", "silver_order_items", "fact_order_items", "fact_orders",
               "mart_association_rules", "report_cluster_profiles", "report_cluster_k_scores",
               "report_classifier_feature_importance", "report_stream_validation",
               "report_optimize_summary")

# Report tables that must exist with rows before a release.
REQUIRED_REPORT_TABLES = ("report_olap_cube", "report_olap_rollup", "report_olap_basket",
                          "report_olap_validation", "report_cluster_k_scores",
                          "report_cluster_profiles", "report_classifier_metrics",
                          "report_regression_metrics", "report_classifier_feature_importance",
                          "stream_order_slot_metrics", "report_stream_validation",
                          "report_optimize_summary")


@dataclass(frozen=True)
class Params:
    """Every tunable of the pipeline, with its default."""
    min_support: float = 0.005
    min_confidence: float = 0.2
    min_pair_count: int = 1
    ks: tuple = (3, 4, 5)
    seed: int = 42
    kmeans_max_iter: int = 30
    power_quantile: float = 0.75
    tree_depth: int = 5
    train_share: float = 0.8
    reg_param: float = 0.05
    reg_max_iter: int = 50
    replay_limit: int = 4000
    replay_batches: int = 4
    cluster_files: int = 16
    daypart_bounds: tuple = (6, 12, 17, 21)
    seed_product_name: str | None = None

    @classmethod
    def parse(cls, settings: Sequence[str]) -> Params:
        """Parameters from texts such as ``min_support=0.01`` or ``ks=(3, 4)``; others keep their default."""
        values = {}
        for setting in settings:
            name, _, text = setting.partition("=")
            if name not in (known := {f.name: f.default for f in fields(cls)}):
                raise ValueError(f"unknown parameter {name}; known are {', '.join(known)}")
            try:
                value = text if known[name] is None else ast.literal_eval(text)
            except (SyntaxError, ValueError):
                value = text
            value = float(value) if type(known[name]) is float and type(value) is int else value
            if known[name] is not None and type(value) is not type(known[name]):
                raise ValueError(f"{name} must be like {known[name]!r}, got {text!r}")
            values[name] = value
        return cls(**values)

    def fingerprint(self) -> str:
        return hashlib.sha1(repr(sorted(asdict(self).items())).encode()).hexdigest()[:12]


class ReleaseCheckFailed(AssertionError):
    """The release smoke check found a missing table, no rules or a failed validation."""


class Context:
    """A Spark session, one folder of raw inputs, the store of derived tables and parameters."""

    def __init__(self, spark: SparkSession, raw_root: str, store: TableStore | None = None,
                 params: Params | None = None):
        self.spark = spark
        self.raw_root = raw_root
        self.store = store or TableStore.for_inputs(spark, raw_root)
        self.params = params or Params()
        self._inputs: dict[tuple, str] = {}

    def inputs_fingerprint(self, names: tuple = CORE_INPUTS) -> str:
        """Hash of the path, size and time of every file of the named raw inputs; read once per context."""
        if names not in self._inputs:
            self._inputs[names] = files_fingerprint(self.spark, self.raw_root, names)
        return self._inputs[names]

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.raw_root, name)

    def table(self, name: str) -> DataFrame:
        return self.store.table(name)

    def publish(self, name: str, df: DataFrame, require_rows: bool = False) -> DataFrame:
        return self.store.publish(name, df, require_rows)


# -- stages ---------------------------------------------------------------------------
def ingest_raw_orders(ctx: Context) -> DataFrame:
    """Store the six raw inputs as typed tables and count their rows."""
    require_inputs(ctx.spark, ctx.raw_root, CORE_INPUTS)
    empty = [n for n in CORE_INPUTS if ctx.raw(n).isEmpty()]
    if empty:
        raise ValueError("raw inputs without rows: " + ", ".join(empty))
    stored = ctx.store.publish_many({BRONZE[n]: ctx.raw(n) for n in CORE_INPUTS}, require_rows=True)
    return union_all([count_rows(stored[BRONZE[n]], n) for n in CORE_INPUTS])


def build_silver_layer(ctx: Context) -> DataFrame:
    """Clean and enrich; store silver orders, products, lines and user history."""
    orders = ctx.publish("silver_orders", cleaning.clean_orders(ctx.table("bronze_orders")))
    products = ctx.publish("silver_products_enriched", cleaning.enrich_products(
        ctx.table("bronze_products"), ctx.table("bronze_aisles"), ctx.table("bronze_departments")))
    lines = cleaning.union_order_lines(ctx.table("bronze_order_products_prior"),
                                       ctx.table("bronze_order_products_train"))
    items = ctx.publish("silver_order_items", cleaning.enrich_order_lines(lines, orders, products))
    users = ctx.publish("silver_user_history",
                        cleaning.user_history(orders, cleaning.order_history(items)))
    return quality.silver_checks(orders, items, products, users)


def build_star_schema(ctx: Context) -> DataFrame:
    """Store the dimensions, both facts and the user feature mart; report gold checks."""
    products = ctx.table("silver_products_enriched")
    dims = ctx.store.publish_many({
        "dim_user": warehouse.dim_user(ctx.table("silver_user_history")),
        "dim_product": warehouse.dim_product(products),
        "dim_aisle": warehouse.dim_aisle(products),
        "dim_department": warehouse.dim_department(products),
        "dim_order_slot": warehouse.dim_order_slot(ctx.table("silver_orders"), ctx.params.daypart_bounds),
    })
    users = dims["dim_user"]
    items = ctx.publish("fact_order_items", warehouse.fact_order_items(ctx.table("silver_order_items")))
    orders = ctx.publish("fact_orders", warehouse.fact_orders_of_stored(items))
    ctx.publish("mart_user_features", warehouse.user_feature_mart(
        warehouse.user_order_features(orders), users))
    return quality.gold_checks(items, orders)


def run_olap_reports(ctx: Context) -> DataFrame:
    """Store the cube, rollup, daypart baskets and the cube validation."""
    items, orders = ctx.table("fact_order_items"), ctx.table("fact_orders")
    cube = ctx.publish("report_olap_cube", olap.demand_cube(
        items.select("order_id", "department_id", "order_dow", "item_qty").repartition("order_id")))
    ctx.publish("report_olap_rollup", olap.slot_rollup(orders))
    ctx.publish("report_olap_basket", olap.daypart_department_baskets(
        items, orders, ctx.table("dim_order_slot")))
    return ctx.publish("report_olap_validation", olap.validate_cube(cube, items))


def mine_association_rules(ctx: Context) -> DataFrame:
    """Store the baskets and the rule table; fail when no basket qualifies."""
    p = ctx.params
    found = ctx.publish("mart_baskets", baskets.build_baskets(ctx.table("fact_order_items")))
    baskets.require_baskets(found)
    return ctx.publish("mart_association_rules", baskets.association_rules(
        found, p.min_support, p.min_confidence, p.min_pair_count))


def segment_customers(ctx: Context) -> DataFrame:
    """Sweep k, keep the best silhouette, store scores, segmented users and profiles."""
    p = ctx.params
    mart = ctx.table("mart_user_features")
    scaled = ctx.publish("mart_user_features_scaled", segments.standardize_features(mart))
    scores, fitted = segments.score_cluster_counts(scaled, p.ks, p.seed, p.kmeans_max_iter)
    scores = ctx.publish("report_cluster_k_scores", scores)
    k = segments.best_k(scores)
    segmented = ctx.publish("mart_user_segments",
                            segments.assign_segments(mart, scaled, fitted[k], k))
    return ctx.publish("report_cluster_profiles", segments.segment_profiles(segmented))


def _labelled_users(ctx: Context) -> DataFrame:
    segmented = ctx.table("mart_user_segments")
    labels = models.label_power_users(segmented, q=ctx.params.power_quantile)
    return segmented.drop("total_orders").join(labels, "user_id", "inner")


def train_power_user_classifier(ctx: Context) -> DataFrame:
    """Label power users, fit the tree, store scored test users, metrics and importances."""
    p = ctx.params
    labelled = _labelled_users(ctx)
    split = models.train_test_split(labelled, "user_id", p.train_share, p.seed)
    scored, tree = models.classify_power_users(
        split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test"),
        max_depth=p.tree_depth, seed=p.seed)
    scored = ctx.publish("mart_power_user_predictions", scored)
    ctx.publish("report_classifier_feature_importance",
                models.feature_importance(ctx.spark, tree))
    return ctx.publish("report_classifier_metrics", models.classifier_metrics(scored, labelled))


def train_basket_size_regression(ctx: Context) -> DataFrame:
    """Fit the ridge regression, store scored test orders and the error metrics.

    The inputs are stored too, as the fit, the scores and the metrics each read them again.
    """
    p = ctx.params
    inputs = ctx.publish("mart_basket_regression_inputs", models.basket_regression_inputs(
        ctx.table("fact_orders"), ctx.table("mart_user_segments")))
    split = models.train_test_split(inputs, "order_id", p.train_share, p.seed)
    train = split.filter(F.col("split") == "train")
    scored, _ = models.predict_basket_size(train, split.filter(F.col("split") == "test"),
                                           reg_param=p.reg_param, max_iter=p.reg_max_iter)
    scored = ctx.publish("mart_basket_size_predictions", scored)
    return ctx.publish("report_regression_metrics", models.regression_metrics(scored, train))


def run_slot_stream(ctx: Context, folder: str, schema: str, fmt: str, target: str,
                    checkpoint: str | None = None, files_per_trigger: int | None = 1) -> DataFrame:
    """Stream the files in ``folder`` into ``target``, one arrival batch per trigger.

    Returns the final result."""
    checkpoint = checkpoint or ctx.store.scratch(f"{target}_checkpoint")

    def replace_output(result: DataFrame, epoch: int) -> None:
        ctx.store.publish(target, result)

    stream = replay.read_order_stream(ctx.spark, folder, schema, files_per_trigger=files_per_trigger,
                                      fmt=fmt)
    replay.stream_slot_metrics(stream, replace_output, checkpoint)
    return ctx.table(target)


def replay_order_stream(ctx: Context) -> DataFrame:
    """Replay the lowest orders as files, stream them, reconcile with batch; fail on mismatch."""
    p = ctx.params
    sliced = replay.require_rows(replay.replay_slice(ctx.table("fact_orders"), p.replay_limit,
                                                     p.replay_batches))
    sliced = ctx.publish("stream_replay_slice", sliced)
    folder = ctx.store.scratch("replay_files")
    replay.export_batches(sliced, folder, p.replay_batches)
    streamed = run_slot_stream(ctx, folder, FEED_FILE_SCHEMA, "csv", "stream_order_slot_metrics")
    check = ctx.publish("report_stream_validation",
                        replay.reconcile_stream(replay.batch_slot_metrics(sliced), streamed))
    replay.require_match(check)
    return check


def optimize_fact_layout(ctx: Context) -> DataFrame:
    """Time both benchmark queries, cluster both facts, collect their statistics, time again."""
    items, orders = ctx.table("fact_order_items"), ctx.table("fact_orders")
    stamp = lambda: datetime.now(timezone.utc).replace(tzinfo=None)
    rows = [("department_hour_distribution", "before_optimize",
             layout.time_query(layout.department_hour_distribution(items)), stamp()),
            ("user_basket_summary", "before_optimize",
             layout.time_query(layout.user_basket_summary(orders)), stamp())]
    files = ctx.params.cluster_files
    path = ctx.store.new_path("fact_order_items")
    layout.cluster_table(items, ["product_id", "department_id"], path, files, tiebreak=["order_id"])
    items = ctx.store.commit("fact_order_items", path)
    path = ctx.store.new_path("fact_orders")
    layout.cluster_table(orders, ["user_id"], path, files, tiebreak=["order_id"])
    orders = ctx.store.commit("fact_orders", path)
    # SQL readers see the clustered files from here on, and the planner knows their size.
    ctx.store.attach(["fact_order_items", "fact_orders"])
    ctx.publish("report_table_statistics",
                layout.table_statistics(ctx.spark, ["fact_order_items", "fact_orders"]))
    rows += [("department_hour_distribution", "after_optimize",
              layout.time_query(layout.department_hour_distribution(items)), stamp()),
             ("user_basket_summary", "after_optimize",
              layout.time_query(layout.user_basket_summary(orders)), stamp())]
    timings = ctx.publish("report_optimize_timings", ctx.spark.createDataFrame(
        rows, "query_name string, run_stage string, seconds double, measured_at timestamp_ntz"))
    return ctx.publish("report_optimize_summary", layout.timing_summary(timings))


def core_table_counts(ctx: Context) -> DataFrame:
    return reports.table_counts({name: ctx.table(name) for name in CORE_TABLES})


def publish_report_pack(ctx: Context) -> DataFrame:
    """Store every dashboard report from the stored marts; report core table counts."""
    t = ctx.table
    rules, products, departments = t("mart_association_rules"), t("dim_product"), t("dim_department")
    rollup, cube = t("report_olap_rollup"), t("report_olap_cube")
    named = reports.named_cluster_profiles(t("report_cluster_profiles"))
    pack = {
        "kpi_summary": reports.kpi_summary(t("fact_orders"), t("fact_order_items"), rules,
                                           t("report_stream_validation")),
        "orders_by_day": reports.orders_by_day(rollup),
        "department_totals": reports.department_totals(cube, departments),
        "hourly_order_pattern": reports.hourly_order_pattern(rollup),
        "avg_basket_by_hour": reports.avg_basket_by_hour(t("fact_orders")),
        "daypart_basket_top_departments": reports.daypart_basket_top_departments(
            t("report_olap_basket"), departments),
        "top_products": reports.top_products(t("fact_order_items"), products),
        "top_rules": reports.top_rules(rules, products),
        "available_seed_products": reports.available_seed_products(rules, products),
        "seed_recommendations": reports.seed_recommendations(rules, products,
                                                             ctx.params.seed_product_name),
        "named_cluster_profiles": named,
        "segment_sizes": reports.segment_sizes(named),
        "cluster_k_scores": reports.cluster_k_scores(t("report_cluster_k_scores")),
        "stream_health": reports.stream_health(t("report_stream_validation")),
        "stream_validation_detail": reports.stream_validation_detail(t("report_stream_validation")),
        "olap_validation_summary": reports.olap_validation_summary(t("report_olap_validation")),
        "optimize_comparison": reports.optimize_comparison(t("report_optimize_summary")),
        "optimize_raw_timings": reports.optimize_raw_timings(t("report_optimize_timings")),
        "exploratory_metrics": reports.exploratory_metrics(t("report_classifier_metrics"),
                                                           t("report_regression_metrics")),
        "ranked_feature_importance": reports.ranked_feature_importance(
            t("report_classifier_feature_importance")),
    }
    ctx.store.publish_many({f"dashboard_{name}": frame for name, frame in pack.items()})
    return core_table_counts(ctx)


def review_predictive_results(ctx: Context) -> DataFrame:
    """Store metric and importance reviews and the user feature summary."""
    glossary = ctx.raw("glossary")
    ctx.publish("report_metric_review", actions.metric_review(
        ctx.table("report_classifier_metrics"), ctx.table("report_regression_metrics"), glossary))
    ctx.publish("report_importance_review", actions.importance_review(
        ctx.table("report_classifier_feature_importance"), glossary))
    return ctx.publish("report_feature_summary",
                       actions.feature_summary(ctx.table("mart_user_features")))


def review_prescriptive_actions(ctx: Context) -> DataFrame:
    """Store daypart opportunities, peak windows and segment actions."""
    departments = ctx.table("dim_department")
    ctx.publish("report_daypart_opportunities",
                actions.daypart_opportunities(ctx.table("report_olap_basket"), departments))
    ctx.publish("report_peak_order_windows",
                actions.peak_order_windows(ctx.table("report_olap_rollup")))
    named = reports.named_cluster_profiles(ctx.table("report_cluster_profiles"))
    return ctx.publish("report_segment_actions", actions.segment_actions(named))


def release_smoke_check(ctx: Context) -> DataFrame:
    """Audit report tables, require rules and clean validations, and store the overall verdict.

    Returns the validation gate; ``report_release_verdict`` says whether the release passes."""
    ctx.store.attach(REQUIRED_REPORT_TABLES)
    audit = ctx.publish("report_release_audit",
                        quality.report_table_audit(ctx.spark, REQUIRED_REPORT_TABLES))
    rules = ctx.publish("report_rule_summary",
                        quality.rule_summary(ctx.table("mart_association_rules")))
    gate = ctx.publish("report_release_gate", quality.validation_gate(
        ctx.table("report_stream_validation"), ctx.table("report_olap_validation")))
    ready = bool(audit.agg(F.bool_and("ok").alias("v")).first().v)
    ruled = (rules.first().rule_count or 0) > 0
    clean = bool(gate.agg(F.bool_and("passed").alias("v")).first().v)
    ctx.publish("report_release_verdict", ctx.spark.createDataFrame(
        [(ready, ruled, clean, ready and ruled and clean)],
        "reports_ready boolean, rules_found boolean, validations_clean boolean, passed boolean"))
    return gate


@dataclass(frozen=True)
class Stage:
    name: str
    run: Callable[[Context], DataFrame]
    needs: tuple = ()
    inputs: tuple = ()  # raw inputs it reads besides the core ones


STAGES = [
    Stage("ingest_raw_orders", ingest_raw_orders),
    Stage("build_silver_layer", build_silver_layer, ("ingest_raw_orders",)),
    Stage("build_star_schema", build_star_schema, ("build_silver_layer",)),
    Stage("run_olap_reports", run_olap_reports, ("build_star_schema",)),
    Stage("mine_association_rules", mine_association_rules, ("build_star_schema",)),
    Stage("segment_customers", segment_customers, ("build_star_schema",)),
    Stage("train_power_user_classifier", train_power_user_classifier, ("segment_customers",)),
    Stage("train_basket_size_regression", train_basket_size_regression,
          ("build_star_schema", "segment_customers")),
    Stage("replay_order_stream", replay_order_stream, ("build_star_schema",)),
    Stage("optimize_fact_layout", optimize_fact_layout, ("build_star_schema",)),
    Stage("publish_report_pack", publish_report_pack,
          ("run_olap_reports", "mine_association_rules", "segment_customers",
           "train_power_user_classifier", "train_basket_size_regression", "replay_order_stream",
           "optimize_fact_layout")),
    Stage("review_predictive_results", review_predictive_results,
          ("train_power_user_classifier", "train_basket_size_regression"), ("glossary",)),
    Stage("review_prescriptive_actions", review_prescriptive_actions,
          ("run_olap_reports", "segment_customers")),
    Stage("release_smoke_check", release_smoke_check,
          ("publish_report_pack", "review_predictive_results", "review_prescriptive_actions")),
]
STAGE_BY_NAME = {s.name: s for s in STAGES}


def _fingerprint(ctx: Context, stage: str) -> str:
    inputs = CORE_INPUTS + STAGE_BY_NAME[stage].inputs
    return f"{stage}:{code_fingerprint()}:{ctx.params.fingerprint()}:{ctx.inputs_fingerprint(inputs)}"


def _finished(ctx: Context, name: str) -> bool:
    """Whether the latest run of ``name`` used this code, these parameters and inputs, and is
    newer than the latest run of every stage it reads from."""
    last = ctx.store.last_run(name)
    if last is None or last[0] != _fingerprint(ctx, name):
        return False
    return all((need := ctx.store.last_run(n)) is not None and need[1] < last[1]
               for n in STAGE_BY_NAME[name].needs)


def run_stage(ctx: Context, name: str) -> DataFrame:
    """Run ``name`` after any unfinished stage it reads from, and return its report.

    Finished prerequisites are skipped; ``name`` itself runs even when it has finished before.
    """
    for need in STAGE_BY_NAME[name].needs:
        ensure_stage(ctx, need)
    with bounded_tasks(ctx.spark):
        out = ctx.publish(f"stage_report_{name}", STAGE_BY_NAME[name].run(ctx))
    ctx.store.mark_done(name, _fingerprint(ctx, name))
    return out


def ensure_stage(ctx: Context, name: str) -> None:
    """Run ``name`` (and what it reads) unless it finished with this code and these parameters and inputs."""
    for need in STAGE_BY_NAME[name].needs:
        ensure_stage(ctx, need)
    if not _finished(ctx, name):
        run_stage(ctx, name)


def full_rebuild(ctx: Context) -> DataFrame:
    """Rebuild every stored table in dependency order, resuming after a stop.

    Finished stages (same code and parameters) are skipped; the run fails
    when the release check does not pass.  Returns the core table counts.
    """
    for stage in STAGES:
        ensure_stage(ctx, stage.name)
    if not ctx.table("report_release_verdict").first().passed:
        raise ReleaseCheckFailed("release smoke check failed; see report_release_verdict")
    return core_table_counts(ctx)
