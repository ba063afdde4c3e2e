"""One function per query, each taking ``(spark, root)`` for a folder of raw inputs.

Three kinds:

* lazy views: plans over the raw Parquet inputs, nothing is run or stored;
* stored results: the same plans, written to the table store under the
  table's name and returned as read back;
* jobs: stage runs from :mod:`basketry.plans.stages`, which resume any
  unfinished stage they read from, then return their report.

Learned tables (segments, model scores) come from the stage jobs, because
they depend on a fit that must be done once and shared.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.common import bounded_tasks, count_rows, union_all
from basketry.operators import (actions, baskets, cleaning, input_checks, layout, loyalty, models, next_basket, olap,
                                prior_features, quality, reports, retention, rhythm, segments, timestamped)
from basketry.plans import stages
from basketry.plans.layers import Layers
from basketry.sources import csv_inputs, raw, sampling
from basketry.sources.store import TableStore, code_fingerprint
from basketry.streaming import merge, replay, tracking


def _ctx(spark: SparkSession, root: str) -> stages.Context:
    return stages.Context(spark, root)


def _store(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    """Store a query's table beside the pipeline's own tables, not over them."""
    with bounded_tasks(spark):
        return TableStore.for_inputs(spark, root, area="queries").publish(name, df)


def _job(spark: SparkSession, root: str, stage: str) -> DataFrame:
    return stages.run_stage(_ctx(spark, root), stage)


def _after(spark: SparkSession, root: str, *needed: str) -> stages.Context:
    ctx = _ctx(spark, root)
    for stage in needed:
        stages.ensure_stage(ctx, stage)
    return ctx


# -- checks and imports -----------------------------------------------------------------------
def report_data_quality(spark, root):
    """Count rows that fail the input checks; the rows themselves go to ``quarantine``."""
    inputs = {name: raw.read_raw(spark, root, name) for name in input_checks.CHECKS}
    failing = _store(spark, root, "quarantine", input_checks.failing_rows(inputs))
    return _store(spark, root, "report_data_quality", input_checks.report_data_quality(inputs, failing))


def profile_inputs(spark, root):
    """Gaps, different values and the weight of the commonest one, for every column of the raw inputs."""
    return _store(spark, root, "report_input_profile", input_checks.profile_columns(
        {name: raw.read_raw(spark, root, name) for name in raw.CORE_INPUTS}))


def ingest_csv_inputs(spark, root):
    """Store the six raw inputs from ``<root>/<name>.csv`` as typed tables."""
    return csv_inputs.ingest_csv_inputs(spark, root, TableStore.for_inputs(spark, root, area="csv"))


def import_timestamped_sales(spark, root):
    """Derive numbered orders and reorder flags from purchase times alone.

    Stores the orders and lines, and sets aside orders without a time and lines without a timed
    order, counted in ``report_import``.
    """
    L = Layers(spark, root)
    times, lines = L.raw("order_times"), L.order_lines.select("order_id", "product_id")
    numbered = _store(spark, root, "import_order_numbers", timestamped.number_orders(L.clean_orders, times))
    flagged = _store(spark, root, "import_order_lines", timestamped.flag_reordered(lines, numbered))
    aside = {"orders_without_time": L.clean_orders.join(numbered, "order_id", "left_anti").select("order_id", "user_id"),
             "lines_without_timed_order": timestamped.lines_without_order(lines, numbered)}
    counts = [count_rows(_store(spark, root, f"import_{name}", rows), name) for name, rows in aside.items()]
    _store(spark, root, "report_import", union_all(counts))
    return _store(spark, root, "import_orders", timestamped.measure_orders(numbered, flagged))


# -- sources and sampling ---------------------------------------------------------------
def audit_inputs(spark: SparkSession, root: str) -> DataFrame:
    return raw.audit_inputs(spark, root, raw.CORE_INPUTS)


def sample_users(spark: SparkSession, root: str, modulus: int = 10, remainder: int = 0) -> DataFrame:
    return sampling.sample_users(raw.read_raw(spark, root, "shop_orders"), modulus, remainder)


def sample_order_lines(spark: SparkSession, root: str, modulus: int = 10,
                       remainder: int = 0) -> DataFrame:
    orders = sample_users(spark, root, modulus, remainder)
    return sampling.sample_order_lines(orders, raw.read_raw(spark, root, "order_products_prior"),
                                       raw.read_raw(spark, root, "order_products_train"))


def sample_manifest(spark: SparkSession, root: str, modulus: int = 10, remainder: int = 0) -> DataFrame:
    """Write and return the one record that describes a user sample."""
    orders = sample_users(spark, root, modulus, remainder)
    lines = sample_order_lines(spark, root, modulus, remainder)
    return _store(spark, root, "sample_manifest", sampling.sample_manifest(orders, lines, modulus, remainder))


def sample_users_dataset(spark: SparkSession, root: str, modulus: int = 10,
                         remainder: int = 0) -> DataFrame:
    """Write a complete user sample (orders, lines, lookups whole) and its manifest."""
    raw.require_inputs(spark, root, raw.CORE_INPUTS)
    store = TableStore.for_inputs(spark, root, area=f"sample-{modulus}-{remainder}")
    orders = store.publish("shop_orders", sample_users(spark, root, modulus, remainder))
    lines = sampling.sample_order_lines(orders, raw.read_raw(spark, root, "order_products_prior"),
                                        raw.read_raw(spark, root, "order_products_train"))
    lines = store.publish("sampled_order_lines", lines)
    for split in ("prior", "train"):
        store.publish(f"order_products_{split}",
                      lines.filter(F.col("source_split") == split).drop("source_split"))
    for name in raw.LOOKUP_INPUTS:
        store.publish(name, raw.read_raw(spark, root, name))
    return store.publish("sample_manifest", sampling.sample_manifest(orders, lines, modulus, remainder))


def split_round_robin(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Deal clean orders round robin into batch outputs and count rows per batch."""
    store = TableStore.for_inputs(spark, root)
    orders = store.publish("silver_orders", Layers(spark, root).clean_orders)
    split = sampling.split_round_robin(orders, "order_id", batches)
    folder = store.scratch("round_robin_batches")
    sampling.write_batches(split, folder, batches)
    written = spark.read.parquet(folder)
    return sampling.batch_counts(written, batches)


# -- silver -------------------------------------------------------------------------------
def clean_orders(spark, root):
    return _store(spark, root, "silver_orders", Layers(spark, root).clean_orders)


def enrich_products(spark, root):
    return _store(spark, root, "silver_products_enriched", Layers(spark, root).enriched_products)


def union_order_lines(spark, root):
    return Layers(spark, root).order_lines


def enrich_order_lines(spark, root):
    return _store(spark, root, "silver_order_items", Layers(spark, root).enriched_lines)


def order_history(spark, root):
    return Layers(spark, root).order_history


def user_history(spark, root):
    return _store(spark, root, "silver_user_history", Layers(spark, root).user_history)


# -- gold ---------------------------------------------------------------------------------
def dim_product(spark, root):
    return _store(spark, root, "dim_product", Layers(spark, root).dim_product)


def dim_aisle(spark, root):
    return _store(spark, root, "dim_aisle", Layers(spark, root).dim_aisle)


def dim_department(spark, root):
    return _store(spark, root, "dim_department", Layers(spark, root).dim_department)


def dim_order_slot(spark, root):
    return _store(spark, root, "dim_order_slot", Layers(spark, root).dim_order_slot)


def fact_order_items(spark, root):
    return _store(spark, root, "fact_order_items", Layers(spark, root).fact_order_items)


def fact_orders(spark, root):
    return _store(spark, root, "fact_orders", Layers(spark, root).fact_orders)


def user_order_features(spark, root):
    return Layers(spark, root).user_order_features


def user_feature_mart(spark, root):
    return _store(spark, root, "mart_user_features", Layers(spark, root).user_feature_mart)


# -- OLAP ---------------------------------------------------------------------------------
def demand_cube(spark, root):
    return _store(spark, root, "report_olap_cube", olap.demand_cube(Layers(spark, root).fact_order_items))


def approx_demand_cube(spark, root):
    return olap.approx_demand_cube(Layers(spark, root).fact_order_items)


def slot_rollup(spark, root):
    return _store(spark, root, "report_olap_rollup", olap.slot_rollup(Layers(spark, root).fact_orders))


def daypart_department_baskets(spark, root):
    L = Layers(spark, root)
    return _store(spark, root, "report_olap_basket",
                  olap.daypart_department_baskets(L.fact_order_items, L.fact_orders, L.dim_order_slot))


def validate_cube(spark, root):
    L = Layers(spark, root)
    return _store(spark, root, "report_olap_validation",
                  olap.validate_cube(olap.demand_cube(L.fact_order_items), L.fact_order_items))


# -- baskets ------------------------------------------------------------------------------
def _baskets(spark, root) -> DataFrame:
    """The baskets, stored, since every way to mine them reads them several times."""
    return _store(spark, root, "mart_baskets", baskets.build_baskets(Layers(spark, root).fact_order_items))


def _rules(spark, root) -> DataFrame:
    p = stages.Params()
    return _store(spark, root, "mart_association_rules", baskets.association_rules(
        _baskets(spark, root), p.min_support, p.min_confidence, p.min_pair_count))


def build_baskets(spark, root):
    return baskets.require_baskets(_baskets(spark, root))


def item_frequencies(spark, root):
    return baskets.item_frequencies(_baskets(spark, root))


def pair_counts(spark, root):
    return baskets.pair_counts(_baskets(spark, root))


def association_rules(spark, root):
    found = baskets.require_baskets(_baskets(spark, root))
    p = stages.Params()
    return _store(spark, root, "mart_association_rules", baskets.association_rules(
        found, p.min_support, p.min_confidence, p.min_pair_count))


def mine_association_rules(spark, root):
    ctx = _after(spark, root, "build_star_schema")
    stages.run_stage(ctx, "mine_association_rules")
    return ctx.table("mart_association_rules")


def strongest_rules(spark, root):
    return baskets.strongest_rules(_rules(spark, root))


def recommend_for_basket(spark, root):
    return baskets.recommend_for_basket(_rules(spark, root), Layers(spark, root).dim_product)


def recommend_for_all_users(spark, root):
    L = Layers(spark, root)
    return _store(spark, root, "mart_user_recommendations",
                  baskets.recommend_for_all_users(_rules(spark, root), L.fact_order_items, L.dim_product))


def cross_sell_audience(spark, root):
    """Whom a campaign can reach per rule: users who bought its first product but never the second."""
    L = Layers(spark, root)
    return baskets.cross_sell_audience(_rules(spark, root), L.fact_order_items, L.dim_product)


def rule_summary(spark, root):
    return quality.rule_summary(_rules(spark, root))


# -- segments and models --------------------------------------------------------------------
def standardize_features(spark, root):
    return segments.standardize_features(Layers(spark, root).user_feature_mart)


def score_cluster_counts(spark, root):
    return _after(spark, root, "segment_customers").table("report_cluster_k_scores")


def assign_segments(spark, root):
    return _after(spark, root, "segment_customers").table("mart_user_segments")


def segment_customers(spark, root):
    return _job(spark, root, "segment_customers")


def segment_profiles(spark, root):
    return _after(spark, root, "segment_customers").table("report_cluster_profiles")


def named_cluster_profiles(spark, root):
    return reports.named_cluster_profiles(segment_profiles(spark, root))


def segment_sizes(spark, root):
    return reports.segment_sizes(named_cluster_profiles(spark, root))


def segment_actions(spark, root):
    return actions.segment_actions(named_cluster_profiles(spark, root))


def label_power_users(spark, root):
    return models.label_power_users(Layers(spark, root).user_feature_mart)


def approx_power_user_threshold(spark, root):
    return models.approx_power_user_threshold(Layers(spark, root).user_feature_mart)


def train_test_split(spark, root):
    mart = Layers(spark, root).user_feature_mart.select("user_id")
    return models.train_test_split(mart, "user_id")


def classify_power_users(spark, root):
    return _after(spark, root, "train_power_user_classifier").table("mart_power_user_predictions")


def classifier_metrics(spark, root):
    return _after(spark, root, "train_power_user_classifier").table("report_classifier_metrics")


def feature_importance(spark, root):
    return _after(spark, root, "train_power_user_classifier").table(
        "report_classifier_feature_importance").orderBy(F.desc("importance"), "feature_name")


def train_power_user_classifier(spark, root):
    return _job(spark, root, "train_power_user_classifier")


def basket_regression_inputs(spark, root):
    ctx = _after(spark, root, "segment_customers")
    return models.basket_regression_inputs(ctx.table("fact_orders"), ctx.table("mart_user_segments"))


def predict_basket_size(spark, root):
    return _after(spark, root, "train_basket_size_regression").table("mart_basket_size_predictions")


def regression_metrics(spark, root):
    return _after(spark, root, "train_basket_size_regression").table("report_regression_metrics")


def train_basket_size_regression(spark, root):
    return _job(spark, root, "train_basket_size_regression")


# -- streaming ------------------------------------------------------------------------------
def replay_slice(spark, root):
    p = stages.Params()
    return replay.require_rows(replay.replay_slice(Layers(spark, root).fact_orders, p.replay_limit,
                                                   p.replay_batches))


def export_replay_batches(spark, root):
    """Write the replay slice as one headed file per batch into a new folder."""
    p = stages.Params()
    ctx = _ctx(spark, root)
    sliced = ctx.publish("stream_replay_slice", replay_slice(spark, root))
    folder = ctx.store.scratch("replay_files")
    replay.export_batches(sliced, folder, p.replay_batches)
    files = raw.read_typed_csv(spark, folder, raw.FEED_FILE_SCHEMA)
    return (files.join(sliced.select("order_id", "batch_id"), "order_id", "inner")
            .groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_written")).orderBy("batch_id"))


def _streamed_feed(ctx: stages.Context) -> DataFrame:
    """Land the order feed batch by batch and stream each into the slot measures."""
    folder, checkpoint = ctx.store.scratch("order_feed_files"), ctx.store.scratch("order_feed_checkpoint")
    replay.land_batches({folder: ctx.raw("order_feed")}, ctx.store.scratch("order_feed_batches"), lambda: stages.run_slot_stream(
        ctx, f"{folder}/*", raw.RAW_SCHEMAS["order_feed"], "parquet", "stream_feed_slot_metrics", checkpoint, files_per_trigger=None))
    return ctx.table("stream_feed_slot_metrics")


def stream_slot_metrics(spark, root):
    return _streamed_feed(_ctx(spark, root))


def batch_slot_metrics(spark, root):
    return replay.batch_slot_metrics(raw.read_raw(spark, root, "order_feed"))


def _feed_check(ctx: stages.Context) -> DataFrame:
    streamed = _streamed_feed(ctx)
    batch = replay.batch_slot_metrics(ctx.raw("order_feed"))
    return ctx.publish("report_feed_stream_validation", replay.reconcile_stream(batch, streamed))


def reconcile_stream(spark, root):
    check = _feed_check(_ctx(spark, root))
    replay.require_match(check)
    return check


def stream_health(spark, root):
    return reports.stream_health(_feed_check(_ctx(spark, root)))


def stream_validation_detail(spark, root):
    return reports.stream_validation_detail(_feed_check(_ctx(spark, root)))


def replay_order_stream(spark, root):
    return _job(spark, root, "replay_order_stream")


def _follow(spark: SparkSession, root: str, name: str, feeds: tuple, track) -> str:
    """Land the named feeds file by file and call ``track(streams, folder)`` after each; returns the folder.

    The folder holds the landed files and whatever ``track`` keeps there. Its name follows from the feeds' files, so
    a call after a stop goes on from the stream's checkpoint, and new feed files start anew.
    """
    store = TableStore.for_inputs(spark, root, area="feed")
    version = hashlib.sha1(f"{code_fingerprint()}:{raw.files_fingerprint(spark, root, feeds)}".encode()).hexdigest()[:12]
    folder = f"{store.root}/streams/{name}-{version}"
    landed = {f"{folder}/{feed}": raw.read_raw(spark, root, feed) for feed in feeds}
    streams = lambda: [replay.read_order_stream(spark, f"{folder}/{feed}/*", raw.RAW_SCHEMAS[feed], files_per_trigger=None, fmt="parquet")
                       for feed in feeds]
    replay.land_batches(landed, store.scratch("landing"), lambda: track(streams(), folder))
    return folder


def _merged_feed(spark: SparkSession, root: str, store: TableStore, feed: str, reduce) -> DataFrame:
    """Land a feed file by file and merge each into a stored table."""
    table = lambda folder: folder.rsplit("/", 1)[-1]
    folder = _follow(spark, root, f"{feed}_merged", (feed,), lambda streams, folder: merge.merge_stream(
        streams[0], store, table(folder), reduce, f"{folder}/checkpoint"))
    return merge.merged_table(store, table(folder), reduce)


def merge_order_feed(spark, root):
    """The latest version of every order in the feed, updated file by file."""
    store = TableStore.for_inputs(spark, root, area="feed")
    return _merged_feed(spark, root, store, "order_feed", merge.latest_versions)


def stream_order_corrections(spark, root):
    """Which details of an order changed when the feed sent it again."""
    folder = _follow(spark, root, "corrections", ("order_feed",), lambda streams, folder: tracking.track_corrections(
        streams[0], f"{folder}/log", f"{folder}/checkpoint"))
    return _store(spark, root, "report_order_corrections", tracking.corrections(spark.read.parquet(f"{folder}/log")))


def stream_order_completeness(spark, root):
    """Whether all lines of each order of the feed arrived within the hour.

    Orders of which only lines arrived are set aside in ``lines_without_order``.
    """
    folder = _follow(spark, root, "completeness", ("order_feed", "order_feed_lines"), lambda streams, folder: tracking.track_completeness(
        *streams, f"{folder}/log", f"{folder}/checkpoint"))
    orders, aside = tracking.completeness(spark.read.parquet(f"{folder}/log"))
    _store(spark, root, "lines_without_order", aside)
    return _store(spark, root, "report_order_completeness", orders)


def feed_lines_as_sent(spark, root):
    """Each line of the feed with the slot and size of its order as known when the line came."""
    lines, orders = (raw.read_raw(spark, root, name) for name in ("order_feed_lines", "order_feed"))
    return merge.lines_as_sent(lines, orders, ["order_dow", "order_hour_of_day", "basket_size"])


def stream_hourly_intake(spark, root):
    """Orders that the feed brings per clock hour, and the rows that came after the hour was closed."""
    def track(streams, folder):
        tracking.track_intake(streams[0], f"{folder}/counted", f"{folder}/checkpoint")
        tracking.track_arrivals(streams[0], f"{folder}/arrived", f"{folder}/arrivals_checkpoint")

    folder = _follow(spark, root, "intake", ("order_feed",), track)
    return _store(spark, root, "report_hourly_intake", tracking.hourly_intake(
        spark.read.parquet(f"{folder}/counted"), spark.read.parquet(f"{folder}/arrived")))


def stream_department_demand(spark, root):
    """Items and orders of the live feed per weekday, hour and department.

    Lines whose order has not arrived are set aside in ``feed_lines_without_order``.
    """
    store = TableStore.for_inputs(spark, root, area="feed")
    orders = _merged_feed(spark, root, store, "order_feed", merge.latest_versions)
    lines = _merged_feed(spark, root, store, "order_feed_lines", merge.distinct_lines)
    store.publish("feed_lines_without_order", lines.join(orders, "order_id", "left_anti"))
    return store.publish("report_department_demand",
                         merge.department_demand(lines, orders, Layers(spark, root).dim_product))


# -- layout ---------------------------------------------------------------------------------
def department_hour_distribution(spark, root):
    return layout.department_hour_distribution(Layers(spark, root).fact_order_items)


def user_basket_summary(spark, root):
    return layout.user_basket_summary(Layers(spark, root).fact_orders)


def table_statistics(spark, root):
    ctx = _after(spark, root, "build_star_schema")
    ctx.store.attach(["fact_order_items", "fact_orders"])
    return ctx.publish("report_table_statistics",
                       layout.table_statistics(spark, ["fact_order_items", "fact_orders"]))


def cluster_table(spark, root):
    store = TableStore.for_inputs(spark, root)
    path = store.new_path("fact_order_items_clustered")
    items = fact_order_items(spark, root)
    with bounded_tasks(spark):
        layout.cluster_table(items, ["product_id", "department_id"], path, stages.Params().cluster_files, tiebreak=["order_id"])
    return store.commit("fact_order_items_clustered", path)


def timing_summary(spark, root):
    return _store(spark, root, "report_timing_summary",
                  layout.timing_summary(raw.read_raw(spark, root, "stage_timings")))


def optimize_fact_layout(spark, root):
    return _job(spark, root, "optimize_fact_layout")


# -- reports --------------------------------------------------------------------------------
def table_counts(spark, root):
    ctx = _after(spark, root, "ingest_raw_orders", "build_silver_layer", "build_star_schema",
                 "mine_association_rules", "segment_customers", "train_power_user_classifier",
                 "replay_order_stream", "optimize_fact_layout")
    return stages.core_table_counts(ctx)


def kpi_summary(spark, root):
    ctx = _after(spark, root, "mine_association_rules", "replay_order_stream")
    return reports.kpi_summary(ctx.table("fact_orders"), ctx.table("fact_order_items"),
                               ctx.table("mart_association_rules"),
                               ctx.table("report_stream_validation"))


def orders_by_day(spark, root):
    return reports.orders_by_day(olap.slot_rollup(Layers(spark, root).fact_orders))


def department_totals(spark, root):
    L = Layers(spark, root)
    return reports.department_totals(olap.demand_cube(L.fact_order_items), L.dim_department)


def hourly_order_pattern(spark, root):
    return reports.hourly_order_pattern(olap.slot_rollup(Layers(spark, root).fact_orders))


def avg_basket_by_hour(spark, root):
    return reports.avg_basket_by_hour(Layers(spark, root).fact_orders)


def _daypart_baskets(L: Layers) -> DataFrame:
    return olap.daypart_department_baskets(L.fact_order_items, L.fact_orders, L.dim_order_slot)


def daypart_basket_top_departments(spark, root):
    L = Layers(spark, root)
    return reports.daypart_basket_top_departments(_daypart_baskets(L), L.dim_department)


def top_products(spark, root):
    L = Layers(spark, root)
    return reports.top_products(L.fact_order_items, L.dim_product)


def top_rules(spark, root):
    return reports.top_rules(_rules(spark, root), Layers(spark, root).dim_product)


def available_seed_products(spark, root):
    return reports.available_seed_products(_rules(spark, root), Layers(spark, root).dim_product)


def seed_recommendations(spark, root):
    return reports.seed_recommendations(_rules(spark, root), Layers(spark, root).dim_product)


def cluster_k_scores(spark, root):
    return reports.cluster_k_scores(score_cluster_counts(spark, root))


def olap_validation_summary(spark, root):
    L = Layers(spark, root)
    return reports.olap_validation_summary(
        olap.validate_cube(olap.demand_cube(L.fact_order_items), L.fact_order_items))


def optimize_comparison(spark, root):
    return reports.optimize_comparison(layout.timing_summary(raw.read_raw(spark, root, "stage_timings")))


def optimize_raw_timings(spark, root):
    return reports.optimize_raw_timings(raw.read_raw(spark, root, "stage_timings"))


def exploratory_metrics(spark, root):
    ctx = _after(spark, root, "train_power_user_classifier", "train_basket_size_regression")
    return reports.exploratory_metrics(ctx.table("report_classifier_metrics"),
                                       ctx.table("report_regression_metrics"))


def ranked_feature_importance(spark, root):
    return reports.ranked_feature_importance(feature_importance(spark, root))


def publish_report_pack(spark, root):
    return _job(spark, root, "publish_report_pack")


# -- loyalty ------------------------------------------------------------------------------
def reorder_rate_by_department(spark, root):
    L = Layers(spark, root)
    return loyalty.reorder_rate_by_department(L.fact_order_items, L.dim_order_slot, L.dim_department)


def basket_size_distribution(spark, root):
    return loyalty.basket_size_distribution(Layers(spark, root).fact_orders)


def repeat_purchase_gap(spark, root):
    return loyalty.repeat_purchase_gap(Layers(spark, root).fact_order_items)


def department_affinity(spark, root):
    L = Layers(spark, root)
    return loyalty.department_affinity(L.fact_order_items, L.dim_department)


def user_churn_risk(spark, root):
    L = Layers(spark, root)
    return retention.user_churn_risk(L.clean_orders, L.raw("order_times"))


def cohort_retention(spark, root):
    L = Layers(spark, root)
    return retention.cohort_retention(L.clean_orders, L.raw("order_times"))


def shopping_spells(spark, root):
    """Each user's spells of orders between long pauses."""
    L = Layers(spark, root)
    return rhythm.shopping_spells(L.clean_orders, L.raw("order_times"))


def checkout_peaks(spark, root):
    """The most orders placed within ten minutes, for each day."""
    L = Layers(spark, root)
    return rhythm.checkout_peaks(L.clean_orders, L.raw("order_times"))


def inventory_watchlist(spark, root):
    """How many users are due to buy each product again in the coming week."""
    L = Layers(spark, root)
    return _store(spark, root, "report_inventory_watchlist", rhythm.products_due(
        L.fact_order_items, L.clean_orders, L.raw("order_times"), L.dim_product))


def prior_order_features(spark, root):
    L = Layers(spark, root)
    return _store(spark, root, "mart_prior_order_features",
                  prior_features.prior_order_features(L.clean_orders, L.fact_orders))


def mine_multi_item_rules(spark, root):
    p = stages.Params()
    return _store(spark, root, "mart_two_item_rules",
                  baskets.two_item_rules(build_baskets(spark, root), p.min_support, p.min_confidence))


def frequent_itemsets(spark, root):
    """Product sets of any size that many baskets hold."""
    return _store(spark, root, "mart_frequent_itemsets", baskets.frequent_itemsets(build_baskets(spark, root), stages.Params().min_support))


# -- predictions without leaks --------------------------------------------------------------
def predict_next_basket(spark, root):
    """For every open order, the products its user bought before, ranked by the chance of buying them again.

    Learns from orders whose lines are known. Stores the histories, the predictions and, in
    ``report_next_basket_metrics``, how they fare on users kept out of the fit.
    """
    L = Layers(spark, root)
    orders = _store(spark, root, "next_basket_orders", L.clean_orders)
    known, open_ = (next_basket.orders_of_split(orders, split).select("order_id") for split in ("train", "test"))
    lines = L.fact_order_items.select("order_id", "product_id", "add_to_cart_order")
    # What an open order holds is what is asked, so no history may use it.
    lines = _store(spark, root, "next_basket_lines", lines.join(open_, "order_id", "left_anti"))
    labelled = _store(spark, root, "next_basket_labelled", next_basket.label_purchases(
        next_basket.purchase_histories(known, orders, lines), lines))
    learned, kept_out = next_basket.split_users(labelled)
    model = next_basket.fit_purchases(learned)
    _store(spark, root, "report_next_basket_metrics", next_basket.purchase_metrics(next_basket.score_purchases(kept_out, model)))
    scored = next_basket.score_purchases(next_basket.purchase_histories(open_, orders, lines), model)
    return _store(spark, root, "mart_next_basket", next_basket.rank_products(scored))


def train_prior_only_models(spark, root):
    """The power-user and basket-size models on features that were known before each order.

    Stores what both models saw and predicted, each row with the version of its model, and their metrics.
    """
    p, L = stages.Params(), Layers(spark, root)
    mart = _store(spark, root, "mart_user_features", L.user_feature_mart)
    features = prior_order_features(spark, root)
    scores = {}

    labelled = models.label_power_users(mart, q=p.power_quantile)
    users = prior_features.order_of_user(features).join(labelled, "user_id")
    split = models.train_test_split(users, "user_id", p.train_share, p.seed)
    train, test = (split.filter(F.col("split") == side) for side in ("train", "test"))
    scored, tree = models.classify_power_users(train, test, prior_features.HABITS, max_depth=p.tree_depth, seed=p.seed)
    scored = test.select("user_id", *prior_features.HABITS).join(scored, "user_id")
    scores["power_user"] = _store(spark, root, "mart_prior_only_power_users", models.with_version(scored, tree.toDebugString))

    columns = [*prior_features.OWN, *prior_features.HABITS]
    split = models.train_test_split(features.filter(F.col("basket_size").isNotNull()), "order_id", p.train_share, p.seed)
    train, test = (split.filter(F.col("split") == side) for side in ("train", "test"))
    scored, line = models.predict_basket_size(train, test, columns, p.reg_param, p.reg_max_iter)
    scored = test.select("order_id", *columns).join(scored, "order_id")
    version = f"{line.intercept} {line.coefficients.toArray().tolist()}"
    scores["basket_size"] = _store(spark, root, "mart_prior_only_basket_sizes", models.with_version(scored, version))

    return _store(spark, root, "report_prior_only_metrics", models.classifier_metrics(scores["power_user"], labelled)
                  .unionByName(models.regression_metrics(scores["basket_size"], train)))


# -- reviews and actions --------------------------------------------------------------------
def feature_summary(spark, root):
    return actions.feature_summary(Layers(spark, root).user_feature_mart)


def metric_review(spark, root):
    ctx = _after(spark, root, "train_power_user_classifier", "train_basket_size_regression")
    return ctx.publish("report_metric_review", actions.metric_review(
        ctx.table("report_classifier_metrics"), ctx.table("report_regression_metrics"),
        ctx.raw("glossary"))).orderBy("analysis_lane", "metric_name")


def importance_review(spark, root):
    ctx = _after(spark, root, "train_power_user_classifier")
    return ctx.publish("report_importance_review", actions.importance_review(
        ctx.table("report_classifier_feature_importance"), ctx.raw("glossary"))).orderBy(F.desc("importance"), "feature_name")


def daypart_opportunities(spark, root):
    L = Layers(spark, root)
    return _store(spark, root, "report_daypart_opportunities",
                  actions.daypart_opportunities(_daypart_baskets(L), L.dim_department))


def peak_order_windows(spark, root):
    return _store(spark, root, "report_peak_order_windows",
                  actions.peak_order_windows(olap.slot_rollup(Layers(spark, root).fact_orders)))


def review_predictive_results(spark, root):
    return _job(spark, root, "review_predictive_results")


def review_prescriptive_actions(spark, root):
    return _job(spark, root, "review_prescriptive_actions").orderBy(F.desc("users_in_cluster"), "cluster_id")


# -- quality and release ----------------------------------------------------------------------
def ingest_raw_orders(spark, root):
    return _job(spark, root, "ingest_raw_orders")


def build_silver_layer(spark, root):
    return _job(spark, root, "build_silver_layer")


def build_star_schema(spark, root):
    return _job(spark, root, "build_star_schema")


def run_olap_reports(spark, root):
    return _job(spark, root, "run_olap_reports")


def report_table_audit(spark, root):
    ctx = _after(spark, root, "run_olap_reports", "segment_customers", "train_power_user_classifier",
                 "train_basket_size_regression", "replay_order_stream", "optimize_fact_layout")
    ctx.store.attach(stages.REQUIRED_REPORT_TABLES)
    return quality.report_table_audit(spark, stages.REQUIRED_REPORT_TABLES)


def validation_gate(spark, root):
    ctx = _after(spark, root, "run_olap_reports", "replay_order_stream")
    return quality.validation_gate(ctx.table("report_stream_validation"),
                                   ctx.table("report_olap_validation"))


def release_smoke_check(spark, root):
    return _job(spark, root, "release_smoke_check")


def full_rebuild(spark, root):
    return stages.full_rebuild(_ctx(spark, root))
