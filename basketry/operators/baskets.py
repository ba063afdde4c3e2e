"""Basket mining: baskets, item and pair counts, one-to-one rules and recommendations.

Rule metrics for a rule a -> b over N baskets of two or more distinct products:
``support = n_ab / N``, ``confidence = n_ab / n_a``, ``lift = confidence / (n_b / N)``.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.common import broadcast_if_small, top_k, union_all
from basketry.sources.store import TableStore, shared_root

RULE_COLS = ["antecedent", "consequent", "antecedent_product_id", "consequent_product_id",
             "pair_order_count", "antecedent_order_count", "consequent_order_count",
             "support", "confidence", "lift", "antecedent_size", "consequent_size"]

# Baskets with more distinct products than this are paired chunk by chunk, so
# no single task generates the quadratic pair set of a very large basket.
PAIR_CHUNK = 512

# Pairs that one task forms and counts; each takes up to 100 bytes of its memory.
PAIRS_PER_TASK = 10_000_000

# Lowest support at which the frequent products are few by definition: 10,000 times the mean basket size.
BROADCAST_SUPPORT = 1e-4
# Lowest support at which they are so few, 500 times the mean basket size, that each basket is compared with their list.
LISTED_SUPPORT = 2e-3


class NoBasketsError(ValueError):
    """No order holds enough distinct products to mine."""


def build_baskets(fact_items: DataFrame, min_size: int = 2) -> DataFrame:
    """Distinct products per order, ascending, for orders with at least ``min_size``."""
    baskets = (fact_items.filter(F.col("product_id").isNotNull())
               .groupBy("order_id")
               .agg(F.array_sort(F.collect_set("product_id")).alias("items")))
    return (baskets.withColumn("basket_size", F.size("items").cast("int"))
            .filter(F.col("basket_size") >= min_size))


def require_baskets(baskets: DataFrame) -> DataFrame:
    """Fail when no order qualifies as a basket."""
    if baskets.isEmpty():
        raise NoBasketsError("no order holds two or more distinct products")
    return baskets


def item_frequencies(baskets: DataFrame) -> DataFrame:
    """Number of baskets holding each product."""
    return (baskets.select(F.explode("items").alias("product_id"))
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("item_order_count")))


def _half_pair_counts(baskets: DataFrame, chunk: int = PAIR_CHUNK) -> DataFrame:
    """Counts of unordered pairs (a < b); baskets must hold sorted distinct items.

    A basket of up to ``chunk`` items yields its pairs from its own row: each
    item at position i is paired with the items after it, using two
    generators (``posexplode`` then ``explode`` of a slice) that stay inside
    generated code.  A larger basket is cut into about ``size / chunk``
    chunks by a hash of the product; every pair of chunks (including a chunk
    with itself) becomes its own row and is spread over tasks before its
    pairs are generated, so each unordered pair is still emitted exactly
    once but no task does more than ``chunk``-squared work for one basket.
    Pairs are counted with a map-side combine.
    """
    sized = baskets.filter(F.size("items") >= 2)
    small = sized.filter(F.size("items") <= chunk)
    direct = (small.select("items", F.posexplode("items").alias("i", "a"))
              .select("a", F.explode(F.expr("slice(items, i + 2, size(items))")).alias("b")))

    large = sized.filter(F.size("items") > chunk)
    k = F.ceil(F.size("items") / F.lit(chunk)).cast("int")
    members = (large.select("order_id", k.alias("_k"), F.explode("items").alias("p"))
               .withColumn("_c", F.pmod(F.xxhash64("p"), F.col("_k")).cast("int")))
    chunks = (members.groupBy("order_id", "_c")
              .agg(F.array_sort(F.collect_list("p")).alias("items")))
    left = chunks.select("order_id", F.col("_c").alias("_c1"), F.col("items").alias("_x"))
    right = chunks.select("order_id", F.col("_c").alias("_c2"), F.col("items").alias("_y"))
    chunk_pairs = (left.join(right, "order_id").filter(F.col("_c1") <= F.col("_c2"))
                   .repartition("order_id", "_c1", "_c2"))
    same = (chunk_pairs.filter(F.col("_c1") == F.col("_c2"))
            .select(F.col("_x").alias("items"))
            .select("items", F.posexplode("items").alias("i", "a"))
            .select("a", F.explode(F.expr("slice(items, i + 2, size(items))")).alias("b")))
    across = (chunk_pairs.filter(F.col("_c1") < F.col("_c2"))
              .select("_y", F.explode("_x").alias("x"))
              .select("x", F.explode("_y").alias("y"))
              .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
    pairs = direct.unionByName(same).unionByName(across)
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def _mirror(half: DataFrame) -> DataFrame:
    fwd = half.select(F.col("a").alias("antecedent_product_id"),
                      F.col("b").alias("consequent_product_id"),
                      F.col("n").alias("pair_order_count"))
    back = half.select(F.col("b").alias("antecedent_product_id"),
                       F.col("a").alias("consequent_product_id"),
                       F.col("n").alias("pair_order_count"))
    return fwd.unionByName(back)


def _deal_by_pairs(baskets: DataFrame, chunk: int, pairs_per_task: int) -> DataFrame:
    """The baskets in as many tasks as their pairs need; a few stored megabytes of baskets can hold a hundred million."""
    size = F.least(F.size("items"), F.lit(chunk)).cast("bigint")
    pairs = baskets.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    tasks = max(baskets.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs / pairs_per_task))
    return baskets.repartition(tasks, "order_id")


def pair_counts(baskets: DataFrame, chunk: int = PAIR_CHUNK, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Baskets holding each ordered pair of different products, both directions.

    Pairs are generated once as a < b, counted with a map-side combine, and
    mirrored; no basket is capped, so cost grows with the sum of squared
    basket sizes. ``baskets`` should be stored, as their pairs are added up
    first to deal them out.
    """
    return _mirror(_half_pair_counts(_deal_by_pairs(baskets, chunk, pairs_per_task), chunk))


def _frequent_part(baskets: DataFrame, frequent: DataFrame, min_support: float) -> DataFrame:
    """The baskets reduced to the products of ``frequent``, those that reach ``min_support``.

    At most mean basket size / ``min_support`` products do, whatever the number of baskets. From ``LISTED_SUPPORT``
    on each basket is compared with their list where it stands, so no line is shuffled. Below, lines are joined to the
    products, by broadcast from ``BROADCAST_SUPPORT`` on, and gathered again.
    """
    products = frequent.select("product_id")
    if min_support >= LISTED_SUPPORT:
        listed = products.agg(F.collect_list("product_id")).scalar()
        return baskets.select("order_id", F.array_intersect("items", listed).alias("items"))
    if min_support >= BROADCAST_SUPPORT:
        products = F.broadcast(products)
    kept = baskets.select("order_id", F.explode("items").alias("product_id")).join(products, "product_id", "left_semi")
    return kept.groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("items"))


def association_rules(baskets: DataFrame, min_support: float = 0.005,
                      min_confidence: float = 0.2, min_pair_count: int = 1,
                      chunk: int = PAIR_CHUNK) -> DataFrame:
    """One-item-to-one-item rules with support, confidence and lift.

    Thresholds are inclusive; lift is not filtered.  A pair is never more
    frequent than either of its items, so items below the support and pair
    floors are dropped from the baskets before pairs are generated; this is
    exact and keeps the pair count from growing with rare products.
    """
    n_baskets = baskets.agg(F.count(F.lit(1)).cast("double")).scalar()
    freq = item_frequencies(baskets)
    candidates = baskets
    if min_support > 0 or min_pair_count > 1:
        candidates = _frequent_part(baskets, freq.filter(
            (F.col("item_order_count") / n_baskets >= F.lit(min_support))
            & (F.col("item_order_count") >= F.lit(min_pair_count))), min_support)
    half = _half_pair_counts(candidates, chunk)
    if min_pair_count > 1:
        half = half.filter(F.col("n") >= F.lit(min_pair_count))
    pairs = _mirror(half)
    a_freq = freq.select(F.col("product_id").alias("antecedent_product_id"),
                         F.col("item_order_count").alias("antecedent_order_count"))
    b_freq = freq.select(F.col("product_id").alias("consequent_product_id"),
                         F.col("item_order_count").alias("consequent_order_count"))
    rules = (pairs.join(a_freq, "antecedent_product_id", "inner")
             .join(b_freq, "consequent_product_id", "inner"))
    support = F.col("pair_order_count") / n_baskets
    confidence = F.col("pair_order_count") / F.col("antecedent_order_count")
    rules = (rules.withColumn("support", support)
             .withColumn("confidence", confidence)
             .withColumn("lift", F.col("confidence") / (F.col("consequent_order_count") / n_baskets))
             .filter((F.col("support") >= F.lit(min_support))
                     & (F.col("confidence") >= F.lit(min_confidence))
                     & (F.col("pair_order_count") >= F.lit(min_pair_count))))
    return rules.select(
        F.array("antecedent_product_id").alias("antecedent"),
        F.array("consequent_product_id").alias("consequent"),
        "antecedent_product_id", "consequent_product_id", "pair_order_count",
        "antecedent_order_count", "consequent_order_count", "support", "confidence", "lift",
        F.lit(1).cast("int").alias("antecedent_size"),
        F.lit(1).cast("int").alias("consequent_size"))


def two_item_rules(baskets: DataFrame, min_support: float = 0.005,
                   min_confidence: float = 0.2) -> DataFrame:
    """Rules from two products to a third, with support, confidence and lift.

    Thresholds are inclusive; lift is not filtered.  Three products are never together more often
    than two of them, so products and then pairs below the support are dropped before triples
    are formed.  A basket's triples are formed per first product, from the products it makes a
    frequent pair with.
    """
    n_baskets = baskets.agg(F.count(F.lit(1)).cast("double")).scalar()
    freq = item_frequencies(baskets)
    enough = lambda count: F.col(count) / n_baskets >= F.lit(min_support)
    candidates = _frequent_part(baskets, freq.filter(enough("item_order_count")), min_support)
    pairs = _half_pair_counts(candidates).filter(enough("n"))
    together = (candidates.select("order_id", "items", F.posexplode("items").alias("i", "a"))
                .select("order_id", "a", F.explode(F.expr("slice(items, i + 2, size(items))")).alias("b"))
                .join(broadcast_if_small(pairs.select("a", "b")), ["a", "b"], "left_semi"))
    partners = together.groupBy("order_id", "a").agg(F.array_sort(F.collect_list("b")).alias("items"))
    triples = (partners.select("a", "items", F.posexplode("items").alias("i", "b"))
               .select("a", "b", F.explode(F.expr("slice(items, i + 2, size(items))")).alias("c"))
               .groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("itemset_order_count"))
               .filter(enough("itemset_order_count")))
    # Each of the three products completes the other two.
    splits = F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b"), F.col(z).alias("c"))
                       for x, y, z in (("a", "b", "c"), ("a", "c", "b"), ("b", "c", "a"))])
    rules = (triples.select(F.explode(splits).alias("s"), "itemset_order_count").select("s.*", "itemset_order_count")
             .join(pairs.withColumnRenamed("n", "antecedent_order_count"), ["a", "b"])
             .join(freq.select(F.col("product_id").alias("c"), F.col("item_order_count").alias("consequent_order_count")), "c"))
    confidence = F.col("itemset_order_count") / F.col("antecedent_order_count")
    return rules.filter(confidence >= F.lit(min_confidence)).select(
        F.col("a").alias("antecedent_product_id_1"), F.col("b").alias("antecedent_product_id_2"),
        F.col("c").alias("consequent_product_id"), "itemset_order_count", "antecedent_order_count",
        "consequent_order_count", (F.col("itemset_order_count") / n_baskets).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("consequent_order_count") / n_baskets)).alias("lift"))


def _pairs_after(rows: DataFrame, *keep: str) -> DataFrame:
    """Each product ``a`` of a row's ascending ``items``, with the products ``rest`` after it."""
    return (rows.select(*keep, "items", F.posexplode("items").alias("i", "a"))
            .select(*keep, "a", F.expr("slice(items, i + 2, size(items))").alias("rest")))


def _grow_itemsets(baskets: DataFrame, min_support: float, n_baskets: int, store: TableStore) -> DataFrame:
    """Every product set that ``min_support`` of the baskets hold: ``items`` ascending, ``order_count``.

    Sets grow by one product at a time. A basket is kept once per frequent set that it holds (the ``head``), with
    the later products that are frequent together with it, so the next size is counted from these rows alone. Baskets
    never move between tasks: only counts are shuffled, and the few frequent sets are broadcast.
    """
    enough = F.col("order_count") / F.lit(n_baskets) >= F.lit(min_support)
    single = store.publish("sets_1", item_frequencies(baskets).withColumnRenamed("item_order_count", "order_count").filter(enough))
    levels = [single.select(F.array("product_id").alias("items"), "order_count")]
    rows = _frequent_part(baskets, single, min_support).select("order_id", F.lit(0).cast("bigint").alias("head"), "items").persist()
    heads = baskets.sparkSession.range(1).select(F.col("id").alias("head"), F.array().cast("array<bigint>").alias("taken"))
    try:
        while True:
            if len(levels) == 1:
                counts = _half_pair_counts(rows).select(F.lit(0).cast("bigint").alias("head"), "a", "b", F.col("n").alias("order_count"))
            else:
                counts = (_pairs_after(rows, "head").select("head", "a", F.explode("rest").alias("b"))
                          .groupBy("head", "a", "b").agg(F.count(F.lit(1)).alias("order_count")))
            found = store.publish(f"sets_{len(levels) + 1}", counts.filter(enough).join(F.broadcast(heads), "head"))
            if found.isEmpty():
                return union_all(levels)
            levels.append(found.select(F.concat("taken", F.array("a", "b")).alias("items"), "order_count"))
            grown = store.publish(f"heads_{len(levels)}", found.groupBy("head", "taken", "a").agg(F.collect_list("b").alias("next"))
                                  .filter(F.size("next") > 1).withColumn("grown", F.monotonically_increasing_id()))
            held = (_pairs_after(rows, "head").join(F.broadcast(grown.drop("taken")), ["head", "a"])
                    .select(F.col("grown").alias("head"), F.array_intersect("rest", "next").alias("items"))
                    .filter(F.size("items") > 1).persist())
            held.count()
            rows.unpersist()
            rows, heads = held, grown.select(F.col("grown").alias("head"), F.concat("taken", F.array("a")).alias("taken"))
    finally:
        rows.unpersist()


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Sets of two or more products that ``min_support`` of all baskets hold, and that no product can join for free.

    A set is left out when another product is in all of its baskets: the larger set says the same. Adding
    one product at a time is enough to find that out, since counts only fall on the way to a larger set.
    The frequent sets of each size are stored in a folder of their own under the shared folder.
    """
    spark = baskets.sparkSession
    n_baskets = baskets.count()
    sets = _grow_itemsets(baskets, min_support, n_baskets, TableStore(spark, f"{shared_root(spark)}/basketry/itemsets-{uuid.uuid4().hex}"))
    larger = (sets.filter(F.size("items") > 2).select("order_count", F.explode(F.transform("items", lambda x: F.array_remove("items", x))).alias("items"))
              .groupBy("items").agg(F.max("order_count").alias("with_another")))
    single = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("order_count") / n_baskets).alias("share"))
    found = sets.filter(F.size("items") > 1).join(larger, "items", "left").filter("with_another IS NULL OR with_another < order_count")
    support = F.col("order_count") / n_baskets
    return (found.withColumn("item", F.explode("items")).join(F.broadcast(single), "item")
            .groupBy("items", "order_count").agg(F.product("share").alias("chance"))
            .select("items", F.size("items").cast("int").alias("item_count"), "order_count", support.alias("support"),
                    (support / F.col("chance")).alias("lift")))


def rule_order():
    return [F.col("lift").desc(), F.col("confidence").desc(),
            F.col("antecedent_product_id").asc(), F.col("consequent_product_id").asc()]


def strongest_rules(rules: DataFrame, k: int = 10) -> DataFrame:
    """The first k rules by lift, then confidence, then ids."""
    ranked = top_k(rules, rule_order(), k)
    return ranked.select("rank", "antecedent_product_id", "consequent_product_id",
                         "pair_order_count", "support", "confidence", "lift")


def default_seed(rules: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` products with the most rules as antecedent, ties by smaller id."""
    counts = rules.groupBy("antecedent_product_id").agg(F.count(F.lit(1)).alias("_rules"))
    head = top_k(counts, [F.col("_rules").desc(), F.col("antecedent_product_id").asc()], n,
                 rank_col=None)
    return head.select(F.col("antecedent_product_id").alias("product_id"))


def _seed_frame(spark: SparkSession, seed_ids) -> DataFrame:
    if isinstance(seed_ids, DataFrame):
        return seed_ids.select(F.col(seed_ids.columns[0]).cast("bigint").alias("product_id"))
    ids = sorted({int(x) for x in seed_ids})
    return spark.createDataFrame([(i,) for i in ids], "product_id bigint")


def recommend_for_basket(rules: DataFrame, products: DataFrame,
                         seed_ids: Iterable[int] | DataFrame | None = None,
                         k: int = 3) -> DataFrame:
    """Up to k products recommended for a seed basket.

    Rules count when their antecedent is in the seed and their consequent is
    not.  Per consequent: separate maxima of confidence and lift and the
    number of matching rules.
    """
    seed = default_seed(rules) if seed_ids is None else _seed_frame(rules.sparkSession, seed_ids)
    matched = (rules.join(seed.withColumnRenamed("product_id", "antecedent_product_id"),
                          "antecedent_product_id", "left_semi")
               .join(seed.withColumnRenamed("product_id", "consequent_product_id"),
                     "consequent_product_id", "left_anti"))
    per_product = matched.groupBy(F.col("consequent_product_id").alias("recommended_product_id")).agg(
        F.max("confidence").alias("best_confidence"),
        F.max("lift").alias("best_lift"),
        F.count(F.lit(1)).alias("matched_rule_count"))
    order = [F.col("matched_rule_count").desc(), F.col("best_lift").desc(),
             F.col("best_confidence").desc(), F.col("recommended_product_id").asc()]
    ranked = top_k(per_product, order, k)
    names = products.select(F.col("product_id").alias("recommended_product_id"), "product_name")
    return (ranked.join(names, "recommended_product_id", "left")
            .select("rank", "recommended_product_id", "product_name", "best_confidence",
                    "best_lift", "matched_rule_count"))


def latest_baskets(fact_items: DataFrame) -> DataFrame:
    """Each user's products in their order with lines of largest order number.

    Ties on order number go to the larger order id.  Returns distinct
    ``(user_id, product_id)`` seed rows.
    """
    latest = (fact_items.groupBy("user_id")
              .agg(F.max(F.struct("order_number", "order_id")).alias("_o"))
              .select("user_id", F.col("_o.order_id").alias("order_id")))
    return (fact_items.select("user_id", "order_id", "product_id")
            .join(latest, ["user_id", "order_id"], "left_semi")
            .select("user_id", "product_id").distinct())


def recommend_for_all_users(rules: DataFrame, fact_items: DataFrame, products: DataFrame,
                            k: int = 3) -> DataFrame:
    """Up to k recommendations per user, seeded with the user's latest basket.

    Each user's ranking is a window over that user's matched consequents, so
    work spreads over users. ``rules`` should be stored, as their size is checked before they are
    broadcast to the seed lines.
    """
    seeds = latest_baskets(fact_items)
    rule_side = broadcast_if_small(rules.select("antecedent_product_id", "consequent_product_id", "confidence", "lift"))
    matched = (seeds.join(rule_side, seeds.product_id == rule_side.antecedent_product_id, "inner")
               .select("user_id", "consequent_product_id", "confidence", "lift"))
    own = seeds.select("user_id", F.col("product_id").alias("consequent_product_id"))
    matched = matched.join(own, ["user_id", "consequent_product_id"], "left_anti")
    per_product = matched.groupBy("user_id", F.col("consequent_product_id").alias(
        "recommended_product_id")).agg(
        F.max("confidence").alias("best_confidence"),
        F.max("lift").alias("best_lift"),
        F.count(F.lit(1)).alias("matched_rule_count"))
    w = Window.partitionBy("user_id").orderBy(
        F.col("matched_rule_count").desc(), F.col("best_lift").desc(),
        F.col("best_confidence").desc(), F.col("recommended_product_id").asc())
    ranked = (per_product.withColumn("rank", F.row_number().over(w).cast("int"))
              .filter(F.col("rank") <= k))
    names = products.select(F.col("product_id").alias("recommended_product_id"), "product_name")
    return (ranked.join(names, "recommended_product_id", "left")
            .select("user_id", "rank", "recommended_product_id", "product_name",
                    "best_confidence", "best_lift", "matched_rule_count"))


def cross_sell_audience(rules: DataFrame, fact_items: DataFrame, products: DataFrame) -> DataFrame:
    """For each rule, how many users bought its first product, and how many of them never bought the second.

    The latter are whom a campaign for the second product can reach. A user's products that occur in
    rules are gathered once, so lines are shuffled by user only and no pairs of products are formed.
    ``rules`` should be stored, as their size is checked before they are broadcast.
    """
    sides = rules.select("antecedent_product_id", "consequent_product_id")
    named = sides.select(F.explode(F.array(*sides.columns)).alias("product_id")).distinct()
    owned = (fact_items.filter("user_id IS NOT NULL").select("user_id", "product_id")
             .join(broadcast_if_small(named), "product_id", "left_semi")
             .groupBy("user_id").agg(F.collect_set("product_id").alias("owned")))
    reached = (owned.select("owned", F.explode("owned").alias("antecedent_product_id"))
               .join(broadcast_if_small(sides), "antecedent_product_id")
               .groupBy(*sides.columns)
               .agg(F.count(F.lit(1)).alias("buyers"),
                    F.count_if(~F.array_contains("owned", F.col("consequent_product_id"))).alias("audience")))
    name = lambda side: products.select(F.col("product_id").alias(f"{side}_product_id"), F.col("product_name").alias(f"{side}_product_name"))
    return (reached.join(rules.select(*sides.columns, "confidence", "lift"), sides.columns)
            .join(name("antecedent"), "antecedent_product_id", "left").join(name("consequent"), "consequent_product_id", "left")
            .select(*sides.columns, "antecedent_product_name", "consequent_product_name", "confidence", "lift", "buyers", "audience"))
