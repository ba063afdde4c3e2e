"""Basket mining against brute-force counts and hand-worked rules."""

import itertools
import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st

from basketry.functions.common import TASK_SIZES
from basketry.operators import baskets
from basketry.plans import queries
from basketry.plans.layers import Layers
from basketry.sources.store import TableStore

LINE_SCHEMA = "order_id bigint, product_id bigint"


def _brute_pairs(lines):
    by_order = {}
    for o, p in lines:
        if p is not None:
            by_order.setdefault(o, set()).add(p)
    kept = {o: s for o, s in by_order.items() if len(s) >= 2}
    pairs = Counter()
    items = Counter()
    for s in kept.values():
        items.update(s)
        for a, b in itertools.permutations(sorted(s), 2):
            pairs[(a, b)] += 1
    return len(kept), items, pairs


lines_strategy = st.lists(st.tuples(st.integers(1, 30), st.integers(1, 12)), min_size=1, max_size=120)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=lines_strategy, chunk=st.sampled_from([2, 3, 512]))
def test_pair_and_item_counts_match_brute_force(spark, lines, chunk):
    df = spark.createDataFrame(lines, LINE_SCHEMA)
    found = baskets.build_baskets(df)
    n, items, pairs = _brute_pairs(lines)
    assert found.count() == n
    got_items = {r.product_id: r.item_order_count for r in baskets.item_frequencies(found).collect()}
    assert got_items == dict(items)
    got_pairs = {(r.antecedent_product_id, r.consequent_product_id): r.pair_order_count
                 for r in baskets.pair_counts(found, chunk=chunk).collect()}
    assert got_pairs == dict(pairs)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=lines_strategy, support=st.sampled_from([0.0, 0.05, 0.2]),
       confidence=st.sampled_from([0.0, 0.3, 0.6]), min_pairs=st.sampled_from([1, 2, 3]),
       chunk=st.sampled_from([2, 512]))
def test_pruned_rules_equal_filtered_brute_force(spark, lines, support, confidence, min_pairs, chunk):
    df = spark.createDataFrame(lines, LINE_SCHEMA)
    found = baskets.build_baskets(df)
    n, items, pairs = _brute_pairs(lines)
    expected = {}
    for (a, b), nab in pairs.items():
        s, c = nab / n, nab / items[a]
        if s >= support and c >= confidence and nab >= min_pairs:
            expected[(a, b)] = (nab, pytest.approx(s), pytest.approx(c), pytest.approx(c / (items[b] / n)))
    got = {(r.antecedent_product_id, r.consequent_product_id): (r.pair_order_count, r.support, r.confidence, r.lift)
           for r in baskets.association_rules(found, support, confidence, min_pairs, chunk).collect()}
    assert got == expected


def test_edge_rules_and_recommendation(spark, edge_root):
    layers = Layers(spark, edge_root)
    found = baskets.build_baskets(layers.fact_order_items)
    assert found.count() == 3
    rules = {(r.antecedent_product_id, r.consequent_product_id): r
             for r in baskets.association_rules(found).collect()}
    assert len(rules) == 6
    r = rules[(100, 102)]
    assert (r.support, r.confidence, r.lift) == pytest.approx((2 / 3, 1.0, 1.0))
    r = rules[(100, 101)]
    assert (r.support, r.confidence, r.lift) == pytest.approx((1 / 3, 0.5, 0.75))
    assert r.antecedent == [100] and r.consequent == [101]
    recs = baskets.recommend_for_basket(baskets.association_rules(found), layers.dim_product, [100])
    assert [x.recommended_product_id for x in recs.orderBy("rank").collect()] == [102, 101]


def test_one_huge_basket_is_paired_in_chunks(spark):
    # One order holds every product; the rest are small.
    lines = [(1, p) for p in range(1, 301)] + [(o, p) for o in range(2, 40) for p in (o % 7 + 1, o % 5 + 10)]
    found = baskets.build_baskets(spark.createDataFrame(lines, LINE_SCHEMA))
    n, items, pairs = _brute_pairs(lines)
    got = {(r.antecedent_product_id, r.consequent_product_id): r.pair_order_count
           for r in baskets.pair_counts(found, chunk=16).collect()}
    assert got == dict(pairs)


def test_lift_is_symmetric(spark):
    lines = [(o, p) for o in range(40) for p in range(1, 6) if (o * p) % 3 != 0]
    found = baskets.build_baskets(spark.createDataFrame(lines, LINE_SCHEMA))
    rules = {(r.antecedent_product_id, r.consequent_product_id): r.lift
             for r in baskets.association_rules(found, 0.0, 0.0).collect()}
    for (a, b), lift in rules.items():
        assert rules[(b, a)] == pytest.approx(lift)


def test_no_basket_is_an_error(spark):
    found = baskets.build_baskets(spark.createDataFrame([(1, 5), (2, 6), (2, 6)], LINE_SCHEMA))
    with pytest.raises(baskets.NoBasketsError):
        baskets.require_baskets(found)


def test_recommend_for_all_users_uses_latest_basket(spark):
    items = spark.createDataFrame(
        [(1, 7, 1, 10), (1, 7, 1, 11), (2, 7, 2, 12), (3, 8, 1, 10)],
        "order_id bigint, user_id bigint, order_number int, product_id bigint")
    rules = spark.createDataFrame(
        [(10, 11, 0.9, 2.0), (12, 10, 0.5, 1.5), (12, 11, 0.4, 1.2), (10, 12, 0.3, 3.0)],
        "antecedent_product_id bigint, consequent_product_id bigint, confidence double, lift double")
    products = spark.createDataFrame([(10, "a"), (11, "b"), (12, "c")], "product_id bigint, product_name string")
    got = {(r.user_id, r.rank): r.recommended_product_id
           for r in baskets.recommend_for_all_users(rules, items, products).collect()}
    assert got == {(7, 1): 10, (7, 2): 11, (8, 1): 12, (8, 2): 11}


def test_cross_sell_audience_never_bought_the_second_product(spark):
    items = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (2, 10), (3, 10), (3, 12), (4, 11), (None, 10), (5, None), (6, 99)],
                                  "user_id bigint, product_id bigint")
    rules = spark.createDataFrame([(10, 11, 0.5, 2.0), (11, 10, 0.4, 2.0), (12, 10, 0.9, 1.1)],
                                  "antecedent_product_id bigint, consequent_product_id bigint, confidence double, lift double")
    products = spark.createDataFrame([(10, "a"), (11, "b")], "product_id bigint, product_name string")
    got = {(r.antecedent_product_name, r.consequent_product_name): (r.buyers, r.audience)
           for r in baskets.cross_sell_audience(rules, items, products).collect()}
    assert got == {("a", "b"): (3, 2), ("b", "a"): (2, 1), (None, "a"): (1, 0)}


def test_itemsets_are_frequent_and_closed(spark):
    rng = random.Random(5)
    held = [sorted(rng.sample(range(1, 9), rng.randrange(2, 6)) + [20, 21, 22] * (i % 4 == 0)) for i in range(60)]
    df = spark.createDataFrame(list(enumerate(held)), "order_id bigint, items array<bigint>")
    for support in (0.1, 0.25):
        count = {}
        for basket in held:
            for size in range(1, len(basket) + 1):
                for chosen in itertools.combinations(basket, size):
                    count[chosen] = count.get(chosen, 0) + 1
        closed = {s: n for s, n in count.items() if len(s) > 1 and n / 60 >= support
                  and not any(n == count.get(tuple(sorted({*s, x})), 0) for x in range(1, 23) if x not in s)}
        found = {tuple(r["items"]): r for r in baskets.frequent_itemsets(df, support).collect()}
        assert {s: r.order_count for s, r in found.items()} == closed and (20, 21, 22) in found
        for s, r in found.items():
            assert r.item_count == len(s) and r.lift == pytest.approx(r.support / math.prod(count[x,] / 60 for x in s))


def test_baskets_stay_in_place_while_rare_products_are_dropped(spark, capsys):
    df = spark.createDataFrame([(1, [1, 2, 3]), (2, [2, 3]), (3, [9, 10])], "order_id bigint, items array<bigint>")
    frequent = baskets.item_frequencies(df).filter("item_order_count > 1")
    kept = baskets._frequent_part(df, frequent, 0.5)
    assert {r.order_id: r["items"] for r in kept.collect() if r["items"]} == {1: [2, 3], 2: [2, 3]}
    kept.explain()
    assert "hashpartitioning(order_id" not in capsys.readouterr().out


def test_pairs_are_dealt_out_by_their_number(spark):
    found = spark.createDataFrame([(i, list(range(i % 3, 12))) for i in range(40)], "order_id bigint, items array<bigint>").coalesce(1)
    dealt = baskets._deal_by_pairs(found, baskets.PAIR_CHUNK, 50)
    assert dealt.rdd.getNumPartitions() >= 40
    rows = lambda df: sorted(df.collect())
    assert rows(baskets.pair_counts(found, pairs_per_task=50)) == rows(baskets.pair_counts(found))


def test_recommendations_for_all_users_are_computed_in_bounded_tasks(spark, edge_root, monkeypatch):
    limits = []
    write = TableStore.publish

    def publish(self, name, df, require_rows=False):
        limits.append((name, spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None)))
        return write(self, name, df, require_rows)

    monkeypatch.setattr(TableStore, "publish", publish)
    queries.recommend_for_all_users(spark, edge_root).collect()
    assert ("mart_user_recommendations", TASK_SIZES["spark.sql.adaptive.advisoryPartitionSizeInBytes"]) in limits
